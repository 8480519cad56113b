"""Brute-force reference implementations used to verify the distributed algorithms."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable
from itertools import permutations

from parcelyard.functions.text import TRIM_CHARS


def connected_components(
    edges: Iterable[tuple[Hashable, Hashable]],
) -> dict[Hashable, frozenset]:
    """Map each node to its connected component, including the node itself."""
    components: dict[Hashable, frozenset] = {}
    for a, b in edges:
        merged = components.get(a, frozenset([a])) | components.get(b, frozenset([b]))
        components.update(dict.fromkeys(merged, merged))
    return components


def edit_distance(a: str, b: str) -> int:
    prev_row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        curr_row = [i]
        for j, y in enumerate(b):
            curr_row.append(
                min(prev_row[j] + (x != y), prev_row[j + 1] + 1, curr_row[j] + 1)
            )
        prev_row = curr_row
    return prev_row[-1]


def sku_suggestions(listed_skus: set[str], known_skus: set[str]) -> list[tuple]:
    result = []
    for sku in listed_skus - known_skus:
        normalized = sku.strip(TRIM_CHARS).upper()
        distances = [
            (edit_distance(normalized, known.strip(TRIM_CHARS).upper()), known)
            for known in known_skus
        ]
        matches = [candidate for candidate in distances if candidate[0] <= 1]
        distance, best_match = min(matches, default=(None, None))
        result.append((sku, len(matches), best_match, distance))
    return result


def allocate_sequentially(orders: Iterable[str], claims: list[dict]) -> list[tuple]:
    demand_by_order: dict[str, Counter] = defaultdict(Counter)
    for claim in sorted(
        claims, key=lambda claim: (claim["placed_at"], claim["order_id"])
    ):
        demand_by_order[claim["order_id"]][claim["sku"]] += claim["quantity"]
    remaining_stock = Counter({claim["sku"]: claim["supply"] for claim in claims})
    result = [
        (order_id, 0, True, 0) for order_id in orders if order_id not in demand_by_order
    ]
    for order_id, demand in demand_by_order.items():
        shortage_count = sum(
            units > remaining_stock[sku] for sku, units in demand.items()
        )
        if not shortage_count:
            remaining_stock.subtract(demand)
        result.append((order_id, demand.total(), not shortage_count, shortage_count))
    return result


def pack_unit_by_unit(weights: Iterable[int], max_weight) -> list[list[int]]:
    parcels: list[list[int]] = []
    for weight in sorted(weights, reverse=True):
        parcel = next(
            (
                candidate
                for candidate in parcels
                if sum(candidate) + weight <= max_weight
            ),
            None,
        )
        if parcel is None:
            parcels.append([weight])
        else:
            parcel.append(weight)
    return parcels


def cheapest_price(rates: list[dict], weight: int):
    eligible_rates = [rate for rate in rates if weight <= rate["max_weight"]]
    eligible_rates.sort(
        key=lambda rate: (rate["max_weight"], rate["price"]), reverse=True
    )
    return min(
        {rate["tier_key"]: rate["price"] for rate in eligible_rates}.values(),
        default=None,
    )


def top_co_purchases(baskets: list[set[str]], top_n: int) -> list[tuple]:
    product_counts = Counter(product for basket in baskets for product in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    result = []
    for product in product_counts:
        ranked = sorted(
            (-n, b) for (a, b), n in pair_counts.items() if a == product and n >= 2
        )
        for rank, (neg_count, other_product) in enumerate(ranked[:top_n], 1):
            lift = (
                -neg_count
                * len(baskets)
                / (product_counts[product] * product_counts[other_product])
            )
            result.append((product, other_product, rank, -neg_count, lift))
    return result
