"""Parcel weights and prices, consolidation of small orders and splitting of overweight orders."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from parcelyard.functions.lines import is_pickable
from parcelyard.functions.numbers import MONEY_TOTAL_TYPE, sum_money, to_grams, total
from parcelyard.functions.text import trim_lower, empty_if_null
from parcelyard.operators import rates
from parcelyard.operators.countries import assign_zones
from parcelyard.operators.joins import lookup
from parcelyard.operators.line_details import attach_products
from parcelyard.operators.ordering import with_window_measures, sum_before
from parcelyard.sources.scratch import checkpoint

ADDRESS_COLUMNS = ("delivery_postcode", "delivery_address_1", "delivery_address_2")

# Generate parcel numbers in blocks to bound the array size for long runs of identical parcels.
NUMBERING_BLOCK_SIZE = 10_000


def get_parcel_contents(lines: DataFrame, entry_fields: DataFrame) -> DataFrame:
    """Return the ``units`` to ship (null if none) and their ``unit_grams`` for each order line.

    Missing or invalid product weights default to 0.
    """
    is_shippable = is_pickable() & (F.col("is_digital") == "no")
    return attach_products(lines, entry_fields, "is_digital", "weight").select(
        "order_id",
        F.when(is_shippable, F.col("quantity")).alias("units"),
        F.greatest(to_grams("weight"), F.lit(0)).alias("unit_grams"),
    )


def compute_order_weights(
    contents: DataFrame, contacts: DataFrame, countries: DataFrame
) -> DataFrame:
    """Return each order's total weight, count of lines without a weight, and destination."""
    is_missing_weight = F.col("units").isNotNull() & (F.col("unit_grams") == 0)
    order_weights = contents.groupBy("order_id").agg(
        total(F.col("units") * F.col("unit_grams")).alias("weight_grams"),
        F.count_if(is_missing_weight).alias("unweighed_lines"),
    )
    destinations = contacts.select("order_id", "delivery_country", *ADDRESS_COLUMNS)
    return assign_zones(
        order_weights.join(destinations, "order_id", "left"),
        countries,
        "delivery_country",
    )


def with_cheapest_rate(parcels: DataFrame, rate_card: DataFrame) -> DataFrame:
    """Add the ``tier_key`` and ``price`` of each parcel's cheapest offer; null if none applies."""
    cheapest = rates.lowest_offer()
    return rates.with_offers(parcels, rate_card, "weight_grams").select(
        *parcels.columns,
        cheapest["tier_key"].alias("tier_key"),
        cheapest["price"].alias("price"),
    )


def find_consolidation_savings(
    order_weights: DataFrame, rate_card: DataFrame
) -> DataFrame:
    """Compute the saving from consolidating priced orders to the same address into one parcel."""
    address_groups = (
        with_cheapest_rate(order_weights, rate_card)
        .withColumns(
            {name: trim_lower(empty_if_null(name)) for name in ADDRESS_COLUMNS}
        )
        .where(F.col("price").isNotNull())
        .where((F.col("delivery_postcode") != "") & (F.col("delivery_address_1") != ""))
        .groupBy("zone_code", "delivery_country", *ADDRESS_COLUMNS)
        .agg(
            F.min("order_id").alias("first_order_id"),
            F.count("*").alias("order_count"),
            total("weight_grams").alias("weight_grams"),
            sum_money("price").alias("separate_price"),
        )
        .where(F.col("order_count") > 1)
    )
    return with_cheapest_rate(address_groups, rate_card).select(
        "first_order_id",
        "order_count",
        "weight_grams",
        "separate_price",
        F.col("price").alias("combined_price"),
        (F.col("separate_price") - F.col("price"))
        .cast(MONEY_TOTAL_TYPE)
        .alias("saving"),
    )


def split_overweight(
    contents: DataFrame, contacts: DataFrame, countries: DataFrame, rate_card: DataFrame
) -> DataFrame:
    """Split orders over their zone's weight limit using first-fit decreasing bin packing.

    Units are grouped by weight rather than processed individually, and identical parcels stay
    run-length encoded until they are numbered. Units over the limit ship individually and skip
    packing. The UDF therefore receives at most one entry per gram of the limit, regardless of
    order size.
    """
    weight_groups = checkpoint(
        contents.where(F.col("units").isNotNull())
        .groupBy("order_id", "unit_grams")
        .agg(F.sum("units").alias("units"))
    )
    overweight_orders = (
        rates.with_heaviest_band(
            compute_order_weights(weight_groups, contacts, countries), rate_card
        )
        .where(F.col("weight_grams") > F.col("heaviest_band"))
        .select(
            "order_id",
            "zone_code",
            F.floor("heaviest_band").cast("bigint").alias("limit"),
        )
    )
    weight_groups = lookup(weight_groups, overweight_orders, "order_id", "inner")
    is_within_limit = F.col("unit_grams") <= F.col("limit")
    over_limit_runs = weight_groups.where(~is_within_limit).select(
        "order_id",
        "zone_code",
        (-F.col("unit_grams")).alias("run"),
        F.col("units").alias("parcels"),
        F.lit(1).cast("bigint").alias("units"),
        F.col("unit_grams").alias("weight_grams"),
    )
    packed_runs = (
        weight_groups.where(is_within_limit)
        .groupBy("order_id", "zone_code", "limit")
        .agg(
            F.sort_array(
                F.collect_list(F.array("unit_grams", "units")), asc=False
            ).alias("lots")
        )
        .select(
            "*",
            F.posexplode(_pack_first_fit_decreasing("lots", "limit")).alias(
                "run", "packed"
            ),
        )
        .select("order_id", "zone_code", "run", "packed.*")
    )
    runs = with_window_measures(
        over_limit_runs.unionByName(packed_runs),
        ["order_id"],
        ["run"],
        ahead=sum_before("parcels"),
    )
    run_end = F.col("ahead") + F.col("parcels")
    block_start = F.col("block")
    block_starts = F.sequence(F.col("ahead") + 1, run_end, F.lit(NUMBERING_BLOCK_SIZE))
    parcel_numbers = F.sequence(
        block_start, F.least(block_start + NUMBERING_BLOCK_SIZE - 1, run_end)
    )
    return (
        with_cheapest_rate(runs, rate_card)
        .withColumn("block", F.explode(block_starts))
        .withColumn("parcel_no", F.explode(parcel_numbers))
        .select(
            "order_id", F.col("parcel_no").cast("int"), "units", "weight_grams", "price"
        )
    )


def _pack_first_fit_decreasing(weight_groups_col: str, limit_col: str) -> Column:
    """Pack ``[unit_grams, units]`` pairs, sorted heaviest first, into runs of identical parcels."""
    runs_type = pa.list_(
        pa.struct([(name, pa.int64()) for name in ("parcels", "units", "weight_grams")])
    )

    def pack_order(
        weight_groups: list[list[int]], capacity: int
    ) -> list[tuple[int, int, int]]:
        # The last run holds the empty parcels. Start with one per unit so there are always enough.
        runs = [(sum(count for _, count in weight_groups), 0, 0)]
        for unit_grams, remaining in weight_groups:
            index = 0
            while remaining:
                parcels, units, load = runs[index]
                per_parcel = min(
                    (capacity - load) // unit_grams if unit_grams else remaining,
                    remaining,
                )
                if per_parcel:
                    filled = min(parcels, remaining // per_parcel)
                    unchanged = (
                        [(parcels - filled, units, load)] if filled < parcels else []
                    )
                    runs[index : index + 1] = [
                        (filled, units + per_parcel, load + per_parcel * unit_grams),
                        *unchanged,
                    ]
                    remaining -= filled * per_parcel
                index += 1
        return [run for run in runs if run[1]]

    def pack_batch(orders: pa.Array, capacities: pa.Array) -> pa.Array:
        return pa.array(
            map(pack_order, orders.to_pylist(), capacities.to_pylist()), runs_type
        )

    return F.arrow_udf(pack_batch, from_arrow_type(runs_type))(
        weight_groups_col, limit_col
    )
