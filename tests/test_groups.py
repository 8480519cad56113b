"""Tests for connected components and the customer identity and SKU relabelling reports."""

import re
from collections import defaultdict
from random import Random

from parcelyard.functions.text import TRIM_CHARS
from parcelyard.operators.components import connected_groups
from parcelyard.plans import analytics, catalogue
from tests.support.brute_force import connected_components
from tests.support.compare import assert_same_rows, run_named_sql_as_dicts
from tests.support.tables import read_stored_rows


def test_chains_stars_and_cycles_each_form_one_component(spark):
    rng = Random(5)
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(600)]
    edges += [("hub", f"spoke{n}") for n in range(300)]
    edges += [(f"ring{n}", f"ring{(n + 1) % 7}") for n in range(7)] * 2
    edges += [(f"a{rng.randrange(150)}", f"b{rng.randrange(150)}") for _ in range(130)]
    edges_df = spark.createDataFrame([*edges, ("half", None)], "a string, b string")

    nodes_by_component = defaultdict(list)
    for node, component_id in connected_groups(edges_df).collect():
        nodes_by_component[component_id].append(node)
    expected = set(connected_components(edges).values())
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )


def test_customers_are_linked_by_email_and_phone(spark, data_dir):
    edges = []
    for contact in read_stored_rows(data_dir, "order_contacts"):
        order_node = ("order", contact["order_id"])
        email = (contact["email"] or "").strip(TRIM_CHARS).lower()
        digits = re.sub("[^0-9]", "", contact["billing_phone"] or "")
        edges.append((order_node, ("email", email) if "@" in email else order_node))
        edges.append(
            (
                order_node,
                ("phone", digits) if len(digits) >= 7 and int(digits) else order_node,
            )
        )

    expected = []
    for component in set(connected_components(edges).values()):
        order_ids = [value for node_type, value in component if node_type == "order"]
        email_count = sum(node_type == "email" for node_type, _ in component)
        expected += [
            (order_id, min(order_ids), len(order_ids), email_count)
            for order_id in order_ids
        ]
    assert_same_rows(analytics.customer_identity_groups(spark, data_dir), expected)


def test_skus_linked_by_renames_share_a_relabel_group(spark, data_dir):
    renames = {
        (row["old_sku"], row["sku"])
        for row in run_named_sql_as_dicts("update_skus", data_dir)
        if row["outcome"] == "updated"
        and not {row["old_sku"], row["sku"]} & {None, "", "0"}
    }
    old_skus, new_skus = map(set, zip(*renames))
    expected = [
        (
            sku,
            min(component),
            len(component),
            sum(old_sku in component for old_sku, _ in renames),
            sku in old_skus & new_skus,
        )
        for sku, component in connected_components(renames).items()
    ]
    assert_same_rows(catalogue.sku_relabel_groups(spark, data_dir), expected)
