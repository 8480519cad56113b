"""Exact co-purchase counts for products, over orders of any size.

Generating an order's product pairs is quadratic in its size, so it is only done for orders up to
a fixed size, which bounds the work per line. Larger orders (bulk orders) are still counted in
full, using two optimizations that do not change the result:

* Products that appear in exactly the same bulk orders form an equivalence class, and classes are
  paired instead of products. Since ties are broken by lowest id, only the first few products of a
  class can rank as partners through bulk orders alone.
* Partners share at least two orders, so candidate generation can skip a class's largest order.
  That order is only checked afterwards for the candidates found in other orders. An order that
  contains half the catalogue is therefore never expanded into pairs.

The remaining pairs of a bulk order are split into square blocks and distributed across tasks.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from parcelyard.functions.fingerprints import multiset_fingerprint
from parcelyard.functions.lines import is_pickable
from parcelyard.operators.joins import lookup, mark_matches
from parcelyard.sources.scratch import materialize

MAX_PARTNERS = 5
MIN_SHARED_ORDERS = 2

# An order with more distinct products than this is a bulk order.
BULK_ORDER_THRESHOLD = 256

# Target number of pairs per task, since each task aggregates its pairs in memory.
PAIRS_PER_TASK = 500_000


def find_co_purchased_products(
    lines: DataFrame,
    partners: int = MAX_PARTNERS,
    bulk_above: int = BULK_ORDER_THRESHOLD,
) -> DataFrame:
    """Return each product's most frequent partners, with their shared order count and lift."""
    order_items = materialize(
        lines.filter(is_pickable()).select("order_id", "product_id").distinct()
    )
    # Products below the minimum support cannot have a partner, so prune them before pairing.
    order_counts = order_items.groupBy("product_id").count()
    order_counts = materialize(order_counts.filter(F.col("count") >= MIN_SHARED_ORDERS))
    frequent_items = lookup(order_items, order_counts, "product_id", "left_semi")
    order_sizes = frequent_items.groupBy("order_id").agg(F.count("*").alias("size"))
    size = F.when(F.col("size") <= bulk_above, F.col("size"))
    observation = Observation()
    order_sizes = order_sizes.observe(
        observation,
        F.sum(size).alias("picks"),
        F.sum(size * (size - 1) / 2).alias("pairs"),
    )
    bulk_orders = materialize(order_sizes.filter(F.col("size") > bulk_above))

    # Salt skewed products: one with more rows than a task's share is counted in several parts.
    num_tasks = ceil((observation.get["pairs"] or 1) / PAIRS_PER_TASK)
    rows_per_task = (observation.get["picks"] or 1) / num_tasks
    products = order_counts.select(
        "product_id", F.ceil(F.col("count") / rows_per_task).alias("parts")
    )
    regular_items = lookup(order_items, bulk_orders, "order_id", "left_anti")
    if bulk_orders.isEmpty():
        pairs = _count_cooccurrences(
            regular_items, products.withColumn("in_bulk", F.lit(False)), num_tasks
        )
        candidates = _symmetrize_pairs(pairs)
    else:
        bulk_items = lookup(order_items, bulk_orders, "order_id", "inner")
        bulk_items = materialize(
            lookup(bulk_items, order_counts.select("product_id"), "product_id", "inner")
        )
        class_members = materialize(_assign_equivalence_classes(bulk_items))
        pairs = _count_cooccurrences(
            regular_items,
            mark_matches(products, class_members, "product_id", "in_bulk"),
            num_tasks,
        )
        candidates = _add_bulk_orders(
            pairs, bulk_items, class_members, partners, bulk_above
        )
    top_partners = _top_k_partners(candidates, "product_id", partners, "partner_rank")

    total_orders = order_items.agg(F.count_distinct("order_id")).scalar()
    lift = (F.col("shared_orders").cast("double") * total_orders) / (
        F.col("own_orders").cast("double") * F.col("partner_orders")
    )
    return (
        top_partners.transform(
            lookup, order_counts.toDF("product_id", "own_orders"), "product_id"
        )
        .transform(
            lookup, order_counts.toDF("partner_id", "partner_orders"), "partner_id"
        )
        .select(
            "product_id",
            "partner_id",
            "partner_rank",
            "shared_orders",
            lift.alias("lift"),
        )
    )


def _top_k_partners(pairs: DataFrame, owner: str, count: int, rank: str) -> DataFrame:
    """Return the top ``count`` partners per ``owner``. Spark limits each task before the shuffle."""
    rank_window = Window.partitionBy(owner).orderBy(
        F.desc("shared_orders"), "partner_id"
    )
    return (
        pairs.filter(F.col("shared_orders") >= MIN_SHARED_ORDERS)
        .withColumn(rank, F.row_number().over(rank_window))
        .filter(F.col(rank) <= count)
    )


def _count_cooccurrences(
    order_items: DataFrame, products: DataFrame, num_tasks: int
) -> DataFrame:
    """Count shared orders per unordered product pair, over orders of bounded size.

    Most pairs occur only once. Partners are therefore shuffled to each product as arrays and
    counted locally, so such pairs can be dropped before any further shuffle or join. They are kept
    only if their count can still increase: from another of the product's salted ``parts``, or
    because both products are ``in_bulk``.
    """
    salt = F.when(F.col("parts") > 1, F.pmod(F.xxhash64("order_id"), "parts"))
    # Products in bulk orders sort last, so if the first of a pair is in_bulk, both are.
    item = F.struct("in_bulk", "product_id", salt.alias("part"))
    subsequent_ids = F.slice("ids", F.col("at") + 2, F.size("ids"))
    partner_lists = (
        lookup(order_items, products, "product_id", "inner")
        .repartition("order_id")
        .groupBy("order_id")
        .agg(F.sort_array(F.collect_list(item)).alias("basket"))
        .withColumn("ids", F.col("basket.product_id"))
        .select("ids", F.posexplode("basket").alias("at", "item"))
        .filter(F.col("at") + 1 < F.size("ids"))
        .select("item.*", subsequent_ids.alias("later"))
    )
    is_partial_count = F.col("in_bulk") | F.col("part").isNotNull()
    return (
        partner_lists.repartition(num_tasks, "product_id", "part")
        .withColumn("partner_id", F.explode("later"))
        .groupBy("product_id", "part", "in_bulk", "partner_id")
        .count()
        .filter((F.col("count") >= MIN_SHARED_ORDERS) | is_partial_count)
        .groupBy("product_id", "partner_id")
        .agg(
            F.sum("count").alias("shared_orders"), F.bool_or("in_bulk").alias("in_bulk")
        )
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    product = F.col("product_id")
    partner = F.col("partner_id")
    swapped = F.struct(partner.alias("product_id"), product.alias("partner_id"))
    return pairs.select(
        F.inline(F.array(F.struct(product, partner), swapped)), "shared_orders"
    )


def join_in_blocks(classes: DataFrame, partners: DataFrame, side: int) -> DataFrame:
    """Join ``class`` to ``partner_class`` rows per order, in blocks of about ``side`` x ``side``."""
    block_counts = partners.groupBy("order_id").agg(
        F.ceil(F.count("*") / side).alias("blocks")
    )
    join_keys = ["order_id", "row", "column"]
    # A block is small in bytes but produces many pairs, so set the partition count explicitly.
    num_partitions = int(classes.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def replicate_to_blocks(
        df: DataFrame, key_col: str, hashed_axis: str, replicated_axis: str
    ) -> DataFrame:
        return (
            lookup(df, block_counts, "order_id", "inner")
            .withColumn(hashed_axis, F.pmod(F.xxhash64(key_col), "blocks"))
            .withColumn(
                replicated_axis, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
            )
            .drop("blocks")
            .repartition(num_partitions, *join_keys)
        )

    left = replicate_to_blocks(classes, "class", "row", "column")
    return left.join(
        replicate_to_blocks(partners, "partner_class", "column", "row").hint("merge"),
        join_keys,
    )


def _add_bulk_orders(
    pairs: DataFrame,
    bulk_items: DataFrame,
    class_members: DataFrame,
    partners: int,
    side: int,
) -> DataFrame:
    """Add bulk order counts to existing pairs, and add the top pairs found only in bulk orders."""
    class_orders = materialize(
        lookup(
            bulk_items,
            class_members.filter(F.col("product_id") == F.col("class")),
            "product_id",
            "inner",
        )
    )
    partner_orders = class_orders.select(
        "order_id", F.col("class").alias("partner_class")
    )
    non_largest_orders = class_orders.filter(
        F.col("order_id") != F.col("largest_order")
    )
    class_pairs = (
        join_in_blocks(non_largest_orders, partner_orders, side)
        .groupBy("class", "largest_order", "partner_class")
        .agg(F.count("*").alias("elsewhere"))
    )

    def with_bulk_count(candidates: DataFrame) -> DataFrame:
        membership = partner_orders.toDF("largest_order", "partner_class").withColumn(
            "held", F.lit(1)
        )
        return lookup(
            candidates, membership, ["largest_order", "partner_class"]
        ).withColumn("bulk_orders", F.zeroifnull("elsewhere") + F.zeroifnull("held"))

    partner_classes = class_members.select("product_id", "class").toDF(
        "partner_id", "partner_class"
    )
    non_bulk_pairs = pairs.filter(~F.col("in_bulk")).drop("in_bulk")
    updated_pairs = (
        pairs.filter(F.col("in_bulk"))
        .transform(lookup, class_members, "product_id")
        .transform(lookup, partner_classes, "partner_id")
        .transform(
            lookup, class_pairs.drop("largest_order"), ["class", "partner_class"]
        )
        .transform(with_bulk_count)
        .withColumn("shared_orders", F.col("shared_orders") + F.col("bulk_orders"))
        .select(*non_bulk_pairs.columns)
        .union(non_bulk_pairs)
    )

    # Keep one extra row at both steps, because self-pairs are filtered out later.
    rank_in_class = F.row_number().over(
        Window.partitionBy("partner_class").orderBy("partner_id")
    )
    top_members = partner_classes.withColumn("place", rank_in_class).filter(
        F.col("place") <= partners + 1
    )
    top_class_partners = (
        with_bulk_count(class_pairs)
        .withColumnRenamed("bulk_orders", "shared_orders")
        .transform(lookup, top_members, "partner_class", "inner")
        .transform(_top_k_partners, "class", partners + 1, "rank")
        .select("class", "partner_id", "shared_orders")
    )
    bulk_only_pairs = lookup(class_members, top_class_partners, "class", "inner")

    # If a pair appears in both sets, the updated count is the complete one, so take the maximum.
    return (
        _top_k_partners(
            _symmetrize_pairs(updated_pairs), "product_id", partners, "rank"
        )
        .select(*non_bulk_pairs.columns)
        .union(bulk_only_pairs.select(*non_bulk_pairs.columns))
        .filter(F.col("product_id") != F.col("partner_id"))
        .groupBy("product_id", "partner_id")
        .agg(F.max("shared_orders").alias("shared_orders"))
    )


def _assign_equivalence_classes(bulk_items: DataFrame) -> DataFrame:
    """Return each product's ``class`` (its lowest member id) and ``largest_order``."""
    products = bulk_items.groupBy("product_id").agg(
        multiset_fingerprint("order_id").cast("string").alias("orders"),
        F.max(F.struct("size", "order_id"))["order_id"].alias("largest_order"),
    )
    class_ids = products.groupBy("orders").agg(F.min("product_id").alias("class"))
    return lookup(products, class_ids, "orders").drop("orders")
