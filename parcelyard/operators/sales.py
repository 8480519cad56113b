"""Sales reports: revenue and VAT, ABC classes, distinct buyers and best-selling SKUs."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelyard import rules
from parcelyard.functions.lines import is_goods, is_pickable, has_product_id
from parcelyard.functions.numbers import sum_money, net_of_vat, total
from parcelyard.functions.text import trim_upper
from parcelyard.functions.times import truncate_to_month
from parcelyard.operators.customers import get_order_buyers
from parcelyard.operators.joins import lookup
from parcelyard.operators.line_details import attach_products, sum_by_sku
from parcelyard.operators.ordering import with_window_measures, count_before, sum_before
from parcelyard.operators.summaries import with_subtotals
from parcelyard.sources.scratch import checkpoint

# A product is in class A (or B) if higher-ranked products account for less than this % of picks.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95

# 2^13 registers give a standard error of about 1.2%, and small counts are nearly exact.
BUYER_SKETCH_LG_K = 13

# A best seller accounts for at least 1/N of a month's order lines.
BEST_SELLER_SHARE_DENOMINATOR = 1000


def compute_revenue_and_vat(
    lines: DataFrame,
    contacts: DataFrame,
    entry_fields: DataFrame,
    net_factor: Decimal = rules.NET_FACTOR,
) -> DataFrame:
    """Sum approved goods sales (gross, net, VAT) by month and delivery country, with subtotals."""
    approved_lines = lines.filter(is_goods() & F.col("is_approved"))
    destinations = contacts.select(
        "order_id", trim_upper("delivery_country").alias("country")
    )
    # An order has one row per month with lines. The grand total's order count uses only the first,
    # to avoid double counting.
    month_no = F.row_number().over(
        Window.partitionBy("order_id").orderBy("order_month")
    )
    order_months = (
        attach_products(approved_lines, entry_fields, "is_vat_free")
        .groupBy("order_id", truncate_to_month("date_added").alias("order_month"))
        .agg(
            F.sum("quantity").alias("quantity"),
            F.sum("line_amount").alias("with_vat"),
            F.sum(net_of_vat("line_amount", "is_vat_free", net_factor)).alias(
                "without_vat"
            ),
        )
        .withColumn("month_no", month_no)
        .join(destinations, "order_id", "left")
    )
    is_grand_total = F.grouping("order_month") == 1
    distinct_order_count = F.count_if(F.col("month_no") == 1)
    return with_subtotals(
        order_months,
        {"order_month": "month", "country": "country"},
        order_count=F.when(is_grand_total, distinct_order_count).otherwise(
            F.count("*")
        ),
        units=total("quantity"),
        gross=sum_money("with_vat"),
        net=sum_money("without_vat"),
        vat=sum_money(F.col("with_vat") - F.col("without_vat")),
    )


def assign_abc_classes(lines: DataFrame) -> DataFrame:
    """Rank products by pick frequency and assign each to class A, B or C."""
    pick_counts = (
        lines.filter(is_pickable())
        .groupBy("product_id")
        .agg(F.count("*").alias("picks"), F.sum("quantity").alias("units"))
    )
    ranked = with_window_measures(
        pick_counts,
        [],
        [F.desc("picks"), "product_id"],
        products_ahead=count_before(),
        picks_ahead=sum_before("picks"),
    )
    scaled_prior_picks = F.col("picks_ahead") * 100
    total_picks = ranked.agg(F.sum("picks")).scalar()
    abc_class = (
        F.when(scaled_prior_picks < total_picks * CLASS_A_PERCENT, "A")
        .when(scaled_prior_picks < total_picks * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.select(
        *pick_counts.columns,
        (F.col("products_ahead") + 1).alias("pick_rank"),
        "picks_ahead",
        abc_class.alias("abc_class"),
    )


def estimate_distinct_buyers(lines: DataFrame, contacts: DataFrame) -> DataFrame:
    """Estimate distinct buyers per product, by month and overall (null ``order_month``).

    The monthly HyperLogLog sketches are merged for the overall estimate, so lines are read once.
    """
    dated_lines = lines.filter(has_product_id() & F.col("date_added").isNotNull())
    monthly_sketches = (
        lookup(dated_lines, get_order_buyers(contacts), "order_id", "inner")
        .groupBy("product_id", truncate_to_month("date_added").alias("month"))
        .agg(
            F.count("*").alias("lines"),
            F.hll_sketch_agg("buyer", BUYER_SKETCH_LG_K).alias("sketch"),
        )
    )
    return (
        monthly_sketches.withColumn(
            "order_month", F.explode(F.array("month", F.lit(None)))
        )
        .groupBy("product_id", "order_month")
        .agg(
            F.sum("lines").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers"),
        )
    )


def find_best_selling_skus(
    lines: DataFrame,
    entry_fields: DataFrame,
    variants: DataFrame,
    share_denominator: int = BEST_SELLER_SHARE_DENOMINATOR,
) -> DataFrame:
    """Return the SKUs that account for at least ``1 / share_denominator`` of a month's lines.

    Pre-aggregating by item before the SKU lookup leaves few enough rows to count exactly. A
    frequent-items sketch would cost more, as it needs a SKU lookup for every line.
    """
    dated_lines = lines.filter(F.col("date_added").isNotNull()).withColumn(
        "order_month", truncate_to_month("date_added")
    )
    sku_counts = checkpoint(
        sum_by_sku(
            dated_lines,
            entry_fields,
            variants,
            ["order_month"],
            estimated_lines=F.lit(1),
        )
    )
    monthly_totals = sku_counts.groupBy("order_month").agg(
        F.sum("estimated_lines").alias("month_lines")
    )
    # Safe to broadcast: one row per calendar month, regardless of the number of lines.
    return (
        sku_counts.join(F.broadcast(monthly_totals), "order_month")
        .filter(F.col("estimated_lines") * share_denominator >= F.col("month_lines"))
        .select("order_month", "sku", "month_lines", "estimated_lines")
    )
