"""Product categorization using naive Bayes over name tokens and a few product attributes.

The model is a table of counts, so a product's own contribution can be subtracted to give a
leave-one-out prediction. A high-confidence suggestion that differs from the stored category
indicates a likely mislabelled product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelyard.functions.text import empty_if_null
from parcelyard.operators.joins import lookup
from parcelyard.sources.scratch import checkpoint

BOOLEAN_FIELDS = ("is_digital", "is_vat_free")
FIELDS = ("product_name", "price", "weight", "category_id", *BOOLEAN_FIELDS)
SMOOTHING = 0.1

# Every product has this feature, so its counts equal the category sizes.
PRIOR_FEATURE = "*"

# Log-likelihood terms are summed as fixed-point integers so the result is order-independent.
FIXED_POINT_SCALE = 1_000_000


def suggest_categories(products: DataFrame) -> DataFrame:
    """Return each product's ``known_category``, leave-one-out suggestion and confidence."""
    featurized = checkpoint(
        products.select("product_id", "category", _extract_features().alias("traits"))
    )
    features = featurized.select(
        "product_id", "category", F.explode("traits").alias("trait")
    )
    # The collected arrays have one entry per category, and the number of categories is bounded.
    feature_counts = (
        features.filter(F.col("category").isNotNull())
        .groupBy("trait", F.col("category").alias("candidate"))
        .count()
        .groupBy("trait")
        .agg(F.collect_list(F.struct("candidate", "count")).alias("counts"))
    )
    count = F.col("seen.count")
    candidate_stats = (
        lookup(features, feature_counts, "trait", "inner")
        .select(
            "product_id",
            "trait",
            F.posexplode(_leave_one_out_counts("counts")).alias("at", "seen"),
        )
        .groupBy("product_id", "seen.candidate")
        .agg(
            F.max(F.when(F.col("trait") == PRIOR_FEATURE, count)).alias("size"),
            F.sum(
                (F.log1p(count / SMOOTHING) * FIXED_POINT_SCALE).cast("bigint")
            ).alias("support"),
            F.count_if(F.col("at") == 0).alias("traits"),
        )
        .groupBy("product_id")
        .agg(
            F.collect_list(F.struct("candidate", "size", "support")).alias(
                "candidates"
            ),
            (F.sum("traits") - 1).alias("known_traits"),
        )
    )
    best = F.get("ranked", 0)
    normalizer = F.aggregate(
        "ranked", F.lit(0.0), lambda acc, x: acc + F.exp(best["cost"] - x["cost"])
    )
    rankings = candidate_stats.select("product_id", _rank_candidates().alias("ranked"))
    return featurized.join(rankings, "product_id", "left").select(
        "product_id",
        F.col("category").alias("known_category"),
        best["candidate"].alias("suggested_category"),
        (1 / normalizer).alias("confidence"),
    )


def _extract_features() -> Column:
    """Extract distinct name tokens (numbers become 0), bucketed price and weight, and flags."""
    name = F.regexp_replace(F.lower(empty_if_null("product_name")), "[0-9]+", "0")
    tokens = F.regexp_extract_all(name, F.lit(r"[\p{L}\p{M}]+|0"), 0)
    attributes = {
        field: F.floor(F.log2(field)).cast("string") for field in ("price", "weight")
    }
    attributes |= {field: F.col(field) for field in BOOLEAN_FIELDS}
    attribute_tokens = [
        F.concat(F.lit(f"{field}="), value) for field, value in attributes.items()
    ]
    return F.array_compact(
        F.array_union(tokens, F.array(F.lit(PRIOR_FEATURE), *attribute_tokens))
    )


def _leave_one_out_counts(counts_col: str) -> Column:
    """Return a feature's counts per category, excluding the current product."""

    def subtract_own_count(entry: Column) -> Column:
        is_own_category = entry["candidate"].eqNullSafe(F.col("category"))
        return entry.withField("count", entry["count"] - is_own_category.cast("int"))

    return F.filter(
        F.transform(counts_col, subtract_own_count), lambda entry: entry["count"] > 0
    )


def _rank_candidates() -> Column:
    """Sort the candidates by ``cost``, their negative log-likelihood, most likely first."""

    def score_candidate(candidate: Column) -> Column:
        log_denominator = F.col("known_traits") * F.log(
            candidate["size"] + 2 * SMOOTHING
        )
        cost = log_denominator - candidate["support"] / FIXED_POINT_SCALE
        return F.struct(cost.alias("cost"), candidate["candidate"].alias("candidate"))

    return F.sort_array(F.transform("candidates", score_candidate))
