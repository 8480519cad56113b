"""Helpers for reading, sampling, deduplicating and filtering document tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelyard.sources.scratch import materialize
from parcelyard.sources.tables import scan_table

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from ``<data_dir>/<name>.parquet``."""
    return scan_table(spark, f"{data_dir.rstrip('/')}/{name}.parquet", SCHEMAS[name])


def sample_texts(documents: DataFrame, candidates: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` rows from ``candidates`` and join in their ``text`` on ``doc_id``.

    ``candidates`` must have one row per id. The rows with the lowest id hashes are selected, so the
    sample is independent of partitioning and the corpus is not shuffled.
    """
    sample_df = candidates.orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    return (
        documents.select("doc_id", "text")
        .join(F.broadcast(sample_df), "doc_id")
        .groupBy(*candidates.columns)
        .agg(F.max("text").alias("text"))
    )


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, size: int
) -> DataFrame:
    """Return ``doc_id``, ``label`` and ``text`` for up to ``size`` documents labelled 0 or 1.

    Null labels and labels with no matching document are ignored. Conflicting labels resolve to 1.
    """
    valid_labels_df = (
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    return sample_texts(documents, valid_labels_df, size)


def deduplicate_texts(df: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate on ``text`` and any ``extra_keys``, keeping the lowest ``doc_id``.

    Only rows with a duplicate hash are grouped, so the rest avoid a shuffle as long as Spark can
    broadcast the duplicate hashes.
    """
    keys = ["text", *extra_keys]
    hashed_df = df.select("doc_id", *keys, F.xxhash64(*keys).alias("hash"))
    duplicate_hashes_df = materialize(
        hashed_df.groupBy("hash").count().filter(F.col("count") > 1).select("hash")
    )
    duplicates_df = hashed_df.join(duplicate_hashes_df, "hash", "left_semi")
    return (
        hashed_df.join(duplicate_hashes_df, "hash", "left_anti")
        .drop("hash")
        .unionByName(duplicates_df.groupBy(*keys).agg(F.min("doc_id").alias("doc_id")))
    )


def pack_row_struct(documents: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and a ``row`` struct of all columns to avoid name collisions."""
    return documents.select("doc_id", "text", F.struct("*").alias("row"))


def filter_by_text(
    documents: DataFrame,
    score_fn: Callable[[str], Column],
    predicate: Callable[[Column], Column],
) -> DataFrame:
    """Return the rows, unchanged, whose ``score_fn`` result on ``text`` satisfies ``predicate``."""
    scored_df = pack_row_struct(documents).select(
        "row", score_fn("text").alias("verdict")
    )
    return scored_df.filter(predicate(F.col("verdict"))).select("row.*")
