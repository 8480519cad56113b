"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "One TWO",
    "one two",
    "É é ß İ ǅ 𝔘 日本語     \x85 \x1c",
    "nul\x00inside and\x00 \x00",
    "\n\nline\n\nline\n \n \nline\r\nline",
    "x" * 5000,
    "a a a a a a a a a a a a",
    "#*$%&|<> 1234 ... !!",
]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row score verdict outcome spans size digest text_hash key owner found position start kept "
    "component_id slot shard label pool ids payload first a.b"
).split()


def generate_words(rng: Random, count: int, vocabulary: int = 5000) -> list[str]:
    """Generate random words from a vocabulary of the given size."""
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def table(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from texts, with sequential ids starting at 0."""
    return create_documents_df(spark, list(enumerate(texts)))


def create_documents_df(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) rows, in at most three partitions."""
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(f"my {name}").alias(name) for name in CONFLICTING_COLUMNS)
    )


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by doc_id, asserting that the ids are unique."""
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}
