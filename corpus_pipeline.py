"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the previous stage's output and the directory of the corpus tables. All stages but
the last return documents; the last returns chunks of token ids, each with its position in a
sequence, which ``packing.assemble_sequences`` can assemble.

No stage truncates long texts, and empty input produces empty output. The first four stages pass all
other columns through, including nulls and regardless of column name; the last ignores them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelyard.llm import (
    decontamination,
    jaccard_join,
    packing,
    passage_dedup,
    queries,
    toxicity,
)
from parcelyard.llm.tables import read_table
from parcelyard.sources.scratch import keeps_only_result

# These chunks include their token ids (up to 4 kB each), so use a smaller pool per task than usual.
PACKING_POOL_SIZE = 8_000


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the toxicity classifier on the documents and drop those classified as toxic.

    Null and empty texts are kept, as are non-toxic rows with a null id. Duplicate rows get the same
    prediction, and a score exactly at the threshold counts as toxic.
    """
    model = toxicity.fit_toxicity_model(
        docs, queries.toxicity_training_labels(spark, sf_dir)
    )
    return toxicity.drop_toxic_documents(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of every group of near duplicates.

    The smallest id is first, and a similarity of exactly 0.8 links. Null and empty texts link with
    nothing and stay. Of repeated rows one stays, and of rows with a null id one for each text.
    """
    return jaccard_join.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long duplicate passages from all but the first document that contains them.

    Documents are ordered by id, and any that lose all their words are dropped. Null and empty texts
    are unchanged. ``n_chars`` is recomputed, and is null for a null text.
    """
    return _with_char_count(passage_dedup.remove_repeated_passages(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by the benchmark and remove smaller overlaps from the rest.

    The 5% coverage threshold is inclusive. Null and empty texts are kept, duplicate rows are
    treated identically, and ids are ignored. ``n_chars`` is recomputed.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _with_char_count(decontamination.decontaminate(docs, benchmark))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and assign each chunk a position in a training sequence.

    A null or empty text yields one chunk containing only the end token id. Every row is packed,
    including duplicates and rows with a null id.
    """
    return packing.pack_pieces(
        queries.tokenised_pieces(docs), pool_pieces=PACKING_POOL_SIZE
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


@keeps_only_result
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = keeps_only_result(stage)(spark, docs, sf_dir)
    return docs


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))
