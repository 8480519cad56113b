"""Queries that run the corpus operators with production settings on full tables in a directory."""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelyard.llm import (
    decontamination,
    fill_in_middle,
    jaccard_join,
    languages,
    licenses,
    packing,
    passage_dedup,
    quality,
    sentence_pieces,
    sharding,
    spelling,
    toxicity,
    warc,
)
from parcelyard.llm.piece_model import SentencePieceModel
from parcelyard.llm.tables import read_table
from parcelyard.sources.scratch import new_scratch_path

# The test fold held out from each model's training data, as (fold index, number of folds).
TOXICITY_HOLDOUT_FOLD = (2, 4)
LANGUAGE_HOLDOUT_FOLD = (1, 3)
NUM_SHARDS = 64
TOKENIZER_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
EOS_TOKEN_ID = 2
# The pages table has no capture time. Using a fixed one keeps the archives reproducible.
CAPTURE_TIME = datetime(1970, 1, 1, tzinfo=UTC)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality filter."""
    documents = read_table(spark, data_dir, "documents")
    model = quality.fit_quality_model(documents, read_table(spark, data_dir, "labels"))
    return quality.score_quality(documents, model)


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long passages that occur in an earlier document and report the removed spans."""
    return passage_dedup.dedup_report(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a quarter of the labels from training."""
    documents = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity_model(
        documents, toxicity_training_labels(spark, data_dir)
    )
    return toxicity.score_toxicity(documents, model).select(
        "doc_id",
        in_fold(*TOXICITY_HOLDOUT_FOLD).alias("held_out"),
        "score",
        "predicted",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences whose notice or text appears in each document."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its assigned shard."""
    documents = read_table(spark, data_dir, "documents")
    return sharding.assign_shards(documents, sharding.shard_names(NUM_SHARDS))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, with a count and digest of the matched items."""
    report = decontamination.find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def sequence_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed sequences and its token id checksum."""
    chunks = tokenised_pieces(read_table(spark, data_dir, "documents"))
    return packing.pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return the page index."""
    archive_dir = new_scratch_path(spark)
    manifest = warc.write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, CAPTURE_TIME
    )
    return warc.page_index(warc.read_archives(manifest, archive_dir)).drop(
        "file_name", "offset"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's class of near duplicates, by five-word shingles and a Jaccard of 0.8."""
    return jaccard_join.near_duplicate_classes(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and spans, holding out a third of them from training."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(*LANGUAGE_HOLDOUT_FOLD)
    model = languages.fit_language_model(documents.filter(~is_held_out))
    return languages.identify_languages(documents, model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def sentencepiece_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    model = SentencePieceModel.load(
        _tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    )
    return sentence_pieces.round_trip(
        read_table(spark, data_dir, "documents"), model
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word in the corpus to the more frequent spelling it is likely a variant of."""
    documents = read_table(spark, data_dir, "documents")
    return spelling.group_variants(spelling.extract_words(documents))


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle layout and digests of its output and restored text."""
    examples = fill_in_middle.apply_fim(read_table(spark, data_dir, "documents"))
    restored = fill_in_middle.restored(F.col("output"), F.col("form"))
    digests = {
        "output_sha256": F.sha2("output", 256),
        "restored_sha256": F.sha2(restored, 256),
    }
    return examples.withColumns(digests).drop("output")


def toxicity_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels outside the toxicity holdout fold."""
    return read_table(spark, data_dir, "labels").filter(
        ~in_fold(*TOXICITY_HOLDOUT_FOLD)
    )


def tokenised_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode documents into chunks of token ids using the production tokenizer.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = _tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    return packing.tokenize_and_chunk(documents, tokenizer_file, EOS_TOKEN_ID)


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a row's ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _tokenizer_path(file_name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)
