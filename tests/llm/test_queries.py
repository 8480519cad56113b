"""The corpus queries on the sample tables: against their SQL, and against held-out labels."""

import os
from hashlib import sha256
from zlib import crc32

import duckdb
import pytest
from sentencepiece import SentencePieceProcessor

from parcelyard.llm import queries, statements
from parcelyard.llm.quality import fit_quality_model, score_quality
from parcelyard.llm.tables import SCHEMAS, read_table
from tests.llm.corpus import collect_by_id
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.tables import read_stored_rows


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.benchmark_contamination, statements.BENCHMARK_CONTAMINATION_SQL),
        (queries.archived_pages, statements.ARCHIVED_PAGES_SQL),
        (queries.near_duplicate_classes, statements.NEAR_DUPLICATE_CLUSTERS_SQL),
        (queries.spelling_variants, statements.SPELLING_VARIANTS_SQL),
        (queries.infilling_examples, statements.INFILLING_EXAMPLES_SQL),
    ],
    ids=["contamination", "archives", "near duplicates", "spellings", "infilling"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(statement)
        result_df = query(spark, sample_dir)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())


def test_round_trips_match_sentencepiece_library(spark, sample_dir):
    model_path = os.path.join(
        os.environ["TOKENIZER_DIR"], queries.SENTENCEPIECE_MODEL_FILE
    )
    processor = SentencePieceProcessor(model_file=model_path)
    expected = []
    for document in read_stored_rows(sample_dir, "documents"):
        ids = processor.encode(document["text"] or "")
        texts = ",".join(map(str, ids)), processor.decode(ids)
        digests = [sha256(text.encode()).hexdigest() for text in texts]
        expected.append((document["doc_id"], len(ids), *digests))
    assert_same_rows(queries.sentencepiece_round_trips(spark, sample_dir), expected)


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    results = collect_by_id(queries.document_languages(spark, sample_dir))
    documents = read_stored_rows(sample_dir, "documents")
    assert all(
        row.held_out == (crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, row in results.items()
    )
    test_docs = [doc for doc in documents if results[doc["doc_id"]].held_out]
    correct = [
        doc for doc in test_docs if results[doc["doc_id"]].lang_pred == doc["lang"]
    ]
    assert len(results) == len(documents) and len(correct) >= 0.98 * len(test_docs)


def test_toxicity_f1_score_on_held_out_labels(spark, sample_dir):
    results = collect_by_id(queries.toxicity_scores(spark, sample_dir))
    assert all(
        row.held_out == (crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, row in results.items()
    )
    train_ids = collect_tuples(
        queries.toxicity_training_labels(spark, sample_dir), "doc_id"
    )
    assert not any(results[doc_id].held_out for (doc_id,) in train_ids)
    test_labels = [
        row
        for row in read_stored_rows(sample_dir, "labels")
        if results[row["doc_id"]].held_out
    ]
    toxic_ids = {row["doc_id"] for row in test_labels if row["toxic"]}
    predicted_ids = {
        row["doc_id"] for row in test_labels if results[row["doc_id"]].predicted
    }
    assert 2 * len(toxic_ids & predicted_ids) >= 0.75 * (
        len(toxic_ids) + len(predicted_ids)
    )


@pytest.mark.parametrize(
    "held_out", [False, True], ids=["all labels", "held-out labels"]
)
def test_quality_accuracy_on_documents_passing_base_rules(spark, sample_dir, held_out):
    labels = read_stored_rows(sample_dir, "labels")
    if held_out:
        documents_df = read_table(spark, sample_dir, "documents")
        train_labels_df = read_table(spark, sample_dir, "labels").filter(
            "doc_id % 4 > 0"
        )
        results = collect_by_id(
            score_quality(
                documents_df, fit_quality_model(documents_df, train_labels_df)
            )
        )
        labels = [row for row in labels if row["doc_id"] % 4 == 0]
    else:
        results = collect_by_id(queries.quality_scores(spark, sample_dir))
    evaluated = [row for row in labels if not results[row["doc_id"]].base_failed]
    correct = [
        row for row in evaluated if results[row["doc_id"]].kept == row["quality"]
    ]
    assert len(correct) >= 0.98 * len(evaluated)
