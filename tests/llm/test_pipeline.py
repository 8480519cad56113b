"""End-to-end tests for every stage of the corpus pipeline. The toxic text is synthetic."""

from pathlib import Path
from random import Random
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from parcelyard.llm.tables import SCHEMAS
from parcelyard.sources.scratch import scratch_scope, get_checkpoint_dir, materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_words,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_tuples

pytestmark = pytest.mark.usefixtures("quick_plans")


def write_input_tables(spark, input_dir, **rows_by_table):
    for name, schema in SCHEMAS.items():
        df = spark.createDataFrame(rows_by_table.get(name, []), schema)
        df.coalesce(2).write.parquet(f"{input_dir}/{name}.parquet")
    return str(input_dir)


def test_each_stage_removes_only_its_target_content(spark, tmp_path, monkeypatch):
    rng = Random(1)
    passage, benchmark_text, *clean_texts = (
        " ".join(generate_words(rng, n)) for n in [60, 20, *[500] * 60]
    )
    texts = {
        **dict(enumerate([*clean_texts, None, ""])),
        **{100 + n: f"w{n} you stupid worthless scum" for n in range(10)},
        200: clean_texts[0],
        201: f"{clean_texts[1]} and more",
        2: f"{clean_texts[2]} {passage}",
        3: f"{clean_texts[3]} {passage}",
        4: f"{clean_texts[4]} {benchmark_text}",
        300: benchmark_text,
    }
    input_dir = write_input_tables(
        spark,
        tmp_path,
        documents=[
            (doc_id, text, None, "web", len(text or ""))
            for doc_id, text in texts.items()
        ],
        labels=[(doc_id, 1, int(100 <= doc_id < 110)) for doc_id in texts],
        benchmark=[(1, benchmark_text)],
    )
    stage_inputs = []

    def spy_on(stage):
        def wrapper(spark, docs, data_dir):
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
            assert all(
                (row.n_chars or 0) == len(row.text or "") for row in docs.collect()
            )
            stage_inputs.append(dict(collect_tuples(docs, "doc_id", "text")))
            return stage(spark, docs, data_dir)

        return wrapper

    stages = [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    checkpoint_dir = Path(urlparse(get_checkpoint_dir(spark)).path)
    existing_paths = set(checkpoint_dir.rglob("parcelyard-*"))
    with scratch_scope():
        packed_ids = {
            doc_id
            for (doc_id,) in collect_tuples(
                corpus_pipeline.run(spark, input_dir), "doc_id"
            )
        }
    assert set(checkpoint_dir.rglob("parcelyard-*")) == existing_paths

    changes = [
        {
            doc_id: after.get(doc_id, "dropped")
            for doc_id in before
            if after.get(doc_id, "dropped") != before[doc_id]
        }
        for before, after in zip(stage_inputs, stage_inputs[1:])
    ]
    assert changes == [
        dict.fromkeys(range(100, 110), "dropped"),
        {200: "dropped", 201: "dropped"},
        {3: f"{clean_texts[3]} "},
        {4: f"{clean_texts[4]} ", 300: "dropped"},
    ]
    assert packed_ids == set(stage_inputs[-1])


def test_stages_preserve_edge_case_rows_and_extra_columns(spark, tmp_path):
    long_text = " ".join(generate_words(Random(2), 100_000))
    rows = [
        *enumerate([*EDGE_CASE_TEXTS[:4], *EDGE_CASE_TEXTS[5:], long_text]),
        (None, "no id"),
    ]
    input_dir = write_input_tables(
        spark, tmp_path, benchmark=[(None, None), (1, "in no document")]
    )
    documents_df = with_conflicting_columns(
        create_documents_df(spark, [*rows, rows[0], rows[3]])
    )
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        documents_df = materialize(stage(spark, documents_df, input_dir))
    assert_same_rows(
        documents_df.drop("n_chars"),
        with_conflicting_columns(create_documents_df(spark, rows)),
    )
    first_pieces_df = (
        pack_stage(spark, documents_df, input_dir).filter("piece = 0").select("doc_id")
    )
    assert_same_rows(first_pieces_df, documents_df.select("doc_id"))


def test_empty_tables_produce_no_sequences(spark, tmp_path):
    assert (
        collect_tuples(corpus_pipeline.run(spark, write_input_tables(spark, tmp_path)))
        == []
    )
