"""Test that sequence packing preserves token IDs, respects capacity limits and wastes little space."""

import json
import os
from collections import defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from parcelyard.llm.best_fit import PackingConstraints, pack_best_fit
from parcelyard.llm.packing import assemble_sequences, tokenize_and_chunk, pack_pieces
from parcelyard.llm.queries import TOKENIZER_FILE
from parcelyard.llm.tokens import ChunkEncoder, Encoder, select_encoder_class
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_words,
    create_documents_df,
    table,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, get_executed_plan, collect_tuples

FRAGMENTS = [
    *"aZ7 \n\t'.é\xa0　字",
    "'s",
    "'ll",
    "the",
    "  ",
    "\n\n",
    "<|endoftext|>",
    "<|",
]

edge_case_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)


@pytest.fixture(scope="module")
def tokenizer_file():
    return str(Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE)


@pytest.fixture(scope="module")
def tokenize(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return ChunkEncoder(Path(tokenizer_file).read_text())


def pack_sequentially(lengths, constraints):
    residuals, placements = [], {}
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        demand = np.array([lengths[piece], 1, lengths[piece] ** 2])
        feasible_bins = [
            i for i, residual in enumerate(residuals) if (residual >= demand).all()
        ]
        if not feasible_bins:
            feasible_bins, residuals = [len(residuals)], [
                *residuals,
                constraints.capacity,
            ]
        best_bin = min(
            feasible_bins,
            key=lambda i: constraints.misfit(demand, residuals[i][:, None])[0],
        )
        placements[piece] = best_bin, constraints.tokens - residuals[best_bin][0]
        residuals[best_bin] = residuals[best_bin] - demand
    return [placements[piece] for piece in range(len(lengths))]


@settings(max_examples=1500, deadline=None)
@given(st.lists(edge_case_texts, min_size=1, max_size=4))
def test_chunked_encoding_matches_full_text_encoding(encoder, tokenize, texts):
    ids, counts = encoder.encode([text.encode() for text in texts])
    ids_by_text = np.split(ids, np.cumsum(counts)[:-1])
    assert [text_ids.tolist() for text_ids in ids_by_text] == list(map(tokenize, texts))


def test_other_tokenizers_fall_back_to_full_text_encoding(tokenizer_file):
    config = json.loads(Path(tokenizer_file).read_text())
    assert select_encoder_class(json.dumps(config)) is ChunkEncoder
    config["pre_tokenizer"]["add_prefix_space"] = True
    modified_json = json.dumps(config)
    assert select_encoder_class(modified_json) is Encoder
    ids, _ = Encoder(modified_json).encode([b"Well, well.", b""])
    assert ids.tolist() == Tokenizer.from_str(modified_json).encode("Well, well.").ids


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 12), max_size=40),
    st.builds(
        PackingConstraints,
        tokens=st.just(20),
        documents=st.sampled_from([None, 1, 3]),
        attention=st.sampled_from([None, 150]),
        weights=st.sampled_from([(1, 0, 0), (1, 1, 1), (0.1, 2, 0.5)]),
        measure=st.sampled_from(["dot", "norm"]),
    ),
)
def test_batched_best_fit_matches_sequential_packing(lengths, constraints):
    assert list(
        zip(*pack_best_fit(np.array(lengths, int), constraints))
    ) == pack_sequentially(lengths, constraints)


@pytest.mark.parametrize(
    "rules, bins",
    [
        (PackingConstraints(10), [0, 0, 0, 0]),
        (PackingConstraints(10, documents=3), [0, 0, 0, 1]),
        (PackingConstraints(10, attention=27), [0, 1, 0, 0]),
    ],
)
def test_exceeding_any_capacity_limit_starts_new_sequence(rules, bins):
    assert pack_best_fit(np.array([5, 3, 1, 1]), rules)[0].tolist() == bins


def test_documents_can_be_reconstructed_from_packed_sequences(
    spark, tokenizer_file, tokenize
):
    rng = Random(1)
    constraints = PackingConstraints(tokens=64)
    texts = [" ".join(generate_words(rng, rng.randrange(40))) for _ in range(1500)]
    texts += [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        " ".join(generate_words(rng, 20_000)),
    ]
    pieces_df = tokenize_and_chunk(
        with_conflicting_columns(table(spark, texts)), tokenizer_file, 2, constraints
    )
    packed_df = pack_pieces(pieces_df, constraints, pool_pieces=1000)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }

    reconstructed = defaultdict(list)
    for piece in sorted(packed_df.collect()):
        assert piece.start == len(reconstructed[piece.doc_id])
        assert piece.piece == 0 or piece.length == 64
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")
        reconstructed[piece.doc_id] += ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    assert list(reconstructed.values()) == [[*tokenize(text), 2] for text in texts]
    sizes = [sum(row.lengths) for row in sequences.values()]
    assert max(sizes) == 64 and len(sizes) <= 1.01 * sum(sizes) / 64
    assert_same_rows(
        pack_pieces(pieces_df.repartition(5), constraints, pool_pieces=1000), packed_df
    )


def test_packs_one_pool_per_partition_without_extra_shuffle(spark):
    pieces_df = spark.range(11_999).selectExpr(
        "7L AS doc_id", "id AS piece", "1 + id % 900 AS length"
    )
    packed_df = pack_pieces(pieces_df, pool_pieces=1000)
    partition_sizes = [
        size for _, size in packed_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 12 and max(partition_sizes) < 1150
    assert "hashpartitioning" not in get_executed_plan(packed_df)


def test_packs_rows_with_duplicate_and_null_ids(spark, tokenizer_file):
    rows = [(1, "a"), (1, "a"), (None, "b"), (None, None)]
    pieces_df = tokenize_and_chunk(
        create_documents_df(spark, rows), tokenizer_file, 2
    ).drop("ids", "start")
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df).selectExpr("*", "-1 AS offset")
    )
    expected = [(1, 0, 0), (1, 0, 2), (None, 0, 4), (None, 0, 6)]
    assert_same_rows(packed_df.select("doc_id", "sequence_id", "offset"), expected)
    assert (
        collect_tuples(
            pack_pieces(tokenize_and_chunk(table(spark, []), tokenizer_file, 2))
        )
        == []
    )
