"""Test encoding and decoding against the sentencepiece library with real and synthetic models."""

import os
import struct
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from parcelyard.llm import prefix_table, sentence_pieces
from parcelyard.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    UNKNOWN,
    SentencePieceModel,
)
from parcelyard.llm.prefix_table import PrefixTable
from parcelyard.llm.queries import SENTENCEPIECE_MODEL_FILE
from parcelyard.llm.sentence_pieces import Decoder, Encoder, decode_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_words,
    create_documents_df,
    table,
    with_conflicting_columns,
)
from tests.support.compare import get_physical_plan, collect_tuples

FRAGMENTS = [
    " ",
    "   ",
    "▁",
    "the",
    "ing",
    "a",
    "<s>",
    "<0x41>",
    "\r",
    "\n",
    "\x00",
    "é",
    "𝔘",
]

any_text = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join)


@pytest.fixture(scope="module")
def content():
    return Path(os.environ["TOKENIZER_DIR"], SENTENCEPIECE_MODEL_FILE).read_bytes()


@pytest.fixture(scope="module")
def model(content):
    return SentencePieceModel.parse(content)


@pytest.fixture(scope="module")
def library(content):
    return SentencePieceProcessor(model_proto=content)


@pytest.fixture(scope="module")
def encoder(model):
    return Encoder(model)


@pytest.fixture(scope="module")
def decoder(model):
    return Decoder(model)


def build_test_model(
    scores, add_dummy_prefix=True, model_type=2, squeezes_spaces=False
):
    """Return a serialized SentencePiece model protobuf containing the given pieces."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    return b"".join(
        [
            encode_piece("<unk>", 0, UNKNOWN),
            encode_piece("<s>", 0, CONTROL),
            *(encode_piece(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256)),
            *(encode_piece(text, score, NORMAL) for text, score in scores.items()),
            encode_field(2, bytes([0x18, model_type, 0x98, 0x02, 1])),
            encode_field(3, bytes([0x18, add_dummy_prefix, 0x20, squeezes_spaces])),
        ]
    )


@settings(max_examples=500, deadline=None)
@given(st.lists(any_text, max_size=4))
def test_encode_matches_library_for_arbitrary_text(encoder, library, texts):
    ids = encoder.encode([text.encode() for text in texts])
    assert ids.to_pylist() == list(map(library.encode, texts))


@settings(deadline=None)
@given(st.binary(max_size=12))
def test_encode_matches_library_for_invalid_utf8(encoder, library, raw_bytes):
    assert encoder.encode([raw_bytes]).to_pylist() == [library.encode(raw_bytes)]


def test_encode_matches_library_for_repeated_spaces_and_concatenated_pieces(
    encoder, library, model
):
    rng = Random(1)
    pieces = list(model.ids_of(NORMAL))
    texts = [
        f"{word}{' ' * count}{word}"
        for count in range(70)
        for word in ("", "the", "\r")
    ]
    texts += ["".join(rng.choices(pieces, k=6)) for _ in range(5000)]
    assert encoder.encode(
        [text.encode() for text in texts]
    ).to_pylist() == library.encode(texts)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.integers(0, 300) | st.sampled_from([1, 172, 198, 28705, 31999]), max_size=8
    )
)
def test_decode_matches_library_for_arbitrary_ids(decoder, library, ids):
    assert decoder.decode(pa.array([ids], pa.list_(pa.int32()))) == [
        library.decode(ids)
    ]


@settings(max_examples=400, deadline=None)
@given(
    st.dictionaries(
        st.text("ab▁", min_size=2, max_size=4), st.integers(-4, 0), min_size=8
    ),
    st.booleans(),
    st.lists(st.text("aabb c", max_size=25), min_size=5, max_size=5),
)
def test_handles_tied_unordered_and_unreachable_merges(scores, add_dummy_prefix, texts):
    model_proto = build_test_model(
        {**dict.fromkeys("ab▁", 0), **scores}, add_dummy_prefix
    )
    model = SentencePieceModel.parse(model_proto)
    library = SentencePieceProcessor(model_proto=model_proto)
    ids = Encoder(model).encode([text.encode() for text in texts])
    assert ids.to_pylist() == list(map(library.encode, texts))
    assert Decoder(model).decode(ids) == texts


def test_prefix_table_returns_last_token_of_each_prefix():
    lookup = PrefixTable({"a": 0, "b": 0, "c": 0, "bc": -1, "ab": -2})
    assert lookup.last_tokens("abc?ab") == ["a", "ab", "bc", "", "a", "ab"]
    assert lookup.split("abc?ab") == ["a", "bc", "?", "ab"]
    assert lookup.are_compatible("a", "bc") and not lookup.are_compatible("ab", "c")


def test_cache_eviction_does_not_change_encoding(model, library, monkeypatch):
    monkeypatch.setattr(sentence_pieces, "REMEMBERED_BYTES", 2000)
    monkeypatch.setattr(prefix_table, "REMEMBERED_PAIRS", 7)
    encoder = Encoder(model)
    text = Path(__file__).read_text()
    for _ in range(2):
        assert encoder.encode([text.encode()]).to_pylist() == [library.encode(text)]


@pytest.mark.parametrize(
    "content, complaint",
    [
        (build_test_model({"a": 0}, model_type=1), "not of the merge type"),
        (build_test_model({"a": 0}, squeezes_spaces=True), "removes spaces"),
        (build_test_model({"a": 0, "ab": 0}), "unknown characters"),
        (build_test_model({"a": 0})[:-2], "cut off"),
    ],
    ids=["unigram", "lossy", "incomplete", "cut off"],
)
def test_rejects_unsupported_or_malformed_models(content, complaint):
    with pytest.raises(ValueError, match=complaint):
        SentencePieceModel.parse(content)


def test_edge_case_rows_round_trip_without_shuffle(spark, model, library):
    long_texts = [" ".join(generate_words(Random(2), 200_000)), "ab" * 100_000]
    rows = [*enumerate([*EDGE_CASE_TEXTS, *long_texts]), (3, "one"), (None, "no id")]
    documents_df = with_conflicting_columns(create_documents_df(spark, rows))
    expected = [
        (doc_id, library.encode(text or ""), text or "") for doc_id, text in rows
    ]

    encoded_df = sentence_pieces.encode_documents(documents_df, model)
    assert collect_tuples(sentence_pieces.round_trip(documents_df, model)) == expected
    assert collect_tuples(encoded_df) == [row[:2] for row in expected]
    assert collect_tuples(decode_documents(encoded_df, model)) == [
        row[::2] for row in expected
    ]
    assert "Exchange" not in get_physical_plan(encoded_df)


def test_handles_null_ids_out_of_range_ids_and_empty_input(spark, model, library):
    rows = [(1, None), (2, []), (3, [None, -1, 32_000])]
    encoded_df = spark.createDataFrame(rows, "doc_id long, ids array<int>")
    unknown_text = library.decode([0, 0, 0])
    assert collect_tuples(decode_documents(encoded_df, model)) == [
        (1, ""),
        (2, ""),
        (3, unknown_text),
    ]
    assert collect_tuples(decode_documents(encoded_df.limit(0), model)) == []
    assert collect_tuples(sentence_pieces.round_trip(table(spark, []), model)) == []
