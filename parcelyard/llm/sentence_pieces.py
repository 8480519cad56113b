"""SentencePiece encoding and decoding that exactly matches the ``sentencepiece`` library.

The model is serialized with each task and documents are processed within their partitions, with no
shuffle or collect. No BOS or EOS tokens are added, and subword sampling is not used.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from parcelyard.llm.arrays import sizes_to_offsets, concat_ranges
from parcelyard.llm.batches import (
    arrow_schema,
    to_list_array,
    iter_text_chunks,
    to_record_batch,
)
from parcelyard.llm.piece_model import (
    CONTROL,
    NORMAL,
    SPACE_MARKER,
    UNKNOWN,
    SentencePieceModel,
)
from parcelyard.llm.prefix_table import PrefixTable

# The word cache is cleared once it exceeds this size, including Python's per-entry overhead.
REMEMBERED_BYTES = 64 << 20
_BYTES_PER_ENTRY = 140

_CONTINUATION_BYTES = slice(0x80, 0xC0)
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode_documents(documents: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Return the ``doc_id`` and token ``ids`` of each row, without truncating the text.

    Null or empty text yields no ids. Out-of-vocabulary characters use byte fallback, and each
    invalid UTF-8 byte is treated as U+FFFD. Ties between merge scores go to the leftmost merge.
    Duplicate rows and null document ids are preserved, empty input returns no rows, and all other
    columns are ignored regardless of their names.
    """
    return _run_tokenizer(documents, model, "doc_id long, ids array<int>")


def decode_documents(encoded_df: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Return the ``doc_id`` of each row and the ``text`` decoded from its ``ids``.

    A null or empty list decodes to ``''``. Control tokens produce no text, and null or
    out-of-vocabulary ids decode as the unknown piece. Rows and extra columns are handled as in
    ``encode_documents``.
    """
    output_schema = arrow_schema(schema := "doc_id long, text string")

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(model)
        for batch in batches:
            texts = decoder.decode(batch["ids"])
            yield to_record_batch(
                {"doc_id": batch["doc_id"], "text": texts}, output_schema
            )

    return encoded_df.select("doc_id", "ids").mapInArrow(decode_batches, schema)


def round_trip(documents: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Encode as in ``encode_documents`` and add the ``decoded`` text in the same pass.

    The decoded text is what a model trained on the ids sees. It differs from the original only for
    invalid UTF-8 and for U+2581, which decodes to a space.
    """
    return _run_tokenizer(
        documents, model, "doc_id long, ids array<int>, decoded string"
    )


class Encoder:
    """Encodes texts as token ids.

    A token cannot span two bytes that are never adjacent in any piece. Texts are split into words
    at these boundaries, and the prefix table is computed only for words that are not yet cached.
    """

    def __init__(self, model: SentencePieceModel):
        self._ids = {
            _restore_spaces(piece): idx for piece, idx in model.ids_of(NORMAL).items()
        }
        self._table = PrefixTable(
            {piece: model.scores[idx] for piece, idx in self._ids.items()}
        )
        self._byte_ids = model.byte_ids()
        self._lead = b" " * model.adds_space
        self._parts_words = np.ones((256, 256), bool)
        self._parts_words[:, _CONTINUATION_BYTES] = False
        for pair in {pair for piece in self._ids for pair in pairwise(piece.encode())}:
            self._parts_words[pair] = False
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        """Return the token ids of each UTF-8 text."""
        words, text_offsets = self._words(texts)
        dict_array = words.dictionary_encode()
        get_cached = self._known.get
        packed = [
            get_cached(word) or self._learn(word)
            for word in dict_array.dictionary.to_numpy(False)
        ]
        offsets = sizes_to_offsets(list(map(len, packed))) // 4
        indices = dict_array.indices.to_numpy()
        starts = offsets[indices]
        sizes = np.diff(offsets)[indices]
        ids = np.frombuffer(b"".join(packed), np.int32)[concat_ranges(starts, sizes)]
        return to_list_array(np.diff(sizes_to_offsets(sizes)[text_offsets]), ids)

    def _words(self, texts: list[bytes]) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """Return the words of all texts and the index of each text's first word."""
        texts = [
            text and self._lead + text.replace(SPACE_MARKER.encode(), b" ")
            for text in texts
        ]
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_starts = sizes_to_offsets(list(map(len, texts)))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._parts_words.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
        return words, np.searchsorted(boundaries, text_starts)

    def _learn(self, word: bytes) -> bytes:
        ids = array("i")
        for token in self._table.split(_decode_utf8_lossy(word)):
            if token in self._ids:
                ids.append(self._ids[token])
            else:
                ids.extend(self._byte_ids[byte] for byte in token.encode())
        if self._known_bytes > REMEMBERED_BYTES:
            self._known.clear()
            self._known_bytes = 0
        packed = self._known[word] = ids.tobytes()
        self._known_bytes += len(word) + len(packed) + _BYTES_PER_ENTRY
        return packed


class Decoder:
    """Decodes lists of token ids into text."""

    def __init__(self, model: SentencePieceModel):
        self._unknown = model.kinds.index(UNKNOWN)
        texts = {
            idx: _restore_spaces(piece).encode()
            for piece, idx in model.ids_of(NORMAL).items()
        }
        self._space_is_added = {
            idx
            for idx, text in texts.items()
            if model.adds_space and text.startswith(b" ")
        }
        texts |= {idx: bytes([byte]) for byte, idx in enumerate(model.byte_ids())}
        texts[self._unknown] = model.unknown_text.encode()
        self._texts = pa.array(
            [texts.get(idx, b"") for idx in range(len(model.pieces))]
        )
        self._is_control = np.array(model.kinds) == CONTROL

    def decode(self, rows: pa.ListArray) -> list[str]:
        """Return the decoded text for each list of token ids."""
        id_arrays = (row.values for row in rows)
        return [
            self._text_of(ids.fill_null(-1).to_numpy()) if ids else ""
            for ids in id_arrays
        ]

    def _text_of(self, ids: np.ndarray) -> str:
        ids = np.where((ids >= 0) & (ids < len(self._texts)), ids, self._unknown)
        is_control = self._is_control[ids]
        # Split at control tokens so that bytes on either side do not combine into one character.
        offsets = np.array([0, *np.flatnonzero(is_control), len(ids)], np.int32)
        segments = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._texts.take(ids)), b""
        )
        text = "".join(map(_decode_utf8_lossy, segments.to_pylist()))
        return text[1:] if ids[is_control.argmin()] in self._space_is_added else text


def _run_tokenizer(
    documents: DataFrame, model: SentencePieceModel, schema: str
) -> DataFrame:
    output_schema = arrow_schema(schema)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = Encoder(model), Decoder(model)
        for texts, chunk in iter_text_chunks(batches):
            columns = {"doc_id": chunk["doc_id"], "ids": encoder.encode(texts)}
            if "decoded" in output_schema.names:
                columns["decoded"] = decoder.decode(columns["ids"])
            yield to_record_batch(columns, output_schema)

    return documents.select("doc_id", "text").mapInArrow(tokenize_batches, schema)


def _restore_spaces(piece: str) -> str:
    return piece.replace(SPACE_MARKER, " ")


def _decode_utf8_lossy(text: bytes) -> str:
    """Decode UTF-8, replacing each individual invalid byte with U+FFFD."""
    try:
        return text.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub("�", text.decode(errors="surrogateescape"))
