"""Vectorized word tokenization and hashing for batches of texts."""

from __future__ import annotations

import string
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import xxhash

from parcelyard.llm.arrays import mix64, sizes_to_offsets

WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(
    code for code in range(128) if chr(code) not in string.ascii_letters + string.digits
)

# The mask at index n keeps the first n bytes of a little-endian 64-bit integer.
PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


class TokenizedTexts:
    """UTF-8 texts tokenized into one flat word sequence; a word is a run of non-separator bytes.

    ``data`` concatenates the texts, each preceded by a newline, and ``starts`` and ``ends`` are the
    words' byte offsets in it. Text ``i`` spans word indices ``first[i]:first[i + 1]``.
    """

    def __init__(
        self,
        texts: Sequence[bytes],
        separators: bytes = WHITESPACE,
        lower: bool = False,
    ):
        # Pad the buffer so an 8-byte read from the start of any word stays in bounds.
        data = b"\n".join([b"", *texts, b"\n" * 8])
        self.data = data.lower() if lower else data
        self.bytes = np.frombuffer(self.data, np.uint8)
        self.text_starts = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
        self._in_word = ~self.is_byte_in(separators)
        boundaries = np.flatnonzero(self._in_word[1:] != self._in_word[:-1]) + 1
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.sizes = self.ends - self.starts
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts)

    def is_byte_in(self, values: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes in ``data`` that are in ``values``."""
        table = bytes(code in values for code in range(256))
        return np.frombuffer(self.data.translate(table), bool)

    def count_bytes(self, values: bytes) -> np.ndarray:
        """Count each text's bytes that are in ``values``, which must not contain a newline."""
        offsets = np.flatnonzero(self.is_byte_in(values))
        return np.diff(np.searchsorted(offsets, self.text_starts))

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def as_arrow(self) -> pa.LargeBinaryArray:
        """Return the words as an Arrow array."""
        buffers = [sizes_to_offsets(self.sizes), self.bytes[self._in_word]]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, *map(pa.py_buffer, buffers)]
        )

    def numbered(self) -> tuple[np.ndarray, pa.LargeBinaryArray]:
        """Dictionary-encode the words, returning their indices and the vocabulary."""
        encoded = self.as_arrow().dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary

    def heads(self) -> np.ndarray:
        """Return each word's prefix of up to eight bytes, packed into an integer."""
        return self._read(self.starts, self.sizes)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        hashes = mix64(mix64(self.sizes) ^ self.heads())
        remaining = np.arange(len(self))
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = remaining[self.sizes[remaining] > offset]
            chunks = self._read(
                self.starts[remaining] + offset, self.sizes[remaining] - offset
            )
            hashes[remaining] = mix64(hashes[remaining] ^ chunks)
        for i in remaining[self.sizes[remaining] > _LONG_WORD_BYTES]:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes

    def without(self, text_index: int, spans: Iterable[tuple[int, int]]) -> bytes:
        """Return a text with the given sorted word spans removed, keeping the separators around them."""
        segments = []
        position = self.text_starts[text_index]
        first_word = self.first[text_index]
        for start, end in spans:
            segments.append(self.data[position : self.starts[first_word + start]])
            position = self.ends[first_word + end - 1]
        return b"".join(
            [*segments, self.data[position : self.text_starts[text_index + 1] - 1]]
        )

    def _read(self, offsets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        strided_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        return strided_view[offsets] & PREFIX_MASKS[np.minimum(sizes, 8)]
