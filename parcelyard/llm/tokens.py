"""Batch encoding of texts to token ids, using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import json
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from parcelyard.llm.arrays import sizes_to_offsets, concat_ranges

# The chunk cache is cleared once it exceeds this many bytes.
REMEMBERED_BYTES = 16 << 20
_CHUNKS_PER_CALL = 1024

_IS_ALPHANUMERIC = np.isin(
    np.arange(256), list((string.ascii_letters + string.digits).encode())
)
_IS_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))


class Encoder:
    """Encodes texts to token ids without adding special tokens, truncating or padding."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        ids = [self._ids_of([text.decode(errors="replace")]) for text in texts]
        return np.concatenate(ids), np.array([len(text_ids) for text_ids in ids])

    def _ids_of(self, segments: list[str]) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [segments], is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)


class ChunkEncoder(Encoder):
    """Caching encoder for plain byte-level tokenizers: the same ids, several times faster.

    These tokenizers have boundaries that no token crosses, regardless of the wider context. Texts
    are split into chunks at those boundaries, and only uncached chunks are tokenized. A text that
    contains an added token is not split.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        # Disable the model's own cache: it would never be hit, and would outlive this encoder.
        self._tokenizer.model._resize_cache(0)
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        self._added = [token.content.encode() for token in added_tokens.values()]
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._token_bytes[list(added_tokens)] = [len(token) for token in self._added]
        self._forget()

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        chunks, text_chunk_offsets = self._chunks(texts)
        dict_encoded = chunks.dictionary_encode()
        cache_indices = self._entries(dict_encoded.dictionary)[
            dict_encoded.indices.to_numpy()
        ]
        starts = self._offsets[cache_indices]
        sizes = self._offsets[cache_indices + 1] - starts
        return self._ids[concat_ranges(starts, sizes)], np.diff(
            sizes_to_offsets(sizes)[text_chunk_offsets]
        )

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_binary())
        self._ids = np.zeros(0, np.uint32)
        self._offsets = np.zeros(1, np.int64)

    def _chunks(self, texts: list[bytes]) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_starts = sizes_to_offsets([len(text) for text in texts])
        is_boundary = _find_token_boundaries(data)
        # Ignore a boundary at a text's last byte, since its lookahead reads into the next text.
        is_boundary[text_starts[1:] - 1] = False
        for text, start in zip(texts, text_starts):
            if any(token in text for token in self._added):
                is_boundary[start : start + len(text)] = False
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        chunks = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
        return chunks, np.searchsorted(boundaries, text_starts)

    def _entries(self, chunks: pa.LargeBinaryArray) -> np.ndarray:
        """Return the cache index of each chunk, caching any misses. Chunks must be distinct."""
        if self._known.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            self._forget()
        chunk_indices = pc.index_in(self._known, chunks).fill_null(-1).to_numpy()
        cache_indices = np.full(len(chunks), -1)
        cache_indices[chunk_indices[chunk_indices >= 0]] = np.flatnonzero(
            chunk_indices >= 0
        )
        uncached_chunks = chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(uncached_chunks)
        )
        self._remember(uncached_chunks)
        return cache_indices

    def _remember(self, chunks: pa.LargeBinaryArray) -> None:
        ids, sizes = [self._ids], [np.diff(self._offsets)]
        for start in range(0, len(chunks), _CHUNKS_PER_CALL):
            batch = chunks[start : start + _CHUNKS_PER_CALL].to_pylist()
            texts = [chunk.decode(errors="replace") for chunk in batch]
            ids.append(self._ids_of(texts))
            # Tokens reproduce the chunks byte for byte, so byte offsets show where each chunk ends.
            chunk_ends = sizes_to_offsets([len(text.encode()) for text in texts])
            token_ends = sizes_to_offsets(self._token_bytes[ids[-1]])
            sizes.append(np.diff(np.searchsorted(token_ends, chunk_ends)))
        self._known = pa.concat_arrays([self._known, chunks])
        self._ids, self._offsets = np.concatenate(ids), sizes_to_offsets(
            np.concatenate(sizes)
        )


def select_encoder_class(tokenizer_json: str) -> type[Encoder]:
    """Return the fastest encoder class that reproduces the tokenizer's output exactly."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    is_plain_byte_level = (
        isinstance(Tokenizer.from_str(tokenizer_json).model, BPE)
        and config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
    )
    return ChunkEncoder if is_plain_byte_level else Encoder


def _find_token_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes guaranteed to start a token, based only on ASCII neighbours."""
    is_alnum = _IS_ALPHANUMERIC.take(data)
    is_punct = _IS_PUNCTUATION.take(data)
    is_visible = is_alnum | is_punct
    is_space = data == ord(" ")
    is_newline = data == ord("\n")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_alnum[:-1] & is_punct[1:]) | (
        is_visible[:-1] & (is_space | is_newline)[1:]
    )
    is_boundary[:-2] |= is_space[:-1] & is_visible[1:]
    is_boundary[2:-1] |= is_visible[:-2] & is_newline[1:-1] & is_visible[2:]
    return is_boundary
