"""Extract terms (lowercase words and their prefixes) from text and select discriminative ones.

Prefixes act as stems: one term covers every form of a word in any language that inflects by suffix.
However, an unrelated word can share a prefix, and such false matches get likelier as a text grows.
A prefix that recurs in several word forms within a short window is therefore a separate term. The
window does not depend on text length, so a passage keeps all its terms in any surrounding context.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelyard.llm.arrays import mix64, run_start_mask
from parcelyard.llm.batches import Columns, to_list_array, map_text_batches
from parcelyard.llm.linear import SparseBinaryMatrix
from parcelyard.llm.words import PREFIX_MASKS, NON_ALPHANUMERIC, TokenizedTexts

PREFIX_BYTES = range(3, 9)
# A prefix is recurring if two of its word forms occur within 100 words, or three within 750.
RECURRENCE_THRESHOLDS = ((2, 100), (3, 750))
# Terms are hashes shifted left by one bit. The low bit is set for recurring prefixes.
RECURRENCE_FLAG = np.uint64(1)

# Returns the positive-class probability of each text in a batch, given its terms and its row.
TargetFn = Callable[["Terms", pa.RecordBatch], np.ndarray]


class Terms:
    """The distinct terms of each text in a batch, encoded as 64-bit hashes."""

    def __init__(self, texts: list[bytes]):
        self.texts = texts
        lowercased = [text.decode(errors="replace").lower().encode() for text in texts]
        words = TokenizedTexts(lowercased, NON_ALPHANUMERIC)
        word_ids, hashes = pd.factorize(words.hashes())
        first_indices = np.flatnonzero(run_start_mask(np.maximum.accumulate(word_ids)))
        heads = words.heads()[first_indices]
        sizes = words.sizes[first_indices]
        prefixes = [
            np.where(sizes > n, mix64(heads & PREFIX_MASKS[n]), 0) for n in PREFIX_BYTES
        ]
        # One row per distinct word, with 0 for prefixes that would cover the whole word.
        self._terms = np.column_stack([hashes, *prefixes]) << 1
        self._word_at = word_ids
        self._text_at = words.text_numbers()
        self._words, self._holders = _unique_pairs(word_ids, self._text_at)

    def among(self, vocabulary: np.ndarray) -> SparseBinaryMatrix:
        """Return the binary document-term matrix for the given vocabulary."""
        base_terms = np.unique(vocabulary & ~RECURRENCE_FLAG)
        index_of = pd.Index(vocabulary).get_indexer
        term_ids, rows, is_recurring = self._uses(
            pd.Index(base_terms).get_indexer(self._terms.ravel())
        )
        columns = np.append(
            index_of(base_terms)[term_ids],
            index_of(base_terms | RECURRENCE_FLAG)[term_ids[is_recurring]],
        )
        rows = np.append(rows, rows[is_recurring])
        in_vocabulary = columns >= 0
        return SparseBinaryMatrix(
            rows[in_vocabulary],
            columns[in_vocabulary],
            len(self.texts),
            len(vocabulary),
        )

    def all(self) -> tuple[np.ndarray, SparseBinaryMatrix]:
        """Return the batch's full vocabulary and its binary document-term matrix."""
        terms = self._terms.ravel()
        term_indices = np.full(len(terms), -1)
        term_indices[terms != 0], base_terms = pd.factorize(terms[terms != 0])
        term_ids, rows, is_recurring = self._uses(term_indices)
        recurring_ids, recurring_terms = pd.factorize(
            base_terms[term_ids[is_recurring]] | RECURRENCE_FLAG
        )
        vocabulary = np.append(base_terms, recurring_terms)
        rows = np.append(rows, rows[is_recurring])
        columns = np.append(term_ids, len(base_terms) + recurring_ids)
        return vocabulary, SparseBinaryMatrix(
            rows, columns, len(self.texts), len(vocabulary)
        )

    def _uses(
        self, term_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return distinct (term, text) index pairs and a recurrence mask, skipping index -1."""
        term_indices = term_indices.reshape(self._terms.shape)
        matches = np.flatnonzero((term_indices >= 0).any(axis=1)[self._words])
        matched_terms = term_indices[self._words[matches]].ravel()
        text_ids = np.repeat(self._holders[matches], term_indices.shape[1])
        term_ids, rows = _unique_pairs(
            matched_terms[matched_terms >= 0], text_ids[matched_terms >= 0]
        )
        pairs = term_ids << 32 | rows
        is_recurring = np.zeros(len(term_ids), bool)
        for prefix_indices in term_indices.T[1:]:
            for recurring_pairs in self._recurring(prefix_indices):
                is_recurring[np.searchsorted(pairs, recurring_pairs)] = True
        return term_ids, rows, is_recurring

    def _recurring(self, prefix_indices: np.ndarray) -> Iterator[np.ndarray]:
        """Yield ``prefix_index << 32 | text`` for recurrences, given each word's prefix index."""
        positions = np.flatnonzero((prefix_indices >= 0)[self._word_at])
        occurrences = np.sort(
            prefix_indices[self._word_at[positions]] << 32 | positions
        )
        positions = occurrences & 0xFFFFFFFF
        pairs = occurrences - positions + self._text_at[positions]
        words = self._word_at[positions]
        # The shortest window with two (or three) word forms spans exactly that many same-form runs.
        run_starts = np.flatnonzero(run_start_mask(pairs, words))
        run_ends = np.append(run_starts, len(positions))[1:] - 1
        for num_forms, window_size in RECURRENCE_THRESHOLDS:
            start = run_ends[: 1 - num_forms]
            end = run_starts[num_forms - 1 :]
            in_window = (pairs[start] == pairs[end]) & (
                positions[end] - positions[start] < window_size
            )
            yield pairs[end[in_window & (words[start] != words[end])]]


def encode_word_terms(words: Iterable[str]) -> np.ndarray:
    """Encode words as whole-word terms, without their prefixes."""
    return (
        TokenizedTexts(
            [word.lower().encode() for word in words], NON_ALPHANUMERIC
        ).hashes()
        << 1
    )


def select_discriminative_terms(
    df: DataFrame,
    target_fn: TargetFn,
    base_rate: float,
    support_fn: TargetFn | None = None,
) -> DataFrame:
    """Return every ``term`` that predicts the positive class, based on counts over all rows.

    A term qualifies if the positive rate of the texts containing it is closer to 1 than to
    ``base_rate``. Its ``evidence`` is its log-likelihood ratio against that rate. If ``support_fn``
    is given, its values are summed per term into a ``support`` column. Deduplicate the texts first.
    """
    sum_columns = {"texts": "long", "inside": "long"} | (
        {"support": "double"} if support_fn else {}
    )

    def count_terms(texts: list[bytes], batch: pa.RecordBatch) -> Columns:
        terms = Terms(texts)
        vocabulary, matrix = terms.all()
        return {
            "term": vocabulary.view(np.int64),
            "texts": np.bincount(matrix.columns, minlength=matrix.width),
            # Use integer thousandths so the sum does not depend on aggregation order.
            "inside": matrix.column_sums(
                np.round(1000 * target_fn(terms, batch))
            ).astype(np.int64),
        } | (
            {"support": matrix.column_sums(support_fn(terms, batch))}
            if support_fn
            else {}
        )

    prior = min(max(base_rate, 1e-9), 1 - 1e-9)
    positives = F.col("inside") / 1000
    positive_rate = positives / F.col("texts")
    negative_ratio = F.greatest(1 - positive_rate, F.lit(1e-9)) / (1 - prior)
    evidence = positives * F.log(positive_rate / prior) + (
        F.col("texts") - positives
    ) * F.log(negative_ratio)
    return (
        map_text_batches(
            df,
            count_terms,
            ", ".join(["term long", *map(" ".join, sum_columns.items())]),
        )
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in sum_columns))
        .where((F.col("texts") > 1) & (positive_rate >= (1 + prior) / 2))
        .withColumn("evidence", evidence)
    )


def filter_terms_in_sample(terms: DataFrame, sample: DataFrame) -> DataFrame:
    """Keep the rows whose ``term`` occurs in at least one text of the sample."""
    sample_terms = map_text_batches(
        sample,
        lambda texts, _: {"term": Terms(texts).all()[0].view(np.int64)},
        "term long",
    )
    return terms.join(sample_terms.distinct(), "term", "left_semi")


def collect_terms(terms: DataFrame) -> np.ndarray:
    """Collect a bounded DataFrame of terms into an array, sorted by descending evidence."""
    table = terms.select("term", "evidence").toArrow()
    table = table.sort_by([("evidence", "descending"), ("term", "ascending")])
    return table["term"].to_numpy().view(np.uint64)


def featurize_sample(
    sample: DataFrame,
    feature_fn: Callable[[Terms], SparseBinaryMatrix],
    target_fn: TargetFn,
) -> DataFrame:
    """Convert each text to a row of ``doc_id``, ``features`` (feature indices) and ``target``."""

    def featurize_batch(texts: list[bytes], batch: pa.RecordBatch) -> Columns:
        terms = Terms(texts)
        matrix = feature_fn(terms)
        feature_indices = matrix.columns[np.argsort(matrix.rows, kind="stable")]
        return {
            "doc_id": batch["doc_id"],
            "features": to_list_array(
                np.bincount(matrix.rows, minlength=len(texts)), feature_indices
            ),
            "target": target_fn(terms, batch),
        }

    return map_text_batches(
        sample, featurize_batch, "doc_id long, features array<int>, target double"
    )


class TermPresenceMatrix:
    """Bit-packed document-term matrix for a bounded sample, with rows ordered by ``doc_id``.

    Uses one bit per text and term, regardless of how many terms a text contains.
    """

    def __init__(self, sample: DataFrame, vocabulary: np.ndarray):
        def pack_bits(texts: list[bytes], batch: pa.RecordBatch) -> Columns:
            matrix = Terms(texts).among(vocabulary)
            bits = np.zeros((len(texts), row_bytes), np.uint8)
            np.add.at(
                bits, (matrix.rows, matrix.columns // 8), 128 >> matrix.columns % 8
            )
            return {"doc_id": batch["doc_id"], "bits": list(map(bytes, bits))}

        self._width = len(vocabulary)
        row_bytes = len(vocabulary) // 8 + 1
        table = (
            map_text_batches(sample, pack_bits, "doc_id long, bits binary")
            .toArrow()
            .sort_by("doc_id")
        )
        self._bits = np.frombuffer(
            b"".join(table["bits"].to_pylist()), np.uint8
        ).reshape(-1, row_bytes)

    def has(self, term_index: int) -> np.ndarray:
        """Return a mask of the texts that contain the term at the given vocabulary index."""
        return self._bits[:, term_index // 8] & (128 >> term_index % 8) > 0

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Return, for each term, the total weight of the texts that contain it."""
        rows = np.flatnonzero(weights)
        sums = np.zeros(self._width)
        for chunk in np.array_split(rows, len(rows) // 256 + 1):
            sums += (
                weights[chunk]
                @ np.unpackbits(self._bits[chunk], axis=1)[:, : self._width]
            )
        return sums


def _unique_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate and sort ``(first, second)`` pairs, returning them as two arrays."""
    pairs = np.sort(first << 32 | second)
    pairs = pairs[run_start_mask(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF
