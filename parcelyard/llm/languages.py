"""Span-level language identification for mixed-language text.

Candidate languages for each word are filtered by script, then scored on character trigrams.
Viterbi decoding finds the best label sequence under a penalty for switching language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelyard.llm.arrays import run_start_mask
from parcelyard.llm.batches import (
    Columns,
    to_list_array,
    make_text_udf,
    iter_text_chunks,
)
from parcelyard.llm.scripts import SCRIPTS, ScriptWords
from parcelyard.llm.viterbi import viterbi_decode

UNDETERMINED = "und"
SWITCH_PENALTY = 20.0
# The model has one row of counts per language, so these two constants bound its size.
MAX_LANGUAGES = 256
TRIGRAM_BITS = 16
# Minimum fraction of a language's words that must be in a script to associate it with that script.
MIN_SCRIPT_SHARE = 0.02

_NUM_BUCKETS = 1 << TRIGRAM_BITS
_NUM_FEATURES = _NUM_BUCKETS + len(SCRIPTS)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SMOOTHING = 0.01
# Each letter appears in three trigrams, so summed log probabilities count it three times.
_OVERLAP = 3
# Caps the penalty that a single word, such as a name, can give a language that uses its script.
_MAX_WORD_SCORE = 8.0
# Every word is scored for every language, so the chunk size shrinks above this many languages.
_PORTION_BYTES, _PORTION_LANGUAGES = 2 << 20, 5

_PREDICTION_SCHEMA = """lang_pred string, score double,
    spans array<struct<start: long, end: long, lang: string>>"""


@dataclass(frozen=True)
class LanguageModel:
    """Per-language hashed trigram weights and a mask of the scripts each language uses."""

    languages: list[str]
    weights: np.ndarray
    uses_script: np.ndarray

    @property
    def portion_bytes(self) -> int:
        """Chunk size in bytes, scaled so that memory use does not grow with the language count."""
        return (
            _PORTION_BYTES
            * _PORTION_LANGUAGES
            // max(len(self.languages), _PORTION_LANGUAGES)
        )

    def word_scores(self, words: ScriptWords) -> np.ndarray:
        """Return a (languages, words) score matrix in which each word's best language scores 0.

        Languages that do not use the word's script score ``-inf``. A word in a script that no
        language uses is uninformative and scores 0 for all languages.
        """
        trigrams = _hash_trigrams(words)
        scores = np.array(
            [
                np.add.reduceat(weights.take(trigrams), words.starts)
                for weights in self.weights
            ]
        )
        is_known_script = self.uses_script.any(axis=0)[words.scripts]
        scores[:, ~is_known_script] = 0
        excluded = ~self.uses_script[:, words.scripts] & is_known_script
        scores[excluded] = -np.inf
        return np.where(
            excluded, -np.inf, np.maximum(scores - scores.max(axis=0), -_MAX_WORD_SCORE)
        )


def fit_language_model(
    examples: DataFrame, max_languages: int = MAX_LANGUAGES
) -> LanguageModel:
    """Fit a model from the trigram and script counts of each ``text`` with a non-null ``lang``.

    If there are no labelled rows, the model predicts ``und`` for every text.
    """
    examples = examples.filter(F.col("lang").isNotNull()).select("lang", "text")
    lang_rows = examples.select("lang").distinct().take(max_languages + 1)
    if len(lang_rows) > max_languages:
        raise ValueError(
            f"the examples have more than max_languages={max_languages} languages"
        )
    languages = sorted(row.lang for row in lang_rows) or [UNDETERMINED]

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(languages) * _NUM_FEATURES, np.int64)
        for texts, rows in iter_text_chunks(batches):
            words = ScriptWords(texts)
            lang_offsets = (
                pc.index_in(rows["lang"], pa.array(languages)).to_numpy()
                * _NUM_FEATURES
            )
            char_lang_offsets = np.repeat(lang_offsets, np.diff(words.text_starts))
            np.add.at(totals, char_lang_offsets + _hash_trigrams(words)[1:], 1)
            np.add.at(
                totals,
                lang_offsets[words.text_numbers] + _NUM_BUCKETS + words.scripts,
                1,
            )
        nonzero_idx = np.flatnonzero(totals)
        yield pa.record_batch({"cell": nonzero_idx, "total": totals[nonzero_idx]})

    feature_totals = (
        examples.mapInArrow(count_features, "cell long, total long")
        .groupBy("cell")
        .agg(F.sum("total").alias("total"))
        .toArrow()
    )
    counts = np.zeros((len(languages), _NUM_FEATURES))
    counts.flat[feature_totals["cell"].to_numpy()] = feature_totals["total"].to_numpy()
    probs = (1 - _SMOOTHING) * _normalize_rows(
        counts[:, 1:_NUM_BUCKETS]
    ) + _SMOOTHING / _NUM_BUCKETS
    weights = np.pad(np.log(probs) / _OVERLAP, ((0, 0), (1, 0))).astype(np.float32)
    return LanguageModel(
        languages,
        weights,
        _normalize_rows(counts[:, _NUM_BUCKETS:]) >= MIN_SCRIPT_SHARE,
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``spans`` for each input row.

    Spans are half-open code point ranges aligned to word boundaries. ``lang_pred`` is the language
    with the most letters, with ties broken alphabetically. ``score`` is the mean per-word
    probability of that language, weighted by word length.

    Null texts and texts without letters get ``und``, a score of 0 and no spans. Long texts are not
    truncated, duplicate rows get identical results, and empty input returns no rows. Columns other
    than ``doc_id`` and ``text`` are ignored, regardless of their names.
    """
    label_names = np.array([*model.languages, UNDETERMINED])

    def predict_batch(texts: list[bytes]) -> Columns:
        words = ScriptWords(texts)
        text_idx = words.text_numbers
        word_lengths = words.ends - words.starts
        scores = model.word_scores(words)
        labels = viterbi_decode(scores, words.counts, switch_penalty)

        letter_counts = np.zeros((len(texts), len(model.languages)), np.int64)
        np.add.at(
            letter_counts.reshape(-1),
            text_idx * len(model.languages) + labels,
            word_lengths,
        )
        top_lang = letter_counts.argmax(axis=1)
        likelihoods = np.exp(scores)
        probs = likelihoods[
            top_lang[text_idx], np.arange(len(labels))
        ] / likelihoods.sum(axis=0)
        weighted_prob_sums = np.bincount(text_idx, probs * word_lengths, len(texts))

        is_span_start = run_start_mask(labels, text_idx)
        text_offsets = words.text_starts[text_idx[is_span_start]]
        spans = {
            "start": words.starts[is_span_start] - text_offsets,
            "end": words.ends[np.roll(is_span_start, -1)] - text_offsets,
            "lang": pa.array(label_names[labels[is_span_start]], pa.string()),
        }
        return {
            "lang_pred": label_names[np.where(words.counts > 0, top_lang, -1)],
            "score": weighted_prob_sums / np.maximum(letter_counts.sum(axis=1), 1),
            "spans": to_list_array(
                np.bincount(text_idx[is_span_start], minlength=len(texts)), spans
            ),
        }

    prediction = make_text_udf(predict_batch, _PREDICTION_SCHEMA, model.portion_bytes)(
        "text"
    )
    return documents.select("doc_id", prediction.alias("found")).select(
        "doc_id", "found.*"
    )


def _hash_trigrams(words: ScriptWords) -> np.ndarray:
    """Return the hash bucket of the trigram centred on each letter, or 0 for non-letters."""
    letters = words.letters
    hashes = np.roll(letters, 1)
    for next_letters in (letters, np.roll(letters, -1)):
        hashes *= _HASH_MULTIPLIER
        hashes += next_letters
    hashes *= _HASH_MULTIPLIER
    hashes >>= np.uint32(32 - TRIGRAM_BITS)
    return (hashes * (letters != 0)).astype(np.intp)


def _normalize_rows(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
