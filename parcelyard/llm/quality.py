"""Quality filtering using two base rules followed by boosted trees over document statistics.

Words are delimited by ASCII whitespace and lines by line feeds. A null or empty text has no words,
so it fails the base rules.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Mapping
from types import MappingProxyType

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame

from parcelyard.llm.arrays import concat_ranges, run_start_mask
from parcelyard.llm.batches import Columns, make_text_udf
from parcelyard.llm.boosting import BoostingSettings, Forest, fit_forest
from parcelyard.llm.tables import filter_by_text, sample_labelled_documents
from parcelyard.llm.words import TokenizedTexts

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_TRAINING_ROWS = 50_000

SYMBOLS = b"#*$%&|<>"
_UTF8_CONTINUATION = bytes(range(0x80, 0xC0))
_COUNTED_BYTES = {
    "n_symbols": SYMBOLS,
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_stops": b".?",
    "n_exclamations": b"!",
}

# Every feature except the word count is a ratio of two statistics: (numerator, denominator).
_RATIO_FEATURES = {
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "symbol_rate": ("n_symbols", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "stop_rate": ("n_stops", "n_words"),
    "exclamation_rate": ("n_exclamations", "n_words"),
}
FEATURES = ("n_words", *_RATIO_FEATURES)

# Increasing these features never raises a document's score, regardless of the training labels.
MONOTONE_CONSTRAINTS = MappingProxyType(
    {
        "symbol_rate": -1,
        "dup_line_share": -1,
        "repeat_share": -1,
        "exclamation_rate": -1,
    }
)

_SCORE_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, score double"""


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    directions: Mapping[str, int] = MONOTONE_CONSTRAINTS,
    max_training_rows: int = MAX_TRAINING_ROWS,
    settings: BoostingSettings = BoostingSettings(),
) -> Forest:
    """Fit a model to ``labels.quality`` (1 is good) on up to ``max_training_rows`` labelled rows.

    ``directions`` sets monotone constraints on a subset of ``FEATURES``: -1 makes the score
    non-increasing in that feature and 1 makes it non-decreasing. With no labels, the model keeps
    every document that passes the base rules.
    """
    if not (
        set(directions) <= set(FEATURES) and set(directions.values()) <= {-1, 0, 1}
    ):
        raise ValueError(
            f"directions must be -1, 0 or 1, for features among {FEATURES}"
        )
    features_udf = make_text_udf(
        lambda texts: _extract_features(compute_text_statistics(texts)),
        ", ".join(f"{name} double" for name in FEATURES),
    )
    sample = (
        sample_labelled_documents(documents, labels, "quality", max_training_rows)
        .select("doc_id", "label", features_udf("text").alias("features"))
        .select("doc_id", "label", "features.*")
        .toArrow()
        .sort_by("doc_id")
    )
    return fit_forest(
        np.column_stack([sample[name].to_numpy() for name in FEATURES]),
        sample["label"].to_numpy(),
        [directions.get(name, 0) for name in FEATURES],
        settings,
    )


def score_quality(documents: DataFrame, model: Forest) -> DataFrame:
    """Return each row's ``doc_id``, base statistics, ``base_failed``, ``kept`` and ``score``.

    A document fails the base rules if it has fewer than ``MIN_WORDS`` words, or if more than
    ``MAX_REPEAT_PERCENT`` percent of them are in repeated trigrams. Any other document is kept if
    its score is at least 0.5.
    """
    return documents.select(
        "doc_id", _make_scoring_udf(model)("text").alias("verdict")
    ).select("doc_id", "verdict.*")


def filter_by_quality(documents: DataFrame, model: Forest) -> DataFrame:
    """Return the rows that ``score_quality`` marks as kept, preserving all columns."""
    return filter_by_text(
        documents, _make_scoring_udf(model), lambda result: result["kept"]
    )


def compute_text_statistics(texts: list[bytes]) -> dict[str, np.ndarray]:
    """Compute exact counts over the full content of each text.

    ``word_chars`` counts the code points in words, ``n_dup_lines`` counts non-blank lines that
    duplicate an earlier line, and ``n_repeat_words`` counts words covered by a word trigram that
    occurs more than once in the text.
    """
    words = TokenizedTexts(texts)
    text_indices = words.text_numbers()
    word_ids, vocabulary = words.numbered()
    # One id per distinct (text, word) pair, assigned in order of first occurrence.
    term_ids = pd.factorize(text_indices * len(vocabulary) + word_ids)[0]
    is_first_occurrence = run_start_mask(np.maximum.accumulate(term_ids))
    is_repeated = _repeated_window_mask(words, term_ids, word_ids, len(vocabulary))
    lines_by_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    word_bytes = np.bincount(text_indices, words.sizes, len(texts)).astype(np.int64)
    return {
        "n_words": words.counts,
        "word_chars": word_bytes - words.count_bytes(_UTF8_CONTINUATION),
        "n_lines": np.array([len(lines) for lines in lines_by_text]),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in lines_by_text]
        ),
        "n_repeat_words": np.bincount(text_indices[is_repeated], minlength=len(texts)),
        "n_distinct_words": np.bincount(
            text_indices[is_first_occurrence], minlength=len(texts)
        ),
        **{name: words.count_bytes(values) for name, values in _COUNTED_BYTES.items()},
    }


def _repeated_window_mask(
    words: TokenizedTexts, term_ids: np.ndarray, word_ids: np.ndarray, vocab_size: int
) -> np.ndarray:
    starts = concat_ranges(words.first[:-1], np.maximum(words.counts - 2, 0))
    prefix_ids = term_ids[starts]
    for offset in (1, 2):
        prefix_ids = pd.factorize(prefix_ids * vocab_size + word_ids[starts + offset])[
            0
        ]
        is_repeated = np.bincount(prefix_ids)[prefix_ids] > 1
        starts = starts[is_repeated]
        prefix_ids = prefix_ids[is_repeated]
    mask = np.zeros(len(words), bool)
    mask[starts[:, None] + np.arange(3)] = True
    return mask


def _extract_features(statistics: Mapping[str, np.ndarray]) -> dict[str, np.ndarray]:
    ratios = {
        name: statistics[numerator] / np.maximum(statistics[denominator], 1)
        for name, (numerator, denominator) in _RATIO_FEATURES.items()
    }
    return {"n_words": statistics["n_words"].astype(float), **ratios}


def _make_scoring_udf(model: Forest) -> Callable[[str], Column]:
    def score_batch(texts: list[bytes]) -> Columns:
        statistics = compute_text_statistics(texts)
        n_words = statistics["n_words"]
        n_repeat_words = statistics["n_repeat_words"]
        base_failed = (n_words < MIN_WORDS) | (
            100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
        )
        score = model.probabilities(
            np.column_stack(list(_extract_features(statistics).values()))
        )
        is_kept = ~base_failed & (score >= 0.5)
        return {
            **statistics,
            "base_failed": base_failed,
            "kept": is_kept,
            "score": score,
        }

    return make_text_udf(score_batch, _SCORE_SCHEMA)
