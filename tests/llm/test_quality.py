"""Test document statistics and the gradient-boosted quality model with monotonic constraints."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from parcelyard.llm.boosting import fit_forest
from parcelyard.llm.quality import (
    fit_quality_model,
    filter_by_quality,
    score_quality,
    compute_text_statistics,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_words,
    create_documents_df,
    table,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_tuples

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def brute_force(text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def untrained(spark):
    empty_labels_df = spark.createDataFrame([], "doc_id long, quality int")
    return fit_quality_model(table(spark, []), empty_labels_df)


@given(st.lists(st.text("abé𝔘#| \n\r\x85", max_size=60), min_size=1, max_size=5))
@example([text or "" for text in EDGE_CASE_TEXTS])
def test_statistics_match_brute_force(texts):
    statistics = compute_text_statistics([text.encode() for text in texts])
    assert list(zip(*(statistics[name] for name in BASE_METRICS))) == list(
        map(brute_force, texts)
    )


def test_feature_interaction_generalizes_to_held_out_rows():
    features = np.random.default_rng(1).random((4000, 3))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)).astype(int)
    forest = fit_forest(features[:3000], labels[:3000], [0, 0, 0])
    assert (
        (forest.probabilities(features[3000:]) > 0.5) == labels[3000:]
    ).mean() > 0.97


@pytest.mark.parametrize("direction", [-1, 0, 1])
def test_monotonic_constraint_holds_for_non_monotonic_labels(direction):
    rng = np.random.default_rng(2)
    features = rng.random((3000, 2))
    labels = (
        np.sin(12 * features[:, 0]) + features[:, 1] + rng.normal(0, 0.3, 3000) > 0.5
    ).astype(int)
    forest = fit_forest(features, labels, [direction, 0])
    grid = np.stack(np.meshgrid(*[np.linspace(-0.1, 1.1, 60)] * 2), axis=2)
    deltas = np.diff(forest.probabilities(grid.reshape(-1, 2)).reshape(60, 60))
    assert (deltas.min() < -1e-12, deltas.max() > 1e-12) == (
        direction <= 0,
        direction >= 0,
    )


def test_model_rejects_low_quality_text_that_passes_base_rules(spark):
    rng = Random(3)
    is_good = [doc_id % 3 > 0 for doc_id in range(300)]
    texts = [
        (" " if good else " | ").join(generate_words(rng, rng.randint(60, 99)))
        for good in is_good
    ]
    labels = [
        *((doc_id, int(is_good[doc_id])) for doc_id in range(150)),
        (1, None),
        (None, 0),
        (2, 1),
    ]
    documents_df = with_conflicting_columns(table(spark, texts))
    model = fit_quality_model(
        documents_df, spark.createDataFrame(labels, "doc_id long, quality int")
    )
    results = collect_by_id(score_quality(documents_df, model))
    assert [results[doc_id].kept for doc_id in range(300)] == is_good
    assert not any(row.base_failed for row in results.values())
    assert_same_rows(
        filter_by_quality(documents_df, model), documents_df.filter("doc_id % 3 > 0")
    )


def test_base_rules_handle_boundary_values_and_edge_case_rows(spark, untrained):
    def make_text(n_unique, n_repeated=0):
        return " ".join([*map(str, range(n_unique)), *["la"] * n_repeated])

    failing = [make_text(49), make_text(49, 51), *EDGE_CASE_TEXTS]
    passing = [make_text(50), make_text(50, 50), make_text(500_000)]
    rows = [*enumerate([*failing, *passing]), (0, failing[0]), (None, passing[0])]
    expected = [
        (doc_id, *brute_force(text or ""), text in failing, text in passing)
        for doc_id, text in rows
    ]
    assert_same_rows(
        score_quality(create_documents_df(spark, rows), untrained).drop("score"),
        expected,
    )
    assert collect_tuples(score_quality(table(spark, []), untrained)) == []


def test_rejects_constraint_on_unknown_feature(spark):
    with pytest.raises(ValueError, match="features among"):
        fit_quality_model(table(spark, []), table(spark, []), directions={"charm": 1})


def test_vectorized_scoring_matches_recursive_tree_traversal():
    features = np.random.default_rng(3).random((200, 3))
    forest = fit_forest(
        features, (features[:, 0] > features[:, 1]).astype(int), [1, -1, 0]
    )

    def get_leaf_value(node, row):
        if forest.child[node] == node:
            return forest.value[node]
        goes_right = row[forest.feature[node]] > forest.threshold[node]
        return get_leaf_value(forest.child[node] + goes_right, row)

    margins = [
        forest.base + sum(get_leaf_value(root, row) for root in forest.roots)
        for row in features
    ]
    assert forest.probabilities(features) == pytest.approx(
        1 / (1 + np.exp(-np.array(margins)))
    )
