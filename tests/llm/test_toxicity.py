"""Weak supervision recovers labeling function accuracies and detects abuse none of them covers.

The abusive texts here are synthetic test data.
"""

from itertools import product
from random import Random
from string import ascii_lowercase

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from parcelyard.llm.label_model import UNLABELLED, LabelModel, fit_label_model
from parcelyard.llm.linear import SparseBinaryMatrix, fit_distributed, fit_logistic
from parcelyard.llm.terms import RECURRENCE_FLAG, Terms, encode_word_terms
from parcelyard.llm.toxicity import (
    drop_toxic_documents,
    fit_toxicity_model,
    score_toxicity,
)
from parcelyard.llm.voters import LabelingFunctionSet
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_words,
    create_documents_df,
    table,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_tuples

TOXIC_WORDS = ["idiot", "loser", "pathetic", "scum"]


def generate_text_with_words(rng, extra_words):
    words = [*generate_words(rng, 60, vocabulary=300), *extra_words]
    rng.shuffle(words)
    return " ".join(words)


def predict(spark, model, texts):
    scored = collect_by_id(score_toxicity(table(spark, texts), model))
    return [scored[doc_id].predicted for doc_id in range(len(texts))]


@pytest.fixture(scope="module")
def unsupervised(spark):
    rng = Random(1)
    toxic_texts = [
        generate_text_with_words(
            rng, [word for word in [*TOXIC_WORDS, "grobnik"] if rng.random() < 0.5]
        )
        for _ in range(250)
    ]
    return fit_toxicity_model(
        table(
            spark, toxic_texts + [generate_text_with_words(rng, []) for _ in range(900)]
        )
    )


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(1)
    true_labels = rng.random(200_000) < 0.2
    rates = np.where(
        true_labels[:, None], [0.8, 0.6, 0.5, 0.7, 0.1], [0.02, 0.05, 0.2, 0.1, 0.1]
    )
    votes = rng.random(rates.shape) < rates
    correlated_votes = votes[:, 2] ^ (rng.random(len(true_labels)) < 0.02)
    votes = np.column_stack([votes, correlated_votes])

    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(vote_patterns, counts, np.full(len(counts), UNLABELLED))
    assert model.prior == pytest.approx(0.2, abs=0.02)
    assert model.accuracies == pytest.approx(
        [true_labels[lf_votes].mean() for lf_votes in votes.T], abs=0.03
    )
    assert model.parents.tolist() == [-1, -1, -1, -1, -1, 2]
    assert model.correlations[2, 5] > 0.9 > 0.05 > abs(model.correlations[0, 1])
    # If treated as independent, these two correlated votes would outweigh the abstentions.
    assert model.posteriors(np.array([[0, 0, 1, 0, 0, 1]], bool)) < 0.05


def test_logistic_regression_reproduces_soft_labels():
    features = SparseBinaryMatrix(
        np.arange(200), np.arange(200) // 100, height=300, width=2
    )
    targets = np.repeat([0.9, 0.4, 0.05], 100)
    assert fit_logistic(features, targets, 1e-4).probabilities(
        features
    ) == pytest.approx(targets, abs=1e-3)


def test_feature_weights_are_non_negative():
    features = SparseBinaryMatrix(
        np.arange(100), np.zeros(100, int), height=200, width=1
    )
    model = fit_logistic(features, np.repeat([0.1, 0.5], 100), 1e-4)
    assert model.weights.tolist() == [0]
    assert model.probabilities(features) == pytest.approx(0.3, abs=1e-3)


def test_distributed_fit_on_wide_rows_approximates_single_task_fit(spark):
    row_templates = [([], 0.02), ([0], 0.7), (list(range(1, 500)), 0.9)]
    rows = [(doc_id, *row_templates[doc_id % 3]) for doc_id in range(300)]
    examples_df = spark.createDataFrame(
        rows, "doc_id long, features array<int>, target double"
    )
    template_features = SparseBinaryMatrix(
        np.array([1, *[2] * 499]), np.arange(500), height=3, width=500
    )
    for entries_per_task in (10**6, 10**4):
        model = fit_distributed(examples_df, 500, 1e-3, entries_per_task)
        assert model.probabilities(template_features) == pytest.approx(
            [0.02, 0.7, 0.9], abs=0.01
        )


def test_posteriors_match_brute_force_computation():
    rng = np.random.default_rng(2)
    votes = rng.random((20, 3)) < 0.5
    parents = np.array([-1, 0, 1])
    model = LabelModel(0.2, parents, rng.uniform(0.1, 0.9, (2, 3, 2)), None, None)
    for doc_votes, posterior in zip(votes, model.posteriors(votes)):
        joint_probs = [0.8, 0.2]
        for label, (lf_index, parent) in product((0, 1), enumerate(parents)):
            rate = model.rates[label, lf_index, int(parent >= 0 and doc_votes[parent])]
            joint_probs[label] *= rate if doc_votes[lf_index] else 1 - rate
        assert posterior == pytest.approx(joint_probs[1] / sum(joint_probs))


def test_lexicons_match_whole_words_and_patterns_match_phrases():
    labeling_functions = LabelingFunctionSet.of_words()
    votes = labeling_functions.votes(
        Terms([b"You IDIOT, shut up", b"a trashcan of idiom", b""])
    )
    fired = [
        [name for name, vote in zip(labeling_functions.names, doc_votes) if vote]
        for doc_votes in votes
    ]
    assert fired == [["stupidity", "dismissal"], [], []]


def test_classifier_learns_word_not_covered_by_labeling_functions(spark, unsupervised):
    rng = Random(2)
    texts = [
        generate_text_with_words(rng, extra_words)
        for extra_words in ([], ["grobnik"], ["Idiot!", "scum"])
    ]
    scored = collect_by_id(score_toxicity(table(spark, texts), unsupervised))
    clean_score, unknown_score, known_score = (
        scored[doc_id].score for doc_id in range(3)
    )
    assert clean_score < 0.05 and unknown_score > 3 * clean_score and known_score > 0.5


def test_classifier_learns_foreign_word_variants_from_labels(spark):
    rng = Random(3)
    toxic_flags = [doc_id % 5 == 0 for doc_id in range(500)]
    texts = [
        generate_text_with_words(rng, [f"zorgl{rng.randrange(99)}"] * is_toxic)
        for is_toxic in toxic_flags
    ]
    labels = [
        *((doc_id, int(toxic_flags[doc_id])) for doc_id in range(200)),
        (1, None),
        (None, 1),
        (999, 1),
        (0, 1),
    ]
    model = fit_toxicity_model(
        with_conflicting_columns(table(spark, [*texts, *EDGE_CASE_TEXTS])),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
    )
    assert predict(spark, model, [*texts[200:], "Zorglish"]) == [*toxic_flags[200:], 1]


def test_prefix_shared_with_benign_words_counts_only_when_it_recurs(spark):
    rng = Random(5)

    def generate_variants(count):
        return [f"zorgl{suffix}" for suffix in rng.sample(range(100, 999), count)]

    counts = [3, 1, 1, 0, 0] * 100
    texts = [generate_text_with_words(rng, generate_variants(n)) for n in counts]
    toxic_flags = [int(n > 1) for n in counts]
    labels_df = spark.createDataFrame(
        list(enumerate(toxic_flags[:200])), "doc_id long, toxic int"
    )
    model = fit_toxicity_model(table(spark, texts), labels_df)
    sparse_text = " ".join(
        ["zorglish", *generate_words(rng, 5000, vocabulary=300), "zorgled"]
    )
    assert predict(spark, model, [*texts[200:], sparse_text]) == [*toxic_flags[200:], 0]


def test_prefix_recurrence_is_detected_across_long_text_and_within_short_passage(spark):
    rng = Random(8)

    def generate_passage(num_variants):
        return generate_text_with_words(
            rng,
            [f"zorgl{suffix}" for suffix in rng.sample(ascii_lowercase, num_variants)],
        )

    def generate_clean_text(count):
        return " ".join(generate_words(rng, count, vocabulary=300))

    counts = [3, 1, 1, 0, 0] * 100
    labels = [(doc_id, int(count > 1)) for doc_id, count in enumerate(counts)]
    model = fit_toxicity_model(
        table(spark, map(generate_passage, counts)),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
    )
    dense_text = " ".join(
        f"{generate_clean_text(79)} zorgl{i % 20}" for i in range(250)
    )
    clustered_text = f"{generate_clean_text(9000)} zorgl1 {generate_clean_text(20)} zorgl2 {generate_clean_text(20)} zorgl3 {generate_clean_text(11_000)}"
    sparse_text = " ".join(f"{generate_clean_text(999)} zorgl{i}" for i in range(20))
    assert predict(spark, model, [dense_text, clustered_text, sparse_text]) == [1, 1, 0]
    padded_texts = [
        f"zorgl1 zorgl2 {generate_clean_text(length - 2)}"
        for length in (500, 501, 751, 20_000)
    ]
    assert predict(spark, model, padded_texts) == [1] * 4


def test_recurrence_matches_brute_force_sliding_window_search():
    rng = Random(9)
    texts = [
        [
            f"zor{rng.randrange(4)}" if rng.random() < 0.003 else "x"
            for _ in range(length)
        ]
        for length in [0, 400, 700, 750, 751, 1000, 2000] * 15
    ]
    texts += [["x", "zor1", "zor2", *["x"] * gap, "zor3", "x"] for gap in (747, 748)]
    texts += [["zor1", *["x"] * gap, "zor2"] for gap in (98, 99)]
    texts += [
        ["zor1", *["x"] * 300, "zor2", *["x"] * gap, "zor3"] for gap in (447, 448)
    ]

    def has_recurrence(words):
        return len(set(words[:100]) - {"x"}) >= 2 or len(set(words[:750]) - {"x"}) >= 3

    vocabulary, term_matrix = Terms([" ".join(words).encode() for words in texts]).all()
    assert sorted(
        term_matrix.rows[vocabulary[term_matrix.columns] & RECURRENCE_FLAG > 0]
    ) == [
        doc_id
        for doc_id, words in enumerate(texts)
        if any(has_recurrence(words[start:]) for start in range(len(words)))
    ]


@pytest.mark.parametrize("ending", ["", " copy{}"], ids=["exact", "near"])
def test_duplicates_of_long_toxic_text_do_not_displace_other_terms(spark, ending):
    rng = Random(6)
    toxic_flags = [int(doc_id % 5 == 0) for doc_id in range(500)]
    texts = [
        generate_text_with_words(rng, [f"zorgl{rng.randrange(99)}"] * is_toxic)
        for is_toxic in toxic_flags
    ]
    long_text = " ".join(["idiot", *(f"h{i}" for i in range(5000))])
    duplicates = [long_text + ending.format(i) for i in range(100)]
    labels = [*enumerate(toxic_flags[:200]), *((500 + i, 1) for i in range(100))]
    model = fit_toxicity_model(
        table(spark, texts + duplicates),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
    )
    assert predict(spark, model, [*texts[200:], duplicates[0]]) == [
        *toxic_flags[200:],
        1,
    ]


def test_vocabulary_keeps_all_predictive_terms_and_ignores_exact_duplicates(spark):
    rng = Random(7)
    shared_words, duplicated_words = (
        [f"{letter}{i}" for i in range(5000)] for letter in "hk"
    )
    texts = [
        *(
            generate_text_with_words(rng, [*TOXIC_WORDS, *shared_words])
            for _ in range(20)
        ),
        *[generate_text_with_words(rng, [*TOXIC_WORDS, *duplicated_words])] * 100,
        *(generate_text_with_words(rng, []) for _ in range(180)),
    ]
    vocabulary = fit_toxicity_model(table(spark, texts)).vocabulary
    assert np.isin(encode_word_terms(shared_words), vocabulary).all()
    assert not np.isin(encode_word_terms(duplicated_words), vocabulary).any()


@given(st.lists(st.text("ab ", max_size=40), max_size=5), st.integers(1, 3))
def test_vocabulary_lookup_matches_full_term_extraction(texts, step):
    terms = Terms([text.encode() for text in texts])
    vocabulary, full_matrix = terms.all()
    subset = vocabulary[::step]
    subset_matrix = terms.among(subset)
    assert sorted(zip(subset_matrix.rows, subset[subset_matrix.columns])) == sorted(
        pair
        for pair in zip(full_matrix.rows, vocabulary[full_matrix.columns])
        if pair[1] in subset
    )


def test_scores_full_text_and_leaves_clean_rows_unchanged(spark, unsupervised):
    long_text = " ".join(generate_words(Random(4), 400_000, vocabulary=300))
    clean_rows = [*enumerate([*EDGE_CASE_TEXTS, long_text]), (0, None), (None, "fine")]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, [*clean_rows, (99, f"{long_text} idiot scum")])
    )
    filtered_df = drop_toxic_documents(documents_df, unsupervised)
    assert filtered_df.columns == documents_df.columns
    assert_same_rows(
        filtered_df, with_conflicting_columns(create_documents_df(spark, clean_rows))
    )


def test_model_fit_on_empty_input_predicts_non_toxic(spark):
    empty_df = table(spark, [])
    model = fit_toxicity_model(
        empty_df, spark.createDataFrame([], "doc_id long, toxic int")
    )
    assert collect_tuples(score_toxicity(empty_df, model)) == []
    assert predict(spark, model, [None, "some words"]) == [0, 0]
