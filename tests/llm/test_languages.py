"""Tests for word-level language identification by script and trigrams, on synthetic languages."""

from itertools import pairwise, product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelyard.llm.languages import (
    TRIGRAM_BITS,
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from parcelyard.llm.scripts import SCRIPTS, ScriptWords
from parcelyard.llm.viterbi import viterbi_decode
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    table,
    with_conflicting_columns,
)
from tests.support.compare import collect_tuples

SYLLABLES = {
    "north": ["sk", "ør", "en", "hav", "ul", "a"],
    "south": ["lo", "ña", "que", "mi", "ta", "a"],
    "east": ["да", "ни", "ов", "ше", "ку"],
}


def generate_text(rng, language, num_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def create_examples_df(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string")


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    rows = [
        (language, generate_text(rng, language, 50))
        for language in SYLLABLES
        for _ in range(30)
    ]
    edge_case_rows = [
        (None, generate_text(rng, "north", 9)),
        ("south", None),
        ("north", ""),
    ]
    return fit_language_model(
        with_conflicting_columns(create_examples_df(spark, [*rows, *edge_case_rows]))
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 5), max_size=4), st.integers(0, 6), st.integers(0, 99))
def test_viterbi_finds_optimal_path(lengths, penalty, seed):
    scores = np.random.default_rng(seed).choice([-np.inf, *range(6)], (3, sum(lengths)))
    scores[0] = np.maximum(scores[0], 0)
    labels = viterbi_decode(scores, np.array(lengths, int), penalty)

    def score_path(path, start):
        emission_score = sum(
            scores[label, pos] for pos, label in enumerate(path, start)
        )
        return emission_score - penalty * sum(a != b for a, b in pairwise(path))

    for start, end in pairwise(np.cumsum([0, *lengths])):
        best_score = max(
            score_path(path, start) for path in product(range(3), repeat=end - start)
        )
        assert score_path(labels[start:end], start) == best_score


def test_words_split_on_script_change_and_keep_combining_marks():
    text = "Caféдаabc 12 ́ हिन्दी"
    words = ScriptWords([text.encode()])
    tokens = [text[start - 1 : end - 1] for start, end in zip(words.starts, words.ends)]
    assert tokens == ["Café", "да", "abc", "हिन्दी"]
    assert [SCRIPTS[script_id] for script_id in words.scripts] == [
        "latin",
        "cyrillic",
        "latin",
        "devanagari",
    ]


def test_identifies_language_of_held_out_texts(spark, model):
    rng = Random(2)
    languages = rng.choices(list(SYLLABLES), k=200)
    texts = [
        generate_text(rng, language, rng.randint(3, 30)).title()
        for language in languages
    ]
    predictions = collect_by_id(identify_languages(table(spark, texts), model))
    assert [predictions[doc_id].lang_pred for doc_id in range(200)] == languages
    assert all(0.8 < row.score <= 1 for row in predictions.values())


def test_spans_split_on_passage_or_script_change_but_not_on_single_word(spark, model):
    rng = Random(3)
    north = " ".join(
        generate_text(rng, *part) for part in [("north", 9), ("south", 1), ("north", 9)]
    )
    south = generate_text(rng, "south", 30_000)
    east = generate_text(rng, "east", 1)
    text = f"«{north}», {south}: {east}!"
    (row,) = identify_languages(table(spark, [text]), model).collect()
    spans = [(span.lang, text[span.start : span.end]) for span in row.spans]
    assert spans == [("north", north), ("south", south), ("east", east)]
    assert row.lang_pred == "south"


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [*enumerate([*EDGE_CASE_TEXTS, "ᚠᚢᚦ", "́ ²"]), (0, None), (None, "hav")]
    predictions = identify_languages(
        with_conflicting_columns(create_documents_df(spark, rows)), model
    ).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        if any(map(str.isalpha, dict(rows)[row.doc_id] or "")):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert row[1:] == ("und", 0, [])
    assert collect_tuples(identify_languages(table(spark, [None]), model)) == [
        (0, "und", 0, [])
    ]


def test_untrained_model_predicts_undetermined_and_fit_enforces_max_languages(spark):
    untrained_model = fit_language_model(create_examples_df(spark, []))
    assert collect_tuples(
        identify_languages(table(spark, ["word"]), untrained_model), "lang_pred"
    ) == [("und",)]
    assert collect_tuples(identify_languages(table(spark, []), untrained_model)) == []
    with pytest.raises(ValueError, match="max_languages"):
        fit_language_model(
            create_examples_df(spark, [("a", ""), ("b", "")]), max_languages=1
        )


def test_model_with_many_languages_uses_smaller_batches_with_same_result(spark, model):
    # The extra languages use no script, so they can never be predicted for a word.
    num_extra_languages = 250
    large_model = LanguageModel(
        [
            *model.languages,
            *(f"unused{number}" for number in range(num_extra_languages)),
        ],
        np.pad(model.weights, ((0, num_extra_languages), (0, 0))),
        np.pad(model.uses_script, ((0, num_extra_languages), (0, 0))),
    )
    rng = Random(4)
    texts = [
        generate_text(rng, language, 300)
        for language in rng.choices(list(SYLLABLES), k=80)
    ]
    assert 3 * large_model.portion_bytes < sum(map(len, texts)) < model.portion_bytes
    documents_df = table(spark, texts).coalesce(1)
    expected, actual = (
        collect_by_id(identify_languages(documents_df, m)) for m in (model, large_model)
    )
    for doc_id, row in expected.items():
        assert actual[doc_id] == (
            doc_id,
            row.lang_pred,
            pytest.approx(row.score),
            row.spans,
        )


def test_word_scores_sum_trigram_weights_per_word():
    weights = np.random.default_rng(1).uniform(-0.5, 0, (3, 1 << TRIGRAM_BITS))
    # As in a fitted model, bucket 0 represents all non-letter characters.
    weights[:, 0] = 0
    model = LanguageModel(list("abc"), weights, np.ones((3, len(SCRIPTS)), bool))

    def hash_to_bucket(trigram):
        hash_value = 0
        for char in trigram:
            hash_value = (hash_value + ord(char)) * 0x9E3779B1 % 2**32
        return hash_value >> 32 - TRIGRAM_BITS

    padded_words = [f"\0{word}\0" for word in ("a", "fjørd", "mañana")]
    buckets = [
        [hash_to_bucket(word[i : i + 3]) for i in range(len(word) - 2)]
        for word in padded_words
    ]
    weight_sums = np.array(
        [weights[:, word_buckets].sum(axis=1) for word_buckets in buckets]
    ).T
    scores = model.word_scores(ScriptWords(["a, fjørd".encode(), "7 mañana!".encode()]))
    assert scores == pytest.approx(weight_sums - weight_sums.max(axis=0))


def test_letter_count_ties_are_broken_by_language_name(spark):
    examples_df = spark.createDataFrame(
        [("west", "abc"), ("east", "где")], "lang string, text string"
    )
    predictions_df = identify_languages(
        table(spark, ["abc где", "где abc"]), fit_language_model(examples_df)
    )
    assert collect_tuples(predictions_df, "lang_pred") == [("east",), ("east",)]
