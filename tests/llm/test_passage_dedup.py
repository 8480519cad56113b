"""Test that sparse suffix array deduplication matches a brute-force index of all windows."""

from collections import defaultdict
from random import Random

import pytest

from parcelyard.llm.passage_dedup import dedup_report, remove_repeated_passages
from parcelyard.llm.sparse_suffixes import WindowSettings
from parcelyard.llm.words import TokenizedTexts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_words,
    create_documents_df,
    table,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, count_shuffled_rows, collect_tuples


def words_of(text):
    return (text or "").encode().split()


def brute_force(texts, width):
    """Return the repeated and removed word positions for each text.

    A window is repeated if it occurs in another text, and removed if it occurs in an earlier one.
    """
    occurrences_by_window = defaultdict(list)
    for doc_id, words in enumerate(map(words_of, texts)):
        for start in range(len(words) - width + 1):
            occurrences_by_window[tuple(words[start : start + width])].append(
                (doc_id, start)
            )
    repeated = defaultdict(set)
    removed = defaultdict(set)
    for occurrences in occurrences_by_window.values():
        for doc_id, start in (
            occurrences if occurrences[0][0] < occurrences[-1][0] else []
        ):
            repeated[doc_id].update(range(start, start + width))
            if doc_id > occurrences[0][0]:
                removed[doc_id].update(range(start, start + width))
    return repeated, removed


def generate_overlapping_texts(seed, width):
    """Generate texts that mix random words, excerpts of other texts and one shared passage."""
    rng = Random(seed)
    texts = [generate_words(rng, 4 * width), ["la"] * 3 * width, ["tra", "la"] * width]
    shared_passage = generate_words(rng, width + 3)
    for _ in range(120):
        words = []
        for _ in range(rng.randint(1, 4)):
            source = rng.choice(texts)
            start = rng.randrange(len(source) + 1)
            excerpt = source[start : start + rng.choice([width - 1, width, 2 * width])]
            words += rng.choice([excerpt, excerpt, shared_passage]) + generate_words(
                rng, rng.randrange(9), 3
            )
        texts.append(words)
    rng.shuffle(texts)
    return [
        "".join(word + rng.choice([" ", "\n", " \t"]) for word in words)
        for words in texts
    ]


@pytest.mark.parametrize(
    "width, part_suffixes", [(50, 1024), (50, 5), (7, 20), (1, 50)]
)
def test_removed_spans_match_brute_force(spark, configure, width, part_suffixes):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    texts = [
        *generate_overlapping_texts(width + part_suffixes, width),
        *EDGE_CASE_TEXTS,
    ]
    report = collect_by_id(dedup_report(table(spark, texts), width, part_suffixes))
    repeated, removed = brute_force(texts, width)
    assert len(report) == len(texts) and len(removed) > 50
    for doc_id, text in enumerate(texts):
        row, words = report[doc_id], words_of(text)
        assert {i for span in row.removed for i in range(*span)} == removed[doc_id]
        assert row[2:5] == (len(words), len(repeated[doc_id]), len(removed[doc_id]))
        assert words_of(row.text) == [
            w for i, w in enumerate(words) if i not in removed[doc_id]
        ]
        assert row.n_removed or row.text == text


@pytest.mark.parametrize("broadcast_limit", ["10m", "1"])
def test_dedup_preserves_edge_case_rows_and_extra_columns(
    spark, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    rng = Random(1)
    passage, long_text = (
        " ".join(generate_words(rng, count)) for count in (50, 300_000)
    )
    rows = [
        (1, f"{long_text} {passage}"),
        (2, f"Before:\t{passage}\nafter é"),
        (2, f"Before:\t{passage}\nafter é"),
        (3, passage),
        (None, passage),
        (4, None),
        (5, ""),
        (6, f"{long_text} end"),
    ]
    documents_df = with_conflicting_columns(create_documents_df(spark, rows))
    expected_rows = [rows[0], *[(2, "Before:\t\nafter é")] * 2, *rows[4:7], (6, " end")]
    result_df = remove_repeated_passages(documents_df)
    assert result_df.columns == documents_df.columns
    assert_same_rows(
        result_df, with_conflicting_columns(create_documents_df(spark, expected_rows))
    )


@pytest.mark.usefixtures("quick_plans")
def test_texts_without_duplicate_passages_are_not_shuffled(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    rng = Random(3)
    texts = [" ".join(generate_words(rng, 60)) for _ in range(500)]
    report_df = dedup_report(table(spark, texts + texts[:10]))
    assert 20 <= count_shuffled_rows(report_df, "text") < 40
    assert sorted(collect_tuples(report_df, "doc_id", "text")) == list(
        enumerate(texts + [""] * 10)
    )


def test_empty_input_returns_empty_report(spark):
    assert collect_tuples(dedup_report(table(spark, []))) == []


def test_samples_about_one_in_sixteen_suffixes():
    tokenized = TokenizedTexts([" ".join(generate_words(Random(2), 100_000)).encode()])
    assert len(WindowSettings(50).anchors(tokenized)["seed"]) == pytest.approx(
        100_000 / 16, rel=0.05
    )
