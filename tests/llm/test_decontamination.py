"""Tests that the suffix automaton finds exactly the same n-grams as a brute-force search."""

import re
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelyard.llm.decontamination import (
    BenchmarkIndex,
    ContaminationSettings,
    decontaminate,
    find_contamination,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_words,
    create_documents_df,
    table,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, get_executed_plan, collect_tuples

BENCHMARK_ITEM = " ".join(f"q{number}" for number in range(20))
BENCHMARK_13_GRAM = " ".join(BENCHMARK_ITEM.split()[2:15])

small_vocabulary_texts = st.lists(
    st.lists(st.sampled_from(["a ", "A,", "b\n", "é-", "É "]), max_size=14).map(
        "".join
    ),
    max_size=5,
)


def words_of(text):
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower())


def brute_force(text, item_texts, ngram_size):
    words = words_of(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in enumerate(map(words_of, item_texts)):
        length = min(ngram_size, len(item_words))
        ngrams = [
            item_words[i : i + length]
            for i in range(len(item_words) - length + 1)
            if item_words
        ]
        for start in range(len(words)):
            if words[start : start + length] in ngrams:
                hit_positions.update(range(start, start + length))
                matched_ids.add(str(item_id))
    return len(words), hit_positions, matched_ids


def pad_passage(passage, total_words):
    return " ".join(
        [*generate_words(Random(1), total_words - len(passage.split())), passage]
    )


@pytest.fixture(scope="module")
def items(spark):
    rows = [
        (10, BENCHMARK_ITEM),
        (10, BENCHMARK_ITEM),
        (9, BENCHMARK_13_GRAM),
        (None, "Red herring!"),
        (3, None),
        (4, "?!"),
    ]
    return spark.createDataFrame(rows, "item_id long, text string").coalesce(1)


@settings(max_examples=400, deadline=None)
@given(small_vocabulary_texts, small_vocabulary_texts, st.integers(1, 5))
def test_index_search_matches_brute_force(item_texts, texts, ngram_size):
    index = BenchmarkIndex(
        list(map(str, range(len(item_texts)))),
        [item.encode() for item in item_texts],
        ngram_size,
    )
    for text, word_count, matches in zip(
        texts, *index.search([text.encode() for text in texts])
    ):
        hit_positions = {pos for span in matches.spans for pos in range(*span)}
        assert (
            word_count,
            hit_positions,
            set().union(*matches.holders),
        ) == brute_force(text, item_texts, ngram_size)
        assert matches.n_hit == len(hit_positions)


def test_contamination_report_boundary_cases(spark, items):
    texts = [
        pad_passage(BENCHMARK_13_GRAM, 260),
        pad_passage(BENCHMARK_13_GRAM, 261),
        pad_passage(BENCHMARK_ITEM.upper().replace(" ", ", "), 400_000),
        BENCHMARK_13_GRAM.rpartition(" ")[0],
        "a red-herring",
        None,
    ]
    report_df = find_contamination(with_conflicting_columns(table(spark, texts)), items)
    assert [row[1:] for _, row in sorted(collect_by_id(report_df).items())] == [
        (260, 13, ["10", "9"], True, 13, [(247, 260)]),
        (261, 13, ["10", "9"], False, 13, [(248, 261)]),
        (400_000, 20, ["10", "9"], False, 20, [(399_980, 400_000)]),
        (12, 0, [], False, 0, []),
        (3, 2, [""], True, 2, [(1, 3)]),
        (0, 0, [], False, 0, []),
    ]
    assert "Exchange" not in get_executed_plan(report_df)


def test_drops_contaminated_rows_and_removes_matches_below_threshold(spark, items):
    filler = pad_passage("", 500)
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (0, None), (None, "fine")]
    rows = [
        *clean_rows,
        (50, BENCHMARK_ITEM),
        (51, f"{filler}Red ({BENCHMARK_13_GRAM}) herring. The End"),
    ]
    documents_df = with_conflicting_columns(create_documents_df(spark, rows))
    expected_df = with_conflicting_columns(
        create_documents_df(spark, [*clean_rows, (51, f"{filler}. The End")])
    )
    assert_same_rows(decontaminate(documents_df, items), expected_df)
    assert collect_tuples(decontaminate(table(spark, []), items)) == []


def test_empty_benchmark_matches_nothing(spark, items):
    report_df = find_contamination(table(spark, [BENCHMARK_ITEM]), items.limit(0))
    assert collect_tuples(report_df, "n_words", "n_hit") == [(20, 0)]


def test_sharded_benchmark_matches_brute_force(spark):
    rng = Random(2)
    item_texts = [
        " ".join(generate_words(rng, rng.randint(2, 9), vocabulary=9))
        for _ in range(20)
    ]
    texts = [" ".join(generate_words(rng, 30, vocabulary=9)) for _ in range(60)] * 2
    documents_df = table(spark, [*texts, None])
    benchmark_df = table(spark, item_texts).toDF("item_id", "text")
    config = ContaminationSettings(window_words=3, coverage_percent=40, part_bytes=120)

    report = collect_by_id(find_contamination(documents_df, benchmark_df, config))
    for doc_id, text in enumerate([*texts, ""]):
        word_count, hit_positions, matched_ids = brute_force(text, item_texts, 3)
        assert report[doc_id][1:5] == (
            word_count,
            len(hit_positions),
            sorted(matched_ids),
            len(hit_positions) >= 12,
        )
    retained_ids = set(collect_by_id(decontaminate(documents_df, benchmark_df, config)))
    assert 1 < len(retained_ids) < 100 and retained_ids == {
        doc_id for doc_id in report if not report[doc_id].contaminated
    }


@pytest.mark.usefixtures("quick_plans")
@pytest.mark.parametrize("part_bytes", [20, 1000])
def test_removes_matches_created_by_earlier_removals_across_shards(spark, part_bytes):
    benchmark_df = table(spark, [f"open{n} shut{n}" for n in range(4)]).toDF(
        "item_id", "text"
    )
    nested_text = "open3 open2 open1 open0 shut0 shut1 shut2 shut3"
    # The first removal is just below the coverage threshold; each later one would exceed it.
    filler = pad_passage("", 33)
    clean_rows = [(1, None), (None, "open0 and shut0")]
    documents_df = create_documents_df(
        spark, [*clean_rows, (2, nested_text), *[(3, filler + nested_text)] * 2]
    )
    result_df = decontaminate(
        with_conflicting_columns(documents_df),
        benchmark_df,
        ContaminationSettings(13, 5, part_bytes),
    )
    assert_same_rows(
        result_df,
        with_conflicting_columns(
            create_documents_df(spark, [*clean_rows, *[(3, filler)] * 2])
        ),
    )
