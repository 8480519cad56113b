"""Test trie search for words at edit distance 1 against brute force. All typos are synthetic."""

from collections import Counter
from itertools import permutations, product
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from parcelyard.llm import spelling
from parcelyard.llm.frequency_trie import FrequencyTrie, EncodedWords
from parcelyard.llm.spelling import (
    CorrectionSettings,
    TriePartitioning,
    group_variants,
    near_pairs,
    extract_words,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    table,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_tuples

pytestmark = pytest.mark.usefixtures("quick_plans")


def find_neighbours(words):
    words, alphabet = set(words), {"", *"".join(words)}

    def generate_edits(word):
        for i, letter, n_deleted in product(range(len(word) + 1), alphabet, (0, 1)):
            yield word[:i] + letter + word[i + n_deleted :]

    return {word: words.intersection(generate_edits(word)) - {word} for word in words}


def find_neighbour_pairs(words):
    return [
        (a, b)
        for a, neighbours in find_neighbours(words).items()
        for b in neighbours
        if a < b
    ]


def brute_force(occurrences, config):
    counts = {
        word: n
        for word, n in Counter(occurrences).items()
        if len(word) >= config.min_length and n >= config.min_count
    }
    neighbours = find_neighbours(counts)
    corrections = {}
    for word, n in counts.items():
        best = min(
            neighbours[word],
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        corrections[word] = best if best and counts[best] >= config.ratio * n else None

    def find_root(word):
        return find_root(corrections[word]) if corrections[word] else word

    return [
        (
            word,
            corrections[word],
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(corrections[word]),
        )
        for word, n in counts.items()
    ]


def create_words_df(spark, words):
    return spark.createDataFrame([(word,) for word in words], "word string").coalesce(2)


def random_words(rng, count):
    return ["".join(rng.choices("abcdqé𝔘", k=rng.randint(0, 7))) for _ in range(count)]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("abcé", max_size=5), min_size=1, max_size=40), st.integers(1, 5)
)
def test_single_trie_finds_all_neighbour_pairs(words, n_groups):
    encoded_words = EncodedWords([word.encode() for word in words], n_groups)
    trie, pairs = FrequencyTrie(encoded_words), set()
    for query_ids, candidate_ids in trie.search(encoded_words):
        is_match = trie.verify(encoded_words, query_ids, candidate_ids)
        pairs |= {
            tuple(sorted((words[a], words[b])))
            for a, b in zip(query_ids[is_match], candidate_ids[is_match])
        }
    assert pairs == set(find_neighbour_pairs(words))


def test_search_visits_only_leaves_within_edit_budget():
    words = [b"abc", b"cba", b"ab", b"abd", b"a", b"add", b"dde"]
    batches = FrequencyTrie(EncodedWords(words, 16)).search(EncodedWords([b"abc"], 16))
    assert sorted(i for _, candidate_ids in batches for i in candidate_ids) == [
        0,
        1,
        2,
        3,
    ]


@pytest.mark.parametrize(
    "shape",
    [
        TriePartitioning(),
        TriePartitioning(6, 40, 150, 1000),
        TriePartitioning(3, 1, 10**6, 4),
    ],
    ids=["one subtree", "many subtrees with copies", "down to crowded leaves"],
)
def test_pairs_are_independent_of_trie_partitioning(spark, configure, shape):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    words = random_words(Random(1), 1500)
    assert_same_rows(
        near_pairs(create_words_df(spark, [*words, None]), shape),
        find_neighbour_pairs(words),
    )


def test_large_anagram_group_skips_per_word_trie_search(spark, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    anagrams = list(map("".join, permutations("abcdefq")))
    words = [
        *anagrams,
        *(word[1:] for word in anagrams[::99]),
        "abcdefqq",
        "abcdefa",
        "zbcdefq",
    ]
    entry_counts = []
    original_descend = spelling._descend

    def descend_spy(entries, shape):
        entry_counts.append(entries.count())
        return original_descend(entries, shape)

    monkeypatch.setattr(spelling, "_descend", descend_spy)
    assert_same_rows(
        near_pairs(create_words_df(spark, words)), find_neighbour_pairs(words)
    )
    assert entry_counts[0] < 60


def test_variant_groups_match_brute_force(spark):
    rng = Random(2)
    config = CorrectionSettings(min_length=3, min_count=2, ratio=2)
    occurrences = [
        word for word in random_words(rng, 1500) for _ in range(2 ** rng.randrange(5))
    ]
    expected = brute_force(occurrences, config)
    assert any(
        correction and correction != root for _, correction, root, *_ in expected
    )
    result_df = group_variants(
        create_words_df(spark, occurrences), config, TriePartitioning(subtree_words=300)
    )
    assert_same_rows(result_df, expected)


def test_handles_ties_thresholds_correction_chains_and_edge_case_rows(spark):
    long_word = "z" * 20_000
    counts = {
        "Parcels": 125,
        "parcel": 25,
        "PARCEZ": 5,
        "ÉTÉbbb": 24,
        "ÉTÉbbc": 5,
        "rarely": 4,
    }
    counts |= {
        "tieaaé": 25,
        "tieaaz": 25,
        "tieaaa": 5,
        "short": 9,
        long_word: 25,
        f"{long_word}y": 5,
    }
    rows = [
        (doc_id, f"{word}, " * n) for doc_id, (word, n) in enumerate(counts.items())
    ]
    rows += [*((None, text) for text in EDGE_CASE_TEXTS), *[(99, "repeated1")] * 5]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, rows)
    ).withColumn("word", F.lit("mine"))
    occurrences_df = extract_words(documents_df).withColumn("n", F.lit(0))
    assert sorted(collect_tuples(group_variants(occurrences_df))) == [
        ("parcel", "parcels", "parcels", 25, 2, 125),
        ("parcels", None, "parcels", 125, 1, None),
        ("parcez", "parcel", "parcels", 5, 1, 25),
        ("repeated", None, "repeated", 5, 0, None),
        ("tieaaa", "tieaaz", "tieaaz", 5, 2, 25),
        ("tieaaz", None, "tieaaz", 25, 2, None),
        ("tieaaé", None, "tieaaé", 25, 2, None),
        (long_word, None, long_word, 25, 1, None),
        (f"{long_word}y", long_word, long_word, 5, 1, 25),
        ("ÉtÉbbb", None, "ÉtÉbbb", 24, 1, None),
        ("ÉtÉbbc", None, "ÉtÉbbc", 5, 1, None),
    ]


def test_empty_input_returns_no_variants(spark):
    assert collect_tuples(group_variants(extract_words(table(spark, [])))) == []


def test_rejects_ratio_that_allows_correction_cycles():
    with pytest.raises(ValueError, match="ratio"):
        CorrectionSettings(ratio=1)
