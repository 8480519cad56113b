"""Tests that the pigeonhole similarity join finds the same pairs as an all-pairs comparison."""

import re
import string
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from parcelyard.llm import jaccard_join
from parcelyard.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_classes,
    similar_pairs,
)
from parcelyard.llm.pigeonhole import BandAssignments, SimilaritySettings
from parcelyard.llm.shingles import ShingleSets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_words,
    create_documents_df,
    table,
    with_conflicting_columns,
)
from tests.support.brute_force import connected_components
from tests.support.compare import assert_same_rows, collect_tuples

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, width=5):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_similar_pairs(texts, similarity=SimilaritySettings()):
    """Find similar pairs by comparing all pairs, encoding each shingle set as an integer bitset."""
    shingle_to_bit, bitsets = {}, []
    for text in texts:
        bit_indices = [
            shingle_to_bit.setdefault(shingle, len(shingle_to_bit))
            for shingle in shingles(text, similarity.width)
        ]
        bitsets.append(
            int.from_bytes(
                np.packbits(np.bincount(np.array(bit_indices, int)) > 0), "little"
            )
        )
    return [
        (a, b, (bits_a & bits_b).bit_count() / (bits_a | bits_b).bit_count())
        for (a, bits_a), (b, bits_b) in combinations(enumerate(bitsets), 2)
        if bits_a
        and 100 * (bits_a & bits_b).bit_count()
        >= similarity.percent * (bits_a | bits_b).bit_count()
    ]


def apply_random_edits(rng, words, num_edits, vocabulary_size=5000):
    """Return a copy of the words with random replacements, insertions, deletions and truncations."""
    words = list(words)
    for _ in range(num_edits):
        pos = rng.choice([rng.randrange(len(words) + 1), max(len(words) - 3, 0)])
        words[pos : pos + rng.randrange(4)] = generate_words(
            rng, rng.randrange(4), vocabulary_size
        )
    return words


def generate_near_duplicates(seed):
    """Generate texts of many lengths, with variants above and below any similarity threshold.

    Some variants are derived from other variants.
    """
    rng, texts = Random(seed), []
    for size in (3, 5, 8, 9, 12, 16, 22, 31, 44, 45, 64, 95, 140, 209, 700):
        for vocabulary_size in (6, 5000):
            variants = [generate_words(rng, size, vocabulary_size)]
            for _ in range(9):
                num_edits = rng.randint(0, 1 + size // 35)
                variants.append(
                    apply_random_edits(
                        rng, rng.choice(variants), num_edits, vocabulary_size
                    )
                )
            variants.append(variants[0][: 4 + (size - 4) * 4 // 5])
            texts += map(" ".join, variants)
    rng.shuffle(texts)
    return texts


def expected_clusters(texts):
    components = connected_components(
        (a, b) for a, b, _ in brute_force_similar_pairs(texts)
    )
    return [
        (doc_id, len(shingles(text)), min(components.get(doc_id, [doc_id])))
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize(
    "similarity", [SimilaritySettings(), SimilaritySettings(percent=55, width=2)]
)
def test_similar_pairs_match_brute_force(spark, similarity):
    texts = list(dict.fromkeys([*generate_near_duplicates(1), *EDGE_CASE_TEXTS]))
    expected = brute_force_similar_pairs(texts, similarity)
    assert any(jaccard == similarity.percent / 100 for _, _, jaccard in expected)
    assert_same_rows(similar_pairs(table(spark, texts), similarity), expected)


@pytest.mark.usefixtures("many_partitions")
def test_clusters_match_brute_force_with_broadcast_disabled(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = Random(2)
    long_doc_words = generate_words(rng, 60_000)
    texts = [
        *generate_near_duplicates(2),
        *EDGE_CASE_TEXTS * 2,
        " ".join(long_doc_words),
        " ".join(long_doc_words[9000:]),
    ]
    clusters_df = near_duplicate_classes(with_conflicting_columns(table(spark, texts)))
    assert_same_rows(clusters_df.drop("first_copy_id"), expected_clusters(texts))


@pytest.fixture
def compared(monkeypatch):
    """Record the number of candidate pairs passed to each verification call."""
    pair_counts = []
    original_verify = jaccard_join._verified

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_verified", verify_spy)
    return pair_counts


def test_templated_documents_avoid_all_pairs_comparison(spark, compared):
    rng = Random(5)
    template = generate_words(rng, 300)
    texts = [
        " ".join(
            word + rng.choice("ab") * (i % 15 == 7) for i, word in enumerate(template)
        )
        for _ in range(900)
    ]
    clusters_df = near_duplicate_classes(table(spark, texts))
    assert_same_rows(clusters_df.drop("first_copy_id"), expected_clusters(texts))
    assert len(compared) > 2 and sum(compared) < 8 * len(texts)


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, compared):
    rng = Random(3)
    original = generate_words(rng, 150)
    variants = [
        apply_random_edits(rng, original, rng.randint(1, 7)) for _ in range(600)
    ]
    texts = [" ".join(words) for words in [*variants, *[original] * 50]]
    clusters_df = near_duplicate_classes(table(spark, texts))
    assert_same_rows(clusters_df.drop("first_copy_id"), expected_clusters(texts))
    assert sum(compared) < len(brute_force_similar_pairs(texts)) / 10


@pytest.mark.parametrize("broadcast_limit", ["10m", "1"])
def test_keeps_one_row_per_cluster_and_preserves_columns(
    spark, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    text = " ".join(generate_words(Random(4), 40))
    rows = [
        (7, text),
        (3, text.upper()),
        (3, text.upper()),
        (None, text),
        (8, None),
        (9, ""),
    ]
    documents_df = with_conflicting_columns(create_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert_same_rows(
        deduplicated_df,
        documents_df.filter("doc_id IN (3, 8, 9) OR doc_id IS NULL").distinct(),
    )


def test_empty_input_returns_no_clusters(spark):
    assert collect_tuples(near_duplicate_classes(table(spark, []))) == []


@given(st.lists(st.text("abAB é\n\x1c", max_size=30), max_size=6), st.integers(1, 5))
def test_set_sizes_count_distinct_shingles(texts, width):
    sizes = ShingleSets([text.encode() for text in texts], width).sizes
    assert sizes.tolist() == [len(shingles(text, width)) for text in texts]


@given(st.integers(1, 10**7), st.integers(1, 100), st.floats(0, 1))
def test_size_compatible_pairs_share_a_band_with_enough_segments(
    small_size, percent, gap_fraction
):
    similarity = SimilaritySettings(percent)
    large_size = small_size + int(
        gap_fraction * (similarity.largest_partner(small_size) - small_size)
    )
    assignments = BandAssignments(np.array([small_size, large_size]), similarity)
    primary_band = assignments.bands[assignments.at_home][0]
    assert assignments.owners[assignments.bands == primary_band].tolist() == [0, 1]
    tolerances = assignments.tolerances[assignments.bands == primary_band]
    assert similarity.tolerance(small_size, large_size) <= tolerances.min()
    assert tolerances.max() < similarity.segments(primary_band)
