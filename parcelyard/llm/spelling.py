"""Group rare spelling variants in a corpus under their more frequent canonical forms.

Words at edit distance 1 are found with a distributed frequency-vector trie. Joins route each query
through the upper levels of the trie to subtrees small enough for a single task. Each task continues
the search depth-first and verifies the candidates in the leaves it reaches. Subtrees that receive
many queries are replicated across tasks. The vocabulary is never collected and is only broadcast
within Spark's size threshold. The search is exact: no word or pair is dropped.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelyard.llm.arrays import run_start_mask
from parcelyard.llm.batches import to_list_array, make_text_udf
from parcelyard.llm.frequency_trie import EDIT_BUDGET, FrequencyTrie, EncodedWords
from parcelyard.operators.joins import lookup, mark_matches
from parcelyard.sources.scratch import (
    keeps_only_result,
    materialize,
    materialize_and_count,
)

LATIN_WORD_PATTERN = "[A-Za-zÀ-ÿ]+"

# Sentinel in the ``spent`` column for a word to be indexed in its own subtree, not a query.
_INDEXED_WORD_MARKER = -1


@dataclass(frozen=True)
class CorrectionSettings:
    """Word eligibility thresholds and the minimum frequency ratio of a correction to its variant."""

    min_length: int = 6
    min_count: int = 5
    ratio: int = 5

    def __post_init__(self) -> None:
        if self.ratio <= 1:
            raise ValueError(
                "the ratio must be above 1, or two words could be each other's form"
            )


@dataclass(frozen=True)
class TriePartitioning:
    """Partitioning settings for the trie search. They do not affect the result.

    Code points are bucketed modulo ``groups``. Each task holds a subtree of at most
    ``subtree_words`` words and handles up to roughly ``task_searches`` queries for it. A leaf with
    more than ``leaf_words`` words is *oversized* (``is_crowd``) and is not verified pairwise.
    """

    groups: int = 16
    subtree_words: int = 20_000
    task_searches: int = 100_000
    leaf_words: int = 128

    def __post_init__(self) -> None:
        if (
            min(self.groups, self.subtree_words, self.task_searches, self.leaf_words)
            < 1
        ):
            raise ValueError("every size must be at least 1")


def extract_words(documents: DataFrame, pattern: str = LATIN_WORD_PATTERN) -> DataFrame:
    """Return a ``doc_id`` and ``word`` for each match in the full text, with A-Z lowercased.

    Null or empty text yields no rows, and duplicate input rows yield duplicate words.
    """
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = F.regexp_extract_all(lowercased, F.lit(pattern), 0)
    return documents.select("doc_id", F.explode(words).alias("word"))


@keeps_only_result
def group_variants(
    occurrences: DataFrame,
    rule: CorrectionSettings = CorrectionSettings(),
    shape: TriePartitioning = TriePartitioning(),
) -> DataFrame:
    """Map each ``word`` meeting the length and count thresholds to its ``form`` and ``root``.

    ``n`` is the word's count and ``n_near`` is the number of eligible words at edit distance 1. The
    most frequent of these, with ties broken by code point order, is the corrected ``form`` if its
    count ``form_n`` is at least ``ratio`` times ``n``; otherwise both are null. ``root`` is the end
    of the correction chain, or the word itself if it has no correction. Null words are skipped,
    empty input returns no rows, and all other columns are ignored regardless of their names.
    """
    counts_df = materialize(
        occurrences.select("word")
        .filter(F.length("word") >= rule.min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= rule.min_count)
    )
    pairs_df = near_pairs(counts_df, shape)
    best_neighbour = F.min(F.struct((-F.col("n")).alias("rarity"), "other", "n")).alias(
        "best"
    )
    neighbours_df = (
        pairs_df.union(pairs_df.select("other", "word"))
        .transform(lookup, counts_df.withColumnRenamed("word", "other"), "other")
        .groupBy("word")
        .agg(F.count("*").alias("n_near"), best_neighbour)
    )
    correction = F.when(F.col("best.n") >= rule.ratio * F.col("n"), F.col("best"))
    words_df = materialize(
        counts_df.join(neighbours_df, "word", "left").select(
            "word",
            correction["other"].alias("form"),
            "n",
            F.zeroifnull("n_near").alias("n_near"),
            correction["n"].alias("form_n"),
        )
    )
    return words_df.join(_resolve_roots(words_df), "word", "left").select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


@keeps_only_result
def near_pairs(
    vocabulary: DataFrame, shape: TriePartitioning = TriePartitioning()
) -> DataFrame:
    """Return all ``word`` and ``other`` pairs at edit distance 1, with ``word < other``.

    An edit is the insertion, deletion or substitution of one code point. Words may be of any
    length. Null words are skipped and duplicates count once.
    """

    def compute_vectors(words: list[bytes]) -> dict[str, pa.Array]:
        counts = EncodedWords(words, shape.groups).vectors
        return {"vector": to_list_array([shape.groups] * len(words), counts.ravel())}

    vector = make_text_udf(compute_vectors, "vector array<int>")("word")[
        "vector"
    ].alias("vector")
    words_df = materialize(vocabulary.select("word").dropna().select("word", vector))
    # Use one representative word per oversized leaf, for both indexing and querying.
    oversized_df, n_oversized = materialize_and_count(
        words_df.groupBy("vector")
        .agg(
            F.min("word").alias("word"),
            (F.count("*") > shape.leaf_words).alias("is_crowd"),
        )
        .filter("is_crowd")
    )
    regular_df = lookup(words_df, oversized_df, "vector", "left_anti").withColumn(
        "is_crowd", F.lit(False)
    )
    matches_df = _search_subtrees(
        _descend(regular_df.unionByName(oversized_df), shape), shape
    )
    if n_oversized:
        matches_df = materialize(matches_df)
        members_df = lookup(words_df, oversized_df, "vector", "left_semi").select(
            "word"
        )
        adjacent_df = (
            matches_df.filter(F.col("other").isNull()).select("word").distinct()
        )
        matches_df = matches_df.dropna().union(
            _match_oversized_groups(members_df.union(adjacent_df))
        )
    return matches_df.select(
        F.least("word", "other").alias("word"),
        F.greatest("word", "other").alias("other"),
    ).distinct()


def _child_node_id(node: Column, count: Column) -> Column:
    """Return a child's id as a hash of its path. A collision merely merges two subtrees."""
    return F.xxhash64(node, count)


def _descend(entries: DataFrame, shape: TriePartitioning) -> DataFrame:
    """Route each entry to its own subtree, and its query to all subtrees within the edit budget."""
    root = F.lit(0).cast("long")
    vector = F.col("vector")
    spent = F.col("spent")
    path = [root]
    for level in range(shape.groups - 1):
        path.append(_child_node_id(path[-1], vector[level]))
    split_nodes_df = materialize(
        entries.select(F.posexplode(F.array(*path)).alias("level", "node"))
        .groupBy("node")
        .agg(F.max("level").alias("level"), F.count("*").alias("words"))
        .filter(F.col("words") > shape.subtree_words)
    )
    (n_levels,) = split_nodes_df.select(F.zeroifnull(F.max("level") + 1)).first()

    visits_df = entries.withColumns({"node": root, "depth": F.lit(0)})
    visits_df = visits_df.withColumn(
        "spent", F.explode(F.lit([_INDEXED_WORD_MARKER, 0]))
    )
    is_split = F.col("at_fork")
    step = F.col("step")
    node = F.col("node")
    steps = F.when(~is_split, F.lit([0]))
    for budget_used, delta in enumerate(EDIT_BUDGET):
        steps = steps.when(spent == budget_used, F.lit([0, delta]))
    for level in range(n_levels):
        updates = {
            "node": F.when(
                is_split, _child_node_id(node, vector[level] + step)
            ).otherwise(node),
            "depth": F.col("depth") + is_split.cast("int"),
            "spent": spent + F.abs(step),
        }
        visits_df = (
            mark_matches(visits_df, split_nodes_df, "node", "at_fork")
            .withColumn("step", F.explode(steps.otherwise(F.lit([0]))))
            .filter(vector[level] + step >= 0)
            .withColumns(updates)
            .drop("at_fork", "step")
        )
    return visits_df.drop("vector")


def _search_subtrees(visits_df: DataFrame, shape: TriePartitioning) -> DataFrame:
    """Return verified pairs of ``word`` and ``other``.

    Words within the edit budget of an oversized leaf also get a row with a null ``other``.
    """
    is_indexed = F.col("spent") == _INDEXED_WORD_MARKER
    n_replicas = F.col("copies")
    subtrees_df = materialize(
        visits_df.groupBy("node")
        .agg(F.count("*").alias("visits"), F.bool_or(is_indexed).alias("has_words"))
        .filter("has_words")
        .select("node", F.ceil(F.col("visits") / shape.task_searches).alias("copies"))
    )
    query_salt = F.array(F.pmod(F.xxhash64("word"), n_replicas))
    salts = F.when(is_indexed, F.sequence(F.lit(0), n_replicas - 1)).otherwise(
        query_salt
    )
    sort_keys = ("node", "copy", "depth", "spent")

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key = None
        indexed_batches = []
        subtree = None
        for (*partition_key, depth, spent), batch in _iter_key_runs(batches, sort_keys):
            if (partition_key, depth) != current_key:
                current_key = (partition_key, depth)
                indexed_batches = []
                subtree = None
            if spent == _INDEXED_WORD_MARKER:
                indexed_batches.append(batch)
            elif indexed_batches:
                subtree = subtree or _Subtree(
                    pa.concat_batches(indexed_batches), depth, shape.groups
                )
                yield subtree.search(batch, spent)

    return (
        lookup(visits_df, subtrees_df, "node", "inner")
        .select(
            "node", F.explode(salts).alias("copy"), "depth", "spent", "word", "is_crowd"
        )
        .repartition("node", "copy")
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(search_partition, "word string, other string")
    )


class _Subtree:
    """An in-memory trie over ``word`` and ``is_crowd`` rows, queried with rows of that schema."""

    def __init__(self, batch: pa.RecordBatch, depth: int, n_groups: int):
        self._groups = n_groups
        self._words = batch["word"]
        encoded_words, self._is_crowd = self._read(batch)
        self._trie = FrequencyTrie(encoded_words, depth)

    def _read(self, batch: pa.RecordBatch) -> tuple[EncodedWords, np.ndarray]:
        words = batch["word"].cast(pa.large_binary()).to_numpy(False)
        return EncodedWords(words, self._groups), batch["is_crowd"].to_numpy(False)

    def search(self, batch: pa.RecordBatch, spent: int) -> pa.RecordBatch:
        queries, is_oversized = self._read(batch)
        # Query words and indexed words share one index space, with the queries first.
        words = pa.concat_arrays([batch["word"], self._words])
        pairs = [np.zeros((2, 0), np.int64)]
        is_near_oversized = np.zeros(len(words), bool)
        for query_idx, candidate_idx in self._trie.search(queries, spent):
            is_near_oversized[query_idx[self._is_crowd[candidate_idx]]] = True
            is_near_oversized[len(batch) + candidate_idx[is_oversized[query_idx]]] = (
                True
            )
            verified = self._trie.verify(queries, query_idx, candidate_idx)
            pairs.append(
                np.array([query_idx[verified], len(batch) + candidate_idx[verified]])
            )
        query_words, matched_words = map(words.take, np.concatenate(pairs, axis=1))
        adjacent_words = words.filter(is_near_oversized)
        return pa.record_batch(
            {
                "word": pa.concat_arrays([query_words, adjacent_words]),
                "other": pa.concat_arrays(
                    [matched_words, pa.nulls(len(adjacent_words), words.type)]
                ),
            }
        )


def _iter_key_runs(
    batches: Iterator[pa.RecordBatch], key_columns: tuple[str, ...]
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    """Yield the key values and batch slice for each run of equal keys within a batch."""
    for batch in batches:
        columns = [batch[name].to_numpy() for name in key_columns]
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(*columns)), len(batch)]
        ):
            yield [int(column[start]) for column in columns], batch[start:end]


def _match_oversized_groups(words_df: DataFrame) -> DataFrame:
    """Find pairs at edit distance 1 in groups too large to compare pairwise, such as anagrams.

    Matching words share the prefix and suffix around the edit, so their hash is the join key.
    """
    word = F.col("word")

    def build_join_keys(gap_width: int) -> Column:
        positions = F.sequence(
            F.lit(0), F.greatest(F.length(word) - gap_width, F.lit(0))
        )
        return F.transform(
            positions,
            lambda pos: F.xxhash64(
                F.left(word, pos), F.substr(word, pos + gap_width + 1)
            ),
        )

    left_df = words_df.select(word, F.explode(build_join_keys(1)).alias("key"))
    substitution_or_insertion_key = F.explode(
        F.concat(build_join_keys(1), build_join_keys(0))
    )
    right_df = words_df.select(
        word.alias("other"), substitution_or_insertion_key.alias("key")
    )
    return (
        left_df.join(right_df, "key")
        .filter(F.levenshtein(word, "other", 1) == 1)
        .drop("key")
    )


def _resolve_roots(words_df: DataFrame) -> DataFrame:
    """Find the ``root`` of each word that has a ``form``, using pointer jumping.

    Each iteration doubles the distance covered. Counts grow by at least the ratio at every hop, so
    any chain converges in a few iterations.
    """
    edges_df = words_df.select("word", F.col("form").alias("root")).dropna()
    while True:
        next_hop_df = edges_df.select(
            F.col("word").alias("root"), F.col("root").alias("further")
        )
        joined_df = materialize(lookup(edges_df, next_hop_df, "root"))
        if joined_df.dropna(subset="further").isEmpty():
            return edges_df
        edges_df = joined_df.select("word", F.coalesce("further", "root").alias("root"))
