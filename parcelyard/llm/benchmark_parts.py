"""Single-pass corpus search for a benchmark that is too large for one automaton.

The benchmark is hash-partitioned. During the corpus scan, a size-bounded Bloom filter selects the
n-grams that may occur in a benchmark item. A join finds the partitions containing them, and only
texts with a matching n-gram are shuffled to those partitions, whose automata are built in the
tasks. A saturated filter passes more false positives to the join but never drops a match.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelyard.llm.arrays import mix64, run_start_mask, window_hashes
from parcelyard.llm.batches import (
    Columns,
    arrow_schema,
    to_list_array,
    map_text_batches,
    make_text_udf,
    iter_text_chunks,
    to_record_batch,
)
from parcelyard.llm.words import NON_ALPHANUMERIC, TokenizedTexts
from parcelyard.operators.joins import lookup
from parcelyard.sources.scratch import materialize, materialize_and_count

# The Bloom filter uses 32 bits per n-gram, capped at this many 64-bit words (32 MiB).
MAX_FILTER_WORDS = 1 << 22
_BLOOM_NUM_HASHES = 6
# To handle skew, a partition receiving more than this many bytes of text is replicated across tasks.
TASK_TEXT_BYTES = 32 << 20

# Builds an automaton from item names and texts, and returns a function that searches other texts.
SearcherFactory = Callable[[list[str], list[bytes]], Callable[[list[bytes]], Columns]]


class PartitionedBenchmark:
    """Items (``name``, ``text``) in ``count`` partitions, indexed by n-grams of ``width`` words."""

    def __init__(self, items_df: DataFrame, count: int, width: int):
        def extract_item_ngrams(texts: list[bytes], batch: pa.RecordBatch) -> Columns:
            words = TokenizedTexts(texts, NON_ALPHANUMERIC, lower=True)
            lengths = np.minimum(words.counts, width)
            keys, text_indices = _windows(
                words,
                set(lengths.tolist()) - {0},
                lambda _, indices, n: lengths[indices] == n,
            )
            return {
                "key": keys,
                "length": lengths[text_indices],
                "part": batch["part"].take(text_indices),
            }

        self._items = materialize(
            items_df.withColumn("part", F.pmod(F.xxhash64("name", "text"), count))
        )
        ngrams_df = map_text_batches(
            self._items, extract_item_ngrams, "key long, length long, part long"
        )
        self._windows, ngram_count = materialize_and_count(ngrams_df.distinct())
        self._lengths = {
            row.length for row in self._windows.select("length").distinct().collect()
        }
        bloom_filter = _build_bloom_filter(
            self._windows, min(ngram_count // 2 + 1, MAX_FILTER_WORDS)
        )
        self._filter = items_df.sparkSession.sparkContext.broadcast(bloom_filter)

    def search(
        self, df: DataFrame, searcher_factory: SearcherFactory, report_schema: str
    ) -> DataFrame:
        """Add ``n_words`` and the ``reports`` from each partition sharing an n-gram with the row.

        ``text`` is set to null in rows that the Bloom filter rules out.
        """
        lengths = self._lengths
        bloom_filter = self._filter

        def prefilter(texts: list[bytes]) -> Columns:
            words = TokenizedTexts(texts, NON_ALPHANUMERIC, lower=True)
            keys, text_indices = _windows(
                words,
                lengths,
                lambda keys, *_: _query_bloom_filter(keys, bloom_filter.value),
            )
            keys_by_text = to_list_array(
                np.bincount(text_indices, minlength=len(texts)),
                keys[np.argsort(text_indices)],
            )
            return {"n_words": words.counts, "keys": keys_by_text}

        candidate_text = F.when(F.size("keys") > 0, F.col("text"))
        screened_df = materialize(
            df.withColumn(
                "screen",
                make_text_udf(prefilter, "n_words long, keys array<long>")("text"),
            )
            .select(*df.columns, "screen.*")
            .withColumns(
                {"text": candidate_text, "digest": F.sha2(candidate_text, 256)}
            )
        )
        candidates_df = screened_df.dropna(subset="digest")
        unique_texts_df = materialize(
            candidates_df.select("digest", "text", "keys").dropDuplicates(["digest"])
        )
        probes_df = (
            unique_texts_df.select(
                "digest", F.explode(F.array_distinct("keys")).alias("key")
            )
            .transform(lookup, self._windows, "key", "inner")
            .select("digest", "part")
            .distinct()
            .join(
                unique_texts_df.select("digest", F.col("text").cast("binary")), "digest"
            )
        )
        results_df = self._search_parts(
            materialize(probes_df), searcher_factory, report_schema
        )
        reports = F.collect_list(F.struct(*results_df.columns[1:])).alias("reports")
        searched_df = lookup(
            candidates_df, results_df.groupBy("digest").agg(reports), "digest"
        )
        return searched_df.unionByName(
            screened_df.filter(F.col("digest").isNull()), True
        )

    def _search_parts(
        self,
        probes_df: DataFrame,
        searcher_factory: SearcherFactory,
        report_schema: str,
    ) -> DataFrame:
        output_schema = arrow_schema(schema := f"digest string, {report_schema}")

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            current_key = None
            item_names = []
            item_texts = []
            searcher = None
            for texts, chunk in iter_text_chunks(batches):
                sort_columns = [
                    chunk[name].to_numpy(False) for name in ("part", "copy", "is_visit")
                ]
                for start, end in pairwise(
                    [*np.flatnonzero(run_start_mask(*sort_columns)), len(chunk)]
                ):
                    *group_key, is_probe = (column[start] for column in sort_columns)
                    if group_key != current_key:
                        current_key = group_key
                        item_names = []
                        item_texts = []
                        searcher = None
                    if is_probe:
                        searcher = searcher or searcher_factory(item_names, item_texts)
                        results = {
                            "digest": chunk["name"][start:end],
                            **searcher(texts[start:end]),
                        }
                        yield to_record_batch(results, output_schema)
                    else:
                        item_names += chunk["name"][start:end].to_pylist()
                        item_texts += texts[start:end]

        num_replicas = F.ceil(F.sum(F.length("text")) / TASK_TEXT_BYTES).alias("copies")
        replica_counts_df = materialize(probes_df.groupBy("part").agg(num_replicas))
        (num_tasks,) = replica_counts_df.select(F.sum("copies")).first()
        probe_salt = F.array(F.pmod(F.xxhash64("name"), "copies"))
        all_salts = F.sequence(F.lit(0), F.col("copies") - 1)
        salts = F.when(F.col("is_visit"), probe_salt).otherwise(all_salts)
        return (
            probes_df.withColumnRenamed("digest", "name")
            .withColumn("is_visit", F.lit(True))
            .unionByName(self._items.withColumn("is_visit", F.lit(False)))
            .transform(lookup, replica_counts_df, "part", "inner")
            .withColumn("copy", F.explode(salts))
            .repartition(num_tasks or 1, "part", "copy")
            .sortWithinPartitions("part", "copy", "is_visit")
            .mapInArrow(search_partition, schema)
        )


def _windows(
    words: TokenizedTexts,
    lengths: set[int],
    selector: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash keys and text indices of the selected n-grams for each given length."""
    hashes = words.hashes()
    word_to_text = words.text_numbers()
    results = [np.zeros((2, 0), np.int64)]
    for length in lengths:
        keys = window_hashes(hashes, length).view(np.int64)
        within_text = np.flatnonzero(
            word_to_text[: len(keys)] == word_to_text[length - 1 :]
        )
        keys = keys[within_text]
        text_indices = word_to_text[within_text]
        selected = selector(keys, text_indices, length)
        results.append(np.array([keys[selected], text_indices[selected]]))
    return tuple(np.concatenate(results, axis=1))


def _bloom_bit_position(
    keys: np.ndarray, seed: int, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's Bloom filter word index and bit mask for one hash function."""
    hashes = mix64(keys ^ seed)
    return ((hashes >> 6) % num_words).astype(np.int64), np.int64(1) << (
        hashes & 63
    ).astype(np.int64)


def _build_bloom_filter(ngrams_df: DataFrame, num_words: int) -> np.ndarray:
    def compute_bit_positions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for seed in range(_BLOOM_NUM_HASHES):
                word_index, bit_mask = _bloom_bit_position(
                    batch["key"].to_numpy(), seed, num_words
                )
                yield pa.record_batch({"place": word_index, "bit": bit_mask})

    positions_df = ngrams_df.select("key").mapInArrow(
        compute_bit_positions, "place long, bit long"
    )
    nonzero_words = (
        positions_df.groupBy("place").agg(F.bit_or("bit").alias("bits")).toArrow()
    )
    bloom_filter = np.zeros(num_words, np.int64)
    bloom_filter[nonzero_words["place"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom_filter


def _query_bloom_filter(keys: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    """Return the indices of the keys that the Bloom filter may contain."""
    candidates = np.arange(len(keys))
    for seed in range(_BLOOM_NUM_HASHES):
        word_index, bit_mask = _bloom_bit_position(
            keys[candidates], seed, len(bloom_filter)
        )
        candidates = candidates[bloom_filter[word_index] & bit_mask != 0]
    return candidates
