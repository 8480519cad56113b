"""Detect and remove benchmark contamination in training documents.

Benchmark items and documents are normalised the same way: A-Z is lower-cased, and any
non-alphanumeric ASCII character is a word separator. A suffix automaton built from the items is
shipped to every task and matched map-side, so the corpus is scanned once and never shuffled. A
benchmark too large for one automaton is partitioned. The corpus is still scanned only once, and
only texts that share an n-gram with a partition are matched against that partition's automaton.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelyard.llm.arrays import merge_spans, run_start_mask
from parcelyard.llm.batches import Columns, make_text_udf, to_string_array
from parcelyard.llm.benchmark_parts import PartitionedBenchmark
from parcelyard.llm.suffix_automaton import SuffixAutomaton
from parcelyard.llm.tables import pack_row_struct
from parcelyard.llm.words import NON_ALPHANUMERIC, TokenizedTexts
from parcelyard.sources.scratch import materialize

_REPORT_SCHEMA = """n_words long, n_hit long, item_ids array<string>, contaminated boolean,
    longest_match long, spans array<struct<start: long, end: long>>"""


@dataclass(frozen=True)
class ContaminationSettings:
    """Contamination thresholds and the benchmark partition size.

    Items are matched as n-grams of ``window_words`` words; a shorter item is a single n-gram. A
    text is contaminated if matches cover at least ``coverage_percent`` of its words. Each Python
    worker holds an automaton that uses about 150 times ``part_bytes`` of memory.
    """

    window_words: int = 13
    coverage_percent: float = 5
    part_bytes: int = 2 << 20

    def __post_init__(self) -> None:
        if self.window_words < 1 or self.part_bytes < 1:
            raise ValueError("window_words and part_bytes must be at least 1")


@dataclass
class Matches:
    """Benchmark matches for one text. Spans are half-open ranges of word offsets."""

    spans: list[tuple[int, int]] = field(default_factory=list)
    holders: set[frozenset[str]] = field(default_factory=set)
    longest: int = 0

    def add(
        self, start: int, end: int, item_ids: frozenset[str], match_length: int
    ) -> None:
        """Record a matched n-gram and its items. Calls must be in non-decreasing ``end`` order."""
        while self.spans and self.spans[-1][1] >= start:
            start = min(start, self.spans.pop()[0])
        self.spans.append((start, end))
        self.holders.add(item_ids)
        self.longest = max(self.longest, match_length)

    def include(self, report: dict) -> None:
        """Merge in a benchmark partition's report for the same text."""
        spans = [*self.spans, *(tuple(span.values()) for span in report["spans"])]
        starts, ends = merge_spans(*np.array(spans, int).reshape(-1, 2).T)
        self.spans = list(zip(starts.tolist(), ends.tolist()))
        self.holders.add(frozenset(report["item_ids"]))
        self.longest = max(self.longest, report["longest_match"])

    @property
    def n_hit(self) -> int:
        """The number of words covered by a matched n-gram."""
        return sum(end - start for start, end in self.spans)

    def exceed(self, limits: ContaminationSettings, n_words: int) -> bool:
        """Return whether matches exist and reach the coverage threshold for ``n_words`` words."""
        return bool(self.spans) and 100 * self.n_hit >= limits.coverage_percent * int(
            n_words
        )


class BenchmarkIndex:
    """The vocabulary and suffix automaton for a set of benchmark items."""

    def __init__(self, item_ids: list[str], texts: list[bytes], window_words: int):
        tokens = TokenizedTexts(texts, NON_ALPHANUMERIC, lower=True)
        token_ids, self.vocabulary = tokens.numbered()
        item_tokens = [ids.tolist() for ids in np.split(token_ids, tokens.first[1:-1])]
        self.automaton = SuffixAutomaton(list(zip(item_ids, item_tokens)), window_words)
        self.shortest_window = min([window_words, *filter(None, map(len, item_tokens))])

    def search(
        self, texts: list[bytes], earlier: pa.Array | None = None
    ) -> tuple[np.ndarray, list[Matches]]:
        """Return each text's word count and matches, merged with its ``earlier`` reports."""
        tokens = TokenizedTexts(texts, NON_ALPHANUMERIC, lower=True)
        token_ids = (
            pc.index_in(tokens.as_arrow(), self.vocabulary).fill_null(-1).to_numpy()
        )
        text_indices = tokens.text_numbers()
        # An out-of-vocabulary word resets the automaton, so each run of in-vocabulary words can be
        # scanned independently, and runs shorter than the shortest n-gram can be skipped.
        bounds = np.append(
            np.flatnonzero(run_start_mask(token_ids >= 0, text_indices)), len(tokens)
        )
        starts, ends = bounds[:-1], bounds[1:]
        is_candidate = (token_ids[starts] >= 0) & (
            ends - starts >= self.shortest_window
        )
        matches: dict[int, Matches] = defaultdict(Matches)
        for start, stop in zip(
            starts[is_candidate].tolist(), ends[is_candidate].tolist()
        ):
            text_idx = int(text_indices[start])
            offset = start - int(tokens.first[text_idx])
            for end, length, ngram, match_length in self.automaton.stream(
                token_ids[start:stop].tolist()
            ):
                item_ids = self.automaton.items_of[ngram]
                matches[text_idx].add(
                    offset + end - length, offset + end, item_ids, match_length
                )
        for text_idx, reports in enumerate(
            [] if earlier is None else earlier.to_pylist()
        ):
            for report in reports or []:
                matches[text_idx].include(report)
        return tokens.counts, [matches[text_idx] for text_idx in range(len(texts))]


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    limits: ContaminationSettings = ContaminationSettings(),
) -> DataFrame:
    """Return each row's ``doc_id`` and its overlap with the benchmark items ``(item_id, text)``.

    ``n_hit`` of the text's ``n_words`` are covered by matched n-grams, at the word ranges in
    ``spans``; ``contaminated`` is true if they reach the coverage threshold. ``item_ids`` lists the
    matching items, sorted as strings, and ``longest_match`` is the longest contiguous match with a
    single item that ends in a matched n-gram.

    Null or empty texts have no words and are never contaminated. Items without words match nothing,
    duplicate items count once, and a null item id is reported as ``''``. Empty input returns no
    rows, and an empty benchmark produces no matches. Other columns are ignored regardless of name.
    """
    prepared = _Benchmark(benchmark, limits)
    report = make_text_udf(partial(_report, prepared.index, limits), _REPORT_SCHEMA)(
        "text", "reports"
    )
    report_with_count = F.col("report").withField(
        "n_words", F.coalesce("n_words", "report.n_words")
    )
    return (
        prepared.search_parts(documents.select("doc_id", "text"))
        .withColumn("report", report)
        .withColumn("report", report_with_count)
        .select("doc_id", "report.*")
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    limits: ContaminationSettings = ContaminationSettings(),
) -> DataFrame:
    """Drop contaminated rows and remove matched spans from the ``text`` of the remaining rows.

    Removing a span can join its neighbours into a new match, so removal repeats until no match
    remains, regardless of how the benchmark is partitioned. Other columns and texts without a
    match, including nulls, are unchanged.
    """
    prepared = _Benchmark(benchmark, limits)
    cleaned_df = _remove_contamination(documents, prepared, limits)
    if not prepared.parts:
        return cleaned_df.select("row.*")

    # No task sees every n-gram, so reprocess modified texts. Later passes trim but never drop rows.
    trim_only_limits = replace(limits, coverage_percent=np.inf)
    passes = [materialize(cleaned_df)]
    while not (modified_df := passes[-1].filter("was_cut").select("row.*")).isEmpty():
        passes.append(
            materialize(_remove_contamination(modified_df, prepared, trim_only_limits))
        )
    return reduce(DataFrame.union, passes).filter(~F.col("was_cut")).select("row.*")


class _Benchmark:
    """A benchmark prepared for search: one shared ``index`` if small enough, else partitioned."""

    def __init__(self, benchmark: DataFrame, limits: ContaminationSettings):
        items_df = (
            benchmark.filter(F.col("text").isNotNull())
            .select(
                F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("name"),
                F.col("text").cast("binary"),
            )
            .distinct()
        )
        (total_bytes,) = items_df.select(
            F.sum(F.octet_length("name") + F.octet_length("text"))
        ).first()
        num_parts = (total_bytes or 0) // limits.part_bytes + 1
        ngram_size = limits.window_words
        self._limits = limits
        self.parts = (
            PartitionedBenchmark(items_df, num_parts, ngram_size)
            if num_parts > 1
            else None
        )
        collected = (items_df.limit(0) if self.parts else items_df).toArrow()
        self.index = BenchmarkIndex(
            collected["name"].to_pylist(), collected["text"].to_pylist(), ngram_size
        )

    def search_parts(self, df: DataFrame) -> DataFrame:
        """Add the per-partition ``reports``, if any, and ``n_words`` where it was computed."""
        limits = self._limits

        def make_searcher(
            item_ids: list[str], texts: list[bytes]
        ) -> Callable[..., Columns]:
            return partial(
                _report, BenchmarkIndex(item_ids, texts, limits.window_words), limits
            )

        if self.parts:
            return self.parts.search(df, make_searcher, _REPORT_SCHEMA)
        return df.withColumns(
            {"reports": F.lit(None).cast("array<int>"), "n_words": F.lit(None)}
        )


def _remove_contamination(
    documents: DataFrame, benchmark: _Benchmark, limits: ContaminationSettings
) -> DataFrame:
    """Return each uncontaminated ``row`` with its matches removed, plus a ``was_cut`` flag."""
    searched_df = benchmark.search_parts(pack_row_struct(documents))
    index = benchmark.index

    def remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
        while spans:
            text = TokenizedTexts([text], NON_ALPHANUMERIC).without(0, spans)
            spans = index.search([text])[1][0].spans
        return text

    def clean_batch(texts: list[bytes], earlier: pa.Array) -> Columns:
        word_counts, batch_matches = index.search(texts, earlier)
        dropped = [
            matches.exceed(limits, n) for n, matches in zip(word_counts, batch_matches)
        ]
        trimmed_texts = [
            (
                remove_spans(text, matches.spans)
                if matches.spans and not is_dropped
                else None
            )
            for text, matches, is_dropped in zip(texts, batch_matches, dropped)
        ]
        return {"dropped": dropped, "rest": to_string_array(trimmed_texts)}

    outcome = make_text_udf(clean_batch, "dropped boolean, rest string")(
        "text", "reports"
    )
    trimmed_text = F.col("outcome.rest")
    return (
        searched_df.select("row", outcome.alias("outcome"))
        .filter(~F.col("outcome.dropped"))
        .select(
            F.col("row")
            .withField("text", F.coalesce(trimmed_text, "row.text"))
            .alias("row"),
            trimmed_text.isNotNull().alias("was_cut"),
        )
    )


def _report(
    index: BenchmarkIndex,
    limits: ContaminationSettings,
    texts: list[bytes],
    earlier: pa.Array | None = None,
) -> Columns:
    word_counts, batch_matches = index.search(texts, earlier)
    return {
        "n_words": word_counts,
        "n_hit": [matches.n_hit for matches in batch_matches],
        "item_ids": [
            sorted(set().union(*matches.holders)) for matches in batch_matches
        ],
        "contaminated": [
            matches.exceed(limits, n) for n, matches in zip(word_counts, batch_matches)
        ],
        "longest_match": [matches.longest for matches in batch_matches],
        "spans": [matches.spans for matches in batch_matches],
    }
