"""Cross-document deduplication of long passages using a sparse suffix array.

Suffixes are sampled at minimiser positions (about one word in sixteen) and kept only if their seed
(leading words) occurs in at least two documents. Spark sorts the suffixes, then each task compares
adjacent ones and extends their matches in both directions. A word is removed if it lies in a run of
``min_words`` words that also occurs in a document with a smaller id, so the first occurrence of
every passage is preserved. Documents with no shared suffix are filtered out before the joins, so
their texts are not shuffled.

Words are delimited by ASCII whitespace and compared by 64-bit hash. Matching is case-sensitive and
ignores the whitespace between words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelyard.llm.arrays import merge_spans, run_start_mask
from parcelyard.llm.batches import (
    Columns,
    arrow_schema,
    to_list_array,
    map_text_batches,
    make_text_udf,
    to_record_batch,
    to_string_array,
)
from parcelyard.llm.sparse_suffixes import SortedSuffixes, WindowSettings
from parcelyard.llm.tables import pack_row_struct
from parcelyard.llm.words import TokenizedTexts
from parcelyard.operators.joins import lookup
from parcelyard.operators.screens import bloom_filtered_lookup
from parcelyard.sources.scratch import keeps_only_result, materialize

MIN_WORDS = 50
# Target partition size when comparing suffixes with the same seed. Does not affect the results.
SUFFIXES_PER_PARTITION = 1024

_DOCUMENT_KEY = ["doc_id", "text_hash"]
_ANCHORS_SCHEMA = (
    "doc_id long, text_hash long, seed long, position long, before int, after int"
)
_SUFFIXES_SCHEMA = """doc_id long, text_hash long, seed long, part long, position long,
    left binary, right binary"""
_MATCHES_SCHEMA = (
    "doc_id long, text_hash long, start long, end long, is_copy boolean, window long"
)
_RESULT_SCHEMA = """rest string, n_words long, n_repeated long, n_removed long,
    removed array<struct<start: long, end: long>>"""


def dedup_report(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    part_suffixes: int = SUFFIXES_PER_PARTITION,
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text`` and duplication statistics.

    Of the ``n_words`` words, ``n_repeated`` are in passages shared with any other document and
    ``n_removed`` are in passages shared with an earlier one. ``removed`` lists the half-open word
    ranges that were removed. Repeats within a document are ignored, and rows with the same id count
    as one document. Null texts stay null, and rows with a null id are excluded from matching and
    pass through unchanged. Empty input produces no rows. Other columns are never read, regardless
    of their names.
    """
    return _with_dedup_result(documents, min_words, part_suffixes).select(
        "doc_id",
        F.coalesce("outcome.rest", "text").alias("text"),
        *(
            f"outcome.{name}"
            for name in ("n_words", "n_repeated", "n_removed", "removed")
        ),
    )


def remove_repeated_passages(
    documents: DataFrame, min_words: int = MIN_WORDS
) -> DataFrame:
    """Deduplicate ``text`` as in ``dedup_report``, preserving all other columns.

    Documents that lose every word are dropped. Documents that had no words to begin with are kept.
    """
    result = F.col("outcome")
    return (
        _with_dedup_result(documents, min_words, SUFFIXES_PER_PARTITION)
        .filter((result.n_removed == 0) | (result.n_removed < result.n_words))
        .select(
            F.col("row").withField("text", F.coalesce(result.rest, "text")).alias("row")
        )
        .select("row.*")
    )


def _with_dedup_result(
    documents: DataFrame, min_words: int, part_suffixes: int
) -> DataFrame:
    if min_words < 1 or part_suffixes < 1:
        raise ValueError("min_words and part_suffixes must be at least 1")
    packed_rows = pack_row_struct(documents).withColumns(
        {
            "text_hash": F.xxhash64("text"),
            "row": F.col("row").withField("text", F.lit("")),
        }
    )
    docs_with_id = packed_rows.filter(F.col("doc_id").isNotNull()).select(
        *_DOCUMENT_KEY, "text"
    )
    spans = _find_repeated_spans(docs_with_id, WindowSettings(min_words), part_suffixes)
    return bloom_filtered_lookup(packed_rows, spans, _DOCUMENT_KEY).withColumn(
        "outcome", make_text_udf(_remove_spans, _RESULT_SCHEMA)("text", "spans")
    )


@keeps_only_result
def _find_repeated_spans(
    documents: DataFrame, windows: WindowSettings, part_suffixes: int
) -> DataFrame:
    """Return the repeated word ``spans`` of each document that has any. Spans may overlap."""
    schema = arrow_schema(_MATCHES_SCHEMA)

    def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_buckets(batches):
            results = [
                to_record_batch(columns, schema)
                for columns in _compare_suffixes(batch, windows)
            ]
            yield pa.concat_batches(results)

    matches = materialize(
        _build_sparse_suffixes(documents, windows, part_suffixes)
        .repartition("seed", "part")
        .sortWithinPartitions("seed", "part", "right")
        .mapInArrow(find_matches, _MATCHES_SCHEMA)
    )
    # Each part of a salted bucket reports its own first document per window. Find the global first.
    local_firsts = matches.filter(F.col("window").isNotNull())
    shared_windows = (
        local_firsts.groupBy("window")
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .filter(F.col("first") < F.col("last"))
    )
    cross_part_matches = lookup(
        local_firsts, shared_windows, "window", "inner"
    ).withColumn("is_copy", F.col("doc_id") > F.col("first"))
    return (
        matches.filter(F.col("window").isNull())
        .unionByName(cross_part_matches.select(matches.columns))
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.collect_set(F.struct("start", "end", "is_copy")).alias("spans"))
    )


def _build_sparse_suffixes(
    documents: DataFrame, windows: WindowSettings, part_suffixes: int
) -> DataFrame:
    """Return suffixes whose seed occurs in multiple documents, with the context their windows cover.

    Contexts are many times larger than the text, so they are fetched only for shared seeds.
    ``part`` is a salt that splits the buckets of very frequent seeds, and is 0 for all others.
    """

    def find_anchors(texts: list[bytes], batch: pa.RecordBatch) -> Columns:
        columns = windows.anchors(TokenizedTexts(texts))
        return {
            **columns,
            **{name: batch[name].take(columns["text"]) for name in _DOCUMENT_KEY},
        }

    def add_contexts(texts: list[bytes], batch: pa.RecordBatch) -> Columns:
        words, (text_indices, fields) = TokenizedTexts(texts), _flatten_struct_lists(
            batch["anchors"]
        )
        word_indices = words.first[text_indices] + fields["position"]
        contexts = windows.contexts(
            words, word_indices, fields["before"], fields["after"]
        )
        return {
            **fields,
            **contexts,
            **{name: batch[name].take(text_indices) for name in _DOCUMENT_KEY},
        }

    anchors = materialize(map_text_batches(documents, find_anchors, _ANCHORS_SCHEMA))
    shared_seeds = (
        anchors.groupBy("seed")
        .agg(
            F.ceil(F.count("*") / part_suffixes).alias("parts"),
            (F.min("doc_id") < F.max("doc_id")).alias("is_shared"),
        )
        .filter("is_shared")
    )
    salt = F.when(
        F.col("parts") > 1, 1 + F.pmod(F.xxhash64("doc_id", "position"), "parts")
    )
    anchor = F.struct(
        "seed", salt.otherwise(0).alias("part"), "position", "before", "after"
    )
    shared_anchors = materialize(
        lookup(anchors, shared_seeds, "seed", "inner")
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.collect_set(anchor).alias("anchors"))
    )
    return map_text_batches(
        bloom_filtered_lookup(documents, shared_anchors, _DOCUMENT_KEY, "inner"),
        add_contexts,
        _SUFFIXES_SCHEMA,
    )


def _align_batches_to_buckets(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no ``(seed, part)`` group is split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        last_start = np.flatnonzero(
            run_start_mask(rows["seed"].to_numpy(), rows["part"].to_numpy())
        )[-1]
        pending = [rows[last_start:]]
        if last_start:
            yield rows[:last_start]
    yield from pending


def _compare_suffixes(
    batch: pa.RecordBatch, windows: WindowSettings
) -> Iterator[Columns]:
    """Yield each suffix's original and duplicate spans, plus windows to check across bucket parts.

    Every window of a suffix contains its seed, so any union of those windows is a contiguous span.
    """
    suffixes = SortedSuffixes(batch, windows)
    doc_ids = batch["doc_id"].to_numpy()
    positions = batch["position"].to_numpy()
    is_salted = batch["part"].to_numpy() > 0

    def build_matches(
        indices, max_left, min_left, is_copy: bool, window_hashes=None
    ) -> Columns:
        return {
            **{name: batch[name].take(indices) for name in _DOCUMENT_KEY},
            "start": positions[indices] - max_left,
            "end": positions[indices] - min_left + windows.words,
            "is_copy": np.full(len(indices), is_copy),
            "window": (
                pa.nulls(len(indices)) if window_hashes is None else window_hashes
            ),
        }

    original_mask, copy_mask = np.zeros((2, len(batch), windows.context + 1), bool)
    for left, indices, window_ids in suffixes.matches():
        match_doc_ids = doc_ids[indices]
        min_doc_id, max_doc_id = np.full(
            (2, len(indices)), [[doc_ids.max()], [doc_ids.min()]]
        )
        np.minimum.at(min_doc_id, window_ids, match_doc_ids)
        np.maximum.at(max_doc_id, window_ids, match_doc_ids)
        is_first = match_doc_ids == min_doc_id[window_ids]
        copy_mask[indices, left] = ~is_first
        original_mask[indices, left] = is_first & (
            match_doc_ids < max_doc_id[window_ids]
        )
        if len(unresolved := indices[is_first & is_salted[indices]]):
            yield build_matches(
                unresolved, left, left, False, suffixes.window_hashes(unresolved, left)
            )

    for is_copy, mask in ((False, original_mask), (True, copy_mask)):
        indices = np.flatnonzero(mask.any(axis=1))
        max_left = windows.context - mask[indices, ::-1].argmax(axis=1)
        yield build_matches(indices, max_left, mask[indices].argmax(axis=1), is_copy)


def _remove_spans(texts: list[bytes], spans: pa.ListArray) -> Columns:
    words, (text_indices, fields) = TokenizedTexts(texts), _flatten_struct_lists(spans)

    def merge_per_text(
        selector: np.ndarray | slice,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        offsets = text_indices[selector] << 32
        starts, ends = merge_spans(
            offsets + fields["start"][selector], offsets + fields["end"][selector]
        )
        text_ids = starts >> 32
        return text_ids, starts - (text_ids << 32), ends - (text_ids << 32)

    def count_words(
        text_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        return np.bincount(text_ids, ends - starts, len(texts)).astype(np.int64)

    text_ids, starts, ends = merge_per_text(fields["is_copy"])
    removed = to_list_array(
        np.bincount(text_ids, minlength=len(texts)), {"start": starts, "end": ends}
    )
    deduplicated_texts = [
        (
            words.without(text_id, (span.values() for span in text_spans))
            if text_spans
            else None
        )
        for text_id, text_spans in enumerate(removed.to_pylist())
    ]
    return {
        "rest": to_string_array(deduplicated_texts),
        "n_words": words.counts,
        "n_repeated": count_words(*merge_per_text(slice(None))),
        "n_removed": count_words(text_ids, starts, ends),
        "removed": removed,
    }


def _flatten_struct_lists(
    structs: pa.ListArray,
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Flatten lists of structs into each element's parent list index and one array per field."""
    sizes = pc.list_value_length(structs).fill_null(0).to_numpy()
    elements = structs.flatten()
    fields = {
        field.name: values.to_numpy(zero_copy_only=False)
        for field, values in zip(elements.type, elements.flatten())
    }
    return np.repeat(np.arange(len(structs)), sizes), fields
