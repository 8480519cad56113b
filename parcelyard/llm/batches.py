"""Helpers for running NumPy code on Spark's Arrow batches in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from parcelyard.llm.arrays import sizes_to_offsets, run_start_mask

# Intermediate arrays are dozens of times larger than their text. A single text is never split,
# even if it exceeds this size.
CHUNK_BYTES = 1 << 20

Columns = Mapping[str, np.ndarray | pa.Array | list]


def map_text_batches(
    df: DataFrame, func: Callable[[list[bytes], pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to the texts and rows of each chunk. It may return any number of rows."""
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, chunk in iter_text_chunks(batches):
            yield to_record_batch(func(texts, chunk), output_schema)

    return df.mapInArrow(process_batches, schema)


def make_text_udf(
    func: Callable[..., Columns], schema: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that maps a text column and any extra columns to one struct per row."""
    output_schema = arrow_schema(schema)

    def process_batch(text: pa.Array, *extra_columns: pa.Array) -> pa.Array:
        names = ["text", *map(str, range(len(extra_columns)))]
        batch = pa.RecordBatch.from_arrays([text, *extra_columns], names)
        results = [
            to_record_batch(
                func(texts, *chunk.columns[1:]), output_schema
            ).to_struct_array()
            for texts, chunk in iter_text_chunks([batch], chunk_bytes)
        ]
        return pa.chunked_array(results, pa.struct(output_schema)).combine_chunks()

    # Marked nondeterministic only to stop Spark re-evaluating the UDF for a filter on a struct field.
    return F.arrow_udf(process_batch, schema).asNondeterministic()


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[list[bytes], pa.RecordBatch]]:
    """Yield each chunk's ``text`` values as UTF-8 bytes (null as empty), along with its rows."""
    for batch in batches:
        texts = batch["text"].cast(pa.large_binary())
        sizes = pc.binary_length(texts).fill_null(0).to_numpy()
        chunk_starts = np.flatnonzero(
            run_start_mask(sizes_to_offsets(sizes)[:-1] // chunk_bytes)
        )
        for start, end in pairwise([*chunk_starts, len(batch)]):
            yield [text or b"" for text in texts[start:end].to_pylist()], batch[
                start:end
            ]
    # Python workers are reused across tasks and would otherwise retain their peak memory.
    pa.default_memory_pool().release_unused()


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from named columns, ordered and cast to match ``schema``."""
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values := columns[field.name], pa.Array)
            else pa.array(values, field.type)
        )
        for field in schema
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def to_list_array(
    sizes: np.ndarray | list[int], values: np.ndarray | Columns
) -> pa.ListArray:
    """Group consecutive values into lists of the given sizes. Named columns become structs."""
    if isinstance(values, Mapping):
        values = pa.StructArray.from_arrays(list(values.values()), list(values))
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def to_string_array(texts: Iterable[bytes | None]) -> pa.StringArray:
    """Convert bytes to a string array without validation, preserving invalid UTF-8 as Spark does."""
    return pa.array(texts, pa.binary()).view(pa.string())
