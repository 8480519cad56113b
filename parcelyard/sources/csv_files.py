"""Read inbound CSV files as numbered text lines and write outbound ones with custom headers."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelyard.functions.times import TIMESTAMP_TYPE, truncate_to_day
from parcelyard.sources.file_tasks import Folder
from parcelyard.sources.named_files import list_files, spread
from parcelyard.sources.scratch import checkpoint, materialize
from parcelyard.sources.tables import UNLIMITED_FILE_AGE_OPTIONS

ROWS_PER_FILE = 1_000_000
# Listed files are split into blocks of this size, which may be read by different tasks.
BLOCK_BYTES = 16 << 20

# Use standard quoting and disable trimming so that values round-trip unchanged.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _with_file_metadata(text: DataFrame, by_day: bool) -> DataFrame:
    # Spark reports the file name as a URI path, where "+" is a literal plus and not a space.
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    modified_at = F.col("_metadata.file_modification_time")
    return text.select(
        file_name.alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        (truncate_to_day(modified_at) if by_day else modified_at)
        .cast(TIMESTAMP_TYPE)
        .alias("received_at"),
        F.col("value").alias("line_text"),
    )


def read_csv_lines(
    spark: SparkSession, folder: str, by_day: bool = False, pattern: str = "*"
) -> DataFrame:
    """Read matching files as feed lines, using the modification time as ``received_at``.

    With ``by_day``, ``received_at`` is truncated to the start of the day, so a stock list delivered
    as several files forms a single snapshot.
    """
    return with_line_numbers(
        _with_file_metadata(spark.read.text(folder, pathGlobFilter=pattern), by_day)
    )


def list_csv_files(
    spark: SparkSession,
    folder: Folder,
    where: Column | bool = True,
    by_day: bool = False,
) -> DataFrame:
    """List ``file_name``, ``size``, ``stamp`` and ``received_at`` without opening any files."""
    received_at = (
        truncate_to_day("written_at") if by_day else F.col("written_at")
    ).cast(TIMESTAMP_TYPE)
    return list_files(spark, folder, where).select(
        "file_name", "size", "stamp", received_at.alias("received_at")
    )


def read_listed_lines(files_df: DataFrame, folder: Folder) -> DataFrame:
    """Like ``read_csv_lines``, but open only the files in the given ``list_csv_files`` rows."""
    block_bytes = BLOCK_BYTES

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, row in enumerate(
                batch.select(["file_name", "block"]).to_pylist()
            ):
                lines = folder.lines(
                    row["file_name"], row["block"], row["block"] + block_bytes
                )
                yield (
                    batch.take(pa.repeat(index, len(lines)))
                    .append_column("place", pa.array(range(len(lines)), pa.int64()))
                    .append_column(
                        "line_text", pa.array(lines, pa.binary()).view(pa.string())
                    )
                )

    block_offsets = F.sequence(F.lit(0), F.col("size"), F.lit(block_bytes))
    blocks_df = files_df.select(
        "file_name", "received_at", F.explode(block_offsets).alias("block")
    )
    schema = "file_name string, received_at timestamp_ntz, block long, place long, line_text string"
    return _assign_line_numbers(
        materialize(spread(blocks_df, "block").mapInArrow(read_blocks, schema))
    )


def stream_csv_lines(
    spark: SparkSession,
    folder: str,
    by_day: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Streaming version of ``read_csv_lines``. Line numbers are assigned in each micro-batch.

    Each file name is read only once. Use ``Inbox`` for appended or overwritten files.
    """
    reader = spark.readStream.options(**UNLIMITED_FILE_AGE_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _with_file_metadata(reader.text(folder), by_day)


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add ``line_no`` to lines that come directly from a text scan, unless already present.

    Large files are read in blocks by many tasks. Each task counts its own lines, and only the
    per-block counts are combined.
    """
    if "line_no" in lines.columns:
        return lines
    return _assign_line_numbers(
        checkpoint(lines.withColumn("place", F.monotonically_increasing_id()))
    )


def _assign_line_numbers(indexed_df: DataFrame) -> DataFrame:
    """Build feed lines, deriving ``line_no`` from the ``place`` index within each ``block``."""
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offsets_df = (
        indexed_df.groupBy("file_name", "block")
        .agg(F.count("*").alias("lines"), F.max("place").alias("last"))
        .select("file_name", "block", (cumulative_lines - F.col("last")).alias("shift"))
    )
    return indexed_df.join(materialize(offsets_df), ["file_name", "block"]).select(
        "file_name",
        (F.col("place") + F.col("shift")).alias("line_no"),
        "received_at",
        "line_text",
    )


def write_csv(rows: DataFrame, path: str, headings: Mapping[str, str]) -> None:
    """Write CSV with the given headers. Reading the files in name order preserves row order."""
    renamed_df = rows.select(
        *[rows[name].alias(header) for name, header in headings.items()]
    )
    renamed_df.write.options(maxRecordsPerFile=ROWS_PER_FILE, **CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_csv``, distinguishing empty strings from nulls."""
    # Spark reads "" as null with the default nullValue, so use a sentinel that never occurs.
    options = {"multiLine": True, "nullValue": uuid.uuid4().hex, "mode": "FAILFAST"}
    return spark.read.schema(schema).options(**CSV_OPTIONS, **options).csv(path)
