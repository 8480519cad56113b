"""Parse incoming CSV feeds line by line, using each file's own header."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelyard.functions.cells import header_index, split_csv_line, unquoted
from parcelyard.functions.text import is_blank
from parcelyard.operators.joins import lookup, materialize_with_stats

ARRIVAL_ORDER_COLUMNS = ("received_at", "file_name", "line_no")

# Optional column that distinguishes files delivered under the same name.
DELIVERY_COLUMN = "delivery"


@dataclass(frozen=True, eq=False)
class FeedSpec:
    """Specification of one type of incoming CSV file.

    ``headings`` maps output column names to the file's header names, and ``required`` lists the
    mandatory columns. The warehouse pads its files with lines whose first cell is blank;
    ``has_filler`` controls whether those are skipped. ``grows`` indicates that lines may be
    appended to a file after it is first seen.
    """

    name: str
    headings: Mapping[str, str]
    required: tuple[str, ...]
    has_filler: bool
    grows: bool = False


TRACKING_FEED = FeedSpec(
    "tracking_feed",
    {
        "client_reference": "Client Reference",
        "dispatch_date": "Dispatch Date",
        "courier": "Courier",
        "tracking_number": "Tracking Number",
        "notes": "Notes",
    },
    required=("client_reference",),
    has_filler=True,
    grows=True,
)
STOCK_FEED = FeedSpec(
    "stock_feed",
    {
        "sku": "Product Code",
        "available": "Available Stock",
        "physical": "Physical Stock",
    },
    required=("sku", "available"),
    has_filler=True,
)
SKU_CHANGES_FEED = FeedSpec(
    "sku_changes",
    {"product_id": "product_id", "option_id": "product_attribute_id", "sku": "sku"},
    required=("product_id", "option_id", "sku"),
    has_filler=False,
)


@cache
def _parse_cells() -> Column:
    # A generator expression blocks filter pushdown, so each line is split once, not once per filter.
    return F.explode(F.array(split_csv_line("line_text"))).alias("cells")


@cache
def _header_columns(feed: FeedSpec) -> tuple[Column, ...]:
    indexes = [
        header_index(F.col("cells"), heading).alias(name)
        for name, heading in feed.headings.items()
    ]
    return F.size("cells").alias("width"), F.struct(*indexes).alias("index")


@cache
def _line_columns(feed: FeedSpec) -> tuple[Column, ...]:
    parse_error = (
        F.when(F.col("width").isNull(), "no_header")
        .when(F.col("cells").isNull(), "broken_quoting")
        .when(F.size("cells") != F.col("width"), "wrong_cell_count")
    )
    kind = (
        F.when(F.col("line_no") == 1, "header")
        .when(parse_error.isNotNull(), "malformed")
        .when(F.lit(feed.has_filler) & is_blank(F.get("cells", 0)), "filler")
        .otherwise("record")
    )
    cells = [
        unquoted(F.get("cells", F.col("index")[name])).alias(name)
        for name in feed.headings
    ]
    return kind.alias("kind"), parse_error.alias("problem"), *cells


def _file_key_columns(lines: DataFrame) -> list[str]:
    return [name for name in ("file_name", DELIVERY_COLUMN) if name in lines.columns]


def parse_file_headers(lines: DataFrame, feed: FeedSpec) -> DataFrame:
    """Return the column count (``width``) and known column indexes of each parseable header."""
    return (
        lines.filter(F.col("line_no") == 1)
        .select(*_file_key_columns(lines), _parse_cells())
        .filter(F.col("cells").isNotNull())
        .select(*_file_key_columns(lines), *_header_columns(feed))
    )


def parse_lines(lines: DataFrame, feed: FeedSpec) -> DataFrame:
    """Parse each line into the feed's columns, adding its ``kind`` and any error as ``problem``.

    ``kind`` is ``header``, ``malformed``, ``filler`` or ``record``. A column is null if it is
    missing from the file's header.
    """
    return (
        lookup(
            lines,
            materialize_with_stats(parse_file_headers(lines, feed)),
            _file_key_columns(lines),
        )
        .select("*", _parse_cells())
        .select(*lines.columns, *_line_columns(feed))
    )


def records(lines: DataFrame, feed: FeedSpec) -> DataFrame:
    """Return the valid records with the feed's columns as strings. Duplicates are kept."""
    return filter_valid_records(parse_lines(lines, feed), feed)


def filter_valid_records(parsed_lines: DataFrame, feed: FeedSpec) -> DataFrame:
    """Filter the output of ``parse_lines`` to valid records."""
    valid_records = parsed_lines.filter(F.col("kind") == "record")
    return valid_records.select("file_name", "line_no", "received_at", *feed.headings)


def rejected_lines(lines: DataFrame, feed: FeedSpec) -> DataFrame:
    """Return malformed and filler lines with their rejection ``reason``."""
    reason = F.coalesce("problem", F.lit("blank_first_cell"))
    return (
        parse_lines(lines, feed)
        .filter(F.col("kind").isin("malformed", "filler"))
        .select(F.lit(feed.name).alias("feed"), *lines.columns, reason.alias("reason"))
    )


def file_quality(lines: DataFrame, feed: FeedSpec) -> DataFrame:
    """Return data quality metrics per file: missing required columns and line counts by outcome."""
    kind = F.col("kind")
    counts = (
        parse_lines(lines, feed)
        .groupBy("file_name")
        .agg(
            F.count_if(kind != "header").alias("data_lines"),
            F.count_if(kind == "malformed").alias("malformed_lines"),
            F.count_if(kind == "filler").alias("skipped_lines"),
            F.count_if(kind == "record").alias("kept_lines"),
            F.count_distinct(F.when(kind == "record", F.col("line_text"))).alias(
                "different"
            ),
        )
    )
    missing_count = sum(
        F.col("index")[name].isNull().cast("int") for name in feed.required
    )
    return counts.join(parse_file_headers(lines, feed), "file_name", "left").select(
        F.lit(feed.name).alias("feed"),
        "file_name",
        missing_count.alias("missing_headings"),
        "data_lines",
        "malformed_lines",
        "skipped_lines",
        "kept_lines",
        (F.col("kept_lines") - F.col("different")).alias("repeated_lines"),
    )


def first_received(lines: DataFrame) -> Column:
    """Return a feed's earliest ``received_at`` as a scalar subquery."""
    return lines.agg(F.min("received_at")).scalar()


def latest_received_at(lines: DataFrame) -> Column:
    """Return a feed's latest ``received_at`` as a scalar subquery."""
    return lines.agg(F.max("received_at")).scalar()


def arrival_order() -> Column:
    """Return the sort key that determines the order in which feed lines are applied."""
    return F.struct(*ARRIVAL_ORDER_COLUMNS)


def latest_by_arrival(*column_names: str) -> list[Column]:
    """Return aggregates that take each column from the last line to arrive, even if it is null."""
    return [F.max_by(name, arrival_order()).alias(name) for name in column_names]
