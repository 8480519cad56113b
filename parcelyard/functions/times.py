"""Column expressions for timestamps without a time zone (``timestamp_ntz``).

Several Spark functions (``date_format``, ``date_trunc``, ``unix_timestamp``) convert these through
the session time zone, which shifts them at DST transitions. The functions here avoid that.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelyard.functions.text import column

TIMESTAMP_TYPE = "timestamp_ntz"
TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def timestamp_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return F.lit(timestamp.isoformat(sep=" ")).cast(TIMESTAMP_TYPE)


def as_time(text: Column | str) -> Column:
    """Strictly parse a ``yyyy-MM-dd HH:mm:ss`` timestamp, returning null for invalid input."""
    return F.when(
        column(text).rlike(TIMESTAMP_PATTERN), column(text).try_cast(TIMESTAMP_TYPE)
    )


def format_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return F.substring_index(column(timestamp).cast("string"), ".", 1)


def truncate_to_day(timestamp: Column | str) -> Column:
    """Return the date part of a timestamp."""
    return column(timestamp).cast("date")


def truncate_to_week(timestamp: Column | str) -> Column:
    """Return the Monday on or before a timestamp."""
    return F.trunc(truncate_to_day(timestamp), "week")


def truncate_to_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's month."""
    return F.trunc(truncate_to_day(timestamp), "month")


def month_key(timestamp: Column | str) -> Column:
    """Return a timestamp's month as a ``yyyyMM`` integer, or 0 for null."""
    return F.zeroifnull(
        F.year(truncate_to_day(timestamp)) * 100 + F.month(truncate_to_day(timestamp))
    )


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return truncate_to_day(timestamp).cast(TIMESTAMP_TYPE) + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (column(end) - column(start)).cast("bigint")


def format_file_date(day: Column | str) -> Column:
    """Format a date as ``yyyyMMdd`` for use in file names."""
    return F.translate(column(day).cast("string"), "-", "")


def stamped_day(file_name: Column | str) -> Column:
    """Parse the first eight consecutive digits of a file name as a date, or null if invalid."""
    digits = F.regexp_extract(file_name, "[0-9]{8}", 0)
    return truncate_to_day(
        as_time(F.regexp_replace(digits, "(....)(..)(..)", "$1-$2-$3 00:00:00"))
    )
