"""String expressions that follow the shop's rules for blank values and whitespace."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Space, tab, vertical tab, carriage return, line feed and NUL.
TRIM_CHARS = " \t\x0b\r\n\x00"

# Besides null, the shop's forms store these for missing values.
BLANK_VALUES = ("", "0")

# Characters that are invalid in XML 1.0, even when escaped.
INVALID_XML_CHARS_PATTERN = r"[\x00-\x08\x0B\x0C\x0E-\x1F￾￿]"


def column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_blank(text: Column | str) -> Column:
    """Return true for null, ``''`` and ``'0'``. The result is never null."""
    return column(text).isNull() | column(text).isin(*BLANK_VALUES)


def null_if_blank(text: Column | str) -> Column:
    """Replace blank values with null."""
    return F.when(~is_blank(text), column(text))


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def empty_if_null(text: Column | str) -> Column:
    """Replace nulls with empty strings."""
    return F.coalesce(text, F.lit(""))


def trimmed(text: Column | str) -> Column:
    """Strip ``TRIM_CHARS`` from both ends. Spark's ``trim`` removes only spaces by default."""
    return F.btrim(text, F.lit(TRIM_CHARS))


def trim_upper(text: Column | str) -> Column:
    """Trim and uppercase text, for case-insensitive comparison of codes."""
    return F.upper(trimmed(text))


def trim_lower(text: Column | str) -> Column:
    """Trim and lowercase text, for comparison of emails and addresses."""
    return F.lower(trimmed(text))


def concat_with_space(first: Column | str, second: Column | str) -> Column:
    """Join two strings with a space, keeping the space even if either is null."""
    return F.concat(empty_if_null(first), F.lit(" "), empty_if_null(second))


def xml_safe(text: Column | str) -> Column:
    """Remove characters that are invalid in XML and replace null with an empty string."""
    return F.regexp_replace(empty_if_null(text), INVALID_XML_CHARS_PATTERN, "")
