"""Column expressions for parsing CSV lines.

Spark's CSV reader maps fields by position, uses one schema for all files, and silently repairs
malformed quoting. The warehouse's columns vary from file to file and malformed lines must be
reported, so lines are split with these expressions instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelyard.functions.text import column

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
QUOTED_FIELD_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
UNQUOTED_FIELD_PATTERN = r'[^",]*+'
VALID_LINE_PATTERN = (
    rf'\A(?:(?:"{QUOTED_FIELD_PATTERN}"|{UNQUOTED_FIELD_PATTERN}),)*+\z'
)
FIELD_PATTERN = rf'"?+((?<="){QUOTED_FIELD_PATTERN}|{UNQUOTED_FIELD_PATTERN})"?+,'


def split_csv_line(line: Column | str) -> Column:
    """Split a line into fields, leaving inner quotes escaped. Malformed quoting yields null."""
    line_col = column(line)
    terminated = F.concat(line_col, F.lit(","))
    return F.when(~line_col.contains('"'), F.split(line_col, ",")).when(
        terminated.rlike(VALID_LINE_PATTERN),
        F.regexp_extract_all(terminated, F.lit(FIELD_PATTERN), 1),
    )


def unquoted(cell: Column) -> Column:
    """Unescape the doubled quotes in a field returned by ``split_csv_line``."""
    return F.replace(cell, F.lit('""'), F.lit('"'))


def header_index(headings: Column, column_name: str) -> Column:
    """Return the zero-based index of a column name's last occurrence, or null if it is absent."""
    reverse_position = F.array_position(F.reverse(headings), column_name)
    return F.when(reverse_position > 0, F.size(headings) - reverse_position).cast("int")
