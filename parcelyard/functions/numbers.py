"""Column expressions for numbers and money. Money stays decimal until it is formatted for output."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelyard.functions.text import column

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(38,2)"
MEASURE_TYPE = "decimal(12,3)"

# Up to nine integer digits and three decimal places, with optional surrounding whitespace.
NUMBER_PATTERN = (
    r"\A[ \t\x0B\r\n\x00]*+-?[0-9]{1,9}(?:\.[0-9]{1,3})?[ \t\x0B\r\n\x00]*+\z"
)


def as_number(text: Column | str) -> Column:
    """Parse manually entered text as a decimal. Values like ``n/a``, ``4,95`` or ``1e3`` yield null."""
    value = column(text)
    return F.when(value.rlike(NUMBER_PATTERN), value.try_cast(MEASURE_TYPE))


def as_count(text: Column | str) -> Column:
    """Parse text as a stock level or quantity, truncating any fractional part."""
    return as_number(text).cast("bigint")


def as_money(text: Column | str) -> Column:
    """Parse text as a monetary amount."""
    return round_money(as_number(text))


def round_money(amount: Column) -> Column:
    """Round an amount to two decimal places, with ties rounded away from zero."""
    return F.round(amount, 2).cast(MONEY_TYPE)


def to_grams(kilograms: Column | str) -> Column:
    """Convert a catalogue weight to whole grams, the unit used by rates and the warehouse."""
    return (column(kilograms) * 1000).cast("bigint")


def net_of_vat(
    amount: Column | str, is_vat_free: Column | str, net_factor: Decimal
) -> Column:
    """Return the amount excluding VAT. VAT is deducted only where ``is_vat_free`` is ``'no'``."""
    gross = column(amount)
    return F.when(
        column(is_vat_free) == "no", round_money(gross * F.lit(net_factor))
    ).otherwise(gross)


def money_text(amount: Column | str) -> Column:
    """Format an amount for the warehouse, e.g. ``1,294.95``. Null becomes ``0.00``."""
    return F.format_number(F.zeroifnull(amount), 2)


def total(values: Column | str) -> Column:
    """Sum the values, returning 0 instead of null for empty or all-null input."""
    return F.zeroifnull(F.sum(values))


def sum_money(amounts: Column | str) -> Column:
    """Sum monetary amounts as a decimal wide enough to avoid overflow."""
    return total(amounts).cast(MONEY_TOTAL_TYPE)


def deterministic_sum(values: Column | str) -> Column:
    """Sum doubles as decimals so that the result does not depend on row order."""
    return F.sum(column(values).cast("decimal(38,9)")).cast("double")
