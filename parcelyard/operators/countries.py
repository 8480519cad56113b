"""Country name and shipping zone lookups. Codes match exactly; duplicates use the first entry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelyard.functions.text import column
from parcelyard.operators.joins import broadcast_if_small, lookup
from parcelyard.sources.tables import has_small_inputs


def _join_country_attribute(
    df: DataFrame,
    countries: DataFrame,
    country_col: Column | str,
    attribute: str,
    output_col: str,
) -> DataFrame:
    if has_small_inputs(countries):
        # Coalesce to one partition so that the aggregation needs no shuffle.
        countries = countries.coalesce(1)
    country_lookup = (
        countries.filter(F.col(attribute).isNotNull())
        .groupBy(F.col("country_code").alias("_country"))
        .agg(F.min_by(attribute, "entry_id").alias(output_col))
    )
    keyed_df = df.withColumn("_country", column(country_col))
    return lookup(keyed_df, broadcast_if_small(country_lookup), "_country").drop(
        "_country"
    )


def assign_zones(
    df: DataFrame, countries: DataFrame, country_col: Column | str
) -> DataFrame:
    """Add the ``zone_code`` for a country column, or null if the country has no zone."""
    return _join_country_attribute(df, countries, country_col, "zone_code", "zone_code")


def attach_country_names(
    df: DataFrame, countries: DataFrame, *columns: str
) -> DataFrame:
    """Add ``<column>_name`` for each country code column, or null for an unknown code."""
    for country_col in columns:
        df = _join_country_attribute(
            df, countries, country_col, "country_name", f"{country_col}_name"
        )
    return df


def get_delivery_zones(contacts: DataFrame, countries: DataFrame) -> DataFrame:
    """Return the delivery ``zone_code`` of each order that has a header."""
    return assign_zones(contacts, countries, "delivery_country").select(
        "order_id", "zone_code"
    )
