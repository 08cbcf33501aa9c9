"""Choices of the dashboard's cascading selectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlytics.operators.filters import filter_readings
from airlytics.operators.ordering import with_global_position


def distinct_values(df: DataFrame, column: str, name: str | None = None) -> DataFrame:
    """Distinct non-null values of ``column``, numbered from 1 in code-point order."""
    name = name or column
    values = df.where(F.col(column).isNotNull()).select(F.col(column).alias(name)).distinct()
    return with_global_position(values, [F.col(name)]).select(F.col("position").cast("int"), name)


def list_countries(clean: DataFrame) -> DataFrame:
    return distinct_values(clean, "country_label", "country")


def list_cities(clean: DataFrame, country: str | None = None) -> DataFrame:
    return distinct_values(filter_readings(clean, country=country), "city")


def list_pollutants(clean: DataFrame, country: str | None = None, city: str | None = None) -> DataFrame:
    return distinct_values(filter_readings(clean, country=country, city=city), "pollutant")


def list_units(
    clean: DataFrame,
    country: str | None = None,
    city: str | None = None,
    pollutant: str | None = None,
) -> DataFrame:
    return distinct_values(filter_readings(clean, country=country, city=city, pollutant=pollutant), "unit")


def facet_index(clean: DataFrame) -> DataFrame:
    """Every (country, city, pollutant, unit) combination with its row count.

    One grouped pass feeds all four selectors: a selector's choices are the
    distinct non-null values of its column among combinations matching the
    other selections.
    """
    return clean.groupBy(
        F.col("country_label").alias("country"), "city", "pollutant", "unit"
    ).agg(F.count(F.lit(1)).alias("readings"))


def approx_distinct_cities_by_country(clean: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Rows and an estimated distinct-city count per country from a HyperLogLog sketch.

    The sketch has a fixed size per group, so countries of any size cost the
    same memory. The sketch lists its values while they are few, so counts in the hundreds are exact.
    """
    return (
        clean.where(F.col("country_label").isNotNull())
        .groupBy(F.col("country_label").alias("country"))
        .agg(
            F.count(F.lit(1)).alias("exact_rows"),
            F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("city", log2_buckets)), F.lit(0)).alias("approx_cities"),
        )
    )


# Every (country, city, pollutant, unit) combination with its row count.
FACET_INDEX_SQL = """
SELECT country_label AS country, city, pollutant, unit, count(*) AS readings
FROM clean_readings
GROUP BY country_label, city, pollutant, unit
"""

# Distinct countries numbered in code-point order.
LIST_COUNTRIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY country) AS INTEGER) AS position, country
FROM (SELECT DISTINCT country_label AS country FROM clean_readings WHERE country_label IS NOT NULL)
"""


# Distinct cities, pollutants and units (no filters) numbered in code-point order.
LIST_CITIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY city) AS INTEGER) AS position, city
FROM (SELECT DISTINCT city FROM clean_readings WHERE city IS NOT NULL)
"""

LIST_POLLUTANTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY pollutant) AS INTEGER) AS position, pollutant
FROM (SELECT DISTINCT pollutant FROM clean_readings WHERE pollutant IS NOT NULL)
"""

LIST_UNITS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY unit) AS INTEGER) AS position, unit
FROM (SELECT DISTINCT unit FROM clean_readings WHERE unit IS NOT NULL)
"""

# Distinct cities per country; exact, which the estimate must equal at these sizes.
APPROX_DISTINCT_CITIES_BY_COUNTRY_SQL = """
SELECT country_label AS country, count(*) AS exact_rows, count(DISTINCT city) AS approx_cities
FROM clean_readings
WHERE country_label IS NOT NULL
GROUP BY country_label
"""
