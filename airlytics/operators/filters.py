"""The dashboard's optional equality filters and the t-test's cohort selection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Filter parameter -> column of the clean readings it tests.
FILTER_COLUMNS = {
    "country": "country_label",
    "city": "city",
    "pollutant": "pollutant",
    "unit": "unit",
}


def given(value: str | None) -> bool:
    """A parameter counts only when it is present and not empty."""
    return value is not None and value != ""


def filter_readings(
    df: DataFrame,
    country: str | None = None,
    city: str | None = None,
    pollutant: str | None = None,
    unit: str | None = None,
) -> DataFrame:
    """Rows whose columns equal every given parameter exactly (case, spaces, Unicode form).

    Absent or empty parameters add no condition, so the plan holds only the
    filters in use and Spark pushes them to the scan. A null never matches.
    """
    params = {"country": country, "city": city, "pollutant": pollutant, "unit": unit}
    for name, value in params.items():
        if given(value):
            df = df.where(F.col(FILTER_COLUMNS[name]) == F.lit(value))
    return df


def parse_cap(cap) -> float | None:
    """An optional numeric cap; 0 is a real cap."""
    if cap is None or cap == "":
        return None
    return float(cap)


def select_cohorts(
    df: DataFrame,
    country_a: str,
    country_b: str,
    pollutant: str,
    cap: float | None = None,
) -> DataFrame:
    """The two country cohorts of one pollutant, optionally capped at ``value <= cap``.

    Units are not separated. Raises ``ValueError`` when a country or the
    pollutant is missing or both countries are the same.
    """
    if not (given(country_a) and given(country_b) and given(pollutant)):
        raise ValueError("country_a, country_b and pollutant are required")
    if country_a == country_b:
        raise ValueError("the two countries must differ")
    cap = parse_cap(cap)
    kept = df.where(
        (F.col("pollutant") == F.lit(pollutant)) & F.col("country_label").isin(country_a, country_b)
    )
    if cap is not None:
        kept = kept.where(F.col("value") <= F.lit(cap))
    return kept.select(
        "record_id",
        F.when(F.col("country_label") == F.lit(country_a), F.lit("a")).otherwise(F.lit("b")).alias("cohort"),
        "country_label",
        "value",
    )
