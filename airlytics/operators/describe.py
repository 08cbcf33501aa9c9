"""Descriptive statistics of clean values, overall or per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlytics.operators.filters import filter_readings
from airlytics.operators.quantiles import exact_quantiles


STATISTICS = ("mean", "median", "stddev", "max", "min", "count")


def summary_columns(value: str = "value") -> list[Column]:
    """Mean, exact median, sample deviation, max, min and row count.

    ``median`` is exact (the mean of the two middle values for an even count);
    its buffer holds one entry per distinct value, merged across map tasks.
    Undefined statistics are null: no rows give null everywhere but count 0,
    one row gives a null deviation.
    """
    v = F.col(value)
    return [
        F.avg(v).alias("mean"),
        F.median(v).alias("median"),
        F.stddev_samp(v).alias("stddev"),
        F.max(v).alias("max"),
        F.min(v).alias("min"),
        F.count(F.lit(1)).alias("count"),
    ]


def _nan_to_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(
        *[F.when(~F.isnan(c), F.col(c)).alias(c) if c in cols else F.col(c) for c in df.columns]
    )


def describe_by(clean: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The statistics of :func:`summary_columns` per group; no task holds a group's distinct values."""
    plain = [c for name, c in zip(STATISTICS, summary_columns(), strict=True) if name != "median"]
    out = exact_quantiles(clean, keys, {"median": 0.5}, plain)
    return _nan_to_null(out.select(*keys, *STATISTICS), ["stddev"])


def describe_values(clean: DataFrame, country: str | None = None, pollutant: str | None = None) -> DataFrame:
    """One row of statistics over the readings of an optional country and pollutant."""
    return describe_by(filter_readings(clean, country=country, pollutant=pollutant), [])


def describe_by_country_pollutant(clean: DataFrame) -> DataFrame:
    """The describe statistics for every (country, pollutant) pair, nulls as their own groups."""
    return describe_by(clean.withColumnRenamed("country_label", "country"), ["country", "pollutant"])


def approx_describe_by_country_pollutant(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """As :func:`describe_by_country_pollutant` with a fixed-size quantile sketch for the median.

    ``percentile_approx`` keeps a bounded summary per group whatever its size;
    an accuracy of 10000 bounds the rank error by n / 10000. Groups of at most
    100 rows get one of their two middle values.
    """
    v = F.col("value")
    out = clean.groupBy(F.col("country_label").alias("country"), "pollutant").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("stddev"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.percentile_approx(v, 0.5, accuracy).alias("approx_median"),
    )
    return _nan_to_null(out, ["stddev"]).select(
        "country", "pollutant", "count", "mean", "stddev", "min", "max", "approx_median"
    )


# Per (country, pollutant) statistics over a view of the clean readings.
DESCRIBE_BY_COUNTRY_POLLUTANT_SQL = """
SELECT country_label AS country, pollutant, avg("value") AS mean, median("value") AS median,
       stddev_samp("value") AS stddev, max("value") AS max, min("value") AS min, count(*) AS count
FROM clean_readings
GROUP BY country_label, pollutant
"""


# Statistics of all clean values.
DESCRIBE_VALUES_SQL = """
SELECT avg("value") AS mean, median("value") AS median, stddev_samp("value") AS stddev,
       max("value") AS max, min("value") AS min, count(*) AS count
FROM clean_readings
"""
