"""Box plot statistics: exact quartiles and 1.5 IQR whiskers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlytics.operators.filters import filter_readings
from airlytics.operators.quantiles import beside, exact_quantiles
from airlytics.runtime import cut_lineage

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
WHISKER_IQR = 1.5
BOX_COLUMNS = ("q1", "median", "q3", "lower_whisker", "upper_whisker")


def box_stats(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group of ``keys``: n, quartiles, whisker ends and the number of values beyond them.

    A whisker ends at the farthest value within 1.5 IQR of its quartile. Without
    keys the result is one row for all of ``df``. Null values are ignored.
    """
    values = df.where(F.col("value").isNotNull())
    quartiles = exact_quantiles(values, keys, QUARTILES)
    value, reach = F.col("value"), F.lit(WHISKER_IQR) * (F.col("q3") - F.col("q1"))
    low, high = value < F.col("q1") - reach, value > F.col("q3") + reach
    whiskers = beside(values.select(*keys, "value"), quartiles, keys, ["q1", "q3"]).groupBy(*keys).agg(
        F.least(F.min(F.when(~low, value)), F.min("q1")).alias("lower_whisker"),
        F.greatest(F.max(F.when(~high, value)), F.max("q3")).alias("upper_whisker"),
        F.count_if(low | high).alias("outliers"),
    )
    return beside(quartiles, cut_lineage(whiskers), keys, ["lower_whisker", "upper_whisker", "outliers"])


def box_summary(
    clean: DataFrame,
    country: str | None = None,
    city: str | None = None,
    pollutant: str | None = None,
    unit: str | None = None,
) -> DataFrame:
    """One row of box statistics over the filtered values; n 0 and nulls when nothing matches."""
    kept = filter_readings(clean, country=country, city=city, pollutant=pollutant, unit=unit)
    return box_stats(kept, []).select("n", *BOX_COLUMNS)


def box_outliers(
    clean: DataFrame,
    country: str | None = None,
    city: str | None = None,
    pollutant: str | None = None,
    unit: str | None = None,
) -> DataFrame:
    """Filtered rows strictly beyond either whisker; reported, never removed."""
    kept = filter_readings(clean, country=country, city=city, pollutant=pollutant, unit=unit)
    stats = box_stats(kept, [])
    low = stats.select("lower_whisker").scalar()
    high = stats.select("upper_whisker").scalar()
    return kept.where((F.col("value") < low) | (F.col("value") > high)).select("record_id", "city", "value")


def box_summary_by_city_pollutant(clean: DataFrame) -> DataFrame:
    """Box statistics and outlier count for every (city, pollutant, unit)."""
    return box_stats(clean, ["city", "pollutant", "unit"]).select(
        "city", "pollutant", "unit", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"
    )


def approx_box_summary_by_city_pollutant(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per (city, pollutant, unit) from a bounded quantile sketch per group."""
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    out = clean.groupBy("city", "pollutant", "unit").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(
        "city", "pollutant", "unit", "n",
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
    )
