"""Welch's t-test between country cohorts of one pollutant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlytics.functions.stats import welch_columns
from airlytics.operators.filters import parse_cap, select_cohorts


def welch_t_test(
    clean: DataFrame,
    country_a: str,
    country_b: str,
    pollutant: str,
    cap: float | None = None,
) -> DataFrame:
    """One row: cohort sizes and means, t, Welch's df, two-sided p and the 5 percent verdict."""
    cohorts = select_cohorts(clean, country_a, country_b, pollutant, cap)
    is_a = F.col("cohort") == "a"
    stats = cohorts.agg(
        F.count_if(is_a).alias("n_a"),
        F.count_if(~is_a).alias("n_b"),
        F.avg(F.when(is_a, F.col("value"))).alias("mean_a"),
        F.avg(F.when(~is_a, F.col("value"))).alias("mean_b"),
        F.var_samp(F.when(is_a, F.col("value"))).alias("var_a"),
        F.var_samp(F.when(~is_a, F.col("value"))).alias("var_b"),
    )
    return stats.select(
        F.lit(country_a).alias("country_a"),
        F.lit(country_b).alias("country_b"),
        F.lit(pollutant).alias("pollutant"),
        "n_a",
        "n_b",
        "mean_a",
        "mean_b",
        *welch_columns(F.col("n_a"), F.col("mean_a"), F.col("var_a"), F.col("n_b"), F.col("mean_b"), F.col("var_b")),
    )


def cohort_stats(clean: DataFrame, cap: float | None = None) -> DataFrame:
    """Size, mean and sample variance per (pollutant, country), after an optional cap."""
    cap = parse_cap(cap)
    kept = clean.where(F.col("pollutant").isNotNull() & F.col("country_label").isNotNull())
    if cap is not None:
        kept = kept.where(F.col("value") <= F.lit(cap))
    return kept.groupBy("pollutant", F.col("country_label").alias("country")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("mean"),
        F.var_samp("value").alias("var"),
    )


def ttest_all_country_pairs(clean: DataFrame, cap: float | None = None) -> DataFrame:
    """Welch tests for every pollutant and unordered pair of countries that have its readings.

    Rows are first reduced to one line of sufficient statistics per
    (pollutant, country); only those lines are paired, never the readings.
    """
    stats = cohort_stats(clean, cap)
    a = stats.alias("a")
    b = stats.alias("b")
    pairs = a.join(b, (F.col("a.pollutant") == F.col("b.pollutant")) & (F.col("a.country") < F.col("b.country")))
    return pairs.select(
        F.col("a.pollutant").alias("pollutant"),
        F.col("a.country").alias("country_a"),
        F.col("b.country").alias("country_b"),
        F.col("a.n").alias("n_a"),
        F.col("b.n").alias("n_b"),
        F.col("a.mean").alias("mean_a"),
        F.col("b.mean").alias("mean_b"),
        *welch_columns(
            F.col("a.n"), F.col("a.mean"), F.col("a.var"), F.col("b.n"), F.col("b.mean"), F.col("b.var")
        ),
    )
