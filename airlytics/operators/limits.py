"""Rule-based outlier handling: per (unit, pollutant) upper limits.

A reading breaks its rule when its exact (unit, pollutant) pair has a rule and
its value is strictly greater than ``max_value``; equal is accepted, and a
reading with no rule is always kept. Units and pollutants are compared
exactly, so another case, spacing or Unicode form matches no rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlytics.runtime import sized_broadcast

RULE_KEYS = ["unit", "pollutant"]


def _breaks(readings: DataFrame, rules: DataFrame):
    return (
        (readings["unit"] == rules["unit"])
        & (readings["pollutant"] == rules["pollutant"])
        & (readings["value"] > rules["max_value"])
    )


def remove_outliers(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Rows of ``readings`` that break no rule (anti join against the size-checked rules)."""
    r = sized_broadcast(rules.select(*RULE_KEYS, "max_value"))
    return readings.join(r, _breaks(readings, r), "left_anti")


def rejected_outliers(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Rows of ``readings`` that break a rule, with the limit they broke."""
    r = sized_broadcast(rules.select(*RULE_KEYS, "max_value"))
    return readings.join(r, _breaks(readings, r), "inner").select(
        *[readings[c] for c in readings.columns], r["max_value"]
    )


def audit_limits(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Violations per rule (rules without one are left out) and their total on every row.

    Run on clean rows it returns nothing, which is the pass condition of the
    cleaning job.
    """
    per_rule = (
        rejected_outliers(readings.select(*RULE_KEYS, "value"), rules)
        .groupBy(*RULE_KEYS, "max_value")
        .agg(F.count(F.lit(1)).alias("violations"))
    )
    # At most one row per rule is left, so one window over all of them is small.
    total = F.sum("violations").over(Window.partitionBy())
    return per_rule.select("unit", "pollutant", "max_value", "violations", total.alias("total_violations"))


def outliers_by_unit(rejected: DataFrame, rules: DataFrame) -> DataFrame:
    """Rejected rows per rule unit, units without rejections reported as zero."""
    units = rules.select("unit").distinct()
    counts = rejected.groupBy("unit").agg(F.count(F.lit(1)).alias("rejected_rows"))
    return units.join(counts, "unit", "left").select(
        "unit", F.coalesce("rejected_rows", F.lit(0)).cast("bigint").alias("rejected_rows")
    )


def rule_coverage(deduplicated: DataFrame, rules: DataFrame) -> DataFrame:
    """Every (pollutant, unit) pair of the readings, whether a rule covers it and what it rejects."""
    r = sized_broadcast(rules.select(*RULE_KEYS, "max_value"))
    pairs = deduplicated.groupBy("pollutant", "unit", "value").agg(F.count(F.lit(1)).alias("_n"))
    joined = pairs.join(
        r,
        (pairs["unit"] == r["unit"]) & (pairs["pollutant"] == r["pollutant"]),
        "left",
    )
    return joined.groupBy(pairs["pollutant"], pairs["unit"]).agg(
        F.sum("_n").alias("rows"),
        F.max(r["max_value"].isNotNull()).alias("has_rule"),
        F.max(r["max_value"]).alias("max_value"),
        F.coalesce(F.sum(F.when(pairs["value"] > r["max_value"], F.col("_n"))), F.lit(0)).alias("rejected"),
    ).select(
        "pollutant", "unit", F.col("rows").cast("bigint"), "has_rule", "max_value",
        F.col("rejected").cast("bigint"),
    )


def outlier_rate_by_city(deduplicated: DataFrame, rules: DataFrame) -> DataFrame:
    """Share of ruled readings per (city, pollutant, unit) that the limits reject."""
    r = sized_broadcast(rules.select(*RULE_KEYS, "max_value"))
    ruled = deduplicated.join(r, RULE_KEYS, "inner")
    return ruled.groupBy("city", "pollutant", "unit").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("value") > F.col("max_value"), 1)).alias("rejected"),
    ).select(
        "city", "pollutant", "unit", "rows", "rejected",
        (F.col("rejected") / F.col("rows")).alias("rate"),
    )


# Rejected rows per rule unit, zeros included, over a view of the deduplicated readings.
OUTLIERS_BY_UNIT_SQL = """
SELECT u.unit, count(d.unit) AS rejected_rows
FROM (SELECT DISTINCT unit FROM pollutant_limits) u
LEFT JOIN (
  SELECT d.unit FROM deduplicated_readings d
  JOIN pollutant_limits r ON r.unit = d.unit AND r.pollutant = d.pollutant AND d."value" > r.max_value
) d ON d.unit = u.unit
GROUP BY u.unit
"""

# Rule coverage of every (pollutant, unit) pair of the deduplicated readings.
RULE_COVERAGE_SQL = """
SELECT d.pollutant, d.unit, count(*) AS rows, bool_or(r.max_value IS NOT NULL) AS has_rule,
       max(r.max_value) AS max_value, count(*) FILTER (WHERE d."value" > r.max_value) AS rejected
FROM deduplicated_readings d
LEFT JOIN pollutant_limits r ON r.unit = d.unit AND r.pollutant = d.pollutant
GROUP BY d.pollutant, d.unit
"""

# Share of ruled readings per (city, pollutant, unit) that break their rule.
OUTLIER_RATE_BY_CITY_SQL = """
SELECT d.city, d.pollutant, d.unit, count(*) AS rows,
       count(*) FILTER (WHERE d."value" > r.max_value) AS rejected,
       (count(*) FILTER (WHERE d."value" > r.max_value)) / count(*) AS rate
FROM deduplicated_readings d
JOIN pollutant_limits r ON r.unit = d.unit AND r.pollutant = d.pollutant
GROUP BY d.city, d.pollutant, d.unit
"""
