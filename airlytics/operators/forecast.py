"""Daily pollution levels one day ahead, with the forecasts of the last days beside what came."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlytics.functions.calendar import utc_day
from airlytics.operators.quantiles import beside
from airlytics.runtime import cut_lineage

DAYS = 30
# Earlier levels of a series whose median is a forecast; the mean of all of them is the first choice.
MEDIANS = (100, 20)
SERIES = ["country", "city", "pollutant", "unit"]
# Errors are summed as exact decimals, so that a choice never depends on the order of rows.
_LARGEST_ERROR = 1e15


def forecast_daily_levels(clean: DataFrame, days: int = DAYS) -> DataFrame:
    """Forecast of every series for each of the last ``days`` days with a level, and for the day after.

    A series is one country label, city, pollutant and unit; its level on a day (UTC) is the
    mean of its values. ``baseline`` is the mean of its earlier levels. ``forecast`` is that
    mean or the median of the latest 100 or 20 earlier levels: whichever had the smallest
    total error for the pollutant and unit on all days before. So no forecast sees its own day
    or a later one. ``actual`` is null on the day after the last; a series' first level has
    neither baseline nor forecast. Readings without a city or a time are left out.
    """
    dated = clean.where("city IS NOT NULL AND last_updated IS NOT NULL AND value IS NOT NULL")
    # One row per series and day from here on, however many readings a city has.
    levels = cut_lineage(
        dated.withColumnRenamed("country_label", "country")
        .groupBy(*SERIES, utc_day(F.col("last_updated")).alias("day"))
        .agg(F.avg("value").alias("actual"))
    )
    last = levels.select(F.max("day")).scalar()
    tomorrow = levels.select(*SERIES).distinct().select(
        "*", F.date_add(last, 1).alias("day"), F.lit(None).cast("double").alias("actual")
    )
    in_order = Window.partitionBy(*SERIES).orderBy("day")
    guesses = [F.avg("actual").over(in_order.rowsBetween(Window.unboundedPreceding, -1))]
    guesses += [F.percentile("actual", F.lit(0.5)).over(in_order.rowsBetween(-n, -1)) for n in MEDIANS]
    guessed = cut_lineage(levels.unionByName(tomorrow).withColumn("guesses", F.array(*guesses)))

    def missed(i: int):
        error = F.least(F.abs(F.col("actual") - F.col("guesses")[i]), F.lit(_LARGEST_ERROR))
        return F.coalesce(F.sum(error.cast("decimal(25,6)")), F.lit(0)).alias(f"missed_{i}")

    kind = ["pollutant", "unit"]
    choices = range(len(guesses))
    # One row per pollutant, unit and day: the window holds a calendar, not the readings.
    before = Window.partitionBy(*kind).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    judged = guessed.groupBy(*kind, "day").agg(*[missed(i) for i in choices])
    totals = F.array(*[F.struct(F.sum(f"missed_{i}").over(before).alias("missed"), F.lit(i).alias("choice")) for i in choices])
    best = judged.select(*kind, "day", F.array_min(totals)["choice"].alias("choice"))
    shown = guessed.where(F.col("day") > F.date_sub(last, days))
    return beside(shown, best, [*kind, "day"], ["choice"]).select(
        *SERIES, "day", "actual", F.col("guesses")[0].alias("baseline"), F.get("guesses", "choice").alias("forecast")
    )


# The same forecasts over a view of the clean readings.
FORECAST_DAILY_LEVELS_SQL = """
SELECT * FROM (
WITH levels AS (
  SELECT country_label AS country, city, pollutant, unit, CAST(last_updated AS DATE) AS day, avg("value") AS actual
  FROM clean_readings WHERE city IS NOT NULL AND last_updated IS NOT NULL GROUP BY ALL
), guessed AS (
  SELECT *, avg(actual) OVER (series ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS baseline,
         median(actual) OVER (series ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING) AS long_median,
         median(actual) OVER (series ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS short_median
  FROM (
    SELECT * FROM levels
    UNION ALL
    SELECT DISTINCT country, city, pollutant, unit, (SELECT max(day) + 1 FROM levels), CAST(NULL AS DOUBLE) FROM levels
  )
  WINDOW series AS (PARTITION BY country, city, pollutant, unit ORDER BY day)
), missed AS (
  SELECT pollutant, unit, day,
         coalesce(sum(CAST(abs(actual - baseline) AS DECIMAL(25, 6))), 0) AS by_baseline,
         coalesce(sum(CAST(abs(actual - long_median) AS DECIMAL(25, 6))), 0) AS by_long,
         coalesce(sum(CAST(abs(actual - short_median) AS DECIMAL(25, 6))), 0) AS by_short
  FROM guessed GROUP BY ALL
), so_far AS (
  SELECT pollutant, unit, day, sum(by_baseline) OVER before AS by_baseline, sum(by_long) OVER before AS by_long,
         sum(by_short) OVER before AS by_short
  FROM missed
  WINDOW before AS (PARTITION BY pollutant, unit ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT g.country, g.city, g.pollutant, g.unit, g.day, g.actual, g.baseline,
       CASE WHEN s.by_baseline IS NULL OR s.by_baseline <= least(s.by_long, s.by_short) THEN g.baseline
            WHEN s.by_long <= s.by_short THEN g.long_median ELSE g.short_median END AS forecast
FROM guessed g JOIN so_far s
  ON s.pollutant IS NOT DISTINCT FROM g.pollutant AND s.unit IS NOT DISTINCT FROM g.unit AND s.day = g.day
WHERE g.day > (SELECT max(day) FROM levels) - 30
)
"""
