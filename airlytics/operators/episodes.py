"""Spells of unusually bad air."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlytics.operators.boxplot import box_stats
from airlytics.operators.quantiles import beside
from airlytics.runtime import cut_lineage

# Share of a whisker by which a level must exceed it: sums in another order differ by less.
ROUNDING = 1e-9


def pollution_episodes(clean: DataFrame) -> DataFrame:
    """Start, end, length, mean and peak of every unbroken run of high levels.

    A series is one country label, city, pollutant and unit; its level at an instant is the
    mean of its values then. Levels above the upper whisker of the series' box plot are
    high, and only a level that is not high ends an episode. Readings without a time are
    left out.
    """
    series = ["country", "city", "pollutant", "unit"]
    dated = clean.where("last_updated IS NOT NULL AND value IS NOT NULL").withColumnRenamed("country_label", "country")
    levels = cut_lineage(dated.groupBy(*series, "last_updated").agg(F.avg("value").alias("value")))
    judged = beside(levels, box_stats(levels, series), series, ["upper_whisker"])
    high = F.col("value") > F.col("upper_whisker") + F.abs("upper_whisker") * ROUNDING
    # One row per instant here, however many readings a city has.
    so_far = Window.partitionBy(*series).orderBy("last_updated").rowsBetween(Window.unboundedPreceding, 0)
    runs = judged.withColumn("high", high).withColumn("run", F.count_if(~F.col("high")).over(so_far)).where("high")
    return runs.groupBy(*series, "run").agg(
        F.min("last_updated").alias("start_time"),
        F.max("last_updated").alias("end_time"),
        F.count("*").alias("instants"),
        F.avg("value").alias("mean"),
        F.max("value").alias("peak"),
    ).drop("run")


# The same episodes over a view of the clean readings.
POLLUTION_EPISODES_SQL = """
SELECT country, city, pollutant, unit, min(moment) AS start_time, max(moment) AS end_time, count(*) AS instants,
       avg(level) AS mean, max(level) AS peak
FROM (
  SELECT *, row_number() OVER (PARTITION BY country, city, pollutant, unit ORDER BY moment)
          - row_number() OVER (PARTITION BY country, city, pollutant, unit, high ORDER BY moment) AS run
  FROM (
    SELECT *, level > (1 + 1e-9) * greatest(q3, max(level) FILTER (WHERE level <= q3 + 1.5 * (q3 - q1)) OVER series) AS high
    FROM (
      SELECT *, sorted[CAST(floor(low) AS INT) + 1] + (low - floor(low)) * (sorted[CAST(ceil(low) AS INT) + 1] - sorted[CAST(floor(low) AS INT) + 1]) AS q1,
             sorted[CAST(floor(high_at) AS INT) + 1] + (high_at - floor(high_at)) * (sorted[CAST(ceil(high_at) AS INT) + 1] - sorted[CAST(floor(high_at) AS INT) + 1]) AS q3
      FROM (SELECT *, list_sort(list(level) OVER series) AS sorted,
                   greatest(0.25 * count(*) OVER series - 0.5, 0) AS low,
                   least(0.75 * count(*) OVER series - 0.5, count(*) OVER series - 1) AS high_at
      FROM (
        SELECT country_label AS country, city, pollutant, unit, last_updated AS moment, avg("value") AS level
        FROM clean_readings WHERE last_updated IS NOT NULL GROUP BY ALL
      )
      WINDOW series AS (PARTITION BY country, city, pollutant, unit))
    )
    WINDOW series AS (PARTITION BY country, city, pollutant, unit)
  )
)
WHERE high
GROUP BY country, city, pollutant, unit, run
"""
