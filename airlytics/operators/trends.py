"""How pollution develops from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlytics.functions.calendar import utc_month


def monthly_trends(clean: DataFrame) -> DataFrame:
    """Readings, mean and max per country, city, pollutant, unit and month, beside the month before.

    Months are those of ``last_updated`` in UTC; readings without one are left out. Texts
    compare exactly and null is a group of its own. ``previous_mean`` is null if the
    calendar month directly before has no readings.
    """
    series = ["country", "city", "pollutant", "unit"]
    dated = clean.where(F.col("last_updated").isNotNull()).withColumnRenamed("country_label", "country")
    months = dated.groupBy(*series, utc_month(F.col("last_updated")).alias("month")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("value").alias("mean"), F.max("value").alias("max")
    )
    # A series has one row per month here, however many readings it has.
    before = Window.partitionBy(*series).orderBy("month")
    follows = F.add_months(F.lag("month").over(before), 1) == F.col("month")
    return months.withColumn("previous_mean", F.when(follows, F.lag("mean").over(before)))


# The same report over a view of the clean readings.
MONTHLY_TRENDS_SQL = """
SELECT country_label AS country, city, pollutant, unit, CAST(date_trunc('month', last_updated) AS DATE) AS month,
       count(*) AS readings, avg("value") AS mean, max("value") AS max,
       first_value(avg("value")) OVER (
         PARTITION BY country_label, city, pollutant, unit ORDER BY date_trunc('month', last_updated)
         RANGE BETWEEN INTERVAL 1 MONTH PRECEDING AND INTERVAL 1 MONTH PRECEDING
       ) AS previous_mean
FROM clean_readings
WHERE last_updated IS NOT NULL
GROUP BY country_label, city, pollutant, unit, date_trunc('month', last_updated)
"""
