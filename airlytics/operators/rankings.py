"""City totals, rankings, Pareto running shares and top readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlytics.operators.filters import filter_readings
from airlytics.operators.ordering import with_global_position

TOP_K = 100
TOP_K_PER_GROUP = 10


def city_order() -> list:
    """Largest total first; equal totals by city in code-point order, null city last.

    Totals are compared to nine decimals: the order in which a sum meets its
    values changes the digits beyond.
    """
    return [F.round("total", 9).desc(), F.asc_nulls_last("city")]


def city_totals(clean: DataFrame, **filters) -> DataFrame:
    """Sum and count of the filtered values per exact city name; null cities form one group."""
    kept = filter_readings(clean, **filters)
    return kept.groupBy("city").agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("readings"))


def rank_cities(clean: DataFrame, **filters) -> DataFrame:
    """Every city group ranked by total, no shared ranks."""
    totals = city_totals(clean, **filters)
    return with_global_position(totals, city_order(), name="rank").select(F.col("rank").cast("int"), "city", "total")


def pareto_cities(clean: DataFrame, **filters) -> DataFrame:
    """Ranked cities with the running percentage of the grand total, one city at a time."""
    totals = city_totals(clean, **filters)
    grand = totals.select(F.sum("total")).scalar()
    ranked = with_global_position(totals, city_order(), name="rank", running_sum_of="total")
    return ranked.select(
        F.col("rank").cast("int"),
        "city",
        "total",
        F.when(grand != 0, F.lit(100.0) * F.col("running_total") / grand).alias("cumulative_percent"),
    )


def pareto_by_country(clean: DataFrame) -> DataFrame:
    """The city Pareto of every country; a country's cities fit one window partition."""
    totals = (
        clean.where(F.col("country_label").isNotNull())
        .groupBy(F.col("country_label").alias("country"), "city")
        .agg(F.sum("value").alias("total"))
    )
    order = Window.partitionBy("country").orderBy(*city_order())
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    grand = F.sum("total").over(Window.partitionBy("country"))
    return totals.select(
        "country",
        F.row_number().over(order).alias("rank"),
        "city",
        "total",
        F.when(grand != 0, F.lit(100.0) * F.sum("total").over(running) / grand).alias("cumulative_percent"),
    )


def _top(kept: DataFrame, k: int) -> DataFrame:
    """The k highest rows by value, ties by record_id; a bounded top-k, then ranks over k rows."""
    top = kept.orderBy(F.desc("value"), F.asc("record_id")).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("value"), F.asc("record_id"))))


def top_readings(clean: DataFrame, k: int = TOP_K, **filters) -> DataFrame:
    kept = filter_readings(clean, **filters)
    return _top(kept, k).select(
        "rank", "record_id", "city", "country_label", "pollutant", "unit", "value", "last_updated"
    )


def geo_top_readings(clean: DataFrame, k: int = TOP_K, **filters) -> DataFrame:
    """The map's points: top-k readings with position and a ``City: 12.30 unit`` label."""
    kept = filter_readings(clean, **filters)
    label = F.concat(
        F.coalesce(F.col("city"), F.lit("null")),
        F.lit(": "),
        F.format_string("%.2f", F.col("value")),
        F.lit(" "),
        F.coalesce(F.col("unit"), F.lit("null")),
    )
    return _top(kept, k).select(
        "rank",
        "record_id",
        "latitude",
        "longitude",
        "city",
        F.col("country_label").alias("country"),
        "value",
        "unit",
        label.alias("label"),
    )


def chart_extents(clean: DataFrame, **filters) -> DataFrame:
    """Colour range of the map's top 100 and the bar chart's axis top, as one row."""
    top = geo_top_readings(clean, TOP_K, **filters)
    totals = city_totals(clean, **filters)
    spark = clean.sparkSession
    max_total = totals.select(F.max("total")).scalar()
    return spark.range(1).select(
        top.select(F.min("value")).scalar().alias("top_min_value"),
        top.select(F.max("value")).scalar().alias("top_max_value"),
        max_total.alias("max_city_total"),
        F.ceil(max_total * F.lit(1.1)).cast("bigint").alias("axis_max"),
    )


def top_readings_by_country_pollutant(clean: DataFrame, k: int = TOP_K_PER_GROUP) -> DataFrame:
    """The k highest readings of every (country, pollutant); the limit runs before the shuffle too."""
    w = Window.partitionBy("country_label", "pollutant").orderBy(F.desc("value"), F.asc("record_id"))
    kept = clean.where(F.col("country_label").isNotNull() & F.col("pollutant").isNotNull())
    return (
        kept.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(
            F.col("country_label").alias("country"),
            "pollutant",
            "rank",
            "record_id",
            "city",
            "unit",
            "value",
            "last_updated",
        )
    )


def time_series(clean: DataFrame, **filters) -> DataFrame:
    """Points of the time chart: every filtered row's time, value and city, unaggregated."""
    return filter_readings(clean, **filters).select("record_id", "last_updated", "value", "city")


# City totals of the unfiltered clean readings.
CITY_TOTALS_SQL = """
SELECT city, sum("value") AS total, count(*) AS readings FROM clean_readings GROUP BY city
"""

# The 10 highest readings of every (country, pollutant).
TOP_READINGS_BY_COUNTRY_POLLUTANT_SQL = """
SELECT country, pollutant, rank, record_id, city, unit, "value", last_updated FROM (
  SELECT country_label AS country, pollutant,
         CAST(row_number() OVER (PARTITION BY country_label, pollutant ORDER BY "value" DESC, record_id) AS INTEGER)
           AS rank,
         record_id, city, unit, "value", last_updated
  FROM clean_readings
  WHERE country_label IS NOT NULL AND pollutant IS NOT NULL
) WHERE rank <= 10
"""


# All city groups ranked by total, largest first, null city last among ties.
RANK_CITIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total DESC, city ASC NULLS LAST) AS INTEGER) AS rank, city, total
FROM (SELECT city, sum("value") AS total FROM clean_readings GROUP BY city)
"""

# Ranked cities with the running percentage of the grand total.
PARETO_CITIES_SQL = """
SELECT CAST(row_number() OVER w AS INTEGER) AS rank, city, total,
       CASE WHEN sum(total) OVER () <> 0
            THEN 100.0 * sum(total) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / sum(total) OVER ()
       END AS cumulative_percent
FROM (SELECT city, sum("value") AS total FROM clean_readings GROUP BY city)
WINDOW w AS (ORDER BY total DESC, city ASC NULLS LAST)
"""
