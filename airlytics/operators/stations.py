"""The stations behind the readings, with the cities and countries they are published under."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlytics.operators.neighbors import SITE, located


def station_registry(tables: Sequence[DataFrame]) -> DataFrame:
    """One row per station and published city, over parsed readings from several tables.

    A station is a position, however its coordinates are written. Columns: latitude,
    longitude, city, countries (distinct labels in code-point order), readings (records
    of each table, re-deliveries once), first_updated, last_updated, and station_cities:
    the distinct cities of the whole station, above 1 if it changed its city.
    """
    tagged = [located(table).select(F.lit(i).alias("table"), "record_id", *SITE, "city", "country_label", "last_updated")
              for i, table in enumerate(tables)]
    # First per record, so that a station with very many readings is spread by record.
    records = reduce(DataFrame.unionByName, tagged).groupBy(*SITE, "city", "table", "record_id").agg(
        F.collect_set("country_label").alias("labels"), F.min("last_updated").alias("first"), F.max("last_updated").alias("last")
    )
    label = F.explode_outer("labels").alias("label")
    by_label = records.select(*SITE, "city", label, "first", "last").groupBy(*SITE, "city", "label").agg(
        F.count(F.lit(1)).alias("n"), F.min("first").alias("first"), F.max("last").alias("last")
    )
    cities = by_label.groupBy(*SITE, "city").agg(
        F.array_sort(F.collect_set("label")).alias("countries"), F.sum("n").alias("readings"),
        F.min("first").alias("first_updated"), F.max("last").alias("last_updated"),
    )
    stations = cities.groupBy(*SITE).agg(F.count("city").alias("station_cities"))
    return cities.join(stations, SITE).select(
        *SITE, "city", "countries", "readings", "first_updated", "last_updated", "station_cities"
    )
