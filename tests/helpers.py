"""Builders for small hand-made inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from airlytics.sources.tables import LIMIT_RULES_SCHEMA, RAW_READINGS_SCHEMA

CLEAN_SCHEMA = (
    "record_id bigint, country_code string, city string, coordinates string, latitude double, "
    "longitude double, pollutant string, unit string, value double, last_updated timestamp, "
    "country_label string"
)

# The 20 limit rules: unit, pollutant, largest accepted value.
RULES = [
    ("µg/m³", "PM10", 500.0), ("µg/m³", "NO", 500.0), ("µg/m³", "PM2.5", 300.0), ("µg/m³", "O3", 1000.0),
    ("µg/m³", "CO", 3200.0), ("µg/m³", "NO2", 3000.0), ("µg/m³", "SO2", 2100.0), ("µg/m³", "NOX", 800.0),
    ("µg/m³", "BC", 20.0), ("µg/m³", "PM1", 80.0),
    ("ppm", "PM10", 0.5), ("ppm", "NO", 0.6), ("ppm", "PM2.5", 0.2), ("ppm", "O3", 0.2), ("ppm", "CO", 40.0),
    ("ppm", "NO2", 0.3), ("ppm", "SO2", 0.2), ("ppm", "NOX", 0.4), ("ppm", "BC", 0.01), ("ppm", "PM1", 0.15),
]

ARRIVAL = dt.datetime(2024, 1, 2)


def raw(spark: SparkSession, rows) -> DataFrame:
    """Raw readings from tuples of (record_id, city, coordinates, pollutant, source, unit, value,
    last_updated, country_label); country_code is left null and location derives from the id."""
    full = [
        (rid, None, city, f"station {rid}", coords, pol, src, unit, value, ts, label, ARRIVAL)
        for rid, city, coords, pol, src, unit, value, ts, label in rows
    ]
    return spark.createDataFrame(full, RAW_READINGS_SCHEMA)


def rules(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(RULES, LIMIT_RULES_SCHEMA)


def clean_rows(spark: SparkSession, rows) -> DataFrame:
    """Clean readings from (record_id, city, country_label, pollutant, unit, value[, last_updated])."""
    full = []
    for r in rows:
        rid, city, country, pol, unit, value = r[:6]
        ts = r[6] if len(r) > 6 else dt.datetime(2024, 1, 1)
        full.append((rid, None, city, None, None, None, pol, unit, value, ts, country))
    return spark.createDataFrame(full, CLEAN_SCHEMA)
