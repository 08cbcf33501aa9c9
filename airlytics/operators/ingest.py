"""Typed view of the raw readings: one output row per delivered row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlytics.functions.parsing import (
    missing_to_null,
    parse_coordinates,
    parse_decimal,
    parse_instant,
)

TEXT_COLUMNS = (
    "country_code",
    "city",
    "location",
    "coordinates",
    "pollutant",
    "source_name",
    "unit",
    "value",
    "last_updated",
    "country_label",
)

PARSED_COLUMNS = (
    "record_id",
    "country_code",
    "city",
    "location",
    "coordinates",
    "latitude",
    "longitude",
    "pollutant",
    "source_name",
    "unit",
    "value",
    "last_updated",
    "last_updated_text",
    "country_label",
    "received_at",
)


def parse_readings(raw: DataFrame, keep: Sequence[Column] = ()) -> DataFrame:
    """Parse raw readings into typed columns, keeping every row, repeats included.

    Missing-value tokens become null in every text column; other text is kept
    as delivered (no trimming, case or Unicode change). ``value`` becomes a
    double, ``coordinates`` gives ``latitude``/``longitude``, and
    ``last_updated`` becomes an instant while ``last_updated_text`` keeps the
    text that the deduplication compares. ``keep`` adds columns of the raw table as they are.
    """
    text = {name: missing_to_null(F.col(name)) for name in TEXT_COLUMNS}
    latitude, longitude = parse_coordinates(text["coordinates"])
    return raw.select(
        F.col("record_id"),
        text["country_code"].alias("country_code"),
        text["city"].alias("city"),
        text["location"].alias("location"),
        text["coordinates"].alias("coordinates"),
        latitude.alias("latitude"),
        longitude.alias("longitude"),
        text["pollutant"].alias("pollutant"),
        text["source_name"].alias("source_name"),
        text["unit"].alias("unit"),
        parse_decimal(text["value"]).alias("value"),
        parse_instant(text["last_updated"]).alias("last_updated"),
        text["last_updated"].alias("last_updated_text"),
        text["country_label"].alias("country_label"),
        F.col("received_at"),
        *keep,
    )
