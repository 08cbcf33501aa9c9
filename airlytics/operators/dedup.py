"""Collapse of repeated readings and the report of which rows collapsed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The columns that make two readings the same reading. Provenance (source,
# station name, arrival time) is not among them, so one reading published by
# two sources collapses; the time is compared as delivered text.
READING_IDENTITY = (
    "country_code",
    "city",
    "coordinates",
    "pollutant",
    "unit",
    "value",
    "last_updated_text",
    "country_label",
)


def collapse_duplicates(df: DataFrame) -> DataFrame:
    """One row per distinct reading, nulls equal, keeping the smallest record_id.

    A grouped ``min`` aggregates partially on the map side, so a reading
    repeated millions of times costs one row per map task in the shuffle.
    Parsed columns that follow from the identity columns (coordinates to
    latitude/longitude, time text to instant) ride along as grouping keys.
    """
    derived = [c for c in ("latitude", "longitude", "last_updated") if c in df.columns]
    return df.groupBy(*READING_IDENTITY, *derived).agg(F.min("record_id").alias("record_id"))


def duplicate_groups(parsed: DataFrame) -> DataFrame:
    """Groups of rows that collapse into one reading, for groups of more than one row.

    Rows sharing a record_id are identical copies, so they are first counted
    per (reading, record_id) with map-side partial counts; the second pass
    then needs only one distinct count (sources) instead of expanding every
    row once per distinct aggregate.
    """
    per_record = parsed.groupBy(*READING_IDENTITY, "record_id").agg(
        F.count(F.lit(1)).alias("_copies"), F.min("source_name").alias("_source")
    )
    return (
        per_record.groupBy(*READING_IDENTITY)
        .agg(
            F.min("record_id").alias("first_record_id"),
            F.sum("_copies").alias("rows"),
            F.count(F.lit(1)).alias("records"),
            F.countDistinct("_source").alias("sources"),
        )
        .where(F.col("rows") > 1)
        .select("first_record_id", "rows", "records", "sources")
    )
