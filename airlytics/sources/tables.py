"""Declared schemas and readers for the input tables.

Tables are stored as one Parquet dataset per name under a base folder
(``<base>/<name>.parquet``). Every reader declares its schema, so nothing is
inferred and column pruning reaches the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RAW_READINGS = "air_readings"
ARCHIVE_READINGS = "archive_readings"
LIMIT_RULES = "pollutant_limits"
COUNTRY_ALIASES = "country_aliases"
API_REQUESTS = "api_requests"

# Raw readings exactly as delivered: every measured field is text.
RAW_READINGS_SCHEMA = StructType(
    [
        StructField("record_id", LongType()),
        StructField("country_code", StringType()),
        StructField("city", StringType()),
        StructField("location", StringType()),
        StructField("coordinates", StringType()),
        StructField("pollutant", StringType()),
        StructField("source_name", StringType()),
        StructField("unit", StringType()),
        StructField("value", StringType()),
        StructField("last_updated", StringType()),
        StructField("country_label", StringType()),
        StructField("received_at", TimestampType()),
    ]
)

LIMIT_RULES_SCHEMA = StructType(
    [
        StructField("unit", StringType()),
        StructField("pollutant", StringType()),
        StructField("max_value", DoubleType()),
    ]
)

COUNTRY_ALIASES_SCHEMA = StructType(
    [
        StructField("alias", StringType()),
        StructField("continent_code", StringType()),
        StructField("country_name", StringType()),
        StructField("alias_kind", StringType()),
    ]
)

API_REQUESTS_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("requested_at", TimestampType()),
        StructField("route", StringType()),
        StructField("country", StringType()),
        StructField("city", StringType()),
        StructField("pollutant", StringType()),
        StructField("unit", StringType()),
        StructField("sample_percent", StringType()),
        StructField("threshold", StringType()),
        StructField("country_a", StringType()),
        StructField("country_b", StringType()),
        StructField("pollutant_x", StringType()),
        StructField("pollutant_y", StringType()),
        StructField("continent", StringType()),
    ]
)


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under the base folder ``base``."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(base, name))


def read_raw_readings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, RAW_READINGS, RAW_READINGS_SCHEMA)


def _files(spark: SparkSession, *paths: str) -> DataFrame:
    """One row per file under ``paths``; the files' content is not read."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
        .select("path", "length", "modificationTime")
    )


def table_version(spark: SparkSession, base: str, *names: str) -> int:
    """A number that changes when any file of the named tables is added, replaced or removed."""
    files = _files(spark, *[table_path(base, name) for name in names])
    return files.agg(F.coalesce(F.bit_xor(F.xxhash64("*")), F.lit(0))).first()[0]


def readings_bytes(spark: SparkSession, base: str) -> int:
    """Size of the raw readings' files."""
    return _files(spark, table_path(base, RAW_READINGS)).agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]


def csv_readings_bytes(spark: SparkSession, path: str) -> int:
    """About the size that the CSV export at ``path`` would have as a table: text takes eight times as much."""
    return _files(spark, path).agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0] // 8


# Header of the public CSV export -> column of the raw readings table.
CSV_HEADERS = {
    "Country Code": "country_code",
    "City": "city",
    "Location": "location",
    "Coordinates": "coordinates",
    "Pollutant": "pollutant",
    "Source Name": "source_name",
    "Unit": "unit",
    "Value": "value",
    "Last Updated": "last_updated",
    "Country Label": "country_label",
}


def read_raw_readings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw readings from the CSV export, as the same raw table the Parquet reader gives.

    Every field is read as text (no inference) and columns are selected by
    header name, so their order in the file does not matter; a header the file
    lacks gives a null column. The export has no record id or arrival time:
    ``record_id`` is a hash of the row's fields, so it does not depend on how
    the files are split and copies of a row share it; ``received_at`` is null.
    Quoted fields may hold line breaks, so each file is read by one task: a large
    export should come as many files.
    """
    reader = spark.read.options(header=True, multiLine=True, escape='"', enforceSchema=False, mode="PERMISSIVE")
    # The first read only finds the headers' order; every field is declared as text.
    headers = reader.csv(path).columns
    df = reader.schema(StructType([StructField(header, StringType()) for header in headers])).csv(path)
    present = set(df.columns)
    fields = [
        (F.col(f"`{header}`") if header in present else F.lit(None)).cast("string").alias(name)
        for header, name in CSV_HEADERS.items()
    ]
    # A null field would leave the hash as it was, so each field goes in with its name.
    return df.select(
        F.xxhash64(F.to_json(F.struct(*fields))).alias("record_id"),
        *fields,
        F.lit(None).cast("timestamp").alias("received_at"),
    ).select(*RAW_READINGS_SCHEMA.fieldNames())


def read_limit_rules(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, LIMIT_RULES, LIMIT_RULES_SCHEMA)


def read_country_aliases(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, COUNTRY_ALIASES, COUNTRY_ALIASES_SCHEMA)


def read_requests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, API_REQUESTS, API_REQUESTS_SCHEMA)
