"""Inputs that change, lie in folders, or go to the limits of their types. All rows are made up for the tests."""

import os
import random

import pytest
from pyspark.sql import functions as F

from airlytics import jobs
from airlytics.operators import facets, neighbors, rankings
from airlytics.sources import tables


@pytest.fixture()
def source(spark, sf001, scratch):
    """A copy of the tables that the test may change, with the readings in several files."""
    for name in (tables.RAW_READINGS, tables.LIMIT_RULES, tables.COUNTRY_ALIASES, tables.API_REQUESTS):
        spark.read.parquet(tables.table_path(sf001, name)).repartition(3).write.parquet(tables.table_path(scratch, name))
    return scratch


def test_snapshot_follows_replaced_input(spark, source):
    before = jobs.facet_index(spark, source).agg(F.sum("readings")).first()[0]
    path = tables.table_path(source, tables.RAW_READINGS)
    rows = spark.read.parquet(path).limit(300).collect()
    spark.createDataFrame(rows, tables.RAW_READINGS_SCHEMA).write.mode("overwrite").parquet(path)
    after = jobs.facet_index(spark, source).agg(F.sum("readings")).first()[0]
    assert 0 < after <= 300 < before


def test_stream_reads_every_file_of_a_table(spark, source):
    landed = jobs.stream_distinct_records(spark, source)
    raw = tables.read_raw_readings(spark, source)
    assert landed.count() == raw.select("record_id").distinct().count()


def test_stream_reads_a_table_stored_as_one_file(spark, sf001):
    landed = jobs.stream_distinct_records(spark, sf001)
    assert landed.count() == tables.read_raw_readings(spark, sf001).select("record_id").distinct().count()


@pytest.mark.parametrize("far", [1e9, 1e17])
def test_far_coordinates_leave_other_neighbours_alone(spark, far):
    rng = random.Random(8)
    voters = [(rng.uniform(-5, 5), rng.uniform(-5, 5), f"c{i % 7}", i) for i in range(150)]
    voters += [(-far, far, "far", 900), (far, 0.0, "far", 901)]
    asked = [(rng.uniform(-5, 5), rng.uniform(-5, 5)) for _ in range(40)] + [(far, far)]
    found = neighbors.nearest_sites(
        spark.createDataFrame(asked, "latitude double, longitude double"),
        spark.createDataFrame(voters, "latitude double, longitude double, city string, record_id long"),
    )
    got = {}
    for row in found.orderBy("neighbor_rank").collect():
        got.setdefault((row.latitude, row.longitude), []).append(row.neighbor_record_id)
    for lat, lon in asked:
        near = sorted(voters, key=lambda v: (((lat - v[0]) ** 2 + (lon - v[1]) ** 2) ** 0.5, v[2], v[3]))[:3]
        assert got[lat, lon] == [v[3] for v in near]
    assert len(neighbors._cell_sizes(0.1, 10.0, 1e17)) <= 12


def test_small_city_counts_are_exact(spark):
    rows = spark.range(30_000).select(
        F.concat(F.lit("country"), F.col("id") % 300).alias("country_label"), F.concat(F.lit("city"), "id").alias("city")
    )
    assert facets.approx_distinct_cities_by_country(rows).where("approx_cities <> 100").count() == 0


def test_totals_equal_but_for_rounding_rank_by_city(spark):
    rows = [("b", 0.1), ("b", 0.2), ("a", 0.3)]
    clean = spark.createDataFrame(rows, "city string, value double")
    for name in ("country_label", "pollutant", "unit"):
        clean = clean.withColumn(name, F.lit("x"))
    assert [r.city for r in rankings.rank_cities(clean).orderBy("rank").collect()] == ["a", "b"]


def test_csv_ids_do_not_depend_on_files(spark, source):
    raw = tables.read_raw_readings(spark, source).limit(200)
    export = raw.select(*[F.col(name).alias(header) for header, name in tables.CSV_HEADERS.items()])
    ids = []
    for parts in (1, 4):
        path = os.path.join(source, f"export-{parts}")
        export.repartition(parts).write.option("header", True).option("escape", '"').csv(path)
        ids.append(sorted(r.record_id for r in tables.read_raw_readings_csv(spark, path).collect()))
    assert ids[0] == ids[1] and len(ids[0]) == 200


def test_cleaning_and_loading_write_their_tables_and_replace_earlier_ones(spark, source):
    out = os.path.join(source, "out")
    first = jobs.clean_readings(spark, source, out)
    rows = first.count()
    assert jobs.clean_readings(spark, source, out).count() == rows > 0
    report = spark.read.parquet(os.path.join(out, "cleaning_report")).first()
    assert report.final_rows == rows
    assert spark.read.parquet(os.path.join(out, "rejected_outliers")).count() == report.outlier_rows
    typed = os.path.join(source, "typed")
    for _ in range(2):
        assert jobs.ingest_raw_readings(spark, source, typed).count() == tables.read_raw_readings(spark, source).count()
