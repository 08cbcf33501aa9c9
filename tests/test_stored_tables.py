"""Large intermediate tables are stored by column, read in small pieces and not read twice."""

from airlytics import jobs, runtime
from airlytics.operators import neighbors
from airlytics.operators.ingest import parse_readings
from airlytics.plans.snapshot import clean_snapshot, forget_snapshots
from airlytics.runtime import SMALL_READ_BYTES, small_reads
from airlytics.sources import tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_questions_read_only_their_columns_of_the_snapshot(spark, sf001):
    assert "ReadSchema: struct<city:string,value:double>" in _plan(clean_snapshot(spark, sf001).select("city", "value"))


def test_filling_cities_reads_the_readings_once(spark, sf001):
    parsed = parse_readings(tables.read_raw_readings(spark, sf001))
    predictions = spark.createDataFrame([(1.0, 2.0, "Alpha")], "latitude double, longitude double, predicted_city string")
    assert _plan(neighbors.fill_cities(parsed, predictions)).count("FileScan parquet") == 1


def test_cities_are_filled_alike_with_and_without_a_broadcast(spark, monkeypatch):
    # Made-up readings: with a city, without one, at an unknown position and without a position.
    rows = [(1, "Beta", 1.0, 2.0), (2, None, 1.0, 2.0), (2, None, 1.0, 2.0), (3, None, 5.0, 5.0), (4, None, None, None),
            (5, None, -0.0, 0.0)]
    readings = spark.createDataFrame(rows, "record_id bigint, city string, latitude double, longitude double")
    predictions = spark.createDataFrame(
        [(1.0, 2.0, "Alpha"), (0.0, 0.0, "Gamma"), (5.0, 5.0, None)],
        "latitude double, longitude double, predicted_city string",
    )
    expected = [(1, "Beta", False), (2, "Alpha", True), (2, "Alpha", True), (3, None, False), (4, None, False),
                (5, "Gamma", True)]

    def filled():
        found = neighbors.fill_cities(readings, predictions).select("record_id", "city", "imputed").collect()
        return sorted(map(tuple, found), key=lambda row: row[0])

    assert filled() == expected
    monkeypatch.setattr(neighbors, "sized_broadcast", lambda df: df)
    assert filled() == expected


def test_small_reads_keep_the_settings_of_the_session(spark):
    session = small_reads(spark)
    assert session.conf.get("spark.sql.shuffle.partitions") == spark.conf.get("spark.sql.shuffle.partitions")
    assert int(session.conf.get("spark.sql.files.maxPartitionBytes")) == SMALL_READ_BYTES
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") != session.conf.get("spark.sql.files.maxPartitionBytes")


def test_a_larger_table_gets_more_shuffle_partitions(spark, sf001, monkeypatch):
    expected = sorted(map(repr, jobs.harmonize_readings(spark, sf001).collect()))
    forget_snapshots()
    monkeypatch.setattr(runtime, "INPUT_BYTES_PER_PARTITION", 4096)
    try:
        session = clean_snapshot(spark, sf001).sparkSession
        assert int(session.conf.get("spark.sql.shuffle.partitions")) > int(spark.conf.get("spark.sql.shuffle.partitions"))
        assert sorted(map(repr, jobs.harmonize_readings(spark, sf001).collect())) == expected
    finally:
        forget_snapshots()
