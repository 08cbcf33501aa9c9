"""Request logs, dashboard refreshes and streams on small made-up readings and requests."""

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F
from airlytics.plans import dashboard
from airlytics.sources.tables import API_REQUESTS_SCHEMA, COUNTRY_ALIASES_SCHEMA, RAW_READINGS_SCHEMA
from tests.helpers import clean_rows

READINGS = [
    (1, "Alpha", "Norland", "O3", "ppm", 1.0), (2, "Alpha", "Norland", "O3", "ppm", 3.0),
    (3, "Beta", "Sudland", "O3", "ppm", 8.0), (4, None, None, "NO2", "ppm", 2.0),
]


def _frame(spark, schema, rows):
    """Rows given as dicts; columns that they leave out are null."""
    names = spark.createDataFrame([], schema).columns
    return spark.createDataFrame([tuple(row.get(name) for name in names) for row in rows], schema)


@pytest.fixture(scope="module")
def aliases(spark):
    return _frame(spark, COUNTRY_ALIASES_SCHEMA, [
        {"alias": name.lower(), "alias_kind": "name", "country_name": name, "continent_code": code}
        for name, code in [("Norland", "EU"), ("Sudland", "AF")]
    ])


@pytest.fixture(scope="module")
def log(spark):
    asked = [
        {"route": "exceedance", "threshold": "2"}, {"route": "describe", "country": "Norland"},
        {"route": "countries"}, {"route": "data", "city": "Alpha"}, {"route": "by_continent"},
        {"route": "by_continent", "continent": "África"}, {"route": "by_continent", "continent": "Nowhere"},
    ]
    at = dt.datetime(2024, 1, 1)
    return _frame(spark, API_REQUESTS_SCHEMA, [{"request_id": i, "requested_at": at, **r} for i, r in enumerate(asked)])


def _last_join(answers):
    return re.search(r"\w+Join", answers._jdf.queryExecution().executedPlan().toString()).group()


@pytest.fixture
def no_small_tables(spark):
    """Spark broadcasts nothing by its own estimate, as with large tables."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_whole_log_is_answered_and_written(spark, aliases, log, scratch):
    summary = dashboard.answer_request_log(clean_rows(spark, READINGS), aliases, log, scratch).collect()
    counts = {r.route: (r.requests, r.answer_rows) for r in summary}
    assert counts == {"exceedance": (1, 1), "describe": (1, 1), "ttest": (0, 0), "regression": (0, 0),
                      "correlation": (0, 0), "facets": (1, 2), "data": (1, 2), "by_continent": (3, 5)}
    assert spark.read.parquet(os.path.join(scratch, "exceedance")).first().probability == 0.5


def _asked_twice(log):
    return log.unionByName(log.withColumn("request_id", F.col("request_id") + 10))


def test_log_keeps_answers_of_equal_requests_once(spark, aliases, log, scratch):
    summary = dashboard.answer_request_log(clean_rows(spark, READINGS), aliases, _asked_twice(log), scratch).collect()
    counts = {r.route: (r.requests, r.answer_rows) for r in summary}
    assert counts["data"] == (2, 4) and counts["by_continent"] == (6, 10)
    kept = dashboard.read_shared_answers(spark, os.path.join(scratch, "by_continent"))
    assert kept.rows.count() == 5
    found = sorted((a.request_id, a.record_id) for a in kept.per_request().collect())
    assert found == [(4, 1), (4, 2), (4, 3), (4, 4), (5, 3), (14, 1), (14, 2), (14, 3), (14, 4), (15, 3)]


def test_refresh_shows_every_part_for_its_filters(spark):
    parts = dashboard.dashboard_refresh(clean_rows(spark, READINGS), country="Norland", pollutant="O3", threshold=2.0)
    found = {}
    for row in parts.as_long_table().collect():
        found.setdefault(row.section, {}).setdefault(row.label, []).append(row.value)
    assert set(found["country_choice"]) == {"Norland", "Sudland"} and set(found["city_choice"]) == {"Alpha"}
    assert found["reading"] == {"1": [1.0], "2": [3.0]} and found["city_total"] == {"Alpha": [4.0]}
    assert found["statistics"]["mean"] == [2.0] and found["statistics"]["count"] == [2.0]
    assert found["exceedance"] == {"probability": [0.5]} and sorted(found["time_point"]["Alpha"]) == [1.0, 3.0]
