"""Parsing of delivered text; every value below is made up for the test, broken forms included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from airlytics.functions.parsing import missing_to_null, parse_coordinates, parse_decimal, parse_instant


def _one(spark, expr, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(expr(F.col("t"))).collect()]


def test_missing_tokens_are_exact_and_case_sensitive(spark):
    values = ["", "N/A", "NA", "nan", "NaN", "null", "None", "n/a", "#N/A", "-nan", "Na", " NA", "na ", "Paris", None]
    got = _one(spark, missing_to_null, values)
    assert got == [None] * 10 + ["Na", " NA", "na ", "Paris", None]


def test_decimal_text(spark):
    values = ["12.5", " 15.4", "-3e2 ", "+7", ".5", "5.", "1e5", "NaN", "abc", "1.5d", "", None, "1,5", "Infinity"]
    got = _one(spark, parse_decimal, values)
    assert got == [12.5, 15.4, -300.0, 7.0, 0.5, 5.0, 100000.0, None, None, None, None, None, None, None]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("10.5, -20.25", (10.5, -20.25)),
        ("10.5,-20.25", (10.5, -20.25)),
        ("  10.5, -20.25  ", (10.5, -20.25)),
        ("10.5", (10.5, None)),
        ("10.5, -20.25, 0", (None, None)),
        ("10.5; -20.25", (None, None)),
        ("north, south", (None, None)),
        ("10.5,", (None, None)),
        ("999, 999", (999.0, 999.0)),
        (None, (None, None)),
    ],
)
def test_coordinates(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    lat, lon = parse_coordinates(F.col("t"))
    assert tuple(df.select(lat, lon).first()) == expected


def test_instants_are_read_in_utc(spark):
    values = [
        "2023-01-02T22:00:00+00:00",
        "2023-01-02T22:00:00Z",
        "2023-01-03T07:00:00+09:00",
        "2023-01-02 22:00:00",
        "2023-01-02T22:00:00.5Z",
        "2023-02-30T10:00:00Z",
        "0000-00-00T00:00:00Z",
        "N/D",
        "2023-01-02",
        "2023-01-02T22:00",
    ]
    got = _one(spark, parse_instant, values)
    same = dt.datetime(2023, 1, 2, 22, 0)
    assert got[:4] == [same] * 4
    assert got[4] == dt.datetime(2023, 1, 2, 22, 0, 0, 500000)
    assert got[5:] == [None] * 5
