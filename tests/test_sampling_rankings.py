import pytest

from airlytics.operators import rankings
from tests.helpers import clean_rows


def _strata(spark, sizes):
    rows, rid = [], 0
    for i, n in enumerate(sizes):
        for _ in range(n):
            rid += 1
            rows.append((rid, "c", "X", f"P{i}", "u", float(rid)))
    return clean_rows(spark, rows)


def _sizes(df):
    return {r.pollutant: r["count"] for r in df.groupBy("pollutant").count().collect()}


def test_pareto_running_share(spark):
    df = clean_rows(spark, [(1, "Beta", "X", "P", "u", 10000.0), (2, "Beta", "X", "P", "u", 499.0),
                            (3, "Alpha", "X", "P", "u", 27.0), (4, None, "X", "P", "u", 5.0),
                            (5, "Gamma", "X", "P", "u", 0.0)])
    rows = [(r["rank"], r.city, r.total, r.cumulative_percent) for r in rankings.pareto_cities(df).orderBy("rank").collect()]
    assert [r[:3] for r in rows] == [(1, "Beta", 10499.0), (2, "Alpha", 27.0), (3, None, 5.0), (4, "Gamma", 0.0)]
    assert [r[3] for r in rows] == pytest.approx([99.696135, 99.952521, 100.0, 100.0], abs=1e-6)


def test_rank_ties_break_by_city_with_null_last(spark):
    df = clean_rows(spark, [(1, "b", "X", "P", "u", 5.0), (2, "a", "X", "P", "u", 5.0), (3, None, "X", "P", "u", 5.0)])
    assert [r.city for r in rankings.rank_cities(df).orderBy("rank").collect()] == ["a", "b", None]


def test_top_readings_and_labels(spark):
    df = clean_rows(spark, [(3, "Alpha", "X", "P", "µg/m³", 12.3), (1, None, "X", "P", "ppm", 12.3),
                            (2, "Beta", "X", "P", "µg/m³", 1.0)])
    top = rankings.geo_top_readings(df, k=2).orderBy("rank").collect()
    assert [(r["rank"], r.record_id, r.label) for r in top] == [(1, 1, "null: 12.30 ppm"), (2, 3, "Alpha: 12.30 µg/m³")]
    ext = rankings.chart_extents(df).first()
    assert (ext.top_min_value, ext.top_max_value, ext.max_city_total, ext.axis_max) == (1.0, 12.3, 12.3, 14)
