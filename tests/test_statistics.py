import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from airlytics.operators import (
    boxplot,
    dedup,
    describe,
    limits,
    neighbors,
    quantiles,
    rankings,
    ttest,
)
from airlytics.operators.ingest import parse_readings
from tests.helpers import clean_rows, raw, rules


def _values(spark, values, country="X", pollutant="P", city="c"):
    return clean_rows(spark, [(i, city, country, pollutant, "u", v) for i, v in enumerate(values)])


def test_describe_values(spark):
    row = describe.describe_values(_values(spark, [1.0, 2.0, 3.0, 4.0])).first()
    assert (row["mean"], row["median"], row["max"], row["min"], row["count"]) == (2.5, 2.5, 4.0, 1.0, 4)
    assert row["stddev"] == pytest.approx(1.290994, abs=1e-6)


def test_describe_edge_cases(spark):
    one = describe.describe_values(_values(spark, [5.0])).first()
    assert one["stddev"] is None and one["count"] == 1
    none = describe.describe_values(_values(spark, [5.0]), country="nowhere").first()
    assert none["count"] == 0 and none["mean"] is None and none["median"] is None


def test_box_summary_uses_position_p_n_minus_half(spark):
    df = _values(spark, [1.0, 2.0, 3.0, 4.0, 5.0, 100.0])
    row = boxplot.box_summary(df).first()
    assert (row.n, row.q1, row.median, row.q3, row.lower_whisker, row.upper_whisker) == (6, 2.0, 3.5, 5.0, 1.0, 5.0)
    assert [r.value for r in boxplot.box_outliers(df).collect()] == [100.0]
    empty = boxplot.box_summary(df, country="nowhere").first()
    assert empty.n == 0 and empty.q1 is None


def test_box_summary_matches_definition_on_random_groups(spark):
    import random

    rng = random.Random(3)
    rows, expected = [], {}
    rid = 0
    for g in range(6):
        vals = [float(rng.randint(0, 20)) for _ in range(rng.randint(1, 30))]
        for v in vals:
            rid += 1
            rows.append((rid, f"city{g}", "X", "P", "u", v))
        vals.sort()
        n = len(vals)

        def q(p):
            h = min(max(p * n - 0.5, 0.0), n - 1)
            lo, hi = math.floor(h), math.ceil(h)
            return vals[lo] + (h - lo) * (vals[hi] - vals[lo])

        q1, q3 = q(0.25), q(0.75)
        iqr = q3 - q1
        lower = min(min(v for v in vals if v >= q1 - 1.5 * iqr), q1)
        upper = max(max(v for v in vals if v <= q3 + 1.5 * iqr), q3)
        outliers = sum(1 for v in vals if v < lower or v > upper)
        expected[f"city{g}"] = (n, q1, q(0.5), q3, lower, upper, outliers)
    got = {
        r.city: (r.n, r.q1, r.median, r.q3, r.lower_whisker, r.upper_whisker, r.outliers)
        for r in boxplot.box_summary_by_city_pollutant(clean_rows(spark, rows)).collect()
    }
    assert got.keys() == expected.keys()
    for key, want in expected.items():
        assert got[key] == pytest.approx(want)


def test_welch_t_test(spark):
    df = clean_rows(spark, [(i, "c", "A", "P", "u", float(v)) for i, v in enumerate([1, 2, 3, 4, 5])]
                    + [(10 + i, "c", "B", "P", "u", float(v)) for i, v in enumerate([2, 4, 6, 8, 10])])
    row = ttest.welch_t_test(df, "A", "B", "P").first()
    assert row.t_stat == pytest.approx(-1.897367, abs=1e-6)
    assert row.df == pytest.approx(5.882353, abs=1e-6)
    assert row.p_value == pytest.approx(0.107531, abs=1e-6)
    assert (row.significant, row.status, row.n_a, row.n_b) == (False, "ok", 5, 5)
    swapped = ttest.welch_t_test(df, "B", "A", "P").first()
    assert swapped.t_stat == pytest.approx(-row.t_stat)
    capped = ttest.welch_t_test(df, "A", "B", "P", cap=0).first()
    assert (capped.status, capped.n_a, capped.t_stat) == ("too_few_rows", 0, None)
    with pytest.raises(ValueError):
        ttest.welch_t_test(df, "A", "A", "P")


def test_zero_variance_and_all_pairs(spark):
    df = clean_rows(spark, [(1, "c", "A", "P", "u", 1.0), (2, "c", "A", "P", "u", 1.0),
                            (3, "c", "B", "P", "u", 1.0), (4, "c", "B", "P", "u", 1.0),
                            (5, "c", "C", "P", "u", 3.0)])
    assert ttest.welch_t_test(df, "A", "B", "P").first().status == "zero_variance"
    pairs = {(r.country_a, r.country_b): r.status for r in ttest.ttest_all_country_pairs(df).collect()}
    assert pairs == {("A", "B"): "zero_variance", ("A", "C"): "too_few_rows", ("B", "C"): "too_few_rows"}


def _pivot_input(spark, cells):
    t = dt.datetime(2024, 1, 1)
    return clean_rows(spark, [(i, c, "X", p, "u", v, t) for i, (c, p, v) in enumerate(cells)])


def _xy(spark, xs, ys):
    cells = []
    for i, (x, y) in enumerate(zip(xs, ys)):
        cells += [(f"c{i}", "x", x), (f"c{i}", "y", y)]
    return _pivot_input(spark, cells)


def test_whole_table_box_equals_grouped_box(spark):
    import random

    rng = random.Random(11)
    df = _values(spark, [float(rng.randint(0, 50)) for _ in range(200)] + [500.0, -3.0])
    whole = boxplot.box_stats(df, []).first().asDict()
    grouped = boxplot.box_summary_by_city_pollutant(df).first().asDict()
    assert whole["n"] == 202
    assert all(whole[k] == pytest.approx(grouped[k]) for k in whole)


def test_pareto_by_country(spark):
    df = clean_rows(spark, [(1, "a", "X", "P", "u", 0.1), (2, "a", "X", "P", "u", 0.2), (3, "b", "X", "P", "u", 0.3),
                            (4, "c", "X", "P", "u", 0.6), (5, "a", "Y", "P", "u", 7.0), (6, "a", None, "P", "u", 9.0)])
    found = {(r.country, r.rank): (r.city, r.cumulative_percent) for r in rankings.pareto_by_country(df).collect()}
    assert found == {
        ("X", 1): ("c", pytest.approx(50.0)),
        ("X", 2): ("a", pytest.approx(75.0)),
        ("X", 3): ("b", pytest.approx(100.0)),
        ("Y", 1): ("a", pytest.approx(100.0)),
    }


def test_time_series_keeps_every_filtered_row(spark):
    t = dt.datetime(2024, 5, 1)
    df = clean_rows(spark, [(1, "a", "X", "P", "u", 1.0, t), (2, "a", "X", "P", "u", 1.0, t), (3, "b", "X", "Q", "u", 2.0, t)])
    assert sorted(map(tuple, rankings.time_series(df, pollutant="P").collect())) == [(1, t, 1.0, "a"), (2, t, 1.0, "a")]


def test_audit_counts_violations_per_rule(spark):
    df = clean_rows(spark, [(1, "a", "X", "PM10", "ppm", 0.5), (2, "a", "X", "PM10", "ppm", 0.6),
                            (3, "a", "X", "PM10", "ppm", 9.0), (4, "a", "X", "CO", "ppm", 41.0), (5, "a", "X", "CO", "ppb", 99.0)])
    found = sorted(map(tuple, limits.audit_limits(df, rules(spark)).collect()))
    assert found == [("ppm", "CO", 40.0, 1, 3), ("ppm", "PM10", 0.5, 2, 3)]
    assert limits.audit_limits(df.where("record_id = 1"), rules(spark)).isEmpty()


def test_duplicate_groups(spark):
    at = "2024-01-01T00:00:00+00:00"
    rows = [(5, "a", "1, 1", "PM10", "s1", "u", "3", at, "X"), (5, "a", "1, 1", "PM10", "s1", "u", "3", at, "X"),
            (4, "a", "1, 1", "PM10", "s2", "u", "3", at, "X"), (6, "a", "1, 1", "PM10", "s1", "u", "4", at, "X")]
    found = dedup.duplicate_groups(parse_readings(raw(spark, rows))).collect()
    assert [tuple(r) for r in found] == [(4, 3, 2, 2)]


def test_cross_border_imputations(spark):
    at = "2024-01-01T00:00:00+00:00"
    rows = [(i, "a", f"1, {i}", "PM10", "s", "u", "3", at, "X") for i in (1, 2, 3)]
    rows += [(i, "b", f"50, {i}", "PM10", "s", "u", "3", at, "Y") for i in (11, 12, 13)]
    rows += [(20, None, "1, 2.5", "PM10", "s", "u", "3", at, "Y"), (21, None, "50, 12.5", "PM10", "s", "u", "3", at, "Y")]
    found = neighbors.cross_border_imputations(parse_readings(raw(spark, rows))).collect()
    assert [tuple(r) for r in found] == [(20, "Y", "a", ["X"])]


def test_exact_quantiles_of_large_groups_equal_those_of_sorted_lists(spark):
    # Two null-safe groups of distinct values, and one of many ties; their sizes exceed what a sketch keeps exactly.
    spread = F.pmod(F.xxhash64("id"), F.lit(1 << 40)).cast("double") / 1000
    group = F.when(F.col("id") % 3 == 0, "a").when(F.col("id") % 3 == 1, "b")
    df = spark.range(300_001).select(group.alias("g"), F.when(group == "b", F.col("id") % 7).otherwise(spread).alias("value"))
    df = df.withColumn("value", F.col("value").cast("double"))
    lists = {r.g: sorted(r["values"]) for r in df.groupBy("g").agg(F.collect_list("value").alias("values")).collect()}
    points = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    found = {r.g: r for r in quantiles.exact_quantiles(df, ["g"], points).collect()}
    assert found.keys() == lists.keys() == {"a", "b", None}
    lists["all"] = sorted(v for values in lists.values() for v in values)
    found["all"] = quantiles.exact_quantiles(df, [], points).first()
    for g, values in lists.items():
        assert found[g].n == len(values)
        for name, p in points.items():
            h = p * len(values) - 0.5
            low, high = values[math.floor(h)], values[math.ceil(h)]
            assert found[g][name] == pytest.approx(low + (h - math.floor(h)) * (high - low), rel=1e-12)


def test_approximate_summaries_stay_within_their_rank_error(spark):
    df = clean_rows(spark, [(i, "c", "X", "P", "u", float(i * 7 % 1000)) for i in range(1000)]
                    + [(2000, None, None, "P", "u", 4.0), (2001, None, None, "P", "u", 8.0)])
    boxes = {r.city: r for r in boxplot.approx_box_summary_by_city_pollutant(df).collect()}
    assert boxes["c"].n == 1000
    assert all(abs(boxes["c"][name] - 1000 * p) <= 10 for name, p in boxplot.QUARTILES.items())
    assert boxes[None].n == 2 and 4.0 <= boxes[None].q1 <= boxes[None].median <= boxes[None].q3 <= 8.0
    rows = {r.country: r for r in describe.approx_describe_by_country_pollutant(df).collect()}
    assert (rows["X"]["count"], rows["X"]["mean"], rows["X"]["min"], rows["X"]["max"]) == (1000, 499.5, 0.0, 999.0)
    assert abs(rows["X"].approx_median - 500) <= 10 and rows[None].approx_median in (4.0, 8.0)
