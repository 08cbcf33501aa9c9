"""Map cells, episodes and harmonised names on small made-up readings."""

import datetime as dt

from pyspark.sql import functions as F

from airlytics.operators.episodes import pollution_episodes
from airlytics.operators.harmonize import harmonize_readings
from airlytics.operators.tiles import map_tiles
from tests.helpers import CLEAN_SCHEMA, clean_rows


def test_borders_belong_to_the_cell_north_east_and_edges_to_the_last(spark):
    places = [(0.0, 0.0), (-0.0, 0.0), (90.0, 180.0), (-90.0, -180.0), (91.0, 0.0), (None, 5.0)]
    rows = [(i, None, None, None, lat, lon, "O3", None, 1.0 + i, None, None) for i, (lat, lon) in enumerate(places)]
    tiles = map_tiles(spark.createDataFrame(rows, CLEAN_SCHEMA), max_zoom=1).collect()
    found = {(t.zoom, t.cell_x, t.cell_y): (t.readings, t.stations, t["mean"], t["max"]) for t in tiles}
    assert found == {
        (0, 0, 0): (1, 1, 4.0, 4.0), (0, 1, 0): (3, 2, 2.0, 3.0),
        (1, 0, 0): (1, 1, 4.0, 4.0), (1, 2, 1): (2, 1, 1.5, 2.0), (1, 3, 1): (1, 1, 3.0, 3.0),
    }


def test_only_a_level_that_is_not_high_ends_an_episode(spark):
    hour = lambda i: dt.datetime(2024, 1, 1) + dt.timedelta(hours=i)
    levels = [1.0, 2.0] * 20 + [50.0, 60.0] + [1.0] + [70.0]
    rows = [(i, None, "Norland", "O3", "ppm", v, hour(i if i < 41 else i + 100)) for i, v in enumerate(levels)]
    rows += [(100 + i, "Flat", None, "O3", None, 3.0, hour(i)) for i in range(9)]
    found = pollution_episodes(clean_rows(spark, rows)).orderBy("start_time").collect()
    assert [(r.start_time, r.end_time, r.instants, r["mean"], r.peak) for r in found] == [
        (hour(40), hour(141), 2, 55.0, 60.0), (hour(143), hour(143), 1, 70.0, 70.0)
    ]


def test_city_takes_the_spelling_of_most_rows_and_gases_one_unit(spark):
    aliases = spark.createDataFrame([("norland", "Norland")], "alias string, country_name string")
    cities = ["Zürich", "Zürich ", "ZÜRICH", "Ost", "ost", None]
    rows = [(i, city, " NORLAND" if i else "Norland", "O3", "ppb", 1.0) for i, city in enumerate(cities)]
    rows += [(10, "ost", None, "PM10", "ppm", 2.0), (11, "ost", "Else ", "PM10", "μg/m³", 2.0)]
    found = harmonize_readings(clean_rows(spark, rows), aliases).orderBy("record_id")
    assert [tuple(r) for r in found.select("country", "city", "unit", F.round("value", 9)).collect()] == [
        *[("Norland", city, "µg/m³", 1.96) for city in ["Zürich"] * 3 + ["Ost"] * 2 + [None]],
        (None, "ost", "ppm", 2.0), ("Else ", "ost", "µg/m³", 2.0),
    ]
