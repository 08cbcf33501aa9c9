"""Stations beside their neighbours and daily forecasts, on small made-up readings."""

import datetime as dt

from airlytics.operators.cross_check import cross_check_stations
from airlytics.operators.forecast import forecast_daily_levels
from tests.helpers import CLEAN_SCHEMA, clean_rows


def _day(i, hour=12):
    return dt.datetime(2024, 3, 1, hour) + dt.timedelta(days=i)


def test_station_meets_its_nearest_on_shared_days_only(spark):
    readings = [
        (0.0, 0.0, None, 10.0, 0), (0.0, 0.0, None, 20.0, 0), (-0.0, 0.0, None, 5.0, 1), (0.0, 0.0, None, 99.0, 7),
        # Four stations at the same distance: the one at (1, 0) comes last and is no neighbour.
        (-1.0, 0.0, None, 1.0, 0), (0.0, -1.0, None, 3.0, 0), (0.0, 1.0, None, 4.0, 1), (1.0, 0.0, None, 1000.0, 0),
        # Alone with its unit, and without a position or a time.
        (0.0, 0.0, "ppm", 7.0, 0), (None, 0.0, None, 7.0, 0), (3.0, 3.0, None, 7.0, None),
    ]
    rows = [
        (i, None, None, None, lat, lon, "O3", unit, value, None if day is None else _day(day), None)
        for i, (lat, lon, unit, value, day) in enumerate(readings)
    ]
    found = {(r.latitude, r.longitude, r.unit): tuple(r)[4:] for r in cross_check_stations(spark.createDataFrame(rows, CLEAN_SCHEMA)).collect()}
    assert len(found) == 6
    assert found[0.0, 0.0, None] == (3, 1.0, 2, 10.0, 3.0)
    assert found[0.0, 0.0, "ppm"] == (0, None, 0, None, None)
    assert cross_check_stations(spark.createDataFrame([], CLEAN_SCHEMA)).count() == 0


def test_forecasts_never_see_their_own_day_or_later(spark):
    # Mostly low levels with rare peaks, so that the median soon beats the mean.
    rows = [(i, "Ost", None, "O3", None, 100.0 if i % 7 == 3 else 2.0 + i % 2, _day(i)) for i in range(40)]
    rows += [(100, "West", "Norland", "O3", None, 4.0, _day(39)), (101, None, None, "O3", None, 4.0, _day(60))]
    everything = forecast_daily_levels(clean_rows(spark, rows)).collect()
    found = {(r.city, r.day): r for r in everything}
    assert len(found) == len(everything) == 30 + 1 + 2
    first, ahead = found["West", _day(39).date()], found["West", _day(40).date()]
    assert (first.actual, first.baseline, first.forecast) == (4.0, None, None)
    assert (ahead.actual, ahead.baseline, ahead.forecast) == (None, 4.0, 4.0)
    assert found["Ost", _day(40).date()].forecast in (2.0, 2.5, 3.0)
    earlier = forecast_daily_levels(clean_rows(spark, [r for r in rows if r[6] < _day(30)])).collect()
    cut = {(r.city, r.day): (r.baseline, r.forecast) for r in earlier}
    shared = cut.keys() & found.keys()
    assert ("Ost", _day(30).date()) in shared and len(shared) > 10
    assert all(cut[key] == (found[key].baseline, found[key].forecast) for key in shared)
    assert forecast_daily_levels(clean_rows(spark, [])).count() == 0
