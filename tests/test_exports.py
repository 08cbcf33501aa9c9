"""JSON exports write exactly the rows they return."""

import json
import os

import pytest
from airlytics.plans import dashboard
from tests.helpers import clean_rows

# Made-up clean readings for the test.
ROWS = [
    (1, "Alpha", "Brazil", "PM10", "µg/m³", 10.0),
    (2, None, "FRANCE", "PM10", "µg/m³", 20.0),
    (3, "Gamma", "Atlantis", "NO2", "ppm", 0.1),
    (4, "Gamma", None, "NO2", "ppm", 0.2),
    (5, "Delta", "Brazil ", "NO2", "ppm", 0.3),
]
ALIASES = [("brazil", "SA", "Brazil", "name"), ("france", "EU", "France", "name"), ("na", "NA", "Namibia", "alpha2")]


def _lines(folder):
    out = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8") as f:
                out += [json.loads(line) for line in f if line.strip()]
    return out


def test_export_round_trip(spark, scratch):
    clean = clean_rows(spark, ROWS)
    path = os.path.join(scratch, "export")
    returned = dashboard.export_readings(clean, path, percent=100)
    lines = _lines(path)
    assert sorted(r["record_id"] for r in lines) == sorted(r.record_id for r in returned.collect()) == [1, 2, 3, 4, 5]
    assert all(set(line) == set(clean.columns) for line in lines)
    two = next(line for line in lines if line["record_id"] == 2)
    assert two["city"] is None and two["last_updated"].startswith("2024-01-01T00:00:00")
    assert two["last_updated"].endswith("Z")
    with pytest.raises(ValueError):
        dashboard.export_readings(clean, os.path.join(scratch, "bad"), percent=-5)
