import datetime as dt

from airlytics.plans import cleaning
from tests.helpers import raw, rules

# Made-up raw readings for the test, with deliberately broken text (a missing-city
# token, an unreadable time, negative and empty values, a unit without a rule).
ROWS = [
    (1, "Alpha", "0.0, 0.0", "PM10", "a", "µg/m³", "10", "2024-01-01T00:00:00+00:00", "Brazil"),
    (2, "Alpha", "0.0, 0.0", "PM10", "b", "µg/m³", "10", "2024-01-01T00:00:00+00:00", "Brazil"),
    (3, "Alpha", "0.0, 0.0", "PM10", "a", "µg/m³", "10", "2024-01-01T00:00:00Z", "Brazil"),
    (4, "Beta", " 10.0, 10.0 ", "PM10", "a", "µg/m³", "500", "2024-01-01T00:00:00+00:00", "France"),
    (5, "Beta", "10.0, 10.0", "PM10", "a", "µg/m³", "500.01", "2024-01-01T00:00:00+00:00", "France"),
    (6, "Beta", "10.0, 10.0", "O3", "a", "ppm", "0.21", "2024-01-01T00:00:00+00:00", "France"),
    (7, "Beta", "10.0, 10.0", "O3", "a", "ppb", "9999", "2024-01-01T00:00:00+00:00", "France"),
    (8, "Gamma", "20.0, 20.0", "NO2", "a", "µg/m³", "-1", "2024-01-01T00:00:00+00:00", "Japan"),
    (9, "Gamma", "20.0, 20.0", "NO2", "a", "µg/m³", "", "2024-01-01T00:00:00+00:00", "Japan"),
    (10, None, "19.0, 19.0", "NO2", "a", "µg/m³", "0", "2024-01-01T00:00:00+00:00", "Japan"),
    (11, None, None, "PM2.5", "a", "µg/m³", "5", "2024-01-01T00:00:00+00:00", "Atlantis"),
    (12, "N/A", "1.0, 1.0", "PM2.5", "a", "µg/m³", "7", "not-a-date", "Brazil"),
]


def _stages(spark):
    return cleaning.cleaning_stages(raw(spark, ROWS), rules(spark))


def test_report_counts(spark):
    report = cleaning.cleaning_report(_stages(spark)).first().asDict()
    assert report == {
        "raw_rows": 12,
        "impute_candidates": 2,
        "imputed_rows": 2,
        "valid_value_rows": 10,
        "deduplicated_rows": 9,
        "outlier_rows": 2,
        "final_rows": 7,
        "pollutants": ["NO2", "O3", "PM10", "PM2.5"],
    }


def test_clean_rows(spark):
    clean = {r.record_id: r for r in _stages(spark).clean.collect()}
    assert sorted(clean) == [1, 3, 4, 7, 10, 11, 12]
    assert clean[10].city == "Gamma"  # two Gamma voters (negative and missing values vote too) beat Beta
    assert clean[12].city == "Alpha" and clean[12].last_updated is None
    assert clean[11].city is None
    assert clean[4].latitude == 10.0 and clean[4].coordinates == " 10.0, 10.0 "
    assert clean[3].last_updated == clean[1].last_updated == dt.datetime(2024, 1, 1)


def test_rejected_rows_partition_the_deduplicated_rows(spark):
    stages = _stages(spark)
    rejected = {r.record_id: r.max_value for r in stages.rejected.collect()}
    assert rejected == {5: 500.0, 6: 0.2}
    assert stages.deduplicated.count() == stages.clean.count() + len(rejected)


def test_basic_variant_keeps_outliers_and_time_text(spark):
    basic = {r.record_id: r for r in cleaning.clean_readings_basic(raw(spark, ROWS)).collect()}
    assert sorted(basic) == [1, 3, 4, 5, 6, 7, 10, 11, 12]
    assert basic[3].last_updated == "2024-01-01T00:00:00Z"
    assert basic[12].last_updated == "not-a-date"


def test_arrival_delay_by_source(spark):
    from airlytics.operators.arrivals import arrival_delay_by_source
    from airlytics.operators.ingest import parse_readings

    # Arrival is 2024-01-02 00:00 for every hand-made row: 24 hours after the
    # readable times, so none is later than a day; r12's time is unreadable.
    out = {r.source_name: r for r in arrival_delay_by_source(parse_readings(raw(spark, ROWS))).collect()}
    assert (out["a"].rows, out["a"].timed_rows, out["a"].late_rows) == (11, 10, 0)
    assert out["a"].max_delay_hours == 24.0 and out["b"].rows == 1


# Made-up CSV export for the test: columns in another order, one quoted coordinate pair.
CSV_TEXT = """City,Location,Coordinates,Pollutant,Source Name,Unit,Value,Last Updated,Country Label
Alpha,r1,"0.0, 0.0",PM10,a,µg/m³,10,2024-01-01T00:00:00+00:00,Brazil
Alpha,r2,"0.0, 0.0",PM10,b,µg/m³,10,2024-01-01T00:00:00+00:00,Brazil
,r3,"0.5, 0.5",PM10,a,µg/m³,12,2024-01-01T00:00:00+00:00,Brazil
Beta,r4,"10.0, 10.0",O3,a,ppm,0.21,2024-01-01T00:00:00+00:00,France
"""


def test_csv_export_reads_into_the_raw_table(spark, scratch):
    import os

    from airlytics.sources.tables import RAW_READINGS_SCHEMA, read_raw_readings_csv

    path = os.path.join(scratch, "export.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(CSV_TEXT)
    raw_rows = read_raw_readings_csv(spark, path)
    assert [(f.name, f.dataType) for f in raw_rows.schema] == [(f.name, f.dataType) for f in RAW_READINGS_SCHEMA]
    assert raw_rows.count() == 4 and raw_rows.select("record_id").distinct().count() == 4
    clean = cleaning.clean_readings(raw_rows, rules(spark)).collect()
    # r1 and r2 collapse, r3 takes Alpha from its neighbours, r4 breaks the ppm O3 rule.
    assert sorted((r.city, r.value) for r in clean) == [("Alpha", 10.0), ("Alpha", 12.0)]
    assert all(r.country_code is None for r in clean)
