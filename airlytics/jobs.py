"""Named jobs over a folder of input tables.

Each function takes a SparkSession and the folder holding the input tables
(``air_readings``, ``pollutant_limits``, ``country_aliases``, ``api_requests``)
plus the job's own parameters, and returns the result as a DataFrame.
Jobs over clean readings read the clean snapshot of the folder, which is
cleaned from the raw table once per application (see
:mod:`airlytics.plans.snapshot`), so every job's work grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airlytics.operators import (
    arrivals,
    boxplot,
    continent,
    cross_check,
    cube,
    dedup,
    describe,
    episodes,
    exceedance,
    facets,
    filters,
    forecast,
    harmonize,
    limits,
    neighbors,
    pivot,
    requests,
    rankings,
    sampling,
    stations,
    tiles,
    trends,
    ttest,
)
from airlytics.operators.ingest import parse_readings
from airlytics.plans import classification, cleaning, dashboard, snapshot, trace, upkeep
from airlytics.sources import sinks, tables
from airlytics.streaming import readings as stream_readings
from airlytics.streaming import requests as stream_requests


def _raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.read_raw_readings(spark, source_dir)


def _rules(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.read_limit_rules(spark, source_dir)


def _aliases(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.read_country_aliases(spark, source_dir)


def _clean(spark: SparkSession, source_dir: str) -> DataFrame:
    return snapshot.clean_snapshot(spark, source_dir)


def _parsed(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse_readings(_raw(spark, source_dir))


# Loading and cleaning


def ingest_raw_readings(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the typed table of all delivered rows, replacing an earlier one, and return it."""
    typed = _parsed(spark, source_dir)
    path = output_dir or dashboard.scratch_output(spark, "ingest_raw_readings")
    sinks.write_table(typed, path)
    return spark.read.schema(typed.schema).parquet(path)


def clean_readings(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the clean table, the rejected outliers and the cleaning report, and return the clean rows."""
    path = output_dir or dashboard.scratch_output(spark, "clean_readings")
    paths = cleaning.run_cleaning_job(spark, source_dir, path)
    return cleaning.read_clean_readings(spark, paths["clean_readings"])


def clean_csv_export(spark: SparkSession, source_dir: str, csv_path: str) -> DataFrame:
    """The clean rows of the CSV export at ``csv_path``, by the limit rules of the folder."""
    return cleaning.clean_csv_export(spark, csv_path, _rules(spark, source_dir))


def trace_cleaning(spark: SparkSession, source_dir: str) -> DataFrame:
    return trace.trace_cleaning(_raw(spark, source_dir), _rules(spark, source_dir))


def incremental_clean_readings(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                               batches: int = 2) -> DataFrame:
    """The clean snapshot, built from successive batches of arrivals that each redo only what they affect."""
    folder = state_dir or dashboard.scratch_output(spark, "incremental_clean_readings")
    return upkeep.clean_in_batches(_raw(spark, source_dir), _rules(spark, source_dir), folder, batches)


def clean_readings_basic(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.clean_readings_basic(_raw(spark, source_dir))


def cleaning_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.cleaning_report(cleaning.cleaning_stages(_raw(spark, source_dir), _rules(spark, source_dir)))


def rejected_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    stages = cleaning.cleaning_stages(_raw(spark, source_dir), _rules(spark, source_dir))
    return stages.rejected


def outliers_by_unit(spark: SparkSession, source_dir: str) -> DataFrame:
    rules = _rules(spark, source_dir)
    return limits.outliers_by_unit(rejected_outliers(spark, source_dir), rules)


def audit_limits(spark: SparkSession, source_dir: str) -> DataFrame:
    return limits.audit_limits(clean_readings_basic(spark, source_dir), _rules(spark, source_dir))


def rule_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return limits.rule_coverage(cleaning.deduplicated_readings(_raw(spark, source_dir)), _rules(spark, source_dir))


def outlier_rate_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return limits.outlier_rate_by_city(
        cleaning.deduplicated_readings(_raw(spark, source_dir)), _rules(spark, source_dir)
    )


def duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return dedup.duplicate_groups(_parsed(spark, source_dir))


# Imputation


def impute_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return neighbors.impute_city(_parsed(spark, source_dir))


def approx_impute_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return neighbors.approx_impute_city(_parsed(spark, source_dir))


def nearest_neighbors(spark: SparkSession, source_dir: str) -> DataFrame:
    return neighbors.nearest_neighbors(_parsed(spark, source_dir))


def evaluate_city_imputation(spark: SparkSession, source_dir: str) -> DataFrame:
    return neighbors.evaluate_city_imputation(_parsed(spark, source_dir))


def encode_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    return neighbors.encode_cities(_parsed(spark, source_dir))


def cross_border_imputations(spark: SparkSession, source_dir: str) -> DataFrame:
    return neighbors.cross_border_imputations(_parsed(spark, source_dir))


# Dashboard selectors and extracts


def list_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    return facets.list_countries(_clean(spark, source_dir))


def list_cities(spark: SparkSession, source_dir: str, country: str | None = None) -> DataFrame:
    return facets.list_cities(_clean(spark, source_dir), country)


def list_pollutants(spark: SparkSession, source_dir: str, country: str | None = None,
                    city: str | None = None) -> DataFrame:
    return facets.list_pollutants(_clean(spark, source_dir), country, city)


def list_units(spark: SparkSession, source_dir: str, country: str | None = None, city: str | None = None,
               pollutant: str | None = None) -> DataFrame:
    return facets.list_units(_clean(spark, source_dir), country, city, pollutant)


def facet_index(spark: SparkSession, source_dir: str) -> DataFrame:
    return facets.facet_index(_clean(spark, source_dir))


def filter_readings(spark: SparkSession, source_dir: str, **params) -> DataFrame:
    return filters.filter_readings(_clean(spark, source_dir), **params)


def stratified_sample(spark: SparkSession, source_dir: str, percent: int = 100,
                      seed: int = sampling.DEFAULT_SEED, **filters) -> DataFrame:
    return sampling.stratified_sample(_clean(spark, source_dir), percent, seed, **filters)


def add_continent(spark: SparkSession, source_dir: str) -> DataFrame:
    return continent.add_continent(_clean(spark, source_dir), _aliases(spark, source_dir))


def time_series(spark: SparkSession, source_dir: str, **filters) -> DataFrame:
    return rankings.time_series(_clean(spark, source_dir), **filters)


def geo_top_readings(spark: SparkSession, source_dir: str, k: int = rankings.TOP_K, **filters) -> DataFrame:
    return rankings.geo_top_readings(_clean(spark, source_dir), k, **filters)


def top_readings(spark: SparkSession, source_dir: str, k: int = rankings.TOP_K, **filters) -> DataFrame:
    return rankings.top_readings(_clean(spark, source_dir), k, **filters)


def city_totals(spark: SparkSession, source_dir: str, **filters) -> DataFrame:
    return rankings.city_totals(_clean(spark, source_dir), **filters)


def rank_cities(spark: SparkSession, source_dir: str, **filters) -> DataFrame:
    return rankings.rank_cities(_clean(spark, source_dir), **filters)


def pareto_cities(spark: SparkSession, source_dir: str, **filters) -> DataFrame:
    return rankings.pareto_cities(_clean(spark, source_dir), **filters)


def chart_extents(spark: SparkSession, source_dir: str, **filters) -> DataFrame:
    return rankings.chart_extents(_clean(spark, source_dir), **filters)


def box_summary(spark: SparkSession, source_dir: str, **filters) -> DataFrame:
    return boxplot.box_summary(_clean(spark, source_dir), **filters)


def box_outliers(spark: SparkSession, source_dir: str, **filters) -> DataFrame:
    return boxplot.box_outliers(_clean(spark, source_dir), **filters)


# Statistics


def describe_values(spark: SparkSession, source_dir: str, country: str | None = None,
                    pollutant: str | None = None) -> DataFrame:
    return describe.describe_values(_clean(spark, source_dir), country, pollutant)


def exceedance_probability(spark: SparkSession, source_dir: str, threshold: float = 0.0, **filters) -> DataFrame:
    return exceedance.exceedance_probability(_clean(spark, source_dir), threshold, **filters)


def select_cohorts(spark: SparkSession, source_dir: str, country_a: str, country_b: str, pollutant: str,
                   cap: float | None = None) -> DataFrame:
    return filters.select_cohorts(_clean(spark, source_dir), country_a, country_b, pollutant, cap)


def welch_t_test(spark: SparkSession, source_dir: str, country_a: str, country_b: str, pollutant: str,
                 cap: float | None = None) -> DataFrame:
    return ttest.welch_t_test(_clean(spark, source_dir), country_a, country_b, pollutant, cap)


def pivot_pollutants(spark: SparkSession, source_dir: str, country: str | None = None) -> DataFrame:
    return pivot.pivot_pollutants(_clean(spark, source_dir), country)


def complete_cases(spark: SparkSession, source_dir: str, country: str | None = None) -> DataFrame:
    return pivot.complete_cases(_clean(spark, source_dir), country)


def pollutant_correlation(spark: SparkSession, source_dir: str, country: str | None = None) -> DataFrame:
    return pivot.pollutant_correlation(_clean(spark, source_dir), country)


def pollutant_regression(spark: SparkSession, source_dir: str, pollutant_x: str, pollutant_y: str,
                         country: str | None = None) -> DataFrame:
    return pivot.pollutant_regression(_clean(spark, source_dir), pollutant_x, pollutant_y, country)


# Whole-table reports


def describe_by_country_pollutant(spark: SparkSession, source_dir: str) -> DataFrame:
    return describe.describe_by_country_pollutant(_clean(spark, source_dir))


def approx_describe_by_country_pollutant(spark: SparkSession, source_dir: str) -> DataFrame:
    return describe.approx_describe_by_country_pollutant(_clean(spark, source_dir))


def exceedance_by_country_pollutant(spark: SparkSession, source_dir: str, threshold: float = 0.0) -> DataFrame:
    return exceedance.exceedance_by_country_pollutant(_clean(spark, source_dir), threshold)


def ttest_all_country_pairs(spark: SparkSession, source_dir: str, cap: float | None = None) -> DataFrame:
    return ttest.ttest_all_country_pairs(_clean(spark, source_dir), cap)


def correlation_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return pivot.correlation_by_country(_clean(spark, source_dir))


def regression_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return pivot.regression_by_country(_clean(spark, source_dir))


def box_summary_by_city_pollutant(spark: SparkSession, source_dir: str) -> DataFrame:
    return boxplot.box_summary_by_city_pollutant(_clean(spark, source_dir))


def approx_box_summary_by_city_pollutant(spark: SparkSession, source_dir: str) -> DataFrame:
    return boxplot.approx_box_summary_by_city_pollutant(_clean(spark, source_dir))


def approx_distinct_cities_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return facets.approx_distinct_cities_by_country(_clean(spark, source_dir))


def pareto_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return rankings.pareto_by_country(_clean(spark, source_dir))


def top_readings_by_country_pollutant(spark: SparkSession, source_dir: str,
                                      k: int = rankings.TOP_K_PER_GROUP) -> DataFrame:
    return rankings.top_readings_by_country_pollutant(_clean(spark, source_dir), k)


def continent_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return continent.continent_summary(_clean(spark, source_dir), _aliases(spark, source_dir))


def unmatched_country_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return continent.unmatched_country_labels(_clean(spark, source_dir), _aliases(spark, source_dir))


def dashboard_cube(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the statistics of every filter choice as a table, and return it."""
    statistics = cube.dashboard_cube(_clean(spark, source_dir))
    path = output_dir or dashboard.scratch_output(spark, "dashboard_cube")
    sinks.write_table(statistics, path)
    return spark.read.schema(statistics.schema).parquet(path)


def monthly_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.monthly_trends(_clean(spark, source_dir))


def map_tiles(spark: SparkSession, source_dir: str, output_dir: str | None = None,
              max_zoom: int = tiles.MAX_ZOOM) -> DataFrame:
    """Write the map's cells at every zoom level as a table, and return it."""
    cells = tiles.map_tiles(_clean(spark, source_dir), max_zoom)
    path = output_dir or dashboard.scratch_output(spark, "map_tiles")
    sinks.write_table(cells, path)
    return spark.read.schema(cells.schema).parquet(path)


def pollution_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    return episodes.pollution_episodes(_clean(spark, source_dir))


def harmonize_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    return harmonize.harmonize_readings(_clean(spark, source_dir), _aliases(spark, source_dir))


def station_registry(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stations of current and archived readings."""
    archive = tables.read_table(spark, source_dir, tables.ARCHIVE_READINGS, tables.RAW_READINGS_SCHEMA)
    return stations.station_registry([_parsed(spark, source_dir), parse_readings(archive)])


def cross_check_stations(spark: SparkSession, source_dir: str) -> DataFrame:
    return cross_check.cross_check_stations(_clean(spark, source_dir))


def forecast_daily_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast.forecast_daily_levels(_clean(spark, source_dir))


def train_classification_models(spark: SparkSession, source_dir: str) -> DataFrame:
    return classification.compare_models(_clean(spark, source_dir))


# Request log


def _requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.read_requests(spark, source_dir)


def answer_exceedance_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return requests.answer_exceedance_requests(_clean(spark, source_dir), _requests(spark, source_dir))


def answer_describe_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return requests.answer_describe_requests(_clean(spark, source_dir), _requests(spark, source_dir))


def answer_ttest_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return requests.answer_ttest_requests(_clean(spark, source_dir), _requests(spark, source_dir))


def answer_regression_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return requests.answer_regression_requests(_clean(spark, source_dir), _requests(spark, source_dir))


def answer_correlation_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return requests.answer_correlation_requests(_clean(spark, source_dir), _requests(spark, source_dir))


def answer_facet_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return requests.answer_facet_requests(_clean(spark, source_dir), _requests(spark, source_dir))


def answer_data_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return requests.answer_data_requests(_clean(spark, source_dir), _requests(spark, source_dir))


def answer_continent_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return requests.answer_continent_requests(
        _clean(spark, source_dir), _aliases(spark, source_dir), _requests(spark, source_dir)
    )


# Dashboard jobs that write their answers


def export_readings(spark: SparkSession, source_dir: str, output_dir: str | None = None, percent: int = 100,
                    **filters) -> DataFrame:
    path = output_dir or dashboard.scratch_output(spark, "export_readings")
    return dashboard.export_readings(_clean(spark, source_dir), path, percent, **filters)


def readings_by_continent(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                          continent_label: str | None = None) -> DataFrame:
    path = output_dir or dashboard.scratch_output(spark, "readings_by_continent")
    return dashboard.readings_by_continent(_clean(spark, source_dir), _aliases(spark, source_dir), path,
                                           continent_label)


def dashboard_refresh(spark: SparkSession, source_dir: str, **filters) -> DataFrame:
    return dashboard.dashboard_refresh(_clean(spark, source_dir), **filters).as_long_table()


def answer_request_log(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    path = output_dir or dashboard.scratch_output(spark, "answer_request_log")
    return dashboard.answer_request_log(
        _clean(spark, source_dir), _aliases(spark, source_dir), _requests(spark, source_dir), path
    )


# Streams: each runs over what has arrived, then returns the table it keeps.


def _raw_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return stream_readings.raw_stream(spark, tables.table_path(source_dir, tables.RAW_READINGS))


def _stream_state(spark: SparkSession, name: str, state_dir: str | None) -> str:
    return state_dir or dashboard.scratch_output(spark, name)


def stream_distinct_records(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    state = _stream_state(spark, "stream_distinct_records", state_dir)
    query = stream_readings.start_distinct_records(
        _raw_stream(spark, source_dir), state
    )
    query.awaitTermination()
    return spark.read.schema(tables.RAW_READINGS_SCHEMA).parquet(
        f"{state}/{stream_readings.DISTINCT_RECORDS}"
    )


def stream_limit_alerts(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    state = _stream_state(spark, "stream_limit_alerts", state_dir)
    query = stream_readings.start_limit_alerts(
        _raw_stream(spark, source_dir),
        _rules(spark, source_dir),
        state,
    )
    query.awaitTermination()
    return spark.read.parquet(f"{state}/{stream_readings.LIMIT_ALERTS}")


def _run_clean_stream(spark: SparkSession, source_dir: str, state_dir: str | None, name: str,
                      threshold: float = 0.0) -> str:
    state = _stream_state(spark, name, state_dir)
    query = stream_readings.start_clean_readings(
        _raw_stream(spark, source_dir),
        tables.table_path(source_dir, tables.LIMIT_RULES),
        state,
        threshold,
    )
    query.awaitTermination()
    return state


def stream_clean_readings(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    state = _run_clean_stream(spark, source_dir, state_dir, "stream_clean_readings")
    return stream_readings.current_table(spark, state, stream_readings.CLEAN)


def stream_city_totals(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    state = _run_clean_stream(spark, source_dir, state_dir, "stream_city_totals")
    return stream_readings.current_table(spark, state, stream_readings.CITY_TOTALS)


def stream_exceedance_counts(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                             threshold: float = 0.0) -> DataFrame:
    state = _run_clean_stream(spark, source_dir, state_dir, "stream_exceedance_counts", threshold)
    return stream_readings.current_table(spark, state, stream_readings.EXCEEDANCE)


def stream_answer_requests(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    state = _run_clean_stream(spark, source_dir, state_dir, "stream_answer_requests")
    query = stream_requests.start_answer_requests(
        stream_requests.request_stream(spark, tables.table_path(source_dir, tables.API_REQUESTS)),
        state,
        tables.table_path(source_dir, tables.COUNTRY_ALIASES),
        state,
    )
    query.awaitTermination()
    return stream_requests.answer_counts(spark, state)


def arrival_delay_by_source(spark: SparkSession, source_dir: str) -> DataFrame:
    return arrivals.arrival_delay_by_source(_parsed(spark, source_dir))
