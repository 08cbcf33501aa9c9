"""Dashboard-facing jobs: JSON exports, one full refresh, and answering a whole request log."""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airlytics.operators import boxplot, continent, describe, exceedance, facets, rankings, requests
from airlytics.operators.filters import filter_readings
from airlytics.operators.sampling import DEFAULT_SEED, stratified_sample
from airlytics.runtime import checkpoint_dir
from airlytics.sources import sinks

JSON_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def scratch_output(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's output inside the session's shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), "outputs", f"{name}-{uuid.uuid4().hex}")


def _read_back(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("timestampFormat", JSON_TIMESTAMP)
        .option("timeZone", "UTC")
        .json(path)
    )


def export_readings(clean: DataFrame, path: str, percent: int = 100, seed: int = DEFAULT_SEED,
                    **filters) -> DataFrame:
    """The data route as a batch job: filter, sample per pollutant below 100 percent, write JSON Lines.

    Returns the rows as read back from ``path``, so they equal what was written.
    """
    rows = stratified_sample(clean, percent, seed, **filters)
    sinks.write_json_lines(rows, path)
    return _read_back(clean.sparkSession, path, rows.schema)


def readings_by_continent(clean: DataFrame, aliases: DataFrame, path: str, continent_label: str | None = None
                          ) -> DataFrame:
    """The continent route as a batch job: rows of one continent (or all) with labels, as JSON Lines."""
    rows = continent.readings_by_continent(clean, aliases, continent_label)
    sinks.write_json_lines(rows, path)
    return _read_back(clean.sparkSession, path, rows.schema)


@dataclass
class DashboardRefresh:
    """Everything one dashboard refresh shows for a filter set, each part a DataFrame."""

    countries: DataFrame
    cities: DataFrame
    pollutants: DataFrame
    units: DataFrame
    readings: DataFrame
    pareto: DataFrame
    box: DataFrame
    time_series: DataFrame
    statistics: DataFrame
    exceedance: DataFrame | None

    def as_long_table(self) -> DataFrame:
        """All parts in one table of (section, position, label, value, share, at)."""

        def part(df, section, position=None, label=None, value=None, share=None, at=None):
            return df.select(
                F.lit(section).alias("section"),
                (F.col(position) if position else F.lit(None)).cast("int").alias("position"),
                (label if label is not None else F.lit(None)).cast("string").alias("label"),
                (F.col(value) if value else F.lit(None)).cast("double").alias("value"),
                (F.col(share) if share else F.lit(None)).cast("double").alias("share"),
                (F.col(at) if at else F.lit(None)).cast("timestamp").alias("at"),
            )

        box_stats = ("n", "q1", "median", "q3", "lower_whisker", "upper_whisker")
        stat_names = ("mean", "median", "stddev", "max", "min", "count")
        parts = [
            part(self.countries, "country_choice", "position", F.col("country")),
            part(self.cities, "city_choice", "position", F.col("city")),
            part(self.pollutants, "pollutant_choice", "position", F.col("pollutant")),
            part(self.units, "unit_choice", "position", F.col("unit")),
            part(self.readings, "reading", None, F.col("record_id"), "value", None, "last_updated"),
            part(self.pareto, "city_total", "rank", F.col("city"), "total", "cumulative_percent"),
            part(self.time_series, "time_point", None, F.col("city"), "value", None, "last_updated"),
            *[part(self.box, "box", None, F.lit(c), c) for c in box_stats],
            *[part(self.statistics, "statistics", None, F.lit(c), c) for c in stat_names],
        ]
        if self.exceedance is not None:
            parts.append(part(self.exceedance, "exceedance", None, F.lit("probability"), "probability",
                              "total_rows"))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def dashboard_refresh(clean: DataFrame, country: str | None = None, city: str | None = None,
                      pollutant: str | None = None, unit: str | None = None, threshold: float = 0.0
                      ) -> DashboardRefresh:
    """One refresh: cascading choices, filtered rows, totals and Pareto, box plot, time series,
    descriptive statistics and, when a pollutant is chosen, its exceedance probability."""
    chosen = {"country": country, "city": city, "pollutant": pollutant, "unit": unit}
    return DashboardRefresh(
        countries=facets.list_countries(clean),
        cities=facets.list_cities(clean, country),
        pollutants=facets.list_pollutants(clean, country, city),
        units=facets.list_units(clean, country, city, pollutant),
        readings=filter_readings(clean, **chosen),
        pareto=rankings.pareto_cities(clean, **chosen),
        box=boxplot.box_summary(clean, **chosen),
        time_series=rankings.time_series(clean, **chosen),
        statistics=describe.describe_values(clean, country, pollutant),
        exceedance=exceedance.exceedance_probability(clean, threshold, pollutant, country, city, unit)
        if pollutant
        else None,
    )


ROUTES = ("exceedance", "describe", "ttest", "regression", "correlation", "facets", "data", "by_continent")


def write_shared_answers(answers: requests.SharedAnswers, path: str, part: str = "") -> None:
    """Write the requests and the rows of ``answers`` as two tables under ``path``, each in its folder ``part``."""
    sinks.write_table(answers.requests, os.path.join(path, "requests", part))
    sinks.write_table(answers.rows, os.path.join(path, "rows", part))


def read_shared_answers(spark: SparkSession, path: str) -> requests.SharedAnswers:
    """Answers that :func:`write_shared_answers` wrote; ``per_request()`` gives each request its rows."""
    return requests.SharedAnswers(
        *[spark.read.parquet(os.path.join(path, table)) for table in ("requests", "rows")]
    )


def answer_request_log(clean: DataFrame, aliases: DataFrame, log: DataFrame, output_dir: str) -> DataFrame:
    """Answer every route of the request log against one clean snapshot; write one folder per route.

    The routes that return readings (``data`` and ``by_continent``) keep each distinct answer
    once, as two tables in their folder; :func:`read_shared_answers` gives them per request.

    Returns one row per route: the folder written, the requests of that route
    and the answer rows written.
    """
    spark = clean.sparkSession
    answers = {
        "exceedance": requests.answer_exceedance_requests(clean, log),
        "describe": requests.answer_describe_requests(clean, log),
        "ttest": requests.answer_ttest_requests(clean, log),
        "regression": requests.answer_regression_requests(clean, log),
        "correlation": requests.answer_correlation_requests(clean, log),
        "facets": requests.answer_facet_requests(clean, log),
        "data": requests.shared_data_answers(clean, log),
        "by_continent": requests.shared_continent_answers(clean, aliases, log),
    }
    route_names = {
        "facets": ["countries", "cities", "pollutants", "units"],
    }
    summary = []
    for route, frame in answers.items():
        path = os.path.join(output_dir, route)
        if isinstance(frame, requests.SharedAnswers):
            write_shared_answers(frame, path)
            answer_rows = requests.answer_sizes(read_shared_answers(spark, path)).select(
                F.coalesce(F.sum("answer_rows"), F.lit(0))
            )
        else:
            sinks.write_table(frame, path)
            answer_rows = spark.read.parquet(path).select(F.count(F.lit(1)))
        names = route_names.get(route, [route])
        summary.append(
            spark.range(1).select(
                F.lit(route).alias("route"),
                F.lit(path).alias("path"),
                log.where(F.col("route").isin(*names)).select(F.count(F.lit(1))).scalar().alias("requests"),
                answer_rows.scalar().alias("answer_rows"),
            )
        )
    out = summary[0]
    for part in summary[1:]:
        out = out.unionByName(part)
    return out
