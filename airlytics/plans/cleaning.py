"""The load-and-clean job: raw readings to the clean snapshot.

Order matters and follows the original dashboard loader: parse, drop
provenance, impute missing cities (every row votes, even those dropped
later), keep ``value >= 0``, collapse equal readings, then remove readings that
break a limit rule. Provenance is dropped before the collapse, so one reading
published by two sources becomes one row; the collapse compares the time as
delivered text, so two spellings of one instant both survive.
"""

from __future__ import annotations

import argparse
import os
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlytics.operators import dedup, limits, neighbors
from airlytics.operators.ingest import parse_readings
from airlytics.runtime import sized_broadcast, sized_shuffles, small_reads, stored
from airlytics.sources import sinks, tables

CLEAN_COLUMNS = [
    "record_id",
    "country_code",
    "city",
    "coordinates",
    "latitude",
    "longitude",
    "pollutant",
    "unit",
    "value",
    "last_updated",
    "country_label",
]

PROVENANCE = ["location", "source_name", "received_at"]

# The same job written as DuckDB queries over the raw tables, with a brute-force
# neighbour vote: an independent statement of what the rows of each stage are.
DEDUPLICATED_READINGS_SQL = (Path(__file__).parent / "deduplicated_readings.sql").read_text(encoding="utf-8")

CLEAN_READINGS_SQL = f"""
WITH deduplicated AS ({DEDUPLICATED_READINGS_SQL})
SELECT d.record_id, d.country_code, d.city, d.coordinates, d.latitude, d.longitude, d.pollutant, d.unit,
       d."value", d.last_updated, d.country_label
FROM deduplicated d
WHERE NOT EXISTS (
  SELECT 1 FROM pollutant_limits r
  WHERE r.unit = d.unit AND r.pollutant = d.pollutant AND d."value" > r.max_value
)
"""

def over_deduplicated(sql: str) -> str:
    """``sql`` reading a view named deduplicated_readings, made standalone over the raw tables."""
    return f"WITH deduplicated_readings AS ({DEDUPLICATED_READINGS_SQL}) {sql}"


def over_clean(sql: str) -> str:
    """``sql`` reading a view named clean_readings, made standalone over the raw tables."""
    return f"WITH clean_readings AS ({CLEAN_READINGS_SQL}) {sql}"


REJECTED_OUTLIERS_SQL = f"""
WITH deduplicated AS ({DEDUPLICATED_READINGS_SQL})
SELECT d.record_id, d.country_code, d.city, d.coordinates, d.latitude, d.longitude, d.pollutant, d.unit,
       d."value", d.last_updated, d.country_label, r.max_value
FROM deduplicated d
JOIN pollutant_limits r ON r.unit = d.unit AND r.pollutant = d.pollutant AND d."value" > r.max_value
"""


@dataclass
class CleaningStages:
    """Every intermediate table of one cleaning run, all lazily defined."""

    parsed: DataFrame
    imputed: DataFrame
    valid: DataFrame
    deduplicated: DataFrame
    rules: DataFrame

    @property
    def clean(self) -> DataFrame:
        return limits.remove_outliers(self.deduplicated, self.rules).select(*CLEAN_COLUMNS)

    @property
    def rejected(self) -> DataFrame:
        return limits.rejected_outliers(self.deduplicated, self.rules).select(*CLEAN_COLUMNS, "max_value")


def valid_values(df: DataFrame) -> DataFrame:
    """Keep ``value >= 0``: zero stays, a missing value goes."""
    return df.where((F.col("value") >= 0) & ~F.isnan("value"))


def cleaning_stages(raw: DataFrame, rules: DataFrame, k: int = neighbors.K_NEIGHBORS) -> CleaningStages:
    parsed = parse_readings(raw)
    base = parsed.drop(*PROVENANCE)
    imputed = neighbors.impute(base, k)
    valid = valid_values(imputed)
    collapsed = dedup.collapse_duplicates(valid.drop("imputed"))
    return CleaningStages(parsed=parsed, imputed=imputed, valid=valid, deduplicated=collapsed, rules=rules)


def deduplicated_readings(raw: DataFrame, k: int = neighbors.K_NEIGHBORS) -> DataFrame:
    """Rows just before the limit step: parsed, imputed, valid and collapsed."""
    base = parse_readings(raw).drop(*PROVENANCE)
    return dedup.collapse_duplicates(valid_values(neighbors.impute(base, k)).drop("imputed"))


def clean_readings(raw: DataFrame, rules: DataFrame, k: int = neighbors.K_NEIGHBORS) -> DataFrame:
    """The clean snapshot: one row per surviving reading, keyed by record_id."""
    return cleaning_stages(raw, rules, k).clean


def clean_csv_export(spark: SparkSession, csv_path: str, rules: DataFrame) -> DataFrame:
    """The clean snapshot of a CSV export, whose rows have no ids: row_id, then the other clean columns.

    ``row_id`` is a hash of what makes a clean reading distinct, so it is unique and stays
    the same however the export is split into files or ordered.
    """
    spark = sized_shuffles(spark, tables.csv_readings_bytes(spark, csv_path))
    stages = cleaning_stages(tables.read_raw_readings_csv(spark, csv_path), rules)
    row_id = F.sha2(F.to_json(F.struct(*dedup.READING_IDENTITY)), 256).alias("row_id")
    return limits.remove_outliers(stages.deduplicated, rules).select(row_id, *CLEAN_COLUMNS[1:])


def empty_clean_readings(spark: SparkSession) -> DataFrame:
    """A clean snapshot without rows."""
    return parse_readings(spark.createDataFrame([], tables.RAW_READINGS_SCHEMA)).select(*CLEAN_COLUMNS)


def read_clean_readings(spark: SparkSession, path: str) -> DataFrame:
    """The clean table stored at ``path``, with its declared schema.

    Folder names carry the pollutant, and only the schema keeps Spark from
    reading a pollutant such as ``010`` as a number. A table without rows is empty.
    """
    return spark.read.schema(empty_clean_readings(spark).schema).parquet(path).select(*CLEAN_COLUMNS)


def clean_readings_basic(raw: DataFrame, k: int = neighbors.K_NEIGHBORS) -> DataFrame:
    """The shorter variant: no limit rules, and the time stays as delivered text."""
    base = parse_readings(raw).drop(*PROVENANCE).drop("last_updated")
    collapsed = dedup.collapse_duplicates(valid_values(neighbors.impute(base, k)).drop("imputed"))
    return collapsed.select(
        *[F.col("last_updated_text").alias("last_updated") if c == "last_updated" else F.col(c) for c in CLEAN_COLUMNS]
    )


def _is_candidate():
    """Rows that lacked a city but had both coordinates before imputation."""
    return F.col("imputed") | (
        F.col("city").isNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )


def cleaning_report(stages: CleaningStages) -> DataFrame:
    """One row of stage counts and the surviving pollutants.

    Every count comes from one aggregation over two tagged branches: the
    imputed rows (with candidate, imputed and valid flags) and the
    deduplicated rows (with a rule-breaking flag from the size-checked rules),
    so each stage is computed once.
    """
    imputed = stages.imputed
    stage_rows = imputed.select(
        F.lit(True).alias("_stage"),
        _is_candidate().alias("_candidate"),
        F.col("imputed").alias("_imputed"),
        ((F.col("value") >= 0) & ~F.isnan("value")).alias("_valid"),
        F.lit(None).cast("boolean").alias("_rejected"),
        F.lit(None).cast("string").alias("_pollutant"),
    )
    rules = sized_broadcast(stages.rules.select("unit", "pollutant", "max_value"))
    d = stages.deduplicated
    flagged = d.join(rules, (d["unit"] == rules["unit"]) & (d["pollutant"] == rules["pollutant"]), "left")
    dedup_rows = flagged.select(
        F.lit(False).alias("_stage"),
        F.lit(None).cast("boolean").alias("_candidate"),
        F.lit(None).cast("boolean").alias("_imputed"),
        F.lit(None).cast("boolean").alias("_valid"),
        F.coalesce(d["value"] > rules["max_value"], F.lit(False)).alias("_rejected"),
        d["pollutant"].alias("_pollutant"),
    )
    stage = F.col("_stage")
    counts = stage_rows.unionByName(dedup_rows).agg(
        F.count_if(stage).alias("raw_rows"),
        F.count_if(stage & F.col("_candidate")).alias("impute_candidates"),
        F.count_if(stage & F.col("_imputed")).alias("imputed_rows"),
        F.count_if(stage & F.col("_valid")).alias("valid_value_rows"),
        F.count_if(~stage).alias("deduplicated_rows"),
        F.count_if(~stage & F.col("_rejected")).alias("outlier_rows"),
        F.sort_array(F.collect_set(F.when(~stage & ~F.col("_rejected"), F.col("_pollutant")))).alias("pollutants"),
    )
    return counts.select(
        "raw_rows",
        "impute_candidates",
        "imputed_rows",
        "valid_value_rows",
        "deduplicated_rows",
        "outlier_rows",
        (F.col("deduplicated_rows") - F.col("outlier_rows")).alias("final_rows"),
        "pollutants",
    )


def run_cleaning_job(spark: SparkSession, source_dir: str, output_dir: str, csv_path: str | None = None
                     ) -> dict[str, str]:
    """Clean the raw readings under ``source_dir`` and write every output under ``output_dir``.

    Raw readings come from ``source_dir``, or from the CSV export at
    ``csv_path`` when given. Writes the clean table partitioned by pollutant,
    the rejected outliers and the cleaning report. The deduplicated rows are
    stored once so the three outputs share them. Every write replaces what
    an earlier run left, but only after the check that no clean row breaks its
    limit.
    """
    size = tables.csv_readings_bytes(spark, csv_path) if csv_path else tables.readings_bytes(spark, source_dir)
    spark = small_reads(sized_shuffles(spark, size))
    raw = tables.read_raw_readings_csv(spark, csv_path) if csv_path else tables.read_raw_readings(spark, source_dir)
    rules = tables.read_limit_rules(spark, source_dir)
    stages = cleaning_stages(raw, rules)
    stages = CleaningStages(
        parsed=stages.parsed,
        imputed=stages.imputed,
        valid=stages.valid,
        deduplicated=stored(stages.deduplicated),
        rules=rules,
    )
    clean = stages.clean
    # The rules are read anew, as the clean rows already come from a join with the first copy.
    if not limits.audit_limits(clean, tables.read_limit_rules(spark, source_dir)).isEmpty():
        raise RuntimeError("clean readings still break a limit rule")
    paths = {
        name: os.path.join(output_dir, name)
        for name in ("clean_readings", "rejected_outliers", "cleaning_report")
    }
    sinks.write_table(clean, paths["clean_readings"], partition_by=["pollutant"])
    sinks.write_table(stages.rejected, paths["rejected_outliers"])
    sinks.write_table(cleaning_report(stages), paths["cleaning_report"])
    return paths


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Clean raw air-quality readings.")
    parser.add_argument("source_dir", help="folder holding air_readings and pollutant_limits")
    parser.add_argument("output_dir", help="folder for the clean snapshot and its reports")
    parser.add_argument("--csv", help="read the raw readings from this CSV export instead")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("airlytics-clean").getOrCreate()
    for name, path in run_cleaning_job(spark, args.source_dir, args.output_dir, args.csv).items():
        print(f"{name}: {path}")


if __name__ == "__main__":
    main()
