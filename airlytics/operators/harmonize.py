"""One name per country, one spelling per city and one unit per gas."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from airlytics.runtime import sized_broadcast

MICROGRAMS = "µg/m³"
MICROGRAMS_GREEK = "μg/m³"
# Micrograms per cubic metre in one ppm at 25 °C.
PER_PPM = {"NO2": 1880.0, "NOX": 1880.0, "O3": 1960.0, "SO2": 2620.0, "CO": 1145.0, "NO": 1230.0}


@F.pandas_udf(StringType())
def composed(names: pd.Series) -> pd.Series:
    """Names without outer white space, in composed Unicode form."""
    return names.map(lambda name: unicodedata.normalize("NFC", name.strip()), na_action="ignore")


def harmonize_readings(clean: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every clean row with comparable country, city, unit and value.

    Countries take the name of their alias, if they have one. Cities of one country that
    differ only in case, outer white space or Unicode form take the spelling of most of
    their rows, ties to the first by code point. Gases in ppm or ppb are converted to
    micrograms per cubic metre. Only distinct spellings are composed, not readings.
    """
    names = sized_broadcast(aliases.select("alias", "country_name"))
    label = F.lower(F.regexp_replace("country_label", r"(?U)^\s+|\s+$", ""))
    named = clean.join(names, label == F.col("alias"), "left")
    named = named.withColumn("country", F.coalesce("country_name", "country_label"))

    spellings = named.where("city IS NOT NULL").groupBy("country", "city").agg(F.count("*").alias("n"))
    spellings = spellings.withColumn("name", composed("city"))
    place = [F.col("country"), F.lower("name").alias("place")]
    votes = spellings.groupBy(*place, "name").agg(F.sum("n").alias("n"))
    chosen = votes.groupBy("country", "place").agg(F.min(F.struct(-F.col("n"), "name"))["name"].alias("chosen"))
    s, c = spellings.alias("s"), chosen.alias("c")
    same = F.col("s.country").eqNullSafe(F.col("c.country")) & (F.lower("s.name") == F.col("c.place"))
    cities = s.join(c, same).select(F.col("s.country").alias("_country"), F.col("s.city").alias("_city"), "chosen")

    factor = F.create_map(*[F.lit(x) for pair in PER_PPM.items() for x in pair])[F.col("pollutant")]
    factor = F.when(F.col("unit") == "ppm", factor).when(F.col("unit") == "ppb", factor / 1000)
    unit = F.when(factor.isNotNull() | (F.col("unit") == MICROGRAMS_GREEK), MICROGRAMS).otherwise(F.col("unit"))
    matches = F.col("country").eqNullSafe(F.col("_country")) & (F.col("city") == F.col("_city"))
    return named.join(cities, matches, "left").select(
        "record_id", "country", F.col("chosen").alias("city"), "latitude", "longitude", "pollutant", unit.alias("unit"),
        (F.col("value") * F.coalesce(factor, F.lit(1.0))).alias("value"), "last_updated",
    )


# The same rows over a view of the clean readings.
HARMONIZE_READINGS_SQL = """
SELECT * FROM (WITH named AS (
  SELECT r.*, coalesce(a.country_name, r.country_label) AS country, nfc_normalize(trim(r.city)) AS name
  FROM clean_readings r LEFT JOIN country_aliases a ON a.alias = lower(trim(r.country_label))
), votes AS (
  SELECT country, lower(name) AS place, name,
         row_number() OVER (PARTITION BY country, lower(name) ORDER BY count(*) DESC, encode(name)) AS turn
  FROM named WHERE name IS NOT NULL GROUP BY country, name
), gases AS (
  SELECT * FROM (VALUES ('NO2', 1880), ('NOX', 1880), ('O3', 1960), ('SO2', 2620), ('CO', 1145), ('NO', 1230)) t(gas, per_ppm)
)
SELECT record_id, n.country, v.name AS city, latitude, longitude, pollutant,
       CASE WHEN unit = 'μg/m³' OR (per_ppm IS NOT NULL AND unit IN ('ppm', 'ppb')) THEN 'µg/m³' ELSE unit END AS unit,
       "value" * CASE unit WHEN 'ppm' THEN coalesce(per_ppm, 1) WHEN 'ppb' THEN coalesce(per_ppm / 1000.0, 1) ELSE 1 END
         AS "value",
       last_updated
FROM named n
LEFT JOIN votes v ON v.turn = 1 AND v.country IS NOT DISTINCT FROM n.country AND v.place = lower(n.name)
LEFT JOIN gases ON gas = pollutant)
"""
