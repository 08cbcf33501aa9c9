"""Stations compared with their neighbours, to find sensors that drift or are wrongly calibrated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlytics.functions.calendar import utc_day
from airlytics.operators.neighbors import K_NEIGHBORS, SITE, located, nearest_sites
from airlytics.operators.ordering import with_global_position
from airlytics.runtime import cut_lineage


def cross_check_stations(clean: DataFrame, k: int = K_NEIGHBORS) -> DataFrame:
    """Mean level of every station beside that of its ``k`` nearest neighbours on the same days.

    A station is a position; one row each per pollutant and unit, where null is a text of its
    own. Its level on a day (UTC) is the mean of its values. Neighbours are the nearest other
    stations that measure the same pollutant in the same unit, on whatever days, by distance
    in degrees; ties go to the smaller latitude, then longitude. ``days`` counts the days on
    which the station and a neighbour both have a level, and both means are taken over these;
    a day's neighbours count equally. Readings without a position or a time are left out.
    """
    dated = located(clean).where(F.col("last_updated").isNotNull())
    # Null fields are left out of the text, so they differ from every string.
    kind = F.to_json(F.struct("pollutant", "unit")).alias("kind")
    # One row per station and day from here on, however many readings a station sends.
    daily = cut_lineage(
        dated.groupBy(*SITE, "pollutant", "unit", utc_day(F.col("last_updated")).alias("day"))
        .agg(F.avg("value").alias("level"))
        .select(*SITE, "pollutant", "unit", kind, "day", "level")
    )
    # Numbers in order of position settle ties between equally distant stations.
    numbered = with_global_position(daily.select(*SITE).distinct(), [F.col(c) for c in SITE], name="station")
    series = cut_lineage(daily.select(*SITE, "pollutant", "unit", "kind").distinct().join(numbered, SITE))
    voters = series.select("kind", *SITE, F.lit("").alias("city"), F.col("station").alias("record_id"))
    near = nearest_sites(series, voters, k, elsewhere=True, within=["kind"])

    neighbor = series.select(
        "kind", F.col("station").alias("neighbor_record_id"), *[F.col(c).alias(f"_{c}") for c in SITE]
    )
    links = near.select("kind", *SITE, "neighbor_record_id").join(neighbor, ["kind", "neighbor_record_id"])
    levels = daily.select("kind", *[F.col(c).alias(f"_{c}") for c in SITE], "day", F.col("level").alias("_level"))
    around = (
        links.join(levels, ["kind", *[f"_{c}" for c in SITE]])
        .groupBy("kind", *SITE, "day")
        .agg(F.avg("_level").alias("around"))
    )
    compared = daily.join(around, ["kind", *SITE, "day"]).groupBy("kind", *SITE).agg(
        F.count(F.lit(1)).alias("days"), F.avg("level").alias("station_mean"), F.avg("around").alias("neighbour_mean")
    )
    found = near.groupBy("kind", *SITE).agg(
        F.count(F.lit(1)).alias("neighbours"), F.max("distance").alias("max_distance")
    )
    key = ["kind", *SITE]
    return series.join(found, key, "left").join(compared, key, "left").select(
        *SITE, "pollutant", "unit", F.coalesce("neighbours", F.lit(0)).alias("neighbours"), "max_distance",
        F.coalesce("days", F.lit(0)).alias("days"), "station_mean", "neighbour_mean",
    )


# The same comparison over a view of the clean readings, by pairing all stations.
CROSS_CHECK_STATIONS_SQL = """
SELECT * FROM (
WITH daily AS (
  SELECT latitude, longitude, pollutant, unit, CAST(last_updated AS DATE) AS day, avg("value") AS level
  FROM clean_readings
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND last_updated IS NOT NULL
  GROUP BY ALL
), series AS (SELECT DISTINCT latitude, longitude, pollutant, unit FROM daily),
near AS (
  SELECT s.*, n.latitude AS lat, n.longitude AS lon,
         sqrt((s.latitude - n.latitude) * (s.latitude - n.latitude)
              + (s.longitude - n.longitude) * (s.longitude - n.longitude)) AS distance
  FROM series s JOIN series n
    ON s.pollutant IS NOT DISTINCT FROM n.pollutant AND s.unit IS NOT DISTINCT FROM n.unit
   AND (s.latitude <> n.latitude OR s.longitude <> n.longitude)
  QUALIFY row_number() OVER (PARTITION BY s.latitude, s.longitude, s.pollutant, s.unit
                             ORDER BY distance, n.latitude, n.longitude) <= 3
), around AS (
  SELECT near.latitude, near.longitude, near.pollutant, near.unit, d.day, avg(d.level) AS around
  FROM near JOIN daily d ON d.latitude = near.lat AND d.longitude = near.lon
   AND d.pollutant IS NOT DISTINCT FROM near.pollutant AND d.unit IS NOT DISTINCT FROM near.unit
  GROUP BY ALL
), compared AS (
  SELECT d.latitude, d.longitude, d.pollutant, d.unit, count(*) AS days, avg(d.level) AS station_mean,
         avg(a.around) AS neighbour_mean
  FROM daily d JOIN around a ON a.latitude = d.latitude AND a.longitude = d.longitude AND a.day = d.day
   AND a.pollutant IS NOT DISTINCT FROM d.pollutant AND a.unit IS NOT DISTINCT FROM d.unit
  GROUP BY ALL
), found AS (
  SELECT latitude, longitude, pollutant, unit, count(*) AS neighbours, max(distance) AS max_distance
  FROM near GROUP BY ALL
)
SELECT s.latitude, s.longitude, s.pollutant, s.unit, coalesce(f.neighbours, 0) AS neighbours, f.max_distance,
       coalesce(c.days, 0) AS days, c.station_mean, c.neighbour_mean
FROM series s
LEFT JOIN found f ON f.latitude = s.latitude AND f.longitude = s.longitude
 AND f.pollutant IS NOT DISTINCT FROM s.pollutant AND f.unit IS NOT DISTINCT FROM s.unit
LEFT JOIN compared c ON c.latitude = s.latitude AND c.longitude = s.longitude
 AND c.pollutant IS NOT DISTINCT FROM s.pollutant AND c.unit IS NOT DISTINCT FROM s.unit
)
"""
