"""Readings summarised in map cells at every zoom level."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ZOOM = 10


def map_tiles(clean: DataFrame, max_zoom: int = MAX_ZOOM) -> DataFrame:
    """Readings, stations, mean and max per zoom, cell, pollutant and unit.

    At zoom z the map has square cells of 180 / 2^z degrees, counted eastwards from
    longitude -180 and northwards from latitude -90; a border belongs to the cell east or
    north of it, the outer edge to the last cell. Rows without a position on the map are
    left out. Readings are reduced to positions, then to the smallest cells; only those
    are repeated for the coarser zooms, whose cells hold four of the next zoom each.
    """
    what = ["pollutant", "unit"]
    on_map = clean.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    stations = on_map.groupBy("latitude", "longitude", *what).agg(
        F.count("*").alias("readings"), F.count("value").alias("values"), F.sum("value").alias("sum"), F.max("value").alias("max")
    )
    cells, size = 1 << max_zoom, 180.0 / (1 << max_zoom)
    x = F.least(F.floor((F.col("longitude") + 180) / size), F.lit(2 * cells - 1)).cast("bigint")
    y = F.least(F.floor((F.col("latitude") + 90) / size), F.lit(cells - 1)).cast("bigint")

    def totals(stations_of_each):
        return [
            F.sum("readings").alias("readings"), stations_of_each.alias("stations"), F.sum("values").alias("values"),
            F.sum("sum").alias("sum"), F.max("max").alias("max"),
        ]

    finest = stations.groupBy(x.alias("x"), y.alias("y"), *what).agg(*totals(F.count("*")))
    zooms = finest.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(max_zoom))))
    coarser = F.expr(f"CAST(pow(2, {max_zoom} - zoom) AS BIGINT)")
    cell = [F.floor(F.col(axis) / coarser).alias(f"cell_{axis}") for axis in "xy"]
    tiles = zooms.groupBy("zoom", *cell, *what).agg(*totals(F.sum("stations")))
    return tiles.select(
        "zoom", "cell_x", "cell_y", *what, "readings", "stations", (F.col("sum") / F.col("values")).alias("mean"), "max"
    )


# The same summary over a view of the clean readings, each zoom from the readings themselves.
MAP_TILES_SQL = """
SELECT CAST(zoom AS INTEGER) AS zoom,
       CAST(least(floor((longitude + 180) / (180 / pow(2, zoom))), 2 * pow(2, zoom) - 1) AS BIGINT) AS cell_x,
       CAST(least(floor((latitude + 90) / (180 / pow(2, zoom))), pow(2, zoom) - 1) AS BIGINT) AS cell_y,
       pollutant, unit, count(*) AS readings, count(DISTINCT (latitude, longitude)) AS stations,
       avg("value") AS mean, max("value") AS max
FROM clean_readings, range(0, 11) AS zooms(zoom)
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
GROUP BY ALL
"""
