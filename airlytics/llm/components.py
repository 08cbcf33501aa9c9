"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlytics.llm.tables import written


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge: columns node, component.

    ``edges`` has the columns a and b; direction, repeats and self-links do not
    matter. Each round joins every node to the smallest neighbour of its
    neighbourhood, first among larger neighbours and then among smaller ones,
    until only stars are left. Distances shrink by a constant factor a round.
    Each round starts from a written table.
    """
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs, before = written(pairs.distinct()), None
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        moved = F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b"))
        small = large.join(least, "a").select(moved.alias("a"), F.col("least").alias("b"))
        pairs = written(small.where("a <> b").distinct())
        now = pairs.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == before:
            break
        before = now
    centres = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(centres)
