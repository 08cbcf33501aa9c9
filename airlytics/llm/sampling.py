"""Bounded samples of labelled documents for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlytics.llm.tables import written


def sample_ids(labelled: DataFrame, label: str, per_label: int) -> DataFrame:
    """At most ``per_label`` ids of each non-null label, chosen by the hash of the id: doc_id, label, n.

    ``n`` is the number of rows that carry the label. The labels are counted
    first; from the count follows a bound on the hash below which the sample lies
    almost surely, so only about as many ids as are chosen are shuffled and ranked.
    """
    named = labelled.where(F.col(label).isNotNull()).select("doc_id", F.col(label).alias("label"))
    counts = written(named.groupBy("label").agg(F.count("*").alias("n")))
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / float(1 << 53)
    # Six standard deviations above the expected number.
    enough = (per_label + 6 * per_label**0.5 + 20) / F.col("n")
    order = Window.partitionBy("label").orderBy("place", "doc_id")
    near = named.withColumn("place", place).join(counts, "label").where(F.col("place") <= enough)
    ranked = near.withColumn("turn", F.row_number().over(order)).where(F.col("turn") <= per_label)
    return ranked.select("doc_id", "label", "n")
