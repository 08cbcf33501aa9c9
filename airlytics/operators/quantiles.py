"""Exact quantiles of groups of any size.

A quantile p is the value at zero-based position ``p * n - 0.5`` of the n sorted
values, interpolated linearly between neighbours and clamped to the first and
last value (Hyndman and Fan's definition 5, which box-plot libraries use; for
p = 0.5 it is the usual median).

A first pass takes a fixed-size sketch of each group, which gives a narrow range
of values around every quantile. A second pass counts: values inside a range one
by one, all values between two ranges as one row. So only a few thousandths of a
group's values are ever sorted together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlytics.runtime import cut_lineage, sized_broadcast

# The sketch errs by at most one part in SKETCH_ACCURACY of a group's rows; the
# range around a quantile reaches ten times as far to either side.
SKETCH_ACCURACY = 10000
REACH = 10 / SKETCH_ACCURACY


def beside(df: DataFrame, groups: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """``df`` with ``columns`` of its group's row in ``groups``; null keys match each other.

    Without keys, ``groups`` is a single row that belongs to every row of ``df``.
    """
    if not keys:
        return df.select("*", *[groups.select(c).scalar().alias(c) for c in columns])
    other = sized_broadcast(groups.select(*[F.col(k).alias(f"_of_{k}") for k in keys], *columns))
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys])
    return df.join(other, same, "left").drop(*[f"_of_{k}" for k in keys])


def position(p: float, n: Column) -> Column:
    """Zero-based position of quantile ``p`` among ``n`` sorted values."""
    return F.least(F.greatest(F.lit(p) * n - F.lit(0.5), F.lit(0.0)), n - 1)


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], points: Mapping[str, float], others: Sequence[Column] = ()
) -> DataFrame:
    """Per group of ``keys``: the aggregates ``others``, ``n`` (values that are not null) and each named quantile.

    ``points`` maps names to quantiles in rising order. A group without values has n 0
    and null quantiles. Without keys the result is one row. The result is checkpointed.
    """
    ends = [end for p in points.values() for end in (p - REACH, p + REACH)]
    sketch = F.percentile_approx("value", ends, SKETCH_ACCURACY).alias("_ends")
    groups = cut_lineage(df.groupBy(*keys).agg(*others, F.count("value").alias("n"), sketch))

    value, end = F.col("value"), F.col("_ends")
    ranges = range(len(points))
    inside = reduce(Column.__or__, [value.between(end[2 * i], end[2 * i + 1]) for i in ranges])
    gap = reduce(Column.__add__, [(value > end[2 * i + 1]).cast("int") for i in ranges])
    rows = beside(df.select(*keys, "value").where(value.isNotNull()), groups, keys, ["_ends", "n"])
    counts = rows.groupBy(*keys, "n", F.when(~inside, gap).alias("_gap"), F.when(inside, value).alias("_value")).agg(
        F.count(F.lit(1)).alias("_c"), F.min("value").alias("_min"), F.max("value").alias("_max")
    )
    running = F.sum("_c").over(Window.partitionBy(*keys, "n").orderBy("_min"))
    counts = counts.withColumn("_upto", running).withColumn("_before", F.col("_upto") - F.col("_c"))

    def value_at(rank: Column) -> Column:
        # Of the values between two ranges, only the first or the last can be asked for.
        here = (F.col("_before") <= rank) & (rank < F.col("_upto"))
        return F.max(F.when(here, F.when(rank == F.col("_before"), F.col("_min")).otherwise(F.col("_max"))))

    places = {name: position(p, F.col("n")) for name, p in points.items()}
    found = counts.groupBy(*keys, "n").agg(
        *[value_at(F.floor(h)).alias(f"_{name}_low") for name, h in places.items()],
        *[value_at(F.ceil(h)).alias(f"_{name}_high") for name, h in places.items()],
    )
    quantiles = []
    for name, h in places.items():
        low, high = F.col(f"_{name}_low"), F.col(f"_{name}_high")
        quantiles.append((low + (h - F.floor(h)) * (high - low)).alias(name))
    found = cut_lineage(found.select(*keys, *quantiles))
    return beside(groups.drop("_ends"), found, keys, list(points))
