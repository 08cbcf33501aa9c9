"""Global positions and running totals without funnelling a whole set into one task.

A window with no partition key sorts everything in a single task. Here the set
is range-partitioned and sorted by Spark instead; each row gets its index inside
its partition, and per-partition counts (one row per partition) give the
offset of each partition. Only that tiny offset table is ever global.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlytics.runtime import cut_lineage

_PID = "_order_partition"
_LOCAL = "_order_local_index"


def with_global_position(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "position",
    running_sum_of: str | None = None,
    running_name: str = "running_total",
) -> DataFrame:
    """Add ``name`` = 1, 2, ... (bigint) in ``order`` (which must break every tie).

    With ``running_sum_of``, also add ``running_name``: the sum of that column
    over the row and every row before it, one row at a time. The sorted copy is
    checkpointed so that partition numbers and in-partition indexes stay fixed
    if a task is retried.
    """
    ranked = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias(_PID),
        (F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)).alias(
            _LOCAL
        ),
    )
    ranked = cut_lineage(ranked)

    aggs = [F.count(F.lit(1)).alias("_n")]
    if running_sum_of is not None:
        aggs.append(F.sum(running_sum_of).alias("_s"))
    per_partition = ranked.groupBy(_PID).agg(*aggs)
    # One row per partition: a global window here is bounded by the partition count.
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_partition.select(
        _PID,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_before"),
        *(
            [F.coalesce(F.sum("_s").over(before), F.lit(0.0)).alias("_s_before")]
            if running_sum_of is not None
            else []
        ),
    )
    out = ranked.join(F.broadcast(offsets), _PID)
    out = out.withColumn(name, F.col("_n_before") + F.col(_LOCAL) + 1)
    if running_sum_of is not None:
        local = Window.partitionBy(_PID).orderBy(_LOCAL).rowsBetween(Window.unboundedPreceding, 0)
        out = out.withColumn(running_name, F.col("_s_before") + F.sum(running_sum_of).over(local))
    return out.drop(_PID, _LOCAL, "_n_before", "_s_before")
