"""How late readings arrive, per publishing source.

The streaming jobs accept readings however late they come; this report shows
how much lateness each source actually produces, which decides how often the
clean snapshot has to be rebuilt and how far back a rebuild must reach.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LATE_HOURS = 24.0


def arrival_delay_by_source(parsed: DataFrame, late_hours: float = LATE_HOURS) -> DataFrame:
    """Per source: rows, rows with a readable time, rows later than ``late_hours``, and delay quantiles.

    The delay is received_at minus last_updated, in hours; rows whose time
    could not be read count in ``rows`` only. Quantiles come from a bounded
    sketch per source.
    """
    delay = (F.unix_micros("received_at") - F.unix_micros("last_updated")) / F.lit(3.6e9)
    return (
        parsed.select("source_name", delay.alias("delay_hours"))
        .groupBy("source_name")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("delay_hours").alias("timed_rows"),
            F.count_if(F.col("delay_hours") > F.lit(float(late_hours))).alias("late_rows"),
            F.percentile_approx("delay_hours", 0.5, 10000).alias("median_delay_hours"),
            F.percentile_approx("delay_hours", 0.95, 10000).alias("p95_delay_hours"),
            F.max("delay_hours").alias("max_delay_hours"),
        )
    )
