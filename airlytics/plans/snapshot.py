"""The clean snapshot: cleaned once, then shared by every question about it.

Dashboard questions all read the same clean readings. Rebuilding them per
question would repeat the parse, the neighbour search and the collapse each
time, so the snapshot is stored once per source folder as a Parquet table beside
the checkpoints, and later jobs in the same application read their columns from there.
A lost executor re-reads its files instead of re-cleaning.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession

from airlytics.plans import cleaning
from airlytics.runtime import sized_shuffles, small_reads, stored
from airlytics.sources import tables

_lock = threading.Lock()
_snapshots: dict[tuple[str, str], tuple[int, DataFrame]] = {}


def clean_snapshot(spark: SparkSession, source_dir: str, refresh: bool = False) -> DataFrame:
    """The materialised clean readings of ``source_dir`` for this application.

    It is rebuilt once the files of its tables have changed, or on ``refresh=True``.
    """
    key = (spark.sparkContext.applicationId, source_dir)
    version = tables.table_version(spark, source_dir, tables.RAW_READINGS, tables.LIMIT_RULES)
    with _lock:
        if refresh or key not in _snapshots or _snapshots[key][0] != version:
            # Questions about the snapshot inherit the session that reads it, and so its partitions.
            sized = sized_shuffles(spark, tables.readings_bytes(spark, source_dir))
            session = small_reads(sized)
            clean = cleaning.clean_readings(
                tables.read_raw_readings(session, source_dir), tables.read_limit_rules(session, source_dir)
            )
            _snapshots[key] = version, stored(clean, sized)
        return _snapshots[key][1]


def forget_snapshots() -> None:
    """Forget every snapshot of this process, so the next request cleans afresh."""
    with _lock:
        _snapshots.clear()
