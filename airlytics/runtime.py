"""Session-level helpers shared by the operators: lineage cuts, stored tables and size checks."""

from __future__ import annotations

import os
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Lookups joined through broadcast() must stay below this many rows; larger
# inputs fall back to a shuffled join chosen by Spark.
BROADCAST_ROW_LIMIT = 1_000_000
# Largest piece of a file that one task reads in a session of small_reads().
SMALL_READ_BYTES = 16 * 2**20
# Bytes of input tables for which a session of sized_shuffles() has one shuffle partition.
INPUT_BYTES_PER_PARTITION = 8 * 2**20


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder of the session, setting it only if unset.

    On a cluster the folder should be shared storage named by
    ``spark.checkpoint.dir``. A session that names none uses a folder inside
    its warehouse, which its executors share too.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    sc.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints")
    return sc.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and return the copy.

    Used between the rounds of iterative algorithms so that a lost executor
    recomputes one round, not the whole chain.
    """
    checkpoint_dir(df.sparkSession)
    # Persist first: writing a reliable checkpoint otherwise computes the plan twice.
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def stored(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new folder beside the checkpoints and return it as read by ``spark``.

    For tables as large as the input: unlike a checkpoint, the copy is compressed, is
    never held in memory as well, and later steps read only the columns they use.
    """
    spark = spark or df.sparkSession
    path = os.path.join(checkpoint_dir(spark), "stored", uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_reads(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` whose tasks read at most ``SMALL_READ_BYTES`` of a file.

    A task that groups nearly distinct rows before their shuffle holds almost all it
    reads, so its memory would grow with the pieces that Spark makes of large tables.
    """
    return _with_setting(spark, "spark.sql.files.maxPartitionBytes", SMALL_READ_BYTES)


def sized_shuffles(spark: SparkSession, input_bytes: int) -> SparkSession:
    """``spark``, or a session with its settings but more shuffle partitions if the input is large for them.

    With a fixed number of partitions, the memory of a task that groups or sorts
    its partition would grow with the tables.
    """
    wanted = -(-input_bytes // INPUT_BYTES_PER_PARTITION)
    if wanted <= int(spark.conf.get("spark.sql.shuffle.partitions")):
        return spark
    return _with_setting(spark, "spark.sql.shuffle.partitions", wanted)


def _with_setting(spark: SparkSession, changed: str, to: int) -> SparkSession:
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            session.conf.set(name, value)
    session.conf.set(changed, to)
    return session


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it below ``max_rows``.

    Lookup tables (limit rules, country aliases) are small by nature, but they
    are user-supplied, so their size is checked rather than assumed. Above the
    bound the frame is returned unchanged and Spark picks a shuffled join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread(df: DataFrame) -> DataFrame:
    """Deal ``df`` evenly over the shuffle partitions, however few files or tasks it comes from.

    For narrow rows that each give many rows of output without another shuffle:
    left in a few large partitions, they would keep most cores idle.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
