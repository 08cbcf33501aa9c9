"""Reading the corpus tables, and intermediate tables in the session's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlytics.runtime import checkpoint_dir

# The white space that separates words: space and the control characters tab to carriage return.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def written(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet in the session's checkpoint folder and return the stored rows.

    Later steps then start from files that every executor can read, so a lost
    executor repeats one step only, and Spark knows the size of what it joins.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def written_in_buckets(df: DataFrame, key: str) -> DataFrame:
    """Write ``df`` as :func:`written` does, bucketed by ``key``: later joins on it shuffle only their other side.

    The table's name is gone from the catalog afterwards; its files stay in the checkpoint folder.
    """
    spark = df.sparkSession
    name = f"table_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = df.write.format("parquet").bucketBy(buckets, key).option("path", f"{checkpoint_dir(spark)}/{name}")
    writer.saveAsTable(name)
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return stored


def id_remainder(doc_id: Column, divisor: int) -> Column:
    """The split rule for learning: CRC-32 of the id's text, modulo ``divisor`` (0 for a null id)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % divisor, F.lit(0))
