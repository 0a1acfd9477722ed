"""Stored tables that are changed by key, rewriting only the partitions that hold changed keys.

A stored table is a Parquet folder with one partition for each ``bucket``, a
hash of the row's key. A change reads the buckets of its keys, and Spark's dynamic
partition overwrite replaces these alone; the files of all others stay as they
are. A change that is applied again gives the same table, so a job that was
interrupted can simply be run again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpointed

BUCKETS = 64


def bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def store_table(rows: DataFrame, path: str, key: str, buckets: int = BUCKETS) -> None:
    """Write ``rows`` as a new stored table."""
    rows.withColumn("bucket", bucket(key, buckets)).repartition("bucket").write.partitionBy("bucket").parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored table; columns that only some partitions have are null in the others."""
    return spark.read.option("mergeSchema", True).parquet(path)


def change_table(spark: SparkSession, path: str, changes: DataFrame, key: str,
                 change: Callable[[DataFrame, DataFrame], DataFrame], buckets: int = BUCKETS) -> int:
    """Replace the stored rows in the buckets of the ``changes`` by ``change(rows, changes)``; return how many buckets.

    ``buckets`` is the number that the table was stored with.
    """
    changes = checkpointed(changes)
    touched = [r[0] for r in changes.select(bucket(key, buckets)).distinct().collect()]
    if touched:
        current = read_table(spark, path).filter(F.col("bucket").isin(touched)).drop("bucket")
        # The new rows are complete before the old files go.
        rows = checkpointed(change(current, changes).withColumn("bucket", bucket(key, buckets)))
        (rows.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket").parquet(path))
    return len(touched)
