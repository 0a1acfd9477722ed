"""Shared inputs of the jobs: landed-table reader and run parameters."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Run clock of the jobs: scores, signals, recency and file stamps use it
# instead of the wall clock, so a rerun gives the same result.
AS_OF = dt.datetime(2026, 7, 1, 0, 0)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A landed table: the Parquet dataset ``<tables_dir>/<name>.parquet``.

    A table stored as a few large row groups scans as fewer splits than the
    cluster has cores, and every per-row expression after the scan would run
    in those few tasks; such a scan is spread round-robin over the default
    parallelism. A table with at least that many splits is read as is (no
    shuffle); filters and column pruning still reach the scan either way.
    """
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    return spread(df)


def optional_table(spark: SparkSession, tables_dir: str, name: str, schema: str) -> DataFrame:
    """A landed table, or an empty one of the ``schema`` if it is absent; conforming that gives an empty typed table."""
    try:
        return table(spark, tables_dir, name)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def spread(df: DataFrame) -> DataFrame:
    """``df``, repartitioned round-robin when it has fewer partitions than the cluster's cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
