"""Ranks and running totals over orders too large for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root


def checkpointed(df: DataFrame) -> DataFrame:
    """``df``, written to the shared checkpoint folder so that later uses do not recompute it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def seeded_fraction(seed: int, *columns: Column) -> Column:
    """A number in [0, 1) that depends on the seed and the columns only."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def stratum(column: Column) -> Column:
    """A grouping key that is never null: null and the empty text stay different."""
    return F.when(column.isNull(), F.lit("-")).otherwise(F.concat(F.lit("="), column.cast("string")))


def with_positions(df: DataFrame, groups: list[str], key: str, ties: list[str],
                   weight: str | None = None) -> DataFrame:
    """Add ``position`` (from 0) and ``before`` (sum of ``weight`` over earlier rows) within each group.

    The order is by ``key``, which lies in [0, 1), then by ``ties``. Each
    group is cut into equal ranges of the key: only one range is sorted at a
    time, and a table with one row per group and range gives the offsets, so a
    group holding a third of all rows is shared by many tasks. The number of
    ranges affects the work only, not the result. Rows equal in key and ties
    take neighbouring positions in either order.
    """
    ranges = 8 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    value = F.col(weight) if weight else F.lit(0)
    cut = df.withColumn("_range", F.floor(F.col(key) * ranges))
    keys = [*groups, "_range"]
    totals = cut.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"), F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"),
                            F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_sum_before"))
    order = Window.partitionBy(*keys).orderBy(key, *ties)
    running = order.rowsBetween(Window.unboundedPreceding, -1)
    return (cut.withColumns({"_row": F.row_number().over(order) - 1,
                             "_sum_within": F.coalesce(F.sum(value).over(running), F.lit(0))})
            .join(offsets, keys)
            .withColumns({"position": F.col("_rows_before") + F.col("_row"),
                          "before": F.col("_sum_before") + F.col("_sum_within")})
            .drop("_range", "_row", "_sum_within", "_rows_before", "_sum_before"))
