"""Table changes expressed as DataFrame functions (the result is written as a new version)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep the first row per key in the given order (a deterministic dropDuplicates).

    A window: every row of a key meets in one task. Prefer :func:`first_by`
    when the order is a tuple of ascending sort keys.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def first_by(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep, per key, the row whose ``order`` tuple is smallest (ascending, nulls first).

    A grouped ``min`` over a struct: it aggregates partially before the
    shuffle, so a key holding a large share of the rows sends one row per
    map task, not all of its rows to one task. ``order`` must break all ties
    (end it with a unique column) for the result to be deterministic.
    Write descending numeric keys negated, and null-last keys as a preceding
    ``isNull()`` flag.
    """
    rest = [c for c in df.columns if c not in keys]
    ordered = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                       *[F.col(c).alias(c) for c in rest])
    best = df.groupBy(*keys).agg(F.min(ordered).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in rest])


def upsert_by_key(target: DataFrame, rows: DataFrame, keys: list[str],
                  order: list[Column] | None = None) -> DataFrame:
    """Insert or replace whole rows by key; target rows whose key is absent from ``rows`` stay.

    When ``rows`` hold several rows per key, ``order`` picks the one that wins.
    """
    if order is not None:
        rows = first_per_key(rows, keys, order)
    target = ensure_columns(target, rows)
    kept = target.join(rows.select(*keys), keys, "left_anti")
    return kept.unionByName(rows.select(*target.columns), allowMissingColumns=False)


def update_from(target: DataFrame, updates: DataFrame, keys: list[str], set_cols: list[str],
                fill_only: list[str] = (), stamp: tuple[str, object] | None = None) -> DataFrame:
    """Overwrite ``set_cols`` on every target row with a matching key; ``fill_only``
    columns take the update only where the target value is null."""
    u = updates.select(*keys, *[F.col(c).alias(f"_u_{c}") for c in (*set_cols, *fill_only)],
                       F.lit(True).alias("_matched"))
    j = target.join(u, keys, "left")
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    cols = {}
    for c in set_cols:
        cols[c] = F.when(matched, F.col(f"_u_{c}")).otherwise(F.col(c)) if c in target.columns \
            else F.col(f"_u_{c}")
    for c in fill_only:
        cols[c] = F.coalesce(F.col(c), F.col(f"_u_{c}"))
    if stamp is not None:
        name, value = stamp
        old = F.col(name) if name in target.columns else F.lit(None).cast("timestamp_ntz")
        cols[name] = F.when(matched, F.lit(value).cast("timestamp_ntz")).otherwise(old)
    out = j.withColumns(cols)
    return out.drop("_matched", *[f"_u_{c}" for c in (*set_cols, *fill_only)])


def delete_where(target: DataFrame, predicate: Column) -> DataFrame:
    """Rows for which the predicate is not true."""
    return target.filter(~F.coalesce(predicate, F.lit(False)))


def ensure_columns(target: DataFrame, like: DataFrame) -> DataFrame:
    """Add columns of ``like`` that ``target`` lacks, as typed nulls (idempotent)."""
    missing = [f for f in like.schema.fields if f.name not in target.columns]
    if not missing:
        return target
    return target.withColumns({f.name: F.lit(None).cast(f.dataType) for f in missing})


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def last_by(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep, per key, the row whose ``order`` tuple is largest (a grouped ``max``)."""
    rest = [c for c in df.columns if c not in keys]
    ordered = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                       *[F.col(c).alias(c) for c in rest])
    best = df.groupBy(*keys).agg(F.max(ordered).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in rest])


def ordinal(df: DataFrame, order: list[Column], name: str = "seq") -> DataFrame:
    """Add the 1-based position of each row in a total ``order`` (which must break ties).

    Distributed: the rows are range-partitioned and sorted, each row takes its
    index within its partition, and a table of one count per partition gives
    the offsets. The sorted rows are checkpointed once (to the session's
    checkpoint folder), so indices and counts come from the same materialised
    data, and a lost executor recomputes from the checkpoint.
    """
    from ..session import checkpoint_root

    checkpoint_root(df.sparkSession)
    ranked = (df.orderBy(*order)
              .withColumns({"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()})
              .checkpoint(eager=True))
    counts = ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_m0"))
    # One row per partition: bounded by the partition count, so the window and
    # the broadcast below stay small whatever the data size.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    out = ranked.join(F.broadcast(offsets), "_pid")
    pos = F.col("_off") + (F.col("_mid") - F.col("_m0")) + F.lit(1)
    return out.withColumn(name, pos.cast("long")).drop("_pid", "_mid", "_n", "_m0", "_off")
