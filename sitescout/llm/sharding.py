"""Proportional stratified interleaving: shards that each hold every source in its overall share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .ranking import checkpointed, seeded_fraction, stratum, with_positions

SHARDS = 8
SEED = 20


def interleave(rows: DataFrame, shards: int, seed: int, key: str = "doc_id",
               source: str = "source") -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0 without gaps) to every row.

    The rows of a source are shuffled by a seeded hash and ranked; a row's
    fractional rank is its rank divided by the size of its source. In the order
    of fractional ranks, every stretch holds the sources in their overall
    proportions, so equal cuts of that order are the shards. Shard sizes differ
    by one row at most.

    Rows without a source form a source of their own. Repeated rows are placed
    like any others. An empty table gives an empty result. ``rows`` may hold any
    further columns but ``shard``, ``slot`` and names starting with ``_``; it is
    checkpointed, so select what is needed first.
    """
    others = [c for c in rows.columns if c not in (key, source)]
    held = checkpointed(rows.withColumns({
        "_source": stratum(F.col(source)), "_shuffled": seeded_fraction(seed, F.col(key), *map(F.col, others))}))
    ranked = with_positions(held, ["_source"], "_shuffled", [key, *others]).drop("before", "_shuffled")
    sizes = held.groupBy("_source").agg(F.count(F.lit(1)).alias("_size"))
    fractional = (ranked.withColumnRenamed("position", "_rank").join(sizes, "_source")
                  .withColumn("_fraction", (F.col("_rank") + 0.5) / F.col("_size")))
    placed = with_positions(fractional, [], "_fraction", ["_source", "_rank"])
    total = held.agg(F.count(F.lit(1)).alias("_total"))  # one row
    shard = F.floor(F.col("position") * shards / F.col("_total")).cast("int")
    first = F.ceil(F.col("shard") * F.col("_total") / shards)
    return (placed.join(F.broadcast(total), F.lit(True))
            .withColumn("shard", shard).withColumn("slot", (F.col("position") - first).cast("long"))
            .select(*rows.columns, "shard", "slot"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 8 training shards of equal row counts and equal source mixture.

    ``size`` is the text's UTF-8 length plus one; a null text counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    return interleave(docs, SHARDS, SEED).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
