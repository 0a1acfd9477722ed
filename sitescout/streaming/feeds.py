"""Incremental jobs over landed feeds: permit and bid watches, place matching, the sync ledger.

Each job reads a landing folder with a file stream source and processes what
has landed with ``trigger(availableNow=True)``; run it again later and it
resumes after the last processed file (the checkpoint records which files
were read). Outputs are folders of per-batch Parquet parts:

* a part is written once per micro-batch; a replayed batch finds its part
  committed (``_SUCCESS``) and writes nothing again;
* what a watch remembers (ids already seen) is in Spark's state store, so a
  batch costs what it holds, however much came before. For very many ids, choose
  the RocksDB provider (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators import leads as L
from ..operators import matching as M
from ..operators import opportunities as O
from ..operators.tables import last_by

_PART = re.compile(r"^batch-(\d{12})-[0-9a-f]{8}$")


class BatchParts:
    """A folder of per-batch Parquet parts, each committed at most once per batch."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType | str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _fs(self):
        jvm = self.spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def committed(self) -> dict[int, str]:
        """Batch id -> path of its committed part."""
        path, fs = self._fs()
        if not fs.exists(path):
            return {}
        jvm = self.spark._jvm
        out: dict[int, str] = {}
        for st in fs.listStatus(path):
            name = st.getPath().getName()
            m = _PART.match(name)
            if m and st.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.setdefault(int(m.group(1)), st.getPath().toString())
        return out

    def read(self) -> DataFrame:
        """Committed parts as one table."""
        paths = [path for _, path in sorted(self.committed().items())]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch's part unless that batch already has a committed one."""
        if batch_id in self.committed():
            return
        target = f"{self.root}/batch-{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(target)


def _run(stream_writer, checkpoint: str) -> None:
    q = (stream_writer.option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _landed(spark: SparkSession, landing: str, schema: StructType, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


# --------------------------------------------------------------------------
# Permit and bid watches
# --------------------------------------------------------------------------

def new_ids(landed: DataFrame, key: str) -> DataFrame:
    """A stream of the first landed row of every id, for output mode ``update``.

    Spark's state keeps that row for each id: the smallest by batch, then by
    ``landed_at`` and the other columns. Each batch emits the ids it holds;
    ``is_new`` is false for those of earlier batches. A replayed batch has its
    old time, so it finds the same ids new. Rows without an id are left out.
    """
    rest = [c for c in landed.columns if c not in (key, "landed_at")]
    stamped = landed.filter(F.col(key).isNotNull()).withColumn("_batch_time", F.current_timestamp())
    first = stamped.groupBy(key).agg(F.min(F.struct("_batch_time", "landed_at", *rest)).alias("_first"),
                                     F.max("_batch_time").alias("_last_time"))
    return first.select(key, *[F.col("_first")[c].alias(c) for c in ("landed_at", *rest)],
                        (F.col("_first._batch_time") == F.col("_last_time")).alias("is_new"))


def _watch(spark: SparkSession, landing: str, out: str, checkpoint: str, key: str,
           once, tasks, schema: StructType, max_files: int | None) -> DataFrame:
    """Shared shape of the watches: first landed row per new id, then tasks."""
    shape = tasks(once(spark.createDataFrame([], schema))).schema
    done = BatchParts(spark, f"{out}/tasks", shape)

    def process(batch: DataFrame, batch_id: int) -> None:
        done.write(tasks(once(batch.filter("is_new").drop("is_new"))), batch_id)

    stream = new_ids(_landed(spark, landing, schema, max_files), key)
    _run(stream.writeStream.outputMode("update").foreachBatch(process), checkpoint)
    return done.read()


def permit_watch(spark: SparkSession, landing: str, out: str, checkpoint: str,
                 schema: StructType, as_of: dt.datetime, max_files: int | None = None) -> DataFrame:
    """Recent, classified, once-per-id permits with follow-up tasks, kept current
    from a landing folder of permit files.

    Every permit id is remembered from its first landing, recent or not, so a
    re-landed id adds nothing; recency is judged on the first landed row.
    """
    def tasks(rows: DataFrame) -> DataFrame:
        return O.permit_tasks(O.recent(rows, as_of)).select(*O.PERMIT_WATCH_COLUMNS)

    return _watch(spark, landing, out, checkpoint, "permit_id", O.permits_once, tasks, schema, max_files)


def bid_watch(spark: SparkSession, landing: str, out: str, checkpoint: str,
              schema: StructType, max_files: int | None = None) -> DataFrame:
    """Once-per-id bids with relevance and follow-up tasks, kept current from a
    landing folder of bid files."""
    def tasks(rows: DataFrame) -> DataFrame:
        return rows.select(*O.BID_WATCH_COLUMNS)

    return _watch(spark, landing, out, checkpoint, "bid_id", O.bids_once, tasks, schema, max_files)


# --------------------------------------------------------------------------
# Sync ledger from a receipt stream
# --------------------------------------------------------------------------

def receipt_ledger(spark: SparkSession, landing: str, out: str, checkpoint: str,
                   schema: StructType, max_files: int | None = None) -> DataFrame:
    """The sync ledger kept current from a landing folder of delivery receipts.

    A streaming aggregation keeps, in the state store, the latest receipt per
    entity (latest ``received_at``, then highest ``receipt_id``); each
    micro-batch emits only the entities it changed (update mode) as a delta
    part. Reading the ledger takes the same maximum over the deltas, so late
    receipts older than the current outcome change nothing and a replayed
    batch is harmless.
    """
    rows = L.ledger_updates(_landed(spark, landing, schema, max_files))
    latest = rows.groupBy("entity_id").agg(
        F.max(F.struct("synced_at", "receipt_id", "crm_id", "crm_type", "sync_status")).alias("_l"))
    delta_schema = ("entity_id string, crm_id string, crm_type string, synced_at timestamp_ntz, "
                    "sync_status string, receipt_id bigint")
    deltas = BatchParts(spark, f"{out}/ledger_deltas", delta_schema)

    def process(batch: DataFrame, batch_id: int) -> None:
        deltas.write(batch.select("entity_id", "_l.crm_id", "_l.crm_type", "_l.synced_at",
                                  "_l.sync_status", "_l.receipt_id"), batch_id)

    _run(latest.writeStream.outputMode("update").foreachBatch(process), checkpoint)
    return last_by(deltas.read(), ["entity_id"], [F.col("synced_at"), F.col("receipt_id")]).select(
        *L.LEDGER_COLUMNS)


# --------------------------------------------------------------------------
# Place matching from a place-export stream
# --------------------------------------------------------------------------

def place_match_stream(spark: SparkSession, entities: DataFrame, landing: str, out: str,
                       checkpoint: str, schema: StructType, conform,
                       max_files: int | None = 1) -> DataFrame:
    """Place matches of ``entities`` kept current as place exports land.

    Per batch, only two small deltas are written: per entity the nearest
    located same-key place of the batch, and per name key the batch's last
    place and last unlocated place. Both merge by min / max, so the result
    after any sequence of batches equals matching against all places at once,
    and a later file can replace an earlier winner. ``conform`` turns landed
    rows into typed places with a name key.
    """
    from ..session import checkpoint_root

    checkpoint_root(spark)
    keyed = M.keyed_entities(entities).checkpoint(eager=True)
    near_schema = ("tank_row bigint, _n struct<distance_m: double, source_file: string, line_no: int, "
                   "categories: string, p_lat: double, p_lon: double>")
    place_t = "struct<source_file: string, line_no: int, categories: string, p_lat: double, p_lon: double>"
    fall_schema = f"_name_key string, _last_any {place_t}, _last_unlocated {place_t}"
    nearest = BatchParts(spark, f"{out}/nearest", near_schema)
    fallbacks = BatchParts(spark, f"{out}/fallbacks", fall_schema)

    def process(batch: DataFrame, batch_id: int) -> None:
        places = M.places_to_match(conform(batch))
        nearest.write(M.nearest_places(keyed, places), batch_id)
        fallbacks.write(M.place_fallbacks(places), batch_id)

    _run(_landed(spark, landing, schema, max_files).writeStream.foreachBatch(process), checkpoint)
    return M.choose_place(entities, M.merge_nearest(nearest.read()),
                          M.merge_place_fallbacks(fallbacks.read()))
