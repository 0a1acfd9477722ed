"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app: str = "sitescout", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with AQE on, UTC time and the UI off; cluster settings win when given."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    b = (b.config("spark.sql.adaptive.enabled", "true")
          .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
          .config("spark.sql.adaptive.skewJoin.enabled", "true")
          .config("spark.sql.session.timeZone", "UTC")
          .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    On a local master with no folder configured, a fresh one under the system
    temporary folder is set; on a cluster the setting is required, because
    executors must all reach the folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rsplit("/", 1)[0] if _is_generated(current) else current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return conf
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="sitescout-ckpt-")
    sc.setCheckpointDir(folder)
    return folder


def _is_generated(path: str) -> bool:
    """Spark appends a random UUID folder to the configured checkpoint folder."""
    last = path.rstrip("/").rsplit("/", 1)[-1]
    try:
        uuid.UUID(last)
        return True
    except ValueError:
        return False


def run_folder(spark: SparkSession, label: str) -> str:
    """A new folder, unique to this run, inside the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/sitescout/{label}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str | None:
    """The local file-system path of a ``file:`` or plain path, else None."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return path


def ensure_local_dir(path: str) -> None:
    lp = local_path(path)
    if lp is not None:
        os.makedirs(lp, exist_ok=True)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df``, written to the shared checkpoint folder so that later uses do not recompute it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """``df``, written as Parquet to a new folder in the shared checkpoint folder.

    Later uses read only the columns that they need, and don't work them out again.
    """
    folder = run_folder(df.sparkSession, "stored")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
