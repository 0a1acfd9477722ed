"""Stored tables as versioned Parquet folders.

A table is a folder; every write goes to a new version folder inside it and
becomes visible once Spark has committed it (``_SUCCESS``). Reads take the
newest committed version. A table is therefore never overwritten while it is
being read, and an interrupted write leaves the previous version in force.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # Hadoop file system access, so the store works on any cluster file system.
    def _fs(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _versions(self, name: str) -> list[str]:
        p, fs = self._fs(f"{self.root}/{name}")
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            if st.isDirectory():
                v = st.getPath()
                marker = self.spark._jvm.org.apache.hadoop.fs.Path(v, "_SUCCESS")
                if fs.exists(marker):
                    out.append(v.getName())
        return sorted(out)

    def path(self, name: str) -> str | None:
        versions = self._versions(name)
        return f"{self.root}/{name}/{versions[-1]}" if versions else None

    def exists(self, name: str) -> bool:
        return self.path(name) is not None

    def read(self, name: str, schema: str | None = None) -> DataFrame | None:
        """Newest committed version, or None when the table is absent."""
        p = self.path(name)
        if p is None:
            if schema is None:
                return None
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(p)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a new version and return it read back (which also cuts lineage)."""
        version = f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
        target = f"{self.root}/{name}/{version}"
        df.write.mode("errorifexists").parquet(target)
        return self.spark.read.parquet(target)
