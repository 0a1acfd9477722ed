"""Incremental jobs: a restart resumes, adds no duplicates, and ends equal to the batch job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F
from sitescout.plans.common import table
from sitescout.plans.universe import geocoded_tanks, place_match
from sitescout.streaming import feeds


def _land(df, folder, parts, order):
    """Land ``df`` as ``parts`` files in ``order`` (one file per part, written in turn)."""
    ranked = df.withColumn("_p", F.ntile(parts).over(Window.orderBy(*order)))
    for i in range(1, parts + 1):
        (ranked.filter(F.col("_p") == i).drop("_p").coalesce(1)
         .write.mode("errorifexists").parquet(f"{folder}/p{i:03d}"))


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_watch_remembers_ids_in_its_state(spark, tmp_path):
    """Made-up bids: ids that land again, earlier or later, add nothing, and no earlier output is read."""
    schema = "bid_id string, title string, buyer string, url string, county string, due_date string, description string, landed_at timestamp_ntz"
    landing, out, ckpt = (str(tmp_path / name) for name in ("landing", "out", "ckpt"))
    for day, ids in enumerate((["a", "b", "a", None], ["b", "c"], ["a", "b", "c"], ["d", "a"])):
        rows = [(i, f"day {day} row {n}", "x", None, None, "2025-01-01", None, dt.datetime(2025, 1, 9 - day, n))
                for n, i in enumerate(ids)]
        spark.createDataFrame(rows, schema).repartition(2).write.parquet(f"{landing}/{day}")
        # Each run writes to a folder of its own: only the checkpoint knows the earlier ids.
        got = feeds.bid_watch(spark, landing, f"{out}/{day}", ckpt, spark.createDataFrame([], schema).schema)
        titles = {r.bid_id: r.title for r in got.collect()}
        assert titles == [{"a": "day 0 row 0", "b": "day 0 row 1"}, {"c": "day 1 row 1"}, {}, {"d": "day 3 row 0"}][day]
