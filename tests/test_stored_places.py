"""Place matches carried into stored tables."""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from sitescout.operators.stored import read_table, store_table
from sitescout.plans import stored, universe

AS_OF = dt.datetime(2026, 7, 1)
LOCATED = "tank_row long, facility_id string, facility_name string, latitude double, longitude double"
PLACES = "source_file string, line_no int, name_key string, categories string, latitude double, longitude double"


def files(path: str) -> dict[str, float]:
    return {f: os.path.getmtime(f) for f in glob.glob(f"{path}/bucket=*/*.parquet")}


def test_only_touched_partitions_are_rewritten(spark, tmp_path):
    # Made-up sites: one matched by its second tank, one nameless row of it without a point, the others unmatched.
    rows = [(1, "a", None, None, None), (2, "a", "Acme", 40.0, -75.0), (3, "a", "Acme", None, -70.0), (4, "b", "Zeta", 40.0, -75.0)]
    rows += [(10 + k, f"s{k}", None, 1.0, 1.0) for k in range(200)]
    located = spark.createDataFrame(rows, LOCATED)
    places = spark.createDataFrame([("f", 1, "ACME", None, 40.001, -75.001), ("f", 2, "ACME", "far", 41.0, -75.0)], PLACES)
    entities, signals = str(tmp_path / "entities"), str(tmp_path / "signals")
    store_table(located, entities, "facility_id")  # as stored before there were columns for places
    store_table(spark.createDataFrame([("a_places", "a", "places", "old", "x"), ("b_places", "b", "places", "kept", "x")],
                                      "signal_id string, entity_id string, signal_type string, signal_value string, source string"),
                signals, "signal_id")
    before = files(entities)
    results = []
    for _ in range(2):
        stored.update_stored_places(spark, entities, signals, located, places, AS_OF)
        results.append(sorted(map(tuple, read_table(spark, entities).select(
            "tank_row", "facility_id", "latitude", "longitude", "maps_category", "maps_updated_at").collect())))
    expected = [(r[0], r[1], r[3], r[4], None, None) for r in rows]
    expected[:3] = [(1, "a", 40.001, -75.001, None, AS_OF), (2, "a", 40.0, -75.0, None, AS_OF), (3, "a", 40.001, -70.0, None, AS_OF)]
    assert results == [expected, expected]
    after = files(entities)
    kept = [f for f in before if after.get(f) == before[f]]
    assert len(kept) == len(before) - 1 > 10
    assert {r["entity_id"]: r["signal_value"] for r in read_table(spark, signals).collect()} == {"a": "", "b": "kept"}


def test_landed_tables(spark, small, tmp_path):
    located = universe.located_entities(spark, small)
    entities, signals = str(tmp_path / "entities"), str(tmp_path / "signals")
    store_table(located, entities, "facility_id")
    store_table(spark.createDataFrame([], "signal_id string, entity_id string, signal_type string, signal_value string, "
                                          "source string").union(spark.sql("SELECT 'x', 'x', 'x', 'x', 'x'")), signals, "signal_id")
    stored.update_stored_places(spark, entities, signals, located, universe.ingest_places(spark, small), AS_OF)
    got = {r["tank_row"]: r for r in read_table(spark, entities).collect()}
    speaks = {}
    for r in universe.place_match(spark, small).filter(F.col("maps_source_file").isNotNull()).orderBy("tank_row").collect():
        speaks.setdefault(got[r["tank_row"]]["facility_id"], r)
    assert len(got) == located.count() and speaks
    for row in got.values():
        speaker = speaks.get(row["facility_id"])
        assert (row["maps_category"], row["maps_updated_at"]) == ((speaker["maps_category"], AS_OF) if speaker else (None, None))
    assert read_table(spark, signals).filter("signal_type = 'places'").count() == len(speaks)
