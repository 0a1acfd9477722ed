"""Storing jobs: reruns change nothing, the geocode cache is read first, exports read back."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from sitescout.plans import jobs
from sitescout.plans.common import table
from sitescout.plans.universe import build_universe
from sitescout.store import TableStore


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_build_rerun_and_exports(spark, small, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    reports = str(tmp_path / "reports")
    as_of = dt.datetime(2026, 7, 1)
    first = jobs.run_build(spark, small, store, reports, as_of)
    assert _sorted(first) == _sorted(build_universe(spark, small))
    signals_1 = _sorted(store.read("signals"))
    cache_1 = store.read("geocode_cache").count()

    # A second run on the same inputs: same entities, no duplicated signals,
    # and every answered address now comes from the cache.
    later = dt.datetime(2026, 7, 2)
    second = jobs.run_build(spark, small, store, str(tmp_path / "reports2"), later)
    assert _sorted(second) == _sorted(first)
    signals_2 = store.read("signals")
    assert signals_2.count() == len(signals_1)
    assert signals_2.select("signal_id").distinct().count() == len(signals_1)
    assert store.read("geocode_cache").count() == cache_1
    assert store.read("entity_points").select("entity_id").distinct().count() == \
        store.read("entity_points").count()

    scored = jobs.run_rescore(spark, store, reports, as_of)
    assert scored.count() == first.count()
    stored = store.read("scores")
    assert stored.count() == stored.select("entity_id").distinct().count()
    assert any(n.startswith("leads_scored_20260701_0000") for n in os.listdir(reports))
    assert any(n.startswith("qa_report_") for n in os.listdir(reports))

    receipts = table(spark, small, "sync_receipts")
    jobs.apply_receipts(spark, store, receipts)
    ledger_1 = _sorted(store.read("sync_ledger"))
    jobs.apply_receipts(spark, store, receipts)
    assert _sorted(store.read("sync_ledger")) == ledger_1

    accounts = table(spark, small, "crm_accounts")
    count, sample = jobs.run_sync_plan(spark, store, accounts, dry_run=True)
    assert store.read("crm_outbox") is None
    assert len(sample) == min(3, count)
    outbox = jobs.run_sync_plan(spark, store, accounts)
    assert outbox.count() == count
    for payload in sample:
        body = json.loads(payload)
        assert body["cf_generator_flag"] is False and "cf_lead_score" in body

    out = str(tmp_path / "exports")
    written = jobs.run_exports(spark, store, out, as_of)
    assert {"dim_entities", "fact_scores", "fact_signals", "sync_ledger"} <= set(written)
    if written["tier_a_geojson"]:
        text = spark.read.text(f"{out}/tier_a_20260701_0000.geojson", wholetext=True).collect()
        features = [f for part in text for f in json.loads(part[0])["features"]]
        tier_a = scored.filter((F.col("tier") == "Tier A") & F.col("latitude").isNotNull()
                               & F.col("longitude").isNotNull()).count()
        assert len(features) == tier_a
        assert all(f["geometry"]["type"] == "Point" for f in features)


def test_source_ingest_and_opportunity_exports(spark, small, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    counts = jobs.run_ingest_sources(spark, small, store, str(tmp_path / "snap"))
    assert counts["raw_carriers"] == table(spark, small, "carriers").count()
    feats = spark.read.json(str(tmp_path / "snap" / "map_features_20260701_0000"))
    assert feats.count() == counts["raw_map_features"]
    # An empty new result keeps the stored table.
    kept = jobs.replace_unless_empty(store, "raw_generators", store.read("raw_generators").limit(0))
    assert kept.count() == counts["raw_generators"]

    written = jobs.run_export_opportunities(spark, small, str(tmp_path / "opp"))
    permits = spark.read.option("header", True).csv(str(tmp_path / "opp" / "permits_20260701_0000"))
    assert written == {"permits": True, "bids": True}
    assert permits.count() == table(spark, small, "permits").select("permit_id").distinct().count()


def test_build_options(spark, small):
    from sitescout.plans import universe

    located = universe.located_entities(spark, small)
    listings = universe.ingest_directory(spark, small)
    places = universe.ingest_places(spark, small)
    default = universe.build_entities(located, listings, places)
    first = universe.build_entities(located, listings, places, place_first=True)
    # Filling coordinates from places first can only add sector matches.
    assert first.filter("sector_primary IS NOT NULL").count() >= default.filter("sector_primary IS NOT NULL").count()
    assert first.count() == default.count()
    both = universe.build_entities(located, listings, places, normalize=True, dedupe=True)
    assert {"normalized_address", "street_key"} <= set(both.columns)
    kept = {r[0] for r in both.select("tank_row").collect()}
    rows = default.collect()
    unlocated = {r["tank_row"] for r in rows if r["latitude"] is None or r["longitude"] is None}
    assert unlocated <= kept <= {r["tank_row"] for r in rows}
    from sitescout.operators import dedupe as D
    blocked = D.geohash_block(default)
    clusters = {r["tank_row"]: r["cluster_id"] for r in D.name_clusters(blocked).collect()}
    survivors = [clusters[t] for t in kept if t in clusters]
    assert len(survivors) == len(set(survivors)) == len(set(clusters.values()))


def test_build_for_a_wider_area(spark, small):
    from dataclasses import replace

    from sitescout.operators import dedupe as D
    from sitescout.plans import universe

    options = universe.WIDER_AREA
    got = universe.build_with_options(spark, small)
    every = universe.build_with_options(spark, small, replace(options, dedupe=False))
    blocked = D.geohash_block(every.join(universe.conform_tanks(table(spark, small, "tanks"), options.counties).drop(
        "facility_id", "county"), "tank_row")).cache()
    cluster = {r["tank_row"]: r["cluster_id"] for r in D.name_clusters(blocked).collect()}
    ignored = ("tank_row", "geohash", "address_2", "site_id", "normalized_address", "street_key")
    best = {}
    for row in blocked.collect():
        filled = sum(bool(row[c]) for c in blocked.columns if c not in ignored)
        group = cluster.get(row["tank_row"], ("alone", row["tank_row"]))
        best[group] = min(best.get(group, (0, 1 << 60)), (-filled, row["tank_row"]))
    assert sorted(r["tank_row"] for r in got.collect()) == sorted(row for _, row in best.values())
    counties = {r[0] for r in got.select("county").distinct().collect()}
    assert counties - {None, ""} <= set(options.counties) and counties & {"Lehigh", "Berks", "Camden", "New Castle"}
    few = universe.build_with_options(spark, small, universe.BuildOptions(geocode_budget=3, skip=frozenset({"places", "listings"})))
    assert few.agg(F.max("sector_primary"), F.max("maps_source_file")).first() == (None, None)
    assert few.select("latitude", "longitude").dropna().distinct().count() <= 3


def test_geojson_has_no_empty_collections(spark, tmp_path):
    from sitescout.operators.exports import write_feature_collection

    features = spark.range(0, 8, 1, 8).filter("id IN (2, 5)").select(F.concat(F.lit('{"id":'), "id", F.lit("}")).alias("feature"))
    assert write_feature_collection(features, str(tmp_path / "out"))
    texts = [p.read_text() for p in (tmp_path / "out").glob("part-*")]
    assert sorted(json.loads(t)["features"][0]["id"] for t in texts if t) == [2, 5]
