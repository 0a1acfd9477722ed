"""Jobs without reference SQL, checked against plain Python loops over the same rows."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from sitescout.functions.text import match_key
from sitescout.operators import dedupe as D
from sitescout.operators import leads as L
from sitescout.operators import matching as M
from sitescout.plans import leads, signals, universe
from sitescout.plans.common import table


def lcs(a: str, b: str) -> int:
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b, start=1):
            cur.append(prev[j - 1] + 1 if ca == cb else max(prev[j], cur[j - 1]))
        prev = cur
    return prev[-1]


def sim(a: str, b: str) -> float:
    return 100.0 if not a and not b else 200.0 * lcs(a, b) / (len(a) + len(b))


def haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371000.0 * math.asin(math.sqrt(min(a, 1.0)))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_similar_pairs_in_a_hot_block(spark):
    # Made-up names: many copies and near-copies in one block.
    names = ["CRESTLINE MARKET"] * 30 + ["CRESTLINE MARKETS"] * 5 + ["CRESTVIEW MART", "ACME FUEL", "ACME FUELS"]
    df = spark.createDataFrame([(i, "Z", n) for i, n in enumerate(names)], "rid long, blk string, k string")
    got = {(r[0], r[1]) for r in M.similar_name_pairs(df, "rid", "blk", "k", 90).collect()}
    want = {(i, j) for i in range(len(names)) for j in range(i + 1, len(names)) if sim(names[i], names[j]) >= 90}
    assert got == want


def test_similar_names_across_parts_of_a_block(spark, monkeypatch):
    # Made-up names: one block is cut into several parts, the others share groups; some names are longer than 64 characters.
    monkeypatch.setattr(M, "PART_ROWS", 5)
    long = "NORTHERN REGIONAL COOPERATIVE PETROLEUM STORAGE AND DISTRIBUTION SERVICES"
    names = [f"{a}{b} FUEL" for a in ("CREST", "CRÉST", "NOR", "😀NOR", "WIL") for b in ("LINE", "LINES", "VALE", "DALE")] + [long, f"{long} INC"]
    rows = [(i, block, n) for i, (block, n) in enumerate([*(("A", n) for n in names), *((b, n) for b in "BCDE" for n in names[:4])])]
    found = M.similar_names(spark.createDataFrame(rows, "rid long, blk string, k string"), "rid", "blk", "k", 85).collect()
    want = {(i, j, round(sim(a, b), 6)) for i, x, a in rows for j, y, b in rows if i < j and x == y and sim(a, b) >= 85}
    assert sorted((r[0], r[1], round(r[2], 6)) for r in found) == sorted(want)
    assert any(rows[i][2] == long for i, _, _ in want)


def test_peers_with_a_dense_chain(spark):
    # Made-up points: one brand spread over a wide area, with a dense core.
    pts = [(f"e{i}", "CHAIN", 40.0 + (i % 17) * 0.05, -75.0 + (i // 17) * 0.07) for i in range(120)]
    pts += [(f"c{i}", "CHAIN", 40.2, -75.1) for i in range(15)] + [("x", "OTHER", 40.2, -75.1)]
    df = spark.createDataFrame(pts, "entity_id string, name_key string, latitude double, longitude double")
    radius = 40233.6
    want = {}
    for a in pts:
        n = sum(1 for b in pts if b[0] != a[0] and b[1] == a[1] and haversine(a[2], a[3], b[2], b[3]) <= radius)
        if n:
            want[a[0]] = n
    got = {r["entity_id"]: r["peers"] for r in M.peers_within(df, radius).collect()}
    assert got == want


def _fold(rows, threshold=90):
    """Sequential greedy clustering of (tank_row, geohash, name) rows."""
    heads_by_cell: dict[str, list[tuple[str, int]]] = {}
    out = {}
    for tank_row, cell, name in sorted(rows, key=lambda r: r[0]):
        heads = heads_by_cell.setdefault(cell, [])
        if not name:
            out[tank_row] = tank_row
            continue
        uname = name.upper()
        cluster = next((hid for hname, hid in heads if sim(uname, hname) >= threshold), None)
        if cluster is None:
            cluster = tank_row
            heads.append((uname, tank_row))
        out[tank_row] = cluster
    return out


def test_name_clusters(spark, folder):
    blocked = D.geohash_block(universe.geocoded_tanks(spark, folder))
    rows = [(r["tank_row"], r["geohash"], r["facility_name"]) for r in
            blocked.filter(F.col("geohash").isNotNull()).select("tank_row", "geohash", "facility_name").collect()]
    got = {r["tank_row"]: r["cluster_id"] for r in universe.name_clusters(spark, folder).collect()}
    assert got == _fold(rows)


def test_name_clusters_chain_order(spark):
    # Made-up rows in one cell: the middle name decides whether the chain splits.
    def run(names):
        df = spark.createDataFrame([(i + 1, "dr4et3f", n) for i, n in enumerate(names)],
                                   "tank_row long, geohash string, facility_name string")
        return {r[0]: r[2] for r in D.name_clusters(df).collect()}

    assert len(set(run(["AAAAAAAAAA", "AAAAAAAAAB", "AAAAAAAABB"]).values())) == 2
    assert len(set(run(["AAAAAAAAAB", "AAAAAAAAAA", "AAAAAAAABB"]).values())) == 1


def test_dedupe_entities(spark, folder):
    ents = universe.geocoded_tanks(spark, folder)
    cols = [c for c in universe.TANK_COLUMNS if c != "tank_row"] + ["latitude", "longitude"]
    rows = D.geohash_block(ents).select("tank_row", "geohash", *cols).collect()
    clusters = _fold([(r["tank_row"], r["geohash"], r["facility_name"]) for r in rows if r["geohash"]])

    def filled(r):
        return sum(1 for c in cols if r[c] not in (None, False, 0, 0.0, ""))

    best = {}
    for r in rows:
        if r["geohash"] is None:
            continue
        key = (-filled(r), r["tank_row"])
        cid = clusters[r["tank_row"]]
        if cid not in best or key < best[cid][0]:
            best[cid] = (key, r["tank_row"])
    want = {t for _, t in best.values()} | {r["tank_row"] for r in rows if r["geohash"] is None}
    got = {r["tank_row"] for r in universe.dedupe_entities(spark, folder).collect()}
    assert got == want


def test_geocode_budget(spark, folder):
    limit = 25
    rows = universe.geocoded_tanks(spark, folder).collect()
    order = sorted(rows, key=lambda r: (-int(r["is_diesel_like"]), -(r["capacity_gal"] or 0.0),
                                        tuple(-ord(c) for c in (r["facility_name"] or "").upper()) + (1 << 30,),
                                        r["tank_row"]))
    want, spent, answered, exhausted = {}, 0, set(), False
    for r in order:
        if exhausted:
            want[r["tank_row"]] = (None, None, "skipped")
            continue
        want[r["tank_row"]] = (r["latitude"], r["longitude"], r["geocode_status"])
        if r["geocode_status"] != "no_results" and r["geocode_address"] not in answered:
            answered.add(r["geocode_address"])
            spent += 1
            exhausted = spent >= limit
    got = {r["tank_row"]: (r["latitude"], r["longitude"], r["geocode_status"])
           for r in universe.geocode_budget(spark, folder, limit).collect()}
    assert got == want


def test_sync_plan(spark, folder):
    lead = leads.lead_rows(spark, folder)
    open_leads = L.unsynced(lead, leads.ledger(spark, folder)).collect()
    per_facility = {}
    for r in open_leads:
        k = (-r["score"], r["tank_row"])
        if r["facility_id"] not in per_facility or k < per_facility[r["facility_id"]][0]:
            per_facility[r["facility_id"]] = (k, r)
    ordered = sorted((r for _, r in per_facility.values()), key=lambda r: (-r["score"], r["facility_id"]))
    accounts = table(spark, folder, "crm_accounts").collect()

    def key(s):
        return None if s is None else s.strip().lower()

    want, created = {}, set()
    for seq, r in enumerate(ordered, start=1):
        name = key(r["facility_name"])
        matches = sorted((a for a in accounts if name and key(a["account_name"]) == name),
                         key=lambda a: (a["created_at"], a["crm_id"]))
        if not name:
            want[r["facility_id"]] = ("create", None, seq)
        elif matches:
            want[r["facility_id"]] = ("update", matches[0]["crm_id"], seq)
        elif name in created:
            want[r["facility_id"]] = ("update_created", None, seq)
        else:
            created.add(name)
            want[r["facility_id"]] = ("create", None, seq)
    got = {r["facility_id"]: (r["action"], r["crm_id"], r["seq"]) for r in leads.sync_plan(spark, folder).collect()}
    assert got == want


def test_signal_dimension_and_presence(spark, folder):
    dims = {r[0]: r[1] for r in signals.signal_dimension(spark, folder).collect()}
    assert dims.get("sector", "sector") == "sector"
    assert all(v == "infrastructure" for k, v in dims.items() if k not in ("sector", "tank", "status", "fleet"))
    pres = signals.presence_signals(spark, folder)
    assert pres.count() == pres.select("signal_id").distinct().count()


def test_name_clusters_dense_cells(spark):
    # Made-up names: many near-variants of a few brands crowded into two cells.
    import random

    rnd = random.Random(7)
    bases = ["CRESTLINE MARKET", "ACME FUEL SUPPLY", "NORTHSIDE HAULING", "BLUE RIVER OIL"]
    rows = []
    for i in range(1, 301):
        name = list(rnd.choice(bases))
        for _ in range(rnd.randint(0, 3)):
            pos = rnd.randrange(len(name))
            name[pos] = rnd.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZ ")
        rows.append((i, rnd.choice(["dr4et3f", "dr4et64"]), "".join(name) if i % 37 else None))
    df = spark.createDataFrame(rows, "tank_row long, geohash string, facility_name string")
    got = {r["tank_row"]: r["cluster_id"] for r in D.name_clusters(df).collect()}
    assert got == _fold(rows)
