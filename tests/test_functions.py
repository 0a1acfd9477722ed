"""Column functions and classifiers on small rows built here, odd values included."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from sitescout.functions import classify as C
from sitescout.functions.geo import base_distance_miles, geohash, haversine_m
from sitescout.functions.similarity import lcs_length, similar_at_least, similarity
from sitescout.functions.text import (
    clean_capacity, full_address, industry_code, lenient_int, match_key, split_address, strip,
)


def one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_diesel_flag(spark):
    yes = ["DIESL", "BIDSL", "HO", "KERO", "diesl", " ho "]
    no = ["GAS", "AVGAS", "JET", "ETHNL", "HZSUB", "OTHER", "USDOL", "NMO", "UNREG", "GSHOL", "NPOIL",
          "HZPRL", None, "", "   "]
    assert one(spark, C.diesel_flag, yes) == [True] * len(yes)
    assert one(spark, C.diesel_flag, no) == [False] * len(no)


def test_active_flag(spark):
    assert one(spark, C.active_flag, ["C", "c", "T", "I", "X", "", None]) == \
        [True, True, False, False, False, False, False]


def test_capacity_bucket(spark):
    vals = [None, 0.0, 999.0, 1000.0, 4999.0, 5000.0, 9999.0, 10000.0, 19999.0, 20000.0, 100000.0]
    assert one(spark, C.capacity_bucket, vals, "double") == [
        "<1K", "<1K", "<1K", "1K-5K", "1K-5K", "5K-10K", "5K-10K", "10K-20K", "10K-20K", "20K+", "20K+"]


def test_clean_capacity(spark):
    vals = ["10,000", "10000 gallons", "Capacity: 10,000", "10,000.5", "N/A", "Unknown", "", None,
            "-500", ".5", "0"]
    assert one(spark, clean_capacity, vals) == [
        10000.0, 10000.0, 10000.0, 10000.5, None, None, None, None, 500.0, 5.0, 0.0]


def test_industry_code(spark):
    vals = ["484110", "4841-10", "4841.10", "4841", "484", "", None, "1234567"]
    assert one(spark, industry_code, vals) == [
        "484110", "484110", "484110", "004841", "000484", None, None, "123456"]


def test_strip_unicode_white_space(spark):
    vals = ["  name\t\n", "\x1cx\x1f", None, "  "]
    assert one(spark, strip, vals) == ["name", "x", None, ""]


def test_full_address(spark):
    df = spark.createDataFrame([("123 Main St", None, "Philadelphia", "PA", ""),
                                ("  1 A St ", "Unit 2", " Easton", "PA", "18042")],
                               "a string, b string, c string, s string, z string")
    out = [r[0] for r in df.select(full_address(*[F.col(c) for c in "abcsz"])).collect()]
    assert out == ["123 Main St, Philadelphia, PA, USA", "1 A St, Unit 2, Easton, PA, 18042, USA"]


def test_match_key(spark):
    keys = one(spark, match_key, ["123 Main Street", "123 Main St", "123 Main St.", "456 Oak Avenue",
                                  "St. Mary's Court Café", None, "  acme,  FUELS  inc "])
    assert keys[0] == keys[1] == keys[2] == "123 MAIN"
    assert keys[3] == "456 OAK"
    assert keys[4] == "MARYS CAFÉ"
    assert keys[5] == ""
    assert keys[6] == "ACME FUELS INC"


def test_split_address(spark):
    vals = ["Address: 5 Mill Rd, Unit 2, Easton, PA 18042-1234", "Address:9 Elm St, Doylestown, PA",
            "12 Oak Ave", None]
    out = [tuple(r[0]) for r in spark.createDataFrame([(v,) for v in vals], "x string")
           .select(split_address(F.col("x"))).collect()]
    assert out[0] == ("5 Mill Rd, Unit 2", "Easton", "PA", "18042-1234")
    assert out[1] == ("9 Elm St", "Doylestown", "PA", None)
    assert out[2] == ("12 Oak Ave", None, None, None)
    assert out[3] == (None, None, None, None)


def test_lenient_int(spark):
    assert one(spark, lenient_int, ["12.7", "1,200", "N/A", "", None, "-3.9", "7"]) == [12, None, None, None, None, -3, 7]
    assert one(spark, lenient_int, ["12f", "12d", "NaN", "Infinity", " 1e2 ", ".5"]) == [None, None, None, None, 100, 0]


def _lcs(a: str, b: str) -> int:
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b, start=1):
            cur.append(prev[j - 1] + 1 if ca == cb else max(prev[j], cur[j - 1]))
        prev = cur
    return prev[-1]


def test_similarity_known_values(spark):
    df = spark.createDataFrame([("ACME FUEL", "ACME FUELS"), ("ACME HAULING", "ACME HAULING CO")], "a string, b string")
    sims = [r[0] for r in df.select(similarity(F.col("a"), F.col("b"))).collect()]
    assert round(sims[0], 2) == 94.74 and round(sims[1], 2) == 88.89
    flags = [tuple(r) for r in df.select(similar_at_least(F.col("a"), F.col("b"), 88),
                                         similar_at_least(F.col("a"), F.col("b"), 90)).collect()]
    assert flags == [(True, True), (True, False)]


def test_lcs_against_dynamic_programming(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    pairs = []

    @settings(max_examples=150, deadline=None)
    @given(st.text(alphabet="ABCé ", max_size=70), st.text(alphabet="ABCé ", max_size=70))
    def collect(a, b):
        pairs.append((a, b))

    collect()
    df = spark.createDataFrame(pairs, "a string, b string")
    rows = df.select("a", "b", lcs_length(F.col("a"), F.col("b")).alias("l"),
                     similar_at_least(F.col("a"), F.col("b"), 90).alias("s90")).collect()
    for r in rows:
        want = _lcs(r["a"], r["b"])
        assert r["l"] == want, (r["a"], r["b"])
        n = len(r["a"]) + len(r["b"])
        # Two empty texts are identical: similarity 100.
        assert r["s90"] == (n == 0 or 200 * want >= 90 * n), (r["a"], r["b"])


def test_distances(spark):
    df = spark.createDataFrame([(40.001,), (40.0014,), (40.0018,)], "lat double")
    d = [r[0] for r in df.select(haversine_m(F.lit(40.0), F.lit(-75.0), F.col("lat"), F.lit(-75.0))).collect()]
    assert [round(x, 2) for x in d] == [111.19, 155.67, 200.15]
    miles = df.select(base_distance_miles(F.lit(40.144), F.lit(-75.128), 40.144, -75.128)).first()[0]
    # The arccos form loses precision near zero: about 1e-4 miles at the base itself.
    assert miles == pytest.approx(0.0, abs=1e-3)
    none = spark.createDataFrame([(None,)], "lat double").select(
        base_distance_miles(F.col("lat"), F.lit(1.0), 40.0, -75.0)).first()[0]
    assert none is None


def test_geohash(spark):
    df = spark.createDataFrame([(57.64911, 10.40744), (40.0, -75.0), (40.001, -75.0), (40.0014, -75.0),
                                (None, -75.0)], "lat double, lon double")
    assert [r[0] for r in df.select(geohash(F.col("lat"), F.col("lon"))).collect()] == [
        "u4pruyd", "dr4et3f", "dr4et3f", "dr4et64", None]


def test_sector_cascade(spark):
    rows = [("484110", None), ("622110", None), ("236220", None), ("518210", None), (None, "School bus depot"),
            ("999999", None), ("622110", "University Hospital"), ("518111", "Portals"), ("000484", "x"),
            ("447110", None)]
    df = spark.createDataFrame(rows, "c string, t string")
    out = [tuple(r[0]) for r in df.select(C.sector(F.col("c"), F.col("t"))).collect()]
    assert out[0][:2] == ("Fleet and Transportation", 100)
    assert out[1][:2] == ("Healthcare", 100)
    assert out[2][:2] == ("Construction", 100)
    assert out[3] == ("Utilities and Data Centers", 100, "Exact NAICS match: data center")
    assert out[4] == ("Education", 70, "Title keyword: school bus depot")
    assert out[5] == ("Unknown", 0, "No match found")
    assert out[6][:2] == ("Education", 70)
    assert out[7] == ("Utilities and Data Centers", 50, "Partial NAICS prefix match")
    assert out[8][:2] == ("Unknown", 0)
    assert out[9] == ("Retail and Commercial Fueling", 100, "Exact NAICS match")


def test_permit_class_and_bid_relevance(spark):
    assert one(spark, C.permit_class, ["Tank removal", "New seats", "Roof repair", None, "Backup GENERATOR"]) == [
        "tank_install", "transfer_switch", None, None, "generator_install"]
    df = spark.createDataFrame([("Diesel fuel delivery", None), (None, None)], "t string, d string")
    rel = [r[0] for r in df.select(C.bid_relevance(F.col("t"), F.col("d"))).collect()]
    assert math.isclose(rel[0], 4 / 13) and rel[1] == 0.0


def test_hazmat_and_generator_fuel(spark):
    assert one(spark, C.hazmat_flag, ["Y", "YES", "TRUE", "1", "y", " Y", "N", "no", "0", "false", None]) == [
        True, True, True, True, True, False, False, False, False, False, False]
    assert one(spark, C.diesel_fuel, ["DFO", "Distillate Fuel Oil", "diesel", "NG", "SUN", None]) == [
        True, True, True, False, False, False]


def test_geohash_of_every_precision(spark):
    def code(lat, lon, precision):
        low, high, out = [-180.0, -90.0], [180.0, 90.0], 0
        for k in range(5 * precision):
            middle = (low[k % 2] + high[k % 2]) / 2
            upper = (lon, lat)[k % 2] >= middle
            (low if upper else high)[k % 2] = middle
            out = out * 2 + upper
        return "".join("0123456789bcdefghjkmnpqrstuvwxyz"[out >> 5 * (precision - 1 - i) & 31] for i in range(precision))

    points = [(39.95, -75.16), (-33.86, 151.21), (0.0, 0.0), (64.13, -21.9), (-54.8, -68.3)]
    df = spark.createDataFrame(points, "lat double, lon double")
    got = df.select("lat", "lon", *[geohash(F.col("lat"), F.col("lon"), p) for p in range(1, 10)]).collect()
    assert all(list(row)[2:] == [code(row[0], row[1], p) for p in range(1, 10)] for row in got)
