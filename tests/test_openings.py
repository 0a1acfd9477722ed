"""Open bids near a site and the score changes they cause, against plain loops."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict

import pytest
from sitescout.plans import scores

BEFORE, AFTER = dt.datetime(2026, 6, 1), dt.datetime(2026, 7, 1)
MILES_20 = 20 * 1609.344


def metres(a: tuple, b: tuple) -> float:
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(min(h, 1)))


def bids_near(points: list[tuple], bids: list[tuple], sites: dict, as_of: dt.datetime, known: dt.datetime) -> dict:
    """Facility to its open bids and the earliest due date."""
    due = defaultdict(list)
    for bid_id, date, relevant, landed in bids:
        if relevant and date and date >= as_of.date() and landed < known and None not in sites.get(bid_id, (None,)):
            due[bid_id].append(date)
    out = {}
    for facility, *spot in points:
        near = [bid for bid in due if metres(tuple(spot), sites[bid]) <= MILES_20]
        if near:
            out[facility] = (len(near), min(min(due[bid]) for bid in near))
    return out


def test_bids_that_lapse_or_land_late(spark):
    # Made-up feeds: one bid lapses between the dates, one lands between them, one lands after both.
    bids = spark.createDataFrame(
        [("lapsed", "Diesel fuel", "", "2026-06-15", dt.datetime(2026, 5, 1)),
         ("new", "Diesel fuel", "", "2026-08-01", dt.datetime(2026, 6, 10)),
         ("late", "Diesel fuel", "", "2026-08-01", AFTER), ("other", "Chairs", "", "2026-08-01", dt.datetime(2026, 5, 1))],
        "bid_id string, title string, description string, due_date string, landed_at timestamp_ntz")
    sites = spark.createDataFrame([("lapsed", 40.0, -75.0), ("new", 41.0, -75.0), ("late", 42.0, -75.0), ("other", 42.0, -75.0)],
                                  "bid_id string, latitude double, longitude double")
    permits = spark.createDataFrame(
        [("p", "tank removal", "1 Main", "York", "2025-06-10", dt.datetime(2025, 7, 1))],
        "permit_id string, description string, address string, city string, issue_date string, landed_at timestamp_ntz")
    points = spark.createDataFrame([("a", 40.1, -75.0), ("b", 41.1, -75.0), ("c", 42.1, -75.0)],
                                   "entity_id string, latitude double, longitude double")
    tanks = spark.createDataFrame([("c", " 1 main", "YORK")], "facility_id string, address string, city string")
    feeds = {"bids": bids, "bid_sites": sites, "permits": permits}
    assert [sorted(map(str, map(tuple, scores.openings(points, tanks, feeds, day).collect()))) for day in (BEFORE, AFTER)] == [
        ["('a', True, None)", "('c', None, True)"], ["('b', True, None)"]]
