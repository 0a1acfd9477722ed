"""The site register against a plain union of linked records."""

from __future__ import annotations

import functools
import itertools
import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from sitescout.functions.text import STREET_TOKENS
from sitescout.operators.components import components
from sitescout.operators.sites import site_register

SCHEMA = "source string, record_id string, registry_no string, name string, address string, city string"


@functools.cache
def lcs(a: str, b: str) -> int:
    row = [0] * (len(b) + 1)
    for x in a:
        row = list(itertools.accumulate(zip(row, row[1:], b), lambda left, c: max(left, c[1], (c[0] + 1) * (x == c[2])),
                                        initial=0))
    return row[-1]


def key(text: str | None) -> str:
    return " ".join(w for w in re.sub(r"[^\w\s]", "", (text or "").upper()).split() if w not in STREET_TOKENS)


def expected(records: list[tuple]) -> list[tuple]:
    site = list(range(len(records)))

    def root(k: int) -> int:
        while site[k] != k:
            k = site[k]
        return k

    numbers, places = {}, defaultdict(list)
    for k, (_, _, number, name, address, city) in enumerate(records):
        if number:
            site[root(k)] = root(numbers.setdefault(number, k))
        if key(address) and key(name) and (city or "").strip():
            places[key(address), city.strip().upper()].append((k, key(name)))
    for found in places.values():
        names = dict(map(reversed, found))
        for a, name in found:
            site[root(a)] = root(names[name])
        for (x, a), (y, b) in itertools.combinations(names.items(), 2):
            if root(a) != root(b) and 200 * lcs(x, y) >= 88 * (len(x) + len(y)):
                site[root(a)] = root(b)
    groups = defaultdict(list)
    for k, record in enumerate(records):
        groups[root(k)].append(record[:2])
    return sorted((s, r, min(":".join(g) for g in group), len(group), len({g[0] for g in group}))
                  for group in groups.values() for s, r in group)


def test_chains_and_a_very_large_site(spark):
    # Made-up records: a chain over three sources, near misses, blanks, and one site with most of the rows.
    rows = [("pa_tanks", "1", "77", "Acme Fuel", "1 Main St", "York"),
            ("pa_tanks", "2", "77", "Another Name", "5 Hill Road", " york "),
            ("naics_local", "9", None, "ANOTHER NAMES", "5 Hill Rd.", "YORK"),
            ("fmcsa", "4", None, "Another Names Co", "5 HILL", "York"),
            ("fmcsa", "5", None, "Another Names Co", "5 HILL", "Leeds"),
            ("eia", "P1", None, None, "5 HILL", "York"), ("eia", "P2", None, "--", "5 HILL", "York"),
            ("eia", "P3", "", "Acme Fuel", None, "York"), ("eia", "P4", None, "Acme Fuel", "1 Main", None),
            ("naics_local", "10", None, "Zeta", "St", "York"), ("naics_local", "11", None, "Zeta", "Street", "York")]
    rows += [("pa_tanks", str(100 + k), "88" if k % 2 else None, f"Depot {k % 40}", "9 Dock Lane", "Erie")
             for k in range(900)]
    got = site_register(spark.createDataFrame(rows, SCHEMA).withColumn("place", F.lit(1)))
    assert sorted(map(tuple, got.collect())) == expected(rows)
    assert got.agg(F.max("records")).first()[0] == 900
    assert site_register(spark.createDataFrame([], SCHEMA)).collect() == []


def test_components_of_long_paths_and_stars(spark):
    edges = [(k, k + 1) for k in range(300)] + [(1000, k) for k in range(1001, 1400)] + [(5000, 5000), (7, 7)]
    got = dict(map(tuple, components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {**{k: 0 for k in range(301)}, **{k: 1000 for k in range(1000, 1400)}}
