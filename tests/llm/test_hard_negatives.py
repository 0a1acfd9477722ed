"""Hard negatives against brute force, and the parts that leave blocks out."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitescout.llm import hard_negatives as H

VECTORS = "vec_id long, label int, embedding array<float>, score string"


def expected(rows: list[tuple], rule: H.Rule) -> list[tuple]:
    kept = sorted((r[0], r[1], np.floor(256 * np.array(r[2], np.float32).astype(float))) for r in rows
                  if None not in r[:3] and None not in r[2] and np.isfinite(r[2]).all())
    out = []
    for anchor, label, vector in kept:
        if anchor % 5:
            continue
        scored = sorted((-int(vector @ v), i, at) for i, at, v in kept if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][: rule.positives]:
            fits = [(i, n) for n, i, at in scored
                    if at != label and rule.low * -p <= 100 * -n <= rule.high * -p][: rule.negatives]
            out += [(anchor, positive, k + 1, i, -p, -n) for k, (i, n) in enumerate(fits)]
    return out


@pytest.fixture(scope="module")
def clustered() -> list[tuple]:
    """Made-up vectors in clusters, with ties, copies and rows that can't take part."""
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 6))
    rows = [(k, int(rng.integers(3)), (centres[k % 12] + rng.normal(size=6) / 20).tolist(), "x") for k in range(600)]
    rows += [(600 + k, k % 2, [1.0, 0.0, 0.0, 0.0, 0.0, 0.5], "x") for k in range(40)]
    return rows + [(700, None, [1.0] * 6, "x"), (705, 1, None, "x"), (710, 1, [1.0, None] + [0.0] * 4, "x"),
                   (715, 1, [float("nan")] * 6, "x"), (720, 1, [float("inf")] * 6, "x"), (None, 1, [1.0] * 6, "x"),
                   (725, 9, [1.0] * 6, "x"), (730, 1, [0.0] * 6, None)]


@pytest.mark.parametrize("sizes", [{}, {"BLOCK_ROWS": 20, "TILE_ANCHORS": 30, "SCORES": 500},
                                   {"BLOCK_ROWS": 20, "ZONE_VALUES": 72}])
def test_equals_brute_force(spark, clustered, monkeypatch, sizes):
    for name, value in sizes.items():
        monkeypatch.setattr(H, name, value)
    rule = H.Rule(positives=4, negatives=3)
    got = H.mine(H.quantize(spark.createDataFrame(clustered, VECTORS)), F.col("vec_id") % 5 == 0, rule)
    assert sorted(map(tuple, got.collect())) == sorted(expected(clustered, rule))


def test_no_rows_and_no_anchors(spark, clustered):
    rows = H.quantize(spark.createDataFrame(clustered, VECTORS))
    assert H.mine(rows.limit(0), F.lit(True)).collect() == []
    assert H.mine(rows, F.lit(False)).collect() == []


def test_distant_blocks_are_not_read(spark, clustered, monkeypatch):
    monkeypatch.setattr(H, "BLOCK_ROWS", 20)
    blocks = H.write_blocks(H.quantize(spark.createDataFrame(clustered, VECTORS)))
    best = blocks.rows.filter("vec_id < 100").withColumn("score", F.aggregate(
        "vector", F.lit(0.0), lambda total, x: total + x * x).cast("long"))
    looking = best.drop("block").select("*", F.array(F.struct((F.col("score") * 0.9).cast("long").alias("low"),
                                                              F.lit(H.MOST).alias("high"))).alias("windows"))
    chosen = H.choose_blocks(looking, blocks)
    assert chosen.count() < 0.4 * 100 * len(blocks.numbers)
    assert chosen.join(best.select("vec_id", "block"), ["vec_id", "block"]).count() == 100


@pytest.mark.parametrize("dimensions,bits", [(2, 3), (3, 2), (5, 1)])
def test_curve_visits_neighbours_in_turn(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    cells = np.random.default_rng(1).permutation(cells)
    keys = H.hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()
