"""Sales territories keep the laws of a good grouping."""

from __future__ import annotations

import math

import numpy as np
import pytest

from sitescout.operators.territories import territories

LEADS = "facility_id string, latitude double, longitude double"


def k_means(points: np.ndarray, k: int, rng: np.random.Generator) -> float:
    centres = points[rng.choice(len(points), k, replace=False)]
    for _ in range(100):
        nearest = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        centres = np.array([points[nearest == c].mean(axis=0) if (nearest == c).any() else centres[c] for c in range(k)])
    return ((points[:, None] - centres) ** 2).sum(axis=2).min(axis=1).sum()


@pytest.mark.parametrize("spots", [3, 8, 9, 400])
def test_laws(spark, spots):
    rng = np.random.default_rng(spots)
    towns = rng.uniform([39.8, -75.6], [40.3, -74.8], (6, 2))
    points = towns[rng.integers(6, size=spots)] + rng.normal(0, 0.03, (spots, 2))
    points = np.concatenate([points, points[:2].repeat(50, axis=0)])
    rows = [(str(k), float(a), float(b)) for k, (a, b) in enumerate(points)] + [("none", None, -75.0)]
    got = territories(spark.createDataFrame(rows, LEADS), 8, 40.144).toPandas()
    assert sorted(got.facility_id) == sorted(str(k) for k in range(len(points)))
    assert sorted(set(got.territory)) == list(range(1, min(8, spots) + 1))
    flat = np.array([1, math.cos(math.radians(40.144))])
    place, centre = (got[c].to_numpy() for c in (["latitude", "longitude"], ["center_latitude", "center_longitude"]))
    for _, group in got.groupby("territory"):
        assert np.allclose(group[["latitude", "longitude"]].mean(), group[["center_latitude", "center_longitude"]].iloc[0])
        assert set(group.leads) == {len(group)}
    own = np.sqrt((((place - centre) * flat) ** 2).sum(axis=1))
    every = np.sqrt((((place[:, None] - np.unique(centre, axis=0)) * flat) ** 2).sum(axis=2))
    assert (own - every.min(axis=1)).max() < 0.005
    if spots > 8:
        best = min(k_means(points * flat, 8, rng) for _ in range(20))
        assert (own**2).sum() <= 1.3 * best


def test_no_leads(spark):
    assert territories(spark.createDataFrame([], LEADS), 8, 40.0).collect() == []
