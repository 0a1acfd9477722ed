"""Compact sales territories: located leads grouped around as many centres as there are sales people."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed


def territories(leads: DataFrame, count: int, latitude: float, seeds: int = 6) -> DataFrame:
    """Add ``territory`` (from 1), its centre and its number of ``leads`` to located leads.

    K-means on the distinct points, weighted by their leads, with longitudes
    shrunk as at ``latitude``. Of several seeded starts, the one with the smallest
    sum of squared distances wins. With no more points than ``count``, each is a
    territory of its own. Rows without a coordinate are left out.
    """
    place = ["latitude", "longitude"]
    leads = checkpointed(leads.dropna(subset=place))
    shrink = math.cos(math.radians(latitude))
    points = checkpointed(leads.groupBy(*place).agg(F.count(F.lit(1)).cast("double").alias("weight")).withColumn(
        "features", array_to_vector(F.array(F.col("latitude"), F.col("longitude") * shrink))))
    if points.count() <= count:  # so few rows fit into one window
        placed = points.withColumn("territory", F.row_number().over(Window.orderBy(*place)))
    else:
        models = [KMeans(k=count, seed=seed, maxIter=300, tol=1e-7, weightCol="weight").fit(points) for seed in range(seeds)]
        best = min(models, key=lambda m: (sum(n == 0 for n in m.summary.clusterSizes), m.summary.trainingCost))
        placed = best.transform(points).withColumn("territory", F.col("prediction") + 1)
    placed = leads.join(placed.select(*place, "territory"), place)
    centres = placed.groupBy("territory").agg(F.avg("latitude").alias("center_latitude"),
                                              F.avg("longitude").alias("center_longitude"), F.count(F.lit(1)).alias("leads"))
    return placed.join(F.broadcast(centres), "territory")
