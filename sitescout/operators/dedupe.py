"""Entity resolution: geohash blocks, greedy name clusters and most-complete survivors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import geohash
from ..functions.text import full_address, is_blank, match_key, truthy
from .tables import first_by


def geohash_block(entities: DataFrame, precision: int = 7) -> DataFrame:
    """Add ``geohash`` (null when a coordinate is missing)."""
    return entities.withColumn("geohash", geohash(F.col("latitude"), F.col("longitude"), precision))


def greedy_heads(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Decide which nodes head a cluster in sequential greedy clustering, in rounds.

    ``nodes`` has ``node`` (a number giving the creation order); ``edges`` has
    ``a < b`` for every similar pair. Taken in order, a node heads a new
    cluster unless an earlier similar node heads one. A node is decided once
    all its earlier neighbours are: a member if one of them is a head, a head
    if none is. Each round decides at least the earliest undecided node; the
    state is checkpointed every round, so lineage stays short.
    """
    from ..session import checkpoint_root

    checkpoint_root(nodes.sparkSession)
    earlier = edges.groupBy("b").agg(F.count(F.lit(1)).alias("_n"))
    state = (nodes.select("node").join(earlier.withColumnRenamed("b", "node"), "node", "left")
             .select("node", F.when(F.col("_n").isNull(), F.lit(True)).alias("head"))
             .checkpoint())
    while True:
        if state.filter(F.col("head").isNull()).isEmpty():
            return state
        open_ = state.filter(F.col("head").isNull()).select(F.col("node").alias("b"))
        seen = (edges.join(open_, "b")
                .join(state.select(F.col("node").alias("a"), F.col("head").alias("ha")), "a")
                .groupBy("b")
                .agg(F.max(F.coalesce(F.col("ha"), F.lit(False)).cast("int")).alias("_any_head"),
                     F.sum(F.when(F.col("ha") == F.lit(False), 1).otherwise(0)).alias("_members"))
                .join(earlier, "b")
                .select(F.col("b").alias("node"),
                        F.when(F.col("_any_head") == 1, F.lit(False))
                        .when(F.col("_members") == F.col("_n"), F.lit(True)).alias("_new")))
        state = (state.join(seen, "node", "left")
                 .select("node", F.coalesce(F.col("head"), F.col("_new")).alias("head"))
                 .checkpoint())


def name_clusters(blocked: DataFrame, threshold: float = 90.0) -> DataFrame:
    """Greedy clusters of rows with a geohash (``tank_row``, ``geohash``, ``cluster_id``).

    Within a cell and in ``tank_row`` order, a row joins the first cluster whose
    first member's upper-cased name is similar enough to its own, else starts
    one; ``cluster_id`` is the first member's ``tank_row``. Rows without a name
    start their own cluster and are never joined.

    Rows with the same upper-cased name in a cell always land in the same
    cluster, so the clustering runs over distinct (cell, name) nodes, numbered
    by their first row. Similar pairs come from :func:`similar_names`, the greedy decisions from rounds over those edges
    (:func:`greedy_heads`), and a member joins its earliest similar head. No
    cell is gathered into one task.
    """
    from .matching import similar_names

    rows = blocked.filter(F.col("geohash").isNotNull()).select(
        "tank_row", "geohash", F.upper(F.col("facility_name")).alias("uname"))
    named = rows.filter(~is_blank(F.col("uname")))
    nameless = rows.filter(is_blank(F.col("uname"))).select(
        "tank_row", "geohash", F.col("tank_row").alias("cluster_id"))
    nodes = named.groupBy("geohash", "uname").agg(F.min("tank_row").alias("node"))
    # The edges feed every round: materialise them once (checkpoint folder).
    from ..session import checkpoint_root

    checkpoint_root(blocked.sparkSession)
    edges = similar_names(nodes, "node", "geohash", "uname", threshold).select(
        F.col("id_a").alias("a"), F.col("id_b").alias("b")).checkpoint()
    # Only names with a similar neighbour need deciding; the rest head their own cluster.
    involved = edges.select(F.col("a").alias("node")).unionByName(edges.select(F.col("b").alias("node"))).distinct()
    state = greedy_heads(involved, edges)
    heads = state.filter(F.col("head")).select(F.col("node").alias("a"))
    joined = edges.join(heads, "a").groupBy("b").agg(F.min("a").alias("_head"))
    clusters = (nodes.join(state, "node", "left")
                .join(joined.withColumnRenamed("b", "node"), "node", "left")
                .select("geohash", "uname",
                        F.when(F.coalesce(F.col("head"), F.lit(True)), F.col("node"))
                        .otherwise(F.col("_head")).alias("cluster_id")))
    clustered = named.join(clusters, ["geohash", "uname"]).select("tank_row", "geohash", "cluster_id")
    return clustered.unionByName(nameless)


def completeness(df: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``_filled``: how many of ``columns`` hold a truthy value."""
    types = dict(df.dtypes)
    total = None
    for c in columns:
        t = truthy(F.col(c), types[c])
        total = t if total is None else total + t
    return df.withColumn("_filled", total)


def dedupe_entities(entities: DataFrame, clusters: DataFrame, columns: list[str]) -> DataFrame:
    """One most-complete row per cluster (ties to the lowest ``tank_row``), plus every row
    without a geohash passed through unchanged.

    Completeness counts the truthy values among ``columns`` (null, false, 0 and
    '' do not count). The survivor is picked by a grouped minimum, which
    aggregates partially, so one very large cluster does not meet in one task.
    """
    with_c = entities.join(clusters.select("tank_row", "cluster_id"), "tank_row", "left")
    scored = completeness(with_c, [c for c in columns if c != "tank_row"])
    kept = first_by(scored.filter(F.col("geohash").isNotNull()), ["cluster_id"],
                    [-F.col("_filled"), F.col("tank_row")])
    passed = scored.filter(F.col("geohash").isNull())
    return kept.unionByName(passed).drop("_filled")


def entity_points(entities: DataFrame) -> DataFrame:
    """Located entities as (entity_id, latitude, longitude, facility_name), one per
    ``facility_id``: the located row with the lowest ``tank_row`` speaks for it."""
    located = entities.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    first = first_by(located.select("facility_id", "tank_row", "latitude", "longitude", "facility_name"),
                     ["facility_id"], [F.col("tank_row")])
    return first.select(F.col("facility_id").alias("entity_id"), "latitude", "longitude",
                        "facility_name")


def normalize_entities(entities: DataFrame, country: str = "USA") -> DataFrame:
    """Add ``normalized_address`` and ``street_key`` (match key of the whole address)."""
    addr = full_address(F.col("address"), F.col("city"), F.col("state"), F.col("zip"), country=country)
    return entities.withColumn("normalized_address", addr).withColumn(
        "street_key", match_key(F.col("normalized_address")))


def union_sources(frames: list[tuple[str, DataFrame]]) -> DataFrame:
    """Stack frames by column name; ``source`` is added only to frames without it."""
    out = None
    for source, df in frames:
        if "source" not in df.columns:
            df = df.withColumn("source", F.lit(source))
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    return out
