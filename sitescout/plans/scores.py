"""Scoring jobs: rule scores of built entities, the daily rescore and distance scoring."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import presets as P
from ..functions import classify as C
from ..functions.geo import METRES_PER_MILE, base_distance_miles
from ..operators import matching as M
from ..operators import opportunities as O
from ..operators.dedupe import entity_points as points_of
from ..operators.scoring import score_entities as score_rows
from ..session import checkpointed, stored
from . import sql_parts as SQ
from .common import AS_OF, table
from .opportunities import BID_MILES
from .universe import build_universe

SCORE_OUTPUT = ("score", "tier", "reason_codes", "reason_text")


def scored_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Built entities with score, tier, reason codes and reason text (one projection)."""
    return score_rows(build_universe(spark, tables_dir))


def score_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule score of each built tank row, keyed by tank row and entity id."""
    return scored_entities(spark, tables_dir).select(
        "tank_row", F.col("facility_id").alias("entity_id"), *SCORE_OUTPUT)


def rescore_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily extract: built entities with their scores, one row per tank row."""
    return scored_entities(spark, tables_dir).select(
        "tank_row", "facility_id", "facility_name", "county", "capacity_bucket", "sector_primary",
        "latitude", "longitude", *SCORE_OUTPUT)


def with_base_distance(entities: DataFrame, base=P.BASE_POINT) -> DataFrame:
    """Add ``distance_mi``: true miles from the base point, null without both coordinates."""
    return entities.withColumn(
        "distance_mi", base_distance_miles(F.col("latitude"), F.col("longitude"), base[0], base[1]))


def score_with_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores with the distance-from-base rules switched on."""
    ents = with_base_distance(build_universe(spark, tables_dir))
    scored = score_rows(ents.withColumn("distance_miles", F.col("distance_mi")))
    return scored.select("tank_row", "distance_mi", *SCORE_OUTPUT)


SCORE_ENTITIES_SQL = (f"WITH {SQ.SCORED_CTE} SELECT tank_row, facility_id AS entity_id, score, tier, "
                      "reason_codes, reason_text FROM scored")
RESCORE_DAILY_SQL = (f"WITH {SQ.SCORED_CTE} SELECT tank_row, facility_id, facility_name, county, capacity_bucket, "
                     "sector_primary, latitude, longitude, score, tier, reason_codes, reason_text FROM scored")
SCORE_WITH_DISTANCE_SQL = (f"WITH {SQ.scored_cte(True)} SELECT tank_row, distance_mi, score, tier, reason_codes, "
                           "reason_text FROM scored")


#: The rules that bids and permits switch on and off, with the flag each reads.
OPENINGS = {"BID_OPEN": "bid_open", "PERMIT_RECENT": "permit_recent"}


def openings(points: DataFrame, addresses: DataFrame, feeds: dict[str, DataFrame], as_of: dt.datetime) -> DataFrame:
    """Per facility, whether it has an open bid near it and a recent permit, by what had landed before ``as_of``."""
    bids = O.open_bids(O.landed_before(feeds["bids"], as_of), as_of)
    near = M.bid_entity_match(points, bids, feeds["bid_sites"], BID_MILES * METRES_PER_MILE)
    permits = O.landed_before(feeds["permits"], as_of).withColumns({
        "issue_date": O.feed_date(F.col("issue_date")), "class": C.permit_class(F.col("description"), P.PERMIT_CLASSES)})
    recent = M.permit_entity_match(addresses, O.recent(permits.filter("class IS NOT NULL"), as_of))
    return near.select("facility_id", "bid_open").join(recent.select("facility_id", "permit_recent"), "facility_id", "full")


def score_changes(spark: SparkSession, tables_dir: str, before: dt.datetime = dt.datetime(2026, 6, 1),
                  after: dt.datetime = AS_OF) -> DataFrame:
    """Facilities whose lead score differs between two dates, and which bids and permits made the difference.

    Entities are built once and scored as of both dates. A facility has the score of its best tank.
    """
    ents = stored(with_base_distance(build_universe(spark, tables_dir))
                        .withColumn("distance_miles", F.col("distance_mi")))
    points = checkpointed(points_of(ents))
    feeds = {name: table(spark, tables_dir, name) for name in ("bids", "bid_sites", "permits")}

    def scored(as_of: dt.datetime, name: str) -> DataFrame:
        rows = score_rows(ents.join(openings(points, ents, feeds, as_of), "facility_id", "left"))
        flags = [F.coalesce(F.first(flag), F.lit(False)).alias(flag) for flag in OPENINGS.values()]
        return rows.groupBy("facility_id").agg(F.struct(F.max(F.struct("score", "tier")).alias("best"), *flags).alias(name))

    both = scored(before, "old").join(scored(after, "new"), "facility_id")

    def only(here: str, there: str) -> Column:
        return F.concat_ws(",", *[F.when(F.col(f"{here}.{flag}") & ~F.col(f"{there}.{flag}"), code)
                                  for code, flag in OPENINGS.items()])

    return both.filter("old.best.score <> new.best.score").select(
        "facility_id", F.col("old.best.score").alias("score_before"), F.col("new.best.score").alias("score_after"),
        F.col("old.best.tier").alias("tier_before"), F.col("new.best.tier").alias("tier_after"),
        only("new", "old").alias("gained"), only("old", "new").alias("lost"))


DEPOT_RADIUS_M = 200.0


def enriched_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Built entities with every fact the dormant scoring rules read.

    * ``fleet_size``: the largest motor-carrier fleet found at the tank row's
      name and address;
    * ``generator_flag``: a diesel generator at the same address and city;
    * ``depot_flag``: a bus depot, rail yard or truck terminal map feature
      within 200 m of the entity's point (a grid radius join);
    * ``permit_recent``: a recent tank or generator permit at the facility;
    * ``multi_site``: the facility's brand is at another entity within 25 miles;
    * ``distance_miles``: true miles from the base point.

    The entities are built once.
    """
    from ..operators.matching import address_key, radius_pairs
    from .opportunities import carrier_enrichment, multi_site_brands, permit_entity_match
    from .sources import ingest_generators, ingest_map_features

    ents = stored(with_base_distance(build_universe(spark, tables_dir)))
    fleets = carrier_enrichment(spark, tables_dir, ents).select("tank_row", "fleet_size")
    gens = (ingest_generators(spark, tables_dir)
            .select(address_key(F.col("address")).alias("_ak"), address_key(F.col("city")).alias("_ck"))
            .filter(F.col("_ak").isNotNull() & F.col("_ck").isNotNull()).distinct()
            .withColumn("generator_flag", F.lit(True)))
    feats = ingest_map_features(spark, tables_dir).select(
        F.col("osm_id"), F.col("lat").alias("f_lat"), F.col("lon").alias("f_lon"))
    located = ents.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "tank_row", F.col("latitude").alias("e_lat"), F.col("longitude").alias("e_lon"))
    depots = (radius_pairs(located, feats, DEPOT_RADIUS_M, ("e_lat", "e_lon"), ("f_lat", "f_lon"))
              .select("tank_row").distinct().withColumn("depot_flag", F.lit(True)))
    permits = permit_entity_match(spark, tables_dir, tanks=ents).select("facility_id", "permit_recent")
    multi = multi_site_brands(spark, tables_dir, points=points_of(ents)).select(
        F.col("entity_id").alias("facility_id"), F.lit(True).alias("multi_site"))
    out = (ents.withColumns({"_ak": address_key(F.col("address")), "_ck": address_key(F.col("city"))})
           .join(fleets, "tank_row", "left")
           .join(gens, ["_ak", "_ck"], "left")
           .join(depots, "tank_row", "left")
           .join(permits, "facility_id", "left")
           .join(multi, "facility_id", "left")
           .drop("_ak", "_ck"))
    flags = {c: F.coalesce(F.col(c), F.lit(False))
             for c in ("generator_flag", "depot_flag", "permit_recent", "multi_site")}
    return out.withColumns({**flags, "distance_miles": F.col("distance_mi")})


def enriched_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores with every enrichment attached, so fleet, generator, depot, permit,
    multi-site and distance rules fire where their facts hold."""
    scored = score_rows(enriched_entities(spark, tables_dir))
    return scored.select("tank_row", F.col("facility_id").alias("entity_id"), "fleet_size", "generator_flag",
                         "depot_flag", "permit_recent", "multi_site", "distance_mi", *SCORE_OUTPUT)
