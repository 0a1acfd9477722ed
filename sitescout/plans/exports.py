"""BI export jobs: entity fact, star-schema extracts, Tier A points and GeoJSON, opportunities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import exports as X
from ..operators import leads as L
from ..operators.opportunities import first_landed
from ..operators.signals import match_signals
from ..session import stored
from . import sql_parts as SQ
from .common import AS_OF, table
from .scores import scored_entities, with_base_distance

GEOJSON_PROPERTIES = ("facility_id", "facility_name", "address", "city", "state", "score", "tier",
                      "reason_text")


def entity_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The BI entity extract with sector signal and true distance from base."""
    from .universe import build_universe

    ents = stored(with_base_distance(build_universe(spark, tables_dir)))
    return X.entity_fact(ents, L.sector_of_entities(match_signals(ents)))


def export_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The score extract of the star schema (one row per stored entity score)."""
    scored = scored_entities(spark, tables_dir).withColumnRenamed("facility_id", "entity_id")
    return X.score_extract(scored)


def tier_a_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located Tier A entities with score, band, sector and distance for mapping."""
    return X.tier_a_points(with_base_distance(scored_entities(spark, tables_dir)))


def export_tier_a_geojson(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GeoJSON Point features of located Tier A entities, one per row."""
    rows = scored_entities(spark, tables_dir).filter(
        (F.col("tier") == "Tier A") & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return rows.select("tank_row", X.point_feature(F.col("latitude"), F.col("longitude"),
                                                   list(GEOJSON_PROPERTIES)).alias("feature"))


def export_opportunities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct permits and bids, each as its first landed row."""
    permits = first_landed(table(spark, tables_dir, "permits"), "permit_id").select(
        F.lit("permit").alias("kind"), F.col("permit_id").alias("id"), "landed_at")
    bids = first_landed(table(spark, tables_dir, "bids"), "bid_id").select(
        F.lit("bid").alias("kind"), F.col("bid_id").alias("id"), "landed_at")
    return permits.unionByName(bids)


EXPORT_OPPORTUNITIES_SQL = (f"WITH {SQ.opportunities_cte(AS_OF)} SELECT 'permit' AS kind, permit_id AS id, landed_at "
                            "FROM permits_first UNION ALL SELECT 'bid', bid_id, landed_at FROM bids_first")
ENTITY_FACT_SQL = (
    f"WITH {SQ.SIGNALS_CTE} SELECT u.tank_row, u.facility_id AS entity_id, u.facility_name, u.address, u.city, u.state, "
    "u.zip, u.county, u.latitude, u.longitude, coalesce(g.sector, '') AS sector_primary, "
    f"coalesce(u.sector_confidence, 0)::INTEGER AS sector_confidence, {SQ.base_miles('u.latitude', 'u.longitude')} "
    "AS distance_mi FROM universe u LEFT JOIN sector_sig g USING (facility_id)")
EXPORT_STAR_SCHEMA_SQL = (
    f"WITH {SQ.SCORED_CTE} SELECT facility_id AS entity_id, score, tier AS band, reason_text AS reasons_str, "
    "reason_codes AS reasons_codes FROM (SELECT *, row_number() OVER (PARTITION BY facility_id ORDER BY score DESC, "
    "tank_row) AS rn FROM scored) WHERE rn = 1")
TIER_A_POINTS_SQL = (
    f"WITH {SQ.SCORED_CTE} SELECT tank_row, latitude, longitude, facility_name, county, score, tier AS band, "
    f"coalesce(sector_primary, '') AS sector_primary, {SQ.base_miles('latitude', 'longitude')} AS distance_mi "
    "FROM scored WHERE tier = 'Tier A' AND latitude IS NOT NULL AND longitude IS NOT NULL")
EXPORT_TIER_A_GEOJSON_SQL = (
    f"WITH {SQ.SCORED_CTE} SELECT tank_row, to_json(struct_pack(type := 'Feature', geometry := struct_pack("
    "type := 'Point', coordinates := [longitude, latitude]), properties := struct_pack(facility_id := facility_id, "
    "facility_name := facility_name, address := address, city := city, state := state, score := score, tier := tier, "
    "reason_text := reason_text)))::VARCHAR AS feature FROM scored WHERE tier = 'Tier A' AND latitude IS NOT NULL "
    "AND longitude IS NOT NULL")
