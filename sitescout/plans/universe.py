"""The entity build: conformed tanks, geocoding, sector and place matching.

``build_universe`` is the hub of the other jobs: one row per kept tank row,
with geocoded coordinates, the sector of the best nearby directory listing and
the nearest same-name scraped place (which fills missing coordinates).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import presets as P
from ..operators import dedupe as D
from ..operators import geocode as G
from ..operators import matching as M
from ..session import checkpointed
from ..sources.registry import (
    DIRECTORY_COLUMNS, PLACE_COLUMNS, TANK_COLUMNS, conform_directory, conform_places,
    conform_tanks,
)
from . import sql_parts as SQ
from .common import table

ENTITY_COLUMNS = (
    *TANK_COLUMNS, "latitude", "longitude", "distance_mi", "sector_primary", "sector_confidence",
    "naics_code", "maps_category", "maps_source_file", "source",
)


@dataclass(frozen=True)
class BuildOptions:
    """What a build covers and in which order it works.

    ``counties`` is the service area. ``geocode_budget`` ends geocoding after so
    many provider answers. ``skip`` names sources to leave out: listings, places,
    generators, map_features. ``place_first`` lets coordinates found in places take part in sector
    matching; ``normalize`` adds address keys; ``dedupe`` keeps the most complete row of each name cluster.
    """

    counties: tuple[str, ...] = P.SERVICE_COUNTIES
    geocode_budget: int | None = None
    skip: frozenset[str] = frozenset()
    place_first: bool = False
    normalize: bool = False
    dedupe: bool = False


#: A build for a wider area in which every site counts once.
WIDER_AREA = BuildOptions(counties=(*P.SERVICE_COUNTIES, "Lehigh", "Berks", "Camden", "New Castle"),
                          skip=frozenset({"generators", "map_features"}), place_first=True, normalize=True, dedupe=True)


def tank_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed tank rows of the service area, with the stripped second address line."""
    return conform_tanks(table(spark, tables_dir, "tanks"))


def ingest_tanks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned, classified tank entities of the service area, one per kept registry row."""
    return tank_rows(spark, tables_dir).select(*TANK_COLUMNS)


def geocoded_tanks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tank rows with their geocoder query text, hash, coordinates and status."""
    rows = G.with_geocode_address(tank_rows(spark, tables_dir))
    out, _ = G.geocode(rows, table(spark, tables_dir, "address_points"))
    return out


def geocode_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinates and confidence of each kept tank row from the geocoder answers."""
    return geocoded_tanks(spark, tables_dir).select(
        "tank_row", "geocode_address", "address_hash", "latitude", "longitude", "geocode_status")


def geocode_budget(spark: SparkSession, tables_dir: str, limit: int = 500) -> DataFrame:
    """Geocoding in priority order until ``limit`` provider answers are spent."""
    rows = G.geocode_budget(geocoded_tanks(spark, tables_dir), limit)
    return rows.select("tank_row", "latitude", "longitude", "geocode_status")


def ingest_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed business listings with industry code, sector and coordinates."""
    return conform_directory(table(spark, tables_dir, "business_listings")).select(*DIRECTORY_COLUMNS)


def classify_sector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sector, confidence and note of each listing from its industry code and title."""
    return ingest_directory(spark, tables_dir).select(
        "listing_id", "naics_code", "sector_primary", "sector_confidence", "subsector_notes")


def ingest_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed places with parsed address parts and a name match key."""
    return conform_places(table(spark, tables_dir, "places")).select(*PLACE_COLUMNS)


def located_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept tank rows with their geocoded coordinates (null when unanswered)."""
    return geocoded_tanks(spark, tables_dir).select(
        *TANK_COLUMNS, "latitude", "longitude")


def sector_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tank row: the sector of the best similar-named listing within 150 m."""
    out = M.attach_sector(M.with_name_key(located_entities(spark, tables_dir)), ingest_directory(spark, tables_dir))
    return out.select("tank_row", "sector_primary", "sector_confidence", "naics_code", "listing_id")


def place_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tank row: the nearest same-name place, filling missing coordinates."""
    out = M.attach_place(M.with_name_key(located_entities(spark, tables_dir)), ingest_places(spark, tables_dir))
    return out.select("tank_row", "maps_category", "maps_source_file", "latitude", "longitude")


def build_entities(tanks: DataFrame, listings: DataFrame, places: DataFrame,
                   place_first: bool = False, normalize: bool = False,
                   dedupe: bool = False) -> DataFrame:
    """Geocoded tank rows to enriched entities.

    By default sector matching runs on the geocoded points and place matching
    runs after it, filling coordinates that are still missing, so a point
    found only by place matching does not take part in sector matching.
    Options: ``place_first`` fills coordinates from places before sector
    matching; ``normalize`` adds ``normalized_address`` and ``street_key``;
    ``dedupe`` keeps one most-complete row per name cluster (rows without
    coordinates pass through).
    """
    # Each step below reads the tanks, whose cleaning and geocoding cost more than to store them.
    tanks = M.with_name_key(tanks)
    if place_first:
        enriched = M.attach_sector(M.attach_place(tanks, places), listings)
    else:
        enriched = M.attach_place(M.attach_sector(tanks, listings), places)
    out = enriched.select(
        *TANK_COLUMNS, "latitude", "longitude",
        F.lit(None).cast("double").alias("distance_mi"),
        "sector_primary", "sector_confidence", "naics_code", "maps_category", "maps_source_file",
        F.lit("pa_tanks").alias("source"))
    if dedupe:
        blocked = checkpointed(D.geohash_block(out))
        facts = ["sector_primary", "sector_confidence", "naics_code", "maps_category", "maps_source_file"]
        kept = D.dedupe_entities(blocked, D.name_clusters(blocked), [*TANK_COLUMNS, "latitude", "longitude", *facts])
        out = kept.select(*out.columns)
    if normalize:
        out = D.normalize_entities(out)
    return out


def build_with_options(spark: SparkSession, tables_dir: str, options: BuildOptions = WIDER_AREA) -> DataFrame:
    """Entities of a build with its own service area, sources, match order and deduplication."""
    tanks = G.with_geocode_address(conform_tanks(table(spark, tables_dir, "tanks"), counties=options.counties))
    located, _ = G.geocode(tanks, table(spark, tables_dir, "address_points"))
    located = G.geocode_budget(located, options.geocode_budget)
    listings, places = ingest_directory(spark, tables_dir), ingest_places(spark, tables_dir)
    built = build_entities(
        located.select(*TANK_COLUMNS, "latitude", "longitude"), listings.limit(0) if "listings" in options.skip else listings,
        places.limit(0) if "places" in options.skip else places, options.place_first, options.normalize, options.dedupe)
    keys = ("normalized_address", "street_key") if options.normalize else ()
    return built.select("tank_row", "facility_id", "county", "latitude", "longitude", "sector_primary", "sector_confidence",
                        "naics_code", "maps_category", "maps_source_file", *keys)


def build_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched tank entity table: one row per kept tank row."""
    return build_entities(located_entities(spark, tables_dir),
                          ingest_directory(spark, tables_dir),
                          ingest_places(spark, tables_dir))


def entity_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located entities as points, one per facility id (its lowest tank row speaks)."""
    return D.entity_points(build_universe(spark, tables_dir))


def normalize_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A normalised full address and a street match key per tank row."""
    return D.normalize_entities(ingest_tanks(spark, tables_dir)).select(
        "tank_row", "normalized_address", "street_key")


def geohash_block(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision-7 geohash of each located tank row."""
    located = located_entities(spark, tables_dir).filter(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return D.geohash_block(located).select("tank_row", "geohash")


def name_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greedy name clusters of located tank rows within each geohash cell."""
    return D.name_clusters(checkpointed(D.geohash_block(located_entities(spark, tables_dir)).select(
        "tank_row", "geohash", "facility_name")))


def dedupe_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One most-complete tank row per name cluster; unlocated rows pass through."""
    blocked = checkpointed(D.geohash_block(located_entities(spark, tables_dir)))
    clusters = D.name_clusters(blocked)
    kept = D.dedupe_entities(blocked, clusters, [*TANK_COLUMNS, "latitude", "longitude"])
    return kept.select("tank_row", "facility_id", "geohash", "cluster_id")


# Reference SQL (DuckDB over the landed tables) of the jobs above.
INGEST_TANKS_SQL = f"WITH {SQ.TANKS_CTE} SELECT {SQ.TANK_COLUMNS_SQL} FROM tank_rows"
GEOCODE_ADDRESSES_SQL = (f"WITH {SQ.TANKS_CTE} SELECT tank_row, geocode_address, address_hash, latitude, "
                         "longitude, geocode_status FROM geocoded")
INGEST_DIRECTORY_SQL = f"WITH {SQ.DIRECTORY_CTE} SELECT * FROM directory"
CLASSIFY_SECTOR_SQL = (f"WITH {SQ.DIRECTORY_CTE} SELECT listing_id, naics_code, sector_primary, "
                       "sector_confidence, subsector_notes FROM directory")
INGEST_PLACES_SQL = (f"WITH {SQ.PLACES_CTE} SELECT source_file, line_no, place_name, address, city, state, "
                     "zip, latitude, longitude, categories, name_key FROM place_rows")
SECTOR_MATCH_SQL = (f"WITH {SQ.UNIVERSE_CTE} SELECT tank_row, sector_primary, sector_confidence, "
                    "naics_code, listing_id FROM universe")
PLACE_MATCH_SQL = (f"WITH {SQ.UNIVERSE_CTE} SELECT tank_row, maps_category, maps_source_file, "
                   "coalesce(geo_lat, latitude) AS latitude, coalesce(geo_lon, longitude) AS longitude FROM universe")
BUILD_UNIVERSE_SQL = (f"WITH {SQ.UNIVERSE_CTE} SELECT {SQ.TANK_COLUMNS_SQL}, latitude, longitude, distance_mi, "
                      "sector_primary, sector_confidence, naics_code, maps_category, maps_source_file, source "
                      "FROM universe")
ENTITY_POINTS_SQL = (f"WITH {SQ.UNIVERSE_CTE} SELECT facility_id AS entity_id, latitude, longitude, facility_name "
                     "FROM (SELECT *, row_number() OVER (PARTITION BY facility_id ORDER BY tank_row) AS rn "
                     "FROM universe WHERE latitude IS NOT NULL AND longitude IS NOT NULL) WHERE rn = 1")
NORMALIZE_ENTITIES_SQL = (
    f"WITH {SQ.TANKS_CTE}, n AS (SELECT tank_row, concat_ws(', ', NULLIF(address, ''), NULLIF(city, ''), "
    "NULLIF(state, ''), NULLIF(zip, ''), 'USA') AS normalized_address FROM tank_rows) "
    f"SELECT tank_row, normalized_address, {SQ.match_key('normalized_address')} AS street_key FROM n")
GEOCODE_BUDGET_SQL = (
    f"WITH {SQ.TANKS_CTE}, o AS (SELECT *, row_number() OVER (ORDER BY is_diesel_like DESC, coalesce(capacity_gal, 0) "
    "DESC, upper(coalesce(facility_name, '')) DESC, tank_row) AS pos FROM geocoded), "
    "f AS (SELECT *, CASE WHEN geocode_status <> 'no_results' AND pos = min(pos) OVER (PARTITION BY geocode_address, "
    "geocode_status <> 'no_results') THEN 1 ELSE 0 END AS pays FROM o), "
    "c AS (SELECT *, sum(pays) OVER (ORDER BY pos ROWS UNBOUNDED PRECEDING) AS spent FROM f), "
    "cut AS (SELECT min(pos) AS cut_pos FROM c WHERE spent >= 500) "
    "SELECT tank_row, CASE WHEN cut_pos IS NULL OR pos <= cut_pos THEN latitude END AS latitude, "
    "CASE WHEN cut_pos IS NULL OR pos <= cut_pos THEN longitude END AS longitude, "
    "CASE WHEN cut_pos IS NULL OR pos <= cut_pos THEN geocode_status ELSE 'skipped' END AS geocode_status "
    "FROM c, cut")
GEOHASH_BLOCK_SQL = (
    f"WITH {SQ.TANKS_CTE}, xy AS (SELECT tank_row, least(greatest(floor((longitude + 180.0) / 360.0 * 262144)::BIGINT, 0), "
    "262143) AS x, least(greatest(floor((latitude + 90.0) / 180.0 * 131072)::BIGINT, 0), 131071) AS y FROM geocoded "
    "WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180), "
    "code AS (SELECT tank_row, list_reduce(range(35), lambda acc, k: acc * 2 + CASE WHEN k % 2 = 0 "
    "THEN (x >> (17 - k // 2)) & 1 ELSE (y >> (16 - (k - 1) // 2)) & 1 END, 0::BIGINT) AS c FROM xy) "
    "SELECT tank_row, array_to_string(list_transform(range(7), lambda i: substr('0123456789bcdefghjkmnpqrstuvwxyz', "
    "((c >> (5 * (6 - i))) & 31)::INTEGER + 1, 1)), '') AS geohash FROM code")
