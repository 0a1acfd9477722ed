"""Signal jobs: tank, match and presence facts, their pivot and the build summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import quality as Q
from ..operators import signals as S
from ..session import stored
from ..sources.registry import conform_generators, conform_map_features
from . import sql_parts as SQ
from .common import table
from .universe import build_universe, ingest_directory, ingest_tanks


def tank_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """diesel_like, active_like and capacity_bucket signals per facility."""
    return S.tank_signals(ingest_tanks(spark, tables_dir))


def match_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A sector signal per sector match and a places signal per place match."""
    return S.match_signals(build_universe(spark, tables_dir))


def presence_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Presence signals of diesel generator plants and flagged map features."""
    gens = conform_generators(table(spark, tables_dir, "generators"), header_case="upper")
    feats = conform_map_features(table(spark, tables_dir, "map_elements"))
    return S.presence_signals(gens, feats)


def entity_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tank and match signals of the built entities."""
    ents = stored(build_universe(spark, tables_dir))
    return S.tank_signals(ents).unionByName(S.match_signals(ents))


def all_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every signal of a build: tank, match and presence signals."""
    return entity_signals(spark, tables_dir).unionByName(presence_signals(spark, tables_dir))


def entity_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each entity's tank and match signals pivoted into typed flag columns."""
    return S.entity_flags(entity_signals(spark, tables_dir))


def signal_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct signal types with their BI category."""
    return S.signal_dimension(all_signals(spark, tables_dir))


def build_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline counts of a build and its rows per capacity bucket."""
    return Q.build_summary(build_universe(spark, tables_dir), ingest_directory(spark, tables_dir))


TANK_SIGNALS_SQL = (f"WITH {SQ.TANKS_CTE}, ft AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY facility_id "
                    "ORDER BY tank_row) AS rn FROM tank_rows) WHERE rn = 1), s AS ("
                    "SELECT facility_id AS entity_id, 'diesel_like' AS signal_type, CASE WHEN is_diesel_like THEN 'true' "
                    "ELSE 'false' END AS signal_value, 'pa_tanks' AS source FROM ft UNION ALL SELECT facility_id, "
                    "'active_like', CASE WHEN is_active_like THEN 'true' ELSE 'false' END, 'pa_tanks' FROM ft UNION ALL "
                    "SELECT facility_id, 'capacity_bucket', capacity_bucket, 'pa_tanks' FROM ft WHERE capacity_bucket IS "
                    "NOT NULL) SELECT entity_id || '_' || signal_type AS signal_id, entity_id, signal_type, signal_value, "
                    "source FROM s")
MATCH_SIGNALS_SQL = (f"WITH {SQ.SIGNALS_CTE} SELECT entity_id || '_' || signal_type AS signal_id, entity_id, "
                     "signal_type, signal_value, source FROM match_sig")
ENTITY_FLAGS_SQL = (f"WITH {SQ.SIGNALS_CTE}, s AS (SELECT * FROM tank_sig UNION ALL SELECT * FROM match_sig) "
                    "SELECT entity_id, CASE max(CASE WHEN signal_type = 'diesel_like' THEN signal_value END) "
                    "WHEN 'true' THEN true WHEN 'false' THEN false END AS diesel_like, "
                    "CASE max(CASE WHEN signal_type = 'active_like' THEN signal_value END) WHEN 'true' THEN true "
                    "WHEN 'false' THEN false END AS active_like, "
                    "max(CASE WHEN signal_type = 'capacity_bucket' THEN signal_value END) AS capacity_bucket, "
                    "max(CASE WHEN signal_type = 'sector' THEN signal_value END) AS sector, "
                    "max(CASE WHEN signal_type = 'places' THEN signal_value END) AS places, "
                    "count(*)::INTEGER AS signal_count FROM s GROUP BY entity_id")
BUILD_SUMMARY_SQL = (f"WITH {SQ.UNIVERSE_CTE}, m AS (SELECT 'total' AS metric, count(*) AS value FROM universe "
                     "UNION ALL SELECT 'diesel_like', count(*) FILTER (WHERE is_diesel_like) FROM universe "
                     "UNION ALL SELECT 'active_like', count(*) FILTER (WHERE is_active_like) FROM universe "
                     "UNION ALL SELECT 'geocoded', count(*) FILTER (WHERE latitude IS NOT NULL) FROM universe "
                     "UNION ALL SELECT 'sector_matched', count(*) FILTER (WHERE sector_primary IS NOT NULL) FROM universe "
                     "UNION ALL SELECT 'directory_rows', count(*) FROM business_listings) "
                     "SELECT metric, value::BIGINT AS value, NULL::INTEGER AS rank FROM m UNION ALL "
                     "SELECT 'bucket:' || capacity_bucket, count(*)::BIGINT, (row_number() OVER (ORDER BY count(*) DESC, "
                     "capacity_bucket))::INTEGER FROM universe WHERE capacity_bucket IS NOT NULL GROUP BY capacity_bucket")
PRESENCE_SIGNALS_SQL = (
    f"WITH {SQ.GENERATORS_CTE}, {SQ.MAP_CTE}, s AS (SELECT DISTINCT plant_name AS entity_id, 'eia_gen' AS signal_type, "
    "'true' AS signal_value, 'eia' AS source FROM generators_typed WHERE plant_name IS NOT NULL UNION "
    "SELECT DISTINCT osm_id::VARCHAR, 'osm_depot', 'true', 'osm' FROM map_features WHERE (depot_flag OR yard_flag OR "
    "terminal_flag) AND lat IS NOT NULL AND lon IS NOT NULL) "
    "SELECT entity_id || '_' || signal_type AS signal_id, entity_id, signal_type, signal_value, source FROM s")
SIGNAL_DIMENSION_SQL = (
    f"WITH {SQ.SIGNALS_CTE}, {SQ.GENERATORS_CTE}, {SQ.MAP_CTE}, t AS (SELECT signal_type FROM tank_sig UNION "
    "SELECT signal_type FROM match_sig UNION SELECT 'eia_gen' FROM generators_typed WHERE plant_name IS NOT NULL "
    "UNION SELECT 'osm_depot' FROM map_features WHERE (depot_flag OR yard_flag OR terminal_flag) AND lat IS NOT NULL "
    "AND lon IS NOT NULL), d AS (SELECT * FROM t UNION ALL SELECT * FROM (VALUES ('sector'), ('tank'), ('status'), "
    "('fleet'), ('eia_gen'), ('osm_depot')) v(signal_type) WHERE NOT EXISTS (SELECT 1 FROM t)) "
    "SELECT signal_type, CASE WHEN signal_type IN ('sector', 'tank', 'status', 'fleet') THEN signal_type "
    "ELSE 'infrastructure' END AS category FROM d")
