"""Quality-report jobs over a build and its scores."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession

from ..functions.text import NUMBER
from ..operators import quality as Q
from ..operators.opportunities import feed_date
from ..session import stored
from . import sql_parts as SQ
from .common import optional_table
from .scores import scored_entities
from .universe import build_universe, ingest_tanks


def county_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per county: built entities and the shares that are diesel, active, geocoded, matched."""
    return Q.county_coverage(build_universe(spark, tables_dir))


def product_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product codes against the diesel flag, with an 'All' margin row."""
    return Q.product_crosstab(ingest_tanks(spark, tables_dir))


def status_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status codes against the active flag, with an 'All' margin row."""
    return Q.status_crosstab(ingest_tanks(spark, tables_dir))


def sector_composition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sector: scored entities, their share of all entities and their mean score."""
    return Q.sector_composition(scored_entities(spark, tables_dir))


def qa_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline counts of a scored build as (metric, value) rows."""
    return Q.qa_summary(scored_entities(spark, tables_dir))


def qa_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage, crosstabs, sector composition and summary as one sectioned table."""
    # Every section reads the same rows: they are built once.
    scored = stored(scored_entities(spark, tables_dir))
    return Q.qa_report(Q.county_coverage(scored), Q.product_crosstab(scored), Q.status_crosstab(scored),
                       Q.sector_composition(scored), Q.qa_summary(scored))


def _has_digit(text: Column) -> Column:
    return text.rlike("[0-9]")


def _is_number(text: Column) -> Column:
    return text.rlike(NUMBER)


def _is_date(text: Column) -> Column:
    return feed_date(text).isNotNull()


#: The landed columns that ingest reads as a number, code or date, and what it can read.
READABLE = {
    "tanks": {"capacity": _has_digit},
    "business_listings": {"naics": _has_digit, "lat": _is_number, "lon": _is_number},
    "places": {"organizationlatitude": _is_number, "organizationlongitude": _is_number},
    "carriers": {"power_units": _is_number, "drivers": _is_number},
    "generators": {"nameplate_mw": _is_number},
    "permits": {"issue_date": _is_date},
    "bids": {"due_date": _is_date},
}


def unread_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts that ingest turns into nulls because it can't read them, by table and column, with how common they are."""
    return reduce(DataFrame.unionByName, [
        Q.unread_values(optional_table(spark, tables_dir, name, ", ".join(f"{c} string" for c in columns)), name, columns)
        for name, columns in READABLE.items()])


def preview(spark: SparkSession, tables_dir: str, rows: int = 1000) -> DataFrame:
    """The first ``rows`` built entities in source (tank row) order."""
    ents = build_universe(spark, tables_dir)
    return (ents.orderBy("tank_row").limit(rows)
            .select("tank_row", "facility_id", "facility_name", "capacity_bucket", "latitude",
                    "longitude", "sector_primary"))



def _pct(x: str) -> str:
    return f"round_even(100.0 * {x} / total_sites, 1)"


COUNTY_COVERAGE_SQL = (
    f"WITH {SQ.UNIVERSE_CTE}, g AS (SELECT county, count(*) AS total_sites, "
    "count(*) FILTER (WHERE is_diesel_like) AS diesel, count(*) FILTER (WHERE is_active_like) AS active, "
    "count(*) FILTER (WHERE latitude IS NOT NULL) AS geocoded, "
    "count(*) FILTER (WHERE sector_primary IS NOT NULL) AS with_sector FROM universe WHERE county IS NOT NULL "
    "GROUP BY county) SELECT county, total_sites, diesel, " + _pct("diesel") + " AS diesel_pct, active, "
    + _pct("active") + " AS active_pct, geocoded, " + _pct("geocoded") + " AS geocoded_pct, with_sector, "
    + _pct("with_sector") + " AS with_sector_pct FROM g")


def _crosstab_sql(code: str, flag: str, no: str, yes: str) -> str:
    return (f"WITH {SQ.TANKS_CTE}, r AS (SELECT {code} AS code, {flag} AS f FROM tank_rows WHERE {code} IS NOT NULL), "
            f"g AS (SELECT code, count(*) FILTER (WHERE NOT f) AS n0, count(*) FILTER (WHERE f) AS n1 FROM r GROUP BY code "
            f"UNION ALL SELECT 'All', count(*) FILTER (WHERE NOT f), count(*) FILTER (WHERE f) FROM r) "
            f"SELECT code AS {code}, n0 AS {no}, n1 AS {yes}, n0 + n1 AS \"all\" FROM g")


PRODUCT_CROSSTAB_SQL = _crosstab_sql("product_code", "is_diesel_like", "not_diesel", "diesel")
STATUS_CROSSTAB_SQL = _crosstab_sql("status_code", "is_active_like", "not_active", "active")
SECTOR_COMPOSITION_SQL = (
    f"WITH {SQ.SCORED_CTE} SELECT sector_primary, count(*) AS count, "
    "round_even(100.0 * count(*) / (SELECT count(*) FROM scored), 1) AS pct_of_total, "
    "round_even(avg(score), 1) AS avg_score FROM scored WHERE sector_primary IS NOT NULL GROUP BY sector_primary")
QA_SUMMARY_SQL = (
    f"WITH {SQ.SCORED_CTE} SELECT 'total_entities' AS metric, count(*)::BIGINT AS value FROM scored "
    "UNION ALL SELECT 'diesel_like', count(*) FILTER (WHERE is_diesel_like) FROM scored "
    "UNION ALL SELECT 'active_like', count(*) FILTER (WHERE is_active_like) FROM scored "
    "UNION ALL SELECT 'geocoded', count(*) FILTER (WHERE latitude IS NOT NULL) FROM scored "
    "UNION ALL SELECT 'with_sector', count(*) FILTER (WHERE sector_primary IS NOT NULL) FROM scored "
    "UNION ALL SELECT 'tier_a', count(*) FILTER (WHERE tier = 'Tier A') FROM scored "
    "UNION ALL SELECT 'tier_b', count(*) FILTER (WHERE tier = 'Tier B') FROM scored "
    "UNION ALL SELECT 'tier_c', count(*) FILTER (WHERE tier = 'Tier C') FROM scored "
    "UNION ALL SELECT 'park', count(*) FILTER (WHERE tier = 'Park') FROM scored")
PREVIEW_SQL = (f"WITH {SQ.UNIVERSE_CTE} SELECT tank_row, facility_id, facility_name, capacity_bucket, latitude, "
               "longitude, sector_primary FROM universe ORDER BY tank_row LIMIT 1000")


def _section_sql(section: str, body: str, key: str, metrics: list[str]) -> str:
    parts = [f"SELECT {SQ.q(section)} AS section, {key}::VARCHAR AS key, {SQ.q(m.strip(chr(34)))} AS metric, "
             f"{m}::DOUBLE AS value FROM ({body})" for m in metrics]
    return " UNION ALL ".join(parts)


_COVERAGE_COLUMNS = ["total_sites", "diesel", "diesel_pct", "active", "active_pct", "geocoded", "geocoded_pct",
                     "with_sector", "with_sector_pct"]
QA_REPORT_SQL = (
    f"WITH {SQ.SCORED_CTE}, "
    "cov AS (SELECT county, count(*) AS total_sites, count(*) FILTER (WHERE is_diesel_like) AS diesel, "
    "count(*) FILTER (WHERE is_active_like) AS active, count(*) FILTER (WHERE latitude IS NOT NULL) AS geocoded, "
    "count(*) FILTER (WHERE sector_primary IS NOT NULL) AS with_sector FROM universe WHERE county IS NOT NULL "
    "GROUP BY county), "
    "cov2 AS (SELECT county, total_sites, diesel, " + _pct("diesel") + " AS diesel_pct, active, " + _pct("active")
    + " AS active_pct, geocoded, " + _pct("geocoded") + " AS geocoded_pct, with_sector, " + _pct("with_sector")
    + " AS with_sector_pct FROM cov), "
    "prod AS (SELECT coalesce(product_code, 'All') AS product_code, n0 AS not_diesel, n1 AS diesel, n0 + n1 AS \"all\" "
    "FROM (SELECT product_code, count(*) FILTER (WHERE NOT is_diesel_like) AS n0, count(*) FILTER (WHERE is_diesel_like) "
    "AS n1 FROM universe WHERE product_code IS NOT NULL GROUP BY ROLLUP (product_code))), "
    "stat AS (SELECT coalesce(status_code, 'All') AS status_code, n0 AS not_active, n1 AS active, n0 + n1 AS \"all\" "
    "FROM (SELECT status_code, count(*) FILTER (WHERE NOT is_active_like) AS n0, count(*) FILTER (WHERE is_active_like) "
    "AS n1 FROM universe WHERE status_code IS NOT NULL GROUP BY ROLLUP (status_code))), "
    "sect AS (SELECT sector_primary, count(*) AS count, round_even(100.0 * count(*) / (SELECT count(*) FROM scored), 1) "
    "AS pct_of_total, round_even(avg(score), 1) AS avg_score FROM scored WHERE sector_primary IS NOT NULL "
    "GROUP BY sector_primary), "
    "summ AS (" + QA_SUMMARY_SQL.split(f"WITH {SQ.SCORED_CTE} ", 1)[1] + ") "
    + _section_sql("county_coverage", "SELECT * FROM cov2", "county", _COVERAGE_COLUMNS)
    + " UNION ALL " + _section_sql("product_crosstab", "SELECT * FROM prod", "product_code",
                                   ["not_diesel", "diesel", '"all"'])
    + " UNION ALL " + _section_sql("status_crosstab", "SELECT * FROM stat", "status_code",
                                   ["not_active", "active", '"all"'])
    + " UNION ALL " + _section_sql("sector_composition", "SELECT * FROM sect", "sector_primary",
                                   ["count", "pct_of_total", "avg_score"])
    + " UNION ALL SELECT 'summary', metric, 'value', value::DOUBLE FROM summ")
