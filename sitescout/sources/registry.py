"""Conform landed source tables into typed canonical tables.

Each ``conform_*`` function takes a DataFrame whose columns carry the landed
headers (any case or spelling the header rules accept), resolves the headers
once on the schema, and returns one lazy ``select``/``filter``: no shuffle,
so the work is a single scan however large the input is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import presets as P
from ..functions import classify as C
from ..functions.text import (
    blank_or_one_of, clean_capacity, industry_code, is_blank, lenient_double, lenient_int, match_key,
    split_address, strip,
)

TANK_COLUMNS = (
    "tank_row", "facility_id", "facility_name", "address", "city", "state", "zip", "county",
    "product_code", "capacity_gal", "status_code", "is_diesel_like", "is_active_like",
    "capacity_bucket",
)


class EmptyInput(ValueError):
    """Raised when a source that must have rows has none."""


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Raise :class:`EmptyInput` when ``df`` has no rows (one small job: the first row only).

    Jobs that store a conformed source call this before writing; lazy queries
    over the same source simply return no rows.
    """
    if df.isEmpty():
        raise EmptyInput(f"{what}: input has no rows")
    return df


def _columns(df: DataFrame) -> list[str]:
    return list(df.columns)


DIRECTORY_COLUMNS = (
    "listing_id", "business_name", "address", "city", "state", "zip", "county", "naics_code",
    "naics_title", "sector_primary", "sector_confidence", "subsector_notes", "latitude",
    "longitude", "source",
)


PLACE_COLUMNS = (
    "source_file", "line_no", "place_name", "address", "city", "state", "zip", "latitude",
    "longitude", "categories", "name_key",
)


CARRIER_COLUMNS = (
    "dot_number", "legal_name", "dba_name", "phone", "address", "city", "state", "zip",
    "power_units", "drivers", "status", "hazmat_flag", "source",
)


GENERATOR_COLUMNS = (
    "generator_key", "plant_name", "address", "city", "state", "zip", "fuel_type",
    "nameplate_mw", "generator_flag", "source",
)


MAP_FEATURE_COLUMNS = (
    "osm_id", "osm_type", "name", "address", "lat", "lon", "depot_flag", "yard_flag",
    "terminal_flag", "source",
)


def _tag_map(tags):
    return F.map_from_entries(tags)


def map_point(df: DataFrame) -> DataFrame:
    """Add the element's point: centre when present, else its own coordinates."""
    has_center = F.col("center").isNotNull() & F.col("center.lat").isNotNull() & \
        F.col("center.lon").isNotNull()
    return df.withColumns({
        "p_lat": F.when(has_center, F.col("center.lat")).otherwise(F.col("lat")),
        "p_lon": F.when(has_center, F.col("center.lon")).otherwise(F.col("lon")),
    })


def conform_map_features(elements: DataFrame) -> DataFrame:
    """Map elements to depot, yard and terminal features with point, name and address."""
    e = map_point(elements).withColumn("t", _tag_map(F.col("tags")))

    def tag(k: str):
        return F.try_element_at(F.col("t"), F.lit(k))

    depot = tag("amenity").eqNullSafe("bus_station") | tag("public_transport").eqNullSafe("stop_position")
    yard = tag("railway").eqNullSafe("yard") | tag("landuse").eqNullSafe("industrial")
    terminal = (tag("aeroway").eqNullSafe("apron") | tag("man_made").eqNullSafe("works")
                | (tag("amenity").eqNullSafe("parking") & tag("hgv").eqNullSafe("yes")))
    full = tag("addr:full")
    address = F.when(full.isNotNull() & (full != ""), full).otherwise(
        F.concat(F.coalesce(tag("addr:street"), F.lit("")), F.lit(", "),
                 F.coalesce(tag("addr:city"), F.lit(""))))
    out = e.select(
        "osm_id", "osm_type",
        F.coalesce(tag("name"), tag("operator"), F.lit("Unknown")).alias("name"),
        address.alias("address"),
        F.col("p_lat").alias("lat"), F.col("p_lon").alias("lon"),
        depot.alias("depot_flag"), yard.alias("yard_flag"), terminal.alias("terminal_flag"),
        F.lit("osm").alias("source"),
    )
    return out.filter((F.col("depot_flag") | F.col("yard_flag") | F.col("terminal_flag"))
                      & F.col("lat").isNotNull() & F.col("lon").isNotNull())


def map_feature_region(elements: DataFrame, box=P.SERVICE_BOX) -> DataFrame:
    """Elements of the wanted kinds whose point lies inside the box (bounds included)."""
    e = map_point(elements).withColumn("t", _tag_map(F.col("tags")))

    def tag(k: str):
        return F.try_element_at(F.col("t"), F.lit(k))

    node = (F.col("osm_type") == "node") & (
        tag("amenity").eqNullSafe("bus_station") | tag("public_transport").eqNullSafe("stop_position")
        | (tag("amenity").eqNullSafe("parking") & tag("hgv").eqNullSafe("yes")))
    way = (F.col("osm_type") == "way") & (
        tag("railway").eqNullSafe("yard") | tag("landuse").eqNullSafe("industrial")
        | tag("aeroway").eqNullSafe("apron") | tag("man_made").eqNullSafe("works"))
    relation = (F.col("osm_type") == "relation") & tag("landuse").eqNullSafe("industrial")
    inside = (F.col("p_lat").between(box["lat_min"], box["lat_max"])
              & F.col("p_lon").between(box["lon_min"], box["lon_max"]))
    return (e.filter(inside & (node | way | relation))
            .select("osm_id", "osm_type", F.col("p_lat").alias("lat"), F.col("p_lon").alias("lon")))
