"""One register of physical sites from the records of several sources.

Records become a site through links: a shared registry number, or the same address
and city with a similar name. Links chain, so a carrier may join a directory
listing to a tank that looks like neither. Equal records are grouped before
anything is compared: a number or a name at an address is one node of the link
graph, however many records have it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.classify import capacity_bucket
from ..functions.text import match_key
from ..session import checkpointed
from .components import components
from .matching import address_key, similar_names


def _node(kind: str, *parts: Column) -> Column:
    """A node of the link graph by the hash of its parts; null if one of them is null or empty."""
    known = F.forall(F.array(*parts), lambda part: F.coalesce(part != "", F.lit(False)))
    return F.when(known, F.md5(F.to_json(F.array(F.lit(kind), *parts))))


def site_register(records: DataFrame, threshold: float = 88.0) -> DataFrame:
    """Every record with the site that it belongs to.

    ``records`` has ``source``, ``record_id``, ``registry_no`` (null where the source has none), ``name``,
    ``address`` and ``city``. Two records are linked if their registry numbers are
    equal, or if they share address key and city and their name keys have a
    similarity of at least ``threshold``; null and empty values link nothing. A
    site goes by its smallest ``source:record_id``; ``records`` and ``sources``
    count what it joins. Rows that repeat count each time.
    """
    address, city, name = match_key(F.col("address")), address_key(F.col("city")), match_key(F.col("name"))
    keyed = records.select("source", "record_id", "registry_no", address.alias("address"), city.alias("city"),
                           name.alias("name"))
    keyed = checkpointed(keyed.select(
        "source", "record_id", "name",
        _node("place", F.col("address"), F.col("city")).alias("place"),
        _node("number", F.col("registry_no")).alias("by_number"),
        _node("name", F.col("name"), F.col("address"), F.col("city")).alias("by_name")))

    names = keyed.filter("by_name IS NOT NULL").select("by_name", "place", "name").distinct()
    alike = similar_names(names, "by_name", "place", "name", threshold).select(
        F.col("id_a").alias("a"), F.col("id_b").alias("b"))
    same_record = keyed.filter("by_name IS NOT NULL AND by_number IS NOT NULL").select(
        F.col("by_name").alias("a"), F.col("by_number").alias("b")).distinct()
    linked = components(alike.union(same_record)).withColumnRenamed("node", "_node")

    label = F.concat_ws(":", "source", "record_id")
    placed = (keyed.withColumn("_node", F.coalesce("by_number", "by_name", _node("record", label)))
              .join(linked, "_node", "left").withColumn("_site", F.coalesce("component", "_node")))
    sites = placed.groupBy("_site").agg(F.min(label).alias("site_id"), F.count(F.lit(1)).alias("records"),
                                        F.size(F.collect_set("source")).alias("sources"))
    return placed.join(sites, "_site").select("source", "record_id", "site_id", "records", "sources")


def site_evidence(records: DataFrame, register: DataFrame) -> DataFrame:
    """One row per site with all that its records say, in the columns that scoring reads.

    Besides the columns of :func:`site_register`, ``records`` has what only some sources
    know, null in the others: ``is_diesel_like``, ``is_active_like`` and ``capacity_gal`` of tanks,
    ``power_units`` of carriers, ``sector`` of listings (a struct of ``sector_confidence``,
    ``listing_id`` and ``sector_primary``) and ``generator_flag``. The most telling value counts:
    any flag, the largest number, the sector of highest confidence, then of the lowest listing.
    Name, address and city are those of the record that the site goes by.
    """
    named = F.concat_ws(":", "source", "record_id") == F.col("site_id")
    sector = F.max_by("sector.sector_primary", F.when(F.col("sector").isNotNull(), F.struct(
        F.col("sector.sector_confidence"), -F.col("sector.listing_id"))))
    capacity = F.max("capacity_gal")
    sites = records.join(register.select("source", "record_id", "site_id"), ["source", "record_id"]).groupBy("site_id").agg(
        F.max(F.when(named, F.struct("name", "address", "city"))).alias("_named"),
        F.count_if(F.col("source") == "pa_tanks").alias("tanks"), capacity.alias("capacity_gal"),
        sector.alias("sector_primary"), F.max("power_units").alias("power_units"),
        *[F.max(flag).alias(flag) for flag in ("is_diesel_like", "is_active_like", "generator_flag")])
    bucket = F.when(F.col("capacity_gal").isNotNull(), capacity_bucket(F.col("capacity_gal")))
    return sites.select("site_id", "_named.*", *[c for c in sites.columns if c not in ("site_id", "_named")],
                        bucket.alias("capacity_bucket"))
