"""Geocoding as joins: exact address text against a table of geocoder answers.

The cache is a keyed table (``address_hash``); a run reads it first and sends
only the distinct misses to the provider table, then upserts the answers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import full_address
from .tables import upsert_by_key

CACHE_SCHEMA = ("address_hash string, address string, latitude double, longitude double, "
                "confidence string, cached_at timestamp_ntz")


def location_confidence(location_type: Column) -> Column:
    """ROOFTOP is high; RANGE_INTERPOLATED or GEOMETRIC_CENTER medium; anything else low."""
    return (F.when(location_type == "ROOFTOP", "high")
            .when(location_type.isin("RANGE_INTERPOLATED", "GEOMETRIC_CENTER"), "medium")
            .otherwise("low"))


def with_geocode_address(tanks: DataFrame) -> DataFrame:
    """Add the geocoder query text and its MD5 to conformed tank rows."""
    addr = full_address(F.col("address"), F.col("address_2"), F.col("city"), F.col("state"),
                        F.col("zip"))
    return tanks.withColumn("geocode_address", addr).withColumn(
        "address_hash", F.md5(F.encode(F.col("geocode_address"), "UTF-8")))


def _answers(provider: DataFrame) -> DataFrame:
    return provider.select(F.col("address").alias("geocode_address"),
                           F.col("latitude").alias("p_lat"), F.col("longitude").alias("p_lon"),
                           location_confidence(F.col("location_type")).alias("p_conf"))


def geocode(rows: DataFrame, provider: DataFrame, cache: DataFrame | None = None):
    """Give each row the coordinates and confidence of its ``geocode_address``.

    Returns ``(rows_with_geocode, new_cache_rows)``. Rows keep their columns and
    gain ``latitude``, ``longitude``, ``geocode_status`` ('no_results' when
    neither the cache nor the provider knows the address) and
    ``geocode_source`` ('cache', 'provider' or null). With a cache, only the
    distinct addresses the cache does not hold are looked up in the provider
    table; without one, rows join the provider table directly.
    """
    if cache is None:
        r = rows.join(_answers(provider), "geocode_address", "left")
        out = r.withColumns({
            "latitude": F.col("p_lat"), "longitude": F.col("p_lon"),
            "geocode_status": F.coalesce(F.col("p_conf"), F.lit("no_results")),
            "geocode_source": F.when(F.col("p_conf").isNotNull(), F.lit("provider")),
        })
        new_cache = (out.filter(F.col("p_conf").isNotNull())
                     .select("address_hash", F.col("geocode_address").alias("address"),
                             "latitude", "longitude", F.col("p_conf").alias("confidence"))
                     .dropDuplicates(["address_hash"]))
        return out.drop("p_lat", "p_lon", "p_conf"), new_cache
    c = cache.select("address_hash", F.col("latitude").alias("c_lat"),
                     F.col("longitude").alias("c_lon"),
                     F.coalesce(F.when(F.col("confidence") != "", F.col("confidence")),
                                F.lit("cached")).alias("c_conf"))
    r = rows.join(c, "address_hash", "left")
    misses = r.filter(F.col("c_conf").isNull()).select("geocode_address").distinct()
    answers = misses.join(_answers(provider), "geocode_address")
    r = r.join(answers, "geocode_address", "left")
    hit = F.col("c_conf").isNotNull()
    out = r.withColumns({
        "latitude": F.when(hit, F.col("c_lat")).otherwise(F.col("p_lat")),
        "longitude": F.when(hit, F.col("c_lon")).otherwise(F.col("p_lon")),
        "geocode_status": F.when(hit, F.col("c_conf")).otherwise(
            F.coalesce(F.col("p_conf"), F.lit("no_results"))),
        "geocode_source": F.when(hit, F.lit("cache")).when(F.col("p_conf").isNotNull(),
                                                           F.lit("provider")),
    }).drop("c_lat", "c_lon", "c_conf", "p_lat", "p_lon", "p_conf")
    new_cache = answers.select(
        F.md5(F.encode(F.col("geocode_address"), "UTF-8")).alias("address_hash"),
        F.col("geocode_address").alias("address"),
        F.col("p_lat").alias("latitude"), F.col("p_lon").alias("longitude"),
        F.col("p_conf").alias("confidence"))
    return out, new_cache


def update_cache(cache: DataFrame | None, answers: DataFrame, as_of) -> DataFrame:
    """Upsert provider answers into the cache by ``address_hash``, stamped with ``as_of``."""
    stamped = answers.withColumn("cached_at", F.lit(as_of).cast("timestamp_ntz"))
    if cache is None:
        return stamped
    return upsert_by_key(cache, stamped, ["address_hash"])


def geocode_budget(rows: DataFrame, limit: int | None) -> DataFrame:
    """Serve geocoded rows in priority order until ``limit`` answered lookups are spent.

    ``rows`` carry ``geocode_address``, ``latitude``, ``longitude`` and
    ``geocode_status`` from :func:`geocode`. Priority: diesel first, then larger
    capacity (null as 0), then upper-cased name descending, then ``tank_row``.
    A row costs one unit when it is the first in priority order to be answered
    by the provider for its address (cache hits are free); later rows of an answered address are free. Rows after the
    point where the budget runs out get no coordinates and status 'skipped'.

    The cut-off is found with a distributed top-k (``limit`` rows at most reach
    the Spark driver as one value), so no global ordering of all rows is needed.
    """
    if not limit:
        return rows
    keyed = rows.withColumns({
        "_d": F.col("is_diesel_like").cast("int"),
        "_c": F.coalesce(F.col("capacity_gal"), F.lit(0.0)),
        "_n": F.upper(F.coalesce(F.col("facility_name"), F.lit(""))),
    })
    order = [F.desc("_d"), F.desc("_c"), F.desc("_n"), F.asc("tank_row")]
    # Cache hits are free; only provider answers spend the budget.
    answered = keyed.filter(F.col("geocode_source") == "provider")
    # The first row per address in priority order (largest key, smallest tank_row).
    firsts = (answered.groupBy("geocode_address")
              .agg(F.max_by(F.struct("_d", "_c", "_n", "tank_row"),
                            F.struct("_d", "_c", "_n", (-F.col("tank_row")).alias("r")))
                   .alias("k"))
              .select("k.*"))
    cut = firsts.orderBy(*order).limit(int(limit))
    stats = cut.agg(F.count(F.lit(1)).alias("n"),
                    F.min_by(F.struct("_d", "_c", "_n", "tank_row"),
                             F.struct("_d", "_c", "_n", (-F.col("tank_row")).alias("r"))).alias("last")
                    ).collect()[0]
    if stats["n"] < int(limit):
        return rows
    last = stats["last"]
    d, c, n, r = F.col("_d"), F.col("_c"), F.col("_n"), F.col("tank_row")
    served = ((d > last["_d"]) | ((d == last["_d"]) & (
        (c > last["_c"]) | ((c == last["_c"]) & (
            (n > last["_n"]) | ((n == last["_n"]) & (r <= last["tank_row"])))))))
    return keyed.withColumns({
        "latitude": F.when(served, F.col("latitude")),
        "longitude": F.when(served, F.col("longitude")),
        "geocode_status": F.when(served, F.col("geocode_status")).otherwise(F.lit("skipped")),
    }).drop("_d", "_c", "_n")
