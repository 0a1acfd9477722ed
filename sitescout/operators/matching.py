"""Record matching across sources: radius joins, name-key joins and near-duplicate pairs.

No operator here compares all pairs of a table. Radius joins are equi-joins on
grid cells (one side exploded to its 3 x 3 neighbourhood); name joins are
equi-joins on a match key plus a grid cell; similar names are only compared
within a block, after a count of the characters they share. Per-key fallbacks are computed with
partial aggregation, so a key that holds a large share of the rows does not
end up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import Grid, haversine_m
from ..functions.overlap import overlapping
from ..functions.similarity import letters, may_be_similar, similar_at_least, similarity
from ..functions.text import match_key, strip
from ..session import stored
from .discs import disc_totals


def _located(lat: str = "latitude", lon: str = "longitude") -> Column:
    return F.col(lat).isNotNull() & F.col(lon).isNotNull()


def with_name_key(entities: DataFrame) -> DataFrame:
    """Stored entities with ``name_key``, the match key of their names. Each match below needs the keys and makes those that are not there."""
    return stored(entities.withColumn("name_key", match_key(F.col("facility_name"))))


def _name_key(entities: DataFrame) -> Column:
    return F.col("name_key") if "name_key" in entities.columns else match_key(F.col("facility_name"))


def radius_pairs(left: DataFrame, right: DataFrame, radius_m: float,
                 left_latlon=("latitude", "longitude"),
                 right_latlon=("latitude", "longitude"), only: Column | None = None) -> DataFrame:
    """All (left, right) row pairs within ``radius_m`` metres, with ``distance_m``.

    Both sides must hold only located rows and distinct column names. The right
    side is bucketed into grid cells at least one radius wide; the left side is
    exploded to the nine cells around its point, so every qualifying pair meets
    in exactly one cell of an equi-join. Pairs for which ``only`` is not true are left
    out before their distance is computed.
    """
    grid = Grid(radius_m)
    llat, llon = F.col(left_latlon[0]), F.col(left_latlon[1])
    rlat, rlon = F.col(right_latlon[0]), F.col(right_latlon[1])
    lcells = left.withColumn("_cell", F.explode(grid.neighbours(llat, llon)))
    rcells = right.withColumn("_cell", grid.cell(rlat, rlon))
    pairs = lcells.join(rcells, "_cell").drop("_cell")
    if only is not None:
        pairs = pairs.filter(only)
    pairs = pairs.withColumn("distance_m", haversine_m(llat, llon, rlat, rlon))
    return pairs.filter(F.col("distance_m") <= F.lit(float(radius_m)))


# --------------------------------------------------------------------------
# Sector match: best directory listing within a radius with a similar name
# --------------------------------------------------------------------------

def best_sector(entities: DataFrame, listings: DataFrame, radius_m: float = 150.0,
                threshold: float = 88.0, prefer_sectors: tuple[str, ...] | None = None) -> DataFrame:
    """Matched entities only: ``tank_row`` with the winning listing's sector columns.

    A pair qualifies when both sides are located, the distance is within the
    radius, both name keys are non-empty and similar enough, and the listing's
    confidence is above 0. The highest confidence wins, then the lowest
    ``listing_id`` (or, with ``prefer_sectors``, the earlier sector in that list).
    In a dense area each entity has many listings near it, nearly all of other names: the letters
    of the names turn those down first. The distance is computed for the rest, and the
    similarity for pairs within the radius.
    """
    e = (entities.filter(_located())
         .select("tank_row", F.col("latitude").alias("e_lat"), F.col("longitude").alias("e_lon"),
                 _name_key(entities).alias("e_key"))
         .filter(F.col("e_key") != ""))
    # Spark would move a filter on the confidence or the key to the scan, and work both out twice for
    # each listing. So the confidence is tested after the choice, and the keys are where names meet.
    lst = (listings.filter(_located())
           .select("listing_id", F.col("latitude").alias("l_lat"), F.col("longitude").alias("l_lon"),
                   match_key(F.col("business_name")).alias("l_key"),
                   "sector_primary", F.coalesce("sector_confidence", F.lit(0)).alias("sector_confidence"), "naics_code"))
    e, lst = (side.withColumns({f"{x}_letters": letters(F.col(f"{x}_key")), f"{x}_length": F.length(f"{x}_key")})
              for side, x in ((e, "e"), (lst, "l")))
    alike = may_be_similar(F.col("e_letters"), F.col("e_length"), F.col("l_letters"), F.col("l_length"), threshold)
    pairs = radius_pairs(lst, e, radius_m, ("l_lat", "l_lon"), ("e_lat", "e_lon"), alike)
    pairs = pairs.filter(similar_at_least(F.col("e_key"), F.col("l_key"), threshold))
    pref = F.lit(0)
    if prefer_sectors:
        pref = F.coalesce(F.array_position(F.array(*[F.lit(s) for s in prefer_sectors]),
                                           F.col("sector_primary")), F.lit(len(prefer_sectors) + 1))
    return (pairs.groupBy("tank_row")
            .agg(F.min(F.struct((-F.col("sector_confidence")).alias("neg_conf"), pref.alias("pref"),
                                "listing_id", "sector_primary", "sector_confidence",
                                "naics_code")).alias("b"))
            .filter(F.col("b.sector_confidence") > 0)
            .select("tank_row", "b.sector_primary", "b.sector_confidence", "b.naics_code",
                    "b.listing_id"))


def attach_sector(entities: DataFrame, listings: DataFrame, radius_m: float = 150.0,
                  threshold: float = 88.0, prefer_sectors: tuple[str, ...] | None = None) -> DataFrame:
    """Entities with ``sector_primary``, ``sector_confidence``, ``naics_code`` and
    ``listing_id`` of their best nearby listing; unmatched rows get null, 0, null, null."""
    best = best_sector(entities, listings, radius_m, threshold, prefer_sectors)
    drop = [c for c in ("sector_primary", "sector_confidence", "naics_code", "listing_id")
            if c in entities.columns]
    out = entities.drop(*drop).join(best, "tank_row", "left")
    return out.withColumn("sector_confidence",
                          F.coalesce(F.col("sector_confidence"), F.lit(0)).cast("int"))


# --------------------------------------------------------------------------
# Place match: nearest place with the same name key
# --------------------------------------------------------------------------

PLACE_FIELDS = ("source_file", "line_no", "categories", "p_lat", "p_lon")


def places_to_match(places: DataFrame) -> DataFrame:
    """What matching reads of the places. It reads them more than once, so their name keys are stored."""
    return stored(places.select("name_key", "source_file", "line_no", "latitude", "longitude", "categories"))


def _keyed_places(places: DataFrame) -> DataFrame:
    return places.filter(F.col("name_key") != "").select(
        F.col("name_key").alias("_name_key"), "source_file", "line_no",
        F.col("latitude").alias("p_lat"), F.col("longitude").alias("p_lon"), "categories")


def place_fallbacks(places: DataFrame) -> DataFrame:
    """Per name key: the last place (``_last_any``) and the last unlocated place
    (``_last_unlocated``) in (source_file, line_no) order.

    Grouped maxima: they aggregate partially before the shuffle, so a chain
    name that holds a large share of the places is no burden, and they merge
    across batches by taking the maximum again.
    """
    p = _keyed_places(places)
    place = F.struct(*PLACE_FIELDS)
    unlocated = F.col("p_lat").isNull() | F.col("p_lon").isNull()
    return p.groupBy("_name_key").agg(F.max(place).alias("_last_any"),
                                      F.max(F.when(unlocated, place)).alias("_last_unlocated"))


def merge_place_fallbacks(parts: DataFrame) -> DataFrame:
    return parts.groupBy("_name_key").agg(F.max("_last_any").alias("_last_any"),
                                          F.max("_last_unlocated").alias("_last_unlocated"))


def keyed_entities(entities: DataFrame) -> DataFrame:
    """Located entities with a non-empty name key: (tank_row, e_key, e_lat, e_lon)."""
    return (entities.filter(_located())
            .select("tank_row", _name_key(entities).alias("e_key"),
                    F.col("latitude").alias("e_lat"), F.col("longitude").alias("e_lon"))
            .filter(F.col("e_key") != ""))


def nearest_places(keyed: DataFrame, places: DataFrame, radius_m: float | None = 200.0) -> DataFrame:
    """Per located entity: the nearest located same-key place within the radius
    (``_n``: distance, then place order). Pairs come from a (key, grid cell)
    equi-join; results merge across batches by taking the minimum again."""
    pl = _keyed_places(places).filter(_located("p_lat", "p_lon")).withColumnRenamed("_name_key", "p_key")
    if radius_m is None:
        near = (keyed.join(pl, keyed["e_key"] == pl["p_key"])
                .withColumn("distance_m", haversine_m(F.col("e_lat"), F.col("e_lon"),
                                                      F.col("p_lat"), F.col("p_lon"))))
    else:
        near = radius_pairs(keyed, pl, radius_m, ("e_lat", "e_lon"), ("p_lat", "p_lon"))
        near = near.filter(F.col("e_key") == F.col("p_key"))
    return near.groupBy("tank_row").agg(F.min(F.struct("distance_m", *PLACE_FIELDS)).alias("_n"))


def merge_nearest(parts: DataFrame) -> DataFrame:
    return parts.groupBy("tank_row").agg(F.min("_n").alias("_n"))


def winning_place(entities: DataFrame, nearest: DataFrame, fallbacks: DataFrame) -> DataFrame:
    """Entities with the struct ``_w``, their winning place or null.

    The nearest candidate wins; when no remaining candidate has a distance,
    the last unlocated place of the key wins for a located entity, and the
    last place of the key for an unlocated one.
    """
    e = entities.withColumn("_name_key", _name_key(entities))
    j = (e.join(nearest, "tank_row", "left")
         .join(fallbacks, "_name_key", "left"))
    keyed = F.col("_name_key") != ""
    nearest_place = F.struct(*[F.col(f"_n.{f}").alias(f) for f in PLACE_FIELDS])
    win = (F.when(~keyed, F.lit(None))
           .when(F.col("_n").isNotNull(), nearest_place)
           .when(_located(), F.col("_last_unlocated"))
           .otherwise(F.col("_last_any")))
    return j.withColumn("_w", win)


def choose_place(entities: DataFrame, nearest: DataFrame, fallbacks: DataFrame) -> DataFrame:
    """Entities with the ``maps_category`` and ``maps_source_file`` of their winning place
    (:func:`winning_place`), and each null coordinate filled from it."""
    j = winning_place(entities, nearest, fallbacks)
    fill = {"latitude": F.col("_w.p_lat"), "longitude": F.col("_w.p_lon")}
    cols = [c for c in entities.columns if c not in ("maps_category", "maps_source_file")]
    return j.select(
        *[F.coalesce(F.col(c), fill[c]).alias(c) if c in fill else F.col(c) for c in cols],
        F.col("_w.categories").alias("maps_category"),
        F.col("_w.source_file").alias("maps_source_file"),
    )


def attach_place(entities: DataFrame, places: DataFrame, radius_m: float | None = 200.0) -> DataFrame:
    """Entities with the nearest same-name place attached (see :func:`choose_place`).

    Candidates share the entity's non-empty name key. A distance exists when
    both sides have both coordinates; candidates farther than ``radius_m`` are
    rejected (no limit when it is None). The nearest candidate wins, ties to
    the earlier place in (source_file, line_no) order.
    """
    places = places_to_match(places)
    nearest = nearest_places(keyed_entities(entities), places, radius_m)
    return choose_place(entities, nearest, place_fallbacks(places))


# --------------------------------------------------------------------------
# Multi-site brands: same name key at another entity within a radius
# --------------------------------------------------------------------------

def peers_within(points: DataFrame, radius_m: float) -> DataFrame:
    """For points (``entity_id``, ``name_key``, ``latitude``, ``longitude``): the number
    of other points with the same key within ``radius_m``; points with none are absent."""
    keyed = points.withColumnRenamed("name_key", "key")
    near = disc_totals(keyed, keyed.select("key", "latitude", "longitude", F.lit(1).alias("n"), F.lit(0).alias("first")),
                       radius_m)
    # Every point is within its own radius.
    return (keyed.join(near.filter("n > 1"), ["key", "latitude", "longitude"])
            .select("entity_id", F.col("key").alias("name_key"), (F.col("n") - 1).cast("long").alias("peers")))


def bid_entity_match(points: DataFrame, bids: DataFrame, bid_sites: DataFrame, radius_m: float) -> DataFrame:
    """Per entity with an open bid within ``radius_m``: how many there are and when the next is due.

    ``points`` has one row for each ``entity_id``, ``bids`` one for each open ``bid_id`` with its
    ``due_date``, and ``bid_sites`` the buyer's coordinates. Bids without a point match nothing.
    """
    everywhere = F.lit("").alias("key")
    placed = bids.join(bid_sites, "bid_id").select(
        everywhere, "latitude", "longitude", F.lit(1).alias("n"), F.col("due_date").alias("first"))
    near = disc_totals(points.select(everywhere, "latitude", "longitude"), placed, radius_m)
    return points.join(near, ["latitude", "longitude"]).select(
        F.col("entity_id").alias("facility_id"), F.lit(True).alias("bid_open"), F.col("n").cast("long").alias("bids"),
        F.col("first").alias("next_due"))


# --------------------------------------------------------------------------
# Near-duplicate names within a block
# --------------------------------------------------------------------------

#: Names compared with each other in one group; larger blocks are cut into parts of this size.
PART_ROWS = 4096


def similar_names(rows: DataFrame, id_col: str, block_col: str, key_col: str, threshold: float = 90.0) -> DataFrame:
    """Pairs (``id_a`` < ``id_b``) of rows with different ids in one block, their keys at least ``threshold`` similar, and the ``similarity``.

    Made for blocks whose keys are distinct. A block of many keys is cut into parts,
    and each pair of parts is a group of its own; small blocks share groups. In a
    group, pairs that share too few characters are sorted out by a matrix product,
    and only the rest is compared (:func:`overlapping`). No pair that is turned down is
    ever stored.
    """
    r = rows.select(F.col(id_col).alias("rid"), F.col(block_col).alias("blk"),
                    F.col(key_col).alias("k")).filter((F.col("k") != "") & F.col("blk").isNotNull())
    sizes = r.groupBy("blk").agg(F.ceil(F.count(F.lit(1)) / PART_ROWS).cast("int").alias("parts"), F.count(F.lit(1)).alias("n"))
    groups = sizes.agg(F.ceil(F.sum("n") / PART_ROWS).alias("groups"))
    part = F.pmod(F.xxhash64("rid"), F.col("parts")).cast("int")
    r = r.join(sizes.drop("n"), "blk").withColumns({
        "groups": groups.scalar(), "part": F.when(F.col("parts") > 1, part).otherwise(0)})
    group = F.when(F.col("parts") > 1, F.xxhash64("blk")).otherwise(F.pmod(F.xxhash64("blk"), F.col("groups")))
    meets = F.explode(F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(
        F.least("part", other).alias("low"), F.greatest("part", other).alias("high"))))
    near = (r.select("rid", "blk", "k", "part", group.alias("group"), (F.col("parts") > 1).alias("cut"), meets.alias("meets"))
            .groupBy("group", "cut", "meets"))
    kind = r.schema["rid"].dataType.simpleString()
    found = near.applyInArrow(overlapping(threshold), f"id_a {kind}, key_a string, id_b {kind}, key_b string, common int")
    alike = F.when(F.col("common").isNotNull(), True).otherwise(similar_at_least(F.col("key_a"), F.col("key_b"), threshold))
    value = F.when(F.col("common").isNotNull(), F.lit(200.0) * F.col("common") / (F.length("key_a") + F.length("key_b"))).otherwise(
        similarity(F.col("key_a"), F.col("key_b")))
    return found.filter((F.col("id_a") != F.col("id_b")) & alike).select(
        F.least("id_a", "id_b").alias("id_a"), F.greatest("id_a", "id_b").alias("id_b"), value.alias("similarity"))


def similar_name_pairs(rows: DataFrame, id_col: str, block_col: str, key_col: str,
                       threshold: float = 90.0) -> DataFrame:
    """Pairs (id_a < id_b) of rows in the same block whose keys have similarity >= threshold.

    Each distinct key of a block is compared once (:func:`similar_names`), however
    many rows have it; the rows of equal and of similar keys are paired at the end.
    """
    r = rows.select(F.col(id_col).alias("rid"), F.col(block_col).alias("blk"),
                    F.col(key_col).alias("k")).filter((F.col("k") != "") & F.col("blk").isNotNull())
    texts = r.groupBy("blk", "k").agg(F.min("rid").alias("node"), F.count(F.lit(1)).alias("n"))
    found = similar_names(texts, "node", "blk", "k", threshold)
    alike = found.withColumn("same_key", F.lit(False))
    same = texts.filter("n > 1").select(F.col("node").alias("id_a"), F.col("node").alias("id_b"), F.lit(100.0), F.lit(True))
    members = r.join(texts, ["blk", "k"]).select("node", "rid")
    a, b = (members.select(F.col("node").alias(f"id_{x}"), F.col("rid").alias(f"rid_{x}")) for x in "ab")
    return (alike.union(same).join(a, "id_a").join(b, "id_b")
            .filter(F.when(F.col("same_key"), F.col("rid_a") < F.col("rid_b")).otherwise(F.col("rid_a") != F.col("rid_b")))
            .select(F.least("rid_a", "rid_b").alias("id_a"), F.greatest("rid_a", "rid_b").alias("id_b"), "similarity", "same_key"))


# --------------------------------------------------------------------------
# Attribute joins on normalised text
# --------------------------------------------------------------------------

def address_key(c: Column) -> Column:
    """Upper-cased, stripped text used to compare addresses and cities."""
    return F.upper(strip(c))


def carrier_enrichment(tanks: DataFrame, carriers: DataFrame) -> DataFrame:
    """Per tank row: the largest matching carrier fleet, its DOT number and the match count.

    A carrier matches when the name keys of legal name and facility name are
    equal and non-empty and the upper-cased stripped address and city are equal.
    """
    t = tanks.select("tank_row", match_key(F.col("facility_name")).alias("nk"),
                     address_key(F.col("address")).alias("ak"), address_key(F.col("city")).alias("ck"))
    c = carriers.select("dot_number", "power_units",
                        match_key(F.col("legal_name")).alias("nk"),
                        address_key(F.col("address")).alias("ak"), address_key(F.col("city")).alias("ck"))
    j = t.filter(F.col("nk") != "").join(c, ["nk", "ak", "ck"])
    # Largest fleet first (nulls last), then the lowest DOT number as text.
    best = F.min(F.struct(F.when(F.col("power_units").isNull(), 1).otherwise(0).alias("isnull"),
                          (-F.col("power_units").cast("long")).alias("neg"),
                          F.col("dot_number").alias("dot"), F.col("power_units").alias("pu")))
    return (j.groupBy("tank_row")
            .agg(best.alias("b"), F.count(F.lit(1)).alias("matches"))
            .select("tank_row", F.col("b.dot").alias("dot_number"),
                    F.col("b.pu").cast("int").alias("fleet_size"), "matches"))


def permit_entity_match(tanks: DataFrame, permits: DataFrame) -> DataFrame:
    """Per facility: count of distinct matching permits and the latest issue date.

    ``permits`` are recent, classified permits with address, city, permit_id and
    issue_date; a permit matches a tank row on upper-cased stripped address and city.
    """
    t = tanks.select("facility_id", address_key(F.col("address")).alias("ak"),
                     address_key(F.col("city")).alias("ck"))
    p = permits.select("permit_id", "issue_date", address_key(F.col("address")).alias("ak"),
                       address_key(F.col("city")).alias("ck"))
    j = t.join(p, ["ak", "ck"])
    return (j.groupBy("facility_id")
            .agg(F.count_distinct("permit_id").alias("permits"), F.max("issue_date").alias("latest_issue"))
            .select("facility_id", F.lit(True).alias("permit_recent"), "permits", "latest_issue"))
