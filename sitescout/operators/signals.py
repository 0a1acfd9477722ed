"""Signals: entity / type / value facts, as a long table keyed by ``signal_id``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import first_by

SIGNAL_COLUMNS = ("signal_id", "entity_id", "signal_type", "signal_value", "source")

# Category of each signal type in the BI model; any other type is infrastructure.
SIGNAL_CATEGORIES = {"sector": "sector", "tank": "tank", "status": "status", "fleet": "fleet"}
DEFAULT_SIGNAL_TYPES = ("sector", "tank", "status", "fleet", "eia_gen", "osm_depot")


def first_tank_per_facility(rows: DataFrame) -> DataFrame:
    """The row with the lowest ``tank_row`` speaks for each ``facility_id``."""
    return first_by(rows, ["facility_id"], [F.col("tank_row")])


def _signal(entity_id, signal_type, value, source):
    return F.struct(entity_id.alias("entity_id"), F.lit(signal_type).alias("signal_type"),
                    value.alias("signal_value"), F.lit(source).alias("source"))


def _explode(rows: DataFrame, signals: list) -> DataFrame:
    s = rows.select(F.explode(F.array(*signals)).alias("s")).select("s.*")
    s = s.filter(F.col("signal_value").isNotNull())
    return s.select(F.concat(F.col("entity_id"), F.lit("_"), F.col("signal_type")).alias("signal_id"),
                    *[c for c in SIGNAL_COLUMNS if c != "signal_id"])


def tank_signals(tanks: DataFrame) -> DataFrame:
    """diesel_like and active_like ('true'/'false') and capacity_bucket per facility."""
    first = first_tank_per_facility(tanks)
    fid = F.col("facility_id")
    return _explode(first, [
        _signal(fid, "diesel_like", F.lower(F.col("is_diesel_like").cast("string")), "pa_tanks"),
        _signal(fid, "active_like", F.lower(F.col("is_active_like").cast("string")), "pa_tanks"),
        _signal(fid, "capacity_bucket", F.col("capacity_bucket"), "pa_tanks"),
    ])


def match_signals(entities: DataFrame) -> DataFrame:
    """A 'sector' signal per sector match and a 'places' signal per place match."""
    first = first_tank_per_facility(entities)
    fid = F.col("facility_id")
    places_value = F.when(F.col("maps_source_file").isNotNull(),
                          F.coalesce(F.col("maps_category"), F.lit("")))
    return _explode(first, [
        _signal(fid, "sector", F.col("sector_primary"), "naics_local"),
        _signal(fid, "places", places_value, "maps_extractor"),
    ])


def presence_signals(generators: DataFrame, features: DataFrame) -> DataFrame:
    """'eia_gen' per distinct plant name and 'osm_depot' per flagged map feature.

    The entity ids are the sources' own ids (plant name, element id).
    """
    plants = (generators.filter(F.col("plant_name").isNotNull()).select("plant_name").distinct()
              .select(F.col("plant_name").alias("entity_id"), F.lit("eia_gen").alias("signal_type"),
                      F.lit("true").alias("signal_value"), F.lit("eia").alias("source")))
    depots = features.select(F.col("osm_id").cast("string").alias("entity_id"),
                             F.lit("osm_depot").alias("signal_type"), F.lit("true").alias("signal_value"),
                             F.lit("osm").alias("source"))
    both = plants.unionByName(depots).withColumn(
        "signal_id", F.concat(F.col("entity_id"), F.lit("_"), F.col("signal_type")))
    return both.dropDuplicates(["signal_id"]).select(*SIGNAL_COLUMNS)


def entity_flags(signals: DataFrame) -> DataFrame:
    """One row per entity with typed flag columns pivoted from its signals."""
    types = ["diesel_like", "active_like", "capacity_bucket", "sector", "places"]
    wide = (signals.groupBy("entity_id")
            .agg(*[F.max(F.when(F.col("signal_type") == t, F.col("signal_value"))).alias(t) for t in types],
                 F.count(F.lit(1)).cast("int").alias("signal_count")))

    def flag(c: str):
        return F.when(F.col(c) == "true", True).when(F.col(c) == "false", False)

    return wide.select("entity_id", flag("diesel_like").alias("diesel_like"),
                       flag("active_like").alias("active_like"), "capacity_bucket", "sector", "places",
                       "signal_count")


def signal_dimension(signals: DataFrame) -> DataFrame:
    """Distinct signal types with a category; six default rows when there are none."""
    spark = signals.sparkSession

    def categorise(df: DataFrame) -> DataFrame:
        cat = F.lit("infrastructure")
        for t, c in reversed(list(SIGNAL_CATEGORIES.items())):
            cat = F.when(F.col("signal_type") == t, F.lit(c)).otherwise(cat)
        return df.select("signal_type", cat.alias("category"))

    distinct = signals.select("signal_type").distinct()
    defaults = spark.createDataFrame([(t,) for t in DEFAULT_SIGNAL_TYPES], "signal_type string")
    # The defaults join a one-row marker that exists only when there are no signal types.
    none_yet = distinct.agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") == 0) \
        .select(F.lit(1).alias("_k"))
    fallback = defaults.withColumn("_k", F.lit(1)).join(none_yet, "_k").drop("_k")
    return categorise(distinct.unionByName(fallback))


def with_created_at(signals: DataFrame, as_of) -> DataFrame:
    return signals.withColumn("created_at", F.lit(as_of).cast("timestamp_ntz"))
