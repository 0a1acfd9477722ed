"""Keeping the stored entity table up to date from new place exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import matching as M
from ..operators import signals as S
from ..operators.stored import change_table
from ..operators.tables import first_by, update_from, upsert_by_key
from ..session import checkpointed


def place_updates(located: DataFrame, places: DataFrame) -> DataFrame:
    """What the winning place of each facility's first matched tank says: category, coordinates and source file."""
    located, places = M.with_name_key(located), M.places_to_match(places)
    won = M.winning_place(located, M.nearest_places(M.keyed_entities(located), places), M.place_fallbacks(places))
    matched = won.filter(F.col("_w").isNotNull()).select(
        "facility_id", "tank_row", F.col("_w.categories").alias("maps_category"), F.col("_w.p_lat").alias("latitude"),
        F.col("_w.p_lon").alias("longitude"), F.col("_w.source_file").alias("maps_source_file"))
    return first_by(matched, ["facility_id"], [F.col("tank_row")])


def update_stored_places(spark: SparkSession, entities_path: str, signals_path: str, located: DataFrame, places: DataFrame,
                         as_of: dt.datetime) -> DataFrame:
    """Carry place matches into the stored entities and signals, and return the entities' stamped changes.

    Every stored row of a matched facility takes the place's category, and its
    coordinates where it has none, and is stamped with ``as_of``. Each matched
    facility gets one ``places`` signal. Columns that the stored table lacks are added.
    """
    updates = checkpointed(place_updates(located, places))
    change_table(spark, entities_path, updates, "facility_id", lambda rows, changes: update_from(
        rows, changes, ["facility_id"], ["maps_category"], ["latitude", "longitude"], stamp=("maps_updated_at", as_of)))
    signals = S.match_signals(updates.withColumn("sector_primary", F.lit(None).cast("string")))
    change_table(spark, signals_path, signals, "signal_id", lambda rows, changes: upsert_by_key(rows, changes, ["signal_id"]))
    return updates
