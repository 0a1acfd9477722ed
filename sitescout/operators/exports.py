"""BI extracts: entity fact, score extract, Tier A points and GeoJSON features, CSV writers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import first_by


def entity_fact(entities: DataFrame, sectors: DataFrame) -> DataFrame:
    """BI entity rows: location, the sector signal ('' when absent), confidence (0 when
    null) and ``distance_mi`` (already on ``entities``)."""
    j = entities.join(sectors, "facility_id", "left")
    return j.select(
        "tank_row", F.col("facility_id").alias("entity_id"), "facility_name", "address", "city",
        "state", "zip", "county", "latitude", "longitude",
        F.coalesce(F.col("sector"), F.lit("")).alias("sector_primary"),
        F.coalesce(F.col("sector_confidence"), F.lit(0)).cast("int").alias("sector_confidence"),
        "distance_mi")


def stored_scores(scores: DataFrame) -> DataFrame:
    """The score table keyed by entity id: per id the highest score, then lowest tank row."""
    return first_by(scores, ["entity_id"], [-F.col("score"), F.col("tank_row")])


def score_extract(scores: DataFrame) -> DataFrame:
    """Score extract columns of the BI model."""
    return stored_scores(scores).select(
        "entity_id", "score", F.col("tier").alias("band"), F.col("reason_text").alias("reasons_str"),
        F.col("reason_codes").alias("reasons_codes"))


def signal_extract(signals: DataFrame, as_of) -> DataFrame:
    """Signal extract columns of the BI model, stamped with the run's clock."""
    return signals.select("entity_id", "signal_type", F.col("signal_value").alias("value"),
                          F.lit(as_of).cast("timestamp_ntz").alias("as_of"))


def tier_a_points(scored: DataFrame) -> DataFrame:
    """Located Tier A rows with score, band, sector ('' when null) and distance."""
    rows = scored.filter((F.col("tier") == "Tier A") & F.col("latitude").isNotNull()
                         & F.col("longitude").isNotNull())
    return rows.select("tank_row", "latitude", "longitude", "facility_name", "county", "score",
                       F.col("tier").alias("band"),
                       F.coalesce(F.col("sector_primary"), F.lit("")).alias("sector_primary"),
                       "distance_mi")


def point_feature(lat: Column, lon: Column, properties: list[str]) -> Column:
    """A GeoJSON Point feature as JSON text; null properties are written as null."""
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("Point").alias("type"), F.array(lon, lat).alias("coordinates")).alias("geometry"),
        F.struct(*[F.col(p) for p in properties]).alias("properties"))
    return F.to_json(feature, {"ignoreNullFields": "false"})


def write_feature_collection(features: DataFrame, path: str) -> bool:
    """Write one GeoJSON FeatureCollection file per output partition that has features under ``path``.

    Each partition becomes a complete collection (header, its features
    separated by commas, footer), so files are written in parallel and each
    one is valid GeoJSON on its own. Returns False, writing nothing, when there
    are no features.
    """
    if features.isEmpty():
        return False
    texts = features.select("feature")

    def wrap(batches):
        import pandas as pd

        first = True
        for b in batches:
            vals = b["feature"].tolist()
            if not vals:
                continue
            start = '{"type":"FeatureCollection","features":[' if first else ","
            yield pd.DataFrame({"value": [start + ",\n".join(vals)]})
            first = False
        if not first:
            yield pd.DataFrame({"value": ["]}"]})

    texts.mapInPandas(wrap, "value string").write.mode("errorifexists").text(path)
    return True


def write_csv(df: DataFrame, path: str) -> None:
    """Headed UTF-8 CSV with doubled-quote escaping."""
    df.write.mode("errorifexists").option("header", True).option("escape", '"').csv(path)
