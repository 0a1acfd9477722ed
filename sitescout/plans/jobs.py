"""Storing jobs: build, rescore, export, sync planning and receipt application.

The query functions of the other modules are lazy and store nothing. The jobs
here run them and keep their results in a :class:`~sitescout.store.TableStore`
(one versioned Parquet folder per table), so a later job reads the stored
table instead of recomputing it. Every table change is an upsert or a
rewrite into a new version: a job that stops part-way leaves the previous
versions in force, and rerunning it on the same inputs gives the same tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import exports as X
from ..operators import geocode as G
from ..operators import leads as L
from ..operators import quality as Q
from ..operators import signals as S
from ..operators.dedupe import entity_points as points_of
from ..operators.scoring import score_entities as score_rows
from ..operators.tables import delete_where, first_by, upsert_by_key
from ..sources.registry import (
    DIRECTORY_COLUMNS, PLACE_COLUMNS, TANK_COLUMNS, conform_directory, conform_map_features,
    conform_places, conform_tanks, require_rows,
)
from ..store import TableStore
from .common import AS_OF, table
from .sources import ingest_generators
from .universe import BuildOptions, build_entities

SIGNAL_SCHEMA = ("signal_id string, entity_id string, signal_type string, signal_value string, "
                 "source string, created_at timestamp_ntz")
SCORE_SCHEMA = ("entity_id string, tank_row bigint, score int, tier string, reason_codes string, "
                "reason_text string, updated_at timestamp_ntz")
POINT_SCHEMA = "entity_id string, latitude double, longitude double, facility_name string"
LEDGER_SCHEMA = ("entity_id string, crm_id string, crm_type string, synced_at timestamp_ntz, "
                 "sync_status string, receipt_id bigint")


def stamp(as_of: dt.datetime) -> str:
    """File-name stamp of a run: YYYYMMDD_HHMM of its clock."""
    return as_of.strftime("%Y%m%d_%H%M")


def _upsert(store: TableStore, name: str, rows: DataFrame, keys: list[str], schema: str,
            order=None) -> DataFrame:
    """Upsert ``rows`` into stored table ``name`` (created when absent)."""
    current = store.read(name, schema)
    return store.write(name, upsert_by_key(current, rows, keys, order))


def run_build(spark: SparkSession, tables_dir: str, store: TableStore, reports_dir: str,
              as_of: dt.datetime = AS_OF, options: BuildOptions = BuildOptions()) -> DataFrame:
    """Build the entity table and its points and signals, then write the QA report and preview.

    Geocoding reads the stored cache first and looks up only the misses in the
    geocoder answers; new answers are upserted into the cache.
    """
    def unless_skipped(name: str, rows: DataFrame) -> DataFrame:
        return rows.limit(0) if name in options.skip else rows

    tanks = conform_tanks(require_rows(table(spark, tables_dir, "tanks"), "tank registry"), counties=options.counties)
    raw_tanks = store.write("raw_tanks", tanks)
    listings = conform_directory(require_rows(table(spark, tables_dir, "business_listings"),
                                              "business directory"))
    raw_directory = store.write("raw_directory", unless_skipped("listings", listings.select(*DIRECTORY_COLUMNS)))
    raw_places = store.write("raw_places", unless_skipped(
        "places", conform_places(table(spark, tables_dir, "places")).select(*PLACE_COLUMNS)))

    cache = store.read("geocode_cache")
    rows, answers = G.geocode(G.with_geocode_address(raw_tanks), table(spark, tables_dir, "address_points"),
                              cache)
    store.write("geocode_cache", G.update_cache(cache, answers, as_of))
    located = G.geocode_budget(rows, options.geocode_budget).select(*TANK_COLUMNS, "latitude", "longitude")
    entities = store.write("entities", build_entities(located, raw_directory, raw_places, options.place_first,
                                                      options.normalize, options.dedupe))

    _upsert(store, "entity_points", points_of(entities), ["entity_id"], POINT_SCHEMA)
    gens = unless_skipped("generators", ingest_generators(spark, tables_dir))
    feats = unless_skipped("map_features", conform_map_features(table(spark, tables_dir, "map_elements")))
    new_signals = (S.tank_signals(raw_tanks.select(*TANK_COLUMNS))
                   .unionByName(S.match_signals(entities))
                   .unionByName(S.presence_signals(gens, feats)))
    current = store.read("signals", SIGNAL_SCHEMA)
    current = delete_where(current, F.col("signal_type") == "sector_confidence")
    store.write("signals", upsert_by_key(current, S.with_created_at(new_signals, as_of), ["signal_id"]))

    scored = score_rows(entities)
    report = Q.qa_report(Q.county_coverage(entities), Q.product_crosstab(entities),
                         Q.status_crosstab(entities), Q.sector_composition(scored), Q.qa_summary(scored))
    X.write_csv(report, f"{reports_dir}/qa_report_{stamp(as_of)}")
    preview = entities.orderBy("tank_row").limit(1000)
    X.write_csv(preview, f"{reports_dir}/preview_{stamp(as_of)}")
    return entities


def run_rescore(spark: SparkSession, store: TableStore, reports_dir: str,
                as_of: dt.datetime = AS_OF) -> DataFrame:
    """Score the stored entities, upsert the score table and write the daily extract.

    Several tanks may share an entity id: the stored score keeps the highest
    score, then the lowest tank row. The daily extract has one row per tank.
    """
    entities = store.read("entities")
    scored = score_rows(entities)
    scores = scored.select(F.col("facility_id").alias("entity_id"), "tank_row", "score", "tier",
                           "reason_codes", "reason_text",
                           F.lit(as_of).cast("timestamp_ntz").alias("updated_at"))
    _upsert(store, "scores", scores, ["entity_id"], SCORE_SCHEMA,
            order=[F.desc("score"), F.asc("tank_row")])
    X.write_csv(scored, f"{reports_dir}/leads_scored_{stamp(as_of)}")
    return scored


def run_exports(spark: SparkSession, store: TableStore, exports_dir: str,
                as_of: dt.datetime = AS_OF, base=None) -> dict[str, bool]:
    """Write the star-schema extracts and the Tier A GeoJSON; absent tables are skipped."""
    from .scores import with_base_distance

    written: dict[str, bool] = {}
    entities = store.read("entities")
    signals = store.read("signals")
    sectors = None if signals is None else L.sector_of_entities(signals)
    if entities is not None:
        ents = with_base_distance(entities) if base is None else with_base_distance(entities, base)
        fact = X.entity_fact(ents, sectors if sectors is not None else
                             spark.createDataFrame([], "facility_id string, sector string"))
        X.write_csv(fact, f"{exports_dir}/dim_entities_{stamp(as_of)}")
        written["dim_entities"] = True
        scored = score_rows(ents)
        features = scored.filter((F.col("tier") == "Tier A") & F.col("latitude").isNotNull()
                                 & F.col("longitude").isNotNull()).select(
            X.point_feature(F.col("latitude"), F.col("longitude"),
                            ["facility_id", "facility_name", "address", "city", "state", "score", "tier",
                             "reason_text"]).alias("feature"))
        written["tier_a_geojson"] = X.write_feature_collection(
            features, f"{exports_dir}/tier_a_{stamp(as_of)}.geojson")
    scores = store.read("scores")
    if scores is not None:
        X.write_csv(scores.select("entity_id", "score", F.col("tier").alias("band"),
                                  F.col("reason_text").alias("reasons_str"),
                                  F.col("reason_codes").alias("reasons_codes")),
                    f"{exports_dir}/fact_scores_{stamp(as_of)}")
        written["fact_scores"] = True
    if signals is not None:
        X.write_csv(X.signal_extract(signals, as_of), f"{exports_dir}/fact_signals_{stamp(as_of)}")
        written["fact_signals"] = True
    ledger = store.read("sync_ledger")
    if ledger is not None:
        X.write_csv(ledger.select(*L.LEDGER_COLUMNS), f"{exports_dir}/sync_ledger_{stamp(as_of)}")
        written["sync_ledger"] = True
    return written


def run_sync_plan(spark: SparkSession, store: TableStore, accounts: DataFrame,
                  dry_run: bool = False) -> tuple[int, list[str]] | DataFrame:
    """Plan CRM deliveries for unsynced Tier A and B leads and write the outbox table.

    A dry run writes nothing and returns the planned row count and three
    sample payloads.
    """
    entities = store.read("entities")
    signals = store.read("signals", SIGNAL_SCHEMA)
    ledger = store.read("sync_ledger", LEDGER_SCHEMA)
    leads = L.lead_rows(score_rows(entities), L.sector_of_entities(signals))
    plan = L.sync_plan(L.unsynced(leads, ledger), accounts)
    outbox = plan.select("facility_id", "tank_row", "seq", "action", "crm_id",
                         L.account_payload(plan).alias("payload"))
    if dry_run:
        sample = [r["payload"] for r in outbox.orderBy("seq").limit(3).collect()]
        return outbox.count(), sample
    return store.write("crm_outbox", outbox)


def apply_receipts(spark: SparkSession, store: TableStore, receipts: DataFrame) -> DataFrame:
    """Apply delivery receipts to the stored ledger (latest outcome per entity wins)."""
    current = store.read("sync_ledger")
    return store.write("sync_ledger", L.merge_ledger(current, receipts))


def stored_scores(store: TableStore) -> DataFrame:
    """The score table with one row per entity id."""
    return first_by(store.read("scores", SCORE_SCHEMA), ["entity_id"], [-F.col("score"), F.col("tank_row")])


def replace_unless_empty(store: TableStore, name: str, rows: DataFrame) -> DataFrame | None:
    """Replace stored table ``name`` with ``rows``; an empty result keeps the stored version."""
    if rows.isEmpty():
        return store.read(name)
    return store.write(name, rows)


def run_ingest_sources(spark: SparkSession, tables_dir: str, store: TableStore,
                       snapshots_dir: str, as_of: dt.datetime = AS_OF) -> dict[str, int]:
    """Conform the carrier, generator, map and place sources, snapshot them and replace their stored tables.

    Carriers always replace their table; the others keep the
    previous table when the new result is empty. Snapshots are Parquet, and
    JSON for map features. Returns the row count of each stored table.
    """
    from .sources import ingest_carriers, ingest_map_features
    from .universe import ingest_places

    tag = stamp(as_of)
    carriers = ingest_carriers(spark, tables_dir)
    carriers.write.mode("errorifexists").parquet(f"{snapshots_dir}/carriers_{tag}")
    stored = {"raw_carriers": store.write("raw_carriers", carriers)}
    gens = ingest_generators(spark, tables_dir)
    gens.write.mode("errorifexists").parquet(f"{snapshots_dir}/generators_{tag}")
    stored["raw_generators"] = replace_unless_empty(store, "raw_generators", gens)
    feats = ingest_map_features(spark, tables_dir)
    feats.write.mode("errorifexists").json(f"{snapshots_dir}/map_features_{tag}")
    places = ingest_places(spark, tables_dir)
    places.write.mode("errorifexists").parquet(f"{snapshots_dir}/places_{tag}")
    stored["raw_places"] = replace_unless_empty(store, "raw_places", places)
    stored["raw_map_features"] = replace_unless_empty(store, "raw_map_features", feats)
    return {k: (0 if v is None else v.count()) for k, v in stored.items()}


def run_export_opportunities(spark: SparkSession, tables_dir: str, exports_dir: str,
                             as_of: dt.datetime = AS_OF) -> dict[str, bool]:
    """Write the once-per-id permit and bid feeds as dated CSVs, each only when it has rows."""
    from ..operators.opportunities import first_landed

    written = {}
    for kind, key in (("permits", "permit_id"), ("bids", "bid_id")):
        rows = first_landed(table(spark, tables_dir, kind), key)
        written[kind] = not rows.isEmpty()
        if written[kind]:
            X.write_csv(rows, f"{exports_dir}/{kind}_{stamp(as_of)}")
    return written
