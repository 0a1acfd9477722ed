"""Lead jobs: lead views, selection, review, the sync ledger, the sync plan and payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import presets as P
from ..operators import leads as L
from ..operators import signals as S
from ..operators.dedupe import entity_points as points_of
from ..operators.scoring import score_entities as score_rows
from ..operators.territories import territories
from ..session import stored
from ..operators.matching import carrier_enrichment
from ..operators.tables import first_by, ordinal
from ..sources.registry import conform_carriers
from . import sql_parts as SQ
from .common import table
from .scores import scored_entities
from .universe import build_universe, ingest_tanks

LEAD_VIEW_COLUMNS = (
    "tank_row", "facility_id", "facility_name", "address", "city", "state", "zip", "county",
    "score", "tier", "reason_codes", "capacity_bucket", "is_diesel_like", "sector",
)


def lead_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tier A and B scored entities with their sector signal (all entity columns kept).

    Scores and sector signals come from the same built entities, so they are
    built once and stored.
    """
    ents = stored(build_universe(spark, tables_dir))
    sectors = L.sector_of_entities(S.match_signals(ents))
    return L.lead_rows(score_rows(ents), sectors)


def lead_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tier A and B leads with scores and sector ('Unknown' without a sector signal)."""
    return lead_rows(spark, tables_dir).select(*LEAD_VIEW_COLUMNS)


def sales_territories(spark: SparkSession, tables_dir: str, count: int = 8) -> DataFrame:
    """Located leads in ``count`` compact territories, one for each sales person to plan and drive."""
    ents = stored(build_universe(spark, tables_dir))
    leads = score_rows(ents).filter(F.col("tier").isin(*L.LEAD_TIERS)).select("facility_id").distinct()
    points = points_of(ents).withColumnRenamed("entity_id", "facility_id").join(leads, "facility_id")
    return territories(points, count, P.BASE_POINT[0]).select(
        "facility_id", "latitude", "longitude", F.col("territory").cast("int").alias("territory"), "center_latitude",
        "center_longitude", "leads")


def ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sync ledger built from every delivery receipt (with receipt ids)."""
    return L.merge_ledger(None, table(spark, tables_dir, "sync_receipts"))


def apply_sync_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest delivery outcome per entity from the delivery receipts."""
    return ledger(spark, tables_dir).select(*L.LEDGER_COLUMNS)


def unsynced_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads whose entity has no successful delivery."""
    return L.unsynced(lead_view(spark, tables_dir), ledger(spark, tables_dir)).select(
        "tank_row", "facility_id", "score", "tier")


def top_leads(spark: SparkSession, tables_dir: str, limit: int = 100) -> DataFrame:
    """The best ``limit`` leads, then already synced ones dropped."""
    return L.top_leads(lead_view(spark, tables_dir), ledger(spark, tables_dir), limit).select(
        "tank_row", "facility_id", "score", "rank")


def first_facility_ids(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Facility ids of the first ``n`` kept tank rows: a sample id list for selection by id."""
    return (ingest_tanks(spark, tables_dir).orderBy("tank_row").limit(n)
            .select("facility_id").distinct())


def leads_by_id(spark: SparkSession, tables_dir: str, ids: DataFrame | None = None) -> DataFrame:
    """Scored entities for an explicit id list, any tier, no limit, ranked by score."""
    ids = first_facility_ids(spark, tables_dir) if ids is None else ids
    rows = scored_entities(spark, tables_dir).join(ids.select("facility_id"), "facility_id", "left_semi")
    ranked = ordinal(rows.select("tank_row", "facility_id", "score", "tier"), [F.desc("score"), F.asc("tank_row")], "rank")
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def review_queue(spark: SparkSession, tables_dir: str, limit: int = 50) -> DataFrame:
    """Best unsynced lead per facility in review order, with display labels."""
    return L.review_queue(lead_view(spark, tables_dir), ledger(spark, tables_dir), limit)


def facet_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Choices of the county and sector review filters."""
    return L.facet_values(lead_view(spark, tables_dir))


def facet_filter(spark: SparkSession, tables_dir: str, tier: str | None = "Tier A",
                 sector: str | None = "Fleet and Transportation", county: str | None = "Bucks",
                 fuel: str | None = "diesel", capacity: str | None = "large") -> DataFrame:
    """Leads meeting the tier, sector, county, fuel and capacity filters together."""
    rows = L.facet_filter(lead_view(spark, tables_dir), tier, sector, county, fuel, capacity)
    return rows.select("tank_row", "facility_id", "score", "tier", "sector", "county", "capacity_bucket")


def lead_search(spark: SparkSession, tables_dir: str, pattern: str = "market|fuel") -> DataFrame:
    """Leads whose name, address or city matches a regular expression, ignoring case."""
    return L.lead_search(lead_view(spark, tables_dir), pattern).select(
        "tank_row", "facility_id", "facility_name", "address", "city")


def planned_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sync plan with the lead columns the payloads need."""
    leads = L.unsynced(lead_rows(spark, tables_dir), ledger(spark, tables_dir))
    return L.sync_plan(leads, table(spark, tables_dir, "crm_accounts"))


def sync_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account update or create per unsynced lead, against the account snapshot."""
    return planned_leads(spark, tables_dir).select("facility_id", "tank_row", "action", "crm_id", "seq")


def crm_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One account payload per planned lead, ready for delivery."""
    plan = planned_leads(spark, tables_dir)
    return plan.select("facility_id", "action", "crm_id", L.account_payload(plan).alias("payload"))


def contact_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contact payloads for delivered accounts: the site as the contact, linked to its
    account, with the phone of the largest motor carrier found at the site."""
    delivered = (ledger(spark, tables_dir).filter(F.col("sync_status") == "success")
                 .select(F.col("entity_id").alias("facility_id"), "crm_id"))
    tanks = ingest_tanks(spark, tables_dir)
    site = first_by(tanks.select("facility_id", "tank_row", "facility_name"), ["facility_id"],
                    [F.col("tank_row")])
    carriers = conform_carriers(table(spark, tables_dir, "carriers"), header_case="upper")
    fleets = carrier_enrichment(tanks, carriers).join(tanks.select("tank_row", "facility_id"), "tank_row")
    best_fleet = first_by(fleets.select("facility_id", "fleet_size", "dot_number", "tank_row"),
                          ["facility_id"], [F.col("fleet_size").isNull(), -F.col("fleet_size"),
                                            F.col("dot_number"), F.col("tank_row")])
    phones = best_fleet.join(carriers.select("dot_number", "phone"), "dot_number").select(
        "facility_id", "phone")
    rows = delivered.join(site, "facility_id").join(phones, "facility_id", "left")
    payload = L.contact_payload(F.lit(None).cast("string"), F.col("facility_name"), F.col("crm_id"),
                                F.lit(None).cast("string"), F.col("phone"))
    return rows.select("facility_id", "crm_id", payload.alias("payload"))


def deal_payload(spark: SparkSession, tables_dir: str, stage: str = "Qualification",
                 price_per_gallon: float = 1.0) -> DataFrame:
    """Deal payloads for delivered accounts: one diesel-supply deal per facility,
    valued at its total diesel tank capacity times ``price_per_gallon`` (null
    when the capacity is unknown)."""
    delivered = (ledger(spark, tables_dir).filter(F.col("sync_status") == "success")
                 .select(F.col("entity_id").alias("facility_id"), "crm_id"))
    tanks = ingest_tanks(spark, tables_dir)
    per_site = (tanks.groupBy("facility_id")
                .agg(F.min(F.struct("tank_row", "facility_name")).alias("_first"),
                     F.sum(F.when(F.col("is_diesel_like"), F.col("capacity_gal"))).alias("_gal")))
    rows = delivered.join(per_site, "facility_id")
    name = F.concat(F.lit("Diesel supply - "), F.coalesce(F.col("_first.facility_name"), F.col("facility_id")))
    amount = F.round(F.col("_gal") * F.lit(float(price_per_gallon)), 2)
    return rows.select("facility_id", "crm_id",
                       L.deal_payload(name, F.col("crm_id"), F.lit(stage), amount).alias("payload"))


LEAD_VIEW_SQL = (f"WITH {SQ.SIGNALS_CTE} SELECT tank_row, facility_id, facility_name, address, city, state, zip, "
                 "county, score, tier, reason_codes, capacity_bucket, is_diesel_like, sector FROM leads")
APPLY_SYNC_RECEIPTS_SQL = (
    "SELECT facility_id AS entity_id, CASE WHEN ok THEN crm_id ELSE '' END AS crm_id, 'Account' AS crm_type, "
    "received_at AS synced_at, CASE WHEN ok THEN 'success' ELSE 'error' END AS sync_status FROM ("
    "SELECT *, row_number() OVER (PARTITION BY facility_id ORDER BY received_at DESC, receipt_id DESC) AS rn "
    "FROM sync_receipts WHERE ok IS NOT NULL) WHERE rn = 1")
UNSYNCED_LEADS_SQL = (f"WITH {SQ.SIGNALS_CTE} SELECT tank_row, facility_id, score, tier FROM leads "
                      "WHERE facility_id NOT IN (SELECT facility_id FROM synced)")
TOP_LEADS_SQL = (f"WITH {SQ.SIGNALS_CTE}, top AS (SELECT tank_row, facility_id, score, (row_number() OVER (ORDER BY "
                 "score DESC, facility_id, tank_row))::INTEGER AS rank FROM leads ORDER BY score DESC, facility_id, "
                 "tank_row LIMIT 100) SELECT * FROM top WHERE facility_id NOT IN (SELECT facility_id FROM synced)")
LEADS_BY_ID_SQL = (f"WITH {SQ.SIGNALS_CTE}, ids AS (SELECT DISTINCT facility_id FROM (SELECT facility_id FROM "
                   "tank_rows ORDER BY tank_row LIMIT 20)) SELECT tank_row, facility_id, score, tier, (row_number() "
                   "OVER (ORDER BY score DESC, tank_row))::INTEGER AS rank FROM scored WHERE facility_id IN "
                   "(SELECT facility_id FROM ids)")
REVIEW_QUEUE_SQL = (
    f"WITH {SQ.SIGNALS_CTE}, best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY facility_id ORDER BY "
    "score DESC, facility_name ASC NULLS LAST, tank_row) AS rn FROM leads) WHERE rn = 1 AND facility_id NOT IN "
    "(SELECT facility_id FROM synced)), q AS (SELECT *, row_number() OVER (ORDER BY score DESC, facility_name ASC "
    "NULLS LAST, tank_row) AS pos FROM best) SELECT pos::INTEGER AS rank, tank_row, facility_id, facility_name, "
    "score, tier, sector, CASE WHEN is_diesel_like THEN 'Diesel-like' ELSE 'Non-diesel' END AS fuel_label, "
    "CASE WHEN length(lbl) > 50 THEN left(lbl, 50) || '...' ELSE lbl END AS address_label FROM (SELECT *, "
    "coalesce(address, '') || ', ' || coalesce(city, '') || ', ' || coalesce(state, '') || ' ' || coalesce(zip, '') "
    "AS lbl FROM q) WHERE pos <= 50")
FACET_VALUES_SQL = (
    f"WITH {SQ.SIGNALS_CTE}, v AS (SELECT DISTINCT 'county' AS facet, county AS value FROM leads WHERE county IS NOT "
    "NULL UNION SELECT DISTINCT 'sector', sector FROM leads WHERE sector <> 'Unknown') SELECT facet, value, "
    "(row_number() OVER (PARTITION BY facet ORDER BY value COLLATE C))::INTEGER AS ord FROM v")
FACET_FILTER_SQL = (f"WITH {SQ.SIGNALS_CTE} SELECT tank_row, facility_id, score, tier, sector, county, "
                    "capacity_bucket FROM leads WHERE tier = 'Tier A' AND sector = 'Fleet and Transportation' AND "
                    "county = 'Bucks' AND is_diesel_like AND capacity_bucket IN ('10K-20K', '20K+')")
LEAD_SEARCH_SQL = (f"WITH {SQ.SIGNALS_CTE} SELECT tank_row, facility_id, facility_name, address, city FROM leads "
                   "WHERE coalesce(regexp_matches(lower(facility_name), 'market|fuel'), false) OR "
                   "coalesce(regexp_matches(lower(address), 'market|fuel'), false) OR "
                   "coalesce(regexp_matches(lower(city), 'market|fuel'), false)")
SYNC_PLAN_SQL = (
    f"WITH {SQ.SIGNALS_CTE}, open_leads AS (SELECT * FROM leads WHERE facility_id NOT IN (SELECT facility_id FROM synced)), "
    "per_fac AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY facility_id ORDER BY score DESC, tank_row) "
    "AS rn FROM open_leads) WHERE rn = 1), "
    f"seqd AS (SELECT *, row_number() OVER (ORDER BY score DESC, facility_id) AS seq, lower({SQ.strip('facility_name')}) "
    "AS nm FROM per_fac), "
    f"acc AS (SELECT nm, crm_id FROM (SELECT lower({SQ.strip('account_name')}) AS nm, crm_id, row_number() OVER "
    "(PARTITION BY lower(" + SQ.strip('account_name') + ") ORDER BY created_at, crm_id) AS rn FROM crm_accounts "
    "WHERE account_name IS NOT NULL) WHERE rn = 1), "
    "firsts AS (SELECT nm, min(seq) AS first_seq FROM seqd WHERE nm IS NOT NULL AND nm <> '' GROUP BY nm) "
    "SELECT s.facility_id, s.tank_row, CASE WHEN s.nm IS NULL OR s.nm = '' THEN 'create' "
    "WHEN a.crm_id IS NOT NULL THEN 'update' WHEN s.seq = f.first_seq THEN 'create' ELSE 'update_created' END AS action, "
    "CASE WHEN s.nm IS NOT NULL AND s.nm <> '' THEN a.crm_id END AS crm_id, s.seq::INTEGER AS seq "
    "FROM seqd s LEFT JOIN acc a ON a.nm = s.nm AND s.nm <> '' LEFT JOIN firsts f ON f.nm = s.nm")
_PICK = " ".join(f"WHEN {SQ.q(k)} THEN {SQ.q(v)}" for k, v in P.SECTOR_PICKLIST.items())
CRM_OUTBOX_SQL = (
    SYNC_PLAN_SQL.replace("SELECT s.facility_id, s.tank_row, CASE", "SELECT s.*, CASE", 1)
    .replace(f"WITH {SQ.SIGNALS_CTE}, ", f"WITH {SQ.SIGNALS_CTE}, plan AS (WITH ", 1)
    + ") SELECT facility_id, action, crm_id, json_merge_patch('{}', to_json(struct_pack("
    "Account_Name := facility_name, Billing_Street := address, Billing_City := city, Billing_State := state, "
    "Billing_Code := zip, cf_lead_score := score, cf_reason_codes := NULLIF(reason_codes, ''), "
    "cf_tank_capacity_bucket := NULLIF(capacity_bucket, ''), cf_generator_flag := false, "
    f"cf_sector_confidence := sector_confidence, cf_sector_primary := CASE sector {_PICK} ELSE 'Unknown' END"
    ")))::VARCHAR AS payload FROM plan")
