"""Lead selection and CRM sync: lead views, review queue, sync ledger, sync plan, payloads.

The CRM itself is outside Spark. Planned work leaves as an outbox table of
JSON payloads, and delivery outcomes return as a receipts table that updates
the ledger. Every step is a join or a grouped aggregate; no step walks rows
on the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import presets as P
from ..functions.text import strip
from .tables import first_by, last_by, ordinal

LEAD_TIERS = ("Tier A", "Tier B")
LEDGER_COLUMNS = ("entity_id", "crm_id", "crm_type", "synced_at", "sync_status")

# Capacity classes of the review filter and the buckets each holds.
CAPACITY_CLASSES = {
    "large": ("10K-20K", "20K+"),
    "medium": ("5K-10K",),
    "small": ("1K-5K", "<1K"),
}


def sector_of_entities(match_signals: DataFrame) -> DataFrame:
    """(facility_id, sector) from the 'sector' signals."""
    return (match_signals.filter(F.col("signal_type") == "sector")
            .select(F.col("entity_id").alias("facility_id"), F.col("signal_value").alias("sector")))


def lead_rows(scored: DataFrame, sectors: DataFrame, tiers=LEAD_TIERS) -> DataFrame:
    """Scored entities of the lead tiers with ``sector`` ('Unknown' without a sector signal)."""
    leads = scored.filter(F.col("tier").isin(*tiers))
    return (leads.join(sectors, "facility_id", "left")
            .withColumn("sector", F.coalesce(F.col("sector"), F.lit("Unknown"))))


# --------------------------------------------------------------------------
# Sync ledger
# --------------------------------------------------------------------------

def ledger_updates(receipts: DataFrame) -> DataFrame:
    """Receipts as ledger rows, with ``receipt_id`` kept as the tie-breaker.

    A receipt with a null outcome says nothing and is ignored.
    """
    ok = F.col("ok")
    return receipts.filter(ok.isNotNull()).select(
        F.col("facility_id").alias("entity_id"),
        F.when(ok, F.col("crm_id")).otherwise(F.lit("")).alias("crm_id"),
        F.lit("Account").alias("crm_type"),
        F.col("received_at").cast("timestamp_ntz").alias("synced_at"),
        F.when(ok, F.lit("success")).otherwise(F.lit("error")).alias("sync_status"),
        F.col("receipt_id").cast("long").alias("receipt_id"))


def merge_ledger(ledger: DataFrame | None, receipts: DataFrame) -> DataFrame:
    """The ledger after applying receipts: per entity the latest outcome wins
    (latest ``synced_at``, then highest ``receipt_id``).

    The merge is a grouped maximum, so applying the same receipts again, in
    any order or split into any batches, gives the same ledger. The stored
    ledger keeps ``receipt_id`` for that reason.
    """
    updates = ledger_updates(receipts)
    both = updates if ledger is None else ledger.select(*updates.columns).unionByName(updates)
    return last_by(both, ["entity_id"], [F.col("synced_at"), F.col("receipt_id")]).select(
        *LEDGER_COLUMNS, "receipt_id")


def synced_ids(ledger: DataFrame) -> DataFrame:
    """Entity ids with a successful delivery."""
    return ledger.filter(F.col("sync_status") == "success").select(
        F.col("entity_id").alias("facility_id"))


def unsynced(leads: DataFrame, ledger: DataFrame) -> DataFrame:
    """Leads without a successful delivery; failed deliveries are tried again."""
    return leads.join(synced_ids(ledger), "facility_id", "left_anti")


# --------------------------------------------------------------------------
# Selection
# --------------------------------------------------------------------------

def top_leads(leads: DataFrame, ledger: DataFrame, limit: int = 100) -> DataFrame:
    """The first ``limit`` leads by score (then facility id, tank row), then synced ones removed.

    The limit applies before removal, so fewer than ``limit`` rows may return;
    ``rank`` is the position before removal.
    """
    order = [F.desc("score"), F.asc("facility_id"), F.asc("tank_row")]
    top = leads.orderBy(*order).limit(limit)
    # At most ``limit`` rows: ranking them in one window is bounded.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return unsynced(ranked, ledger)


def rank_within(rows: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """1-based position of each row in ``order``, for a row set of bounded size."""
    return rows.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def fuel_label(is_diesel: Column) -> Column:
    return F.when(F.coalesce(is_diesel, F.lit(False)), F.lit("Diesel-like")).otherwise(F.lit("Non-diesel"))


def address_label(address: Column, city: Column, state: Column, zip_: Column,
                  width: int = 50) -> Column:
    """'street, city, state zip' with null parts as '', cut to ``width`` characters plus '...'."""
    text = F.concat(F.coalesce(address, F.lit("")), F.lit(", "), F.coalesce(city, F.lit("")),
                    F.lit(", "), F.coalesce(state, F.lit("")), F.lit(" "), F.coalesce(zip_, F.lit("")))
    return F.when(F.length(text) > width, F.concat(F.substring(text, 1, width), F.lit("..."))) \
        .otherwise(text)


def review_queue(leads: DataFrame, ledger: DataFrame, limit: int = 50) -> DataFrame:
    """Best unsynced lead per facility, in review order, with display labels.

    Review order is score descending, facility name ascending with nulls last,
    then tank row. The best row per facility is a grouped minimum, so a
    facility with many tanks does not meet in one task.
    """
    key = [-F.col("score"), F.col("facility_name").isNull(), F.col("facility_name"), F.col("tank_row")]
    best = first_by(leads, ["facility_id"], key)
    open_ = unsynced(best, ledger)
    order = [F.desc("score"), F.asc_nulls_last("facility_name"), F.asc("tank_row")]
    top = open_.orderBy(*order).limit(limit)
    ranked = rank_within(top, order)
    return ranked.select(
        "rank", "tank_row", "facility_id", "facility_name", "score", "tier", "sector",
        fuel_label(F.col("is_diesel_like")).alias("fuel_label"),
        address_label(F.col("address"), F.col("city"), F.col("state"), F.col("zip")).alias("address_label"))


def facet_values(leads: DataFrame) -> DataFrame:
    """(facet, value, ord): distinct counties, and sectors other than 'Unknown'."""
    counties = leads.filter(F.col("county").isNotNull()).select(
        F.lit("county").alias("facet"), F.col("county").alias("value"))
    sectors = leads.filter(F.col("sector") != "Unknown").select(
        F.lit("sector").alias("facet"), F.col("sector").alias("value"))
    vals = counties.unionByName(sectors).distinct()
    # One group per facet, holding only that facet's distinct values.
    w = Window.partitionBy("facet").orderBy("value")
    return vals.withColumn("ord", F.row_number().over(w).cast("int"))


def facet_filter(leads: DataFrame, tier: str | None = None, sector: str | None = None,
                 county: str | None = None, fuel: str | None = None,
                 capacity: str | None = None) -> DataFrame:
    """Leads meeting every given facet; a facet left as None imposes nothing."""
    cond = F.lit(True)
    if tier is not None:
        cond = cond & (F.col("tier") == tier)
    if sector is not None:
        cond = cond & (F.col("sector") == sector)
    if county is not None:
        cond = cond & (F.col("county") == county)
    if fuel is not None:
        want = fuel.lower() == "diesel"
        cond = cond & F.coalesce(F.col("is_diesel_like") == F.lit(want), F.lit(False))
    if capacity is not None:
        cond = cond & F.col("capacity_bucket").isin(*CAPACITY_CLASSES[capacity])
    return leads.filter(cond)


def lead_search(leads: DataFrame, pattern: str,
                columns=("facility_name", "address", "city")) -> DataFrame:
    """Leads where the lower-cased pattern, as a regular expression, is found in a
    lower-cased name, address or city. Null fields never match."""
    cond = None
    for c in columns:
        hit = F.coalesce(F.lower(F.col(c)).rlike(pattern.lower()), F.lit(False))
        cond = hit if cond is None else cond | hit
    return leads.filter(cond)


# --------------------------------------------------------------------------
# Sync plan and payloads
# --------------------------------------------------------------------------

def name_match_key(c: Column) -> Column:
    """Account-name comparison key: case and surrounding white space ignored."""
    return F.lower(strip(c))


def sync_plan(leads: DataFrame, accounts: DataFrame) -> DataFrame:
    """Plan account updates and creates for leads (one per facility) against accounts.

    Leads are in order score descending, facility id ascending; ``seq`` is that
    1-based order. A lead whose name matches accounts updates the earliest
    created one (ties to the lowest crm_id). Otherwise the first lead of its
    name creates the account and later leads of that name update the account
    just created ('update_created', crm_id unknown until delivery). Leads
    without a name always create.
    """
    per_facility = first_by(leads, ["facility_id"], [-F.col("score"), F.col("tank_row")])
    seq = ordinal(per_facility, [F.desc("score"), F.asc("facility_id")], "seq")
    seq = seq.withColumn("_name", name_match_key(F.col("facility_name")))
    acc = (accounts.select(name_match_key(F.col("account_name")).alias("_name"), "created_at", "crm_id")
           .filter(F.col("_name").isNotNull()))
    earliest = first_by(acc, ["_name"], [F.col("created_at"), F.col("crm_id")]).select(
        "_name", F.col("crm_id").alias("_account"))
    named = F.col("_name").isNotNull() & (F.col("_name") != "")
    first_of_name = (seq.filter(named).groupBy("_name").agg(F.min("seq").alias("_first")))
    j = seq.join(earliest, "_name", "left").join(first_of_name, "_name", "left")
    action = (F.when(~named, F.lit("create"))
              .when(F.col("_account").isNotNull(), F.lit("update"))
              .when(F.col("seq") == F.col("_first"), F.lit("create"))
              .otherwise(F.lit("update_created")))
    return j.withColumns({
        "action": action,
        "crm_id": F.when(named & F.col("_account").isNotNull(), F.col("_account")),
        "seq": F.col("seq").cast("int"),
    }).drop("_name", "_account", "_first")


def picklist(sector: Column, mapping=P.SECTOR_PICKLIST) -> Column:
    """CRM picklist value of a sector; anything unlisted is 'Unknown'."""
    out = F.lit("Unknown")
    for name, value in reversed(list(mapping.items())):
        out = F.when(sector == name, F.lit(value)).otherwise(out)
    return out


def _non_empty(c: Column) -> Column:
    return F.when(c != "", c)


def account_payload(rows: DataFrame, generator_flag: Column | None = None,
                    fleet_size: Column | None = None) -> Column:
    """Account JSON: fields with a null value are left out of the object."""
    fields = [
        F.col("facility_name").alias("Account_Name"),
        F.col("address").alias("Billing_Street"),
        F.col("city").alias("Billing_City"),
        F.col("state").alias("Billing_State"),
        F.col("zip").alias("Billing_Code"),
        F.col("score").alias("cf_lead_score"),
        _non_empty(F.col("reason_codes")).alias("cf_reason_codes"),
        _non_empty(F.col("capacity_bucket")).alias("cf_tank_capacity_bucket"),
    ]
    if fleet_size is not None:
        fields.append(fleet_size.alias("cf_fleet_size"))
    fields += [
        (generator_flag if generator_flag is not None else F.lit(False)).alias("cf_generator_flag"),
        F.col("sector_confidence").alias("cf_sector_confidence"),
        picklist(F.col("sector")).alias("cf_sector_primary"),
    ]
    return F.to_json(F.struct(*fields))


def contact_payload(first_name: Column, last_name: Column, account_id: Column,
                    email: Column, phone: Column) -> Column:
    """Contact JSON: names always; the account link, email and phone when not empty."""
    return F.to_json(F.struct(
        F.coalesce(first_name, F.lit("")).alias("First_Name"),
        F.coalesce(last_name, F.lit("")).alias("Last_Name"),
        F.when(_non_empty(account_id).isNotNull(), F.struct(account_id.alias("id"))).alias("Account_Name"),
        _non_empty(email).alias("Email"),
        _non_empty(phone).alias("Phone")))


def deal_payload(deal_name: Column, account_id: Column, stage: Column, amount: Column) -> Column:
    """Deal JSON: name, account link and stage; the amount when not null (0 included)."""
    return F.to_json(F.struct(
        deal_name.alias("Deal_Name"),
        F.struct(account_id.alias("id")).alias("Account_Name"),
        stage.alias("Stage"),
        amount.alias("Amount")))
