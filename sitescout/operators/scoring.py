"""Additive rule scoring: score, tier, ordered reason codes and reason text.

Scoring is one projection: every rule is a ``when`` expression over the row,
so it runs in whole-stage codegen with no shuffle and no Python. A rule whose
column is absent from the table does not fire.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import presets as P
from ..functions.text import thousands

SCORE_COLUMNS = ("score", "tier", "reason_codes", "reason_text")


def _col(df: DataFrame, name: str) -> Column | None:
    return F.col(name) if name in df.columns else None


def _flag(df: DataFrame, names) -> Column | None:
    cols = [F.coalesce(F.col(n).cast("boolean"), F.lit(False)) for n in names if n in df.columns]
    if not cols:
        return None
    out = cols[0]
    for c in cols[1:]:
        out = out | c
    return out


def _fleet(df: DataFrame) -> Column | None:
    """Fleet size, or power units when that is null or 0 (scoring order)."""
    fs, pu = _col(df, "fleet_size"), _col(df, "power_units")
    if fs is None and pu is None:
        return None
    if fs is None:
        return pu
    if pu is None:
        return fs
    return F.when(F.coalesce(fs, F.lit(0)) != 0, fs).otherwise(pu)


def _conditions(df: DataFrame, rules) -> list[tuple[P.Rule, Column]]:
    """(rule, fires) for every rule whose columns exist; exclusive groups chain."""
    out: list[tuple[P.Rule, Column]] = []
    taken: dict[str, Column] = {}
    for r in rules:
        if r.kind == "flag":
            cond = _flag(df, r.columns)
        elif r.kind == "equals":
            c = _col(df, r.columns[0])
            cond = None if c is None else c.eqNullSafe(F.lit(r.value))
        elif r.kind == "at_most":
            c = _col(df, r.columns[0])
            cond = None if c is None else F.coalesce(c <= F.lit(r.value), F.lit(False))
        elif r.kind == "fleet_at_least":
            c = _fleet(df)
            cond = None if c is None else F.coalesce((c != 0) & (c >= F.lit(r.value)), F.lit(False))
        else:
            raise ValueError(f"unknown rule kind {r.kind}")
        if cond is None:
            continue
        if r.group is not None:
            prior = taken.get(r.group)
            fires = cond if prior is None else (~prior & cond)
            taken[r.group] = cond if prior is None else (prior | cond)
            cond = fires
        out.append((r, cond))
    return out


def _phrase(df: DataFrame, r: P.Rule) -> Column:
    if r.group == "capacity":
        cap = _col(df, "capacity_gal")
        default = F.lit(P.CAPACITY_DEFAULTS[r.code])
        v = default if cap is None else F.when(F.coalesce(cap, F.lit(0.0)) != 0,
                                                F.concat(thousands(cap), F.lit(" gal"))).otherwise(default)
        return F.concat(F.lit("Diesel tanks "), v, F.lit(" gal"))
    if r.group == "fleet":
        pu, fs = _col(df, "power_units"), _col(df, "fleet_size")
        default = F.lit(P.FLEET_DEFAULTS[r.code])
        cands = [c for c in (pu, fs) if c is not None]
        v = default
        for c in reversed(cands):
            v = F.when(F.coalesce(c, F.lit(0)) != 0, c.cast("string")).otherwise(v)
        return F.concat(F.lit("FMCSA fleet size "), v, F.lit(" power units"))
    if r.group == "distance":
        d = _col(df, "distance_miles")
        default = F.lit(P.DISTANCE_DEFAULTS[r.code])
        v = F.when(F.coalesce(d, F.lit(0.0)) != 0,
                   F.concat(F.format_string("%.1f", F.bround(d, 1)), F.lit(" miles"))).otherwise(default)
        return F.concat(v, F.lit(" miles from base"))
    if r.group == "sector":
        return F.lit(r.code)
    return F.lit(r.phrase)


def score_columns(df: DataFrame, rules: P.RuleSet = P.DEFAULT_RULES) -> dict[str, Column]:
    """Column expressions for score, tier, reason_codes (comma-joined) and reason_text."""
    conds = _conditions(df, rules.rules)
    if conds:
        total = sum((F.when(c, F.lit(r.points)).otherwise(F.lit(0)) for r, c in conds), F.lit(0))
    else:
        total = F.lit(0)
    score = F.least(total, F.lit(rules.cap)).cast("int")
    tier = None
    for bound, name in rules.tiers:
        tier = F.when(score >= bound, name) if tier is None else tier.when(score >= bound, name)
    tier = tier.otherwise(rules.lowest_tier) if tier is not None else F.lit(rules.lowest_tier)
    codes = F.array_compact(F.array(*[F.when(c, F.lit(r.code)) for r, c in conds])) if conds \
        else F.array().cast("array<string>")
    texts = F.array_compact(F.array(*[F.when(c, _phrase(df, r)) for r, c in conds])) if conds \
        else F.array().cast("array<string>")
    return {
        "score": score,
        "tier": tier,
        "reason_codes": F.array_join(codes, ","),
        "reason_text": F.array_join(texts, "; "),
    }


def score_entities(df: DataFrame, rules: P.RuleSet = P.DEFAULT_RULES) -> DataFrame:
    """Add score, tier, reason_codes and reason_text to every row."""
    return df.withColumns(score_columns(df, rules))
