"""Classifiers as Column expressions: fuel, status, capacity, sector, permit, bid."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import presets as P
from .text import col_, strip


def diesel_flag(code: Column | str, codes=P.DIESEL_CODES) -> Column:
    """Stripped, upper-cased product code is a diesel-like code; null is false."""
    return F.coalesce(F.upper(strip(code)).isin(*codes), F.lit(False))


def active_flag(status: Column | str, active=P.ACTIVE_STATUS) -> Column:
    """Stripped, upper-cased status equals the active code; null is false."""
    return F.upper(strip(status)).eqNullSafe(F.lit(active))


def capacity_bucket(gallons: Column | str, buckets=P.CAPACITY_BUCKETS,
                    smallest=P.SMALLEST_BUCKET) -> Column:
    """Bucket label by inclusive lower bounds; null and small values get the smallest."""
    g = col_(gallons)
    expr = None
    for bound, label in buckets:
        expr = F.when(g >= bound, label) if expr is None else expr.when(g >= bound, label)
    return expr.otherwise(smallest)


def _any_contains(text: Column, words) -> Column:
    return reduce(lambda a, b: a | b, [text.contains(w) for w in words])


def _any_prefix(code: Column, prefixes) -> Column:
    return reduce(lambda a, b: a | b, [code.startswith(p) for p in prefixes])


def sector(code: Column | str, title: Column | str, rules=P.SECTOR_RULES,
           fallback=P.SECTOR_FALLBACK, unknown=P.SECTOR_UNKNOWN) -> Column:
    """First hit of the sector cascade as struct(sector_primary, sector_confidence, subsector_notes).

    Per rule the code test (confidence 100) is tried before the title keywords (70);
    null code and title count as ''.
    """
    c = F.coalesce(col_(code), F.lit(""))
    t = F.lower(F.coalesce(col_(title), F.lit("")))
    title_note = F.concat(F.lit("Title keyword: "), F.substring(t, 1, 50))
    branches: list[tuple[Column, str, int, Column]] = []
    for r in rules:
        for ex in r.exact:
            note = P.DATA_CENTER_NOTE if ex == "518210" else "Exact NAICS match"
            branches.append((c == ex, r.sector, 100, F.lit(note)))
        if r.prefixes:
            branches.append((_any_prefix(c, r.prefixes), r.sector, 100, F.lit(r.code_note)))
        if r.keywords:
            branches.append((_any_contains(t, r.keywords), r.sector, 70, title_note))
    fb_sector, fb_prefixes, fb_conf, fb_note = fallback
    branches.append((_any_prefix(c, fb_prefixes), fb_sector, fb_conf, F.lit(fb_note)))

    # The index of the first branch that fires, then three lookups by index,
    # keeps the expression small enough for whole-stage code generation.
    idx = None
    for i, (cond, _, _, _) in enumerate(branches, start=1):
        idx = F.when(cond, F.lit(i)) if idx is None else idx.when(cond, F.lit(i))
    idx = idx.otherwise(F.lit(len(branches) + 1))
    sectors = F.array(*[F.lit(b[1]) for b in branches], F.lit(unknown[0]))
    confs = F.array(*[F.lit(b[2]) for b in branches], F.lit(unknown[1]))
    notes = F.array(*[b[3] for b in branches], F.lit(unknown[2]))
    return F.struct(
        F.element_at(sectors, idx).alias("sector_primary"),
        F.element_at(confs, idx).cast("int").alias("sector_confidence"),
        F.element_at(notes, idx).alias("subsector_notes"),
    )


def permit_class(description: Column | str, classes=P.PERMIT_CLASSES) -> Column:
    """First class with a phrase contained in the lower-cased description; else null."""
    d = F.lower(F.coalesce(col_(description), F.lit("")))
    out = None
    for name, phrases in classes:
        cond = _any_contains(d, phrases)
        out = F.when(cond, name) if out is None else out.when(cond, name)
    return out


def bid_relevance(title: Column | str, description: Column | str,
                  keywords=P.BID_KEYWORDS) -> Column:
    """Share of keywords contained in lower-cased 'title description' (nulls as '')."""
    t = F.lower(F.concat(F.coalesce(col_(title), F.lit("")), F.lit(" "),
                         F.coalesce(col_(description), F.lit(""))))
    hits = reduce(lambda a, b: a + b, [t.contains(k).cast("int") for k in keywords])
    return hits.cast("double") / F.lit(float(len(keywords)))


def hazmat_flag(value: Column | str) -> Column:
    """Upper-cased, unstripped value is Y, YES, TRUE or 1."""
    return F.coalesce(F.upper(col_(value)).isin("Y", "YES", "TRUE", "1"), F.lit(False))


def diesel_fuel(fuel: Column | str, markers=P.DIESEL_FUEL_MARKERS) -> Column:
    """Upper-cased fuel type contains a diesel marker; null is false."""
    u = F.upper(col_(fuel))
    return F.coalesce(_any_contains(u, markers), F.lit(False))
