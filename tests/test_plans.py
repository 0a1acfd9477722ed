"""Physical plans: matching uses equi-joins only, scoring adds no shuffle and no Python."""

from __future__ import annotations

import pytest

from sitescout.plans import leads, scores, signals, universe


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [universe.sector_match, universe.place_match,
                                 
                                 universe.name_clusters])
def test_no_pairwise_joins(spark, small, job):
    text = plan_text(job(spark, small))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text


def test_scoring_is_one_projection(spark, small):
    built = plan_text(universe.build_universe(spark, small))
    scored = plan_text(scores.score_entities(spark, small))
    # Scoring is a projection over the build: it adds no shuffle or join (the
    # optimizer may even drop joins whose columns the scores do not read).
    for op in ("Exchange", "SortMergeJoin", "BroadcastHashJoin", "ShuffledHashJoin"):
        assert scored.count(op) <= built.count(op), op
    assert "EvalPython" not in scored


def test_scan_prunes_columns_and_pushes_filters(spark, small):
    text = plan_text(universe.ingest_tanks(spark, small).select("tank_row").filter("tank_row > 10"))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<tank_row:bigint" in scan
    assert "PushedFilters: [IsNotNull(tank_row), GreaterThan(tank_row,10)]" in scan


@pytest.mark.parametrize("job, sources", [
    (universe.build_universe, ("tanks", "places")), (universe.place_match, ("tanks", "places")), (universe.sector_match, ("tanks",)),
    (leads.lead_view, ("tanks", "places", "business_listings")), (signals.entity_flags, ("tanks", "places", "business_listings"))])
def test_sources_are_cleaned_once(spark, small, job, sources):
    """Steps that share cleaned rows read them from storage, not each from the source again."""
    read = job(spark, small).inputFiles()
    assert read
    for name in sources:
        assert not [file for file in read if f"/{name}.parquet" in file]
