"""Physical plans: filters and columns reach the scan, no Python runs per row."""

from __future__ import annotations

import pytest

from canvass.plans import contests, warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rankings_read_only_needed_columns(spark, small):
    plan = _plan(contests.senate_rankings(spark, small))
    assert "province" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert plan.count("FileScan parquet") + plan.count("Scan parquet") >= 1


def test_wide_totals_scan_once(spark, small):
    plan = _plan(contests.wide_totals(spark, small))
    assert plan.count("senate_returns.parquet") == 1


def test_dedup_combines_before_the_shuffle(spark, small):
    plan = _plan(warehouse.stage_results(spark, small))
    shuffle = plan.index("Exchange hashpartitioning")
    assert "WindowGroupLimit" in plan[shuffle:] and "Partial" in plan[shuffle:]


def test_wide_party_list_scans_stay_vectorized(spark, small):
    df = contests.partylist_rankings_all_modes(spark, small)
    df.collect()
    plan = _plan(df)
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "partylist" in line]
    assert scans and all("Batched: true" in line for line in scans)


def test_vote_cells_of_all_machines_are_not_broadcast(spark, small):
    from canvass.plans import machines

    joins = [line for line in _plan(machines.ticket_affinity(spark, small)).splitlines() if "Join" in line and "machineId" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_sampling_sorts_only_rows_of_the_least_name(spark, small):
    from canvass.plans import profile

    plan = _plan(profile.sample_per_position(spark, small))
    assert "BroadcastHashJoin" in plan[plan.index("SortAggregate"):]


@pytest.mark.parametrize("build", [warehouse.fact_votes, warehouse.overview_stats])
def test_cleaned_votes_stay_in_place_whatever_the_dimensions_measure(spark, small, build):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(build(spark, small))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # A join that sorts shuffles its rows: only sums per precinct code may go there.
    for part in plan.split("SortMergeJoin")[1:]:
        assert "CANDIDATE_NAME" not in part.splitlines()[0]
        assert "HashAggregate" in part.split("FileScan")[0]
    assert "BroadcastHashJoin [CANDIDATE_NAME" in plan
