"""Invariants between analyses, checked on the sf0.01 tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from canvass.operators import wide
from canvass.plans import contests, jobs, profile, warehouse
from canvass.sources import tables


def _total(df, column):
    return df.agg(F.sum(column)).first()[0]


def test_facts_keep_rows_and_votes(spark, medium):
    staged = warehouse.stage_results(spark, medium)
    votes = warehouse.fact_votes(spark, medium)
    assert votes.count() == staged.count()
    assert _total(votes, "VOTES") == _total(staged, "VOTES")
    ballots = warehouse.fact_ballots(spark, medium)
    assert ballots.count() == warehouse.stage_ballots(spark, medium).count()


def test_unpivot_preserves_domestic_column_sums(spark, medium):
    long = warehouse.senate_votes_long(spark, medium)
    ranked = contests.senate_rankings(spark, medium)
    per_name = {r[0]: r[1] for r in long.groupBy("CANDIDATE_NAME").agg(F.sum("VOTES")).collect()}
    assert per_name == {r.CANDIDATE_NAME: r.TOTAL_VOTES for r in ranked.collect()}


def test_counts_add_up_to_row_counts(spark, medium):
    rows = tables.senate_returns(spark, medium).count()
    assert _total(profile.precincts_per_region(spark, medium), "precinct_count") == rows
    assert _total(jobs.wide_split_audit(spark, medium), "rows") == rows
    long_rows = tables.precinct_results(spark, medium).count()
    assert _total(profile.rows_per_position(spark, medium), "row_count") == long_rows
    profile_rows = profile.column_profile(spark, medium).collect()
    assert all(r.non_null + r.null_count == rows for r in profile_rows)
