"""A stored warehouse: versions that switch at once, refreshes, and joins without a shuffle."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from canvass.operators import regional
from canvass.operators.quality import ValidationError
from canvass.operators.warehouse import STAGE_RESULTS_COLUMNS, stage_long
from canvass.plans import jobs, stored
from canvass.sources import tables
from tests.compare import rows_of

LONG_MODELS = ("stage_results", "fact_ballots")


def _build(spark, root, place, database, long_df=None):
    return jobs.build_warehouse_job(
        spark, tables.senate_returns(spark, root), tables.partylist_returns(spark, root),
        tables.precinct_results(spark, root) if long_df is None else long_df,
        tables.ballot_headers(spark, root), place, database,
    )


@pytest.fixture(scope="module")
def built(spark, small, tmp_path_factory):
    place = str(tmp_path_factory.mktemp("built"))
    _build(spark, small, place, "canvass_full")
    return place


def _votes_by_name(spark, database):
    """The vote fact with names instead of ids, which a refresh may number otherwise."""
    fact, precincts, candidates = (spark.table(f"{database}.{t}") for t in ("fact_votes", "dim_precinct", "dim_candidate"))
    return fact.join(precincts, "PRECINCT_ID").join(candidates, "CANDIDATE_ID").drop("PRECINCT_ID", "CANDIDATE_ID")


def test_refreshes_equal_a_full_build(spark, small, built, scratch):
    scraped = tables.precinct_results(spark, small)
    early, middle = F.col("Scraped_At") < "2025-05-13", F.col("Scraped_At") < "2025-05-14"
    _build(spark, small, scratch, "canvass_grown", scraped.where(early))
    first = {tuple(r[1:]): r[0] for r in spark.table("canvass_grown.dim_precinct").collect()}
    jobs.refresh_warehouse_job(spark, scraped.where(middle), scratch, "canvass_grown")
    counts = jobs.refresh_warehouse_job(spark, scraped.where(~early), scratch, "canvass_grown")
    assert rows_of(_votes_by_name(spark, "canvass_grown")) == rows_of(_votes_by_name(spark, "canvass_full"))
    assert rows_of(spark.table("canvass_grown.stage_results")) == rows_of(spark.table("canvass_full.stage_results"))
    assert {r.table_name: r.row_count for r in counts.collect()} == {
        name: spark.table(f"canvass_full.{name}").count() for name in jobs.WAREHOUSE_MODELS
    }
    now = {tuple(r[1:]): r[0] for r in spark.table("canvass_grown.dim_precinct").collect()}
    assert len(now) > len(first) and all(now[place] == number for place, number in first.items() if place in now)


def test_opening_another_warehouse_replaces_the_names(spark, small, built, scratch):
    few = tables.precinct_results(spark, small).where("Precinct_Code % 3 = 0")
    _build(spark, small, scratch, "canvass_other", few)
    rows = {}
    for place in (built, scratch, built):
        jobs.open_warehouse(spark, place, "canvass_opened")
        rows.setdefault(place, []).append(spark.table("canvass_opened.fact_votes").count())
    assert rows[built][0] == rows[built][1] > rows[scratch][0]


def test_vote_fact_joins_precincts_without_a_shuffle(spark, built):
    jobs.open_warehouse(spark, built, "canvass_bucketed")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = spark.table("canvass_bucketed.fact_votes").join(spark.table("canvass_bucketed.dim_precinct"), "PRECINCT_ID")
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_charts_read_the_votes_once(spark, small, built):
    jobs.open_warehouse(spark, built, "canvass_once", stored.CHART_MODELS)
    lookup = tables.region_lookup(spark, small)
    charts = stored.dashboard_charts(spark, "canvass_once", lookup)
    assert charts._jdf.queryExecution().optimizedPlan().toString().count("canvass_once.fact_votes") == 1
    for chart, position in (("senate_regions", "Senator"), ("partylist_regions", "Party List")):
        alone = stored.region_ranking(spark, "canvass_once", lookup, position)
        assert rows_of(charts.where(F.col("CHART") == chart).select("RANK", "LABEL", "VOTES")) == rows_of(
            alone.select("RANK", F.col("SHORT").alias("LABEL"), F.col("TOTAL_VOTES").alias("VOTES"))
        )


def test_contests_are_ranked_apart_on_odd_rows(spark):
    """Made up for the test: repeated votes, and missing votes, ids, regions and positions."""
    votes = spark.createDataFrame(
        [(1, 1, 5), (1, 1, 5), (1, 2, 7), (2, 1, None), (2, 2, 9), (3, 1, 4), (None, 1, 8), (1, None, 8), (1, 3, 8)],
        "PRECINCT_ID long, CANDIDATE_ID long, VOTES long",
    )
    precincts = spark.createDataFrame([(1, "R1"), (2, "R2"), (3, None)], "PRECINCT_ID long, REGION string")
    candidates = spark.createDataFrame([(1, "Senator"), (2, "Party List"), (3, None)], "CANDIDATE_ID long, POSITION string")
    lookup = spark.createDataFrame(
        [("R1", "One", "1"), ("R2", "Two", None)], "region_code string, geo_name string, short_name string"
    )

    def ranked(position):
        return regional.region_ranking(regional.regional_votes(votes, precincts, candidates, lookup, position), lookup)

    both = ranked(["Senator", "Party List"])
    for position in ("Senator", "Party List"):
        assert rows_of(both.where(F.col("POSITION") == position).drop("POSITION")) == rows_of(ranked(position))
    assert both.count() == 4


def test_another_process_draws_the_charts(spark, small, built):
    """A session that did not build the warehouse opens it by its place alone."""
    jobs.open_warehouse(spark, built, "canvass_charts", stored.CHART_MODELS)
    here = stored.dashboard_charts(spark, "canvass_charts", tables.region_lookup(spark, small))
    assert {r.CHART for r in here.collect()} == {"senate_winners", "qualified_parties", "senate_regions", "partylist_regions"}
    code = (
        "from canvass.plans import jobs, stored\nfrom canvass.session import build_session\nfrom canvass.sources import tables\n"
        f"s = build_session(master='local[2]', shuffle_partitions=2)\njobs.open_warehouse(s, {built!r}, 'fresh', stored.CHART_MODELS)\n"
        f"print('bars', stored.dashboard_charts(s, 'fresh', tables.region_lookup(s, {small!r})).count())\n"
    )
    home = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, cwd=home, timeout=300, check=False)
    assert f"bars {here.count()}" in done.stdout, done.stderr[-2000:]
