"""The natural-key shortcuts equal the id-based star joins, fan-out included.

The odd tables hold precinct codes with several geography tuples and names
with several (position, party) pairs, so every join there fans out.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from canvass.operators import regional
from canvass.operators import warehouse as wh
from canvass.plans.warehouse import Models
from canvass.sources import tables
from tests.compare import rows_of


def test_regional_sums_match_the_id_based_star(spark, odd):
    m = Models(spark, odd)
    lookup = tables.region_lookup(spark, odd)
    for position in ("Senator", "Party List"):
        by_ids = regional.regional_votes(
            m.fact_votes, m.dim_precinct, m.dim_candidate, lookup, position
        )
        by_keys = regional.label_regions(
            regional.staged_votes_by_region(m.shared_stage, F.col("POSITION") == position),
            lookup,
        )
        assert rows_of(by_ids) == rows_of(by_keys)


def test_overview_matches_the_id_based_star(spark, odd):
    m = Models(spark, odd)
    by_ids = wh.overview_stats(m.fact_votes, m.dim_precinct, m.dim_candidate)
    assert rows_of(by_ids) == rows_of(wh.staged_overview(m.shared_stage))


def test_build_star_keeps_fact_rows(spark, small):
    star = wh.build_star(
        tables.precinct_results(spark, small), tables.senate_returns(spark, small)
    )
    assert star.fact_votes.count() == star.stage_results.count()
    assert star.fact_ballots.count() == star.stage_ballots.count()
    assert wh.check_unique_ids(star).count() == 0
    assert wh.orphan_keys(star).count() == 0


def test_narrow_stage_equals_projected_cleaning(spark, odd):
    raw = tables.precinct_results(spark, odd)
    assert rows_of(wh.stage_long(raw)) == rows_of(wh.stage_results(wh.clean_long(raw)))
