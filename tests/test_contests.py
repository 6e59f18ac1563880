"""Contest rankings, winners, seats and reports against the SQL stating their results."""

from __future__ import annotations

import pytest

from canvass.plans import contests
from tests.compare import assert_matches_sql, schema_of

CASES = [
    (contests.senate_rankings, contests.SENATE_RANKINGS_SQL),
    (contests.partylist_rankings, contests.PARTYLIST_RANKINGS_SQL),
    (contests.partylist_rankings_all_modes, contests.PARTYLIST_RANKINGS_ALL_MODES_SQL),
    (contests.senate_winners, contests.SENATE_WINNERS_SQL),
    (contests.qualified_parties, contests.QUALIFIED_PARTIES_SQL),
    (contests.seat_summary, contests.SEAT_SUMMARY_SQL),
    (contests.top_candidates, contests.TOP_CANDIDATES_SQL),
    (contests.stack_candidate_totals, contests.STACK_CANDIDATE_TOTALS_SQL),
    (contests.senate_results_report, contests.SENATE_RESULTS_REPORT_SQL),
    (contests.partylist_results_report, contests.PARTYLIST_RESULTS_REPORT_SQL),
    (contests.wide_totals, contests.WIDE_TOTALS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_matches_stated_sql(spark, request, folder, query, sql):
    root = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, root), sql, root)


def test_senate_rankings_schema_and_laws(spark, medium):
    df = contests.senate_rankings(spark, medium)
    assert schema_of(df) == [
        ("RANK", "bigint"),
        ("CANDIDATE_NAME", "string"),
        ("TOTAL_VOTES", "bigint"),
        ("VOTE_PERCENTAGE", "double"),
        ("WINNER", "boolean"),
    ]
    rows = df.orderBy("RANK").collect()
    assert [r.RANK for r in rows] == list(range(1, len(rows) + 1))
    assert sum(r.WINNER for r in rows) == 12
    assert abs(sum(r.VOTE_PERCENTAGE for r in rows) - 100) <= 0.1
    totals = [r.TOTAL_VOTES for r in rows]
    assert totals == sorted(totals, reverse=True)


def test_partylist_seats_at_most_63(spark, medium):
    rows = contests.partylist_rankings(spark, medium).collect()
    assert sum(r.SEATS for r in rows) <= 63
    assert {r.SEATS for r in rows if r.RANK <= 3} == {3}
