"""Operators on small hand-built tables, including dirty and tied rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from canvass.operators import (
    quality,
    rankings,
    reconcile,
    regional,
    results,
    wide,
)
from canvass.operators import warehouse as wh
from canvass.operators.ids import dense_ids
from tests import fixtures


def test_negative_rows_skip_nulls_and_doubles(spark):
    df = spark.createDataFrame(
        [(None, -1, 1.0), (1, 2, -5.0), (3, None, 0.0)], "a long, b long, x double"
    )
    assert [tuple(r) for r in quality.negative_rows(df).collect()] == [(None, -1, 1.0)]
    one = spark.createDataFrame([(-2,), (4,), (None,)], "a long")
    assert quality.negative_rows(one).count() == 1
    assert quality.negative_row_count(one, ["a"]).first()[0] == 1
    assert quality.negative_row_count(one.limit(0), ["a"]).first()[0] == 0


def test_turnout_equal_or_null_passes(spark):
    df = fixtures.wide(
        spark,
        [("REGION I", 1, 10, 10, 1, 1, 1), ("REGION I", 2, None, 5, 1, 1, 1),
         ("REGION I", 3, 5, 6, 1, 1, 1)],
    )
    assert [r.machineId for r in quality.turnout_violations(df).collect()] == [3]


def test_gate_reports_in_order_and_raises_on_first_rule(spark):
    df = fixtures.wide(
        spark,
        [("REGION I", 1, 10, 5, -1, 1, 1), ("REGION ZZ", 2, 10, 5, 1, 1, 1),
         (None, 3, 10, 5, 1, 1, 1)],
    )
    report = {r.rule: (r.rule_order, r.violations) for r in quality.gate_report(df).collect()}
    assert report == {"negative": (1, 1), "turnout": (2, 0), "region": (3, 1)}
    with pytest.raises(quality.ValidationError) as err:
        quality.enforce_gate(quality.gate_report(df))
    assert err.value.rule == "negative" and err.value.violations == 1


def test_missing_and_unknown_regions(spark):
    df = fixtures.wide(spark, [("Region iii", 1, 1, 1, 1, 1, 1), ("NIR", 2, 1, 1, 1, 1, 1)])
    unknown = [tuple(r) for r in quality.unknown_regions(df).collect()]
    assert unknown == [("Region iii", 1)]
    missing = {r.missing_region for r in quality.missing_regions(df).collect()}
    assert len(missing) == 19 and "NIR" not in missing and "REGION III" in missing


def test_latest_scrape_prefers_time_votes_totals_then_smallest_source(spark):
    rows = [
        (1, "A", "Senator", 5, 10, 100, "2025-05-13 00:00:00", "m1"),
        (1, "A", "Senator", 3, 10, 100, "2025-05-14 00:00:00", "m2"),  # later scrape wins
        (2, "B", "Senator", 4, 10, 100, "2025-05-14 00:00:00", "m1"),
        (2, "B", "Senator", 6, 10, 100, "2025-05-14 00:00:00", "m2"),  # more votes win
        (3, "C", "Senator", 4, 10, 100, "2025-05-14 00:00:00", None),
        (3, "C", "Senator", 4, 10, 100, "2025-05-14 00:00:00", "zz"),  # a source beats NULL
        (3, "C", "Senator", 4, 10, 100, "2025-05-14 00:00:00", "z"),  # and the smaller one wins
        (4, "D", "Senator", 4, 10, 100, "2025-05-14 00:00:00", "m"),
        (4, "D", "Senator", 4, 10, 100, "2025-05-14 00:00:00", "m"),  # exact repeat
    ]
    df = fixtures.long_rows(spark, rows)
    kept = {(r.Precinct_Code, r.Votes, r.Source) for r in results.latest_scrape(df).collect()}
    assert kept == {(1, 3, "m2"), (2, 6, "m2"), (3, 4, "z"), (4, 4, "m")}
    once = results.latest_scrape(df)
    twice = results.latest_scrape(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    spread = results.latest_scrape(df.repartition(5))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, spread.collect()))


def _senate(spark, votes_by_column, rows=None):
    labels = [f"{i}. CAND{i}, X. (P{i})" for i in range(1, len(votes_by_column) + 1)]
    data = rows or [("REGION I", 1, 10, 10, *votes_by_column)]
    return (
        fixtures.wide(spark, data, votes=len(votes_by_column)),
        fixtures.headers(spark, "senate_returns", labels),
    )


def test_tie_at_the_winner_cutoff_is_broken_by_name(spark):
    votes = [100 - i for i in range(11)] + [50, 50, 1]
    df, hdr = _senate(spark, votes)
    ranked = rankings.senate_rankings(df, hdr).orderBy("RANK").collect()
    assert sum(r.WINNER for r in ranked) == 12
    assert ranked[11].CANDIDATE_NAME == "12 CAND12, X (P12)"
    assert ranked[12].CANDIDATE_NAME == "13 CAND13, X (P13)"


def test_all_null_column_is_not_ranked_but_has_null_total(spark):
    df, hdr = _senate(
        spark,
        [5, None, 1],
        rows=[("REGION I", 1, 10, 10, 5, None, 1), ("OAV", 2, 10, 10, 1, 7, 1)],
    )
    ranked = {r.CANDIDATE_NAME for r in rankings.senate_rankings(df, hdr).collect()}
    assert ranked == {"1 CAND1, X (P1)", "3 CAND3, X (P3)"}
    domestic_totals = {
        r.Candidate_Name: r.wide_total
        for r in rankings.wide_totals(wide.domestic_rows(df), hdr, "senate_returns").collect()
    }
    assert domestic_totals["2 CAND2, X (P2)"] is None
    unpivoted = wide.votes_long(df, hdr, "senate_returns")
    assert unpivoted.count() == 2


def test_unpivot_preserves_column_sums(spark):
    rows = [("REGION I", i, 10, 10, i, 2 * i, None if i % 2 else i) for i in range(1, 9)]
    df, hdr = _senate(spark, [0, 0, 0], rows=rows)
    long = wide.votes_long(df, hdr, "senate_returns")
    sums = {r.CANDIDATE_NAME: r.s for r in long.groupBy("CANDIDATE_NAME").agg(F.sum("VOTES").alias("s")).collect()}
    assert sums == {"1 CAND1, X (P1)": 36, "2 CAND2, X (P2)": 72, "3 CAND3, X (P3)": 20}


def test_vote_labels_are_made_once_for_each_column(spark):
    rows = [("REGION I", 1, 10, 10, 5, 0, 1), ("REGION I", 1, 10, 10, 5, 0, 1), (None, 2, 10, 10, 1, 7, 1)]
    df = fixtures.wide(spark, rows, votes=3)
    # The second header is NULL and the third is missing: both columns keep their own names.
    hdr = spark.createDataFrame(
        [("senate_returns", "v1", "1. Made Up, A."), ("senate_returns", "v2", None)], "source string, column_name string, header string"
    )
    long = wide.votes_long(df, hdr, "senate_returns")
    assert sorted((r.CANDIDATE_NAME, r.VOTES) for r in long.collect()) == [
        ("1 MADE UP, A", 5), ("1 MADE UP, A", 5), ("V2", 0), ("V2", 0), ("V3", 1), ("V3", 1)
    ]
    plan = long._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join LeftOuter") < plan.index("translate(header")


def test_dense_ids_are_ordered_unique_and_repeatable(spark):
    values = [(k % 7, None if k % 5 == 0 else f"n{k % 3}") for k in range(60)]
    df = spark.createDataFrame(values, "code long, name string").distinct()
    ids = dense_ids(df, ["code", "name"], "ID", partitions=4).orderBy("ID").collect()
    assert [r.ID for r in ids] == list(range(1, len(ids) + 1))
    keys = [(r.code, r.name) for r in ids]
    assert keys == sorted(keys, key=lambda k: (k[0], k[1] is not None, k[1] or ""))
    again = dense_ids(df.repartition(3), ["code", "name"], "ID", partitions=7)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, ids))


def test_star_facts_keep_unmatched_rows(spark):
    staged = spark.createDataFrame(
        [(10, "REGION I", "P", "M", "B", "A", "Senator", "X", 5),
         (11, "NIR", "P", "M", None, "A", "Senator", "X", 0),
         (None, "REGION I", "P", "M", "B", "B", "Senator", "Y", 2)],
        ", ".join(f"{c} {'long' if c in ('PRECINCT_CODE', 'VOTES') else 'string'}"
                  for c in wh.STAGE_RESULTS_COLUMNS),
    )
    precincts = wh.dim_precinct(staged)
    candidates = wh.dim_candidate(staged)
    votes = wh.fact_votes(staged, precincts, candidates)
    assert votes.count() == 3
    # a NULL code equals no dimension row, so its id stays NULL and the row is kept
    assert votes.where(F.col("PRECINCT_ID").isNull()).count() == 1
    ballots = spark.createDataFrame(
        [(10, "REGION I", "P", "M", "B", 1, 1, 1, 0, 0, 1), (99, "REGION I", "P", "M", "B", 1, 1, 1, 0, 0, 1)],
        "MACHINE_ID long, REGION string, PROVINCE string, MUNICIPALITY string, BARANGAY string, "
        "REGISTERED_VOTERS long, ACTUAL_VOTERS long, VALID_BALLOT long, OVER_VOTES long, "
        "UNDER_VOTES long, OBTAINED_VOTES long",
    )
    fb = wh.fact_ballots(ballots, precincts).collect()
    assert sorted(r.PRECINCT_ID is None for r in fb) == [False, True]
    lookup = spark.createDataFrame(
        [("REGION I", "Region One Area", "One"), ("NIR", None, None)],
        "region_code string, geo_name string, short_name string",
    )
    none = regional.regional_breakdown(
        votes, precincts, candidates, lookup, regional.candidate_is("Z", "Senator")
    )
    assert none.count() == 0
    zero = spark.createDataFrame(
        [(10, "REGION I", "P", "M", "B", "Q", "Senator", "X", 0)], staged.schema
    )
    zp, zc = wh.dim_precinct(zero), wh.dim_candidate(zero)
    breakdown = regional.regional_breakdown(
        wh.fact_votes(zero, zp, zc), zp, zc, lookup, regional.candidate_is("Q", "Senator")
    ).collect()
    assert [(r.REGION, r.TOTAL_VOTES, r.PCT, r.SHORT) for r in breakdown] == [
        ("REGION I", 0, 0.0, "One")
    ]


def test_reconcile_statuses(spark):
    wide_side = spark.createDataFrame(
        [("1 ANA", 10), ("2 BEN", 5), ("3 CAL", None), ("4 DAN", 1)],
        "Candidate_Name string, wide_total long",
    )
    long_side = spark.createDataFrame(
        [("1. ana", 10), ("2. BEN", 4), ("3. CAL", 3), ("5. EVE", 2), (None, 1)],
        "Candidate_Name string, long_total long",
    )
    got = {
        (r.wide_name, r.long_name): (r.difference, r.mismatch, r.status)
        for r in reconcile.reconcile(wide_side, long_side).collect()
    }
    assert got == {
        ("1 ANA", "1. ana"): (0, False, "match"),
        ("2 BEN", "2. BEN"): (1, True, "differs"),
        ("3 CAL", "3. CAL"): (None, False, "no_total"),
        ("4 DAN", None): (None, False, "wide_only"),
        (None, "5. EVE"): (None, False, "long_only"),
        (None, None): (None, False, "long_only"),
    }
    summary = reconcile.mismatch_summary(reconcile.reconcile(wide_side, long_side)).first()
    assert (summary.mismatches, summary.compared) == (1, 6)


def test_duplicate_samples_rank_and_count(spark):
    rows = []
    for code, name, n in [(1, "A", 3), (2, "B", 3), (3, "C", 2), (4, "D", 1)]:
        rows += [(code, name, "Senator", 1, 1, 1, f"2025-05-1{i} 00:00:00", "m") for i in range(n)]
    df = fixtures.long_rows(spark, rows)
    got = [tuple(r) for r in quality.duplicate_samples(df, k=2).collect()]
    assert got == [(1, 3, 1, "A", 3), (2, 3, 2, "B", 3)]
    groups = {r.Precinct_Code: r.scraped_at_values for r in quality.duplicate_groups(df).collect()}
    assert groups[3] == ["2025-05-10 00:00:00", "2025-05-11 00:00:00"]


def test_violation_samples_on_turnout_rows(spark):
    df = fixtures.wide(
        spark, [("REGION I", k, 10, 10 + k, 1, 1, 1) for k in range(1, 9)]
    )
    violations = quality.turnout_violations(df)
    got = quality.violation_samples(violations, [F.col("actualVoters").desc()], k=3).collect()
    assert [(r.sample_rank, r.machineId, r.total) for r in got] == [(1, 8, 8), (2, 7, 8), (3, 6, 8)]
    none = quality.violation_samples(violations.limit(0), [F.col("machineId")], k=3)
    assert none.count() == 0


def test_rows_of_precincts_scraped_once_are_not_moved(spark):
    once = [(code, name, "Senator", 1, 9, 9, "2025-05-13", "a") for code in range(40) for name in "AB"]
    again = [(77, "A", "Senator", votes, 9, 9, "2025-05-13", "a") for votes in (1, 3, 2)]
    df = fixtures.long_rows(spark, once + again).withColumn("Percentage", F.spark_partition_id().cast("double"))
    kept = results.latest_scrape(df).withColumn("_now", F.spark_partition_id()).collect()
    assert len(kept) == 81 and [r.Votes for r in kept if r.Precinct_Code == 77] == [3]
    assert all(r._now == r.Percentage for r in kept if r.Precinct_Code != 77)


def test_rows_of_a_precincts_last_whole_scrape_are_not_moved(spark):
    rows = [
        (code, name, "Senator", day, 9, 9, f"2025-05-1{day}", "a") for day in (3, 4) for code in range(40) for name in "AB"
    ]
    only_older = [(7, "C", "Senator", votes, 9, 9, "2025-05-13", "a") for votes in (1, 2)]
    df = fixtures.long_rows(spark, rows + only_older).withColumn("Percentage", F.spark_partition_id().cast("double"))
    kept = results.latest_scrape(df).withColumn("_now", F.spark_partition_id()).collect()
    assert len(kept) == 81 and [r.Votes for r in kept if r.Candidate_Name == "C"] == [2]
    others = [r for r in kept if r.Candidate_Name != "C"]
    assert all(r.Votes == 4 for r in others)
    placed = {(r.Precinct_Code, r.Candidate_Name): r.Percentage for r in df.where("Votes = 4").collect()}
    first = min(r._now - r.Percentage for r in others)
    assert all(r._now - placed[r.Precinct_Code, r.Candidate_Name] == first for r in others)


def test_latest_scrape_of_more_names_than_fit_a_set(spark):
    names = [f"N{i}" for i in range(64 * results.SET_WORDS + 40)] + [None]
    older = [(code, n, "Senator", 1, 9, 9, "2025-05-13", "a") for code in (1, None) for n in names]
    newer = [(code, n, "Senator", 2, 9, 9, "2025-05-14", "a") for code in (1, None) for n in names[::3]]
    untimed = [(code, n, "Senator", 3, 9, 9, None, "a") for code in (1, 2) for n in names]
    kept = results.latest_scrape(fixtures.long_rows(spark, older + newer + untimed)).collect()
    votes = {(r.Precinct_Code, r.Candidate_Name): r.Votes for r in kept}
    assert len(kept) == len(votes) == 3 * len(names)
    for n in names:
        again = 2 if n in names[::3] else 1
        assert (votes[1, n], votes[None, n], votes[2, n]) == (again, again, 3)
