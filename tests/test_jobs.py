"""Batch jobs and connectors: gates, writes, reruns, CSV, boundaries and the warehouse."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from canvass.operators import quality
from canvass.plans import jobs
from canvass.sources import boundaries, csv, tables
from canvass.sources.schemas import LONG_RESULTS_SCHEMA
from tests import fixtures
from tests.compare import rows_of


def test_clean_long_job_fails_before_writing(spark, scratch):
    bad = fixtures.long_rows(
        spark,
        [(1, "A", "Senator", -1, 10, 100, "2025-05-14 00:00:00", "m"),
         (2, "B", "Senator", 500, 10, 100, "2025-05-14 00:00:00", "m")],
    )
    out = os.path.join(scratch, "clean")
    with pytest.raises(quality.ValidationError) as err:
        jobs.clean_long_job(bad, out)
    assert err.value.rule == "negative"
    assert not os.path.exists(out)


def test_clean_long_job_ignores_local_races_in_the_gate(spark, scratch):
    rows = fixtures.long_rows(
        spark,
        [(1, "A", "Senator", 1, 10, 100, "2025-05-14 00:00:00", "m"),
         (1, "A", "Senator", 2, 10, 100, "2025-05-15 00:00:00", "m"),
         (1, "M", "Mayor", -5, 10, 100, "2025-05-14 00:00:00", "m", "Region iii")],
    )
    written, report = jobs.clean_long_job(rows, os.path.join(scratch, "clean"))
    assert (report.rows_before, report.rows, report.rows_removed) == (2, 1, 1)
    assert written.columns[:3] == ["YEAR", "ELECTION_TYPE", "REGION"]
    assert "CONTEST_ID" not in written.columns and len(written.columns) == 16
    assert written.first().VOTES == 2


def test_clean_long_job_rerun_replaces_output(spark, small, scratch):
    out = os.path.join(scratch, "clean")
    first, report = jobs.clean_long_job(tables.precinct_results(spark, small), out)
    second, again = jobs.clean_long_job(tables.precinct_results(spark, small), out)
    assert report.rows == again.rows == second.count()
    assert report.files >= 1
    dedup = jobs.results.dedup_counts(tables.precinct_results(spark, small)).first()
    assert (dedup.rows_before, dedup.rows_kept) == (report.rows_before, report.rows)


def test_long_csv_round_trip_and_malformed_numbers(spark, scratch):
    # Invented rows with commas, quotes, non-ASCII letters, NULLs and empty text.
    rows = [
        (2025, "E", "REGION I", "PROV, NORTE", 'M "X"', None, 1, "1. ÑAME, A. (P)", "Senator",
         "", 5, 10, 20, 50.0, 0, 0, "2025-05-14 00:00:00", None),
        (2025, "E", None, "P", "M", "B", 2, "2. O'NEIL @ HOME", "Party List", None, None,
         None, None, None, 0, 0, "2025-05-14 00:00:00", "m"),
    ]
    df = spark.createDataFrame(rows, LONG_RESULTS_SCHEMA)
    path = os.path.join(scratch, "csv")
    csv.write_csv(df.repartition(2), path)
    back = csv.read_long_csv(spark, path)
    assert back.schema == LONG_RESULTS_SCHEMA
    assert rows_of(back) == rows_of(df)
    bad = os.path.join(scratch, "bad")
    os.makedirs(bad)
    header = ",".join(f.name for f in LONG_RESULTS_SCHEMA.fields)
    with open(os.path.join(bad, "part.csv"), "w") as fh:
        fh.write(header + "\n2025,E,R,P,M,B,1,N,Senator,P,abc,1,1,1.0,0,0,T,S\n")
    with pytest.raises(Exception):
        csv.read_long_csv(spark, bad).collect()


def test_wide_csv_builds_schema_from_header(spark, scratch):
    path = os.path.join(scratch, "wide.csv")
    meta = "region,province,municipality,barangay,machineId,registeredVoters,actualVoters," \
           "validBallot,overVotes,underVotes,validVotes,obtainedVotes"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(meta + ',"1. DOE, J. (ABC)","2. ÑOÑO @ X"\n')
        fh.write("NIR,P,M,B,7,10,9,9,0,0,9,9,4,\n")
    df = csv.read_wide_csv(spark, path)
    assert df.columns[-2:] == ["1 DOE, J (ABC)", "2 ÑOÑO @ X"]
    row = df.first()
    assert row["machineId"] == 7 and row["1 DOE, J (ABC)"] == 4 and row["2 ÑOÑO @ X"] is None
    assert dict(df.dtypes)["2 ÑOÑO @ X"] == "bigint"


def test_wide_split_audit_counts_every_mode(spark, small):
    audit = {r.VOTING_MODE: r.rows for r in jobs.wide_split_audit(spark, small).collect()}
    assert set(audit) == {"domestic", "oav", "lav", "unknown"}
    assert sum(audit.values()) == tables.senate_returns(spark, small).count()


def test_geojson_features_match_lookup(spark, scratch):
    # An invented boundary document with one unknown feature name.
    doc = {
        "type": "FeatureCollection",
        "features": [
            {"type": "Feature", "properties": {"REGION": "Region One Area"},
             "geometry": {"type": "Polygon", "coordinates": [[[0.0, 0.0], [1.0, 0.0]]]}},
            {"type": "Feature", "properties": {"REGION": "Nowhere"}, "geometry": None},
        ],
    }
    path = os.path.join(scratch, "regions.json")
    with open(path, "w") as fh:
        json.dump(doc, fh, indent=1)
    lookup = spark.createDataFrame(
        [("REGION I", "Region One Area", "One")], "region_code string, geo_name string, short_name string"
    )
    got = {tuple(r) for r in boundaries.region_features(boundaries.read_geojson(spark, path), lookup).collect()}
    assert got == {("Region One Area", "REGION I"), ("Nowhere", None)}


def test_build_warehouse_stores_and_checks_models(spark, small):
    counts = {r.table_name: r.row_count for r in jobs.build_warehouse(spark, small, "canvass_test").collect()}
    assert set(counts) == {
        "stage_results", "stage_ballots", "dim_precinct", "dim_candidate", "fact_votes",
        "fact_ballots", "senate_votes_long", "partylist_votes_long", "senate_rankings",
        "partylist_rankings",
    }
    assert counts["fact_votes"] == counts["stage_results"]
    assert counts["fact_ballots"] == counts["stage_ballots"]
    assert spark.table("canvass_test.senate_rankings").where(F.col("WINNER")).count() == 12


def test_build_warehouse_refuses_two_spellings_of_a_precinct(spark, odd):
    with pytest.raises(jobs.WarehouseCheckError, match="precinct code"):
        jobs.build_warehouse(spark, odd, "canvass_test_odd")


def test_stored_marts_answer_like_the_raw_returns(spark, small):
    from canvass.plans import contests, stored

    jobs.build_warehouse(spark, small, "canvass_marts")
    for stored_fn, raw_fn in (
        (stored.senate_winners, contests.senate_winners),
        (stored.qualified_parties, contests.qualified_parties),
        (stored.seat_summary, contests.seat_summary),
        (stored.senate_results_report, contests.senate_results_report),
        (stored.partylist_results_report, contests.partylist_results_report),
    ):
        assert rows_of(stored_fn(spark, "canvass_marts")) == rows_of(raw_fn(spark, small))


def test_stored_tables_are_present(spark, small):
    from canvass.plans import stored

    jobs.build_warehouse(spark, small, "canvass_presence")
    present = {r.table_name: r.present for r in stored.table_presence(spark, "canvass_presence").collect()}
    assert set(present) == set(stored.STORED_MODELS) and all(present.values())
    missing = {r.present for r in stored.table_presence(spark, "canvass_nowhere").collect()}
    assert missing == {False}
