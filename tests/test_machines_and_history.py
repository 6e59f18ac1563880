"""Machine audits, histories, estimates and name suggestions on invented rows with known answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from canvass.functions.names import senate_name_party
from canvass.operators import machines, quality, reconcile
from canvass.plans import warehouse
from tests import fixtures


def test_audit_finds_each_rule(spark):
    senate = fixtures.wide(spark, [("R", 1, 9, 6, 1, 2, 3), ("R", 1, 9, 6, 1, 2, 3), ("R", 2, 9, 5, 7, None, None), ("R", 3, 9, 0, 0, 0, 0)])
    partylist = fixtures.wide(spark, [("R", 1, 8, 6, 6, 0, 0), ("R", 2, 9, 7, 7, None, 0)])
    got = {tuple(r) for r in machines.returns_audit(senate, partylist).collect()}
    assert got == {
        (1, "partylist_returns", "registered", 9, 8, 0),
        (2, "senate_returns", "sum", 5, 7, 2),
        (2, "senate_returns", "excess", 5, 7, 2),
        (2, "partylist_returns", "actual", 5, 7, 1),
        (3, "senate_returns", "single", None, None, 0),
    }


def test_scaling_a_column_keeps_its_correlations(spark):
    senate = fixtures.wide(spark, [("R", i, 99, 90, i, i * i % 7, 4) for i in range(20)])
    partylist = fixtures.wide(spark, [("R", i, 99, 90, 40 - i, None if i else 1, i % 3) for i in range(20)])
    headers = fixtures.headers(spark, "senate_returns", "ABC").unionByName(fixtures.headers(spark, "partylist_returns", "XYZ"))

    def correlations(df):
        return {(r.SENATOR, r.PARTY_LIST): r.CORRELATION for r in machines.ticket_affinity(df, partylist, headers).collect()}

    plain = correlations(senate)
    assert plain["A", "X"] == pytest.approx(-1) and plain["C", "X"] is None and plain["A", "Y"] is None
    scaled = correlations(senate.withColumn("v2", F.col("v2") * 1000))
    assert scaled == {pair: value if value is None else pytest.approx(value) for pair, value in plain.items()}


def test_names_that_differ_in_spacing_are_alike(spark):
    rows = [("1  DOE, J", None, "wide_only"), (None, "1. doe,  J.", "long_only"), ("ZZ", None, "wide_only"), ("X", "X", "match")]
    df = spark.createDataFrame(rows, "wide_name string, long_name string, status string")
    got = {(r.SIDE, r.NAME): (r.SUGGESTION, r.SIMILARITY) for r in reconcile.suggest_matches(df).collect()}
    assert got == {("wide", "1  DOE, J"): ("1. doe,  J.", 1.0), ("long", "1. doe,  J."): ("1  DOE, J", 1.0), ("wide", "ZZ"): (None, 0.0)}


def test_repeated_keys_name_their_column(spark, small):
    repeated = warehouse.check_unique(spark, small, [("senate_returns", "machineId"), ("dim_precinct", "PRECINCT_ID")]).collect()
    assert repeated and {(r.table_name, r.column_name, r.n) for r in repeated} == {("senate_returns", "machineId", 2)}


def test_party_survives_a_line_feed_in_the_name(spark):
    name, party = senate_name_party("label")
    row = spark.createDataFrame([("7. DOE\nJ (ABC)",)], "label string").select(name.alias("name"), party.alias("party")).first()
    assert tuple(row) == ("DOE J", "ABC")


def test_wide_gate_counts_rows_over_all_column_chunks(spark):
    clean = fixtures.wide(spark, [("NIR", 1, 9, 9, *[1] * 120), ("NIR", 2, 9, 9, *[1] * 120)], votes=120)
    assert quality.check_gate(clean) == 2
    bad = clean.withColumn("v3", F.lit(-1).cast("long")).withColumn("v119", F.lit(-1).cast("long"))
    with pytest.raises(quality.ValidationError) as raised:
        quality.check_gate(bad)
    assert (raised.value.rule, raised.value.violations) == ("negative", 2)
