"""Column functions on hand-built values: names, percentages, seats, labels, order keys.

All candidate labels and region values below are invented for the tests.
"""

from __future__ import annotations

import math
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from canvass.functions import names, numeric, regions


def _one(spark, rows, schema, *exprs):
    df = spark.createDataFrame(rows, schema)
    return [tuple(r) for r in df.select(*exprs).collect()]


def test_display_name_drops_ballot_numbers_only(spark):
    cases = [
        ("22 1ABC", "1ABC"),
        ("1-ABC LIST", "1-ABC LIST"),
        ("12", "12"),
        ("1.DOE", "1.DOE"),
        ("7. DOE, J. JR. (ABC)", "DOE, J. JR. (ABC)"),
        ("  9   XY   (LONG FORM) ", "XY (LONG FORM)"),
        ("NO  NUMBER  HERE", "NO  NUMBER  HERE"),
        (" 12.. AB　CD\t", "AB CD"),
        ("12\tAB", "12\tAB"),
        (None, None),
    ]
    got = _one(spark, [(c,) for c, _ in cases], "s string", names.display_name("s"))
    assert [g[0] for g in got] == [want for _, want in cases]


def test_senate_name_and_party(spark):
    cases = [
        ("7 DOE, J JR(ABC)", ("DOE, J JR", "ABC")),
        ("7 DOE", ("DOE", "")),
        ("7 DOE ()", ("DOE ()", "")),
        ("7 DOE (A) (B C )  ", ("DOE (A)", "B C")),
        ("7 DOE  (A (B)", ("DOE", "A (B")),
        ("7. DOE, J. JR. (ABC)", ("DOE, J. JR.", "ABC")),
        ("7 DOE\rX (ABC)", ("DOE X", "ABC")),
    ]
    name, party = names.senate_name_party("s")
    got = _one(spark, [(c,) for c, _ in cases], "s string", name, party)
    assert got == [want for _, want in cases]


def test_match_key_and_strip_dots(spark):
    got = _one(
        spark,
        [("7. Doe, J.  Jr.",)],
        "s string",
        names.strip_dots("s"),
        names.match_key("s"),
    )
    assert got == [("7 Doe, J  Jr", "7 DOE, J  JR")]


def test_percent_rounds_half_up_from_exact_ratio(spark):
    rows = [(1, 800), (201, 20000), (1, 0), (0, 5), (1, 3), (None, 4)]
    got = _one(spark, rows, "a long, b long", numeric.percent("a", "b"))
    assert [g[0] for g in got] == [0.13, 1.01, None, 0.0, 33.33, None]
    got = _one(spark, [(1, 8), (2, 3)], "a long, b long", numeric.percent("a", "b", places=1))
    assert [g[0] for g in got] == [12.5, 66.7]
    got = _one(spark, [(1, 0)], "a long, b long", numeric.percent_or_zero("a", "b"))
    assert got == [(0.0,)]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(-(10**17), 10**17), st.integers(-(10**17), 10**17)), min_size=1, max_size=20))
def test_percent_equals_exact_fractions(spark, pairs):
    got = _one(spark, pairs, "a long, b long", numeric.percent_units("a", "b"))
    want = [None if b == 0 else math.floor(Fraction(10000 * a, b) + Fraction(1, 2)) for a, b in pairs]
    fits = [i for i, w in enumerate(want) if w is None or abs(w) < 2**63]
    assert [got[i][0] for i in fits] == [want[i] for i in fits]


def test_percent_below_zero(spark):
    assert _one(spark, [(-1, 300)], "a long, b long", numeric.percent("a", "b")) == [(-0.33,)]


def test_seat_tiers(spark):
    ranks = [1, 3, 4, 6, 7, 54, 55, 155]
    got = _one(
        spark,
        [(r,) for r in ranks],
        "r long",
        numeric.seats_for_rank("r", ((3, 3), (6, 2), (54, 1))),
    )
    assert [g[0] for g in got] == [3, 3, 2, 2, 1, 1, 0, 0]


def test_labels(spark):
    got = _one(
        spark,
        [(1234567, 7.05, 3), (0, None, 0)],
        "v long, p double, s int",
        numeric.thousands_label("v"),
        numeric.percent_label("p"),
        numeric.count_label("s"),
    )
    assert got == [("1,234,567", "7.05%", "3"), ("0", None, "—")]


def test_region_helpers(spark):
    rows = [("NIR",), ("OAV",), ("LAV",), (None,), ("Region iii",), ("NATIONAL CAPITAL REGION",)]
    got = _one(
        spark,
        rows,
        "r string",
        regions.voting_mode("r"),
        regions.is_unknown_region("r"),
        regions.abbreviation("r"),
    )
    assert got == [
        ("domestic", False, "NIR"),
        ("oav", False, "OAV"),
        ("lav", False, "LAV"),
        ("unknown", False, None),
        ("domestic", True, "Region iii"),
        ("domestic", False, "NCR"),
    ]


def test_millions_labels_round_half_up(spark):
    got = _one(
        spark,
        [(12345678,), (1250000,), (0,), (None,)],
        "v long",
        numeric.millions_label("v", 2),
        numeric.millions_label("v", 1),
    )
    assert got == [("12.35M", "12.3M"), ("1.25M", "1.3M"), ("0.00M", "0.0M"), (None, None)]
