"""Property tests against brute-force Python versions, on generated rows with NULLs and ties."""

from __future__ import annotations

from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from canvass.functions import numeric
from canvass.operators import results
from canvass.operators.ids import dense_ids
from tests import fixtures

_SOURCES = st.one_of(st.none(), st.sampled_from(["", "a", "ab", "b", "Ñ", "a\u0000"]))
_TIMES = st.sampled_from(["2025-05-13 00:00:00", "2025-05-14 00:00:00", "2025-05-14 00:00:01"])
_ROW = st.tuples(
    st.integers(1, 3),
    st.sampled_from(["A", "B", "a"]),
    st.one_of(st.none(), st.integers(0, 3)),
    st.one_of(st.none(), st.integers(0, 3)),
    _TIMES,
    _SOURCES,
)


def _brute_force_latest(rows):
    """Preferred row per key: later time, more votes, more total votes, smallest source."""
    best = {}
    for code, name, votes, total, scraped, source in rows:
        key = (code, name)
        rank = (
            scraped,
            -1 if votes is None else votes,
            -1 if total is None else total,
            source is not None,
        )
        current = best.get(key)
        if current is None:
            best[key] = (rank, source, (votes, total, scraped, source))
            continue
        c_rank, c_source, _ = current
        if rank > c_rank or (
            rank == c_rank
            and source is not None
            and source.encode() < c_source.encode()
        ):
            best[key] = (rank, source, (votes, total, scraped, source))
    return {key: value[2] for key, value in best.items()}


@settings(max_examples=20, deadline=None)
@given(st.lists(_ROW, min_size=1, max_size=25))
def test_latest_scrape_matches_brute_force(spark, rows):
    df = fixtures.long_rows(
        spark, [(c, n, "Senator", v, t, 100, s, src) for c, n, v, t, s, src in rows]
    )
    got = {
        (r.Precinct_Code, r.Candidate_Name): (r.Votes, r.Total_Votes, r.Scraped_At, r.Source)
        for r in results.latest_scrape(df).collect()
    }
    assert got == _brute_force_latest(rows)


@settings(max_examples=10, deadline=None)
@given(
    st.lists(
        st.tuples(st.one_of(st.none(), st.integers(-3, 3)), st.one_of(st.none(), st.text(max_size=2))),
        min_size=1,
        max_size=30,
        unique=True,
    ),
    st.one_of(st.none(), st.integers(1, 5)),
)
def test_dense_ids_match_sorted_enumeration(spark, keys, partitions):
    df = spark.createDataFrame(keys, "a long, b string")
    got = {(r.a, r.b): r.ID for r in dense_ids(df, ["a", "b"], "ID", partitions).collect()}

    def order(k):
        a, b = k
        return (a is not None, a or 0, b is not None, (b or "").encode())

    want = {k: i for i, k in enumerate(sorted(keys, key=order), start=1)}
    assert got == want


@settings(max_examples=40, deadline=None)
@given(st.integers(0, 10**9), st.integers(0, 10**9), st.integers(0, 3))
def test_percent_is_exact_half_up(spark, a, b, places):
    got = spark.range(1).select(numeric.percent(a, b, places).alias("p")).first().p
    if b == 0:
        assert got is None
        return
    exact = Fraction(100 * a, b) * 10**places
    want = int(exact + Fraction(1, 2)) / 10**places
    assert got == want
