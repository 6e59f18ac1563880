"""Contest results from the wide returns: totals, rankings, winners, seats, reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canvass.operators import rankings
from canvass.sources import tables


def senate_rankings(spark: SparkSession, root: str) -> DataFrame:
    """Senate candidates ranked by domestic votes, with shares and the 12 winners."""
    return rankings.senate_rankings(
        tables.senate_returns(spark, root), tables.ballot_headers(spark, root)
    )


def partylist_rankings(spark: SparkSession, root: str) -> DataFrame:
    """Party lists ranked by domestic votes, with shares and tiered seats."""
    return rankings.partylist_rankings(
        tables.partylist_returns(spark, root), tables.ballot_headers(spark, root)
    )


def partylist_rankings_all_modes(spark: SparkSession, root: str) -> DataFrame:
    """Party lists ranked over every voting mode, with seats and a qualified flag."""
    return rankings.partylist_rankings_all_modes(
        tables.partylist_returns(spark, root), tables.ballot_headers(spark, root)
    )


def senate_winners(spark: SparkSession, root: str) -> DataFrame:
    """The twelve senate winners with display name and party."""
    return rankings.senate_winners(senate_rankings(spark, root))


def qualified_parties(spark: SparkSession, root: str) -> DataFrame:
    """Party lists that win at least one seat."""
    return rankings.qualified_parties(partylist_rankings(spark, root))


def seat_summary(spark: SparkSession, root: str) -> DataFrame:
    """Lists on the ballot, lists with seats, and seats given."""
    return rankings.seat_summary(partylist_rankings(spark, root))


def top_candidates(spark: SparkSession, root: str, k: int = 12) -> DataFrame:
    """The k senate candidates with the most votes over all voting modes."""
    return rankings.top_candidates(
        tables.senate_returns(spark, root), tables.ballot_headers(spark, root), k
    )


def stack_candidate_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each raw senate header with its total over all rows."""
    return rankings.stack_candidate_totals(
        tables.senate_returns(spark, root), tables.ballot_headers(spark, root)
    )


def senate_results_report(spark: SparkSession, root: str) -> DataFrame:
    """The senate ranking as a labelled results table."""
    return rankings.senate_results_report(senate_rankings(spark, root))


def partylist_results_report(spark: SparkSession, root: str) -> DataFrame:
    """The party-list ranking as a labelled results table."""
    return rankings.partylist_results_report(partylist_rankings(spark, root))


def wide_totals(
    spark: SparkSession, root: str, source: str = tables.SENATE_RETURNS
) -> DataFrame:
    """Every candidate column of a wide table summed over all rows."""
    return rankings.wide_totals(
        tables.wide_returns(spark, root, source), tables.ballot_headers(spark, root), source
    )


# SQL stating what each query above returns (DuckDB, input tables registered as
# views under their names); the tests compare the queries with it.

_DOMESTIC_SENATE_TOTALS = """
WITH cells AS (
  UNPIVOT (SELECT * FROM {table} WHERE region IS NOT NULL AND region NOT IN ('OAV', 'LAV'))
  ON COLUMNS('^v[0-9]+$') INTO NAME column_name VALUE votes
),
totals AS (
  SELECT upper(replace(h.header, '.', '')) AS CANDIDATE_NAME,
         CAST(sum(c.votes) AS BIGINT) AS TOTAL_VOTES
  FROM cells c JOIN ballot_headers h
    ON h.source = '{table}' AND h.column_name = c.column_name
  GROUP BY h.header
),
ranked AS (
  SELECT CANDIDATE_NAME, TOTAL_VOTES,
         CAST(row_number() OVER (ORDER BY TOTAL_VOTES DESC, CANDIDATE_NAME) AS BIGINT) AS RANK,
         sum(TOTAL_VOTES) OVER () AS ALL_VOTES
  FROM totals
)
"""

_SHARE = (
    "CASE WHEN ALL_VOTES = 0 THEN NULL ELSE "
    "CAST(CAST(floor((20000 * TOTAL_VOTES + ALL_VOTES - (((20000 * TOTAL_VOTES + ALL_VOTES) % (2 * ALL_VOTES)) + 2 * ALL_VOTES) % (2 * ALL_VOTES)) // (2 * ALL_VOTES)) AS BIGINT) AS DOUBLE) / 100 END"
)

_SEATS = (
    "CAST(CASE WHEN RANK <= 3 THEN 3 WHEN RANK <= 6 THEN 2 "
    "WHEN RANK <= 54 THEN 1 ELSE 0 END AS INTEGER)"
)

SENATE_RANKINGS_SQL = (
    _DOMESTIC_SENATE_TOTALS.format(table="senate_returns")
    + f"""
SELECT RANK, CANDIDATE_NAME, TOTAL_VOTES, {_SHARE} AS VOTE_PERCENTAGE, RANK <= 12 AS WINNER
FROM ranked
"""
)

PARTYLIST_RANKINGS_SQL = (
    _DOMESTIC_SENATE_TOTALS.format(table="partylist_returns")
    + f"""
SELECT RANK, CANDIDATE_NAME, TOTAL_VOTES, {_SHARE} AS VOTE_PERCENTAGE, {_SEATS} AS SEATS
FROM ranked
"""
)

PARTYLIST_RANKINGS_ALL_MODES_SQL = """
WITH cells AS (
  UNPIVOT partylist_returns ON COLUMNS('^v[0-9]+$') INTO NAME column_name VALUE votes
),
sums AS (
  SELECT column_name, sum(votes) AS votes FROM cells GROUP BY column_name
),
totals AS (
  SELECT replace(h.header, '.', '') AS partylist,
         CAST(coalesce(s.votes, 0) AS BIGINT) AS total_votes
  FROM ballot_headers h LEFT JOIN sums s ON s.column_name = h.column_name
  WHERE h.source = 'partylist_returns'
),
ranked AS (
  SELECT partylist, total_votes,
         CAST(row_number() OVER (ORDER BY total_votes DESC, partylist) AS BIGINT) AS rank,
         sum(total_votes) OVER () AS all_votes
  FROM totals
)
SELECT partylist, total_votes, rank,
       CASE WHEN all_votes = 0 THEN NULL
            ELSE CAST(CAST(floor((20000 * total_votes + all_votes - (((20000 * total_votes + all_votes) % (2 * all_votes)) + 2 * all_votes) % (2 * all_votes)) // (2 * all_votes)) AS BIGINT) AS DOUBLE) / 100
       END AS vote_percentage,
       CAST(CASE WHEN rank <= 3 THEN 3 WHEN rank <= 6 THEN 2 WHEN rank <= 54 THEN 1 ELSE 0 END
            AS INTEGER) AS seats,
       rank <= 54 AS qualified
FROM ranked
"""

# Display name of a label: trimmed; a leading ballot number (digits, then
# optional dots, then a space) dropped with whitespace runs collapsed.
_WS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
def _trim_sql(x: str) -> str:
    return "regexp_replace(" + x + ", '^" + _WS + "+|" + _WS + "+$', '', 'g')"


def _collapse_sql(x: str) -> str:
    return _trim_sql("regexp_replace(" + x + ", '" + _WS + "+', ' ', 'g')")


def display_sql(x: str) -> str:
    """SQL expression of the display name of label ``x``."""
    t = _trim_sql(x)
    return (
        "CASE WHEN strpos(" + t + ", ' ') > 0 AND regexp_matches(split_part("
        + t + ", ' ', 1), '^[0-9]+[.]*$') THEN "
        + _collapse_sql("substr(" + t + ", strpos(" + t + ", ' ') + 1)")
        + " ELSE " + t + " END"
    )


def _party_at_sql(d: str) -> str:
    """Where the bracket of the party opens in display name ``d``; 0 without a party."""
    t = _trim_sql(d)
    last = f"list_last(string_split(left({t}, length({t}) - 1), ')'))"
    return (
        f"CASE WHEN ends_with({t}, ')') AND strpos({last}, '(') > 0 AND strpos({last}, '(') < length({last})"
        f" THEN length({t}) - 1 - length({last}) + strpos({last}, '(') ELSE 0 END"
    )


def name_sql(x: str) -> str:
    """SQL expression of the senate display name (party split off) of label ``x``."""
    d = "(" + display_sql(x) + ")"
    at = _party_at_sql(d)
    return f"CASE WHEN {at} > 0 THEN {_collapse_sql(f'left({d}, {at} - 1)')} ELSE {d} END"


def party_sql(x: str) -> str:
    """SQL expression of the party of senate label ``x`` ('' when there is none)."""
    d = "(" + display_sql(x) + ")"
    at, t = _party_at_sql(d), _trim_sql(d)
    return f"CASE WHEN {at} > 0 THEN {_trim_sql(f'substr({t}, {at} + 1, length({t}) - {at} - 1)')} ELSE '' END"


SENATE_WINNERS_SQL = f"""
WITH r AS ({SENATE_RANKINGS_SQL})
SELECT RANK, {name_sql('CANDIDATE_NAME')} AS DISPLAY_NAME,
       {party_sql('CANDIDATE_NAME')} AS PARTY, TOTAL_VOTES
FROM r WHERE WINNER
"""

QUALIFIED_PARTIES_SQL = f"""
WITH r AS ({PARTYLIST_RANKINGS_SQL})
SELECT RANK, {display_sql('CANDIDATE_NAME')} AS DISPLAY_NAME, TOTAL_VOTES, SEATS
FROM r WHERE SEATS > 0
"""

SEAT_SUMMARY_SQL = f"""
WITH r AS ({PARTYLIST_RANKINGS_SQL})
SELECT CAST(count(*) AS BIGINT) AS parties,
       CAST(count(*) FILTER (WHERE SEATS > 0) AS BIGINT) AS qualified,
       CAST(coalesce(sum(SEATS), 0) AS BIGINT) AS seats_total
FROM r
"""

TOP_CANDIDATES_SQL = """
WITH cells AS (
  UNPIVOT senate_returns ON COLUMNS('^v[0-9]+$') INTO NAME column_name VALUE votes
),
totals AS (
  SELECT replace(h.header, '.', '') AS candidate, CAST(sum(c.votes) AS BIGINT) AS total_votes
  FROM cells c JOIN ballot_headers h
    ON h.source = 'senate_returns' AND h.column_name = c.column_name
  GROUP BY h.header
),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY total_votes DESC, candidate) AS BIGINT) AS rank,
         candidate, total_votes
  FROM totals
)
SELECT * FROM ranked WHERE rank <= 12
"""

_ALL_TOTALS = """
WITH cells AS (
  SELECT * FROM {table}
  UNPIVOT INCLUDE NULLS (votes FOR column_name IN (COLUMNS('^v[0-9]+$')))
),
sums AS (SELECT column_name, CAST(sum(votes) AS BIGINT) AS total FROM cells GROUP BY column_name)
"""

STACK_CANDIDATE_TOTALS_SQL = _ALL_TOTALS.format(table="senate_returns") + """
SELECT h.header AS candidate, s.total AS total_votes
FROM sums s JOIN ballot_headers h ON h.source = 'senate_returns' AND h.column_name = s.column_name
"""

WIDE_TOTALS_SQL = _ALL_TOTALS.format(table="senate_returns") + """
SELECT replace(h.header, '.', '') AS Candidate_Name, s.total AS wide_total
FROM sums s JOIN ballot_headers h ON h.source = 'senate_returns' AND h.column_name = s.column_name
"""

SENATE_RESULTS_REPORT_SQL = f"""
WITH r AS ({SENATE_RANKINGS_SQL})
SELECT RANK, {name_sql('CANDIDATE_NAME')} AS DISPLAY_NAME,
       {party_sql('CANDIDATE_NAME')} AS PARTY, TOTAL_VOTES,
       format('{{:,d}}', TOTAL_VOTES) AS VOTES_LABEL, VOTE_PERCENTAGE,
       CASE WHEN VOTE_PERCENTAGE IS NULL THEN NULL ELSE printf('%.2f%%', VOTE_PERCENTAGE) END
         AS PCT_LABEL,
       CASE WHEN WINNER THEN 'Winner' ELSE '—' END AS STATUS
FROM r
"""

PARTYLIST_RESULTS_REPORT_SQL = f"""
WITH r AS ({PARTYLIST_RANKINGS_SQL})
SELECT RANK, {display_sql('CANDIDATE_NAME')} AS DISPLAY_NAME, TOTAL_VOTES,
       format('{{:,d}}', TOTAL_VOTES) AS VOTES_LABEL, VOTE_PERCENTAGE,
       CASE WHEN VOTE_PERCENTAGE IS NULL THEN NULL ELSE printf('%.2f%%', VOTE_PERCENTAGE) END
         AS PCT_LABEL,
       SEATS, CASE WHEN SEATS > 0 THEN CAST(SEATS AS VARCHAR) ELSE '—' END AS SEATS_LABEL
FROM r
"""
