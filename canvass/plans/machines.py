"""Audits and comparisons of single voting machines over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canvass.operators import machines
from canvass.sources import tables


def returns_audit(spark: SparkSession, root: str) -> DataFrame:
    """Machines whose returns contradict themselves or those of the other contest."""
    return machines.returns_audit(tables.senate_returns(spark, root), tables.partylist_returns(spark, root))


def machine_outliers(spark: SparkSession, root: str) -> DataFrame:
    """How unusual each machine's senate votes are in its municipality, to choose recounts."""
    return machines.machine_outliers(
        tables.senate_returns(spark, root), tables.ballot_headers(spark, root), tables.SENATE_RETURNS
    )


def ticket_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Which party lists are strong where a senate candidate is strong."""
    return machines.ticket_affinity(
        tables.senate_returns(spark, root), tables.partylist_returns(spark, root), tables.ballot_headers(spark, root)
    )


# SQL stating what each query above returns (DuckDB, input tables registered as
# views under their names); the tests compare the queries with it.


def _cells_sql(table: str) -> str:
    """One row per machine: its voters, reported votes, and sum, maximum and blanks of its cells."""
    return f"""
  SELECT machineId, any_value(registeredVoters) AS registered, any_value(actualVoters) AS actual,
    any_value(obtainedVotes) AS obtained, coalesce(sum(votes), 0) AS total, max(votes) AS most,
    count(*) FILTER (votes IS NULL) AS blanks
  FROM (SELECT DISTINCT ON (machineId) * FROM {table})
  UNPIVOT INCLUDE NULLS (votes FOR column_name IN (COLUMNS('^v[0-9]+$')))
  GROUP BY machineId"""


def _own_rules_sql(side: str, other: str, source: str) -> str:
    return f"""
SELECT machineId AS MACHINE_ID, '{source}' AS SOURCE, 'sum' AS RULE, obtained AS EXPECTED, CAST(total AS BIGINT) AS FOUND,
  blanks AS BLANKS FROM {side} WHERE obtained <> total
UNION ALL SELECT machineId, '{source}', 'excess', actual, most, blanks FROM {side} WHERE most > actual
UNION ALL SELECT machineId, '{source}', 'single', NULL, NULL, blanks FROM {side} ANTI JOIN {other} USING (machineId)
"""


RETURNS_AUDIT_SQL = f"""
WITH s AS ({_cells_sql("senate_returns")}), p AS ({_cells_sql("partylist_returns")})
{_own_rules_sql("s", "p", "senate_returns")}
UNION ALL {_own_rules_sql("p", "s", "partylist_returns")}
UNION ALL SELECT machineId, 'partylist_returns', 'registered', s.registered, p.registered, p.blanks
FROM s JOIN p USING (machineId) WHERE s.registered <> p.registered
UNION ALL SELECT machineId, 'partylist_returns', 'actual', s.actual, p.actual, p.blanks
FROM s JOIN p USING (machineId) WHERE s.actual <> p.actual
"""

MACHINE_OUTLIERS_SQL = """
WITH machines AS (SELECT DISTINCT ON (machineId) * FROM senate_returns),
cells AS (
  SELECT machineId, region, province, municipality, replace(h.header, '.', '') AS candidate, coalesce(votes, 0) AS votes
  FROM machines UNPIVOT INCLUDE NULLS (votes FOR column_name IN (COLUMNS('^v[0-9]+$'))) c
  JOIN ballot_headers h ON h.source = 'senate_returns' AND h.column_name = c.column_name
),
near AS (
  SELECT *, sum(votes) OVER (PARTITION BY region, province, municipality, candidate) - votes AS others,
    count(*) OVER (PARTITION BY region, province, municipality, candidate) - 1 AS neighbours FROM cells
),
totals AS (
  SELECT *, sum(votes) OVER (PARTITION BY machineId) AS own, sum(others) OVER (PARTITION BY machineId) AS rest FROM near
),
gaps AS (SELECT *, abs(votes * rest - others * own) AS gap FROM totals)
SELECT machineId AS MACHINE_ID, any_value(neighbours) AS NEIGHBOURS,
  CASE WHEN min(own) > 0 AND min(rest) > 0 THEN CAST(sum(gap) AS DOUBLE) / (2.0 * min(own) * min(rest)) END AS DISTANCE,
  CASE WHEN min(own) > 0 AND min(rest) > 0 THEN first(candidate ORDER BY gap DESC, candidate) END AS CANDIDATE
FROM gaps GROUP BY machineId
"""

TICKET_AFFINITY_SQL = """
WITH s AS (
  SELECT machineId, actualVoters, column_name, votes FROM (SELECT DISTINCT ON (machineId) * FROM senate_returns)
  UNPIVOT INCLUDE NULLS (votes FOR column_name IN (COLUMNS('^v[0-9]+$')))
),
p AS (
  SELECT machineId, column_name, votes FROM (SELECT DISTINCT ON (machineId) * FROM partylist_returns)
  UNPIVOT INCLUDE NULLS (votes FOR column_name IN (COLUMNS('^v[0-9]+$')))
),
pairs AS (
  SELECT s.column_name AS a, p.column_name AS b, s.votes / actualVoters AS x, p.votes / actualVoters AS y
  FROM s JOIN p USING (machineId) WHERE s.votes IS NOT NULL AND p.votes IS NOT NULL AND actualVoters > 0
),
sums AS (
  SELECT a, b, count(*) AS n, CASE WHEN count(*) > 1 AND min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
  FROM pairs GROUP BY a, b
)
SELECT replace(h.header, '.', '') AS SENATOR, replace(g.header, '.', '') AS PARTY_LIST,
  coalesce(n, 0) AS MACHINES, r AS CORRELATION
FROM ballot_headers h JOIN ballot_headers g ON h.source = 'senate_returns' AND g.source = 'partylist_returns'
LEFT JOIN sums ON a = h.column_name AND b = g.column_name
"""
