"""Small hand-built tables in the shape of the inputs.

All names, places and numbers here are invented for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canvass.sources.schemas import LONG_RESULTS_SCHEMA

WIDE_META = (
    "region string, province string, municipality string, barangay string, machineId long, "
    "registeredVoters long, actualVoters long, validBallot long, overVotes long, "
    "underVotes long, validVotes long, obtainedVotes long"
)


def wide(spark: SparkSession, rows, votes: int = 3) -> DataFrame:
    """A wide table: each row is (region, machineId, registered, actual, v1..vN)."""
    schema = WIDE_META + "".join(f", v{i} long" for i in range(1, votes + 1))
    full = [
        (r[0], "PROV", "TOWN", "BRGY", r[1], r[2], r[3], r[3], 0, 0, r[3], r[3], *r[4:])
        for r in rows
    ]
    return spark.createDataFrame(full, schema)


def headers(spark: SparkSession, source: str, labels) -> DataFrame:
    return spark.createDataFrame(
        [(source, f"v{i}", label) for i, label in enumerate(labels, start=1)],
        "source string, column_name string, header string",
    )


def long_rows(spark: SparkSession, rows) -> DataFrame:
    """Long results from (code, name, position, votes, total_votes, voters, scraped, source)."""
    full = [
        (
            2025,
            "TEST ELECTION",
            r[8] if len(r) > 8 else "REGION I",
            "PROV",
            "TOWN",
            "BRGY",
            r[0],
            r[1],
            r[2],
            "P",
            r[3],
            r[4],
            r[5],
            None,
            0,
            0,
            r[6],
            r[7],
        )
        for r in rows
    ]
    return spark.createDataFrame(full, LONG_RESULTS_SCHEMA)
