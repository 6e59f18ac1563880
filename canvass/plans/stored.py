"""Analyses over a stored warehouse, as a dashboard runs them.

After ``build_warehouse_job`` has stored the models in a database, these
functions read the stored tables and join facts to dimensions by surrogate
id, so each question costs one pass over the vote fact instead of a rebuild
from the raw returns. Region display names come from a lookup DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.config import PARTY_LIST, SENATOR
from canvass.functions.numeric import millions_label
from canvass.operators import rankings, regional, warehouse
from canvass.operators.frames import union_all


def table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """A stored model by name."""
    return spark.table(f"`{database}`.`{name}`")


def _star(spark: SparkSession, database: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        table(spark, database, "fact_votes"),
        table(spark, database, "dim_precinct"),
        table(spark, database, "dim_candidate"),
    )


def _candidate(name: str | None, position: str) -> Column:
    if name is None:
        return regional.candidate_ballot_number(1, position)
    return regional.candidate_is(name, position)


def regional_votes(
    spark: SparkSession, database: str, lookup: DataFrame, position: str | Sequence[str] = SENATOR
) -> DataFrame:
    """One contest's votes per mapped domestic region, from the stored star; several with their POSITION."""
    votes, precincts, candidates = _star(spark, database)
    return regional.regional_votes(votes, precincts, candidates, lookup, position)


def regional_breakdown(
    spark: SparkSession,
    database: str,
    lookup: DataFrame,
    candidate_name: str | None = None,
    position: str = SENATOR,
) -> DataFrame:
    """One candidate's votes per domestic region with shares, from the stored star."""
    votes, precincts, candidates = _star(spark, database)
    return regional.regional_breakdown(
        votes, precincts, candidates, lookup, _candidate(candidate_name, position)
    )


def strongest_region(
    spark: SparkSession,
    database: str,
    lookup: DataFrame,
    candidate_name: str | None = None,
    position: str = SENATOR,
) -> DataFrame:
    """A candidate's total and strongest region, from the stored star."""
    return regional.strongest_region(
        regional_breakdown(spark, database, lookup, candidate_name, position)
    )


def region_ranking(
    spark: SparkSession, database: str, lookup: DataFrame, position: str | Sequence[str] = SENATOR
) -> DataFrame:
    """Regions ranked by a contest's votes, from the stored star; several contests with their POSITION."""
    return regional.region_ranking(regional_votes(spark, database, lookup, position), lookup)


def overview_stats(spark: SparkSession, database: str) -> DataFrame:
    """Total votes, precincts and candidates of the stored warehouse."""
    return warehouse.overview_stats(*_star(spark, database))


def list_candidates(spark: SparkSession, database: str, position: str = SENATOR) -> DataFrame:
    """Candidate names of one position, for a selector, from the stored dimension."""
    return (
        table(spark, database, "dim_candidate")
        .where((F.col("POSITION") == F.lit(position)) & F.col("CANDIDATE_NAME").isNotNull())
        .select("CANDIDATE_NAME")
        .distinct()
        .orderBy("CANDIDATE_NAME")
    )


def senate_winners(spark: SparkSession, database: str) -> DataFrame:
    """The senate winners, from the stored ranking mart."""
    return rankings.senate_winners(table(spark, database, "senate_rankings"))


def qualified_parties(spark: SparkSession, database: str) -> DataFrame:
    """Party lists with seats, from the stored ranking mart."""
    return rankings.qualified_parties(table(spark, database, "partylist_rankings"))


def seat_summary(spark: SparkSession, database: str) -> DataFrame:
    """Lists on the ballot, lists with seats and seats given, from the stored mart."""
    return rankings.seat_summary(table(spark, database, "partylist_rankings"))


def senate_results_report(spark: SparkSession, database: str) -> DataFrame:
    """The labelled senate results table, from the stored mart."""
    return rankings.senate_results_report(table(spark, database, "senate_rankings"))


def partylist_results_report(spark: SparkSession, database: str) -> DataFrame:
    """The labelled party-list results table, from the stored mart."""
    return rankings.partylist_results_report(table(spark, database, "partylist_rankings"))


def candidate_support(spark: SparkSession, database: str) -> DataFrame:
    """Votes of every candidate and the number of precincts that report them, from the stored star."""
    votes, _, candidates = _star(spark, database)
    sums = votes.groupBy("CANDIDATE_ID").agg(
        F.count_distinct("PRECINCT_ID").alias("PRECINCTS"), F.sum("VOTES").alias("VOTES")
    )
    return candidates.join(sums, "CANDIDATE_ID", "left").select(
        "CANDIDATE_NAME", "POSITION", "PARTY", F.coalesce("PRECINCTS", F.lit(0).cast("long")).alias("PRECINCTS"), "VOTES"
    )


#: The models that the dashboard's charts read.
CHART_MODELS = ("fact_votes", "dim_precinct", "dim_candidate", "senate_rankings", "partylist_rankings")


def dashboard_charts(spark: SparkSession, database: str, lookup: DataFrame) -> DataFrame:
    """The bars of all dashboard charts: winners, lists with seats, and both contests by region.

    Votes are labelled in millions: to two decimals where candidates are
    compared, to one where regions are. Both contests' regions come from one pass
    over the votes.
    """
    region_chart = F.when(F.col("POSITION") == SENATOR, "senate_regions").otherwise("partylist_regions")

    def bars(chart: Column, rows: DataFrame, label: str, places: int) -> DataFrame:
        return rows.select(
            chart.alias("CHART"), F.col("RANK").cast("long").alias("RANK"), F.col(label).alias("LABEL"),
            F.col("TOTAL_VOTES").alias("VOTES"), millions_label("TOTAL_VOTES", places).alias("VOTES_LABEL"),
        )

    return union_all(
        [
            bars(F.lit("senate_winners"), senate_winners(spark, database), "DISPLAY_NAME", 2),
            bars(F.lit("qualified_parties"), qualified_parties(spark, database), "DISPLAY_NAME", 2),
            bars(region_chart, region_ranking(spark, database, lookup, (SENATOR, PARTY_LIST)), "SHORT", 1),
        ]
    )


STORED_MODELS: tuple[str, ...] = (
    "stage_results",
    "stage_ballots",
    "dim_precinct",
    "dim_candidate",
    "fact_votes",
    "fact_ballots",
    "senate_votes_long",
    "partylist_votes_long",
    "senate_rankings",
    "partylist_rankings",
)


def table_presence(spark: SparkSession, database: str) -> DataFrame:
    """(table_name, present) for every model the warehouse build stores.

    Only catalog lookups run on the driver; no table is read.
    """
    rows = [
        (name, spark.catalog.tableExists(f"`{database}`.`{name}`")) for name in STORED_MODELS
    ]
    return spark.createDataFrame(rows, "table_name string, present boolean")
