"""Regional analysis: votes by region, candidate breakdowns, turnout and rankings.

Star-schema queries pre-aggregate the vote fact per precinct before joining
the precinct dimension, so the shuffle carries one row per precinct rather
than one per precinct and candidate. Windows without a partition run only
on per-region results, which have at most one row per region.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canvass.config import DEFAULT_RULES, ElectionRules
from canvass.functions import names, numeric, regions
from canvass.operators import warehouse as wh
from canvass.operators import wide
from canvass.operators.columns import col


def mapped_precincts(precincts: DataFrame, rules: ElectionRules = DEFAULT_RULES) -> DataFrame:
    """(PRECINCT_ID, REGION) of precincts in a mapped domestic region."""
    return precincts.where(
        F.col("REGION").isNotNull() & ~F.col("REGION").isin(list(rules.unmapped_regions))
    ).select("PRECINCT_ID", "REGION")


def votes_by_region(
    votes: DataFrame,
    precincts: DataFrame,
    candidates: DataFrame,
    candidate_filter: Column,
    rules: ElectionRules = DEFAULT_RULES,
    by: Sequence[str] = (),
) -> DataFrame:
    """(REGION, TOTAL_VOTES) over the star for the candidates that pass the filter.

    Votes are summed apart for each value of the candidate columns ``by``, which come first.
    """
    chosen = candidates.where(candidate_filter).select("CANDIDATE_ID", *by)
    per_precinct = (
        votes.join(chosen, "CANDIDATE_ID")
        .groupBy("PRECINCT_ID", *by)
        .agg(F.sum("VOTES").alias("_votes"))
    )
    return (
        per_precinct.join(mapped_precincts(precincts, rules), "PRECINCT_ID")
        .groupBy(*by, "REGION")
        .agg(F.sum("_votes").alias("TOTAL_VOTES"))
    )


def staged_votes_by_region(
    staged: DataFrame, candidate_filter: Column, rules: ElectionRules = DEFAULT_RULES
) -> DataFrame:
    """(REGION, TOTAL_VOTES) of the star, computed from the staged rows and natural keys.

    A fact row's ids name exactly the dimension rows its precinct code and
    candidate name matched, so joining the fact back to the dimensions by id
    equals joining the staged rows to the distinct dimension tuples by
    natural key, fan-out included. No ids are needed for the sums. Votes are
    summed per precinct code before the geography join.
    """
    precinct_tuples = staged.select(*wh.PRECINCT_COLUMNS).distinct()
    # A ballot has few candidates, so every name carries a large share of the
    # rows; the names are sent to the rows, which stay in place.
    chosen = (
        staged.select(*wh.CANDIDATE_COLUMNS)
        .distinct()
        .where(candidate_filter)
        .select("CANDIDATE_NAME")
    )
    per_code = (
        staged.select("PRECINCT_CODE", "CANDIDATE_NAME", "VOTES")
        .join(F.broadcast(chosen), "CANDIDATE_NAME")
        .groupBy("PRECINCT_CODE")
        .agg(F.sum("VOTES").alias("_votes"))
    )
    places = precinct_tuples.where(
        F.col("REGION").isNotNull() & ~F.col("REGION").isin(list(rules.unmapped_regions))
    ).select("PRECINCT_CODE", "REGION")
    return (
        per_code.join(places, "PRECINCT_CODE")
        .groupBy("REGION")
        .agg(F.sum("_votes").alias("TOTAL_VOTES"))
    )


def label_regions(
    by_region: DataFrame,
    lookup: DataFrame,
    rules: ElectionRules = DEFAULT_RULES,
) -> DataFrame:
    """Per-region votes with the boundary name; regions without one are dropped."""
    names_ = regions.region_names(lookup)
    joined = by_region.join(names_, by_region["REGION"] == names_["region_code"])
    return joined.where(F.col("geo_name").isNotNull()).select(
        "REGION", "TOTAL_VOTES", F.col("geo_name").alias("GEO_REGION")
    )


def breakdown_shares(
    by_region: DataFrame, lookup: DataFrame, rules: ElectionRules = DEFAULT_RULES
) -> DataFrame:
    """Each region's share of a candidate's votes, with display names."""
    names_ = regions.region_names(lookup)
    joined = by_region.join(names_, by_region["REGION"] == names_["region_code"], "left")
    everything = Window.partitionBy()
    return joined.select(
        "REGION",
        "TOTAL_VOTES",
        numeric.percent_or_zero(
            F.col("TOTAL_VOTES"), F.sum("TOTAL_VOTES").over(everything)
        ).alias("PCT"),
        F.col("geo_name").alias("GEO_REGION"),
        F.coalesce(F.col("short_name"), F.col("REGION")).alias("SHORT"),
    )


def regional_votes(
    votes: DataFrame,
    precincts: DataFrame,
    candidates: DataFrame,
    lookup: DataFrame,
    position: str | Sequence[str],
    rules: ElectionRules = DEFAULT_RULES,
) -> DataFrame:
    """One contest's votes per mapped region, with the region's boundary name.

    Several contests are summed in one pass over the votes; POSITION then comes first.
    """
    positions, by = ([position], []) if isinstance(position, str) else (list(position), ["POSITION"])
    by_region = votes_by_region(
        votes, precincts, candidates, F.col("POSITION").isin(positions), rules, by
    )
    names_ = regions.region_names(lookup)
    joined = by_region.join(names_, by_region["REGION"] == names_["region_code"])
    return joined.where(F.col("geo_name").isNotNull()).select(
        *by, "REGION", "TOTAL_VOTES", F.col("geo_name").alias("GEO_REGION")
    )


def regional_breakdown(
    votes: DataFrame,
    precincts: DataFrame,
    candidates: DataFrame,
    lookup: DataFrame,
    candidate_filter: Column,
    rules: ElectionRules = DEFAULT_RULES,
) -> DataFrame:
    """One candidate's votes per region, each region's share of them, and labels."""
    by_region = votes_by_region(votes, precincts, candidates, candidate_filter, rules)
    return breakdown_shares(by_region, lookup, rules)


def candidate_is(name: str, position: str) -> Column:
    """Filter for one candidate of one position, matched exactly."""
    return (F.col("CANDIDATE_NAME") == F.lit(name)) & (F.col("POSITION") == F.lit(position))


def candidate_ballot_number(number: int, position: str) -> Column:
    """Filter for the candidate whose label starts with '<number>. ' in a position."""
    return F.col("CANDIDATE_NAME").startswith(f"{number}. ") & (
        F.col("POSITION") == F.lit(position)
    )


def strongest_region(breakdown: DataFrame) -> DataFrame:
    """The candidate's total, and the region with most votes (ties: smallest code)."""
    order = Window.orderBy(F.col("TOTAL_VOTES").desc_nulls_last(), F.col("REGION").asc())
    everything = Window.partitionBy()
    ranked = breakdown.select(
        "*",
        F.row_number().over(order).alias("_rn"),
        F.sum("TOTAL_VOTES").over(everything).alias("_all_votes"),
    )
    return ranked.where(F.col("_rn") == 1).select(
        F.col("_all_votes").cast("long").alias("total_votes"),
        F.col("REGION").alias("top_region"),
        F.col("TOTAL_VOTES").alias("top_votes"),
        F.col("PCT").alias("top_pct"),
    )


def region_ranking(
    regional: DataFrame, lookup: DataFrame, rules: ElectionRules = DEFAULT_RULES
) -> DataFrame:
    """Regions ranked by votes, scaled to the leading region (1 place), short names.

    Where the votes have a POSITION, every contest is ranked by itself.
    """
    by = [c for c in regional.columns if c == "POSITION"]
    everything = Window.partitionBy(*by)
    order = everything.orderBy(F.col("TOTAL_VOTES").desc(), F.col("REGION").asc())
    names_ = regions.region_names(lookup)
    joined = regional.join(names_, regional["REGION"] == names_["region_code"], "left")
    return joined.select(
        *by,
        F.row_number().over(order).cast("long").alias("RANK"),
        "REGION",
        "TOTAL_VOTES",
        numeric.percent(
            F.col("TOTAL_VOTES"), F.max("TOTAL_VOTES").over(everything), places=1
        ).alias("PCT_OF_MAX"),
        F.coalesce(F.col("short_name"), F.col("REGION")).alias("SHORT"),
    )


def region_labels(lookup: DataFrame) -> DataFrame:
    """Each region code with its boundary name, short name and abbreviation."""
    return lookup.select(
        "region_code",
        F.col("geo_name").alias("geo_region"),
        F.coalesce(F.col("short_name"), F.col("region_code")).alias("short"),
        regions.abbreviation("region_code").alias("abbreviation"),
    )


def turnout_by_region(wide_df: DataFrame) -> DataFrame:
    """Registered and actual voters per non-NULL region, and turnout to 2 places."""
    per_region = (
        wide_df.where(F.col("region").isNotNull())
        .groupBy("region")
        .agg(
            F.coalesce(F.sum("registeredVoters"), F.lit(0)).cast("long").alias("registered"),
            F.coalesce(F.sum("actualVoters"), F.lit(0)).cast("long").alias("actual"),
        )
    )
    return per_region.withColumn("turnout_pct", numeric.percent("actual", "registered"))


def mean_regional_turnout(wide_df: DataFrame) -> DataFrame:
    """Unweighted mean of the regional turnout percentages (not national turnout).

    The mean is taken over the rounded percentages in integer hundredths, so
    the sum does not depend on the order the regions arrive in.
    """
    per_region = (
        wide_df.where(F.col("region").isNotNull())
        .groupBy("region")
        .agg(
            F.coalesce(F.sum("registeredVoters"), F.lit(0)).alias("registered"),
            F.coalesce(F.sum("actualVoters"), F.lit(0)).alias("actual"),
        )
        .select(numeric.percent_units("actual", "registered").alias("units"))
    )
    return per_region.agg(
        (F.sum("units").cast("double") / (F.count("units") * F.lit(100.0))).alias(
            "mean_turnout_pct"
        )
    )


def regional_vote_share(wide_df: DataFrame, column: str = "v1") -> DataFrame:
    """One candidate column's votes per region as a percentage of actual voters."""
    per_region = (
        wide_df.where(F.col("region").isNotNull())
        .groupBy("region")
        .agg(
            F.coalesce(F.sum(col(column)), F.lit(0)).cast("long").alias("votes"),
            F.coalesce(F.sum("actualVoters"), F.lit(0)).cast("long").alias("actualVoters"),
        )
    )
    return per_region.withColumn("voteShare", numeric.percent("votes", "actualVoters"))


def _region_sums(
    wide_df: DataFrame, headers: DataFrame, source: str, rules: ElectionRules
) -> DataFrame:
    columns = wide.vote_columns(wide_df, rules)
    sums = wide.grouped_column_sums(wide_df, "region", columns)
    labels = wide.header_labels(headers, source, columns)
    return sums.join(labels, "column_name", "left").select(
        "region",
        "column_name",
        names.strip_dots(F.coalesce(F.col("header"), F.col("column_name"))).alias("candidate"),
        "total",
    )


def region_candidate_totals(
    wide_df: DataFrame,
    headers: DataFrame,
    source: str = "senate_returns",
    rules: ElectionRules = DEFAULT_RULES,
) -> DataFrame:
    """(region, candidate, votes) for every non-NULL region and candidate column."""
    sums = _region_sums(wide_df.where(F.col("region").isNotNull()), headers, source, rules)
    return sums.select(
        "region", "candidate", F.coalesce(F.col("total"), F.lit(0)).cast("long").alias("votes")
    )


def top_candidates_by_region(
    wide_df: DataFrame,
    headers: DataFrame,
    k: int = 12,
    source: str = "senate_returns",
    rules: ElectionRules = DEFAULT_RULES,
) -> DataFrame:
    """The national top k candidates' votes in each non-NULL region.

    One grouped aggregation serves both sides: national totals are the sums
    of the per-region sums (NULL region included), and the k leaders are a
    bounded broadcast.
    """
    sums = _region_sums(wide_df, headers, source, rules)
    national = (
        sums.groupBy("column_name", "candidate")
        .agg(F.sum("total").alias("national"))
        .where(F.col("national").isNotNull())
    )
    order = Window.orderBy(F.col("national").desc(), F.col("candidate").asc())
    leaders = (
        national.withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") <= k)
        .select("column_name")
    )
    chosen = sums.where(F.col("region").isNotNull()).join(
        F.broadcast(leaders), "column_name", "left_semi"
    )
    return chosen.select(
        "region", "candidate", F.coalesce(F.col("total"), F.lit(0)).cast("long").alias("votes")
    )
