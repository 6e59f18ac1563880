"""Reconciliation of wide totals with raw long-result totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canvass.functions import names


def long_totals(long_df: DataFrame, position: str) -> DataFrame:
    """(Candidate_Name, long_total): raw votes per exact name for one position.

    Nothing is deduplicated: every scrape and repeated row counts.
    """
    return (
        long_df.where(F.col("Position") == F.lit(position))
        .groupBy("Candidate_Name")
        .agg(F.sum("Votes").alias("long_total"))
    )


def reconcile(wide_totals: DataFrame, long_totals_df: DataFrame) -> DataFrame:
    """Full outer match of the two sides on the name key (dots removed, upper case).

    status is 'wide_only' or 'long_only' when a side is absent, 'no_total'
    when a matched total is NULL, 'match' when the totals are equal, else
    'differs'; mismatch is true only for 'differs'.
    """
    wide_side = wide_totals.select(
        names.match_key("Candidate_Name").alias("_wide_key"),
        F.col("Candidate_Name").alias("wide_name"),
        "wide_total",
        F.lit(True).alias("_in_wide"),
    )
    long_side = long_totals_df.select(
        names.match_key("Candidate_Name").alias("_long_key"),
        F.col("Candidate_Name").alias("long_name"),
        "long_total",
        F.lit(True).alias("_in_long"),
    )
    joined = wide_side.join(long_side, F.col("_wide_key") == F.col("_long_key"), "full_outer")
    difference = F.col("wide_total") - F.col("long_total")
    has_wide = F.col("_in_wide").isNotNull()
    has_long = F.col("_in_long").isNotNull()
    status = (
        F.when(~has_long, F.lit("wide_only"))
        .when(~has_wide, F.lit("long_only"))
        .when(difference.isNull(), F.lit("no_total"))
        .when(difference == 0, F.lit("match"))
        .otherwise(F.lit("differs"))
    )
    return joined.select(
        "wide_name",
        "long_name",
        "wide_total",
        "long_total",
        difference.alias("difference"),
        F.coalesce(difference != 0, F.lit(False)).alias("mismatch"),
        status.alias("status"),
    )


def mismatch_summary(reconciled: DataFrame) -> DataFrame:
    """One row: flagged candidates and all compared rows."""
    return reconciled.agg(
        F.count_if(F.col("mismatch")).cast("long").alias("mismatches"),
        F.count(F.lit(1)).alias("compared"),
    )


def _pieces(name: str) -> Column:
    """Distinct runs of three characters of a name without dots, case and extra spacing."""
    text = F.upper(names.collapse_space(names.strip_dots(name)))
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - 2, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.substr(text, i, F.lit(3))))


def suggest_matches(reconciled: DataFrame) -> DataFrame:
    """The most similar name of the other side for every name that only one side has.

    Names meet through the pieces they share, so only pairs with something in
    common are compared. ``SIMILARITY`` is the share of pieces in common; equal
    ones go to the smaller name.
    """
    key = ["SIDE", "NAME"]

    def side(own: str, other: str) -> tuple[DataFrame, DataFrame]:
        alone = reconciled.where(F.col("status") == f"{own}_only").select(F.lit(own).alias("SIDE"), F.col(f"{own}_name").alias("NAME"))
        offered = reconciled.select(F.lit(own).alias("SIDE"), F.col(f"{other}_name").alias("_other")).where("_other IS NOT NULL")
        return alone.where("NAME IS NOT NULL"), offered.distinct()

    (wide_alone, for_wide), (long_alone, for_long) = side("wide", "long"), side("long", "wide")
    alone = wide_alone.unionByName(long_alone).withColumn("_pieces", _pieces("NAME"))
    offered = for_wide.unionByName(for_long).withColumn("_theirs", _pieces("_other"))
    shared = (
        alone.select(*key, F.size("_pieces").alias("_size"), F.explode("_pieces").alias("_piece"))
        .join(offered.select("SIDE", "_other", F.size("_theirs").alias("_their_size"), F.explode("_theirs").alias("_piece")), ["SIDE", "_piece"])
        .groupBy(*key, "_other", "_size", "_their_size").agg(F.count(F.lit(1)).alias("_shared"))
    )
    similarity = F.col("_shared") / (F.col("_size") + F.col("_their_size") - F.col("_shared"))
    ranked = Window.partitionBy(*key).orderBy(F.desc("SIMILARITY"), "_other")
    best = shared.withColumn("SIMILARITY", similarity).withColumn("_place", F.row_number().over(ranked)).where("_place = 1")
    return alone.select(*key).join(best.select(*key, F.col("_other").alias("SUGGESTION"), "SIMILARITY"), key, "left").select(
        *key, "SUGGESTION", F.coalesce("SIMILARITY", F.lit(0.0)).alias("SIMILARITY")
    )
