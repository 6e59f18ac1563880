"""Profiling: row counts, column profiles, distinct places and coverage."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.operators import wide
from canvass.operators.columns import col
from canvass.operators.frames import side_by_side, union_all


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for each named table, repeats counted."""
    parts = [
        df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        for name, df in tables.items()
    ]
    return union_all(parts)


def column_profile(df: DataFrame) -> DataFrame:
    """(column_name, data_type, non_null, null_count) per column.

    Columns are counted in chunks (see ``wide.COLUMN_CHUNK``); each chunk is
    one aggregation over its own columns.
    """
    parts = []
    for part in wide.chunks(df.schema.fields):
        counts = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count(col(f.name)).alias(f"_n{i}") for i, f in enumerate(part)],
        )
        rows = F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(f.name).alias("column_name"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.col(f"_n{i}").alias("non_null"),
                        (F.col("_rows") - F.col(f"_n{i}")).alias("null_count"),
                    )
                    for i, f in enumerate(part)
                ]
            )
        )
        parts.append(counts.select(rows))
    return union_all(parts)


def geo_distinct_counts(df: DataFrame, with_barangays: bool = True) -> DataFrame:
    """Distinct non-NULL names at each level: region, province, municipality, barangay."""
    names = {c.lower(): c for c in df.columns}
    barangays = (
        F.count_distinct(col(names["barangay"]))
        if with_barangays
        else F.lit(None).cast("long")
    )
    return df.agg(
        F.count_distinct(col(names["region"])).alias("regions"),
        F.count_distinct(col(names["province"])).alias("provinces"),
        F.count_distinct(col(names["municipality"])).alias("municipalities"),
        barangays.alias("barangays"),
    )


def distinct_values(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """Distinct values of one column, NULL included."""
    return df.select(col(column).alias(alias or column)).distinct()


def group_counts(df: DataFrame, column: str, count_name: str, alias: str | None = None) -> DataFrame:
    """(value, count) per distinct value, NULL as its own group, largest first."""
    return (
        df.groupBy(col(column).alias(alias or column))
        .agg(F.count(F.lit(1)).alias(count_name))
        .orderBy(F.col(count_name).desc(), F.col(alias or column).asc())
    )


def precinct_coverage(
    long_df: DataFrame, wide_df: DataFrame | None = None, baseline: int | None = None
) -> DataFrame:
    """Distinct precincts of the long results against a baseline machine count."""
    present = long_df.agg(F.count_distinct("Precinct_Code").alias("distinct_precincts"))
    if baseline is None:
        base = wide_df.agg(F.count_distinct("machineId").alias("baseline"))
    else:
        base = long_df.sparkSession.range(1).select(F.lit(baseline).cast("long").alias("baseline"))
    both = side_by_side(present, base)
    return both.select(
        "distinct_precincts",
        "baseline",
        (F.col("distinct_precincts") - F.col("baseline")).alias("delta"),
    )


def distinct_precincts_per_region(long_df: DataFrame) -> DataFrame:
    """(Region, precinct_count): distinct non-NULL precinct codes per region value."""
    return (
        long_df.groupBy("Region")
        .agg(F.count_distinct("Precinct_Code").alias("precinct_count"))
        .orderBy(F.col("precinct_count").desc(), F.col("Region").asc())
    )


SAMPLE_FIELDS: tuple[str, ...] = (
    "Candidate_Name",
    "Region",
    "Province",
    "Municipality",
    "Precinct_Code",
    "Party",
    "Votes",
    "Total_Votes",
    "Total_Voters",
    "Percentage",
)


def sample_per_position(long_df: DataFrame) -> DataFrame:
    """One whole row per position: the least by code, name, scrape time, then the rest.

    The least precinct and name of every position are found first, without
    sorting any row; only rows that hold them are then compared whole, by
    ``min`` over a struct, which keeps the fields of one row together.
    """
    order = ["Precinct_Code", "Candidate_Name", "Scraped_At"] + [
        f for f in SAMPLE_FIELDS if f not in ("Precinct_Code", "Candidate_Name")
    ]
    placed = long_df.where(F.col("Position").isNotNull())
    # A NULL precinct comes first, so it is kept apart from the least number.
    least = (
        placed.groupBy("Position", "Candidate_Name", F.col("Precinct_Code").isNull().alias("_unknown"))
        .agg(F.min("Precinct_Code").alias("_code"))
        .groupBy(F.col("Position").alias("_position"))
        .agg(F.min(F.struct("_code", "Candidate_Name")).alias("_least"))
    )
    same = (
        (F.col("Position") == F.col("_position"))
        & F.col("Precinct_Code").eqNullSafe(F.col("_least._code"))
        & F.col("Candidate_Name").eqNullSafe(F.col("_least.Candidate_Name"))
    )
    best = (
        placed.join(F.broadcast(least), same)
        .groupBy("Position")
        .agg(F.min(F.struct(*[F.col(c) for c in order])).alias("_row"))
    )
    return best.select("Position", *[F.col(f"_row.{c}").alias(c) for c in SAMPLE_FIELDS])


def preview_rows(df: DataFrame, key: str, n: int = 10) -> DataFrame:
    """The first n rows by a key, for a quick look at a table."""
    return df.orderBy(col(key)).limit(n)
