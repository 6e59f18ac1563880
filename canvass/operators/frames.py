"""Small DataFrame combinators shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    """Stack DataFrames with the same columns (matched by name)."""
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def side_by_side(*single_rows: DataFrame) -> DataFrame:
    """Combine one-row DataFrames with distinct columns into one row, without a join.

    The rows are stacked (each fills only its own columns) and folded with
    ``max``, so the work is bounded by the number of inputs.
    """
    combined = single_rows[0]
    for other in single_rows[1:]:
        combined = combined.unionByName(other, allowMissingColumns=True)
    columns = [c for df in single_rows for c in df.columns]
    return combined.agg(*[F.max(F.col(c)).alias(c) for c in columns])
