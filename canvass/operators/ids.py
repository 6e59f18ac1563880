"""Dense, ordered surrogate ids computed without a single-partition window.

Rows are range-partitioned and sorted by the id order, then written to the
checkpoint folder so every later read sees the same partitions. Each row's
id is its position inside its partition plus the number of rows in all
earlier partitions. Only one count per partition is gathered, and the
offsets table (one row per partition) is what gets broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canvass.operators.columns import col
from canvass.session import materialize

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def dense_ids(
    df: DataFrame,
    order: Sequence[str],
    id_col: str,
    partitions: int | None = None,
) -> DataFrame:
    """Number the rows 1..N in ascending ``order`` (NULL first), ids first.

    Rows equal in every ``order`` column get consecutive ids in no defined
    order, so pass a key that is unique for repeatable ids. ``partitions``
    fixes the number of ranges; by default the shuffle setting applies and
    adaptive execution may merge small ranges.
    """
    sort_keys = [col(c).asc_nulls_first() for c in order]
    # Without an explicit count, adaptive execution may merge neighbouring
    # ranges into fewer partitions, which keeps them in global order.
    ranged = (
        df.repartitionByRange(partitions, *sort_keys)
        if partitions
        else df.repartitionByRange(*sort_keys)
    )
    ranged = materialize(ranged.sortWithinPartitions(*sort_keys))
    mono = F.monotonically_increasing_id()
    placed = ranged.select(
        "*",
        F.shiftright(mono, _ROW_BITS).alias("_part"),
        (mono - F.shiftleft(F.shiftright(mono, _ROW_BITS), _ROW_BITS)).alias("_pos"),
    )
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset")
    )
    numbered = placed.join(F.broadcast(offsets), "_part")
    return numbered.select(
        (F.col("_offset") + F.col("_pos") + F.lit(1)).alias(id_col),
        *[col(c) for c in df.columns],
    )
