"""Bounded, repeatable samples of labelled rows to fit small models on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_STEPS = 1 << 20


def labelled_sample(rows: DataFrame, label: str, per_label: int, key: str = "doc_id") -> DataFrame:
    """At most ``per_label`` rows of each label, chosen by a hash of ``key``.

    All columns stay. Labels must be few, as classes are; rows without a label
    are left out. The rows come from the whole table, and the same table gives
    the same sample. Labels with fewer rows give all of them.
    """
    labelled = rows.filter(F.col(label).isNotNull())
    counts = {r[label]: r["count"] for r in labelled.groupBy(label).count().collect()}
    draw = F.pmod(F.xxhash64(key, F.lit(23)), F.lit(_STEPS))
    # A draw a little above the bound thins a large label before rows are ordered.
    wanted = F.lit(0)
    for value, count in counts.items():
        wanted = F.when(
            F.col(label) == value, F.lit(int(_STEPS * min(1.0, 1.2 * per_label / count + 50 / count)))
        ).otherwise(wanted)
    order = Window.partitionBy(label).orderBy("_draw", key)
    return (
        labelled.withColumn("_draw", draw)
        .filter(F.col("_draw") < wanted)
        .withColumn("_place", F.row_number().over(order))
        .filter(F.col("_place") <= per_label)
        .drop("_draw", "_place")
    )


def sampled_texts(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """``sample`` with the whole ``text`` of its documents.

    The sample has a bounded number of ids, so it is sent to the documents and
    their text is not shuffled.
    """
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
