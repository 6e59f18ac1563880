"""Exact deduplication by content hash.

Rows are grouped by the 128-bit hash of their text together with the text
itself, so the bytes are compared inside every hash group and two texts whose
hashes collide stay apart. Equal texts collapse before the shuffle, which
keeps a group that holds a third of the table harmless. Only hashes travel
back to the single documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.llm.columns import ascii_lower, boxed, unboxed
from canvass.session import materialize_table


def duplicate_groups(
    docs: DataFrame, text: Column | None = None, id_col: str = "doc_id", keep: str = "min"
) -> DataFrame:
    """Give each row the id that stands for its text.

    Args:
        docs: any table with ``id_col``; other columns are ignored.
        text: what is compared; the column ``text`` by default. NULL counts as
            empty, and empty texts are equal to each other.
        id_col: a stable id of any ordered type.
        keep: ``min`` keeps the smallest id of equal texts, ``max`` the largest.

    Returns:
        One row per input row: ``id_col``, ``keep_id``, ``group_size``,
        ``kept``, ``text_sha256`` and ``text_md5``. A row that repeats an id
        and its text counts in ``group_size`` and is reported again.
    """
    if keep not in ("min", "max"):
        raise ValueError(f"keep must be 'min' or 'max', not {keep!r}")
    content = F.coalesce(F.col("text") if text is None else text, F.lit(""))
    texts = docs.select(F.col(id_col).alias("_id"), content.alias("_text"))
    digests = F.md5("_text").alias("text_md5"), F.sha2("_text", 256).alias("text_sha256")
    chosen = F.min("_id") if keep == "min" else F.max("_id")
    groups = materialize_table(
        texts.groupBy(F.md5("_text").alias("_hash"), "_text")
        .agg(chosen.alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select(F.col("_hash").alias("text_md5"), digests[1], "keep_id", "group_size"),
        "text-groups",
    )
    return (
        texts.select("_id", *digests)
        .join(groups, ["text_md5", "text_sha256"])
        .select(
            F.col("_id").alias(id_col),
            "keep_id",
            "group_size",
            (F.col("_id") == F.col("keep_id")).alias("kept"),
            "text_sha256",
            "text_md5",
        )
    )


def drop_duplicates(docs: DataFrame, keep: str = "min") -> DataFrame:
    """Keep one document of every group of equal texts (A-Z and a-z are equal).

    All columns of ``docs`` stay. Of rows that repeat both id and text one
    stays.
    """
    normal = ascii_lower(F.coalesce(F.col("text"), F.lit("")))
    kept = (
        duplicate_groups(docs, ascii_lower(F.col("text")), keep=keep)
        .filter("kept")
        .select(F.col("doc_id").alias("_keep_id"), F.col("text_md5").alias("_keep_md5"))
        .distinct()
    )
    marked = boxed(docs, _id=F.col("doc_id"), _md5=F.md5(normal))
    stays = (F.col("_id") == F.col("_keep_id")) & (F.col("_md5") == F.col("_keep_md5"))
    return unboxed(marked.join(kept, stays, "left_semi").dropDuplicates(["_id", "_md5"]), docs.columns)
