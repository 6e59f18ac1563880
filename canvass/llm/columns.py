"""Small column helpers shared by the training-data operators."""

from __future__ import annotations

import string

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space that separates words: space, tab, line feed, vertical tab, form feed, return.
SPACE = r"\x20\x09-\x0D"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is.

    Text of one byte per character takes the fast built-in; only text with
    other characters, which ``lower`` would change too, is translated.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def hash_part(key: Column, parts: int) -> Column:
    """``crc32`` of the key written as text, modulo ``parts``: a stable split of rows."""
    return F.crc32(key.cast("string")) % parts


def boxed(df: DataFrame, **more: Column) -> DataFrame:
    """All columns of ``df`` in one struct ``_row``, beside ``more``; their names can't clash."""
    whole = F.struct(*[F.col("`" + c.replace("`", "``") + "`").alias(c) for c in df.columns])
    return df.select(whole.alias("_row"), *[value.alias(name) for name, value in more.items()])


def unboxed(df: DataFrame, columns: Sequence[str], **changed: Column) -> DataFrame:
    """The columns that ``boxed`` put away, those in ``changed`` with a new value."""
    return df.select(*[changed.get(c, F.col("_row").getField(c)).alias(c) for c in columns])
