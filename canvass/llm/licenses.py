"""Find licence notices in texts with a positional index of rare licence words.

A notice is a run of words with mandatory key phrases. Each text keeps only the
places of words that occur in some notice. How many documents hold such a word
gives its rarity. A notice can only stand where its rarest mandatory word
stands, so a text is looked up by its rarest licence words first; the postings
of the notice's words then meet by their position relative to the notice's
start. A start at which every word of every key phrase stands is a place of the
notice, and its score is the share of the notice's words found there, weighed
by rarity.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.llm.columns import ascii_lower
from canvass.session import materialize_table

#: A word: ASCII letters (lower-cased before), digits, and everything outside ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Notice:
    """``text`` in lower case, words parted by spaces; ``keys`` are parts of it that must stand."""

    label: str
    text: str
    keys: tuple[str, ...] = ()

    def words(self) -> list[str]:
        return self.text.split()

    def mandatory(self) -> set[int]:
        """Positions of the key phrases' words; without keys every word is mandatory."""
        words, found = self.words(), set()
        for key in self.keys or (self.text,):
            phrase = key.split()
            starts = [i for i in range(len(words)) if words[i : i + len(phrase)] == phrase]
            if not phrase or not starts:
                raise ValueError(f"{key!r} is no part of the notice {self.label!r}")
            found |= {starts[0] + i for i in range(len(phrase))}
        return found


#: Notices by which works commonly state their licence.
NOTICES = (
    Notice("apache-2.0", "licensed under the apache license version 2 0", ("apache license version 2",)),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
           ("redistribution and use in source and binary forms",)),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", ("cc by nc",)),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", ("cc by sa",)),
    Notice("gpl-2.0", "licensed under the gnu general public license version 2", ("general public license version 2",)),
    Notice("gpl-3.0", "licensed under the gnu general public license version 3", ("general public license version 3",)),
    Notice("mit", "released under the mit license", ("mit license",)),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", ("hereby granted free of charge",)),
    Notice("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", ("mozilla public license",)),
)


def _licence_words(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Each row's word count and the places of the words that notices use."""
    words = F.regexp_extract_all(ascii_lower(F.coalesce("text", F.lit(""))), F.lit(WORD), F.lit(0))
    split = docs.select("doc_id", words.alias("_words")).withColumn("_row", F.monotonically_increasing_id())

    def place(word: Column, at: Column) -> Column:
        return F.when(word.isin(vocabulary), F.struct(at.alias("at"), word.alias("word")))

    # Row numbers are fixed by this write; nothing reads the texts again.
    return materialize_table(
        split.select(
            "_row", "doc_id", F.size("_words").cast("long").alias("n_words"),
            F.array_compact(F.transform("_words", place)).alias("_hits"),
        ),
        "licence-words",
    )


def find_notices(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Which notices each text of ``docs`` (``doc_id``, ``text``) holds, and where.

    Returns one row per input row, repeated ones too: ``doc_id``, ``n_words``
    and ``found``, an array with a struct for each notice that occurs: its
    ``notice`` (index in ``notices``), ``places``, ``first`` and ``last`` (word
    numbers from 0) and the best ``score`` from 0 to 1. NULL and empty texts
    have no words and find nothing. Other columns are ignored.
    """
    spark = docs.sparkSession
    words = [notice.words() for notice in notices]
    texts = _licence_words(docs, sorted({w for own in words for w in own}))
    # At most one count per word of the notices reaches the driver.
    held = texts.select(F.explode(F.array_distinct("_hits.word")).alias("word"))
    frequency = {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}
    documents = texts.count()
    rarity = {w: 1 + math.log((1 + documents) / (1 + frequency.get(w, 0))) for own in words for w in own}
    postings, rarest = [], []
    for number, (notice, own) in enumerate(zip(notices, words, strict=True)):
        mandatory = notice.mandatory()
        total = sum(rarity[w] for w in own)
        rarest.append(own[max(sorted(mandatory), key=lambda i: rarity[own[i]])])
        postings += [(w, number, i, i in mandatory, rarity[w] / total, len(mandatory)) for i, w in enumerate(own)]
    index = spark.createDataFrame(
        postings, "word string, notice int, offset int, mandatory boolean, weight double, needed int"
    )
    possible = F.array_compact(
        F.array(*[F.when(F.array_contains("_hits.word", word), F.lit(n)) for n, word in enumerate(rarest)])
    )
    looked_up = texts.select("_row", possible.alias("_possible"), "_hits").filter(F.size("_possible") > 0)
    # The index has as many rows as the notices have words.
    starts = (
        looked_up.select("_row", "_possible", F.inline("_hits"))
        .join(F.broadcast(index), "word")
        .filter(F.array_contains("_possible", F.col("notice")))
        .groupBy("_row", "notice", (F.col("at") - F.col("offset")).alias("start"))
        .agg(
            F.count_if("mandatory").alias("standing"), F.first("needed").alias("needed"),
            F.sum("weight").alias("score"),
        )
        .filter("standing = needed")
    )
    found = (
        starts.groupBy("_row", "notice")
        .agg(
            F.count(F.lit(1)).alias("places"), F.min("start").cast("long").alias("first"),
            F.max("start").cast("long").alias("last"), F.least(F.max("score"), F.lit(1.0)).alias("score"),
        )
        .groupBy("_row")
        .agg(F.sort_array(F.collect_list(F.struct("notice", "places", "first", "last", "score"))).alias("found"))
    )
    nothing = F.array().cast(found.schema["found"].dataType)
    return texts.select("_row", "doc_id", "n_words").join(found, "_row", "left").select(
        "doc_id", "n_words", F.coalesce("found", nothing).alias("found")
    )
