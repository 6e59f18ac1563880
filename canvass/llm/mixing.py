"""Mix the sources of a corpus to target weights.

Every source is read as one stream of words and packed into blocks of fixed
length. A source's target decides how many block slots it fills; every slot
draws the output shard it belongs to, so a source's counts over the shards are
one multinomial draw. A slot finds its block through a pseudorandom
permutation of the source's block numbers, and a second epoch starts only when
every block was used once.

Positions inside a stream come from three short running sums (inside a small
hash bucket, over the buckets of a bucket group, over the groups), so no task
ever orders a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canvass.llm.columns import SPACE, boxed, unboxed
from canvass.session import materialize_table

#: Turns of the permutation that finds a slot's block.
_TURNS = 32
_BUCKETS = 1024
_SLOTS_PER_CHUNK = 1024


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for NULL and for white space alone."""
    parts = F.split(text, f"[{SPACE}]+")
    edges = F.when(parts[0] == "", 1).otherwise(0) + F.when(
        (F.size(parts) > 1) & (F.element_at(parts, -1) == ""), 1
    ).otherwise(0)
    return F.when(text.isNull(), F.lit(0)).otherwise(F.size(parts) - edges).cast("long")


def permuted(number: Column, count: Column, *key: Column) -> Column:
    """Where a pseudorandom permutation of 0 to ``count - 1`` puts ``number``; each key has its own.

    Every turn pairs the numbers up and, by a hash of the pair, swaps both or
    neither, so no two numbers ever meet.
    """

    def turn(at: Column, number_of_turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(*key, number_of_turn), count) - at, count)
        swapped = F.xxhash64(*key, number_of_turn, F.greatest(at, partner)) % 2 == 0
        return F.when(swapped, partner).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_TURNS)), number.cast("long"), turn)


def _source_key(source: Column) -> Column:
    """A key that is never NULL and keeps a missing source apart from an empty one."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def source_targets(
    sizes: DataFrame, weights: Sequence[float], share: float, repeats: float
) -> DataFrame:
    """Target words of each source.

    ``weights`` repeat over the sources in code point order, a missing source
    last. The sources share ``share`` times all words by weight; none gets
    more than ``repeats`` times its own size, and what it can't take goes to
    the others by weight.

    With ``level`` words for each unit of weight, a source gets
    ``min(limit, level * weight)``. Sources reach their limit in the order of
    limit per weight, which gives the level from running sums over the
    sources, one row each.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weighted = totals.select(
        "*",
        F.element_at(cycle, ((F.row_number().over(by_name) - 1) % len(weights) + 1)).alias("weight"),
        (F.col("source_size") * F.lit(float(repeats))).alias("limit"),
    )
    by_fill = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    after = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    filled = weighted.select(
        "*",
        (
            (
                F.lit(float(share)) * F.sum("source_size").over(everything)
                - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
            )
            / F.sum("weight").over(after)
        ).alias("level"),
    )
    # The first source whose limit is above its share fixes the level for all after it.
    free = F.when(F.col("limit") >= F.col("level") * F.col("weight"), F.col("level"))
    levelled = filled.select("*", F.max(free).over(everything).alias("_level"))
    target = F.least("limit", F.coalesce(F.col("_level") * F.col("weight"), F.col("limit")))
    return levelled.select("source", "source_size", target.alias("target"))


def _positions(sizes: DataFrame) -> DataFrame:
    """Add ``start``: how many words of its source come before a document."""
    spread = F.xxhash64("doc_id", F.lit(17))
    placed = sizes.select(
        "*",
        F.pmod(spread, F.lit(_BUCKETS)).alias("_group"),
        F.pmod(F.shiftright(spread, 20), F.lit(_BUCKETS)).alias("_bucket"),
    )

    def earlier(keys: list[str], order: str, value: str) -> Column:
        frame = Window.partitionBy(*keys).orderBy(order)
        return F.coalesce(
            F.sum(value).over(frame.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        )

    buckets = placed.groupBy("_key", "_group", "_bucket").agg(F.sum("size").alias("_words"))
    groups = buckets.groupBy("_key", "_group").agg(F.sum("_words").alias("_words"))
    groups = groups.select("_key", "_group", earlier(["_key"], "_group", "_words").alias("_before"))
    buckets = buckets.select(
        "_key",
        "_group",
        "_bucket",
        earlier(["_key", "_group"], "_bucket", "_words").alias("_inside"),
    ).join(groups, ["_key", "_group"])
    inside = placed.select(
        "*", earlier(["_key", "_group", "_bucket"], "doc_id", "size").alias("_own")
    )
    return inside.join(buckets, ["_key", "_group", "_bucket"]).select(
        *sizes.columns, (F.col("_before") + F.col("_inside") + F.col("_own")).alias("start")
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3.0, 1.0, 2.0),
    share: float = 1.5,
    repeats: int = 2,
    block_words: int = 128,
    shards: int = 256,
    seed: int = 11,
) -> tuple[DataFrame, DataFrame]:
    """Draw a mix of the sources of ``docs`` (``doc_id``, ``text``, ``source``).

    Returns two tables:

    * the documents: ``doc_id``, ``source``, ``size`` in words,
      ``source_size`` and the source's ``target``;
    * the mix: one row for each part of a document that fills a slot, with
      ``shard``, ``slot``, ``epoch``, ``doc_id``, ``first_word`` (from 0) and
      ``words``.

    Documents without a word keep their row and take no slot. The same input
    and seed give the same mix. An empty table gives two empty tables.
    """
    sizes = materialize_table(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes"
    )
    targets = materialize_table(source_targets(sizes, weights, share, repeats), "mix-targets")
    key = _source_key(F.col("source"))
    keyed = sizes.withColumn("_key", key)
    described = keyed.join(
        targets.select(key.alias("_key"), "source_size", "target"), "_key"
    ).select("doc_id", "source", "size", "source_size", "target")

    first_block = F.floor(F.col("start") / block_words)
    last_block = F.floor((F.col("start") + F.col("size") - 1) / block_words)
    pieces = (
        _positions(keyed.filter("size > 0"))
        .select("*", F.explode(F.sequence(first_block, last_block)).alias("block"))
        .select(
            "_key",
            "block",
            "doc_id",
            F.greatest(F.col("block") * block_words - F.col("start"), F.lit(0)).alias("first_word"),
            F.least((F.col("block") + 1) * block_words - F.col("start"), F.col("size")).alias("_end"),
        )
        .select("_key", "block", "doc_id", "first_word", (F.col("_end") - F.col("first_word")).alias("words"))
    )

    blocks = F.ceil(F.col("source_size") / block_words)
    wanted = F.round(F.col("target") * blocks / F.col("source_size")).cast("long")
    chunks = (
        targets.filter("source_size > 0")
        .select(key.alias("_key"), blocks.alias("_blocks"), F.least(wanted, blocks * repeats).alias("_slots"))
        .filter("_slots > 0")
        .select(
            "*",
            F.explode(
                F.sequence(F.lit(0), F.floor((F.col("_slots") - 1) / _SLOTS_PER_CHUNK))
            ).alias("_chunk"),
        )
        .repartition("_key", "_chunk")
    )
    number = F.col("_chunk") * _SLOTS_PER_CHUNK
    epoch = F.expr("slot div _blocks")
    slots = chunks.select(
        "_key",
        "_blocks",
        F.explode(
            F.sequence(number, F.least(number + _SLOTS_PER_CHUNK, F.col("_slots")) - 1)
        ).alias("slot"),
    ).select(
        "_key",
        "slot",
        epoch.alias("epoch"),
        F.pmod(F.xxhash64("_key", "slot", F.lit(seed)), F.lit(shards)).alias("shard"),
        permuted(F.col("slot") % F.col("_blocks"), F.col("_blocks"), F.col("_key"), epoch, F.lit(seed)).alias("block"),
    )
    # Spark sees only the few sources that the slots come from and would broadcast them.
    mix = slots.hint("merge").join(pieces, ["_key", "block"]).select(
        "shard", "slot", "epoch", "doc_id", "first_word", "words"
    )
    return described, mix


def words_taken(described: DataFrame, mix: DataFrame) -> DataFrame:
    """One row per document with ``taken``: its words in the mix, repeats counted."""
    taken = mix.groupBy("doc_id").agg(F.sum("words").alias("taken"))
    return described.join(taken, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix as documents: the columns of ``docs``, with ``text`` cut to what was drawn.

    A document drawn in two epochs has two rows. White space after a word
    stays with it, so a document that was drawn whole keeps its text.
    """
    _, mix = mix_sources(docs, **settings)
    drawn = mix.groupBy("doc_id", "epoch").agg(
        F.sort_array(F.collect_list(F.struct("first_word", "words"))).alias("_parts")
    ).drop("epoch")
    own = boxed(docs, _id=F.col("doc_id"), _text=F.col("text")).join(drawn.withColumnRenamed("doc_id", "_id"), "_id")
    lead = F.regexp_extract("_text", f"^[{SPACE}]*", 0)
    words = F.split(F.ltrim("_text", F.lit(" \t\n\x0b\f\r")), f"(?<=[{SPACE}])(?=[^{SPACE}])")
    # The array of one binds the words to a name, so that a text is split once and not for every part.
    cut = F.transform(
        F.array(words),
        lambda own: F.array_join(
            F.transform("_parts", lambda p: F.array_join(F.slice(own, p.first_word + 1, p.words), "")), ""
        ),
    )[0]
    return unboxed(own, docs.columns, text=F.concat(F.when(F.col("_parts")[0].first_word == 0, lead).otherwise(""), cut))
