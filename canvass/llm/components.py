"""Connected components of a table of links, without gathering a component in a task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.session import materialize_table


def _stars(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest node among them and it.

    ``both_ways`` relinks the larger neighbours of every node; otherwise every
    node relinks itself and its smaller neighbours.
    """
    if both_ways:
        near = links.union(links.select("low", "high")).toDF("node", "other")
    else:
        near = links.toDF("node", "other")
    least = near.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
    linked = near.join(least, "node")
    if both_ways:
        linked = linked.filter("other > node").select(F.col("other").alias("high"), F.col("root").alias("low"))
    else:
        linked = linked.select(F.col("other").alias("high"), F.col("root").alias("low")).union(
            least.select("node", "root")
        )
    return linked.filter("high > low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach.

    ``links`` has two columns of whole-number ids; order, repeats and links of
    an id with itself don't matter. Returns ``id`` and ``component`` for ids
    that reach a smaller one. Stars are folded into each other until nothing
    changes, which takes a number of rounds that grows with the logarithm of
    the longest chain.
    """
    first, second = links.columns
    current = materialize_table(
        links.select(F.greatest(first, second).alias("high"), F.least(first, second).alias("low"))
        .filter("high > low").distinct(),
        "links",
    )
    state = None
    while True:
        now = tuple(
            current.agg(
                F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
            ).first()
        )
        if now == state or now[0] == 0:
            return current.select(F.col("high").alias("id"), F.col("low").alias("component"))
        state = now
        large = materialize_table(_stars(current, both_ways=True), "links")
        current = materialize_table(_stars(large, both_ways=False), "links")
