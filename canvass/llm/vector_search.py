"""Exact nearest neighbours by inner product with a KD-tree for every shard.

Vectors are dealt to shards of bounded size. Each shard is split at medians
into leaves with tight bounding boxes. A query visits leaves in the order of
the highest product any point of their box could reach and stops at the first
that can't beat its k-th best score. It searches its own shard first and takes
the k-th score found there along to all others, where most boxes then fall
away if the vectors have structure. Queries and shards meet in blocks: every
task has one shard and one block of queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canvass.session import materialize_table

_LEAF_ROWS = "shard long, low array<double>, high array<double>, ids array<long>, points array<double>"
_HITS = "query_id long, vec_id long, score long"
#: Products below this are exact in double precision.
_EXACT = 2.0**53


def _matrix(lists: pd.Series, width: int) -> np.ndarray:
    return np.concatenate(lists.to_numpy()).reshape(len(lists), width)


def _leaves(points: np.ndarray, rows: np.ndarray, leaf_size: int) -> Iterator[np.ndarray]:
    """Split ``rows`` at the median of the widest dimension until they fit a leaf."""
    stack = [rows]
    while stack:
        part = stack.pop()
        if len(part) <= leaf_size:
            yield part
            continue
        box = points[part]
        axis = int(np.argmax(box.max(axis=0) - box.min(axis=0)))
        middle = len(part) // 2
        order = np.argpartition(box[:, axis], middle)
        stack += [part[order[:middle]], part[order[middle:]]]


def _build(leaf_size: int):
    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        width = len(pdf["_vector"].iloc[0])
        points = _matrix(pdf["_vector"], width)
        ids = pdf["_id"].to_numpy()
        found = list(_leaves(points, np.arange(len(ids)), leaf_size))
        return pd.DataFrame(
            {
                "shard": pdf["_shard"].iloc[0],
                "low": [points[part].min(axis=0) for part in found],
                "high": [points[part].max(axis=0) for part in found],
                "ids": [ids[part] for part in found],
                "points": [points[part].ravel() for part in found],
            }
        )

    return build


def _search(k: int):
    """Best ``k`` of one shard for a block of queries, from their k-th score so far."""

    def search(queries: pd.DataFrame, tree: pd.DataFrame) -> pd.DataFrame:
        out: list[tuple[np.ndarray, np.ndarray, int]] = []
        if len(queries) and len(tree):
            width = len(queries["_vector"].iloc[0])
            asked = _matrix(queries["_vector"], width)
            low, high = _matrix(tree["low"], width), _matrix(tree["high"], width)
            ids = tree["ids"].tolist()
            points = [p.reshape(-1, width) for p in tree["points"]]
            reach = np.maximum(asked, 0) @ high.T + np.minimum(asked, 0) @ low.T
            for row, (query_id, floor) in enumerate(zip(queries["_id"], queries["_floor"], strict=True)):
                best_ids, best = np.empty(0, np.int64), np.empty(0)
                kth = floor if floor == floor else -np.inf
                for leaf in np.argsort(-reach[row], kind="stable"):
                    if reach[row, leaf] < kth:
                        break
                    scores = points[leaf] @ asked[row]
                    near = (scores >= kth) & (ids[leaf] != query_id)
                    if not near.any():
                        continue
                    best_ids = np.concatenate([best_ids, ids[leaf][near]])
                    best = np.concatenate([best, scores[near]])
                    first = np.lexsort((best_ids, -best))[:k]
                    best_ids, best = best_ids[first], best[first]
                    if len(best) == k:
                        kth = max(kth, best[-1])
                out.append((best_ids, best, query_id))
        return pd.DataFrame(
            {
                "query_id": np.repeat([q for *_, q in out], [len(i) for i, *_ in out]).astype("int64"),
                "vec_id": np.concatenate([i for i, *_ in out] or [np.empty(0)]).astype("int64"),
                "score": np.concatenate([s for _, s, _ in out] or [np.empty(0)]).astype("int64"),
            }
        )

    return search


def quantise(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of each component; NULL where one is NULL or not finite."""
    whole = F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    )
    return F.when(whole, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def top_products(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    shard_rows: int = 8192,
    leaf_size: int = 128,
    query_rows: int = 1024,
) -> DataFrame:
    """The ``k`` highest inner products of each query with all other rows.

    Args:
        vectors: ``vec_id`` and ``vector``, an array of whole numbers. Rows
            with a NULL or empty vector take no part. Vectors of different
            length never meet. Ids are unique.
        is_query: which rows ask.

    Returns:
        ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal scores
        go to the smaller id. Fewer rows where there are fewer than ``k``
        other vectors.

    Raises:
        ValueError: a product could exceed 2**53, where it would not be exact.
    """
    usable = vectors.filter(F.size("vector") > 0).select(
        F.col("vec_id").alias("_id"),
        F.col("vector").cast("array<double>").alias("_vector"),
        F.size("vector").alias("_width"),
        is_query.alias("_asks"),
    )
    stats = usable.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("_asks").alias("queries"),
        F.max(F.aggregate("_vector", F.lit(0.0), lambda a, x: a + x * x)).alias("norm"),
    ).first()
    if (stats["norm"] or 0) >= _EXACT:
        raise ValueError("vector components are too large for exact products")
    shards = max(1, math.ceil(stats["rows"] / shard_rows))
    blocks = max(1, math.ceil(stats["queries"] / query_rows))
    dealt = usable.withColumn(
        "_shard", F.col("_width").cast("long") * shards + F.pmod(F.xxhash64("_id"), F.lit(shards))
    )
    trees = materialize_table(
        dealt.groupBy("_shard").applyInPandas(_build(leaf_size), _LEAF_ROWS), "kd-trees"
    )
    queries = dealt.filter("_asks").select(
        "_id", "_vector", "_width", "_shard", F.pmod(F.xxhash64("_id", F.lit(3)), F.lit(blocks)).alias("_block")
    )
    # Both sides of the cogroup need keys of the same type to meet.
    numbers = F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))
    by_block = trees.withColumn("_block", F.explode(numbers))

    def ask(asking: DataFrame) -> DataFrame:
        return (
            asking.groupBy("_shard", "_block")
            .cogroup(by_block.groupBy("shard", "_block"))
            .applyInPandas(lambda q, t: _search(k)(q, t), _HITS)
        )

    home = materialize_table(
        ask(queries.withColumn("_floor", F.lit(None).cast("double"))), "kd-home"
    )
    floors = home.groupBy(F.col("query_id").alias("_id")).agg(
        F.when(F.count(F.lit(1)) == k, F.min("score")).cast("double").alias("_floor")
    )
    first = F.col("_width").cast("long") * shards
    away = (
        queries.join(floors, "_id", "left")
        .withColumn("_home", F.col("_shard"))
        .withColumn("_shard", F.explode(F.sequence(first, first + shards - 1)))
        .filter(F.col("_shard") != F.col("_home"))
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        home.unionByName(ask(away))
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
