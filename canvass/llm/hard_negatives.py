"""Mine hard negatives: rows of another label that score almost like a positive.

Vectors are rotated at random and stored as one bit for each dimension: the
signs. Beside each code lies its alignment, the product of the vector with the
unit vector that the code stands for. What the code leaves of the vector is
coded again in the same way a few times, and the length of the last residual is
stored.

A product with an anchor is estimated from codes alone, by counting bits. By
the Cauchy-Schwarz inequality the estimate is off by at most the anchor's
length times the residual's, so every product lies in a known interval. Rows
whose interval can't hold a wanted score are dropped; the others are scored
exactly in whole numbers, so the filter never changes a result.

Rows lie in shards and anchors in blocks, both of bounded size, and every task
compares one shard with one block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canvass.session import materialize_table

#: One-bit codes stored for each vector; each leaves about 0.6 of the residual before it.
_CODES = 4
#: Bits of each rotated component of an anchor that are counted.
_PLANES = 8
#: Anchors compared at a time inside a task, which bounds its working memory.
_STEP = 64
#: Products below this are exact in double precision.
_EXACT = 2.0**53
_PACK = (
    "part long, width int, ids binary, labels binary, points binary, codes binary, alignments binary, residuals binary"
)
_SCORED = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


def rotation(width: int, number: int) -> np.ndarray:
    """A fixed random rotation; the same numbers give the same one on every machine."""
    square = np.random.default_rng([width, number]).standard_normal((width, width))
    turned, upper = np.linalg.qr(square)
    return turned * np.sign(np.diag(upper))


def _words(bits: np.ndarray) -> np.ndarray:
    """Pack the last axis of a boolean array into 64-bit words."""
    room = -bits.shape[-1] % 64
    padded = np.concatenate([bits, np.zeros((*bits.shape[:-1], room), bool)], axis=-1)
    return np.packbits(padded, axis=-1, bitorder="little").view("<u8")


def encode(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes (rows, codes, words), their alignments (rows, codes) and the last residual's length."""
    rest = points.astype("float64")
    width = rest.shape[1]
    codes, alignments = [], []
    for number in range(_CODES):
        turned = rest @ rotation(width, number)
        signs = turned >= 0
        alignment = np.abs(turned).sum(axis=1) / math.sqrt(width)
        codes.append(_words(signs))
        alignments.append(alignment)
        unit = np.where(signs, 1.0, -1.0) / math.sqrt(width)
        rest = (turned - alignment[:, None] * unit) @ rotation(width, number).T
    return np.stack(codes, 1), np.stack(alignments, 1), np.linalg.norm(rest, axis=1)


def intervals(anchors: np.ndarray, codes: np.ndarray, alignments: np.ndarray, residuals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest possible product of each anchor with each coded vector."""
    width = anchors.shape[1]
    middle = np.zeros((len(anchors), len(codes)))
    off = np.linalg.norm(anchors, axis=1)[:, None] * residuals[None, :]
    for number in range(codes.shape[1]):
        turned = anchors @ rotation(width, number)
        low = turned.min(axis=1, keepdims=True)
        step = np.maximum((turned.max(axis=1, keepdims=True) - low) / (2**_PLANES - 1), 1e-300)
        levels = np.rint((turned - low) / step).astype("int64")
        code = codes[:, number]
        ones = np.bitwise_count(code).sum(axis=1, dtype="int64")
        counted = np.zeros(middle.shape, "int64")
        for plane in range(_PLANES):
            bits = _words((levels >> plane) & 1 == 1)
            both = sum(np.bitwise_count(bits[:, None, w] & code[None, :, w]).astype("int64") for w in range(bits.shape[1]))
            counted += (2 * both - np.bitwise_count(bits).sum(axis=1, dtype="int64")[:, None]) << plane
        product = (low * (2 * ones - width)[None, :] + step * counted) / math.sqrt(width)
        lost = np.linalg.norm(turned - low - step * levels, axis=1)
        middle += product * alignments[None, :, number]
        off += lost[:, None] * alignments[None, :, number]
    # Room for rounding in the sums above.
    off += 1e-9 * (np.abs(middle) + off) + 1e-6
    return middle - off, middle + off


def _pack(rows: pd.DataFrame) -> pd.DataFrame:
    points = np.stack(rows["_vector"].to_numpy()).astype("<i8")
    codes, alignments, residuals = encode(points)
    return pd.DataFrame(
        {
            "part": [rows["_part"].iloc[0]], "width": [points.shape[1]],
            "ids": [rows["_id"].to_numpy("<i8").tobytes()], "labels": [rows["_label"].to_numpy("<i8").tobytes()],
            "points": [points.tobytes()], "codes": [codes.tobytes()],
            "alignments": [alignments.tobytes()], "residuals": [residuals.tobytes()],
        }
    )


class _Shard:
    """A packed shard, read back."""

    def __init__(self, pack: pd.Series):
        self.ids = np.frombuffer(pack["ids"], "<i8")
        self.labels = np.frombuffer(pack["labels"], "<i8")
        self.points = np.frombuffer(pack["points"], "<i8").reshape(len(self.ids), -1)
        self.codes = np.frombuffer(pack["codes"], "<u8").reshape(len(self.ids), _CODES, -1)
        self.alignments = np.frombuffer(pack["alignments"]).reshape(len(self.ids), _CODES)
        self.residuals = np.frombuffer(pack["residuals"])

    def bounds(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return intervals(anchors, self.codes, self.alignments, self.residuals)

    def ranked(self, anchor: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exact scores of ``rows``, highest first, and the rows in that order; ties by id."""
        scores = self.points[rows] @ anchor
        order = np.lexsort((self.ids[rows], -scores))
        return scores[order], rows[order]


def _steps(anchors: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    for start in range(0, len(anchors), _STEP):
        some = anchors.iloc[start : start + _STEP]
        yield some, np.stack(some["_vector"].to_numpy()).astype("int64")


def _table(found: list[tuple]) -> pd.DataFrame:
    names = [c.split()[0] for c in _SCORED.split(", ")]
    return pd.DataFrame(found, columns=names, dtype="int64")


def _best_alike(k: int):
    """The ``k`` best rows of an anchor's own label in one shard."""

    def search(anchors: pd.DataFrame, packs: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple] = []
        for _, pack in packs.iterrows():
            shard = _Shard(pack)
            for some, points in _steps(anchors):
                low, high = shard.bounds(points)
                for i, (anchor, label) in enumerate(zip(some["_id"], some["_label"], strict=True)):
                    alike = np.flatnonzero((shard.labels == label) & (shard.ids != anchor))
                    if len(alike) > k:
                        floor = np.partition(low[i, alike], -k)[-k]
                        alike = alike[high[i, alike] >= floor]
                    scores, rows = shard.ranked(points[i], alike)
                    found += [(anchor, anchor, 0, shard.ids[r], s) for s, r in zip(scores[:k], rows[:k], strict=True)]
        return _table(found)

    return search


def _best_between(k: int, least: int, most: int):
    """The ``k`` best rows of other labels inside each positive's band of scores, in one shard."""

    def search(anchors: pd.DataFrame, packs: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple] = []
        for _, pack in packs.iterrows():
            shard = _Shard(pack)
            for some, points in _steps(anchors):
                low, high = shard.bounds(points)
                for i, (anchor, label, ids, wanted) in enumerate(
                    zip(some["_id"], some["_label"], some["_positives"], some["_scores"], strict=True)
                ):
                    possible = np.zeros(len(shard.ids), bool)
                    for score in wanted:
                        possible |= (100 * high[i] >= least * score) & (100 * low[i] <= most * score)
                    other = np.flatnonzero(possible & (shard.labels != label))
                    scores, rows = shard.ranked(points[i], other)
                    for positive, score in zip(ids, wanted, strict=True):
                        inside = np.flatnonzero((100 * scores >= least * score) & (100 * scores <= most * score))[:k]
                        found += [(anchor, positive, score, shard.ids[rows[n]], scores[n]) for n in inside]
        return _table(found)

    return search


def mine_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    least_percent: int = 50,
    most_percent: int = 95,
    shard_rows: int = 8192,
    block_rows: int = 2048,
) -> DataFrame:
    """Hard negatives of every anchor and positive.

    Args:
        vectors: ``vec_id``, ``label`` (whole numbers) and ``vector``, an array
            of whole numbers. Rows with a NULL id, label or vector, or with an
            empty vector, take no part. Ids are unique. Vectors of different
            length never meet. Other columns are ignored.
        is_anchor: which rows are anchors.
        positives: an anchor's positives are the best rows of its label.
        negatives: rows kept for each anchor and positive: the best of other
            labels whose score lies between ``least_percent`` and
            ``most_percent`` of the positive's, both included.

    Returns:
        ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
        ``positive_score`` and ``negative_score``. Scores are inner products;
        equal ones go to the smaller id.

    Raises:
        ValueError: a product could exceed 2**53 / 100, where it would not be exact.
    """
    usable = vectors.filter("vec_id IS NOT NULL AND label IS NOT NULL AND size(vector) > 0").select(
        F.col("vec_id").cast("long").alias("_id"), F.col("label").cast("long").alias("_label"),
        F.col("vector").cast("array<long>").alias("_vector"), F.size("vector").alias("_width"),
        F.coalesce(is_anchor, F.lit(False)).alias("_asks"),
    )
    stats = usable.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("_asks").alias("anchors"),
        F.max(F.aggregate("_vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)).alias("norm"),
    ).first()
    if 100 * (stats["norm"] or 0) >= _EXACT:
        raise ValueError("vector components are too large for exact products")
    shards = max(1, math.ceil(stats["rows"] / shard_rows))
    blocks = max(1, math.ceil(stats["anchors"] / block_rows))
    part = F.col("_width").cast("long") * shards + F.pmod(F.xxhash64("_id"), F.lit(shards))
    packs = materialize_table(usable.withColumn("_part", part).groupBy("_part").applyInPandas(_pack, _PACK), "coded-shards")
    anchors = usable.filter("_asks").select(
        "_id", "_label", "_vector", "_width", F.pmod(F.xxhash64("_id", F.lit(3)), F.lit(blocks)).alias("_block")
    )
    by_block = packs.withColumn("_block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    first = F.col("_width").cast("long") * shards

    def compare(asking: DataFrame, search) -> DataFrame:
        everywhere = asking.withColumn("part", F.explode(F.sequence(first, first + shards - 1)))
        return (
            everywhere.groupBy("part", "_block").cogroup(by_block.groupBy("part", "_block"))
            .applyInPandas(lambda a, p: search(a, p), _SCORED)
        )

    def best(scored: DataFrame, key: list[str], k: int) -> DataFrame:
        order = Window.partitionBy(*key).orderBy(F.desc("score"), "vec_id")
        return scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    alike = materialize_table(best(compare(anchors, _best_alike(positives)), ["anchor_id"], positives), "positives")
    # An anchor has at most ``positives`` of them.
    chosen = alike.groupBy(F.col("anchor_id").alias("_id")).agg(F.collect_list(F.struct("vec_id", "score")).alias("_chosen"))
    asking = anchors.join(chosen, "_id").select(
        *anchors.columns, F.col("_chosen.vec_id").alias("_positives"), F.col("_chosen.score").alias("_scores")
    )
    between = compare(asking, _best_between(negatives, least_percent, most_percent))
    return best(between, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )
