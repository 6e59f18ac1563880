"""Near-duplicate documents by an LSH forest over MinHash signatures.

Equal shingle sets are folded into one first. Every other set gets a MinHash
signature, which is laid out in several orders (trees). In each order the sets
are sorted by their signature, so those with the longest common prefix lie next
to each other. A region is a run of sets that share the first few values; a
small region is compared whole, a crowded one only with the nearest sets of its
order, which share a longer prefix. A sketch that travels with each row drops
unlikely pairs on the spot. Pairs that remain are confirmed on the full shingle
sets, and confirmed links are followed to groups.

That finds most links cheaply, but not all. Every region that still holds
several groups is therefore compared whole on the full shingle sets, each set
with all sets of other groups. One link joins two groups for good, so a region
of one group needs no further look, however crowded it is.

Sorted orders are cut into ranges of even size, so a group that holds a large
part of the table is spread over tasks. A cut can part two neighbours in one
order; the other orders bring them together.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.llm.components import connected_components
from canvass.llm.shingles import shingle_sets
from canvass.session import materialize_table

TREES = 16
#: Signature values that a region shares, and further values that order it.
_PREFIX, _ORDER = 4, 4
_SKETCH = 64
#: Nearest earlier sets of its region that a set is first compared with, and the most it is paired with.
_WINDOW = 768
_PARTNERS = 12
#: With a best partner of at least this estimate, so many partners are enough at first.
_SURE = ((0.97, 1), (0.9, 4))
#: How far a sketch's estimate may fall below the similarity asked for: over three standard errors.
_SLACK = 0.17
#: Shingles in a block of a region; two blocks are compared in one cell.
_BLOCK = 2**15
_SEEDS = np.random.default_rng(41).integers(1, 2**32, (2, TREES * (_PREFIX + _ORDER)), dtype="uint64").astype("uint32")
_SIGNED = "doc_id long, n_shingles long, set_hash binary, trees array<struct<region: long, place: long>>, sketch binary"


def _signature(hashes: np.ndarray) -> np.ndarray:
    """Smallest value of each hash function over a set."""
    values = (hashes ^ (hashes >> np.uint64(32))).astype("uint32")
    least = np.full(_SEEDS.shape[1], 2**32 - 1, "uint32")
    for start in range(0, len(values), 2048):
        part = (values[start : start + 2048, None] ^ _SEEDS[0]) * (_SEEDS[1] | np.uint32(1))
        least = np.minimum(least, (part ^ (part >> np.uint32(15))).min(axis=0))
    return least


def _sign(words: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], "uint64")
        for batch in batches:
            counts, digests, signatures = [], [], []
            for own in shingle_sets(batch.column("text"), words):
                counts.append(len(own))
                digests.append(xxhash.xxh128_digest(own.tobytes()) if len(own) else None)
                signatures.append(_signature(own))
            values = np.array(signatures, "uint32").reshape(-1, TREES, _PREFIX + _ORDER)
            region = (values[:, :, :_PREFIX] * weights).sum(axis=2, dtype="uint64").astype("int64")
            order = (values[:, :, _PREFIX:] >> np.uint32(16)).astype("int64")
            place = ((order[..., 0] << 47) | (order[..., 1] << 31) | (order[..., 2] << 15) | (order[..., 3] >> 1)) & (2**63 - 1)
            trees = pa.StructArray.from_arrays([pa.array(region.ravel()), pa.array(place.ravel())], names=["region", "place"])
            offsets = pa.array(np.arange(len(values) + 1, dtype="int32") * TREES)
            marks = values.reshape(len(values), -1)[:, ::2].astype("uint8")
            yield pa.record_batch(
                [
                    batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                    pa.ListArray.from_arrays(offsets, trees), pa.array([m.tobytes() for m in marks], pa.binary()),
                ],
                names=["doc_id", "n_shingles", "set_hash", "trees", "sketch"],
            )

    return sign


def _likely_pairs(sketches: np.ndarray, fresh: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (later, earlier) of one region whose sketches agree well enough.

    Each set from ``fresh`` on gets its best partners: one if it is all but equal
    to it, the most at the edge of a crowd, where few of many likely partners are
    similar enough. Links that this misses are found between the groups it gives.
    """
    later, earlier = [], []
    for start in range(fresh, len(sketches), 128):
        rows = np.arange(start, min(start + 128, len(sketches)))
        columns = np.arange(max(0, start - _WINDOW), rows[-1])
        if not len(columns):
            continue
        agree = (sketches[rows, None] == sketches[None, columns]).mean(axis=2)
        agree[columns[None, :] >= rows[:, None]] = 0
        best = np.argsort(-agree, axis=1, kind="stable")[:, :_PARTNERS]
        score = np.take_along_axis(agree, best, axis=1)
        wanted = score >= least
        for sure, enough in _SURE:
            wanted[:, enough:] &= score[:, :1] < sure
        row, column = np.nonzero(wanted)
        later.append(rows[row])
        earlier.append(columns[best[row, column]])
    empty = np.empty(0, int)
    return np.concatenate([empty, *later]), np.concatenate([empty, *earlier])


def _neighbours(least: float):
    """Candidate pairs from rows sorted by tree, region and place."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        regions, ids = np.empty((0, 2), "int64"), np.empty(0, "int64")
        sketches = np.empty((0, _SKETCH), "uint8")
        for batch in batches:
            old = len(ids)
            own = np.stack([batch.column("tree").to_numpy(), batch.column("region").to_numpy()], axis=1)
            marks = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), "uint8")
            regions = np.concatenate([regions, own])
            ids = np.concatenate([ids, batch.column("doc_id").to_numpy()])
            sketches = np.concatenate([sketches, marks.reshape(-1, _SKETCH)])
            edges = np.flatnonzero((regions[1:] != regions[:-1]).any(axis=1)) + 1
            firsts, lasts = np.append(0, edges), np.append(edges, len(ids))
            one, two = [], []
            for first, last in zip(firsts[lasts - firsts > 1], lasts[lasts - firsts > 1], strict=True):
                later, earlier = _likely_pairs(sketches[first:last], max(old - first, 0), least)
                one.append(ids[first + later])
                two.append(ids[first + earlier])
            a, b = (np.concatenate([np.empty(0, "int64"), *x]) for x in (one, two))
            yield pa.record_batch([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])
            # The last region may go on in the next batch.
            keep = slice(max(firsts[-1], len(ids) - _WINDOW), None)
            regions, ids, sketches = regions[keep], ids[keep], sketches[keep]

    return find


def _full_sets(docs: DataFrame, named: DataFrame, words: int) -> DataFrame:
    """``doc_id`` and ``shingles`` of the documents whose ids are in ``named``."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [s.view("int64") for s in shingle_sets(batch.column("text"), words)]
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(own, pa.list_(pa.int64()))], names=["doc_id", "shingles"]
            )

    # The ids grow with the corpus, so they are never broadcast, however few they seem.
    return materialize_table(
        docs.select("doc_id", "text").join(named.distinct().hint("merge"), "doc_id")
        .mapInArrow(sets, "doc_id long, shingles array<long>").dropDuplicates(["doc_id"]),
        "shingle-sets",
    )


def _confirmed(docs: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    full = _full_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), words)
    common = F.size(F.array_intersect("one", "two"))
    return (
        pairs.join(full.select(F.col("doc_id").alias("a"), F.col("shingles").alias("one")), "a")
        .join(full.select(F.col("doc_id").alias("b"), F.col("shingles").alias("two")), "b")
        .select("a", "b", common.alias("common"), (F.size("one") + F.size("two") - common).alias("union"))
        .filter(F.col("common") * 100 >= F.col("union") * percent)
        .select("a", "b")
    )


def _cells(placed: DataFrame) -> DataFrame:
    """Deal the regions that hold several groups into cells of bounded size.

    ``placed`` has ``tree``, ``region``, ``doc_id``, ``n_shingles`` and
    ``component``. Sets outside the largest group of their region
    (``outside``) meet every set of the region in some cell.
    """
    region = ["tree", "region"]
    mixed = (
        placed.groupBy(*region, "component").agg(F.sum("n_shingles").alias("size"))
        .groupBy(*region).agg(F.max(F.struct("size", "component")).alias("main"), F.sum("size").alias("size"))
        .filter("size > main.size")
        .select(
            *region, F.col("main.component").alias("main"),
            F.ceil((F.col("size") - F.col("main.size")) / _BLOCK).alias("rows"), F.ceil(F.col("size") / _BLOCK).alias("columns"),
        )
    )
    row, column = (F.pmod(F.xxhash64("doc_id", F.lit(k)), F.col(n)) for k, n in enumerate(("rows", "columns")))
    outside = F.col("component") != F.col("main")
    down = F.sequence(column, column + (F.col("rows") - 1) * F.col("columns"), F.col("columns"))
    across = F.sequence(row * F.col("columns"), (row + 1) * F.col("columns") - 1)
    return placed.join(mixed.hint("merge"), region).select(
        *region, F.explode(F.when(outside, F.array_union(down, across)).otherwise(down)).alias("cell"),
        "doc_id", "component", outside.alias("outside"),
    )


def _joined(sets: list[np.ndarray], groups: np.ndarray, outside: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between the groups of one cell, as few as join all that belong together."""
    sizes = np.array([len(s) for s in sets])
    _, codes, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Only shingles of two sets or more count; they are numbered anew, without gaps.
    shared = uses[codes] > 1
    owners, codes = np.repeat(np.arange(len(sets)), sizes)[shared], (np.cumsum(uses > 1) - 1)[codes[shared]]
    order = np.argsort(codes, kind="stable")
    owners, codes = owners[order], codes[order]
    common = np.zeros((outside.sum(), len(sets)), "int64")
    for start in range(0, codes[-1] + 1 if len(codes) else 0, 4096):
        part = slice(*np.searchsorted(codes, [start, start + 4096]))
        held = np.zeros((len(sets), 4096), "float32")
        held[owners[part], codes[part] - start] = 1
        common += (held[outside] @ held.T).astype("int64")
    union = sizes[outside][:, None] + sizes - common
    one, two = np.nonzero((common * 100 >= union * percent) & (groups[outside][:, None] != groups))
    root, links = {}, []
    for a, b in np.unique(np.stack([groups[outside][one], groups[two]], axis=1), axis=0).tolist():
        ends = []
        for end in (a, b):
            while end in root:
                end = root[end]
            ends.append(end)
        if ends[0] != ends[1]:
            root[max(ends)] = min(ends)
            links.append((a, b))
    return links


def _between(percent: int):
    """Links between groups from rows sorted by cell."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                keys = zip(*(batch.column(c).to_pylist() for c in ("tree", "region", "cell")), strict=True)
                shingles = batch.column("shingles")
                for at, (key, group, outside) in enumerate(
                    zip(keys, batch.column("component").to_pylist(), batch.column("outside").to_pylist(), strict=True)
                ):
                    # A copy, so that a cell does not hold on to whole batches.
                    yield key, shingles[at].values.to_numpy().copy(), group, outside

        for _, cell in groupby(rows(), key=lambda row: row[0]):
            _, sets, groups, outside = zip(*cell, strict=True)
            if links := _joined(list(sets), np.array(groups), np.array(outside), percent):
                a, b = zip(*links, strict=True)
                yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return find


def _all_joined(docs: DataFrame, signed: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """``groups`` (``id``, ``component``) after every region's sets of different groups were compared."""
    placed = (
        signed.join(groups, signed["doc_id"] == groups["id"], "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component"), F.posexplode("trees").alias("tree", "at"))
        .select("tree", "at.region", "doc_id", "n_shingles", "component")
    )
    cells = materialize_table(_cells(placed), "mixed-regions")
    full = _full_sets(docs, cells.select("doc_id"), words)
    key = ["tree", "region", "cell"]
    links = (
        cells.join(full.hint("merge"), "doc_id").select(*key, "component", "outside", "shingles")
        .repartition(*key).sortWithinPartitions(*key).mapInArrow(_between(percent), "a long, b long")
    )
    merged = connected_components(links).toDF("component", "joined")
    known = groups.union(merged.select("component", "component"))
    return known.join(merged, "component", "left").select("id", F.coalesce("joined", "component").alias("component"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Args:
        docs: ``doc_id`` (unique) and ``text``; other columns are ignored.
        words: words in a shingle. White space separates words; A-Z count as a-z.
        percent: least similarity of two linked documents.

    Returns:
        One row per document: ``doc_id``, ``n_shingles`` (distinct),
        ``component_id`` (the smallest id its links reach) and ``kept`` (it is
        that id). A document without words is linked with nothing.
    """
    signed = materialize_table(docs.select("doc_id", "text").mapInArrow(_sign(words), _SIGNED), "signatures")
    sets = materialize_table(
        signed.filter("set_hash IS NOT NULL").groupBy("set_hash").agg(F.min("doc_id").alias("first_id")), "equal-sets"
    )
    named = signed.select("doc_id", "n_shingles", "set_hash").join(sets, "set_hash", "left")
    firsts = signed.join(sets, signed["doc_id"] == sets["first_id"], "left_semi")
    ordered = (
        firsts.select("doc_id", "sketch", F.posexplode("trees").alias("tree", "at"))
        .select(F.col("tree").cast("long").alias("tree"), "at.region", "at.place", "doc_id", "sketch")
        .repartitionByRange("tree", "region", "place", "doc_id")
        .sortWithinPartitions("tree", "region", "place", "doc_id")
    )
    pairs = materialize_table(
        ordered.mapInArrow(_neighbours(percent / 100 - _SLACK), "a long, b long").distinct(), "near-pairs"
    )
    found = connected_components(_confirmed(docs, pairs, words, percent))
    groups = _all_joined(docs, firsts, found, words, percent)
    component = F.coalesce("component", "first_id", "doc_id")
    return named.join(groups, named["first_id"] == groups["id"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of every group of near duplicates, the one with the smallest id."""
    return docs.join(near_duplicates(docs, words, percent).filter("kept").select("doc_id"), "doc_id", "left_semi")
