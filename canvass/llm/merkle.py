"""A manifest of documents as a tree of hashes, with a proof for every row.

Every row is a leaf. The leaves of a group stand in the order of their ids, and
runs of ``fanout`` consecutive nodes are hashed together until one is left; the
groups' last nodes form a tree of their own. One aggregation a level spreads
the children of every parent into a column for each slot: the columns together
hash to the parent, and all columns but a child's own are its siblings. From
the top down, each child puts its siblings before its parent's path, which
gives its proof.

A level has a fraction of the nodes of the one below, and no group is ever held
by one task, however many rows it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.operators.ids import dense_ids
from canvass.session import materialize_table

_PATH = "array<struct<before:binary,after:binary>>"


def _text(digests: Column) -> Column:
    """Hexadecimal text of stored digests, which take half the room as bytes."""
    return F.lower(F.hex(digests))


def leaf_hash(values: Sequence[Column]) -> Column:
    """SHA-256 of the values: ``-`` for NULL, else byte count, ``:`` and the value as text."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _pivot(nodes: DataFrame, fanout: int) -> DataFrame:
    """One row per parent: its place, how many nodes its level has, and a column for each slot."""
    slot = F.pmod("place", F.lit(fanout))
    children = [F.max(F.when(slot == i, F.col("digest"))).alias(f"slot{i}") for i in range(fanout)]
    level = nodes.filter("nodes > 1").groupBy("tree", F.floor(F.col("place") / fanout).alias("place")).agg(
        F.ceil(F.first("nodes") / fanout).alias("nodes"), *children
    )
    texts = [F.coalesce(_text(F.col(f"slot{i}")), F.lit("")) for i in range(fanout)]
    return level.withColumn("digest", F.unhex(F.sha2(F.concat(*texts), 256)))


def _climb(leaves: DataFrame, most: int, fanout: int) -> list[DataFrame]:
    """All levels of the trees, the leaves first: ``tree``, ``place``, ``nodes``, ``digest``."""
    levels = [leaves]
    while most > 1:
        levels.append(materialize_table(_pivot(levels[-1], fanout), "hash-level"))
        most = -(-most // fanout)
    return levels


def _descend(levels: list[DataFrame], above: DataFrame, fanout: int) -> DataFrame:
    """``tree``, ``place`` and ``path`` of every leaf; ``above`` holds the path from each tree's root."""

    def rooted(level: DataFrame) -> DataFrame:
        return level.filter("nodes = 1").select("tree", "place").join(above, "tree")

    paths = rooted(levels[-1])
    for depth in range(len(levels) - 1, 0, -1):
        slots = [F.col(f"slot{i}") for i in range(fanout)]
        filled = [F.coalesce(s, F.lit(b"")) for s in slots]
        children = [
            F.when(
                own.isNotNull(),
                F.struct(
                    (F.col("place") * fanout + i).alias("place"),
                    F.concat(F.lit(b""), *filled[:i]).alias("before"),
                    F.concat(F.lit(b""), *filled[i + 1 :]).alias("after"),
                ),
            )
            for i, own in enumerate(slots)
        ]
        below = (
            levels[depth].join(paths, ["tree", "place"])
            .select("tree", "path", F.inline(F.array_compact(F.array(*children))))
            .select("tree", "place", F.concat(F.array(F.struct("before", "after")), "path").alias("path"))
        )
        paths = below.unionByName(rooted(levels[depth - 1]))
        if depth > 1:
            paths = materialize_table(paths, "hash-paths")
    return paths


def build_manifest(
    rows: DataFrame, leaf: Column, group: str = "lang", id_col: str = "doc_id", fanout: int = 2, carry: Sequence[str] = ()
) -> DataFrame:
    """Hash tree over ``rows`` with the proof of every row.

    Args:
        leaf: the leaf's SHA-256 in hexadecimal, such as ``leaf_hash`` gives.
        group: rows of one value form a tree; NULL is a value and comes first.
        id_col: order of the leaves, NULL first. Rows that repeat an id are
            leaves of their own, in the order of their hashes.
        carry: further columns to return.

    Returns:
        ``id_col``, the carried columns, ``leaf``, ``subroot``, ``root`` and
        ``path``: the siblings before and after the node at each level, from
        the leaf to the root, as bytes. An empty table gives no row.
    """
    if fanout < 2:
        raise ValueError("a parent needs at least two slots")
    carried = [F.col(c).alias(f"_carry{i}") for i, c in enumerate([id_col, *carry])]
    leaves = rows.select(F.col(group).alias("_group"), leaf.alias("_leaf"), *carried)
    placed = materialize_table(dense_ids(leaves, ["_group", "_carry0", "_leaf"], "_number"), "hash-leaves")
    groups = materialize_table(
        dense_ids(
            placed.groupBy("_group").agg(F.min("_number").alias("_first"), F.count(F.lit(1)).alias("nodes")),
            ["_group"], "tree",
        ),
        "hash-groups",
    )
    sizes = groups.agg(F.count(F.lit(1)).alias("groups"), F.max("nodes").alias("most")).first()
    numbered = placed.join(groups, placed["_group"].eqNullSafe(groups["_group"])).select(
        "tree", (F.col("_number") - F.col("_first")).alias("place"), "nodes", F.unhex("_leaf").alias("digest"),
        *[f"_carry{i}" for i in range(len(carried))],
    )
    numbered = materialize_table(numbered, "hash-nodes")
    levels = _climb(numbered.select("tree", "place", "nodes", "digest"), sizes["most"] or 0, fanout)
    subroots = levels[0].filter("nodes = 1")
    for level in levels[1:]:
        subroots = subroots.unionByName(level.filter("nodes = 1").select("tree", "place", "nodes", "digest"))
    subroots = materialize_table(subroots.select("tree", "digest"), "hash-subroots")
    tops = _climb(
        subroots.select(
            F.lit(1).cast("long").alias("tree"), (F.col("tree") - 1).alias("place"),
            F.lit(sizes["groups"]).cast("long").alias("nodes"), "digest",
        ),
        sizes["groups"], fanout,
    )
    root = tops[-1].filter("nodes = 1").select(F.col("digest").alias("_root"))
    start = rows.sparkSession.range(1).select(F.lit(1).cast("long").alias("tree"), F.array().cast(_PATH).alias("path"))
    above = _descend(tops, start, fanout).select((F.col("place") + 1).alias("tree"), "path")
    above = materialize_table(above, "hash-tops")
    # One root exists, so this join adds a constant.
    named = subroots.select("tree", F.col("digest").alias("_subroot")).join(F.broadcast(root))
    return (
        numbered.join(_descend(levels, above, fanout), ["tree", "place"])
        .join(named, "tree")
        .select(
            *[F.col(f"_carry{i}").alias(c) for i, c in enumerate([id_col, *carry])],
            _text(F.col("digest")).alias("leaf"), _text(F.col("_subroot")).alias("subroot"),
            _text(F.col("_root")).alias("root"), "path",
        )
    )


def proof_hash(path: Column) -> Column:
    """SHA-256 of all siblings of a proof, from the leaf's level to the root's."""
    return F.sha2(F.array_join(F.transform(path, lambda s: _text(F.concat(s.before, s.after))), ""), 256)


def fold_proof(leaf: Column, path: Column) -> Column:
    """The root that a leaf's hash and its siblings give."""
    return F.aggregate(
        path, leaf, lambda node, s: F.sha2(F.concat(_text(s.before), node, _text(s.after)), 256)
    )
