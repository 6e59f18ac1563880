"""Hash-tree manifests, licence notices and hard negatives against plain versions, on invented rows."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from canvass.llm import hard_negatives, licenses, merkle, toxicity

SCHEMA = "doc_id long, text string, lang string, _row int, place string"


def _sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _plain_tree(nodes: list[str], fanout: int) -> tuple[str, list[list[list[str]]]]:
    """Root, and for each leaf its siblings level by level."""
    paths: list[list[list[str]]] = [[] for _ in nodes]
    at = list(range(len(nodes)))
    while len(nodes) > 1:
        for i, p in enumerate(at):
            run = p // fanout * fanout
            paths[i].append(nodes[run:p] + nodes[p + 1 : run + fanout])
            at[i] = p // fanout
        nodes = [_sha(*nodes[i : i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0], paths


@pytest.mark.parametrize("fanout", [2, 3])
def test_manifest_equals_a_tree_built_by_hand(spark, fanout):
    langs = [None, "de", "en", "en", "en", "é", "Z"]
    rows = [(i * 7 % 101, f"text {i}" if i % 5 else None, langs[i % 7], 1, "x") for i in range(60)] + [(500, "", "one", 2, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    built = merkle.build_manifest(docs, merkle.leaf_hash([F.col("doc_id"), F.col("text")]), fanout=fanout, carry=["place"])
    got = {r.doc_id: r for r in built.withColumn("proof", merkle.proof_hash(F.col("path"))).withColumn(
        "again", merkle.fold_proof(F.col("leaf"), F.col("path"))).withColumn(
        "forged", merkle.fold_proof(F.sha2("leaf", 256), F.col("path"))).collect()}

    def field(value) -> str:
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    groups: dict = {}
    for doc_id, text, lang, *_ in rows:
        groups.setdefault(lang, []).append((doc_id, _sha(field(doc_id), field(text))))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: _plain_tree([leaf for _, leaf in sorted(groups[g])], fanout) for g in order}
    root, above = _plain_tree([trees[g][0] for g in order], fanout)
    assert len(got) == len(rows)
    for g, top in zip(order, above, strict=True):
        for (doc_id, leaf), path in zip(sorted(groups[g]), trees[g][1], strict=True):
            row = got[doc_id]
            assert (row.leaf, row.subroot, row.root, row.again) == (leaf, trees[g][0], root, root)
            assert row.proof == _sha(*[s for level in path + top for s in level])
            assert row.forged != root


def test_manifest_of_odd_tables(spark):
    leaf = merkle.leaf_hash([F.col("doc_id"), F.col("text")])
    assert merkle.build_manifest(spark.createDataFrame([], SCHEMA), leaf).count() == 0
    alone = merkle.build_manifest(spark.createDataFrame([(1, "a", None, 0, "")], SCHEMA), leaf).first()
    assert alone.leaf == alone.subroot == alone.root == _sha("1:1", "1:a") and alone.path == []
    repeated = merkle.build_manifest(spark.createDataFrame([(None, "a", "x", 0, "")] * 3, SCHEMA), leaf).collect()
    assert len(repeated) == 3 and len({r.root for r in repeated}) == 1


def test_notices_equal_a_search_word_by_word(spark):
    rng = random.Random(5)
    words = "cc by nc 4 0 general public license all rights reserved the under licensed ü x1".split()
    texts = [" ".join(rng.choices(words, k=rng.randrange(60))) for _ in range(80)]
    texts += [None, "", "...", "CC-BY", "(c) All Rights   Reserved!", "cc by " * 20000, texts[0], "Licensed under CC BY-NC 4.0."]
    docs = spark.createDataFrame([(i, t, None, i, "p") for i, t in enumerate(texts)], SCHEMA)
    known = (licenses.Notice("a", "cc by"), licenses.Notice("b", "general public license"), licenses.Notice("c", "by by"), *licenses.NOTICES)
    got = {r.doc_id: r for r in licenses.find_notices(docs, known).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        own = re.findall(r"[a-z0-9\u0080-\U0010ffff]+", (text or "").lower())
        assert got[i].n_words == len(own)
        found = {f.notice: (f.places, f.first, f.last, f.score) for f in got[i].found}
        for number, notice in enumerate(known[:3]):
            phrase = notice.words()
            starts = [s for s in range(len(own)) if own[s : s + len(phrase)] == phrase]
            assert found.get(number, (0,))[0] == len(starts)
            if starts:
                assert found[number][1:3] == (starts[0], starts[-1]) and found[number][3] == pytest.approx(1)
    assert [known[f.notice].label for f in got[len(texts) - 1].found] == ["a", "cc-by-nc"]
    assert licenses.find_notices(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        licenses.find_notices(docs, [licenses.Notice("x", "one two", ("three",))])


def test_intervals_hold_every_product():
    import numpy as np

    rng = np.random.default_rng(1)
    for width in (1, 6, 64, 70):
        points = rng.integers(-300, 300, (200, width))
        points[:5] = 0
        low, high = hard_negatives.intervals(points[:40], *hard_negatives.encode(points))
        exact = points[:40] @ points.T
        assert (low <= exact).all() and (exact <= high).all()
        if width > 6:
            assert (high - low).mean() < 0.6 * np.abs(np.linalg.norm(points[:40], axis=1)[:, None] * np.linalg.norm(points, axis=1)).mean()


def test_hard_negatives_equal_brute_force(spark):
    rng = random.Random(2)
    vectors = {i: (rng.randrange(4), [rng.randrange(-9, 20) for _ in range(9)]) for i in range(400)}
    vectors |= {i: (i % 2, [3] * 9) for i in range(400, 440)}
    rows = [(i, label, v, 0) for i, (label, v) in vectors.items()] + [(900, None, [1] * 9, 0), (901, 1, None, 0), (902, 1, [], 0), (920, 1, [1], 0)]
    df = spark.createDataFrame(rows, "vec_id long, label int, vector array<long>, rank int")
    got = hard_negatives.mine_negatives(df, F.col("vec_id") % 20 == 0, shard_rows=90, block_rows=7)
    want = set()
    for anchor in (i for i in vectors if i % 20 == 0):
        label, own = vectors[anchor]
        scored = sorted((-sum(a * b for a, b in zip(own, v, strict=True)), i) for i, (_, v) in vectors.items() if i != anchor)
        for p, positive in [s for s in scored if vectors[s[1]][0] == label][:5]:
            near = [(n, i) for n, i in scored if vectors[i][0] != label and 50 * -p <= 100 * -n <= 95 * -p][:3]
            want |= {(anchor, positive, rank + 1, i, -p, -n) for rank, (n, i) in enumerate(near)}
    assert {tuple(r) for r in got.collect()} == want and want
    assert hard_negatives.mine_negatives(df.limit(0), F.lit(True)).count() == 0


def test_toxicity_reads_long_texts_word_by_word(spark):
    """Insults made up for the test: whole words count, words that only begin alike don't."""
    reader = toxicity._Reader({"path ": 5.0, "réeu": 3.0})
    names = toxicity.FEATURES
    short = dict(zip(names, reader.features("You PATH, réeux1 pathetic calm p4th"), strict=True))
    assert (short["lexicon_words"], short["lexicon_strongest"]) == (3, 5.0)
    assert short["near_second_person"] == pytest.approx(3 / 6)
    long = dict(zip(names, reader.features("calm words here " * 300_000 + "path you"), strict=True))
    assert (long["lexicon_words"], round(long["near_second_person"] * 900_002)) == (1, 1)
    assert reader.features(None) == reader.features(" \n") == [0.0] * len(names)
    docs = spark.createDataFrame([(i, t, None, 0, "") for i, t in enumerate(["stupid idiot", "good day", None])], SCHEMA)
    few = toxicity.fit_toxicity(docs, spark.createDataFrame([(0, 1), (1, 0)], "doc_id long, toxic int"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, few).collect()}
    assert scores == {0: 0.75, 1: 0.0, 2: 0.0}
