"""Training-data operators on small invented rows, against plain Python versions.

All texts, including the rude ones and the secrets-like strings, are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from canvass.llm import bpe, exact_dedup, language, mixing, near_dedup, quality, toxicity
from canvass.llm.columns import ascii_lower

SCHEMA = "doc_id long, text string, lang string, source string, epoch int"


def _docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd_docs(spark):
    """NULL, empty, blank, repeated, very long and near texts, with a column named like an inner one."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(900)]
    long = " ".join(rng.choices(words, k=30000))
    base = rng.choices(words, k=120)
    near = [*base[:60], "changed", *base[61:]]
    texts = [
        None, "", "  \n ", "One", "oNE", "É", "é", long, long + " end", " ".join(base), " ".join(near),
        "  two\twords \n", "<|endoftext|> it's\u00a0here 12", *[" ".join(base)] * 3,
    ]
    sources = [None, "", "a", "b"]
    return _docs(spark, [(i, t, None, sources[i % 4], 1) for i, t in enumerate(texts)])


def test_exact_groups_equal_a_dictionary(odd_docs):
    rows = exact_dedup.duplicate_groups(odd_docs, ascii_lower(F.col("text")), keep="max").collect()
    texts = {r.doc_id: "".join(c.lower() if c.isascii() else c for c in r.text or "") for r in odd_docs.collect()}
    for r in rows:
        same = [i for i, t in texts.items() if t == texts[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), r.doc_id == max(same))
        assert r.text_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
    assert len(rows) == len(texts)
    kept = exact_dedup.drop_duplicates(odd_docs.union(odd_docs))
    assert kept.columns == odd_docs.columns and kept.count() == len(set(texts.values()))


def test_near_groups_equal_brute_force(odd_docs):
    def shingles(text, k=2):
        words = (text or "").encode().lower().split()
        return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()

    sets = {r.doc_id: shingles(r.text) for r in odd_docs.collect()}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = near_dedup.near_duplicates(odd_docs, words=2).collect()
    assert {r.doc_id: r.component_id for r in got} == root
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(s) for i, s in sets.items()}


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(5)
    rows = [(i, "x " * rng.randint(0, 400), None, rng.choice(["a", "b", "c", None]), 1) for i in range(400)]
    taken = mixing.words_taken(*mixing.mix_sources(_docs(spark, rows))).toPandas()
    assert (taken["taken"] <= 2 * taken["size"]).all() and len(taken) == 400
    for target, group in taken.groupby("target"):
        assert abs(group["taken"].sum() - target) <= 256
    assert abs(sum(taken["target"].unique()) - 1.5 * taken["size"].sum()) < 1


def test_a_whole_mix_keeps_texts(odd_docs):
    mixed = mixing.mixed_documents(odd_docs, share=2.0)
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    assert mixed.columns == odd_docs.columns
    assert all(r.text == texts[r.doc_id] for r in mixed.collect())


def test_tokens_round_trip(odd_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    model, whole = bpe.load_tokenizer(path), Tokenizer.from_file(path)
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    rows = bpe.decode_documents(bpe.encode_documents(odd_docs, model), model).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = whole.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert (r.ids, r.decoded) == (ids, whole.decode(ids, skip_special_tokens=False))


def test_classifiers_learn_and_take_odd_rows(spark, odd_docs):
    rng = random.Random(8)
    plain, rude = "the house of a green river and stone was near".split(), ["stupid", "idiot"]
    rows, labels = [], []
    for i in range(400):
        bad = i % 2
        words = rng.choices(plain, k=40)
        text = " ".join([*words, *rude]) if bad else " ".join(words)
        rows.append((i, text if not bad else text.upper() + "!!", "en" if bad else "fr", "s", 1))
        labels.append((i, 1 - bad, bad))
    docs, marks = _docs(spark, rows), spark.createDataFrame(labels, "doc_id long, good int, toxic int")
    for model, score, label in (
        (quality.fit_quality(docs, marks), quality.score_quality, "good"),
        (toxicity.fit_toxicity(docs, marks), toxicity.score_toxicity, "toxic"),
    ):
        right = score(docs, model).join(marks, "doc_id").filter((F.col("score") > 0.5) == (F.col(label) == 1))
        assert right.count() >= 390
        odd = score(odd_docs, model).collect()
        assert len(odd) == odd_docs.count() and all(0 <= r.score <= 1 for r in odd)
    found = {r.doc_id: r.lang_pred for r in language.predict_languages(odd_docs, language.fit_languages(docs)).collect()}
    assert [found[i] for i in (0, 1, 2)] == ["und"] * 3 and found[3] in ("en", "fr")


def test_empty_tables(spark):
    none, marks = _docs(spark, []), spark.createDataFrame([], "doc_id long, good int, toxic int")
    model = bpe.load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for result in (
        exact_dedup.duplicate_groups(none), near_dedup.near_duplicates(none), mixing.mixed_documents(none),
        bpe.encode_documents(none, model), quality.score_quality(none, quality.fit_quality(none, marks)),
        toxicity.score_toxicity(none, toxicity.fit_toxicity(none, marks)),
        language.predict_languages(none, language.fit_languages(none)),
    ):
        assert result.count() == 0


def test_epochs_come_in_unrelated_orders(spark):
    for count in (1, 2, 7, 1000):
        orders = []
        for epoch in (0, 1):
            place = mixing.permuted(F.col("id"), F.lit(count).cast("long"), F.lit("source"), F.lit(epoch))
            orders.append([r[0] for r in spark.range(count).select(place, "id").orderBy("id").collect()])
        assert all(sorted(order) == list(range(count)) for order in orders)
    shifts = [(b - a) % count for a, b in zip(*orders, strict=True)]
    steps = [(b - a) % count for a, b in zip(orders[0], orders[0][1:], strict=False)]
    assert max(map(shifts.count, shifts)) < 20 and max(map(steps.count, steps)) < 20


def test_columns_named_like_inner_ones_stay(spark):
    names = ["_md5", "_parts", "_row", "_id", "_text"]
    rows = [(i, f"text number {i % 6} of a few", None, "s", *[f"{n}{i}" for n in names]) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, " + ", ".join(f"{n} string" for n in names))
    for stage in (exact_dedup.drop_duplicates, mixing.mixed_documents, near_dedup.drop_near_duplicates):
        kept = stage(docs)
        assert kept.columns == docs.columns
        assert all(r[n] == f"{n}{r.doc_id}" for r in kept.collect() for n in names)
