"""Links between near duplicates that a quick look at the nearest neighbours misses.

Texts are made up for the tests. Their words are all different, so a text's
one-word shingles are its words and similarities follow from how many are shared.
"""

from __future__ import annotations

from canvass.llm import near_dedup


def _components(spark, texts: list[list[str]]) -> list[int]:
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = near_dedup.near_duplicates(docs, words=1, percent=80).collect()
    return [r.component_id for r in sorted(rows, key=lambda r: r.doc_id)]


def test_a_crowd_hides_no_link(spark):
    """All of 1,000 texts share 160 of 183 words (similarity 0.777); 40 pairs share three more (0.803)."""
    common = [f"c{k}" for k in range(160)]
    texts = [[*common, *(f"t{i}x{k}" for k in range(23))] for i in range(1000)]
    for i in range(40):
        texts[999 - i][-3:] = texts[i][-3:]
    assert _components(spark, texts) == [i if i < 960 else 999 - i for i in range(1000)]


def test_close_twins_hide_no_link(spark):
    """Two families of close twins (0.98) are linked by one text of each (178 of 222 words)."""
    texts = []
    for i in range(40):
        own = [f"q{i}w{k}" for k in range(222)]
        for first in (own[:200], own[22:]):
            for k in range(50, 150, 20):
                texts.append([*first[:k], f"q{i}n{len(texts)}", f"q{i}m{len(texts)}", *first[k + 2 :]])
            texts.append(first)
    assert _components(spark, texts) == [i - i % 12 for i in range(480)]


def test_unlucky_sketches_hide_no_link(spark):
    """Pairs that share 80 of 100 words, chosen because their signatures agree in far fewer values."""
    texts = []
    for i in (109, 159, 1080, 2678, 2771, 2896, 8262, 9013, 9753, 9994):
        own = [f"p{i}w{k}" for k in range(100)]
        texts += [own[:90], own[10:]]
    assert _components(spark, texts) == [i - i % 2 for i in range(20)]
