"""The quality filter must drop bad text and keep good text, also where labels separate well."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from canvass.llm.quality import _fit_logistic
from canvass.sources.tables import read_table


@pytest.mark.parametrize("seed", range(5))
def test_fit_converges_on_nearly_separable_labels(seed):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=2000)
    labels = (x > -1.2).astype(float)
    labels[:4] = 1 - labels[:4]
    inputs = np.stack([np.ones_like(x), x, x**2, x**3], axis=1)
    weights = _fit_logistic(inputs, labels)
    chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
    assert np.abs(inputs.T @ (labels - chance) - 0.1 * weights).max() < 1e-3
    assert ((chance > 0.5) == labels).mean() > 0.98


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_stage_drops_bad_and_keeps_good(spark, size):
    root = os.path.join(os.environ["TEST_DATA_DIR"], size)
    labels = read_table(spark, root, "labels")
    docs = read_table(spark, root, "documents")
    kept = corpus_pipeline.drop_low_quality(spark, docs, root).select("doc_id", F.lit(1).alias("kept"))
    share = {
        r.quality: r.share
        for r in labels.join(kept, "doc_id", "left").groupBy("quality")
        .agg(F.avg(F.coalesce("kept", F.lit(0))).alias("share")).collect()
    }
    assert share[1] > 0.98 and share[0] < 0.1
