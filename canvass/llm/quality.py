"""Score text quality by how well dictionaries of good and bad text compress it.

Two zstandard dictionaries are built from labelled good and bad documents. A
text is compressed in short pieces, so that the dictionary and not the text's
own past decides, once with each dictionary. The difference of the two sizes
over their sum is the evidence. Text that repeats itself compresses well with
either dictionary; the size of the text compressed as a whole tells that case
apart. A logistic curve turns the difference, in view of that size, into a
probability. The curve is fitted on labelled documents, each measured with
dictionaries that were built without it, so that every labelled text serves
both purposes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canvass.llm.training import labelled_sample, sampled_texts
from canvass.session import materialize_table

_PIECE = 1024
_LEVEL = 3
_FOLDS = 3


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the weights of the curve; no dictionaries: one constant score."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]


def _pieces(data: bytes) -> list[bytes]:
    return [data[i : i + _PIECE] for i in range(0, len(data), _PIECE)] or [b""]


def _dictionary(pieces: list[bytes], size: int) -> bytes:
    """A trained dictionary, or the text itself where there is too little to train on."""
    try:
        return zstandard.train_dictionary(size, pieces).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)[-size:]


def _measure(good: bytes, bad: bytes) -> Callable[[pa.Array], np.ndarray]:
    """A function from texts to the inputs of the curve."""
    plain = zstandard.ZstdCompressor(level=_LEVEL, write_content_size=False)
    with_dictionary = []
    for content in (good, bad):
        known = zstandard.ZstdCompressionDict(content)
        known.precompute_compress(level=_LEVEL)
        with_dictionary.append(
            zstandard.ZstdCompressor(
                level=_LEVEL, dict_data=known, write_content_size=False, write_dict_id=False
            )
        )

    def measure(texts: pa.Array) -> np.ndarray:
        rows = []
        for text in texts:
            data = (text.as_py() or "").encode("utf-8", "replace")
            parts = _pieces(data)
            sizes = [sum(len(c.compress(p)) for p in parts) for c in with_dictionary]
            rows.append([*sizes, len(plain.compress(data)), len(data)])
        return _evidence(*np.array(rows, dtype="float64").reshape(-1, 4).T)

    return measure


def _evidence(with_good, with_bad, whole, length) -> np.ndarray:
    """Inputs of the curve, one row per text."""
    difference = 10 * (with_bad - with_good) / (with_bad + with_good)
    ratio, size = np.log((whole + 1) / (length + 16)), np.log(length + 16) / 10
    return np.stack(
        [
            np.ones_like(size), difference, ratio, size, difference**2,
            difference * ratio, ratio**2, ratio * size, size**2,
        ],
        axis=1,
    )


def _fit_logistic(inputs: np.ndarray, labels: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weights of a logistic regression by Newton steps.

    Where the labels are all but separable, a whole step can overshoot and the
    next ones run away; a step is halved until it improves the fit.
    """

    def fit(weights: np.ndarray) -> float:
        margin = inputs @ weights
        return float((labels * margin - np.logaddexp(0, margin)).sum() - ridge / 2 * weights @ weights)

    weights = np.zeros(inputs.shape[1])
    reached = fit(weights)
    for _ in range(100):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (labels - chance) - ridge * weights
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs
        step = np.linalg.solve(curve + ridge * np.eye(len(weights)), slope)
        while fit(weights + step) < reached and np.abs(step).max() >= 1e-6:
            step /= 2
        if np.abs(step).max() < 1e-6:
            break
        weights += step
        reached = fit(weights)
    return weights


def _labelled_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every piece of every text, with the label and fold of its document."""
    for batch in batches:
        for good, fold, text in zip(*(batch.column(c) for c in ("good", "fold", "text")), strict=True):
            pieces = _pieces((text.as_py() or "").encode("utf-8", "replace"))
            kind = pa.array([f"{good.as_py()} {fold.as_py()}"] * len(pieces))
            yield pa.record_batch([kind, pa.array(pieces, pa.binary())], names=["kind", "piece"])


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 4000,
    dictionary_bytes: int = 32768,
    sample_pieces: int = 2000,
) -> QualityModel:
    """Fit on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``good`` 0/1).

    At most ``sample_rows`` documents of each label are used. They are dealt to
    three folds. The dictionaries are built from at most ``sample_pieces``
    pieces of 1 KB for each label and fold, drawn from all over the texts.
    Without both labels the model gives every text the share of good labels.
    """
    chosen = labelled_sample(labels.select("doc_id", F.col("good").cast("int")), "good", sample_rows)
    turn = F.row_number().over(Window.partitionBy("good").orderBy(F.xxhash64("doc_id", F.lit(5)), "doc_id"))
    sample = materialize_table(
        sampled_texts(docs, chosen.withColumn("fold", turn % _FOLDS)), "quality-sample"
    )
    pieces = sample.select("good", "fold", "text").mapInArrow(_labelled_pieces, "kind string, piece binary")
    known: dict[tuple[int, int], list[bytes]] = {(good, fold): [] for good in (0, 1) for fold in range(_FOLDS)}
    for row in labelled_sample(pieces, "kind", sample_pieces, key="piece").orderBy("kind", "piece").collect():
        good, fold = map(int, row["kind"].split())
        known[good, fold].append(bytes(row["piece"]))

    def dictionaries(without: int | None) -> tuple[bytes, bytes] | None:
        texts = [[p for f in range(_FOLDS) if f != without for p in known[good, f]] for good in (1, 0)]
        return tuple(_dictionary(t, dictionary_bytes) for t in texts) if all(map(any, texts)) else None

    final = dictionaries(None)
    if final is None:
        share = sample.agg(F.avg("good")).first()[0]
        share = min(0.99, max(0.01, 0.5 if share is None else float(share)))
        return QualityModel(b"", b"", (float(np.log(share / (1 - share))),) + (0.0,) * 8)
    others = {fold: pair for fold in range(_FOLDS) if (pair := dictionaries(fold))}

    def inputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measures = {fold: _measure(*pair) for fold, pair in others.items()}
        for batch in batches:
            for fold, measure in measures.items():
                part = batch.filter(pa.array(batch.column("fold").to_numpy() == fold))
                rows = pa.array(measure(part.column("text")).tolist(), pa.list_(pa.float64()))
                yield pa.record_batch([part.column("good"), rows], names=["good", "inputs"])

    measured = sample.select(F.col("good").cast("double").alias("good"), "fold", "text").mapInArrow(
        inputs, "good double, inputs array<double>"
    ).toPandas()
    if measured.empty:
        return QualityModel(*final, (0.0, 1.0) + (0.0,) * 7)
    weights = _fit_logistic(np.stack(measured["inputs"]), measured["good"].to_numpy())
    return QualityModel(*final, tuple(map(float, weights)))


def _scores(model: QualityModel) -> Callable[[pa.Array], np.ndarray]:
    measure, weights = _measure(model.good, model.bad), np.array(model.weights)
    return lambda texts: 1 / (1 + np.exp(-np.clip(measure(texts) @ weights, -30, 30)))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` from 0 to 1, higher for better text, for every row.

    NULL counts as empty text; whole texts are compressed, however long.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = _scores(model)
        for batch in batches:
            found = pa.array(scores(batch.column("text")))
            yield pa.record_batch([batch.column("doc_id"), found], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents whose score reaches ``threshold``, with all their columns.

    Scores travel beside the row inside its task, so no text is shuffled.
    """
    model = fit_quality(docs, labels)

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = _scores(model)
        for batch in batches:
            yield batch.filter(pa.array(scores(batch.column("text")) >= threshold))

    return docs.mapInArrow(good, docs.schema)
