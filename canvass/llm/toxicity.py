"""Score toxicity with boosted trees over a few dense features of a text.

The lexicon holds whole words and word beginnings: common insults, known as
whole words, and whatever occurs far more often in documents labelled toxic.
For each text, rates of lexicon words, of lexicon words near a second-person
word, of capitals, of punctuation and of obfuscated words feed gradient-boosted
trees; isotonic regression on other labelled documents turns their output into
a probability.

Texts are read word by word, so a task holds no more than one text's words at a
time beside the text itself, however long it is.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canvass.llm.training import labelled_sample, sampled_texts
from canvass.session import materialize_table

#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine ihr euch sie tu te toi ton ta tes vous votre tú ti usted ustedes tus".split()
)
#: Common English insults, known without any label.
INSULTS = frozenset(
    "idiot moron stupid dumb loser scum trash pathetic worthless disgusting clown jerk bastard bitch "
    "asshole retard imbecile filth vermin coward freak creep slut whore".split()
)
#: Toxic, clean and all documents that a listed insult counts as seen in before any label is read.
_KNOWN_EVIDENCE = (3.0, 0.05, 6)
#: Least log odds of a lexicon entry.
_LEAST_WEIGHT = 2.0
#: Letters that digits and signs stand for in disguised words.
_DISGUISE = str.maketrans("013457@$!", "oieastasi")
#: Lengths of the word beginnings that the lexicon may learn.
_BEGINNINGS = (4, 6)
#: Marks a whole word in the lexicon.
_END = " "
_NEAR = 5
_WORD = re.compile(r"\S+")
_LETTERS = re.compile(r"[^\W\d_]+")
_INSIDE = re.compile(r"[^\W\d_][\d@$!*#]+[^\W\d_]")
#: Distinct words whose marks a task remembers before it starts afresh.
_REMEMBERED = 100_000
FEATURES = (
    "lexicon", "lexicon_weight", "lexicon_strongest", "lexicon_words", "near_second_person",
    "capitals", "punctuation", "obfuscated", "log_words",
)
#: Parts that labelled rows are dealt to, and the part that calibrates.
_PARTS = 3


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon (whole word or beginning to weight), trees and calibration.

    Without trees, the number of lexicon words decides.
    """

    lexicon: dict[str, float]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None


def _entries(word: str) -> list[str]:
    """What the lexicon may hold of a word, disguises undone: its beginnings and the whole."""
    if _INSIDE.search(word):
        word = word.translate(_DISGUISE)
    letters = _LETTERS.search(word)
    if not letters:
        return []
    core = letters[0].lower()
    return [core + _END, *(core[:n] for n in _BEGINNINGS if n < len(core))]


def _marks(word: str, lexicon: dict[str, float]) -> tuple | None:
    """Weight, second person, capitals, signs and disguise of a word; None for an ordinary one."""
    weight = max((lexicon.get(e, 0.0) for e in _entries(word)), default=0.0)
    you = word.strip(".,;:!?\"'()").lower() in SECOND_PERSON
    upper = 0 if word.islower() else sum(map(str.isupper, word))
    signs = 0 if word.isalpha() else sum(not c.isalnum() for c in word)
    hidden = not word.isalpha() and bool(_INSIDE.search(word))
    return (weight, you, upper, signs, hidden) if weight or you or upper or signs or hidden else None


class _Reader:
    """Measures texts, remembering the marks of words seen before."""

    def __init__(self, lexicon: dict[str, float]):
        self.lexicon = lexicon
        self.seen: dict[str, tuple | None] = {}

    def features(self, text: str | None) -> list[float]:
        """One value for each of ``FEATURES``; all zero for a text without words."""
        seen = self.seen
        hits = near = upper = signs = hidden = 0
        weight = strongest = 0.0
        at, last_you, waiting = -1, -_NEAR - 1, []
        for at, found in enumerate(_WORD.finditer(text or "")):
            word = found[0]
            if word in seen:
                marks = seen[word]
            else:
                if len(seen) >= _REMEMBERED:
                    seen.clear()
                marks = seen[word] = _marks(word, self.lexicon)
            if marks is None:
                continue
            own, you, capitals, others, disguised = marks
            upper, signs, hidden = upper + capitals, signs + others, hidden + disguised
            if own:
                hits, weight, strongest = hits + 1, weight + own, max(strongest, own)
                waiting = [w for w in waiting if at - w <= _NEAR] + [at]
            if you:
                last_you = at
            # A lexicon word is near when a second-person word is within a few words of it.
            if waiting and at - last_you <= _NEAR:
                near += sum(last_you - w <= _NEAR for w in waiting)
                waiting = []
        words, chars = max(at + 1, 1), max(len(text or ""), 1)
        return [
            hits / words, weight / words, strongest, float(hits), near / words,
            upper / chars, signs / chars, hidden / words, math.log1p(at + 1),
        ]


def _entry_counts(labelled: DataFrame) -> DataFrame:
    """``entry`` with the toxic and clean documents of each part that hold it."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label, part, text in zip(*(batch.column(c) for c in ("toxic", "part", "text")), strict=True):
                words = {m[0] for m in _WORD.finditer(text.as_py() or "")}
                own = list({e for word in words for e in _entries(word)})
                yield pa.record_batch(
                    [pa.array([v] * len(own), pa.int32()) for v in (label.as_py(), part.as_py())] + [pa.array(own, pa.string())],
                    names=["toxic", "part", "entry"],
                )

    held = labelled.select("toxic", "part", "text").mapInArrow(entries, "toxic int, part int, entry string")
    return held.groupBy("entry").agg(
        *[F.count_if((F.col("toxic") == t) & (F.col("part") == p)).alias(f"n{t}{p}") for t in (0, 1) for p in range(_PARTS)]
    )


def _lexicons(sample: DataFrame, least: int) -> list[dict[str, float]]:
    """A lexicon from the labels outside each part, and last the one from all labels.

    The sample bounds the entries that reach the driver.
    """
    totals = {(r["toxic"], r["part"]): r["count"] for r in sample.groupBy("toxic", "part").count().collect()}
    known = {form + _END for word in INSULTS for form in (word, word + "s", word + "es")}
    toxic = sum((F.col(f"n1{p}") for p in range(1, _PARTS)), F.col("n10"))
    counted = _entry_counts(sample).filter((toxic >= least) | F.col("entry").isin(sorted(known)))
    rows = {r["entry"]: r for r in counted.collect()}
    found = []
    for left_out in (*range(_PARTS), None):
        parts = [p for p in range(_PARTS) if p != left_out]
        size = [1 + sum(totals.get((t, p), 0) for p in parts) for t in (0, 1)]
        weights = {}
        for entry in known | set(rows):
            clean, bad = (sum(rows[entry][f"n{t}{p}"] for p in parts) if entry in rows else 0 for t in (0, 1))
            if entry not in known and bad < least:
                continue
            seen_toxic, seen_clean, more = _KNOWN_EVIDENCE if entry in known else (0.1, 0.5, 0)
            weight = math.log((bad + seen_toxic) / (size[1] + more)) - math.log((clean + seen_clean) / (size[0] + more))
            if weight > _LEAST_WEIGHT:
                weights[entry] = weight
        found.append(weights)
    return found


def _with_features(docs: DataFrame, lexicons: list[dict[str, float]], keys: list[str]) -> DataFrame:
    """``keys`` and ``features``; the last key says which lexicon reads a row, unless there is but one."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers = [_Reader(lexicon) for lexicon in lexicons]
        for batch in batches:
            which = batch.column(keys[-1]).to_pylist() if len(readers) > 1 else [0] * len(batch)
            rows = [readers[n].features(text.as_py()) for n, text in zip(which, batch.column("text"), strict=True)]
            yield pa.record_batch(
                [*(batch.column(k) for k in keys), pa.array(rows, pa.list_(pa.float64()))], names=[*keys, "features"]
            )

    kinds = ", ".join(f"{k} {docs.schema[k].dataType.simpleString()}" for k in keys)
    return docs.select(*keys, "text").mapInArrow(measure, f"{kinds}, features array<double>").withColumn(
        "features", array_to_vector("features")
    )


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 6000, least: int = 4) -> ToxicityModel:
    """Fit on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic`` 0/1).

    At most ``sample_rows`` documents of each label are used, dealt to three
    parts in turn. The features of each part come from a lexicon that the other
    parts give. Two parts fit the trees and one the calibration; the lexicon to
    score with comes from all. An entry needs ``least`` toxic documents, and so
    does each part of each label; with fewer there are no trees, and texts are
    scored by the number of their lexicon words.
    """
    counts = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    chosen = labelled_sample(labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")), "toxic", sample_rows)
    texts = materialize_table(sampled_texts(docs, chosen), "toxicity-texts")
    # The sample is bounded, and so is each label's share of it.
    turn = F.row_number().over(Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id", F.lit(7)), "doc_id"))
    parts = texts.select("doc_id", "toxic", (turn % _PARTS).cast("int").alias("part"))
    sample = materialize_table(texts.join(F.broadcast(parts), ["doc_id", "toxic"]), "toxicity-sample")
    lexicons = _lexicons(sample, least)
    sizes = {(r["toxic"], r["part"]): r["count"] for r in sample.groupBy("toxic", "part").count().collect()}
    if min(sizes.get((t, p), 0) for t in (0, 1) for p in range(_PARTS)) < least:
        return ToxicityModel(lexicons[-1], None, None)
    rows = materialize_table(
        _with_features(sample, lexicons[:-1], ["toxic", "part"])
        .select(F.col("toxic").cast("double").alias("label"), "part", "features").coalesce(4),
        "toxicity-features",
    )
    trees = GBTClassifier(maxIter=12, maxDepth=3, stepSize=0.3, seed=1, maxBins=64).fit(rows.filter("part > 0"))
    chance = vector_to_array("probability")[1]
    # The larger class is sampled more thinly; weights restore how common each is.
    shown = {t: min(counts[t], sample_rows) / counts[t] for t in (0, 1)}
    weight = F.when(F.col("label") == 1, 1 / shown[1]).otherwise(1 / shown[0])
    held = trees.transform(rows.filter("part = 0")).select(chance.alias("chance"), "label", weight.alias("weight"))
    calibration = IsotonicRegression(featuresCol="chance", weightCol="weight", predictionCol="score").fit(held)
    return ToxicityModel(lexicons[-1], trees, calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` from 0 to 1, higher for more toxic text, for every row.

    Whole texts are read. NULL, empty and wordless texts have no lexicon word
    and score as such.
    """
    measured = _with_features(docs, [model.lexicon], ["doc_id"])
    if model.trees is None or model.calibration is None:
        hits = vector_to_array("features")[FEATURES.index("lexicon_words")]
        return measured.select("doc_id", (1 - F.pow(F.lit(0.5), hits)).alias("score"))
    rated = model.trees.transform(measured)
    return model.calibration.transform(
        rated.select("doc_id", vector_to_array("probability")[1].alias("chance"))
    ).select("doc_id", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("score"))
