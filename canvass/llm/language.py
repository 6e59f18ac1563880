"""Identify the language of a text: first its family, then the language in it.

Texts become rates of hashed pairs and triples of letters. Linear support
vector machines tell the families apart, and one machine for each pair of
languages of a family votes on the language. A language without a family
stands alone.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.llm.training import labelled_sample, sampled_texts
from canvass.session import materialize_table

#: Families of common language codes.
FAMILIES: Mapping[str, str] = {
    code: family
    for family, codes in {
        "germanic": "en de nl sv da no is af",
        "romance": "fr es it pt ro ca gl",
        "slavic": "ru uk be pl cs sk sl hr sr bg mk",
        "indic": "hi bn mr gu pa ur ne",
        "turkic": "tr az kk uz",
        "semitic": "ar he mt am",
        "uralic": "fi et hu",
        "austronesian": "id ms tl ceb jv",
    }.items()
    for code in codes.split()
}
UNKNOWN = "und"
_SIZE = 1024
#: Bytes of the lower-cased text: a letter stays, anything else is a space.
_LETTER = np.array([b if b >= 0x80 or 97 <= b <= 122 else 32 for b in range(256)], dtype="int64")


@dataclass(frozen=True)
class LanguageModel:
    """Separating planes by pair of family names and by pair of languages."""

    languages: dict[str, list[str]]
    families: dict[tuple[str, str], np.ndarray] = field(default_factory=dict)
    within: dict[tuple[str, str], np.ndarray] = field(default_factory=dict)


def _features(texts: pa.Array) -> np.ndarray:
    """Square roots of the rates of hashed letter pairs and triples, one row per text."""
    out = np.zeros((len(texts), _SIZE), dtype="float32")
    for row, text in enumerate(pc.utf8_lower(pc.fill_null(texts, ""))):
        letters = _LETTER[np.frombuffer(text.as_buffer() or b"", dtype="uint8")]
        if len(letters) < 3:
            letters = np.concatenate([[32], letters, [32, 32]])
        first, second, third = letters[:-2], letters[1:-1], letters[2:]
        pairs = first * 256 + second
        hashed = np.concatenate([pairs * 40503, (pairs * 256 + third) * 2654435761])
        keep = np.concatenate([(first != 32) | (second != 32)] * 2)
        counts = np.bincount((hashed[keep] >> 11) % _SIZE, minlength=_SIZE)
        out[row] = np.sqrt(counts / max(1, counts.sum()))
    return out


def _plane(rows: DataFrame, one: list[str], other: list[str]) -> np.ndarray:
    """Weights and offset of a machine that is positive for ``one``."""
    chosen = rows.filter(F.col("lang").isin(one + other)).select(
        F.col("lang").isin(one).cast("double").alias("label"), "features"
    )
    fitted = LinearSVC(maxIter=25, regParam=0.001, standardization=False).fit(chosen)
    return np.append(fitted.coefficients.toArray(), fitted.intercept)


def fit_languages(
    docs: DataFrame, families: Mapping[str, str] = FAMILIES, sample_rows: int = 1500
) -> LanguageModel:
    """Fit on ``docs`` (``doc_id``, ``text``, ``lang``); rows without a ``lang`` are ignored.

    At most ``sample_rows`` documents of each language are used.
    """
    sample = sampled_texts(docs, labelled_sample(docs.select("doc_id", "lang"), "lang", sample_rows))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array(list(_features(batch.column("text")).astype("float64")), pa.list_(pa.float64()))
            yield pa.record_batch([batch.column("lang"), rows], names=["lang", "features"])

    rows = materialize_table(
        sample.select("lang", "text").mapInArrow(measure, "lang string, features array<double>").coalesce(4),
        "language-features",
    ).select("lang", array_to_vector("features").alias("features"))
    members: dict[str, list[str]] = {}
    for (lang,) in sorted(map(tuple, rows.select("lang").distinct().collect())):
        members.setdefault(families.get(lang, lang), []).append(lang)
    return LanguageModel(
        members,
        {(a, b): _plane(rows, members[a], members[b]) for a, b in combinations(sorted(members), 2)},
        {(a, b): _plane(rows, [a], [b]) for own in members.values() for a, b in combinations(own, 2)},
    )


def _vote(features: np.ndarray, names: list[str], planes: dict) -> tuple[np.ndarray, np.ndarray]:
    """Winner of the pairwise votes, and its chance by its narrowest win."""
    if len(names) == 1:
        return np.zeros(len(features), dtype=int), np.ones(len(features))
    votes = np.zeros((len(features), len(names)))
    margins = np.full((len(features), len(names)), np.inf)
    for (i, a), (j, b) in combinations(enumerate(names), 2):
        plane = planes[a, b]
        side = features @ plane[:-1] + plane[-1]
        for column, margin in ((i, side), (j, -side)):
            votes[:, column] += (margin > 0) + np.tanh(margin) / 1000
            margins[:, column] = np.minimum(margins[:, column], margin)
    best = votes.argmax(axis=1)
    margin = margins[np.arange(len(best)), best]
    return best, 1 / (1 + np.exp(-4 * np.clip(margin, -5, 5)))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` from 0 to 1 for every row.

    A text that is NULL or has no letter, and any text when no language was
    learned, is ``und`` with score 0. Whole texts are read.
    """
    groups = sorted(model.languages)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "")
            names = np.full(len(texts), UNKNOWN, dtype=object)
            scores = np.zeros(len(texts))
            lettered = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
            rows = np.flatnonzero(lettered) if groups else np.empty(0, int)
            features = _features(texts.take(pa.array(rows)))
            family, sure = _vote(features, groups, model.families)
            for number, group in enumerate(groups):
                own = np.flatnonzero(family == number)
                languages = model.languages[group]
                best, chance = _vote(features[own], languages, model.within)
                names[rows[own]] = np.array(languages, dtype=object)[best]
                scores[rows[own]] = sure[own] * chance
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)],
                names=["doc_id", "lang_pred", "score"],
            )

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")
