"""Text quality by ordinal regression on graded ratings.

One weight vector over hashed text features gives every text a position on a
line; ordered thresholds cut that line into grades (a cumulative-link model).
From it come the expected grade and the probability of at least a given grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from cohortlens.llm.arrow import map_rows
from cohortlens.llm.hashed import minimise, ngram_counts, sampled, sigmoid, unit_root

SIZES = (1, 2, 3)
_GRAMS, _SHAPES = 2048, 256
WIDTH = _GRAMS + _SHAPES
#: Rated rows of each grade that a model is fitted on at most.
ROWS_PER_GRADE = 2000


@dataclass(frozen=True)
class QualityModel:
    grades: list[int]
    weights: np.ndarray
    thresholds: np.ndarray  # one between each two grades, rising

    def tails(self, text: str | None) -> np.ndarray:
        """Probabilities of more than the first, second, ... grade."""
        return sigmoid(features(text or "") @ self.weights - self.thresholds)


def features(text: str) -> np.ndarray:
    """Hashed n-grams with their case, and hashed marks of the text's shape: repetition, capitals, symbols, length."""
    found = np.zeros(WIDTH, np.float32)
    found[:_GRAMS] = unit_root(ngram_counts(text.encode(), SIZES, _GRAMS))
    words = text.split()
    if words:
        symbols = sum(not c.isalnum() for c in set(text)) - 1
        pairs = len(set(zip(words, words[1:]))) / max(1, len(words) - 1)
        marks = {
            "distinct pairs": round(10 * pairs),
            "distinct words": round(10 * len(set(words)) / len(words)),
            "capitals": round(10 * sum(w.isupper() for w in words) / len(words)),
            "plain words": round(10 * sum(w.isalpha() for w in words) / len(words)),
            "kinds of symbols": min(10, symbols),
            "words": len(words).bit_length(),
        }
    else:
        marks = {"words": 0}
    for mark in marks.items():
        found[_GRAMS + xxhash.xxh32_intdigest(repr(mark)) % _SHAPES] += 0.3
    return found


def fit_ordinal(x: np.ndarray, grade: np.ndarray, grades: int, turns: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds that best tell, for every threshold, the grades above it from those below.

    All grades weigh the same. The loss is convex and its least value has the
    thresholds in order, since all share one weight vector.
    """
    weight = (1 / np.bincount(grade, minlength=grades)[grade] / grades).astype(x.dtype)[:, None]
    above = (grade[:, None] > np.arange(grades - 1)).astype(x.dtype)

    def slope(at: np.ndarray) -> np.ndarray:
        w, thresholds = at[: x.shape[1]], at[x.shape[1] :]
        miss = weight * (sigmoid((x @ w)[:, None] - thresholds) - above)
        return np.concatenate((miss.sum(axis=1) @ x + x.dtype.type(1e-5) * w, -miss.sum(axis=0)))

    size = 1 + float(np.einsum("ij,ij->i", x, x).mean())
    best = minimise(slope, np.zeros(x.shape[1] + grades - 1, x.dtype), turns, step=x.dtype.type(4 / size / (grades - 1)))
    return best[: x.shape[1]], best[x.shape[1] :]


def fit_quality_model(docs: DataFrame, ratings: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      grade_col: str = "quality", rows_per_grade: int = ROWS_PER_GRADE) -> QualityModel | None:
    """Fit on at most ``rows_per_grade`` rated documents of each grade (an integer; null ones teach nothing).

    None if the ratings don't hold two grades of documents at hand.
    """
    rated = ratings.select(F.col(id_col).alias("id"), F.col(grade_col).cast("int").alias("grade")).dropna()
    here = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = rated.join(here.select("id"), "id", "left_semi").distinct()
    chosen = sampled(known, "grade", "id", rows_per_grade)

    def rows(incoming: Iterator[tuple]) -> Iterator[tuple]:
        for text, grade in incoming:
            yield grade, features(text or "").tobytes()

    # The ids are bounded by the sample's size.
    texts = here.join(F.broadcast(chosen), "id").select("text", "grade")
    sample = sorted(map(tuple, map_rows(texts, rows, "grade int, features binary").collect()))
    grades = sorted({grade for grade, _ in sample})
    if len(grades) < 2:
        return None
    x = np.frombuffer(b"".join(data for _, data in sample), np.float32).reshape(len(sample), WIDTH)
    weights, thresholds = fit_ordinal(x, np.array([grades.index(grade) for grade, _ in sample]), len(grades))
    return QualityModel(grades, weights.astype(np.float32), thresholds)


def quality(docs: DataFrame, model: QualityModel | None, text_col: str = "text") -> Column:
    """A struct column for ``docs``: ``expected_grade`` and ``tail``, the probability of more than the lowest grade.

    Null and empty texts are graded like any other. Without a model both are null.
    """
    kind = "expected_grade double, tail double"
    if model is None:
        return F.lit(None).cast(f"struct<{kind.replace(' double', ':double')}>")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @pandas_udf(kind)
    def grade(texts: pd.Series) -> pd.DataFrame:
        tails = [shared.value.tails(text) for text in texts]
        steps = np.diff(shared.value.grades)
        return pd.DataFrame({
            "expected_grade": [float(shared.value.grades[0] + t @ steps) for t in tails], "tail": [float(t[0]) for t in tails],
        })

    return grade(docs[text_col])
