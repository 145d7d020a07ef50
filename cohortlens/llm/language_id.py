"""Language identification with error-correcting output codes.

Each language gets a codeword; the words differ in as many bits as the code
allows. One binary classifier over hashed n-grams predicts each bit. Decoding
adds up the logistic loss of every bit against each codeword, weighted by how
well the bit's classifier did in training, and takes the nearest word. A text
almost as near to a second word is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.arrow import map_rows
from cohortlens.llm.hashed import minimise, ngram_counts, sampled, sigmoid, unit_root

SIZES = (1, 2, 3, 4)
WIDTH = 4096
#: Labelled rows of each language that a model is fitted on at most.
ROWS_PER_LANGUAGE = 600
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    code: np.ndarray  # languages x bits, of -1 and 1
    weights: np.ndarray  # (WIDTH + 1) x bits; the last row is the bias
    trust: np.ndarray  # of each bit


def codewords(languages: int) -> np.ndarray:
    """A row of -1 and 1 for each language.

    Up to five languages use every way to split them in two. Beyond that, the
    best of many seeded random codes is taken by its least distance.
    """
    if languages <= 5:
        splits = range(1, max(2, 2 ** (languages - 1)))
        return np.array([[1 if split >> row & 1 else -1 for split in splits] for row in range(languages)])
    random, bits = np.random.default_rng(languages), 8 * int(np.ceil(np.log2(languages)))
    best, least = None, -1
    for _ in range(200):
        code = random.choice((-1, 1), (languages, bits))
        apart = ((bits - code @ code.T) // 2)[~np.eye(languages, dtype=bool)].min()
        if apart > least and (abs(code.sum(axis=0)) < languages).all():
            best, least = code, apart
    return best


def features(text: str) -> np.ndarray:
    return unit_root(ngram_counts(text.lower().encode(), SIZES, WIDTH))


def fit_language_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", language_col: str = "lang",
                       rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Fit on at most ``rows_per_language`` rows of each language; rows without text or language teach nothing."""
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(language_col).alias("lang"))
    known = known.where("lang IS NOT NULL AND text IS NOT NULL")
    chosen = sampled(known.select("id", "lang"), "lang", "id", rows_per_language).select("id").distinct()

    def rows(incoming: Iterator[tuple]) -> Iterator[tuple]:
        for text, language in incoming:
            yield language, features(text).tobytes()

    # The ids are bounded by the sample's size.
    texts = known.join(F.broadcast(chosen), "id").select("text", "lang")
    sample = sorted(map(tuple, map_rows(texts, rows, "lang string, features binary").collect()))
    languages = sorted({language for language, _ in sample})
    if not languages:
        return LanguageModel([], np.zeros((0, 1)), np.zeros((WIDTH + 1, 1)), np.ones(1))
    code = codewords(len(languages))
    row = np.array([languages.index(language) for language, _ in sample])
    x = np.ones((len(sample), WIDTH + 1), np.float32)
    x[:, :WIDTH] = np.frombuffer(b"".join(data for _, data in sample), np.float32).reshape(len(sample), WIDTH)
    weight = (len(sample) / len(languages) / np.bincount(row))[row][:, None].astype(np.float32) / len(sample)
    target = (code[row] > 0).astype(np.float32)
    weights = minimise(
        lambda w: x.T @ (weight * (sigmoid(x @ w) - target)) + np.float32(1e-5) * w,
        np.zeros((WIDTH + 1, code.shape[1]), np.float32), turns=150, step=np.float32(2.0),
    )
    right = (weight * ((x @ weights > 0) == target)).sum(axis=0)
    return LanguageModel(languages, code, weights, np.clip(2 * right - 1, 0.05, 1))


def predict(model: LanguageModel, text: str | None) -> tuple[str, float, bool]:
    """Language, score from 0 to 1, and whether a second language is almost as near."""
    if not model.languages or not text or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0, True
    if len(model.languages) == 1:
        return model.languages[0], 1.0, False
    margins = features(text) @ model.weights[:WIDTH] + model.weights[WIDTH]
    loss = np.logaddexp(0, -model.code * margins) @ model.trust
    share = np.exp(loss.min() - loss)
    share /= share.sum()
    best, second = np.argsort(-share, kind="stable")[:2]
    return model.languages[best], float(share[best]), bool(share[best] < 2 * share[second])


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``lang_pred``, ``score`` and ``ambiguous``.

    A text that is null or has no letter is ``und`` with score 0, as is every text
    when the model has learned nothing. Every row is kept; other columns are left out.
    """
    source = docs.select(id_col, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(incoming: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in incoming:
            yield doc_id, *predict(shared.value, text)

    kind = source.schema[id_col].dataType.simpleString()
    return map_rows(source, rows, f"`{id_col}` {kind}, lang_pred string, score double, ambiguous boolean")
