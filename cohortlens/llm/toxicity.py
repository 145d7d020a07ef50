"""Toxicity scores from a lexicon trie, Levenshtein automata and context windows.

The lexicon is learned from labelled documents: the fewest words and word stems
that between them occur in all toxic texts and hardly in others. Its trie is
intersected with the Levenshtein automata of its terms, which gives one
automaton that accepts every term with a few letters changed, added or left out.
Around each hit, a window of words tells quotation (quote marks, words of
reporting) from abuse. A small logistic model turns the counts into a score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from cohortlens.llm.arrow import map_rows
from cohortlens.llm.hashed import minimise, sampled, sigmoid

#: Labelled rows of each label that a model is fitted on at most.
ROWS_PER_LABEL = 2000
_TOKEN = re.compile(r"[^\W_]+|[\"“”„«»]")
_QUOTES = frozenset("\"“”„«»")
# Words that report or discuss what someone else said, in the languages covered.
_REPORTING = frozenset(
    "said says called calls wrote writes quote quoted word words term insult slur "
    "dit appelle mot terme insulte sagte sagt nannte wort begriff dijo dice palabra insulto".split()
)
_WINDOW = 6
_SHORTEST, _LONGEST_STEM = 4, 7
_WORDS_KEPT = 300_000
_TERMS_HELD = 100_000
# Weights of ``features`` before training; misspellings keep theirs where the examples hold none.
_PRIOR = np.array([-2.0, 3.0, 3.0, 0.0, 0.0])
#: Times more often in toxic texts than in others that a term must be.
_LIFT = 25


def allowed_errors(term: str) -> int:
    """Edits in which a misspelling may differ from a term; stems end in ``*``."""
    letters = len(term.rstrip("*"))
    return 0 if letters < 5 or term.endswith("*") and letters < 6 else 1 if letters < 9 else 2


class LexiconAutomaton:
    """Accepts words within the allowed edits of a term, and any word that starts with a stem.

    A state is a set of (trie node, edits used). States and their steps are made
    when first needed and kept, so a word costs one look-up a letter.
    """

    def __init__(self, terms: Iterable[str]):
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[tuple[int, bool]] = [(-1, False)]  # edits allowed at a node that ends a term; is it a stem?
        self.reach = [0]  # most edits allowed to any term below a node
        for term in sorted(terms):
            node, errors = 0, allowed_errors(term)
            self.reach[0] = max(self.reach[0], errors)
            for letter in term.rstrip("*"):
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.ends.append((-1, False))
                    self.reach.append(0)
                node = self.children[node][letter]
                self.reach[node] = max(self.reach[node], errors)
            self.ends[node] = (errors, term.endswith("*"))
        self.states: list[dict[int, int]] = []
        self.numbers: dict[frozenset, int] = {}
        self.accepts: list[tuple[int, int]] = []  # edits at the end of the word, and once a stem is complete; -1 for none
        self.steps: list[dict[str, int]] = []
        self.start = self._state({0: 0})

    def _state(self, reached: dict[int, int]) -> int:
        """The number of a state, after adding nodes reached by leaving letters out."""
        queue = list(reached)
        while queue:
            node = queue.pop()
            for child in self.children[node].values():
                errors = reached[node] + 1
                if errors <= self.reach[child] and errors < reached.get(child, 9):
                    reached[child] = errors
                    queue.append(child)
        key = frozenset(reached.items())
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(reached)
            self.steps.append({})
            ended = [(e, self.ends[n][1]) for n, e in reached.items() if e <= self.ends[n][0]]
            self.accepts.append((min((e for e, _ in ended), default=-1), min((e for e, stem in ended if stem), default=-1)))
        return self.numbers[key]

    def _step(self, state: int, letter: str) -> int:
        reached: dict[int, int] = {}
        for node, errors in self.states[state].items():
            if errors < self.reach[node] and errors + 1 < reached.get(node, 9):
                reached[node] = errors + 1  # a letter too many
            for other, child in self.children[node].items():
                after = errors + (other != letter)
                if after <= self.reach[child] and after < reached.get(child, 9):
                    reached[child] = after
        self.steps[state][letter] = number = self._state(reached) if reached else -1
        return number

    def errors(self, word: str) -> int:
        """Least edits between the word and a term, or -1 if no term is near enough."""
        state, stem = self.start, -1
        for letter in word:
            following = self.steps[state].get(letter)
            state = self._step(state, letter) if following is None else following
            if state < 0:
                return stem
            complete = self.accepts[state][1]
            if complete >= 0 and (stem < 0 or complete < stem):
                stem = complete
        whole = self.accepts[state][0]
        return whole if stem < 0 or 0 <= whole < stem else stem


@dataclass
class ToxicityModel:
    terms: list[str]
    harmless: frozenset[str] = frozenset()  # near a term, but at home in texts that are not toxic
    weights: np.ndarray = field(default_factory=_PRIOR.copy)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("_automaton", "_known")}

    def _hits(self, words: set[str]) -> dict[str, int]:
        """The words near a term, with their edits; what a worker has found out is kept for later texts."""
        if not hasattr(self, "_automaton"):
            self._automaton, self._known = LexiconAutomaton(self.terms), {}
        if len(self._known) > _WORDS_KEPT:
            self._known.clear()
        known = self._known
        for word in words:
            if word not in known:
                known[word] = -1 if word in self.harmless else self._automaton.errors(word)
        return {word: known[word] for word in words if known[word] >= 0}

    def features(self, text: str | None) -> np.ndarray:
        """A constant, terms used as abuse (exact, misspelled), terms quoted, and abuse for each hundred words."""
        tokens = _TOKEN.findall((text or "").lower())
        hits = self._hits(set(tokens))
        exact = near = quoted = 0
        if hits:
            for i, token in enumerate(tokens):
                if token in hits:
                    if _is_quoted(tokens, i):
                        quoted += 1
                    elif hits[token]:
                        near += 1
                    else:
                        exact += 1
        density = (exact + near) / max(1.0, len(tokens) / 100)
        return np.array([1.0, np.log1p(exact), np.log1p(near), np.log1p(quoted), min(density, 5.0)])

    def score(self, text: str | None) -> float:
        return float(sigmoid(self.features(text) @ self.weights))


def _is_quoted(tokens: list[str], at: int) -> bool:
    """Is the word between quote marks, or close to a word of reporting?"""
    before, after = tokens[max(0, at - _WINDOW) : at], tokens[at + 1 : at + 1 + _WINDOW]
    if not _QUOTES.isdisjoint(before) and not _QUOTES.isdisjoint(after):
        return True
    return not _REPORTING.isdisjoint(before[-3:])


def _terms_of(text: str) -> set[str]:
    words = {w for w in _TOKEN.findall(text.lower()) if len(w) >= _SHORTEST}
    return words | {w[:n] + "*" for w in words for n in range(_SHORTEST, min(len(w), _LONGEST_STEM) + 1)}


def cover(texts: list[set[str]], least: int, times: int = 2) -> list[str]:
    """Few terms such that each text has ``times`` of them where it can; of equal terms, the longest word wins.

    Each term helps at least ``least`` texts that the terms before it leave short.
    Copies of a text add little to its terms' merit once the text is covered, so
    a large group of copies does not bring its ordinary words into the lexicon.
    """
    need = [times] * len(texts)
    has: dict[str, set[int]] = {}
    for i, terms in enumerate(texts):
        for term in terms:
            has.setdefault(term, set()).add(i)
    chosen: list[str] = []
    gain = Counter({term: len(where) for term, where in has.items()})
    while gain:
        best = max(gain, key=lambda t: (gain[t], len(t.rstrip("*")), not t.endswith("*"), t))
        if gain[best] < least:
            break
        stem = best.rstrip("*")
        related = [t for t in gain if t.startswith(stem) and best.endswith("*") or t.endswith("*") and stem.startswith(t[:-1])]
        chosen.append(best)
        for i in has[best]:
            need[i] -= 1
            if need[i] == 0:
                for term in texts[i]:
                    if term in gain:
                        gain[term] -= 1
        for term in {best, *related}:
            gain.pop(term, None)
    return chosen


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       label_col: str = "toxic", rows_per_label: int = ROWS_PER_LABEL) -> ToxicityModel:
    """Learn lexicon and weights from at most ``rows_per_label`` documents of each label (1: toxic, 0: not).

    Equal texts count once. Without toxic examples the lexicon is empty and every score low.
    """
    given = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).where("toxic IN (0, 1)")
    here = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    known = given.dropna().join(here.select("id"), "id", "left_semi").distinct()
    chosen = sampled(known, "toxic", "id", rows_per_label)
    # The ids are bounded by the sample's size, and so are all tables below.
    sample = here.join(F.broadcast(chosen), "id").select("text", "toxic").distinct().cache()
    size = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    toxic, clean = size.get(1, 0), size.get(0, 0)
    if not toxic:
        return ToxicityModel([])

    def count(incoming: Iterator[tuple]) -> Iterator[tuple]:
        held: tuple[Counter, Counter] = Counter(), Counter()
        for text, label in incoming:
            held[label].update(_terms_of(text))
            if len(held[0]) + len(held[1]) > _TERMS_HELD:
                yield from ((t, held[1][t], held[0][t]) for t in held[0].keys() | held[1].keys())
                held[0].clear()
                held[1].clear()
        yield from ((t, held[1][t], held[0][t]) for t in held[0].keys() | held[1].keys())

    counts = map_rows(sample, count, "term string, toxic int, clean int").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    enough = max(3, toxic // 100)
    telling = counts.where(
        (F.col("toxic") >= enough) & (F.col("toxic") / toxic >= _LIFT * (F.col("clean") / max(clean, 1)))
    ).select("term").cache()

    def telling_terms(incoming: Iterator[tuple]) -> Iterator[tuple]:
        for text_id, text in incoming:
            yield from ((text_id, term) for term in _terms_of(text))

    found = map_rows(
        sample.where("toxic = 1").select(F.xxhash64("text"), "text"), telling_terms, "text bigint, term string"
    )
    texts = found.join(telling, "term", "left_semi").groupBy("text").agg(F.collect_list("term").alias("terms")).select("terms").collect()
    terms = sorted(cover([set(row["terms"]) for row in texts], enough))

    def near_words(incoming: Iterator[tuple]) -> Iterator[tuple]:
        automaton = LexiconAutomaton(terms)
        for term, bad, good in incoming:
            if not term.endswith("*") and bad * max(clean, 1) < _LIFT * good * toxic and automaton.errors(term) > 0:
                yield (term,)

    harmless = frozenset(row[0] for row in map_rows(counts.where("clean > 0"), near_words, "term string").collect())
    model = ToxicityModel(terms, harmless)

    def rows(incoming: Iterator[tuple]) -> Iterator[tuple]:
        for text, label in incoming:
            yield label, model.features(text).tolist()

    seen = sorted((row[0], tuple(row[1])) for row in map_rows(sample, rows, "toxic int, features array<double>").collect())
    sample.unpersist()
    telling.unpersist()
    y, x = np.array([label for label, _ in seen]), np.array([values for _, values in seen])
    weight = np.where(y == 1, 0.5 / toxic, 0.5 / max(clean, 1))
    model.weights = minimise(
        lambda w: x.T @ (weight * (sigmoid(x @ w) - y)) + 1e-4 * (w - _PRIOR), _PRIOR, turns=2000, step=0.3
    )
    return model


def toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> Column:
    """A double column for ``docs``: how likely each text is toxic. Null and empty texts hold no term."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(text) for text in texts], dtype="float64")

    return score(docs[text_col])
