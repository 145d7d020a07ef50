"""Group spelling variants of words by range searches in k-d trees over letter counts.

One inserted, deleted or replaced letter changes a word's letter counts by at most
two in L1 distance. Counts are held in unary, one bit for each letter and count, so
the distance is the number of differing bits and a plane of the tree is one bit.
A coarse tree, fitted on a bounded sample, deals every word to one cell and sends
its searches to the cells in reach: its own length within two, one letter more or
less within one. In a cell a finer tree prunes boxes, and the letters of what is
left are compared in order.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.arrow import map_rows
from cohortlens.session import reliable_checkpoint

#: One in so many occurrences of a word loses a letter, as if mistyped.
DROPPED_LETTER_RATE = 31
#: A form has at least so many times the occurrences of its variant.
FORM_TIMES = 10
#: Words of all lengths wanted in a leaf of the coarse tree. A leaf with more of one length is cut in parts.
CELL_WORDS = 1 << 16
_SAMPLE = 1 << 16
_LEAF_WORDS = 24
_WORDS_HELD = 1 << 20
_COMPARED_AT_ONCE = 1 << 21

# Letters a-z have slots of their own; the others share twelve, which only brings words closer.
_SLOTS = np.array([b - 97 if 97 <= b < 123 else 26 + b % 12 for b in range(256)])
_SLOT_COUNT = 38


def count_words(docs: DataFrame, least_letters: int, id_col: str, text_col: str) -> DataFrame:
    """``word, n`` from each task: runs of letters up to U+00FF with A-Z lower-cased.

    The CRC-32 of the document's id and the run decides whether a letter is left
    out, so every occurrence in a document is spelt alike.
    """
    runs = re.compile(f"[A-Za-zÀ-ÿ]{{{least_letters},}}").findall

    def rows(incoming: Iterator[tuple]) -> Iterator[tuple]:
        words: Counter[str] = Counter()
        for doc_id, text in incoming:
            if not text:
                continue
            start = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
            folded: Counter[bytes] = Counter()
            for run, times in Counter(runs(text)).items():
                folded[run.encode().lower()] += times
            for run, times in folded.items():
                mark = zlib.crc32(run, start)
                word = run.decode()
                if mark % DROPPED_LETTER_RATE == 0:
                    at = mark % len(word)
                    word = word[:at] + word[at + 1 :]
                    if len(word) < least_letters:
                        continue
                words[word] += times
            if len(words) >= _WORDS_HELD:
                yield from words.items()
                words.clear()
        yield from words.items()

    return map_rows(docs.select(id_col, text_col), rows, "word string, n bigint")


def letter_bits(words: list[bytes]) -> np.ndarray:
    """Letter counts of Latin-1 words up to two, or one for shared slots, in unary: one bit for each letter and count."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    owner = np.repeat(np.arange(len(words)), lengths)
    letters = _SLOTS[np.frombuffer(b"".join(words), np.uint8)]
    counts = np.bincount(owner * _SLOT_COUNT + letters, minlength=len(words) * _SLOT_COUNT).reshape(-1, _SLOT_COUNT)
    bits = np.concatenate([counts >= 1, counts[:, :26] >= 2], axis=1)
    return np.packbits(bits, axis=1, bitorder="little").view(np.uint64).ravel()


class LetterTree:
    """A k-d tree over letter counts. ``leaves`` hold positions of ``points``.

    With ``tight`` boxes only the given points can be found; without, a box
    reaches as far as its planes, and any point has one leaf.
    """

    def __init__(self, points: np.ndarray, leaf_size: int, tight: bool = True):
        self.leaves: list[np.ndarray] = []
        fixed, pattern, below, leaf = [], [], [], []
        waiting = [(np.arange(len(points)), np.uint64(0), np.uint64(0), -1)]
        while waiting:
            members, planes, sides, parent = waiting.pop()
            node = len(fixed)
            if parent >= 0:
                below[parent].append(node)
            own = points[members]
            both = np.bitwise_and.reduce(own) if len(own) else np.uint64(0)
            shared = ~(both ^ np.bitwise_or.reduce(own)) if len(own) else ~np.uint64(0)
            fixed.append(shared if tight else planes)
            pattern.append(both if tight else sides)
            below.append([])
            split = len(members) > leaf_size and ~shared
            leaf.append(-1 if split else len(self.leaves))
            if not split:
                self.leaves.append(members)
                continue
            ones = np.unpackbits(own.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
            bit = np.uint64(1) << np.uint64(np.argmin(np.abs(2 * ones - len(own))))
            high = (own & bit) != 0
            waiting.append((members[high], planes | bit, sides | bit, node))
            waiting.append((members[~high], planes | bit, sides, node))
        self._fixed, self._pattern = np.array(fixed, np.uint64), np.array(pattern, np.uint64)
        self._below = np.array([pair or [-1, -1] for pair in below])
        self._leaf = np.array(leaf)

    def in_reach(self, queries: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of query and leaf whose box is at most ``distance`` away."""
        query, node = np.arange(len(queries)), np.zeros(len(queries), np.int64)
        found = []
        while len(query):
            near = np.bitwise_count((queries[query] ^ self._pattern[node]) & self._fixed[node]) <= distance
            query, node = query[near], node[near]
            leaf = self._leaf[node]
            done = leaf >= 0
            found.append((query[done], leaf[done]))
            query, node = np.repeat(query[~done], 2), self._below[node[~done]].ravel()
        return np.concatenate([q for q, _ in found]), np.concatenate([leaf for _, leaf in found])


def _one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Which rows of letters are one edit apart; the second may have one letter more."""
    size = short.shape[1]
    ahead = short != long[:, :size]
    if long.shape[1] == size:
        return ahead.sum(axis=1) == 1
    behind = short != long[:, 1:]
    same_start = np.where(ahead.any(axis=1), ahead.argmax(axis=1), size)
    same_end = np.where(behind.any(axis=1), behind[:, ::-1].argmax(axis=1), size)
    return same_start + same_end >= size


class _Cell:
    """Words of one length, most frequent first, with the tree that searches them."""

    def __init__(self, words: list[str], counts: np.ndarray):
        order = sorted(range(len(words)), key=lambda i: (-counts[i], words[i]))
        self.words = [words[i] for i in order]
        self.counts = counts[order]
        coded = [word.encode("latin-1") for word in self.words]
        self.letters = np.frombuffer(b"".join(coded), np.uint8).reshape(len(coded), -1)
        self.points = letter_bits(coded)
        self.tree = LetterTree(self.points, _LEAF_WORDS)
        self.starts = np.cumsum([0, *map(len, self.tree.leaves)])
        self.members = np.concatenate(self.tree.leaves)

    def near(self, coded: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of (query, word) one edit apart; the queries are of one length."""
        size = len(coded[0])
        letters = np.frombuffer(b"".join(coded), np.uint8).reshape(len(coded), -1)
        points = letter_bits(coded)
        distance = 2 if size == self.letters.shape[1] else 1
        asked, leaf = self.tree.in_reach(points, distance)
        sizes = self.starts[leaf + 1] - self.starts[leaf]
        ends = np.cumsum(sizes)
        found = []
        at = 0
        while at < len(asked):
            to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + _COMPARED_AT_ONCE)))
            some = sizes[at:to]
            query = np.repeat(asked[at:to], some)
            offset = np.arange(len(query)) - np.repeat(np.cumsum(some) - some, some)
            word = self.members[np.repeat(self.starts[leaf[at:to]], some) + offset]
            close = np.bitwise_count(points[query] ^ self.points[word]) <= distance
            query, word = query[close], word[close]
            pair = (letters[query], self.letters[word])
            right = _one_edit(*(pair if size <= self.letters.shape[1] else pair[::-1]))
            found.append((query[right], word[right]))
            at = to
        return tuple(np.concatenate(part) for part in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


def _answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of each search: how many, and the most frequent. Rows come cell by cell, a cell's words before its searches."""
    key, cell, words, counts = None, None, [], []
    for batch in batches:
        keys = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(4)], axis=1)
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(keys)]):
            if start == end:
                continue
            if key != (own := tuple(keys[start, :3])):
                key, cell, words, counts = own, None, [], []
            run = batch.column(4).slice(start, end - start).to_pylist()
            if not keys[start, 3]:
                words += run
                counts.append(batch.column(5).slice(start, end - start).to_numpy())
                continue
            if not words:
                continue
            cell = cell or _Cell(words, np.concatenate(counts))
            by_length: dict[int, list[str]] = {}
            for word in run:
                by_length.setdefault(len(word), []).append(word)
            for asked in by_length.values():
                query, found = cell.near([word.encode("latin-1") for word in asked])
                if len(query):
                    order = np.lexsort((found, query))
                    which, first, times = np.unique(query[order], return_index=True, return_counts=True)
                    best = found[order][first]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([asked[i] for i in which]), pa.array(times.astype(np.int64)),
                        pa.array([cell.words[i] for i in best]), pa.array(cell.counts[best]),
                    ], ["word", "n_near", "form", "form_n"])


def near_words(counted: DataFrame) -> DataFrame:
    """``word, n_near, form, form_n`` for words of ``counted`` (``word, n``) with others one edit away.

    ``form`` is the most frequent of them, on a tie the first in code-point order.
    """
    total = counted.count()
    chosen = counted.where(F.pmod(F.xxhash64("word"), F.lit(max(1, total // _SAMPLE))) == 0).select("word").collect()
    sample = [row[0].encode("latin-1") for row in chosen]
    cells = max(1, total // CELL_WORDS)
    planes = LetterTree(letter_bits(sample), max(_LEAF_WORDS, len(sample) // cells) if cells > 1 else total + 1, tight=False)

    def deal(batches: Iterator[pa.RecordBatch], searches: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coded = [word.encode("latin-1") for word in batch.column(0).to_pylist()]
            if not coded:
                continue
            points, lengths = letter_bits(coded), np.fromiter(map(len, coded), np.int32, len(coded))
            for asks, distance, longer in ((False, 0, 0), (True, 2, 0), (True, 1, 1), (True, 1, -1))[: 4 if searches else 1]:
                word, leaf = planes.in_reach(points, distance)
                yield pa.RecordBatch.from_arrays([
                    pa.array((lengths[word] + longer).astype(np.int32)), pa.array(leaf.astype(np.int32)),
                    pa.array(np.full(len(word), asks)), *(column.take(pa.array(word)) for column in batch.columns),
                ], ["size", "leaf", "asks", "word", "n"])

    schema = "size int, leaf int, asks boolean, word string, n bigint"
    held = counted.select("word", "n").mapInArrow(lambda batches: deal(batches, False), schema).groupBy("size", "leaf").count()
    # At most one row for every ``CELL_WORDS`` distinct words.
    crowded = {(size, leaf): -(-n // CELL_WORDS) for size, leaf, n in held.where(F.col("count") > CELL_WORDS).collect()}
    dealt = counted.select("word", "n").mapInArrow(lambda batches: deal(batches, True), schema)
    part = F.lit(0)
    if crowded:
        parts = F.coalesce(F.try_element_at(
            F.create_map(*[F.lit(x) for (size, leaf), n in crowded.items() for x in (f"{size} {leaf}", n)]),
            F.concat_ws(" ", "size", "leaf")), F.lit(1))
        part = F.explode(F.when(F.col("asks"), F.sequence(F.lit(0), parts - 1)).otherwise(
            F.array(F.pmod(F.xxhash64("word"), parts).cast("int"))))
    cell = ["size", "leaf", "part"]
    searched = (
        dealt.select("size", "leaf", part.alias("part"), "asks", "word", "n")
        .repartition(*cell).sortWithinPartitions(*cell, "asks")
        .mapInArrow(_answers, "word string, n_near bigint, form string, form_n bigint")
    )
    best = F.min(F.struct((-F.col("form_n")).alias("least"), "form"))
    return searched.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", "best.form", (-F.col("best.least")).alias("form_n")
    )


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` for ``word, form``: the last of the forms that lead on from each word.

    Each turn doubles the steps taken. A form is ten times as frequent as its
    variant, so chains are short.
    """
    roots = reliable_checkpoint(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = reliable_checkpoint(roots.join(further, "root", "left").select("word", "root", "next"))
        if longer.where("next is not null").isEmpty():
            return roots
        roots = longer.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(
    docs: DataFrame, least_letters: int = 7, least_count: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for words of at least ``least_letters`` letters and ``least_count`` uses.

    Words are near if they differ by one inserted, deleted or replaced letter;
    ``n_near`` counts them. A word's ``form`` is its most frequent near word if
    that has ten times its uses, else null; ``root`` is where forms lead, or the
    word itself. Null and empty texts have no words. Repeated rows count as often
    as they occur; a null id counts as an empty one. Other columns are left out.
    """
    counted = count_words(docs, least_letters, id_col, text_col).groupBy("word").agg(F.sum("n").alias("n"))
    counted = reliable_checkpoint(counted.where(F.col("n") >= least_count))
    frequent: Column = F.col("form_n") >= FORM_TIMES * F.col("n")
    found = counted.join(near_words(counted), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("form")).alias("form"),
        F.when(frequent, F.col("form_n")).alias("form_n"),
    )
    found = reliable_checkpoint(found)
    roots = follow_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
