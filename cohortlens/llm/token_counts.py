"""Token counts by byte-pair merging with a heap and a linked list.

A text is split into words by the vocabulary's pattern. A word's bytes are its
first symbols, chained in a linked list; the adjacent pair of lowest rank is
popped from a heap and merged until none is left. Each merge removes one symbol,
so the count is the number of bytes less the number of merges, and no token is
ever written down. A worker remembers the counts of the words it has met.
"""

from __future__ import annotations

import heapq
import json
import os
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.byte_bpe import SPLIT_PATTERN

#: Characters split into words in one go; a text is cut only where white space follows other text.
_CHARS_AT_ONCE = 1 << 20
_CUT = regex.compile(r"(?<=\S)\s")
#: Words whose counts a worker keeps, and the longest word kept.
_WORDS_KEPT, _CHARS_KEPT = 1_000_000, 64


def read_vocabulary(path: str | None = None) -> str:
    """A vocabulary file's content; by default ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def _byte_symbols() -> list[str]:
    """How byte-level vocabularies write each byte: as itself if it is visible, else as the next character from U+0100."""
    hidden = iter(range(256, 512))
    return [chr(b) if b != 32 and chr(b).isprintable() else chr(next(hidden)) for b in range(256)]


class _WordCounts(dict):
    """Token counts of words, each worked out when it is first asked for."""

    def __init__(self, vocabulary: str):
        super().__init__()
        given = json.loads(vocabulary)
        ids, merges = given["model"]["vocab"], given["model"]["merges"]
        self.first = [ids[symbol] for symbol in _byte_symbols()]
        pairs = (merge.split(" ") if isinstance(merge, str) else merge for merge in merges)
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        added = given.get("added_tokens") or []
        if any(token[rule] for token in added for rule in ("single_word", "lstrip", "rstrip")):
            raise ValueError("added tokens that match whole words or take white space with them are not supported")
        longest_first = sorted((token["content"] for token in added), key=len, reverse=True)
        self.added = regex.compile("|".join(map(regex.escape, longest_first))) if added else None
        self.split = regex.compile(SPLIT_PATTERN).findall

    def __missing__(self, word: str) -> int:
        count = merged_length([self.first[b] for b in word.encode()], self.merges)
        if len(word) <= _CHARS_KEPT:
            if len(self) >= _WORDS_KEPT:
                self.clear()
            self[word] = count
        return count

    def tokens(self, text: str) -> int:
        """Tokens of a whole text; strings of added tokens count as one each."""
        pieces = self.added.split(text) if self.added else [text]
        total = len(pieces) - 1
        for piece in pieces:
            start = 0
            while start < len(piece):
                cut = _CUT.search(piece, start + _CHARS_AT_ONCE) if len(piece) - start > _CHARS_AT_ONCE else None
                end = cut.start() if cut else len(piece)
                total += sum(map(self.__getitem__, self.split(piece[start:end])))
                start = end
        return total


def merged_length(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> int:
    """How many of ``symbols`` are left once no adjacent pair can merge; the list is used up.

    ``merges`` gives a pair's rank and the symbol it becomes. Of equal pairs the
    leftmost merges first. A queued pair that has changed since is skipped.
    """
    size = left = len(symbols)
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    queue = [found[0] * size + i for i, pair in enumerate(zip(symbols, symbols[1:])) if (found := merges.get(pair))]
    heapq.heapify(queue)
    while queue:
        rank, i = divmod(heapq.heappop(queue), size)
        j = after[i]
        found = merges.get((symbols[i], symbols[j])) if j < size else None
        if found is None or found[0] != rank:
            continue
        symbols[i], symbols[j], after[i] = found[1], -1, after[j]
        left -= 1
        if after[i] < size:
            before[after[i]] = i
        for a, b in ((before[i], i), (i, after[i])):
            if a >= 0 and b < size and (found := merges.get((symbols[a], symbols[b]))):
                heapq.heappush(queue, found[0] * size + a)
    return left


@lru_cache(maxsize=1)
def _word_counts(vocabulary: str) -> _WordCounts:
    """This worker's counts; only the last vocabulary used is kept."""
    return _WordCounts(vocabulary)


def token_count(text: Column, vocabulary: str) -> Column:
    """Number of tokens of a text column, as ``vocabulary`` (a ``tokenizers`` file of byte-level BPE) encodes it; null: 0."""

    @F.pandas_udf("bigint")
    def count(texts: pd.Series) -> pd.Series:
        known = _word_counts(vocabulary)
        return pd.Series([known.tokens(text) if text else 0 for text in texts], dtype="int64")

    return count(text)


def count_tokens(
    docs: DataFrame, vocabulary: str, limit: int = 1024, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``id_col``, ``n_bytes`` of its text in UTF-8, ``n_tokens`` and ``over_limit``.

    Whole texts count, without tokens that mark their begin or end. A null or
    empty text has no bytes and no tokens. Every row is kept, also with repeated
    or null ids; other columns are left out. Nothing is shuffled.
    """
    counted = docs.select(
        id_col, F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint").alias("n_bytes"),
        token_count(F.col(text_col), vocabulary).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
