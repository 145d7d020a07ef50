"""Byte-level BPE encoding and decoding with recursive DuckDB queries in each partition.

A text is split into words by the vocabulary's pattern. In a task, the words not
met before become token-position rows that are joined with the merge table; each
turn of a recursive query contracts every word's leftmost pair of least rank,
until no pair of a word can merge. Ordered aggregation over the vocabulary turns
ids back into bytes. Spark only deals out documents; nothing is shuffled.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

#: How texts are split before merging, for the vocabularies of this family.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_CHARS_AT_ONCE = 1 << 22
#: Encoded words a worker keeps for later documents.
_WORDS_KEPT = 300_000
#: Words of texts looked up in one go; a longer text is coded in slices.
_WORDS_AT_ONCE = 1 << 17
#: Words that one query merges, and the sum of their squared lengths, which its memory grows with.
_QUERY_WORDS, _QUERY_WORK = 1 << 16, 1 << 25
#: The recursive query's work grows with the square of a word's length; longer words are merged with a heap.
_LONG_WORD = 200

# One row for each word: its ids so far. Positions are numbered from 0; a pair's
# key has its rank above its position, so the least key is the leftmost best pair.
_ENCODE = """
WITH RECURSIVE state AS (
  SELECT 0 AS turn, word, ids FROM words
  UNION ALL
  SELECT turn + 1, word, list_concat(ids[:place], [merged], ids[place + 3:])
  FROM (
    SELECT turn, word, ids, (best >> 32)::INT AS merged, (best & 4294967295)::INT AS place
    FROM (
      SELECT turn, word, any_value(ids) AS ids, min((merged::BIGINT << 32) | place) AS best
      FROM (SELECT turn, word, ids, unnest(range(len(ids) - 1)) AS place FROM state)
      JOIN merges ON left_id = ids[place + 1] AND right_id = ids[place + 2]
      GROUP BY turn, word
    )
  )
)
SELECT word, arg_max(ids, turn) AS ids FROM state GROUP BY word
"""

_DECODE = """
SELECT word, from_hex(string_agg(hex, '' ORDER BY place)) AS bytes
FROM (SELECT word, unnest(ids) AS id, generate_subscripts(ids, 1) AS place FROM encoded)
JOIN vocabulary USING (id) GROUP BY word
"""


def read_ranks(path: str | None = None) -> bytes:
    """A rank file's content; by default ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def parse_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Tokens and their ranks, from lines of base64 token and rank."""
    pairs = (line.split() for line in rank_file.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class _Codec:
    """A worker's DuckDB tables for one vocabulary, and the words it has encoded."""

    def __init__(self, rank_file: bytes, pattern: str):
        self.ranks = parse_ranks(rank_file)
        self.split = regex.compile(pattern).findall
        self.byte_ids = np.array([self.ranks[bytes([i])] for i in range(256)], np.int32)
        self.known: dict[str, tuple[bytes, bytes]] = {}
        ranks = self.ranks
        merges = [
            (ranks[token[:i]], ranks[token[i:]], rank)
            for token, rank in ranks.items() for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks
        ]
        self.db = duckdb.connect(":memory:", config={"threads": 1, "memory_limit": "400MB", "temp_directory": ""})
        given = pa.table([pa.array(c, pa.int32()) for c in zip(*merges)] or [[]] * 3, ["left_id", "right_id", "merged"])
        self.db.register("given", given)
        self.db.execute("CREATE TABLE merges AS SELECT * FROM given")
        given = pa.table({"id": pa.array(ranks.values(), pa.int32()), "hex": [token.hex() for token in ranks]})
        self.db.register("given", given)
        self.db.execute("CREATE TABLE vocabulary AS SELECT * FROM given")

    def merge_long(self, word: bytes) -> np.ndarray:
        """The same contractions as the query's, for one long word."""
        parts = [word[i : i + 1] for i in range(len(word))]
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        queue = [(r, i, 2) for i in range(len(parts) - 1) if (r := self.ranks.get(word[i : i + 2])) is not None]
        heapq.heapify(queue)
        while queue:
            _, i, length = heapq.heappop(queue)
            j = after[i] if parts[i] else len(parts)
            if j == len(parts) or len(parts[i]) + len(parts[j]) != length:
                continue  # one of the two has merged with another since
            parts[i], parts[j], after[i] = parts[i] + parts[j], b"", after[j]
            if after[j] < len(parts):
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(parts) and (r := self.ranks.get(parts[a] + parts[b])) is not None:
                    heapq.heappush(queue, (r, a, len(parts[a]) + len(parts[b])))
        return np.array([self.ranks[part] for part in parts if part], np.int32)

    def learn(self, words: list[str]) -> None:
        """Encode words and decode their ids again."""
        start = []
        for word in words:
            data = word.encode()
            if data in self.ranks:
                start.append(np.array([self.ranks[data]], np.int32))
            elif len(data) > _LONG_WORD:
                start.append(self.merge_long(data))
            else:
                start.append(self.byte_ids[np.frombuffer(data, np.uint8)])
        ends = np.cumsum([0, *map(len, start)])
        ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(start)))
        self.db.register("words", pa.table({"word": pa.array(np.arange(len(words)), pa.int32()), "ids": ids}))
        self.db.execute(f"CREATE OR REPLACE TEMP TABLE encoded AS {_ENCODE}")
        done = self.db.sql(
            f"SELECT encoded.word, ids, bytes FROM encoded JOIN ({_DECODE}) AS decoded ON encoded.word = decoded.word"
        ).to_arrow_table()
        which, lists, decoded = (done.column(i).combine_chunks() for i in range(3))
        values, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
        for word, a, b, data in zip(which.to_pylist(), ends[:-1].tolist(), ends[1:].tolist(), decoded.to_pylist()):
            self.known[words[word]] = values[a:b].astype(np.int32).tobytes(), data

    def know(self, words: set[str]) -> None:
        """Make sure that all ``words`` are in ``known``, forgetting those not among them if there are too many."""
        new = words - self.known.keys()
        if len(self.known) + len(new) > _WORDS_KEPT:
            self.known = {word: self.known[word] for word in words - new}
        some, work = [], 0
        for word in new:
            some.append(word)
            work += min(len(word), _LONG_WORD) ** 2
            if len(some) == _QUERY_WORDS or work >= _QUERY_WORK:
                self.learn(some)
                some, work = [], 0
        if some:
            self.learn(some)

    def round_trip(self, texts: list[str]) -> list[tuple[bytes, bytes]]:
        """Each text's ids (as 32-bit numbers) and the bytes that these ids stand for."""
        done = [(bytearray(), bytearray()) for _ in texts]
        for slices in _slices([self.split(text) for text in texts]):
            self.know({word for _, words in slices for word in words})
            for number, words in slices:
                found = [self.known[word] for word in words]
                for side, whole in enumerate(done[number]):
                    whole += b"".join([pair[side] for pair in found])
        return [(bytes(ids), bytes(data)) for ids, data in done]


def _slices(split: list[list[str]]) -> Iterator[list[tuple[int, list[str]]]]:
    """The words of all texts in order, with their text's number, about ``_WORDS_AT_ONCE`` in each list."""
    held, size = [], 0
    for number, words in enumerate(split):
        for at in range(0, len(words), _WORDS_AT_ONCE):
            held.append((number, words[at : at + _WORDS_AT_ONCE]))
            size += len(held[-1][1])
            if size >= _WORDS_AT_ONCE:
                yield held
                held, size = [], 0
    if held:
        yield held


_codecs: dict[tuple[bytes, str], _Codec] = {}


def _codec(rank_file: bytes, pattern: str) -> _Codec:
    """This worker's codec; only the last vocabulary used is kept."""
    key = (rank_file, pattern)
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = _Codec(rank_file, pattern)
    return _codecs[key]


def encode_and_decode(
    docs: DataFrame, rank_file: bytes, pattern: str = SPLIT_PATTERN, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``id_col``, ``ids`` (array of int) and ``decoded`` (binary, made from the ids).

    ``rank_file`` is a vocabulary as lines of base64 token and rank. Whole texts
    are encoded without special tokens. A null or empty text has no ids and
    decodes to no bytes. Every row is kept, also with repeated or null ids; other
    columns are left out.
    """
    source = docs.select(id_col, text_col)
    kind = source.schema[id_col].dataType.simpleString()
    schema = _parse_datatype_string(f"`{id_col}` {kind}, ids array<int>, decoded binary")
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(rank_file, pattern)
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            at = 0
            while at < len(texts):
                end, chars = at, 0
                while end < len(texts) and (end == at or chars + len(texts[end]) <= _CHARS_AT_ONCE):
                    chars += len(texts[end])
                    end += 1
                pairs = codec.round_trip(texts[at:end])
                ends = np.cumsum([0, *(len(ids) // 4 for ids, _ in pairs)])
                ids = np.frombuffer(b"".join([ids for ids, _ in pairs]), np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(at, end - at),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)),
                    pa.array([data for _, data in pairs], pa.binary()),
                ], schema=arrow)
                at = end

    return source.mapInArrow(run, schema)
