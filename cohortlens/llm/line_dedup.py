"""Drop lines that repeat across documents, keeping each line's first document.

Two Bloom filters over line hashes find suspects cheaply: one holds every line
seen once, the other every line seen again. They are built per task in sparse
pieces and merged piece by piece. A line whose bits are not all in the second
filter occurs in one document only and never leaves its task. Suspects are
shuffled under a name of at most 32 bytes that no two lines share, which settles
false alarms and picks the document that keeps the line. So even filters that are
full cost little beside the text itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from cohortlens.llm.arrow import map_rows
from cohortlens.session import reliable_checkpoint

_BLANK = b" \t\n\r\x0b\x0c"
#: Bits of each filter. 2**27 bits are 16 MB; a fuller filter only lets more lines through to the exact step.
FILTER_BITS = 1 << 27
_PIECE_BYTES = 1 << 14
#: Documents' lines marked in one go; bounds the memory of a task.
_MARKED_AT_ONCE = 1 << 18


def line_key(line: bytes) -> bytes:
    """What makes lines equal: ASCII white space at both ends and the case of A-Z do not count."""
    return line.strip(_BLANK).lower()


def _long_enough(key: bytes, least: int) -> bool:
    return len(key) >= least and (len(key) >= 4 * least or len(key.decode()) >= least)


def line_keys(text: bytes | None, least: int) -> list[bytes]:
    """Keys of all lines of at least ``least`` code points, repeats included."""
    return [key for line in (text or b"").split(b"\n") if _long_enough(key := line_key(line), least)]


def line_name(key: bytes) -> bytes:
    """A short key itself, or the SHA-256 digest of a longer one."""
    return key if len(key) < 32 else hashlib.sha256(key).digest()


def _positions(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Two filter positions for each 64-bit hash."""
    size = np.uint64(bits)
    return np.stack([hashes % size, (hashes >> np.uint64(32)) * np.uint64(0x9E3779B1) % size])


def _hashes(keys: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))


def _packed(spots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted bit positions as byte values and the places of these bytes."""
    if not len(spots):
        return np.zeros(0, np.uint8), np.zeros(0, np.int64)
    cells, starts = np.unique((spots >> np.uint64(3)).astype(np.int64), return_index=True)
    return np.bitwise_or.reduceat(np.uint8(1) << (spots & np.uint64(7)).astype(np.uint8), starts), cells


def repeat_filter(docs: DataFrame, least: int, bits: int) -> np.ndarray:
    """The filter of lines seen in more than one document (``id``, ``text`` as binary).

    Only the pieces in which a task set bits are shuffled; a task that merges
    pieces holds its own share of the filter. The result has a fixed size.
    """
    width = _PIECE_BYTES
    schema = "piece int, once binary, again binary"

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, again = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        held: list[np.ndarray] = []
        waiting = 0

        def mark() -> None:
            # A document counts once for each of its lines, so repeats within it don't matter.
            nonlocal waiting
            if held:
                spots, times = np.unique(np.concatenate(held), return_counts=True)
                seen_again, cells = _packed(spots[times > 1])
                again[cells] |= seen_again
                seen, cells = _packed(spots)
                again[cells] |= once[cells] & seen
                once[cells] |= seen
                held.clear()
                waiting = 0

        for batch in batches:
            for text in batch.column(0).to_pylist():
                found = _hashes(list(set(line_keys(text, least))))
                if len(found):
                    held.append(np.unique(_positions(found, bits)))
                    waiting += len(found)
                    if waiting >= _MARKED_AT_ONCE:
                        mark()
        mark()
        pieces = np.flatnonzero(once.reshape(-1, width).any(axis=1)).tolist()
        for at in range(0, len(pieces), 256):
            some = pieces[at : at + 256]
            yield pa.RecordBatch.from_arrays([
                pa.array(some, pa.int32()),
                *[pa.array([x[i * width : (i + 1) * width].tobytes() for i in some], pa.binary()) for x in (once, again)],
            ], ["piece", "once", "again"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for piece, once, again in zip(*[c.to_pylist() for c in batch.columns]):
                if piece not in pairs:
                    pairs[piece] = np.zeros(width, np.uint8), np.zeros(width, np.uint8)
                seen, seen_again = pairs[piece]
                new = np.frombuffer(once, np.uint8)
                seen_again |= seen & new | np.frombuffer(again, np.uint8)  # in both: seen again
                seen |= new
        kept = {piece: again.tobytes() for piece, (_, again) in pairs.items() if again.any()}
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(kept), pa.int32()), pa.array(list(kept.values()), pa.binary())], ["piece", "again"]
        )

    merged = docs.select("text").mapInArrow(build, schema).repartition("piece").mapInArrow(merge, "piece int, again binary")
    whole = np.zeros(bits // 8, np.uint8)
    for row in merged.collect():
        whole[row[0] * width : (row[0] + 1) * width] = np.frombuffer(row[1], np.uint8)
    return whole


def drop_repeated_lines(
    docs: DataFrame, least_chars: int = 10, id_col: str = "doc_id", text_col: str = "text", filter_bits: int = FILTER_BITS
) -> DataFrame:
    """``docs`` with all its columns, where ``text_col`` has only the lines left; see ``stripped`` for the counts.

    A line of at least ``least_chars`` code points that occurs in two or more
    documents loses all its copies except those in the document of smallest id.
    Lines are split at ``\\n``; a null or empty text is one empty line and comes
    out empty. Rows that share an id count as one document. Rows with a null id
    keep all their lines and make no other line drop.
    """
    joined, lost = _with_lost_lines(docs, least_chars, id_col, text_col, filter_bits)
    return joined.select(*[
        stripped(text_col, lost)["text"].alias(text_col) if name == text_col else F.col(f"`{name}`") for name in docs.columns
    ])


def count_repeated_lines(
    docs: DataFrame, least_chars: int = 10, id_col: str = "doc_id", text_col: str = "text", filter_bits: int = FILTER_BITS
) -> DataFrame:
    """``id_col``, ``text`` as ``drop_repeated_lines`` leaves it, ``n_lines`` before and ``n_dropped``."""
    joined, lost = _with_lost_lines(docs.select(id_col, text_col), least_chars, id_col, text_col, filter_bits)
    return joined.select(id_col, stripped(text_col, lost).alias("left")).select(id_col, "left.*")


def _with_lost_lines(docs: DataFrame, least_chars: int, id_col: str, text_col: str, filter_bits: int) -> tuple[DataFrame, str]:
    """``docs`` with a further column, and its name: the names of the lines that each document loses (null if none)."""
    lost_col = "_lost_lines"
    while any(name.lower().startswith(lost_col) for name in docs.columns):
        lost_col = "_" + lost_col
    lost_id = f"{lost_col}_id"
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).where("id is not null")
    kind = known.schema["id"].dataType.simpleString()
    repeated = docs.sparkSession.sparkContext.broadcast(repeat_filter(known, least_chars, filter_bits))

    def suspects(incoming: Iterator[tuple]) -> Iterator[tuple]:
        table = repeated.value
        for doc_id, text in incoming:
            keys = list(set(line_keys(text, least_chars)))
            if keys:
                spots = _positions(_hashes(keys), filter_bits)
                hit = (table[spots >> np.uint64(3)] >> (spots & np.uint64(7)).astype(np.uint8) & 1).all(axis=0)
                for i in np.flatnonzero(hit):
                    yield doc_id, line_name(keys[i])

    found = map_rows(known, suspects, f"id {kind}, line binary")
    first = found.groupBy("line").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    # Written out, so that the join below deals both sides itself and can split a very common line.
    first = reliable_checkpoint(first.select("line", "first"))
    lost = found.join(first, "line").where("id <> first").groupBy(F.col("id").alias(lost_id)).agg(F.collect_set("line").alias(lost_col))
    return docs.join(lost, docs[id_col] == lost[lost_id], "left"), lost_col


def stripped(text_col: str, lost_col: str) -> Column:
    """A struct of the text without its lost lines, how many lines it had and how many it lost."""

    @pandas_udf("text string, n_lines bigint, n_dropped bigint")
    def strip(texts: pd.Series, lost: pd.Series) -> pd.DataFrame:
        rows = []
        for text, keys in zip(texts, lost):
            lines = kept = (text or b"").split(b"\n")
            if keys is not None:
                gone = set(keys)
                kept = [line for line in lines if line_name(line_key(line)) not in gone]
            rows.append((b"\n".join(kept).decode(), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    return strip(F.col(text_col).cast("binary"), F.col(lost_col))
