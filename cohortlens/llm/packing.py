"""Pack token sequences by power-of-two decomposition.

A document's ids are cut into pieces whose lengths are powers of two: as many of
the longest length as fit, then the binary digits of the rest. Each piece is a
sequence of its own, so no sequence crosses documents and none needs padding.
Batches are formed from pieces of equal length, so pieces are returned grouped by
length; ``write_length_buckets`` also stores each length in a folder of its own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

from cohortlens.llm.byte_bpe import SPLIT_PATTERN, parse_ranks

_CHARS_AT_ONCE = 1 << 20


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Powers of two that sum to ``tokens``, largest first, none above ``longest``."""
    whole, rest = divmod(tokens, longest)
    return [longest] * whole + [1 << i for i in range(rest.bit_length() - 1, -1, -1) if rest >> i & 1]


def pack_documents(
    docs: DataFrame, rank_file: bytes, end_id: int = 1, longest: int = 2048,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """One row per piece: ``id_col``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``ids``.

    ``rank_file`` is a vocabulary as ``byte_bpe.read_ranks`` returns it, and
    ``longest`` a power of two. Every text is encoded whole, without special
    tokens, and ``end_id`` is added; a null or empty text has that id alone.
    ``ids_crc32`` is of the piece's ids as little-endian unsigned 32-bit numbers.
    Each piece is one whole sequence. Every row of ``docs`` is packed, also with
    repeated or null ids. Other columns are left out.

    Pieces are gathered by length: each partition holds one length or a few, one
    after another. Adaptive execution splits a length too large for one task.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    source = docs.select(id_col, text_col)
    schema = _parse_datatype_string(
        f"`{id_col}` {source.schema[id_col].dataType.simpleString()}, start bigint, length bigint, ids_crc32 bigint, "
        "doc_tokens bigint, ids array<int>"
    )
    arrow = to_arrow_schema(schema)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=parse_ranks(rank_file), special_tokens={}
        )
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            doc_ids = batch.column(0)
            at = 0
            while at < len(texts):
                end, chars = at, 0
                while end < len(texts) and (end == at or chars + len(texts[end]) <= _CHARS_AT_ONCE):
                    chars += len(texts[end])
                    end += 1
                which, starts, lengths, sums, totals, ids = [], [], [], [], [], []
                for i in range(at, end):
                    tokens = np.array([*tokenizer.encode_ordinary(texts[i]), end_id], "<u4")
                    start = 0
                    for length in piece_lengths(len(tokens), longest):
                        piece = tokens[start : start + length]
                        which.append(i)
                        starts.append(start)
                        lengths.append(length)
                        sums.append(zlib.crc32(piece))
                        totals.append(len(tokens))
                        ids.append(piece.astype(np.int32))
                        start += length
                columns = [doc_ids.take(pa.array(which)), *(pa.array(x, pa.int64()) for x in (starts, lengths, sums, totals))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(ids, pa.list_(pa.int32()))], schema=arrow)
                at = end

    pieces = source.mapInArrow(pack, schema).withColumn("sequence_id", F.monotonically_increasing_id())
    return pieces.hint("rebalance", F.col("length")).sortWithinPartitions("length")


def write_length_buckets(pieces: DataFrame, path: str) -> None:
    """Write sequences as Parquet with a folder for each length, ready to batch without padding."""
    pieces.withColumn("bucket", F.col("length")).write.partitionBy("bucket").parquet(path)
