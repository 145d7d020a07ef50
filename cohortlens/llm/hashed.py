"""Hashed byte n-grams of whole texts, and logistic models over them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_MIXERS = (0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35, 0x27D4EB2F)
_BYTES_AT_ONCE = 1 << 20
_ID_BUCKETS = 64


def ngram_counts(data: bytes, sizes: tuple[int, ...], width: int) -> np.ndarray:
    """How often each of ``width`` (a power of two) buckets is hit by the byte n-grams of ``sizes`` (up to 4)."""
    counts = np.zeros(width, np.int64)
    shift = np.uint32(32 - width.bit_length() + 1)
    for start in range(0, len(data), _BYTES_AT_ONCE):
        values = np.frombuffer(data, np.uint8, min(len(data) - start, _BYTES_AT_ONCE + max(sizes) - 1), start)
        values = values.astype(np.uint32)
        gram = np.zeros(len(values), np.uint32)
        for size in range(1, max(sizes) + 1):
            own = len(values) - size + 1
            if own <= 0:
                break
            gram = (gram[:own] << np.uint32(8)) | values[size - 1 :]
            if size in sizes:
                mixed = (gram[:_BYTES_AT_ONCE] ^ np.uint32(size * 0x01000193)) * np.uint32(_MIXERS[size - 1])
                counts += np.bincount(mixed >> shift, minlength=width)
    return counts


def unit_root(counts: np.ndarray) -> np.ndarray:
    """Square roots of the shares: a vector of length one that long texts do not dominate."""
    total = counts.sum()
    return np.sqrt(counts / total, dtype=np.float64).astype(np.float32) if total else counts.astype(np.float32)


def sampled(rows: DataFrame, value_col: str, id_col: str, rows_per_value: int) -> DataFrame:
    """At most ``rows_per_value`` rows for each value, the same ones for the same ids.

    No value's rows are gathered whole: ids are dealt into buckets, and each
    bucket's ranks are cut before those of the value. The last ranking so gets a
    bounded number of ids, however many rows and partitions there are.
    """
    def first(among: DataFrame, *group: str) -> DataFrame:
        order = Window.partitionBy(*group).orderBy(F.xxhash64(id_col), id_col)
        ranked = among.withColumn("_rank", F.row_number().over(order))
        return ranked.where(F.col("_rank") <= rows_per_value).drop("_rank")

    dealt = rows.withColumn("_bucket", F.pmod(F.xxhash64(id_col), F.lit(_ID_BUCKETS)))
    return first(first(dealt, value_col, "_bucket").drop("_bucket"), value_col)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def minimise(slope, start: np.ndarray, turns: int, step: float) -> np.ndarray:
    """Accelerated gradient descent on a smooth convex loss; ``slope`` gives its gradient."""
    at = ahead = start
    for turn in range(turns):
        new = ahead - step * slope(ahead)
        at, ahead = new, new + turn / (turn + 3) * (new - at)
    return at
