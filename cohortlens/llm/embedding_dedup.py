"""Near-duplicate vectors with int8 tile products and error bounds.

Equal vectors are merged first. The rest of each label is dealt into tiles, and
every two tiles meet in one task. There, unit vectors quantised to int8 are
multiplied tile by tile. Each vector's quantisation error is known exactly, so
the product plus a bound is never below the true cosine. Only pairs whose bound
reaches the threshold are computed again in double precision, which decides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.components import join_labels
from cohortlens.operators.components import connected_components
from cohortlens.session import reliable_checkpoint

#: Vectors in a tile, about; a task holds two tiles.
TILE_ROWS = 4096
_ROWS_AT_ONCE = 512
#: Products of int8 values summed over so many dimensions are exact in float32.
_EXACT_DIMENSIONS = 1024


class _Tile:
    """Unit vectors with their int8 form, its scale, and the norms its error bound needs."""

    def __init__(self, vectors: np.ndarray):
        vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        self.unit = vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
        self.scale = np.abs(self.unit).max(axis=1) / 127
        self.int8 = np.rint(self.unit / self.scale[:, None]).astype(np.int8)
        rounded = self.int8 * self.scale[:, None]
        self.error = np.linalg.norm(self.unit - rounded, axis=1)
        self.norm = np.linalg.norm(rounded, axis=1)


def _possible(a: _Tile, b: _Tile, rows: slice, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs whose cosine may reach the threshold.

    With x = x' + e and y = y' + f, the product xy is x'y' + ey' + xf, which is at
    most x'y' + |e||y'| + |f| for unit x. A hair is added for rounding in double.
    """
    product = np.zeros((len(a.int8[rows]), len(b.int8)))
    for at in range(0, a.int8.shape[1], _EXACT_DIMENSIONS):
        part = slice(at, at + _EXACT_DIMENSIONS)
        product += a.int8[rows, part].astype(np.float32) @ b.int8[:, part].astype(np.float32).T
    product *= a.scale[rows, None]
    product *= b.scale
    product += a.error[rows, None] * b.norm
    product += b.error
    left, right = np.nonzero(product >= threshold - 1e-9)
    return left + rows.start, right


def tile_links(a: np.ndarray, b: np.ndarray | None, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all linked pairs between two tiles, or within one (each pair once)."""
    one = _Tile(a)
    two = one if b is None else _Tile(b)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for start in range(0, len(a), _ROWS_AT_ONCE):
        left, right = _possible(one, two, slice(start, min(len(a), start + _ROWS_AT_ONCE)), threshold)
        if b is None:
            left, right = left[left < right], right[left < right]
        for at in range(0, len(left), 1 << 16):
            i, j = left[at : at + (1 << 16)], right[at : at + (1 << 16)]
            linked = np.einsum("ij,ij->i", one.unit[i], two.unit[j]) >= threshold
            found.append((i[linked], j[linked]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _usable(vector: str) -> str:
    return (
        f"size({vector}) > 0 AND forall({vector}, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
        f" AND exists({vector}, x -> x <> 0)"
    )


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """One row per vector: ``id_col``, ``n_links``, ``component_id``, ``kept``.

    Vectors are compared when their labels are equal and not null and their
    lengths are equal; a link is a cosine of at least ``threshold`` (above zero).
    ``n_links`` counts the other vectors linked directly, ``component_id`` is the
    smallest id reachable, and the vector that has it is kept. Null or zero
    vectors, and those with null or non-finite parts, link with nothing, and so do
    rows with a null id. Repeated rows count as vectors of their own. Other
    columns are left out.
    """
    source = vectors.select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector")
    )
    usable = source.where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL").where(_usable("vector"))
    classes = reliable_checkpoint(
        usable.groupBy("label", "vector").agg(F.min("id").alias("class"), F.count(F.lit(1)).alias("copies"))
    )
    kind = source.schema["id"].dataType.simpleString()

    groups = classes.groupBy("label", F.size("vector").alias("width")).agg(F.count(F.lit(1)).alias("n"))
    tiles = groups.select("label", "width", F.ceil(F.col("n") / TILE_ROWS).cast("int").alias("tiles"))
    mine = F.pmod(F.xxhash64("class"), F.col("tiles")).cast("int")
    cells = (
        classes.withColumn("width", F.size("vector")).join(tiles, ["label", "width"]).withColumn("mine", mine)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select("label", "width", "class", "copies", "vector", "mine",
                F.least("mine", "other").alias("a"), F.greatest("mine", "other").alias("b"))
    )

    def compare(cell: pa.Table) -> pa.Table:
        ids, copies, mine = (cell[name].to_numpy() for name in ("class", "copies", "mine"))
        parts = cell["vector"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(ids), -1)
        first = cell["a"][0].as_py()
        if first == cell["b"][0].as_py():
            left, right = tile_links(parts, None, threshold)
        else:
            one, two = np.flatnonzero(mine == first), np.flatnonzero(mine != first)
            left, right = tile_links(parts[one], parts[two], threshold) if len(one) and len(two) else (one[:0], two[:0])
            left, right = one[left], two[right]
        links = np.bincount(left, copies[right], len(ids)) + np.bincount(right, copies[left], len(ids))
        group = join_labels(np.arange(len(ids)), left, right)
        linked = np.flatnonzero(links)
        return pa.table({"class": ids[linked], "links": links[linked].astype(np.int64), "near": ids[group[linked]]})

    found = reliable_checkpoint(
        cells.groupBy("label", "width", "a", "b").applyInArrow(compare, f"class {kind}, links bigint, near {kind}")
    )
    totals = found.groupBy("class").agg(F.sum("links").alias("links"))
    components = connected_components(found, "class", "near").withColumnRenamed("node", "class")
    known = classes.join(totals, "class", "left").join(components, "class", "left").select(
        "label", "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "class").alias("component_id"),
    )
    linked = usable.join(known, ["label", "vector"]).select("id", "n_links", "component_id")
    alone = source.where(~F.coalesce(
        F.expr(f"id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL AND {_usable('vector')}"), F.lit(False)
    )).select("id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionByName(alone).select(
        F.col("id").alias(id_col), "n_links", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept")
    )
