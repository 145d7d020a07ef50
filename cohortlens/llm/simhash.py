"""SimHash near-duplicate groups with a Gray-order hierarchical index.

Texts become 64-bit fingerprints. Equal fingerprints are merged first. Two
fingerprints at most ``max_bits`` apart agree on enough whole bit blocks to
meet in one bucket for some choice of blocks, so buckets find every link. In a
bucket the fingerprints are sorted by Gray rank, which puts similar ones side
by side. Runs of them form the nodes of a tree; a node keeps the bits that all
its members share and its parent does not have yet. A search adds up
differences on the way down and drops a whole group once they exceed the limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.arrow import map_rows
from cohortlens.llm.components import join_labels
from cohortlens.operators.components import connected_components
from cohortlens.session import reliable_checkpoint

BITS = 64
#: Fingerprints wanted in an average bucket at most; more blocks are matched at once beyond it.
BUCKET_ROWS = 2048
#: A bucket with more rows is dealt to several tasks as pairs of parts.
PART_ROWS = 32768
_FAN = 16
_COMPARED_AT_ONCE = 4_000_000
_HASHED_AT_ONCE = 1 << 17


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of the text's word shingles as an unsigned 64-bit number; 0 without words.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A bit
    is set when more than half of the shingles' XXH64 hashes (seed 42) have it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    count = max(1, len(words) - shingle_words + 1)
    spans = zip(starts[:count].tolist(), (ends[-count:] - 1).tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans), np.uint64, count)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, count, _HASHED_AT_ONCE):
        some = hashes[at : at + _HASHED_AT_ONCE].view(np.uint8)
        lanes = np.unpackbits(some, bitorder="little").view(np.uint64).reshape(-1, 8)
        # Eight bits are counted at once, one to a byte, for as long as no byte can overflow.
        sums = np.add.reduceat(lanes, np.arange(0, len(lanes), 255), axis=0)
        ones += sums.view(np.uint8).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def gray_order(values: np.ndarray) -> np.ndarray:
    """Positions that sort ``values`` by their rank in the Gray code."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return np.argsort(rank, kind="stable")


def _tree(values: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Levels from the leaves up: the bits new at each node, and their pattern."""
    ands = ors = values
    shared = [np.full(len(values), ~np.uint64(0))]
    patterns = [values]
    while len(ands) > _FAN:
        cuts = np.arange(0, len(ands), _FAN)
        ands, ors = np.bitwise_and.reduceat(ands, cuts), np.bitwise_or.reduceat(ors, cuts)
        shared.append(~(ands ^ ors))
        patterns.append(ands)
    own = [
        mask & ~shared[level + 1][np.arange(len(mask)) // _FAN] if level + 1 < len(shared) else mask
        for level, mask in enumerate(shared)
    ]
    return list(zip(own, patterns))


def linked_groups(values: np.ndarray, max_bits: int) -> np.ndarray:
    """For distinct fingerprints, the position of one member that stands for each one's group of links.

    A node whose members are all in the query's group already is dropped too, so
    a dense group of near copies is not compared pair by pair.
    """
    order = gray_order(values)
    ranked = values[order]
    tree = _tree(ranked)
    top = len(tree[-1][0])
    labels = np.arange(len(values))
    start, step, most = 0, _FAN, max(1, _COMPARED_AT_ONCE // len(values))
    while start < len(values):
        queries = np.arange(start, min(start + step, len(values)))
        start, step = start + step, min(2 * step, most)
        low, high = [labels], [labels]
        for own, _ in tree[1:]:
            cuts = np.arange(0, len(low[-1]), _FAN)
            low.append(np.minimum.reduceat(low[-1], cuts))
            high.append(np.maximum.reduceat(high[-1], cuts))
        query, node = np.repeat(queries, top), np.tile(np.arange(top), len(queries))
        apart = np.zeros(len(query), np.uint8)
        for level in range(len(tree) - 1, -1, -1):
            group = labels[query]
            new = ((node + 1) * _FAN**level > query) & ((low[level][node] != group) | (high[level][node] != group))
            query, node, apart = query[new], node[new], apart[new]
            own, pattern = tree[level]
            apart = apart + np.bitwise_count((ranked[query] ^ pattern[node]) & own[node])
            near = apart <= max_bits
            query, node, apart = query[near], node[near], apart[near]
            if level:
                node = (node[:, None] * _FAN + np.arange(_FAN)).ravel()
                query, apart = np.repeat(query, _FAN), np.repeat(apart, _FAN)
                real = node < len(tree[level - 1][0])
                query, node, apart = query[real], node[real], apart[real]
        labels = join_labels(labels, query, node)
    groups = np.empty(len(values), np.int64)
    groups[order] = order[labels]
    return groups


def bit_blocks(max_bits: int, matched: int) -> list[int]:
    """Masks of every choice of ``matched`` among ``max_bits + matched`` blocks of the 64 bits."""
    cuts = [round(i * BITS / (max_bits + matched)) for i in range(max_bits + matched + 1)]
    blocks = [((1 << (b - a)) - 1) << a for a, b in zip(cuts, cuts[1:])]
    return [sum(chosen) for chosen in combinations(blocks, matched)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def near_links(classes: DataFrame, max_bits: int, rows: int) -> DataFrame:
    """``(left, right)`` links that connect the same ids as all pairs within ``max_bits`` do.

    ``classes`` has one row per distinct fingerprint: ``id`` and ``print``.
    ``rows`` is about how many; it only sets how selective a bucket is.
    """
    matched = 1
    while rows >> (BITS * matched // (max_bits + matched)) > BUCKET_ROWS and max_bits + matched < BITS:
        matched += 1
    keys = F.array(*[
        F.struct(F.lit(i).alias("choice"), F.col("print").bitwiseAND(F.lit(_signed(mask))).alias("bits"))
        for i, mask in enumerate(bit_blocks(max_bits, matched))
    ])
    dealt = classes.select("id", "print", F.explode(keys).alias("key")).select("id", "print", "key.choice", "key.bits")
    # A crowded bucket is cut in parts; every two parts meet in a task of their own.
    crowded = dealt.groupBy("choice", "bits").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > PART_ROWS)
    parts = F.coalesce(F.ceil(F.col("n") / PART_ROWS), F.lit(1)).cast("int")
    mine = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    cells = (
        dealt.join(crowded, ["choice", "bits"], "left").withColumn("parts", parts).withColumn("mine", mine)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("id", "print", F.xxhash64(
            "choice", "bits", F.least("mine", "other"), F.greatest("mine", "other")).alias("cell"))
    )
    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(
        lambda batches: _links(batches, max_bits), "left bigint, right bigint"
    )


def _links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links of each cell; rows arrive sorted by cell. A hash clash of two cells only adds comparisons."""
    held: list[np.ndarray] = []

    def finish(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        cuts = np.flatnonzero(np.diff(rows[2])) + 1
        for ids, prints, _ in np.split(rows, cuts, axis=1):
            if len(ids) > 1:
                prints, first = np.unique(prints.view(np.uint64), return_index=True)
                ids = ids[first]
                labels = linked_groups(prints, max_bits)
                moved = np.flatnonzero(labels != np.arange(len(labels)))
                if len(moved):
                    yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[labels[moved]])], ["left", "right"])

    for batch in batches:
        rows = np.stack([batch.column(i).to_numpy() for i in range(3)])
        if held and held[-1][2, -1] != rows[2, 0]:
            yield from finish(np.concatenate(held, axis=1))
            held = []
        last = np.searchsorted(rows[2], rows[2, -1]) if len(rows[2]) else 0
        if last:
            yield from finish(np.concatenate([*held, rows[:, :last]], axis=1))
            held = []
        held.append(rows[:, last:])
    if held:
        yield from finish(np.concatenate(held, axis=1))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``id_col``, ``fingerprint`` (16 hex digits), ``component_id``.

    ``component_id`` is the smallest id reachable over links of at most
    ``max_bits`` differing bits, the document's own id included. Null, empty and
    blank texts have fingerprint zero and link like any other. Repeated rows each
    get their row. Rows with a null id form no links; they take the component of
    an equal fingerprint, or null. Other columns are left out. Ids are integers.
    """

    def rows(incoming: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in incoming:
            yield doc_id, _signed(fingerprint(text, shingle_words))

    source = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    prints = reliable_checkpoint(map_rows(source, rows, "id bigint, print bigint"))
    classes = reliable_checkpoint(prints.where("id is not null").groupBy("print").agg(F.min("id").alias("id")))
    links = near_links(classes.select("id", "print"), max_bits, classes.count())
    found = connected_components(links)
    groups = classes.join(found, classes["id"] == found["node"], "left").select(
        "print", F.coalesce("component", "id").alias("component_id")
    )
    hexed = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return prints.join(groups, "print", "left").select(
        F.col("id").alias(id_col), hexed.alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with only the document of smallest id of each near-duplicate group, all columns kept.

    Rows that share an id count as one document and stay or go together; rows
    with a null id stay.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits, id_col, text_col)
    dropped = groups.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("_dropped")).distinct()
    return docs.join(dropped, docs[id_col] == dropped["_dropped"], "left_anti")
