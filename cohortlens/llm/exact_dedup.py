"""Exact duplicates by deterministic block naming.

Texts are cut into blocks of a fixed size. Blocks that occur more than once are
sorted and get integer names, equal blocks the same one. Then each text's
neighbouring names are taken in pairs, and the pairs are sorted and named
again, until one name is left for each text. Names stand for content, never for
a hash of it, so equal names mean equal texts without exception. A text with a
block or pair that nothing else has is unique and leaves at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.arrow import map_rows
from cohortlens.session import reliable_checkpoint

BLOCK_BYTES = 4096


def normalised(text: str | None) -> bytes:
    """The compared form: UTF-8 with A-Z lower-cased; null is empty."""
    return (text or "").encode().lower()


def _name(parts: DataFrame, content: list[str]) -> DataFrame:
    """Integer names for the contents that occur in more than one row.

    Counting brings equal contents together; each partition then sorts its
    contents and numbers them in that order, in a range of its own. The names are
    written out before use, so they never change.
    """
    repeated = parts.groupBy(*content).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(*content)
    return reliable_checkpoint(repeated.sortWithinPartitions(*content).withColumn("name", F.monotonically_increasing_id()))


def text_names(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``(id, level, name)`` for each document that has an equal; equal texts have equal pairs.

    ``docs`` has ``id`` (unique) and ``text``. ``level`` is the number of pairings
    a text of this length takes, so names of different turns are never compared.
    """

    def cut(incoming: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in incoming:
            data = normalised(text)
            for at in range(0, max(1, len(data)), block_bytes):
                yield doc_id, at // block_bytes, -(-len(data) // block_bytes) or 1, data[at : at + block_bytes]

    kind = docs.schema["id"].dataType.simpleString()
    blocks = map_rows(docs.select("id", "text"), cut, f"id {kind}, place int, parts int, block binary")
    named = blocks.join(_name(blocks, ["block"]), "block").select("id", "place", "parts", "name")
    done, level = None, 0
    while True:
        # Rows of texts that lost a part to uniqueness go; the others are complete.
        named = reliable_checkpoint(named)
        finished = named.where("parts = 1").select("id", F.lit(level).alias("level"), "name")
        done = finished if done is None else done.unionByName(finished)
        rest = named.where("parts > 1")
        if rest.isEmpty():
            return done
        level += 1
        even = F.col("place") % 2 == 0
        pairs = (
            rest.groupBy("id", "parts", F.floor(F.col("place") / 2).cast("int").alias("place"))
            .agg(F.max(F.when(even, F.col("name"))).alias("left"), F.max(F.when(~even, F.col("name"))).alias("right"))
            # Only the last pair of an odd row of names has no right side.
            .where("left is not null and (right is not null or 2 * place + 1 = parts)")
            .withColumn("right", F.coalesce("right", F.lit(-1)))
        )
        named = pairs.join(_name(pairs, ["left", "right"]), ["left", "right"]).select(
            "id", "place", F.ceil(F.col("parts") / 2).cast("int").alias("parts"), "name"
        )


def exact_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when identical after lower-casing A-Z; null counts as empty.
    The largest id of a group stays. ``text_sha256`` is of the normalised text in
    UTF-8 and is only reported, never compared. Ids must be unique and not null:
    rows that repeat an id, or have none, are each returned as a group of their
    id's own. Other columns are left out.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    names = text_names(source.where("id is not null"))
    groups = names.groupBy("level", "name").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("size"))
    groups = reliable_checkpoint(groups.where("size > 1"))
    members = names.join(groups, ["level", "name"]).select(F.col("id").alias("member"), "keep_id", "size").distinct()

    def digest(incoming: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in incoming:
            yield doc_id, hashlib.sha256(normalised(text)).hexdigest()

    digests = map_rows(source, digest, f"id {source.schema['id'].dataType.simpleString()}, text_sha256 string")
    keep = F.coalesce("keep_id", "id")
    return digests.join(members, digests["id"] == members["member"], "left").select(
        F.col("id").alias(id_col), keep.alias("keep_id"), F.coalesce("size", F.lit(1)).cast("bigint").alias("group_size"),
        F.coalesce(keep == F.col("id"), F.lit(True)).alias("kept"), "text_sha256",
    )
