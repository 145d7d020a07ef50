"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.session import reliable_checkpoint


def connected_components(links: DataFrame, left: str = "left", right: str = "right") -> DataFrame:
    """``(node, component)`` for every node of ``links``; component is its smallest reachable node.

    Nodes are of any type that has an order. Alternates two local rewirings until nothing changes: every node hands its
    larger neighbours, then its smaller ones, to its smallest neighbour. The
    link table never grows, minima are combined before each shuffle, and no
    node's neighbours are gathered in one place, so a hub is only a skewed join
    key. Each turn is written to the checkpoint folder, so a lost executor costs
    at most one turn. Null ends and self-links are ignored.
    """
    ends = links.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a <> b")
    pairs = reliable_checkpoint(ends.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct())
    seen = None
    while True:
        mark = pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if mark == seen or not mark[0]:
            return pairs.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("component")).unionByName(
                pairs.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
            )
        seen = mark
        both = pairs.unionByName(pairs.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        least = both.groupBy("hi").agg(F.min("lo").alias("m")).select("hi", F.least("hi", "m").alias("m"))
        large = both.join(least, "hi").where("lo > hi").select(F.col("lo").alias("hi"), F.col("m").alias("lo")).distinct()
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(least, "hi").where("lo <> m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        pairs = reliable_checkpoint(small.unionByName(least.withColumnRenamed("m", "lo")).distinct())
