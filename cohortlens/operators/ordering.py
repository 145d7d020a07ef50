"""Global order without a single task: running totals and ranks at scale.

An unpartitioned window moves every row to one task. The helpers here split
the global order into contiguous ranges instead:

1. each row gets a bucket that is an order-preserving function of the sort key
   (a range partition id, or a prefix of a uniform hash);
2. bucket totals form a small table whose running sums give bucket offsets;
3. offsets are broadcast back and added to a window partitioned by bucket.

Range partition ids are materialised with a reliable checkpoint before they
are read twice, so a recomputed stage can never see different boundaries.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.joins import join_lookup
from cohortlens.session import reliable_checkpoint

_BUCKET = "_range_bucket"


def _default_buckets(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def running_totals(
    df: DataFrame,
    order_by: list[Column],
    values: dict[str, str],
    buckets: int | None = None,
) -> DataFrame:
    """Add, for each ``out -> col`` in ``values``, the sum of ``col`` over all rows
    strictly before this row in the global order ``order_by``.

    ``order_by`` must be a total order (ties are broken arbitrarily otherwise).
    """
    n = buckets or _default_buckets(df)
    ranged = df.repartitionByRange(n, *order_by).withColumn(_BUCKET, F.spark_partition_id())
    ranged = reliable_checkpoint(ranged)

    totals = ranged.groupBy(_BUCKET).agg(*[F.sum(c).alias(f"_bt_{o}") for o, c in values.items()])
    before_bucket = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        _BUCKET,
        *[F.coalesce(F.sum(f"_bt_{o}").over(before_bucket), F.lit(0)).alias(f"_bo_{o}") for o in values],
    )
    within = Window.partitionBy(_BUCKET).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    # ``offsets`` has one row per bucket, a number fixed by ``buckets``: safe to broadcast.
    out = ranged.join(F.broadcast(offsets), _BUCKET)
    for o, c in values.items():
        out = out.withColumn(o, F.col(f"_bo_{o}") + F.coalesce(F.sum(c).over(within), F.lit(0)))
    return out.drop(_BUCKET, *[f"_bo_{o}" for o in values])


def grouped_running_totals(
    df: DataFrame,
    group_cols: list[str],
    order_by: list[Column],
    values: dict[str, str],
    buckets: int | None = None,
    totals: dict[str, str] | None = None,
    following: dict[str, Column] | None = None,
) -> DataFrame:
    """``running_totals`` restarted at each group of ``group_cols``.

    Ranges follow the group key, then ``order_by``. Offsets are kept for each
    range and group, so rows are joined and windowed on both: no task ever holds a
    whole group. The same small table gives ``totals``, ``out -> col`` sums over
    the whole group, and ``following``, aggregates over the group's rows in its
    next range (null in its last).
    """
    n = buckets or _default_buckets(df)
    order = [F.col(c) for c in group_cols] + list(order_by)
    ranged = reliable_checkpoint(df.repartitionByRange(n, *order).withColumn(_BUCKET, F.spark_partition_id()))

    part = [_BUCKET, *group_cols]
    sums = {**values, **(totals or {})}
    parts = ranged.groupBy(*part).agg(
        *[F.sum(c).alias(f"_ps_{o}") for o, c in sums.items()], *[a.alias(f"_pf_{o}") for o, a in (following or {}).items()]
    )
    ranges = Window.partitionBy(*group_cols).orderBy(_BUCKET)
    before, whole = ranges.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(*group_cols)
    offsets = parts.select(
        *part,
        *[F.coalesce(F.sum(f"_ps_{o}").over(before), F.lit(0)).alias(f"_bo_{o}") for o in values],
        *[F.sum(f"_ps_{o}").over(whole).alias(o) for o in totals or {}],
        *[F.lead(f"_pf_{o}").over(ranges).alias(o) for o in following or {}],
    )
    within = Window.partitionBy(*part).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    out = join_lookup(ranged, offsets, part)
    for o, c in values.items():
        out = out.withColumn(o, F.col(f"_bo_{o}") + F.coalesce(F.sum(c).over(within), F.lit(0)))
    if following:
        # Left for the caller, who may look ahead within a range too.
        out = out.withColumnRenamed(_BUCKET, "range")
    return out.drop(_BUCKET, *[f"_bo_{o}" for o in values])


def hash_prefix_length(rows: int, rows_per_bucket: int = 1 << 20) -> int:
    """Hex digits of a uniform hash needed so one bucket holds about ``rows_per_bucket`` rows."""
    if rows <= rows_per_bucket:
        return 1
    return min(5, max(1, math.ceil(math.log(rows / rows_per_bucket, 16))))


def rank_by_hash(
    df: DataFrame,
    group_cols: list[str],
    hash_col: str,
    tiebreak: list[str],
    prefix_len: int,
    max_groups: int,
    out: str = "rank",
) -> DataFrame:
    """1-based rank within ``group_cols`` ordered by ``hash_col`` then ``tiebreak``.

    The first ``prefix_len`` hex digits of the (uniform) hash are an
    order-preserving bucket, so each window holds about ``1/16**prefix_len`` of
    a group. Bucket offsets come from a table of at most
    ``max_groups x 16**prefix_len`` rows.
    """
    bucket = F.substring(F.col(hash_col), 1, prefix_len)
    keyed = df.withColumn("_hb", bucket)
    counts = keyed.groupBy(*group_cols, "_hb").agg(F.count(F.lit(1)).alias("_hn"))
    before = Window.partitionBy(*group_cols).orderBy("_hb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group_cols, "_hb", F.coalesce(F.sum("_hn").over(before), F.lit(0)).alias("_ho"))
    within = Window.partitionBy(*group_cols, "_hb").orderBy(hash_col, *tiebreak)
    return (
        join_lookup(keyed, offsets, [*group_cols, "_hb"], max_rows=max_groups * 16 ** prefix_len)
        .withColumn(out, F.col("_ho") + F.row_number().over(within))
        .drop("_hb", "_ho")
    )
