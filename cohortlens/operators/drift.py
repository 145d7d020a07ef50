"""Two-sample Kolmogorov-Smirnov drift tests of each cohort against a baseline.

D is the largest gap between two empirical distribution functions over every
value of the whole table. Values are first counted per (column, value) with
one count column per cohort (a pivot over the fixed cohort list), so the
running sums walk distinct values, not rows: the number of distinct values of
a profiled column (GPA to two decimals, day counts, a handful of codes) stays
bounded however many rows arrive. ``approx_statistic`` covers columns whose
distinct values do not.

D is carried as an integer numerator ``max |cum_c * m - cum_b * n|`` over
``n * m`` (in decimal arithmetic, so it cannot overflow), which makes the
exact p-value's boundary test exact.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import cloudpickle
from pyspark.ml.feature import Bucketizer
from pyspark.sql.functions import pandas_udf

# Ship this module's Python helpers to executors by value, so workers need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EXACT_LIMIT = 10_000
_DEC = "decimal(38,0)"


def _cohort_col(i: int) -> str:
    return f"_c{i}"


def _long(df: DataFrame, group: str, columns: list[str]) -> DataFrame:
    return df.select(
        group,
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns
        ])).alias("_kv"),
    ).select(group, "_kv.column_name", "_kv.value").where(F.col("value").isNotNull())


def _gap_table(counts: DataFrame, cohorts: list[str], baseline: str) -> DataFrame:
    """From per-(column, bucket) cohort counts, the KS numerator per cohort and column.

    ``counts`` has ``column_name``, an ordering column ``pos`` and one count
    column per cohort. The running sums are over the distinct positions of a
    column, in order.
    """
    n_c = len(cohorts)
    cols = [_cohort_col(i) for i in range(n_c)]
    total = sum((F.col(c) for c in cols), F.lit(0).cast("long"))
    upto = Window.partitionBy("column_name").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("column_name")
    counts = counts.withColumn("_all", total)
    sums = counts.select(
        "column_name",
        F.sum("_all").over(upto).alias("_cum_all"),
        F.sum("_all").over(whole).alias("_m_all"),
        *[F.sum(c).over(upto).alias(f"_cum{c}") for c in cols],
        *[F.sum(c).over(whole).alias(f"_n{c}") for c in cols],
    )
    long = sums.select(
        "column_name", "_cum_all", "_m_all",
        F.explode(F.array(*[
            F.struct(
                F.lit(i).alias("_i"), F.col(f"_cum{c}").alias("cum"), F.col(f"_n{c}").alias("n")
            ) for i, c in enumerate(cols)
        ])).alias("_x"),
    ).select("column_name", "_cum_all", "_m_all", "_x.*")
    if baseline == "all":
        cum_b, m = F.col("_cum_all"), F.col("_m_all")
    elif baseline == "rest":
        cum_b, m = F.col("_cum_all") - F.col("cum"), F.col("_m_all") - F.col("n")
    else:
        raise ValueError(f"baseline must be 'all' or 'rest', not {baseline!r}")
    gap = F.abs(F.col("cum").cast(_DEC) * m.cast(_DEC) - cum_b.cast(_DEC) * F.col("n").cast(_DEC))
    per = long.groupBy("column_name", "_i").agg(
        F.max("n").alias("n"), F.max(m).alias("m"), F.max(gap).alias("k")
    )
    names = F.element_at(F.array(*[F.lit(c) for c in cohorts]), F.col("_i") + 1)
    return per.select(names.alias("Dataset_Type"), "column_name", "n", "m", "k")


def _finish(per: DataFrame) -> DataFrame:
    n, m = F.col("n").cast("long"), F.col("m").cast("long")
    stat = F.when((n > 0) & (m > 0), F.col("k").cast("double") / (n.cast("double") * m.cast("double")))
    return per.select("Dataset_Type", "column_name", n.alias("n"), m.alias("m"), "k", stat.alias("statistic"))


def ks_numerators(df: DataFrame, group: str, columns: list[str], cohorts: list[str], baseline: str = "all") -> DataFrame:
    """``(Dataset_Type, column_name, n, m, k, statistic)`` with exact D = k / (n m)."""
    long = _long(df, group, columns)
    counts = (
        long.groupBy("column_name", F.col("value").alias("pos"))
        .pivot(group, cohorts)
        .agg(F.count(F.lit(1)))
    )
    counts = counts.select(
        "column_name", "pos", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(_cohort_col(i)) for i, c in enumerate(cohorts)]
    )
    return _finish(_gap_table(counts, cohorts, baseline))


def ks_statistic(df: DataFrame, group: str, columns: list[str], cohorts: list[str], baseline: str = "all") -> DataFrame:
    return ks_numerators(df, group, columns, cohorts, baseline).drop("k")


def approx_statistic(
    df: DataFrame, group: str, columns: list[str], cohorts: list[str], grid: int = 1000, accuracy: int = 100_000
) -> DataFrame:
    """D evaluated only at about ``grid`` quantiles of the whole table.

    Between two neighbouring grid points the whole table holds at most about
    ``1/grid + 2/accuracy`` of its values, which bounds how far the true D can
    exceed the value found at the grid (and it can never be below it). Each
    value is placed on its column's grid by a binary search in the JVM
    (``Bucketizer``); the count table then has at most ``grid`` rows per
    column and cohort. The cut points (``grid`` doubles per column) are the
    only thing brought to the driver.
    """
    long = _long(df, group, columns)
    probs = F.array(*[F.lit(i / grid) for i in range(1, grid)] + [F.lit(1.0)])
    cut_rows = long.groupBy("column_name").agg(
        F.array_sort(F.array_distinct(F.percentile_approx("value", probs, accuracy))).alias("_cuts")
    ).collect()
    cuts = {r["column_name"]: r["_cuts"] for r in cut_rows}
    present = [c for c in columns if cuts.get(c)]
    wide = df.select(group, *[F.col(c).cast("double").alias(c) for c in present])
    # Right-closed cells (c_{k-1}, c_k] become left-closed ones on the negated value.
    wide = wide.select(group, *[F.coalesce(-F.col(c), F.lit(float("nan"))).alias(f"_neg_{c}") for c in present],
                       *present)
    splits = [[-math.inf] + sorted(-x for x in cuts[c]) + [math.inf] for c in present]
    if present:
        wide = Bucketizer(
            splitsArray=splits, inputCols=[f"_neg_{c}" for c in present],
            outputCols=[f"_b_{c}" for c in present], handleInvalid="keep",
        ).transform(wide)
    placed = wide.select(
        group,
        F.explode(F.array(*[
            F.struct(
                F.lit(c).alias("column_name"), F.col(c).alias("value"),
                (F.lit(float(len(cuts[c]))) - F.col(f"_b_{c}")).cast("int").alias("pos"),
            ) for c in present
        ])).alias("_kv"),
    ).select(group, "_kv.*").where(F.col("value").isNotNull())
    counts = placed.groupBy("column_name", "pos").pivot(group, cohorts).agg(F.count(F.lit(1)))
    counts = counts.select(
        "column_name", "pos", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(_cohort_col(i)) for i, c in enumerate(cohorts)]
    )
    return _finish(_gap_table(counts, cohorts, "all")).drop("k")


def month_numerators(df: DataFrame, group: str, year: str, month: str, columns: list[str]) -> DataFrame:
    """``(group, year, month, column_name, n, m, k, statistic)``: each month against the calendar month before.

    Each month's value counts are its own sample and the next month's baseline,
    so one pass over the rows serves both. Months without rows are left out.
    """
    index = (F.col(year) * 12 + F.col(month) - 1).alias("_month")
    long = df.where(F.col(year).isNotNull() & F.col(month).isNotNull()).select(
        group, index, F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns
        ])).alias("_kv"),
    ).select(group, "_month", "_kv.*")
    # A month with nulls only keeps a row, with a count of 0.
    counts = long.groupBy(group, "_month", "column_name", "value").agg(F.count("value").alias("_count"))
    none = F.lit(0).cast("long")
    roles = F.array(
        F.struct(F.col("_month").alias("_month"), F.col("_count").alias("n"), none.alias("m"), F.lit(True).alias("own")),
        F.struct((F.col("_month") + 1).alias("_month"), none.alias("n"), F.col("_count").alias("m"), F.lit(False).alias("own")),
    )
    both = counts.select(group, "column_name", "value", F.explode(roles).alias("_r")).select(group, "column_name", "value", "_r.*")
    sample = [group, "_month", "column_name"]
    merged = both.groupBy(*sample, "value").agg(F.sum("n").alias("n"), F.sum("m").alias("m"), F.max("own").alias("own"))
    upto = Window.partitionBy(*sample).orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*sample)
    sums = merged.select(
        *sample, "own", F.sum("n").over(upto).alias("_cum_n"), F.sum("m").over(upto).alias("_cum_m"),
        F.sum("n").over(whole).alias("n"), F.sum("m").over(whole).alias("m"),
    )
    gap = F.abs(F.col("_cum_n").cast(_DEC) * F.col("m").cast(_DEC) - F.col("_cum_m").cast(_DEC) * F.col("n").cast(_DEC))
    per = sums.groupBy(*sample, "n", "m").agg(F.max(gap).alias("k"), F.max("own").alias("own")).where("own")
    stat = F.when((F.col("n") > 0) & (F.col("m") > 0), F.col("k").cast("double") / (F.col("n").cast("double") * F.col("m")))
    return per.select(
        group, F.floor(F.col("_month") / 12).cast("int").alias(year), (F.col("_month") % 12 + 1).cast("int").alias(month),
        "column_name", "n", "m", "k", stat.alias("statistic"),
    )


# ---------------------------------------------------------------- p-values

def exact_p_value(n: int, m: int, k: int) -> float:
    """Share of monotone lattice paths (0,0)->(n,m) reaching |i*m - j*n| >= k.

    Walks the anti-diagonals of the lattice with the probability of a uniform
    random path, and accumulates the mass that first touches the boundary.
    """
    if n <= 0 or m <= 0:
        return float("nan")
    if k <= 0:
        return 1.0
    total = n + m
    i_idx = np.arange(n + 1, dtype=np.int64)
    prob = np.zeros(n + 1)
    prob[0] = 1.0
    hit = 0.0
    for step in range(1, total + 1):
        remaining = total - step + 1
        j_idx = step - i_idx
        from_i = np.zeros(n + 1)
        from_i[1:] = prob[:-1] * (n - i_idx[:-1]) / remaining
        from_j = prob * np.maximum(m - (j_idx - 1), 0) / remaining
        new = from_i + from_j
        valid = (j_idx >= 0) & (j_idx <= m)
        new[~valid] = 0.0
        outside = valid & (np.abs(i_idx * m - j_idx * n) >= k)
        hit += new[outside].sum()
        new[outside] = 0.0
        prob = new
    return float(min(1.0, max(0.0, hit)))


def series_p_value(n: int, m: int, d: float) -> float:
    """Two-sided limiting distribution, clamped to [0, 1]; 1 when z < 0.2."""
    z = d * math.sqrt(n * m / (n + m))
    if z < 0.2:
        return 1.0
    s = 0.0
    for j in range(1, 101):
        term = math.exp(-2.0 * j * j * z * z)
        s += term if j % 2 else -term
        if term < 1e-18:
            break
    return min(1.0, max(0.0, 2.0 * s))


def p_value(n: int, m: int, k: float) -> float | None:
    """``k`` is the distance times n times m: exact while both samples are small, else a double."""
    if n is None or m is None or n <= 0 or m <= 0 or k is None:
        return None
    if n <= EXACT_LIMIT and m <= EXACT_LIMIT:
        return exact_p_value(int(n), int(m), int(k))
    return series_p_value(int(n), int(m), float(k) / (float(n) * float(m)))


@pandas_udf(T.DoubleType())
def ks_p_value(n: pd.Series, m: pd.Series, k: pd.Series) -> pd.Series:
    """Per-row p-value; the work per row is bounded by EXACT_LIMIT squared."""
    out = [
        p_value(None if pd.isna(a) else int(a), None if pd.isna(b) else int(b), None if pd.isna(c) else float(c))
        for a, b, c in zip(n, m, k)
    ]
    return pd.Series(out, dtype="float64")


def drift_verdict(numerators: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Add ``p_value`` and ``verdict`` ('Similar' if p > alpha, else 'Different')."""
    p = ks_p_value(F.col("n"), F.col("m"), F.col("k").cast("double"))
    out = numerators.withColumn("p_value", F.when((F.col("n") > 0) & (F.col("m") > 0), p))
    verdict = F.when(F.col("p_value").isNull(), F.lit(None).cast("string")).when(
        F.col("p_value") > alpha, F.lit("Similar")
    ).otherwise(F.lit("Different"))
    return out.withColumn("verdict", verdict).drop("k")
