"""Data-quality and summary aggregates, per cohort.

Every aggregate is one ``groupBy`` with partial (map-side) aggregation, so a
cohort or key holding a third of all rows is reduced inside each task before
anything is shuffled. Several statistics share one pass where they can.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions.codes import round_half_even
from cohortlens.operators.joins import join_lookup


def _long(df: DataFrame, keys: list[str], columns: list[str], value: str = "value") -> DataFrame:
    """Unpivot ``columns`` into ``(column_name, value)`` as doubles, keeping ``keys``."""
    return df.select(
        *keys,
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias(value)) for c in columns
        ])).alias("_kv"),
    ).select(*keys, "_kv.column_name", f"_kv.{value}")


def table_shape(df: DataFrame, group: str, columns: int, total_label: str = "All") -> DataFrame:
    """Rows per group plus a grand-total row; ``columns`` is the reported column count."""
    return (
        df.rollup(group).agg(F.count(F.lit(1)).alias("rows"), F.grouping(group).alias("_g"))
        .select(
            F.when(F.col("_g") == 1, F.lit(total_label)).otherwise(F.col(group)).alias(group),
            "rows",
            F.lit(columns).cast("int").alias("columns"),
        )
    )


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column_name, nulls)`` for each of ``columns``, in one pass."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return wide.selectExpr(f"stack({len(columns)}, {stack}) as (column_name, nulls)").select(
        "column_name", F.col("nulls").cast("long")
    )


def missing_cells(df: DataFrame, group: str, columns: list[str]) -> DataFrame:
    """Null cells over ``columns`` summed per group."""
    per_row = sum((F.col(c).isNull().cast("long") for c in columns), F.lit(0).cast("long"))
    return df.groupBy(group).agg(F.sum(per_row).cast("long").alias("missing_cells"))


def duplicate_rows(df: DataFrame, group: str, columns: list[str]) -> DataFrame:
    """Rows minus distinct rows over ``columns`` per group; nulls equal nulls.

    A row seen k times adds k-1. Grouping on all compared columns keeps
    null-equal semantics (``count(DISTINCT ...)`` would skip null rows), and
    partial aggregation collapses copies before the shuffle. Numbers are written
    into one text first: as columns of their own they take several times its room.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    numbers = [c for c in columns if c != group and isinstance(types[c], T.NumericType)]
    # Adding zero makes -0.0 equal 0.0.
    texts = [F.coalesce((F.col(c) + F.lit(0)).cast("string"), F.lit("")) for c in numbers]
    keys = [group, *[c for c in columns if c != group and c not in numbers], F.concat_ws(",", *texts).alias("_numbers")]
    per_value = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_k"))
    return per_value.groupBy(group).agg(F.sum(F.col("_k") - 1).cast("long").alias("duplicate_rows"))


def quartiles(df: DataFrame, group: str, columns: list[str]) -> DataFrame:
    """Exact interpolated Q1 and Q3 (position (n-1)q) of each column per group.

    Spark's ``percentile`` skips nulls and keeps a count per distinct value, so
    its memory follows the number of distinct values of a group, not its rows.
    """
    return _quartiles(df, group, columns, F.percentile("value", F.array(F.lit(0.25), F.lit(0.75))))


def _quartiles(df: DataFrame, group: str, columns: list[str], quantiles: Column) -> DataFrame:
    return _long(df, [group], columns).groupBy(group, "column_name").agg(
        F.count("value").alias("n"), quantiles.alias("_q")
    ).select(group, "column_name", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"))


def approx_quartiles(df: DataFrame, group: str, columns: list[str], accuracy: int = 10_000) -> DataFrame:
    """Q1 and Q3 from a mergeable quantile sketch: rank error about n / ``accuracy``.

    The sketch has bounded size per group, so cost stays flat however many
    distinct values a cohort holds. The returned values occur in the data.
    """
    return _quartiles(df, group, columns, F.percentile_approx("value", F.array(F.lit(0.25), F.lit(0.75)), accuracy))


def iqr_fences(quarts: DataFrame, k: float = 1.5) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    return quarts.withColumns({"lower": F.col("q1") - F.lit(k) * iqr, "upper": F.col("q3") + F.lit(k) * iqr})


def outlier_counts(df: DataFrame, group: str, columns: list[str], max_groups: int) -> DataFrame:
    """Fences and the number of values strictly outside them; nothing is removed."""
    fences = iqr_fences(quartiles(df, group, columns)).select(group, "column_name", "lower", "upper")
    outside = (F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))
    fenced = join_lookup(_long(df, [group], columns), fences, [group, "column_name"], max_rows=max_groups * len(columns))
    return fenced.groupBy(group, "column_name", "lower", "upper").agg(F.count_if(outside).alias("outliers"))


def outlier_rows(df: DataFrame, group: str, columns: list[str], key: str, max_groups: int) -> DataFrame:
    """One row per (row, column) whose value lies strictly outside its group's fences."""
    fences = iqr_fences(quartiles(df, group, columns)).select(group, "column_name", "lower", "upper")
    long = _long(df, [key, group], columns).where(F.col("value").isNotNull())
    joined = join_lookup(long, fences, [group, "column_name"], max_rows=max_groups * len(columns))
    return joined.where((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))).select(
        key, group, "column_name", "value", "lower", "upper"
    )


def summary_by(df: DataFrame, group: str, key: str, value: str) -> DataFrame:
    """Mean, min, max and count of non-null ``value`` by ``key`` within each group."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(group, key)
        .agg(
            F.avg(value).alias("mean"), F.min(value).alias("min"), F.max(value).alias("max"),
            F.count(value).alias("count"),
        )
    )


def rate_by(df: DataFrame, group: str, key: str, label: str) -> DataFrame:
    """Sum, count and percentage (divide first, round half to even) of ``label`` by ``key``."""
    agg = (
        df.where(F.col(key).isNotNull())
        .groupBy(group, key)
        .agg(F.coalesce(F.sum(label), F.lit(0)).cast("long").alias("continued"), F.count(label).alias("total"))
    )
    share = F.try_divide(F.col("continued").cast("double"), F.col("total").cast("double"))
    return agg.withColumn("rate_pct", round_half_even(share * F.lit(100.0), 2))


def rate_overall(df: DataFrame, group: str, label: str, total_label: str = "All") -> DataFrame:
    """Labelled rows and mean label times 100 per group and over everything."""
    return (
        df.rollup(group)
        .agg(F.count(label).alias("labelled"), (F.avg(label) * F.lit(100.0)).alias("rate_pct"), F.grouping(group).alias("_g"))
        .select(
            F.when(F.col("_g") == 1, F.lit(total_label)).otherwise(F.col(group)).alias(group),
            "labelled", "rate_pct",
        )
    )


def means_by(df: DataFrame, group: str, columns: dict[str, str]) -> DataFrame:
    """Mean of non-null values of each source column per group, as ``{out: source}``."""
    return df.groupBy(group).agg(*[F.avg(src).alias(out) for out, src in columns.items()])


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Frequency of each non-null value per column, with its rank (count desc, value asc)."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("_kv")).select("_kv.*").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    rank = Window.partitionBy("column_name").orderBy(F.desc("count"), F.asc("value"))
    return counts.withColumn("position", F.row_number().over(rank).cast("int"))


def shares(df: DataFrame, column: str) -> DataFrame:
    """Rows and percentage share of each non-null value of ``column``."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return counts.withColumn("share_pct", F.col("rows") / total * F.lit(100.0))

