"""Label-code dictionaries fitted over all cohorts, and their application.

Each coded column maps its distinct raw texts (null as the text ``nan``),
compared exactly, to 0..k-1 in Unicode code-point order. Spark compares
strings by their UTF-8 bytes, which orders them by code point.

The dictionary is built with ``distinct`` (partial aggregation, so a value
held by a third of all rows costs nothing extra) and numbered with the
distributed running-total helper, so a long-tailed column such as Course
never needs one task to hold every value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.joins import join_lookup
from cohortlens.operators.ordering import grouped_running_totals

NULL_TEXT = "nan"


def coded_text(col: str) -> Column:
    """The text a value is coded by: the raw text, or ``nan`` for null."""
    return F.coalesce(F.col(col), F.lit(NULL_TEXT))


def fit_codes(df: DataFrame, columns: list[str]) -> DataFrame:
    """Dictionary ``(column_name, value, code)`` for ``columns`` of ``df``."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), coded_text(c).alias("value")) for c in columns
    ]))
    distinct = df.select(pairs.alias("kv")).select("kv.column_name", "kv.value").distinct()
    numbered = grouped_running_totals(
        distinct.withColumn("_one", F.lit(1)),
        ["column_name"],
        [F.col("value")],
        {"code": "_one"},
    )
    return numbered.select("column_name", "value", F.col("code").cast("int").alias("code"))


def apply_codes(df: DataFrame, codes: DataFrame, columns: list[str], max_rows: int | None = None) -> DataFrame:
    """Replace each of ``columns`` by its code; codes are never null.

    ``max_rows`` is a known bound on the dictionary (for instance its counted
    size once materialised); small dictionaries are then broadcast.
    """
    out = df
    for c in columns:
        lookup = codes.where(F.col("column_name") == c).select(
            F.col("value").alias(f"_text_{c}"), F.col("code").alias(f"_code_{c}")
        )
        out = join_lookup(out.withColumn(f"_text_{c}", coded_text(c)), lookup, f"_text_{c}", "left", max_rows)
        out = out.withColumn(c, F.col(f"_code_{c}")).drop(f"_text_{c}", f"_code_{c}")
    return out
