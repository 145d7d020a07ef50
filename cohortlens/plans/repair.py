"""Bring typed sheet values to one spelling before the table is prepared.

Preparation accepts code values only as listed, so ``yes`` or ``10 - 15k`` would
be lost. Repairing works on the distinct texts of each column, which are few
beside the rows; only texts that change are joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.text import meaning, same_text
from cohortlens.operators.joins import join_lookup
from cohortlens.plans.ingest import ingested_rows
from cohortlens.schema import BUDGET_MIDPOINTS, LEVEL_CODES, PHASE_NUMBERS, YES_NO_CODES
from cohortlens.session import new_run_dir

_YES_NO = {**{value: value for value in YES_NO_CODES}, "Y": "Yes", "N": "No"}
# Columns with listed values, and what stands for each value.
CODED = {
    "Budget": {value: value for value in BUDGET_MIDPOINTS},
    "Budget_Level": {value: value for value in LEVEL_CODES},
    "Academic_Level": {value: value for value in LEVEL_CODES},
    "Political_Phase": {value: value for value in PHASE_NUMBERS},
    "Researched": _YES_NO,
    "Continuation": _YES_NO,
}
# Columns whose most frequent spelling is taken.
FREE = ["Country", "Course", "Institution"]

_SPACE = r"[\s\x1c-\x1f\x85\p{Z}]+"


def listed_value(column: str, typed: str) -> Column:
    """The text of ``typed``, or the value of the coded ``column`` that it stands for.

    The values are plain ASCII, whose other Unicode forms are all undone by lower case.
    """
    values = F.create_map(*[F.lit(x) for means, value in CODED[column].items() for x in (same_text(means), value)])
    return F.coalesce(F.try_element_at(values, F.lower(F.regexp_replace(typed, _SPACE, ""))), typed)


def changed_texts(rows: DataFrame) -> DataFrame:
    """``(column_name, typed, repaired, rows)`` for each distinct text that gets another form."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("typed")) for c in [*CODED, *FREE]])
    typed = rows.select(F.explode(cells).alias("c")).select("c.*").where("typed is not null")
    texts = typed.groupBy("column_name", "typed").agg(F.count(F.lit(1)).alias("rows")).select(
        "*", F.coalesce(meaning("typed"), F.lit("")).alias("meant"),
        F.regexp_replace("typed", f"^{_SPACE}|{_SPACE}$", "").alias("trimmed"),
    )
    free = F.col("column_name").isin(FREE)
    spellings = texts.where(free).groupBy("column_name", "meant", "trimmed").agg(F.sum("rows").alias("n"))
    # The most frequent spelling; of equally frequent ones the first.
    usual = spellings.groupBy("column_name", "meant").agg(F.min(F.struct(-F.col("n"), "trimmed"))["trimmed"].alias("usual"))
    repaired = F.coalesce("usual", *[F.when(F.col("column_name") == c, listed_value(c, "typed")) for c in CODED])
    found = texts.join(usual, ["column_name", "meant"], "left").select("column_name", "typed", repaired.alias("repaired"), "rows")
    return found.where("repaired <> typed")


def repair_rows(rows: DataFrame, changes: DataFrame) -> DataFrame:
    """``rows`` with every text that ``changes`` lists in its new form."""
    rows = rows.withColumns({column: listed_value(column, column) for column in CODED})
    for column in FREE:
        forms = changes.where(F.col("column_name") == column).select(F.col("typed").alias(column), "repaired")
        rows = join_lookup(rows, forms, column, "left").select(*[
            F.coalesce("repaired", c).alias(c) if c == column else F.col(c) for c in rows.columns
        ])
    return rows


def repair_intake_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ingested row with its texts in one spelling.

    Texts that differ only in case, white space or Unicode form mean the same. Code
    columns take the listed value, names of countries, courses and institutions the
    most frequent spelling. Writes the rows as ``repaired`` and each changed text,
    with its new form and number of rows, as ``changes``.
    """
    folder = new_run_dir(spark, "repair_intake_values")
    rows = ingested_rows(spark, data_dir)
    changed_texts(rows).write.parquet(f"{folder}/changes")
    repair_rows(rows, spark.read.parquet(f"{folder}/changes")).write.parquet(f"{folder}/repaired")
    return spark.read.parquet(f"{folder}/repaired")
