"""Ingest: tag every sheet row with its workbook's cohort, and check deliveries.

The manifest (``intake_files``) has one row per delivered workbook and grows
with the data, so it is counted before it is joined: up to the limit for
lookups it is broadcast, and the sheet rows stay where they were read. Cohorts
are a fixed five-row table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import validation
from cohortlens.functions.codes import nan_to_null
from cohortlens.operators.joins import join_lookup
from cohortlens.schema import SHEET_COLUMNS
from cohortlens.session import new_run_dir
from cohortlens.sources.tables import read_table, table_path
from cohortlens.sources.workbooks import read_first_sheets

# Bound on the cohorts table, which never grows with the data.
COHORT_LIMIT = 1000

INGESTED_COLUMNS = ["source_order", "cohort", "file_id", "sheet_row", *SHEET_COLUMNS]


def manifest_with_order(files: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Manifest rows with the cohort's stacking order (null for an unknown cohort)."""
    # The cohorts table is fixed (five rows that never grow).
    return join_lookup(files, cohorts.select("cohort", "source_order"), "cohort", "left", max_rows=COHORT_LIMIT)


def tag_rows(rows: DataFrame, files: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Sheet rows of known workbooks with ``cohort``, ``source_order``, ``delivered_at`` and ``path``.

    Rows whose workbook is not in the manifest are dropped; repeats are kept.
    """
    manifest = manifest_with_order(files, cohorts).select(
        "file_id", "cohort", "source_order", "delivered_at", "path"
    )
    return join_lookup(rows, manifest, "file_id", max_rows=files.count())


def ingest(rows: DataFrame, files: DataFrame, cohorts: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Ingested rows: sheet values unchanged except NaN ``Result`` as null."""
    tagged = tag_rows(rows, files, cohorts).withColumn("Result", nan_to_null("Result"))
    return tagged.select(*INGESTED_COLUMNS, *(keep or []))


def ingested_rows(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    return ingest(
        read_table(spark, data_dir, "intake_rows"),
        read_table(spark, data_dir, "intake_files"),
        read_table(spark, data_dir, "cohorts"),
        keep,
    )


def ingest_intake_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every first-sheet row of every delivered workbook, tagged with its cohort."""
    return ingested_rows(spark, data_dir)


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-sheet rows of every delivered .xlsx workbook, tagged with its cohort, from the files' bytes.

    Workbooks are read once and written as two folders: ``readable=true`` with
    the rows, ``readable=false`` with the workbooks that can't be read and why.
    """
    workbooks = spark.read.parquet(table_path(data_dir, "intake_workbooks")).select("file_id", "path", "cohort", "content")
    read = read_first_sheets(workbooks).withColumn("readable", F.col("error").isNull())
    path = new_run_dir(spark, "ingest_workbooks")
    read.write.partitionBy("readable").parquet(path)
    rows = spark.read.schema(read.schema).parquet(path).where("readable")
    return manifest_with_order(rows, read_table(spark, data_dir, "cohorts")).select(*INGESTED_COLUMNS)


def tag_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort label and stacking order of the workbook each sheet row came from."""
    tagged = tag_rows(
        read_table(spark, data_dir, "intake_rows").select("file_id", "sheet_row"),
        read_table(spark, data_dir, "intake_files"),
        read_table(spark, data_dir, "cohorts"),
    )
    return tagged.select("file_id", "sheet_row", F.col("cohort").alias("Dataset_Type"), "source_order")


# ---------------------------------------------------------------- validation

def validation_summary(ingested: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Per cohort and sheet column: rows, nulls, and present values the cleaning rules reject."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in SHEET_COLUMNS:
        aggs.append(F.count_if(validation.is_null(c)).alias(f"n__{c}"))
        aggs.append(F.count_if(validation.is_invalid(c)).alias(f"i__{c}"))
    per_cohort = ingested.groupBy("cohort").agg(*aggs)
    stack = ", ".join(f"'{c}', `n__{c}`, `i__{c}`" for c in SHEET_COLUMNS)
    long = per_cohort.selectExpr(
        "cohort", "rows", f"stack({len(SHEET_COLUMNS)}, {stack}) as (column_name, null_values, invalid_values)"
    )
    # Every cohort of the cohorts table appears, with zero counts when it has no rows.
    grid = cohorts.select("cohort").withColumn(
        "column_name", F.explode(F.array(*[F.lit(c) for c in SHEET_COLUMNS]))
    )
    return join_lookup(grid, long, ["cohort", "column_name"], "left", max_rows=COHORT_LIMIT * len(SHEET_COLUMNS)).select(
        F.col("cohort").alias("Dataset_Type"),
        "column_name",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("null_values", F.lit(0)).cast("long").alias("null_values"),
        F.coalesce("invalid_values", F.lit(0)).cast("long").alias("invalid_values"),
    )


def intake_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation_summary(ingested_rows(spark, data_dir), read_table(spark, data_dir, "cohorts"))


def invalid_columns(df: DataFrame) -> DataFrame:
    """Adds ``invalid_columns``: names of the row's rejected values, in sheet order."""
    names = F.array(*[
        F.when(validation.is_invalid(c), F.lit(c)) for c in validation.CHECKED_COLUMNS
    ])
    return df.withColumn("invalid_columns", F.filter(names, lambda x: x.isNotNull()))


def split_valid(ingested: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows unchanged, quarantined rows with their invalid columns)."""
    flagged = invalid_columns(ingested)
    bad = F.size("invalid_columns") > 0
    return flagged.where(~bad).drop("invalid_columns"), flagged.where(bad)


# ---------------------------------------------------------------- deliveries

def repeat_deliveries_of(files: DataFrame) -> DataFrame:
    """Landing paths delivered more than once, with their file ids in arrival order."""
    return (
        files.groupBy("path")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.sort_array(F.collect_list(F.struct("delivered_at", "file_id"))).alias("_d"),
            F.min("delivered_at").alias("first_delivered_at"),
            F.max("delivered_at").alias("last_delivered_at"),
        )
        .where(F.col("deliveries") >= 2)
        .select(
            "path", "deliveries",
            F.transform("_d", lambda d: d["file_id"]).alias("file_ids"),
            "first_delivered_at", "last_delivered_at",
        )
    )


def repeat_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeat_deliveries_of(read_table(spark, data_dir, "intake_files"))


def latest_delivery_per_path(files: DataFrame) -> DataFrame:
    """``(path, file_id)`` of each path's latest delivery (greatest delivered_at, then file_id)."""
    return files.groupBy("path").agg(
        F.max(F.struct("delivered_at", "file_id"))["file_id"].alias("file_id")
    )


def rows_of_latest_deliveries(rows: DataFrame, files: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Ingested rows of each path's latest delivery only, with the path."""
    latest = latest_delivery_per_path(files)
    ingested = ingest(rows, files, cohorts, keep=["path"])
    return join_lookup(ingested, latest.select("file_id"), "file_id", "left_semi")


def quarantine_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation job: write accepted rows unchanged and quarantined rows with their invalid columns.

    Both are written in one pass, as the folders ``quarantined=false`` and
    ``quarantined=true``; accepted rows have no ``invalid_columns``.
    """
    bad = F.size("invalid_columns") > 0
    checked = invalid_columns(ingested_rows(spark, data_dir)).withColumns({
        "quarantined": bad, "invalid_columns": F.when(bad, F.col("invalid_columns")),
    })
    path = new_run_dir(spark, "quarantine_invalid_rows")
    checked.write.partitionBy("quarantined").parquet(path)
    return spark.read.schema(checked.schema).parquet(path).where("quarantined").select(
        "file_id", "sheet_row", F.col("cohort").alias("Dataset_Type"), "invalid_columns"
    )


def upsert_deliveries_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each path's latest delivery, computed in one batch pass."""
    return rows_of_latest_deliveries(
        read_table(spark, data_dir, "intake_rows"),
        read_table(spark, data_dir, "intake_files"),
        read_table(spark, data_dir, "cohorts"),
    )
