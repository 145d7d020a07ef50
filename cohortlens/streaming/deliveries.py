"""Delivery-driven jobs: the manifest of delivered workbooks read as a stream.

Each micro-batch holds newly arrived manifest rows (deliveries). A batch is
processed in ``foreachBatch`` and writes only into a folder named by its
batch id, overwriting that folder if the batch is replayed after a failure;
the streaming checkpoint records which manifest files are done. Together this
gives exactly-once processing across stops and restarts.

The sheet rows of a batch's deliveries are picked by joining on ``file_id``; when the landing table is partitioned by delivery, dynamic
partition pruning limits that read to the batch's own files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.plans.ingest import INGESTED_COLUMNS, ingest, latest_delivery_per_path
from cohortlens.plans.prepare import PREPARED_WITH_LINEAGE, prepare
from cohortlens.schema import INTAKE_FILES_SCHEMA, SCORE_LOG_SCHEMA
from cohortlens.session import job_state_dir
from cohortlens.sources import csv_io
from cohortlens.sources.tables import read_stream, read_table
from cohortlens.streaming.runner import batch_folder, batch_ids, is_written, run_available

DELIVERIES = "deliveries"
ROWS = "rows"


def _ingest_batch(spark: SparkSession, data_dir: str, state_dir: str):
    rows = read_table(spark, data_dir, "intake_rows")
    cohorts = read_table(spark, data_dir, "cohorts")

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.cache()
        batch.write.mode("overwrite").parquet(batch_folder(f"{state_dir}/{DELIVERIES}", batch_id))
        # The ids' range reaches the scan; the join with the batch picks its rows.
        first, last = batch.agg(F.min("file_id"), F.max("file_id")).first()
        ingested = ingest(rows.where(F.col("file_id").between(first, last)), batch, cohorts, keep=["delivered_at", "path"])
        ingested.write.mode("overwrite").parquet(batch_folder(f"{state_dir}/{ROWS}", batch_id))
        batch.unpersist()

    return process


def ingest_deliveries(spark: SparkSession, data_dir: str, state_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Ingest every delivery not yet processed under ``state_dir``."""
    manifest = read_stream(spark, data_dir, "intake_files", max_files_per_trigger)
    run_available(manifest, state_dir, _ingest_batch(spark, data_dir, state_dir))


def _read_batches(spark: SparkSession, root: str, schema=None) -> DataFrame:
    reader = spark.read.option("basePath", root)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{root}/batch_id=*").drop("batch_id")


def ingested_so_far(spark: SparkSession, state_dir: str) -> DataFrame:
    return _read_batches(spark, f"{state_dir}/{ROWS}")


def ingest_intake_incremental_at(spark: SparkSession, data_dir: str, state_dir: str) -> DataFrame:
    ingest_deliveries(spark, data_dir, state_dir)
    return ingested_so_far(spark, state_dir).select(*INGESTED_COLUMNS)


def ingest_intake_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of every delivered workbook, ingested delivery by delivery."""
    return ingest_intake_incremental_at(spark, data_dir, job_state_dir(spark, "ingest_intake_incremental", data_dir))


# ---------------------------------------------------------------- upsert by path

def merged_by_path(spark: SparkSession, state_dir: str) -> DataFrame:
    """The target keyed by path: for each path, the rows of its latest delivery only.

    Merge-on-read: deliveries are kept per batch, and a path's current rows
    are those of its greatest (delivered_at, file_id). Merging a delivery a
    second time cannot change which delivery is latest.
    """
    deliveries = _read_batches(spark, f"{state_dir}/{DELIVERIES}", INTAKE_FILES_SCHEMA)
    latest = latest_delivery_per_path(deliveries)
    rows = ingested_so_far(spark, state_dir)
    kept = rows.join(latest.select("file_id"), "file_id", "left_semi")
    return kept.select(*INGESTED_COLUMNS, "path")


def upsert_deliveries_by_path_at(spark: SparkSession, data_dir: str, state_dir: str) -> DataFrame:
    ingest_deliveries(spark, data_dir, state_dir)
    return merged_by_path(spark, state_dir)


def upsert_deliveries_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each redelivered path keeps only the rows of its latest delivery."""
    return upsert_deliveries_by_path_at(spark, data_dir, job_state_dir(spark, "upsert_deliveries_by_path", data_dir))


# ---------------------------------------------------------------- incremental preparation

def prepare_incremental_at(spark: SparkSession, data_dir: str, state_dir: str) -> DataFrame:
    """Keep the cleaned table current as deliveries arrive.

    A late delivery can shift every later pseudonym, a new text can shift
    every code and an earlier date every day count, so once all waiting
    deliveries are ingested, the cleaned table is rebuilt from all rows delivered
    so far and written as a new version (merged Parquet and one CSV folder per
    cohort). Without new deliveries the latest version stands.
    """
    ingest_deliveries(spark, data_dir, state_dir)
    version = batch_folder(f"{state_dir}/cleaned", max(batch_ids(spark, f"{state_dir}/{ROWS}")))
    if not is_written(spark, f"{version}/by_cohort"):
        prepare(ingested_so_far(spark, state_dir)).write.mode("overwrite").parquet(f"{version}/merged")
        merged = spark.read.schema(PREPARED_WITH_LINEAGE).parquet(f"{version}/merged")
        csv_io.write_cohort_folders(merged, f"{version}/by_cohort")
    return spark.read.schema(PREPARED_WITH_LINEAGE).parquet(f"{version}/merged")


def prepare_intake_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_incremental_at(spark, data_dir, job_state_dir(spark, "prepare_intake_incremental", data_dir))


# ---------------------------------------------------------------- score log

SCORE_KEY = ["run_id", "model", "file_id", "sheet_row"]


def score_checks() -> Column:
    """Domain checks of one score-log row."""
    s = F.col("score")
    return (
        F.col("model").isin("Logistic Regression", "Random Forest")
        & F.col("split").isin("validation", "test")
        & F.col("label").isin(0, 1)
        & F.col("prediction").isin(0, 1)
        & s.isNotNull() & ~F.isnan(s) & (s >= 0) & (s <= 1)
        & F.col("run_id").isNotNull() & F.col("file_id").isNotNull() & F.col("sheet_row").isNotNull()
    )


def ingest_scores(spark: SparkSession, data_dir: str, state_dir: str) -> None:
    def process(batch: DataFrame, batch_id: int) -> None:
        flagged = batch.withColumn("_ok", F.coalesce(score_checks(), F.lit(False))).cache()
        flagged.where(~F.col("_ok")).drop("_ok").write.mode("overwrite").parquet(
            batch_folder(f"{state_dir}/rejects", batch_id))
        flagged.where(F.col("_ok")).drop("_ok").write.mode("overwrite").parquet(
            batch_folder(f"{state_dir}/target_log", batch_id))
        flagged.unpersist()

    run_available(read_stream(spark, data_dir, "score_log"), state_dir, process)


def scored_target(spark: SparkSession, state_dir: str) -> DataFrame:
    """The upserted target: per key, the row of the latest batch that carried it."""
    schema = T.StructType(SCORE_LOG_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])
    log = spark.read.schema(schema).option("basePath", f"{state_dir}/target_log").parquet(
        f"{state_dir}/target_log/batch_id=*"
    )
    # Rows equal in the key within one batch are copies; the greatest is kept.
    others = [c for c in SCORE_LOG_SCHEMA.fieldNames() if c not in SCORE_KEY]
    one = log.groupBy(*SCORE_KEY).agg(F.max(F.struct("batch_id", *others)).alias("_row"))
    return one.select(*SCORE_KEY, "_row.*").select(*SCORE_LOG_SCHEMA.fieldNames())


def score_log_ingest_at(spark: SparkSession, data_dir: str, state_dir: str) -> DataFrame:
    ingest_scores(spark, data_dir, state_dir)
    return scored_target(spark, state_dir)


def score_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checked, upserted score table read from the score log as a stream."""
    return score_log_ingest_at(spark, data_dir, job_state_dir(spark, "score_log_ingest", data_dir))
