"""Export jobs: the cleaned table written merged and per cohort, and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.plans.prepare import PREPARED_WITH_LINEAGE, materialise_prepared, prepared_table
from cohortlens.schema import LINEAGE_COLUMNS, PREPARED_COLUMNS
from cohortlens.session import job_name, latest_run_dir, new_run_dir
from cohortlens.sources import csv_io

COHORT_FOLDERS, MERGED_TABLE = "cohort_folders", "merged_table"


def export_cohort_folders_to(spark: SparkSession, prepared: DataFrame, path: str) -> DataFrame:
    """Write one CSV folder per cohort and report the rows each holds."""
    csv_io.write_cohort_folders(prepared.select(*PREPARED_COLUMNS), path)
    return prepared.groupBy(F.col("Dataset_Type").alias("cohort")).agg(F.count(F.lit(1)).alias("rows_written"))


def export_cohort_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned table by cohort. ``latest_export`` then finds this run's folders, not those of earlier ones."""
    path = new_run_dir(spark, job_name(COHORT_FOLDERS, data_dir))
    return export_cohort_folders_to(spark, prepared_table(spark, data_dir), path)


def latest_export(spark: SparkSession, data_dir: str, job: str) -> str | None:
    """The newest finished folder of ``COHORT_FOLDERS`` or ``MERGED_TABLE``, or None."""
    return latest_run_dir(spark, job_name(job, data_dir))


def export_merged_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every cleaned row (21 columns and lineage) as one CSV folder with header."""
    path = new_run_dir(spark, job_name(MERGED_TABLE, data_dir))
    columns = [*PREPARED_COLUMNS, *LINEAGE_COLUMNS]
    prepared = prepared_table(spark, data_dir).select(*columns)
    csv_io.write_merged(prepared, path)
    return prepared.agg(F.count(F.lit(1)).alias("rows_written")).withColumn(
        "columns_written", F.lit(len(columns)).cast("int")
    )


def read_cleaned_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-cohort folders, then read them back with the declared 21-column schema."""
    root = new_run_dir(spark, "read_cleaned_csv")
    csv_io.write_cohort_folders(prepared_table(spark, data_dir).select(*PREPARED_COLUMNS), root)
    return csv_io.read_cleaned_csv(spark, csv_io.cohort_folders(spark, root))


def prepare_intake_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole preparation job: write the cleaned table merged (Parquet) and per cohort (CSV)."""
    root = new_run_dir(spark, "prepare_intake_table")
    materialise_prepared(spark, data_dir, f"{root}/merged")
    merged = spark.read.schema(PREPARED_WITH_LINEAGE).parquet(f"{root}/merged")
    csv_io.write_cohort_folders(merged, f"{root}/by_cohort")
    return merged
