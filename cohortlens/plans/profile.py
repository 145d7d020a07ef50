"""Profiling jobs over the cleaned table: quality, outliers, summaries, rates, drift.

Each job is one or two aggregations grouped by cohort; cohorts are a grouping
key, so the number of jobs does not grow with the number of cohorts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import drift, profile
from cohortlens.operators.joins import join_lookup
from cohortlens.plans.ingest import COHORT_LIMIT
from cohortlens.plans.prepare import prepared_table
from cohortlens.schema import (
    COHORT,
    DRIFT_COLUMNS,
    FEATURES,
    LABEL,
    PREPARED_COLUMNS,
    PROFILED_COLUMNS,
)
from cohortlens.sources.tables import read_table

N_COLUMNS = len(PREPARED_COLUMNS)


def _prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared_table(spark, data_dir)


def cohort_names(spark: SparkSession, data_dir: str) -> list[str]:
    """Cohort labels of the manifest and the cohorts table (a small, fixed set), sorted."""
    files = read_table(spark, data_dir, "intake_files").select("cohort")
    listed = read_table(spark, data_dir, "cohorts").select("cohort")
    names = files.union(listed).distinct().where(F.col("cohort").isNotNull()).collect()
    return sorted(r["cohort"] for r in names)


# ---------------------------------------------------------------- row views

def filter_cohort(spark: SparkSession, data_dir: str, cohort: str = "Transitional") -> DataFrame:
    """The cleaned rows of one cohort, all 21 columns."""
    return _prepared(spark, data_dir).where(F.col(COHORT) == F.lit(cohort)).select(*PREPARED_COLUMNS)


def model_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, the 17 numeric model features in table order and the label."""
    return _prepared(spark, data_dir).select("Name", *FEATURES, LABEL)


def head_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` cleaned rows in input order (smallest pseudonym numbers)."""
    number = F.substring("Name", 5, 64).cast("long")
    return _prepared(spark, data_dir).orderBy(number).limit(n).select(*PREPARED_COLUMNS)


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose profiled values lie strictly outside their cohort's IQR fences."""
    return profile.outlier_rows(_prepared(spark, data_dir), COHORT, PROFILED_COLUMNS, "Name", COHORT_LIMIT)


# ---------------------------------------------------------------- quality

def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per cohort and overall; 21 columns (lineage excluded)."""
    return profile.table_shape(_prepared(spark, data_dir), COHORT, N_COLUMNS)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per cleaned column."""
    return profile.null_counts(_prepared(spark, data_dir), PREPARED_COLUMNS)


def missing_cells_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells over the 21 columns, per cohort."""
    return profile.missing_cells(_prepared(spark, data_dir), COHORT, PREPARED_COLUMNS)


def duplicate_rows_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows repeating an earlier row of the cohort, ignoring pseudonym and lineage."""
    compared = [c for c in PREPARED_COLUMNS if c != "Name"]
    return profile.duplicate_rows(_prepared(spark, data_dir), COHORT, compared)


def cohort_basic_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, features, missing cells and duplicate rows (over all 21 columns) per cohort.

    The pseudonym is unique per row, so rows equal in all 21 columns cannot
    occur: the count is 0 by construction and needs no shuffle.
    """
    df = _prepared(spark, data_dir)
    per_row = sum((F.col(c).isNull().cast("long") for c in PREPARED_COLUMNS), F.lit(0).cast("long"))
    return df.groupBy(COHORT).agg(
        F.count(F.lit(1)).alias("total_records"),
        F.lit(N_COLUMNS).cast("int").alias("total_features"),
        F.sum(per_row).cast("long").alias("missing_values"),
        F.lit(0).cast("long").alias("duplicate_rows"),
    )


# ---------------------------------------------------------------- outliers

def iqr_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact interpolated Q1 and Q3 of the profiled columns per cohort."""
    return profile.quartiles(_prepared(spark, data_dir), COHORT, PROFILED_COLUMNS)


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based Q1 and Q3 of the profiled columns per cohort."""
    return profile.approx_quartiles(_prepared(spark, data_dir), COHORT, PROFILED_COLUMNS)


def iqr_outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """IQR fences and the count of values strictly outside them, per cohort and column."""
    return profile.outlier_counts(_prepared(spark, data_dir), COHORT, PROFILED_COLUMNS, COHORT_LIMIT)


# ---------------------------------------------------------------- summaries

def gpa_by_budget_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.summary_by(_prepared(spark, data_dir), COHORT, "Budget_Level", "Result")


def gpa_by_academic_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.summary_by(_prepared(spark, data_dir), COHORT, "Academic_Level", "Result")


def continuation_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.rate_by(_prepared(spark, data_dir), COHORT, "Country", LABEL)


def continuation_by_budget_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.rate_by(_prepared(spark, data_dir), COHORT, "Budget_Level", LABEL)


def continuation_rate_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.rate_overall(_prepared(spark, data_dir), COHORT, LABEL)


def cohort_mean_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.means_by(_prepared(spark, data_dir), COHORT, {
        "mean_result": "Result",
        "mean_budget_midpoint": "Budget_Midpoint",
        "mean_budget_academic_score": "Budget_Academic_Score",
    })


def label_and_cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.value_counts(_prepared(spark, data_dir), [COHORT, LABEL])


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.shares(_prepared(spark, data_dir), LABEL)


# ---------------------------------------------------------------- drift

def _with_rows(spark: SparkSession, data_dir: str, result: DataFrame) -> DataFrame:
    """Keep cohorts that have cleaned rows."""
    present = _prepared(spark, data_dir).select(COHORT).distinct()
    return join_lookup(result, present, COHORT, "left_semi", max_rows=COHORT_LIMIT)


def ks_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """KS distance of each cohort against the whole table on the drift columns."""
    cohorts = cohort_names(spark, data_dir)
    out = drift.ks_statistic(_prepared(spark, data_dir), COHORT, DRIFT_COLUMNS, cohorts)
    return _with_rows(spark, data_dir, out)


def ks_drift_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """KS distance, two-sided p-value and Similar/Different verdict against the whole table."""
    cohorts = cohort_names(spark, data_dir)
    nums = drift.ks_numerators(_prepared(spark, data_dir), COHORT, DRIFT_COLUMNS, cohorts)
    return _with_rows(spark, data_dir, drift.drift_verdict(nums))


def ks_drift_vs_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The drift test against the other cohorts only."""
    cohorts = cohort_names(spark, data_dir)
    nums = drift.ks_numerators(_prepared(spark, data_dir), COHORT, DRIFT_COLUMNS, cohorts, baseline="rest")
    return _with_rows(spark, data_dir, drift.drift_verdict(nums))


def drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The drift test of each cohort's intake month against the month before, to catch seasonal shifts.

    Days since the first intake are left out: they differ between months by definition.
    """
    columns = [c for c in DRIFT_COLUMNS if c != "Days_Since_First_Intake"]
    nums = drift.month_numerators(_prepared(spark, data_dir), COHORT, "Intake_Year", "Intake_Month", columns)
    return drift.drift_verdict(nums)


def approx_ks_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """KS distance evaluated on a quantile grid of the whole table."""
    cohorts = cohort_names(spark, data_dir)
    out = drift.approx_statistic(_prepared(spark, data_dir), COHORT, DRIFT_COLUMNS, cohorts)
    return _with_rows(spark, data_dir, out)
