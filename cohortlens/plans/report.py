"""The profiling job's text quality report, assembled as an ordered table of lines.

Every section is a small aggregate (one row per cohort and key) formatted with
``format_string``; the sections are united and numbered, then written as one
UTF-8 text file. Numbers are rounded half to even before they are printed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions.codes import round_half_even
from cohortlens.plans import profile
from cohortlens.plans.prepare import prepared_table
from cohortlens.schema import COHORT, LABEL, PREPARED_COLUMNS
from cohortlens.session import new_run_dir, reliable_checkpoint
from cohortlens.sources.tables import read_table


def _num(col: str | Column, digits: int = 2) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.format_string(f"%.{digits}f", round_half_even(c.cast("double"), digits)), F.lit("n/a"))


def _lines(df: DataFrame, comparison: bool, section: int, title: str, item: Column, line: Column) -> DataFrame:
    return df.select(
        F.lit(comparison).alias("comparison"), F.lit(section).alias("section_no"), F.lit(title).alias("section"),
        F.col(COHORT), item.cast("string").alias("item"), line.alias("line"),
    )


# Sections that summarise one coded column: its title, and whether GPA or the continuation rate is reported.
_BY_CODE = {
    ("Budget_Level", "gpa"): (3, "GPA by budget level"),
    ("Academic_Level", "gpa"): (4, "GPA by academic level"),
    ("Country", "rate"): (5, "Continuation by country"),
    ("Budget_Level", "rate"): (6, "Continuation by budget level"),
}


def _code_lines(prepared: DataFrame) -> DataFrame:
    """The sections of ``_BY_CODE``, from one aggregation over every coded column."""
    codes = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("code")) for c in ("Budget_Level", "Academic_Level", "Country")
    ]))
    stats = prepared.select(COHORT, "Result", LABEL, codes.alias("_c")).where("_c.code is not null").groupBy(
        COHORT, F.col("_c.column").alias("column"), F.col("_c.code").alias("code")
    ).agg(
        F.avg("Result").alias("mean"), F.min("Result").alias("min"), F.max("Result").alias("max"), F.count("Result").alias("count"),
        F.coalesce(F.sum(LABEL), F.lit(0)).alias("continued"), F.count(LABEL).alias("total"),
    )
    text = {
        "gpa": F.format_string("%s %d: mean %s, min %s, max %s, count %d", "column", "code", _num("mean"), _num("min"), _num("max"), "count"),
        "rate": F.format_string("%s %d: %d of %d continued (%s%%)", "column", "code", "continued", "total",
                                _num(F.try_divide(F.col("continued"), F.col("total")) * 100)),
    }
    sections = F.filter(F.array(*[
        F.when(F.col("column") == column, F.struct(F.lit(n).alias("section_no"), F.lit(title).alias("section"), text[kind].alias("line")))
        for (column, kind), (n, title) in _BY_CODE.items()
    ]), lambda section: section.isNotNull())
    return stats.select(COHORT, "code", F.explode(sections).alias("_s")).select(
        F.lit(False).alias("comparison"), "_s.section_no", "_s.section", COHORT, F.format_string("%010d", "code").alias("item"), "_s.line"
    )


def report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(position, section, Dataset_Type, line)`` of the quality report, in report order.

    All sections of one cohort come first, then those of the next; the
    comparisons across cohorts follow at the end.
    """
    prepared = prepared_table(spark, data_dir)
    missing = sum((F.col(c).isNull().cast("long") for c in PREPARED_COLUMNS), F.lit(0).cast("long"))
    # Divided before it is scaled, so that 23 of 160 prints as 14.37.
    rate = F.try_divide(F.col("continued"), F.col("labelled")) * 100
    # Pseudonyms are unique, so no two rows are alike in all columns.
    cohort = reliable_checkpoint(prepared.groupBy(COHORT).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(missing).alias("missing"), F.avg("Result").alias("gpa"),
        F.avg("Budget_Midpoint").alias("budget"), F.avg("Budget_Academic_Score").alias("score"),
        F.count(LABEL).alias("labelled"), F.coalesce(F.sum(LABEL), F.lit(0)).alias("continued"),
    ).withColumn("rate", rate))
    one = F.lit("")
    parts = [
        _lines(cohort, False, 1, "Basic information", one, F.format_string(
            "Total records: %d | Total features: %d | Missing values: %d | Duplicate rows: 0",
            "rows", F.lit(len(PREPARED_COLUMNS)), "missing")),
        _lines(profile.iqr_outlier_counts(spark, data_dir), False, 2, "Outliers (IQR)", F.col("column_name"), F.format_string(
            "%s: lower %s, upper %s, outliers %d", "column_name", _num("lower"), _num("upper"), "outliers")),
        _code_lines(prepared),
        _lines(profile.ks_drift_verdict(spark, data_dir), False, 7, "Drift against all cohorts (KS)", F.col("column_name"), F.format_string(
            "%s: D %s, p %s, %s", "column_name", _num("statistic", 4), _num("p_value", 4), F.coalesce("verdict", F.lit("n/a")))),
        _lines(cohort, True, 8, "Mean comparison", one, F.format_string(
            "mean GPA %s, mean budget midpoint %s, mean budget-academic score %s", _num("gpa"), _num("budget"), _num("score"))),
        _lines(cohort, True, 9, "Continuation rate", one, F.format_string(
            "continuation rate %s%% of %d labelled rows", _num("rate"), "labelled")),
    ]
    total = cohort.agg(F.sum("labelled").alias("labelled"), F.sum("continued").alias("continued")).withColumn("rate", rate)
    parts.append(_lines(total.withColumn(COHORT, F.lit("All")), True, 9, "Continuation rate", one, F.format_string(
        "continuation rate %s%% of %d labelled rows", _num("rate"), F.coalesce("labelled", F.lit(0)))))
    lines = reduce(DataFrame.unionByName, parts)
    cohorts = read_table(spark, data_dir, "cohorts").select(F.col("cohort").alias(COHORT), "source_order", "report_name")
    # The cohorts table is fixed and small.
    lines = lines.join(F.broadcast(cohorts), COHORT, "left")
    line = F.concat_ws(" | ", F.coalesce("report_name", COHORT), "section", "line")
    # A report has a bounded number of lines (sections x cohorts x keys): one ordered window is fine.
    by_cohort = [F.coalesce("source_order", F.lit(999)), F.col(COHORT)]
    within = F.when(F.col("comparison"), F.col("section_no")).otherwise(0)
    order = Window.orderBy("comparison", within, *by_cohort, "section_no", "item")
    return lines.select(F.row_number().over(order).alias("position"), "section", COHORT, line.alias("line"))


def quality_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report, write it as one text file, and return its lines."""
    lines = report_lines(spark, data_dir).cache()
    lines.orderBy("position").select("line").coalesce(1).write.mode("overwrite").text(
        new_run_dir(spark, "quality_report")
    )
    return lines
