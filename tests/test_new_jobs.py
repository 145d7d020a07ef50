"""Drift by month, score audits and tests of trained models, against plain versions or figures worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import drift
from cohortlens.plans import models, prepare, profile, report
from cohortlens.schema import FEATURES, SCORE_LOG_SCHEMA
from cohortlens.streaming import deliveries


def score_tables(spark, path, log):
    spark.createDataFrame(log, SCORE_LOG_SCHEMA).write.parquet(f"{path}/score_log.parquet")
    return str(path)


def test_months_are_compared_with_the_calendar_month_before(spark):
    rows = [("A", 2023, 12, v) for v in (1.0, 2.0, 3.0, 4.0)] + [("A", 2024, 1, v) for v in (3.0, 4.0, None)] + [
        ("A", 2024, 3, 1.0), ("B", 2024, 1, None), ("A", None, None, 9.0)]
    df = spark.createDataFrame(rows, "g string, y int, month int, v double")
    found = {
        (r["g"], r["y"], r["month"]): (r["n"], r["m"], r["statistic"])
        for r in drift.month_numerators(df, "g", "y", "month", ["v"]).collect()
    }
    assert found == {
        ("A", 2023, 12): (4, 0, None), ("A", 2024, 1): (2, 4, 0.5), ("A", 2024, 3): (1, 0, None), ("B", 2024, 1): (0, 0, None)}


def test_each_month_is_the_next_ones_baseline(spark, data_root):
    rows = profile.drift_by_month(spark, f"{data_root}/sf0.001").collect()
    size = {(r["Dataset_Type"], r["column_name"], r["Intake_Year"] * 12 + r["Intake_Month"]): r["n"] for r in rows}
    assert rows and all(r["m"] == size.get((r["Dataset_Type"], r["column_name"], r["Intake_Year"] * 12 + r["Intake_Month"] - 1), 0) for r in rows)
    assert all((r["verdict"] is None) == (r["n"] == 0 or r["m"] == 0) for r in rows)


def test_open_rows_and_unseen_cohorts(spark, data_root):
    folder = f"{data_root}/sf0.001"
    prepared = prepare.prepared_table(spark, folder)
    predicted = models.score_open_intakes(spark, folder)
    wanted = prepared.where("Continuation is null").dropna(subset=FEATURES).select("Name")
    assert predicted.select("Name").exceptAll(wanted).count() == 0 and predicted.count() == wanted.count() > 0
    unseen = models.unseen_cohort_figures(spark, folder).collect()
    assert {r["fitted_rows"] + r["tested_rows"] for r in unseen} == {models.model_rows_of(prepared).count()}
    assert all(r["accuracy"] > 0.6 for r in unseen)


def test_report_finishes_one_cohort_before_the_next(spark, data_root):
    folder = f"{data_root}/sf0.001"
    lines = report.report_lines(spark, folder).orderBy("position").collect()
    own = [r["Dataset_Type"] for r in lines if r["section"] not in ("Mean comparison", "Continuation rate")]
    assert [r["Dataset_Type"] for r in lines[: len(own)]] == own
    assert len({*own}) == 1 + sum(a != b for a, b in zip(own, own[1:]))
    rates = profile.continuation_by_budget_level(spark, folder).where(F.col("total") > 0).collect()
    text = "\n".join(r["line"] for r in lines)
    assert all(f"Budget_Level {r['Budget_Level']}: {r['continued']} of {r['total']} continued ({r['rate_pct']:.2f}%)" in text for r in rates)


def test_incremental_preparation_equals_the_batch_job(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    cleaned = deliveries.prepare_incremental_at(spark, folder, str(tmp_path))
    batch = prepare.prepared_table(spark, folder)
    assert cleaned.exceptAll(batch).count() == 0 and cleaned.count() == batch.count()
