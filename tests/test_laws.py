"""Laws of the jobs without reference SQL: approximations stay within their bounds,
validation and quarantine agree, splits have exact sizes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortlens.functions.validation import CHECKED_COLUMNS
from cohortlens.plans import ingest, models, profile
from cohortlens.plans.prepare import prepared_table
from cohortlens.schema import PROFILED_COLUMNS


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_approx_quartiles_rank_within_one_percent(spark, folder):
    approx = {(r.Dataset_Type, r.column_name): r for r in profile.approx_quartiles(spark, folder).collect()}
    df = prepared_table(spark, folder)
    for (cohort, col), r in approx.items():
        values = sorted(v[0] for v in df.where(F.col("Dataset_Type") == cohort).select(col).collect() if v[0] is not None)
        n = len(values)
        assert r.n == n
        for q, got in ((0.25, r.q1), (0.75, r.q3)):
            positions = [i for i, v in enumerate(values) if v == got]
            assert positions, (cohort, col, got)
            lo, hi = positions[0], positions[-1] + 1
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (cohort, col, q, lo, hi, target)


def test_approx_ks_within_bound(spark, folder):
    exact = {(r.Dataset_Type, r.column_name): r.statistic for r in profile.ks_statistic(spark, folder).collect()}
    approx = {(r.Dataset_Type, r.column_name): r.statistic for r in profile.approx_ks_statistic(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    for key, d in exact.items():
        if d is None:
            assert approx[key] is None
        else:
            assert abs(approx[key] - d) <= 0.01 and 0 <= approx[key] <= 1


def test_quarantine_agrees_with_validation_summary(spark, folder):
    summary = {(r.Dataset_Type, r.column_name): r for r in ingest.intake_validation_summary(spark, folder).collect()}
    quarantined = ingest.quarantine_invalid_rows(spark, folder)
    named = quarantined.select("Dataset_Type", F.explode("invalid_columns").alias("column_name")).groupBy(
        "Dataset_Type", "column_name").count().collect()
    for r in named:
        assert summary[(r.Dataset_Type, r.column_name)].invalid_values == r["count"]
    for (cohort, column), r in summary.items():
        assert r.null_values + r.invalid_values <= r.rows
        if column not in CHECKED_COLUMNS:
            assert r.invalid_values == 0
    ingested = ingest.ingested_rows(spark, folder)
    accepted, bad = ingest.split_valid(ingested)
    assert accepted.count() + bad.count() == ingested.count()


def test_split_sizes_are_exact(spark, folder):
    sizes = {r.split: (r.rows, r.positives) for r in models.split_sizes(spark, folder).collect()}
    n = sum(v[0] for v in sizes.values())
    pos = sum(v[1] for v in sizes.values())
    h = -(-3 * n // 10)
    t = -(-2 * h // 3)
    assert (sizes["test"][0], sizes["validation"][0], sizes["train"][0]) == (t, h - t, n - h)
    for part, (rows, positives) in sizes.items():
        assert abs(positives - rows * pos / n) <= 1


def test_outlier_rows_agree_with_counts(spark, folder):
    counts = {(r.Dataset_Type, r.column_name): r.outliers for r in profile.iqr_outlier_counts(spark, folder).collect()}
    rows = profile.outlier_rows(spark, folder).groupBy("Dataset_Type", "column_name").count().collect()
    listed = {(r.Dataset_Type, r.column_name): r["count"] for r in rows}
    for key, n in counts.items():
        assert listed.get(key, 0) == n
    assert set(c for _, c in counts) == set(PROFILED_COLUMNS)
