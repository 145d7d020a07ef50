"""The model comparison, its parts and the exports, run as whole jobs and recomputed from what they wrote."""

from __future__ import annotations

import pytest
from cohortlens.plans import export, models, prepare
from cohortlens.schema import PREPARED_COLUMNS
from cohortlens.sources import csv_io
BOTH = {models.LOGISTIC, models.FOREST}


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def share(rows, wanted=lambda r: True):
    rows = [r for r in rows if wanted(r)]
    return sum(r["prediction"] == r["Continuation"] for r in rows) / len(rows)


def test_a_second_export_takes_the_place_of_the_first(spark, data_root, folder, tmp_path):
    cleaned = prepare.prepared_table(spark, folder)
    older = {}
    for turn in range(2):
        by_cohort = {r["cohort"]: r["rows_written"] for r in export.export_cohort_folders(spark, folder).collect()}
        merged = export.export_merged_table(spark, folder).first()
        latest = {job: export.latest_export(spark, folder, job) for job in (export.COHORT_FOLDERS, export.MERGED_TABLE)}
        assert all(latest[job] and latest[job] != older.get(job) for job in latest)
        older = latest
    back = csv_io.read_cleaned_csv(spark, csv_io.cohort_folders(spark, latest[export.COHORT_FOLDERS]))
    assert back.exceptAll(cleaned.select(*PREPARED_COLUMNS)).isEmpty() and back.count() == cleaned.count()
    assert sum(by_cohort.values()) == merged["rows_written"] == cleaned.count()
    assert csv_io.read_cleaned_csv(spark, [latest[export.MERGED_TABLE]]).count() == cleaned.count()
    assert export.latest_export(spark, str(tmp_path), export.MERGED_TABLE) is None
