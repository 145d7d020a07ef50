"""Model jobs learn nothing from held-out documents: changing all that is known of them changes no score."""

from __future__ import annotations

from zlib import crc32

import pytest
from pyspark.sql import functions as F

from cohortlens.llm import jobs


def fold(doc_id, folds):
    return crc32(str(doc_id).encode()) % folds


@pytest.fixture(scope="module")
def folders(spark, data_root, tmp_path_factory):
    """The given tables, and a copy with made-up languages and labels for the held-out documents."""
    source = f"{data_root}/sf0.001"
    folder = tmp_path_factory.mktemp("changed")
    docs, labels = (spark.read.parquet(f"{source}/{name}.parquet") for name in ("documents", "labels"))
    ids = [r[0] for r in docs.select("doc_id").collect()]
    third, fifth = [i for i in ids if fold(i, 3) == 1], [i for i in ids if fold(i, 5) == 0]
    docs.withColumn("lang", F.when(F.col("doc_id").isin(third), "made up").otherwise(F.col("lang"))).write.parquet(f"{folder}/documents.parquet")
    for name in ("toxic", "quality"):
        labels = labels.withColumn(name, F.when(F.col("doc_id").isin(fifth), 1 - F.col(name)).otherwise(F.col(name)))
    labels.write.parquet(f"{folder}/labels.parquet")
    return source, str(folder)


@pytest.mark.parametrize("job, folds, held_out", [
    (jobs.document_languages, 3, 1), (jobs.document_quality, 5, 0), (jobs.document_toxicity, 5, 0),
], ids=["languages", "quality", "toxicity"])
def test_held_out_documents_teach_nothing(spark, folders, job, folds, held_out):
    given, changed = ({r["doc_id"]: r.asDict() for r in job(spark, folder).collect()} for folder in folders)
    assert len(given) == 200 and given.keys() == changed.keys()
    for doc_id, row in given.items():
        assert row["held_out"] == (fold(doc_id, folds) == held_out) and 0 <= row["score"] <= 1
        assert changed[doc_id].keys() == row.keys()
        for name, value in row.items():
            assert changed[doc_id][name] == (pytest.approx(value, abs=1e-9) if isinstance(value, float) else value)
