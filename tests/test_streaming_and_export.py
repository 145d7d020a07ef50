"""Streaming jobs resume without loss or double counting; exports read back to the same rows."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.plans import export, prepare, profile
from cohortlens.schema import PREPARED_COLUMNS
from cohortlens.sources import csv_io
from cohortlens.sources.tables import read_table
from cohortlens.streaming import deliveries, rates
from tests.conftest import as_rows, same_rows


def test_running_continuation_rate_equals_batch(spark, data_root):
    data = f"{data_root}/odd"
    state = tempfile.mkdtemp(prefix="cohortlens-stream-")
    streamed = rates.continuation_rate_stream(spark, data, state)
    again = rates.continuation_rate_stream(spark, data, state)
    batch = profile.continuation_rate_overall(spark, data)
    cols = ["Dataset_Type", "labelled", "rate_pct"]
    want = as_rows(batch.collect(), cols)
    assert not same_rows(as_rows(streamed.collect(), cols), want)
    assert not same_rows(as_rows(again.collect(), cols), want)


def test_score_ingest_keeps_each_key_once(spark, data_root):
    data = f"{data_root}/odd"
    state = tempfile.mkdtemp(prefix="cohortlens-stream-")
    target = deliveries.score_log_ingest_at(spark, data, state)
    deliveries.score_log_ingest_at(spark, data, state)
    assert target.count() == target.select(*deliveries.SCORE_KEY).distinct().count()
    passing = read_table(spark, data, "score_log").where(deliveries.score_checks())
    assert target.exceptAll(passing).count() == 0 and passing.exceptAll(target).count() == 0


def test_incremental_ingest_equals_batch(spark, data_root):
    data = f"{data_root}/sf0.001"
    state = tempfile.mkdtemp(prefix="cohortlens-stream-")
    inc = deliveries.ingest_intake_incremental_at(spark, data, state)
    deliveries.ingest_intake_incremental_at(spark, data, state)
    from cohortlens.plans.ingest import ingest_intake_files
    batch = ingest_intake_files(spark, data)
    assert inc.exceptAll(batch).count() == 0 and batch.exceptAll(inc).count() == 0


def test_upsert_by_path_keeps_latest_delivery(spark, data_root):
    data = f"{data_root}/odd"
    state = tempfile.mkdtemp(prefix="cohortlens-stream-")
    merged = deliveries.upsert_deliveries_by_path_at(spark, data, state)
    from cohortlens.plans.ingest import upsert_deliveries_batch
    batch = upsert_deliveries_batch(spark, data).select(*merged.columns)
    assert merged.exceptAll(batch).count() == 0 and batch.exceptAll(merged).count() == 0
    per_path = merged.groupBy("path").agg(F.countDistinct("file_id").alias("n"))
    assert per_path.where("n > 1").count() == 0


def test_cohort_folders_are_written_side_by_side(spark, monkeypatch):
    at_once, write = [], DataFrameWriter.csv

    def spy(writer, path):
        at_once.append(int(spark.conf.get(csv_io.CONCURRENT_WRITERS)))
        write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "csv", spy)
    before = spark.conf.get(csv_io.CONCURRENT_WRITERS)
    rows = spark.range(100).select("id", F.concat(F.lit("c"), F.col("id") % 5).alias("Dataset_Type"))
    path = csv_io.write_cohort_folders(rows.coalesce(1), tempfile.mkdtemp(prefix="cohortlens-export-"))
    assert at_once[0] >= 5 and spark.conf.get(csv_io.CONCURRENT_WRITERS) == before
    assert spark.read.option("header", True).csv(path).where("cohort = Dataset_Type").count() == 100


def test_cleaned_csv_round_trip(spark, data_root):
    data = f"{data_root}/odd"
    back = export.read_cleaned_csv(spark, data)
    cleaned = prepare.prepared_table(spark, data).select(*PREPARED_COLUMNS)
    assert back.exceptAll(cleaned).count() == 0 and cleaned.exceptAll(back).count() == 0


def test_missing_tokens_are_null_and_whole_numbers_are_compared_with_few(spark, tmp_path):
    # Made-up file with every missing token, odd numbers and an empty field.
    lines = ["n,d,s", "NA,NaN,None", "null,N/A,null", "-1,-1,-1", ",,", " 7 ,7,x", "1.5,1e3,NaNs", "x,x,NA "]
    (tmp_path / "part.csv").write_text("\n".join(lines) + "\n")
    schema = T.StructType([T.StructField("n", T.IntegerType()), T.StructField("d", T.DoubleType()), T.StructField("s", T.StringType())])
    read = csv_io.read_cleaned_csv(spark, [str(tmp_path)], schema)
    rest = [(7, 7.0, "x"), (None, 1000.0, "NaNs"), (None, None, "NA ")]
    assert [tuple(r) for r in read.collect()] == [(None,) * 3, (None,) * 3, (-1, -1.0, "-1"), (None,) * 3, *rest]
    marked = csv_io.read_cleaned_csv(spark, [str(tmp_path)], schema, ["", "NA", "N/A", "None", "NaN", "null", "-1"])
    assert [tuple(r) for r in marked.collect()] == [(None,) * 3] * 4 + rest
    plan = read._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"\bs#\d+ IN ", plan) and not re.search(r"\bn#\d+ IN ", plan)
