"""Results follow the data: new rows in the same session, resumed streams, and values that once broke a job."""

from __future__ import annotations

import shutil

from pyspark.sql import functions as F

from cohortlens.functions.dates import parse_day_first
from cohortlens.operators import drift
from cohortlens.plans import profile, report
from cohortlens.session import STATE_DIR_CONF
from cohortlens.sources import csv_io
from cohortlens.streaming import deliveries, rates


def folder_of_tables(spark, data_root, path):
    for name in ("intake_files", "cohorts"):
        (path / f"{name}.parquet").mkdir(parents=True)
        shutil.copyfile(f"{data_root}/sf0.001/{name}.parquet", path / f"{name}.parquet" / "part-0.parquet")
    spark.read.parquet(f"{data_root}/sf0.001/intake_rows.parquet").write.parquet(str(path / "intake_rows.parquet"))
    return str(path)


def test_reports_see_rows_added_in_the_same_session(spark, data_root, tmp_path):
    folder = folder_of_tables(spark, data_root, tmp_path / "data")
    total = lambda: profile.table_shape(spark, folder).agg(F.max("rows")).first()[0]
    before = total()
    rows = spark.read.parquet(f"{folder}/intake_rows.parquet").withColumn("sheet_row", F.col("sheet_row") + 100_000)
    rows.write.mode("append").parquet(f"{folder}/intake_rows.parquet")
    assert total() == 2 * before


def test_registered_ingest_resumes_with_new_deliveries_only(spark, data_root, tmp_path):
    folder = folder_of_tables(spark, data_root, tmp_path / "data")
    files = spark.read.parquet(f"{data_root}/sf0.001/intake_files.parquet").orderBy("file_id").collect()
    spark.conf.set(STATE_DIR_CONF, str(tmp_path / "state"))
    try:
        before = deliveries.ingest_intake_incremental(spark, folder).count()
        schema = spark.read.parquet(f"{folder}/intake_files.parquet").schema
        late = spark.createDataFrame([(files[-1]["file_id"] + 1, "late.xlsx", *files[-1][2:])], schema)
        late.write.mode("append").parquet(f"{folder}/intake_files.parquet")
        rows = spark.read.parquet(f"{folder}/intake_rows.parquet").where(F.col("file_id") == files[-1]["file_id"])
        rows.withColumn("file_id", F.col("file_id") + 1).write.mode("append").parquet(f"{folder}/intake_rows.parquet")
        after = deliveries.ingest_intake_incremental(spark, folder)
        assert after.count() == before + after.where(F.col("file_id") == files[-1]["file_id"] + 1).count() > before
    finally:
        spark.conf.unset(STATE_DIR_CONF)


def test_white_space_around_dates(spark):
    df = spark.createDataFrame([("\t3/4/2024\n",), (" 2024-04-03\r",)], "d string")
    assert {str(r[0]) for r in df.select(parse_day_first("d")).collect()} == {"2024-04-03 00:00:00"}


def test_large_samples_have_a_p_value():
    assert 0 <= drift.p_value(4_000_000_000, 20_000_000_000, 0.3 * 8e19) <= 1


def test_line_breaks_survive_the_csv_round_trip(spark, tmp_path):
    from cohortlens.schema import PREPARED_SCHEMA

    row = {f.name: None for f in PREPARED_SCHEMA.fields} | {"Name": "STU_0001", "Budget": "10-15K\nor so", "Dataset_Type": "Stable"}
    df = spark.createDataFrame([tuple(row[f.name] for f in PREPARED_SCHEMA.fields)], PREPARED_SCHEMA)
    csv_io.write_cohort_folders(df, str(tmp_path / "out"))
    back = csv_io.read_cleaned_csv(spark, csv_io.cohort_folders(spark, str(tmp_path / "out"))).collect()
    assert [r["Budget"] for r in back] == ["10-15K\nor so"]


def counted(rates_by_cohort):
    return {r["Dataset_Type"]: r["labelled"] for r in rates_by_cohort.collect()}


def test_rows_that_arrive_before_their_manifest_are_counted(spark, data_root, tmp_path):
    folder = folder_of_tables(spark, data_root, tmp_path / "late")
    files = spark.read.parquet(f"{folder}/intake_files.parquet").orderBy("file_id").collect()
    schema = spark.read.parquet(f"{folder}/intake_files.parquet").schema
    late = tmp_path / "late2"
    for name in ("cohorts", "intake_rows"):
        shutil.copytree(f"{folder}/{name}.parquet", late / f"{name}.parquet")
    manifest = str(late / "intake_files.parquet")
    spark.createDataFrame(files[::2], schema).write.parquet(manifest)
    before = rates.continuation_rate_stream(spark, str(late), str(tmp_path / "state"))
    assert counted(before) == counted(profile.continuation_rate_overall(spark, str(late)))
    spark.createDataFrame(files[1::2], schema).write.mode("append").parquet(manifest)
    after = rates.continuation_rate_stream(spark, str(late), str(tmp_path / "state"))
    assert counted(after) == counted(profile.continuation_rate_overall(spark, str(late)))


def test_report_rates_are_divided_before_they_are_scaled(spark):
    row = {"Dataset_Type": "Stable", "Country": None, "Budget_Level": 1, "Academic_Level": None, "Result": 3.0}
    prepared = spark.range(160).select(*[F.lit(v).alias(c) for c, v in row.items()], (F.col("id") < 23).cast("int").alias("Continuation"))
    lines = [r["line"] for r in report._code_lines(prepared).collect()]
    assert "Budget_Level 1: 23 of 160 continued (14.37%)" in lines
