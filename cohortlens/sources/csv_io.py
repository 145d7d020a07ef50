"""Cleaned-table CSV folders: one per cohort, or one for all cohorts.

Writes are one distributed job each; ``partitionBy`` on a copy of the cohort
column gives one folder per cohort while the files keep ``Dataset_Type``.
Rows are not regrouped by cohort first: every task writes its own file into
each cohort folder, so a cohort holding a third of all rows is still written
by all tasks in parallel.
Reading back uses the declared schema: every field is read as text, missing
tokens become null, and the text is cast with ``try_cast``.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.schema import MISSING_TOKENS, PREPARED_SCHEMA

PARTITION = "cohort"
# Values may hold line breaks, so a file is read whole by one task; this bounds its size.
ROWS_PER_FILE = 500_000
# Cohort folders a task writes side by side; it would sort its rows by cohort otherwise. There are five cohorts.
FOLDERS_AT_ONCE = 32
CONCURRENT_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def several_folders_at_once(spark: SparkSession) -> Iterator[None]:
    """Writes started within keep a file open for each folder, and rows go there in the order they come."""
    before = spark.conf.get(CONCURRENT_WRITERS)
    spark.conf.set(CONCURRENT_WRITERS, str(max(int(before), FOLDERS_AT_ONCE)))
    try:
        yield
    finally:
        spark.conf.set(CONCURRENT_WRITERS, before)


def write_cohort_folders(df: DataFrame, path: str, cohort_col: str = "Dataset_Type") -> str:
    """CSV with header under ``path/cohort=<label>/``, one folder per cohort; nulls as empty fields."""
    with several_folders_at_once(df.sparkSession):
        (
            df.withColumn(PARTITION, F.col(cohort_col))
            .write.mode("overwrite")
            .partitionBy(PARTITION)
            .option("maxRecordsPerFile", ROWS_PER_FILE)
            .option("header", True)
            .option("nullValue", "")
            .option("emptyValue", '""')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path)
        )
    return path


def write_merged(df: DataFrame, path: str) -> str:
    """All cohorts together as one CSV folder with header; nulls as empty fields."""
    (
        df.write.mode("overwrite").option("maxRecordsPerFile", ROWS_PER_FILE).option("header", True).option("nullValue", "").option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    )
    return path


def read_cleaned_csv(
    spark: SparkSession,
    paths: list[str],
    schema: T.StructType = PREPARED_SCHEMA,
    missing: list[str] = MISSING_TOKENS,
) -> DataFrame:
    """Read cleaned CSV folders with header and a declared schema, united by column name."""
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    frames = [
        spark.read.option("header", True).option("multiLine", True).option("emptyValue", "").schema(text_schema).csv(p)
        for p in paths
    ]
    df = frames[0]
    for other in frames[1:]:
        df = df.unionByName(other, allowMissingColumns=True)
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        # Text without a digit is no whole number: the cast alone makes it null.
        tokens = [m for m in missing if any(map(str.isdigit, m))] if isinstance(f.dataType, T.IntegralType) else missing
        cleaned = F.when(c.isNull() | c.isin(*tokens), F.lit(None)).otherwise(c) if tokens else c
        cols.append(cleaned.try_cast(f.dataType).alias(f.name) if f.dataType != T.StringType() else cleaned.alias(f.name))
    return df.select(*cols)


def cohort_folders(spark: SparkSession, root: str) -> list[str]:
    """The ``cohort=<label>`` folders written under ``root``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(root)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(
        s.getPath().toString() for s in fs.listStatus(hpath)
        if s.isDirectory() and s.getPath().getName().startswith(f"{PARTITION}=")
    )
