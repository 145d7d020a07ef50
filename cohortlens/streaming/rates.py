"""Running continuation rate and running model accuracy, kept as streaming state.

Both are streaming aggregations: Spark keeps the per-group counts in its
state store, checkpointed with the query, so a restart continues the counts
without recounting or losing rows. Each micro-batch writes the complete
current table (idempotent per batch), and the last snapshot is the answer.
Counts are order-free, so late or shuffled arrivals give the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.codes import yes_no_code
from cohortlens.operators.evaluation import valid_scores
from cohortlens.operators.joins import join_lookup
from cohortlens.session import job_state_dir
from cohortlens.sources.tables import read_stream, read_table
from cohortlens.streaming.runner import run_available


def _snapshot_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def running_continuation(rows_stream: DataFrame) -> DataFrame:
    """Streaming counts of labelled and continued rows per workbook.

    The manifest may name a workbook only after its rows have arrived, so rows are
    counted whatever it says; ``by_cohort`` looks cohorts up when counts are read.
    """
    y = yes_no_code("Continuation")
    return rows_stream.groupBy("file_id").agg(
        F.count(y).alias("labelled"), F.coalesce(F.sum(y), F.lit(0)).cast("long").alias("continued")
    )


def by_cohort(counts: DataFrame, files: DataFrame) -> DataFrame:
    """Counts per cohort of the workbooks that the manifest names by now."""
    tagged = join_lookup(counts, files.select("file_id", F.col("cohort").alias("Dataset_Type")), "file_id")
    return tagged.groupBy("Dataset_Type").agg(F.sum("labelled").alias("labelled"), F.sum("continued").alias("continued"))


def with_total(counts: DataFrame, total_label: str = "All") -> DataFrame:
    total = counts.agg(
        F.lit(total_label).alias("Dataset_Type"),
        F.coalesce(F.sum("labelled"), F.lit(0)).cast("long").alias("labelled"),
        F.coalesce(F.sum("continued"), F.lit(0)).cast("long").alias("continued"),
    )
    both = counts.select("Dataset_Type", "labelled", "continued").unionByName(total)
    rate = F.when(F.col("labelled") > 0, F.lit(100.0) * F.col("continued") / F.col("labelled"))
    return both.withColumn("rate_pct", rate)


def continuation_rate_stream(spark: SparkSession, data_dir: str, state_dir: str) -> DataFrame:
    """Run (or resume) the running continuation rate over ``data_dir`` and return the current table."""
    snapshot = f"{state_dir.rstrip('/')}/snapshot"
    counts = running_continuation(read_stream(spark, data_dir, "intake_rows"))
    run_available(counts, state_dir, _snapshot_writer(snapshot), output_mode="complete")
    return with_total(by_cohort(spark.read.parquet(snapshot), read_table(spark, data_dir, "intake_files")))


def streaming_continuation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return continuation_rate_stream(spark, data_dir, job_state_dir(spark, "streaming_continuation_rate", data_dir))


def running_accuracy(scores_stream: DataFrame) -> DataFrame:
    valid = valid_scores(scores_stream)
    return valid.groupBy("run_id", "model", "split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label") == F.col("prediction")).alias("correct"),
    )


def score_accuracy_stream(spark: SparkSession, data_dir: str, state_dir: str) -> DataFrame:
    snapshot = f"{state_dir.rstrip('/')}/snapshot"
    run_available(running_accuracy(read_stream(spark, data_dir, "score_log")), state_dir,
                  _snapshot_writer(snapshot), output_mode="complete")
    snap = spark.read.parquet(snapshot)
    return snap.withColumn("accuracy", F.col("correct") / F.col("rows"))


def streaming_score_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_accuracy_stream(spark, data_dir, job_state_dir(spark, "streaming_score_accuracy", data_dir))
