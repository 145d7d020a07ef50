"""Run a streaming query over what is available now, with its progress kept in a folder.

Each job keeps its Structured Streaming checkpoint under ``state_dir``.
Stopping and restarting with the same ``state_dir`` resumes after the last
committed micro-batch: sources are replayed from the recorded offsets and
every batch writes to a folder named by its batch id (overwritten when a
batch is replayed), so nothing is lost or written twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def run_available(
    stream: DataFrame,
    state_dir: str,
    batch_fn: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    name: str | None = None,
) -> None:
    """Process every input available now in micro-batches, then stop."""
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(batch_fn)
        .option("checkpointLocation", f"{state_dir.rstrip('/')}/checkpoint")
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id:012d}"


def batch_ids(spark: SparkSession, root: str) -> list[int]:
    """Batch ids of the ``batch_id=`` folders under ``root``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    return sorted(
        int(s.getPath().getName().split("=", 1)[1]) for s in fs.listStatus(path)
        if s.isDirectory() and s.getPath().getName().startswith("batch_id=")
    )


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` ran to its end."""
    mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_SUCCESS")
    return mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(mark)
