"""Session helpers: building a session, checkpointing and output folders.

Jobs that cut lineage (``checkpoint``) or write results use the shared folder
the cluster names in ``spark.checkpoint.dir``. Only when that setting is absent
and Spark runs in local mode (tests, a laptop) does the library pick a fresh
temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "cohortlens.output.dir"
STATE_DIR_CONF = "cohortlens.state.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session with adaptive execution on and the web UI off."""
    builder = (
        SparkSession.builder.master(master)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up on first use."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="cohortlens-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a value computed once (such as a range-partition id) must stay
    the same for every later reader, even after an executor is lost.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def job_state_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """Where a streaming job over ``data_dir`` keeps its progress and results.

    Under ``cohortlens.state.dir`` the folder is the same in every run, so a job
    resumes where it stopped. Without that setting each run starts afresh.
    """
    root = spark.conf.get(STATE_DIR_CONF, None)
    if not root:
        return new_run_dir(spark, job)
    return f"{root.rstrip('/')}/{job_name(job, data_dir)}"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique output folder for one run of ``job``.

    Outputs go under ``cohortlens.output.dir`` when set, else under the
    checkpoint folder. A run never touches folders of earlier runs.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None) or checkpoint_root(spark).rstrip("/") + "/cohortlens-output"
    now = time.time_ns()
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime(now // 10**9))
    return f"{root.rstrip('/')}/{job}/run-{stamp}.{now % 10**9:09d}-{uuid.uuid4().hex[:8]}"


def latest_run_dir(spark: SparkSession, job: str, part: str = "") -> str | None:
    """The output folder of the newest run of ``job`` that finished writing it, or None; ``part`` is a folder within.

    It replaces those of earlier runs for every reader; they are never deleted
    here, so a reader that has one open can finish.
    """
    root = new_run_dir(spark, job).rsplit("/", 1)[0]
    path_of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path_of(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    runs = sorted((s.getPath().toString() for s in fs.listStatus(path_of(root))), reverse=True) if fs.exists(path_of(root)) else []
    written = (f"{run}/{part}".rstrip("/") for run in runs)
    return next((folder for folder in written if fs.exists(path_of(f"{folder}/_SUCCESS"))), None)


def job_name(job: str, data_dir: str) -> str:
    """``job`` over one data folder, so that runs over others don't take its place."""
    return f"{job}/{hashlib.md5(data_dir.rstrip('/').encode()).hexdigest()}"
