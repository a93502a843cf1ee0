"""Spark session helpers shared by the command line, the tests and the jobs."""

from __future__ import annotations

import os
import re
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def build_session(master: str | None = "local[*]", app: str = "labprep",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session tuned for these jobs.

    Adaptive execution stays on so joins against small runtime tables become broadcast
    joins only after their size has been measured, and skewed partitions are split.
    Arrow batches are kept small because image rows are large. ``master=None`` leaves the
    master to ``spark-submit`` or the cluster's defaults, ``shuffle_partitions=None`` the number of
    shuffle partitions; adaptive execution merges small partitions but adds none, so raise it with the data.
    """
    builder = (
        SparkSession.builder.appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "64")
        .config("spark.sql.files.maxPartitionBytes", str(64 * 1024 * 1024))
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder all executors share, as named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at shared storage, and ``ValueError`` is raised without
    it. A local run gets a fresh folder, which becomes the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="labprep-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    elif spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique output folder below the shared folder for one run of a job."""
    path = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used where one intermediate (the catalog, the pairs) feeds several later steps, so file
    contents are read and hashed once. The copy lives on shared storage, so it survives the
    loss of any executor.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_report(report: DataFrame, job: str, name: str) -> None:
    """Keep a side result of a job, such as its rejects, below the shared folder: one folder per run."""
    report.write.parquet(f"{shared_dir(report.sparkSession)}/reports/{job}/{name}/run={time.time_ns()}")


def read_report(spark: SparkSession, job: str, name: str) -> DataFrame:
    """The report that the latest run of ``job`` stored under ``name``."""
    runs = spark.read.parquet(f"{shared_dir(spark)}/reports/{job}/{name}")
    latest = [f.rsplit("run=", 1)[1].split("/")[0] for f in runs.inputFiles()]
    return runs.where(F.col("run") == int(max(latest))).drop("run")
