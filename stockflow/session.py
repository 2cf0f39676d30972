"""Session settings and shared working folders.

Every calendar rule in the library (days, hours, months) is UTC, so the
session time zone is pinned to UTC before any table is read.  Jobs that write
intermediate or final tables put them under the folder the cluster names in
``spark.checkpoint.dir``; that folder is shared by all executors, so written
tables and checkpoints survive the loss of an executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, which all calendar rules assume."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def small_batches(spark: SparkSession) -> None:
    """Send rows to Python workers in batches of about 2 MB, unless the session has a limit of its own.

    Whole texts are long: a batch of 10,000 takes tens of megabytes several
    times over, in the executor and in each of its workers.
    """
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(limit, None) is None:
        spark.conf.set(limit, "2000000")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Where the cluster names none, a folder under the session's warehouse, which
    all executors share as well.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        spark.sparkContext.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints")
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/stockflow/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as Parquet to ``folder`` and read it back.

    This cuts the lineage: later steps read the written files instead of
    recomputing the plan, and a lost executor costs only a file re-read.
    """
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)
