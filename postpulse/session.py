"""Session helpers: where a job may write its intermediate and output folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When it is unset and Spark runs in local mode, a fresh local folder is
    made and set; on a cluster an unset folder is an error, since a
    machine-local folder is not visible to every executor.
    """
    found = spark.conf.get("spark.checkpoint.dir", None)
    if found:
        return found.rstrip("/")
    try:
        context = spark.sparkContext
    except PySparkNotImplementedError:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for a remote session") from None
    found = context.getCheckpointDir()
    if found:
        return found.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="postpulse-checkpoints-")
    context.setCheckpointDir(local)
    return context.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    The copy is computed once, survives lost executors and cuts the lineage.
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, purpose)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
