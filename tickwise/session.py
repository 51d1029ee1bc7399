"""Where jobs keep their state tables, landing tables and stream checkpoints.

Everything a job writes lives under the shared folder the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a fresh
private folder, so that tests and notebooks work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; a fresh local folder on a local master only."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="tickwise-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, so runs never see each other's files."""
    return f"{shared_root(spark)}/tickwise/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and cut its lineage with a reliable checkpoint.

    The checkpoint goes to the shared checkpoint folder, so a lost executor costs a
    re-read rather than a recomputation of the whole plan. The rows are persisted while
    the checkpoint is written, otherwise Spark would compute the plan twice.
    """
    shared_root(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
