"""Where jobs write: a fresh folder under the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master with no setting, a private temporary folder is created
    and set, so tests and single-machine runs work; on a cluster the setting is
    required, as a machine-local folder would not be visible to executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="yardline-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A folder path no earlier run used, for one job's outputs."""
    return f"{work_root(spark)}/yardline/{name}/{uuid.uuid4().hex}"


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and return a DataFrame that
    reads it back, cutting the lineage.

    Iterative fits read their input once per step; after this each step plans
    a scan of the stored rows instead of the whole upstream plan, and a lost
    executor costs a re-read, not a recomputation.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store_columns(df):
    """Like ``materialize``, but in Parquet: smaller, and readers load only the columns they use. For wide tables."""
    path = new_output_dir(df.sparkSession, "tables")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
