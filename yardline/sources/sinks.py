"""Sinks: published tables and exported feeds."""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from yardline.sources.landing import path_exists
from yardline.sources.storage import work_root


def published_root(spark: SparkSession, name: str) -> str:
    return f"{work_root(spark)}/yardline/published/{name}"


def read_published(spark: SparkSession, name: str) -> DataFrame:
    """The table last published under ``name``: its latest version that was written to the end."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(published_root(spark, name))
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    versions = sorted((v.getPath().toString() for v in fs.listStatus(root)), reverse=True) if fs.exists(root) else []
    for version in versions:
        if path_exists(spark, f"{version}/_SUCCESS"):
            return spark.read.parquet(version)
    raise LookupError(f"no table is published as {name}")


def publish_table(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet (optionally partitioned) as the new version of the
    table ``name`` and return the stored table, so later steps read the written
    result instead of recomputing its lineage.

    Versions are named by their time, and ``read_published`` takes the latest
    complete one, so a rerun replaces the table at once and readers never see
    half of it. Older versions stay until the shared folder is cleared.
    """
    spark = df.sparkSession
    path = f"{published_root(spark, name)}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    w = df.write
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    out = spark.read.parquet(path)
    # Partition columns come back last; restore the column order.
    return out.select(*df.columns)


def export_feed(df: DataFrame, path: str) -> str:
    """Write a feed as CSV with a header, NULL as an empty field and flags as 0/1."""
    cols = [F.col(f.name).cast("int").alias(f.name) if isinstance(f.dataType, BooleanType) else F.col(f.name)
            for f in df.schema.fields]
    df.select(*cols).write.mode("overwrite").option("header", True).option("nullValue", "").option(
        "emptyValue", "").csv(path)
    return path
