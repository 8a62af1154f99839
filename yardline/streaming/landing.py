"""Land new feed files as they arrive, exactly once.

A file-source stream over the landing folder feeds a Parquet sink partitioned
by season. The stream's checkpoint records which files were taken, so a rerun
after a stop (or a lost executor) lands only files it has not landed before;
``availableNow`` processes what is there and stops, which suits a scheduled
batch job as well as a long-running one.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def land_incrementally(spark: SparkSession, source_dir: str, file_glob: str, schema: str, target: str,
                       checkpoint: str, fmt: str = "parquet", season_col: str = "feed_season",
                       recursive: bool = False) -> int:
    """Append the rows of not-yet-landed files matching ``file_glob`` under
    ``source_dir`` to ``target`` (partitioned by ``season_col``).

    Returns the number of rows this run landed.
    """
    before = _count(spark, target, schema)
    reader = (spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
              .option("recursiveFileLookup", recursive))
    if fmt == "csv":
        reader = reader.option("header", True)
    stream = reader.format(fmt).load(source_dir).withColumn("_landed_at", F.current_timestamp())
    q = (stream.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
         .partitionBy(season_col).trigger(availableNow=True).outputMode("append").start())
    q.awaitTermination()
    return _count(spark, target, schema) - before


def _count(spark: SparkSession, target: str, schema: str) -> int:
    from yardline.sources.landing import path_exists
    if not path_exists(spark, f"{target}/_spark_metadata"):
        return 0
    return spark.read.schema(schema).parquet(target).count()
