"""Landing raw feeds: bronze tables, write-once season partitions and the ingest log."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system the cluster uses for it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


class EmptyFeedError(ValueError):
    """A feed delivered no rows at all."""


def land_bronze(feeds: dict[str, DataFrame], target: str, season_col: str = "feed_season") -> DataFrame:
    """Write each feed as one bronze table partitioned by season, keeping every
    delivered row, and report rows landed per feed and season.

    The counts are read back from the written tables. A feed with no rows is an error.
    """
    spark = next(iter(feeds.values())).sparkSession
    parts = []
    for name, df in feeds.items():
        path = f"{target.rstrip('/')}/{name}"
        df.write.mode("overwrite").partitionBy(season_col).parquet(path)
        counts = (spark.read.schema(df.schema).parquet(path).groupBy(season_col).agg(F.count(F.lit(1)).alias("rows"))
                  .select(F.lit(name).alias("table_name"), F.col(season_col).cast("int").alias("season"), "rows"))
        parts.append(counts)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.persist()
    landed = {r["table_name"] for r in out.select("table_name").distinct().collect()}
    empty = [n for n in feeds if n not in landed]
    if empty:
        raise EmptyFeedError(f"feeds with no rows: {empty}")
    return out


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder on the file system the cluster uses for it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(source).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.rename(path(source), path(target)):
        raise OSError(f"cannot rename {source} to {target}")


def append_partition(df: DataFrame, path: str, rows: int) -> int:
    """Write ``df`` (known to hold ``rows`` rows) to ``path`` once.

    A complete partition or empty input writes nothing. Rows are written beside
    the partition, under a name that readers skip, and renamed when complete. A
    folder that a stopped write left without its ``_SUCCESS`` marker is renamed
    out of the way and written anew. Returns rows written.
    """
    spark = df.sparkSession
    if rows == 0 or path_exists(spark, f"{path}/_SUCCESS"):
        return 0
    parent, name = path.rsplit("/", 1)
    run = uuid.uuid4().hex
    df.write.parquet(f"{parent}/_writing-{run}-{name}")
    if path_exists(spark, path):
        move(spark, path, f"{parent}/_incomplete-{run}-{name}")
    move(spark, f"{parent}/_writing-{run}-{name}", path)
    return rows


def append_seasons(df: DataFrame, target: str, attempt: int,
                   season_col: str = "feed_season") -> list[tuple[int, int, int]]:
    """Write each season of ``df`` as its own write-once partition ``season=<s>``.

    Season sizes come from one aggregate; each season is then one write, or
    none when its partition already exists. Rows keep their lineage columns
    (pull id, fetch time) and the partition path carries the season.
    """
    sizes = sorted((r[0], r[1]) for r in df.groupBy(season_col).count().collect() if r[0] is not None)
    out = []
    for s, n in sizes:
        rows = df.filter(F.col(season_col) == s).drop(season_col)
        out.append((int(s), attempt, append_partition(rows, f"{target.rstrip('/')}/season={s}", n)))
    return out


def ingest_audit(feeds: dict[str, DataFrame], source: str = "feed-api") -> DataFrame:
    """One audit row per feed, season and pull: rows delivered and the latest fetch time.

    NULL pull ids form their own group; repeated rows are counted.
    """
    parts = [df.groupBy("feed_season", "feed_pull_id").agg(
        F.count(F.lit(1)).alias("rows"), F.max("feed_fetched_at").alias("fetched_at")).select(
        F.lit(name.lower()).alias("table_name"), F.col("feed_season").alias("season"),
        F.col("feed_pull_id").alias("pull_id"), "rows", F.lit(source).alias("source"), "fetched_at")
        for name, df in feeds.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
