"""A play table kept up to date delivery by delivery: a later delivery of a game replaces the earlier one.

A delivery is all rows with one season and pull id. Each is stored once, in its
own folder, and storing it again puts the same rows in the same place. Which
delivery a game's rows come from is decided when the table is read, so neither
a repeated run nor the order of the runs changes the result, and a run writes
no more than what was delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from yardline.operators.cells import join_null_safe

DELIVERY = ["feed_season", "feed_pull_id"]


def store_deliveries(rows: DataFrame, target: str) -> None:
    """Store every delivery found in ``rows``. Rows without a game are dropped and equal rows kept once."""
    (rows.filter(F.col("game_id").isNotNull()).distinct()
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*DELIVERY).parquet(target))


def latest_deliveries(stored: DataFrame) -> DataFrame:
    """Per game: the delivery fetched last (ties: larger season, then pull id) and how many deliveries held the game."""
    held = stored.groupBy("game_id", *DELIVERY).agg(F.max("feed_fetched_at").alias("fetched"))
    # One row per delivery: a delivery counts as fetched when its last row was.
    fetched = stored.groupBy(*DELIVERY).agg(F.max("feed_fetched_at").alias("delivery_fetched"))
    return join_null_safe(held, fetched, DELIVERY).groupBy("game_id").agg(
        F.max(F.struct("delivery_fetched", *DELIVERY)).alias("last"), F.count(F.lit(1)).alias("deliveries")).select(
        "game_id", *[F.col(f"last.{c}").alias(c) for c in DELIVERY], "deliveries")


def current_rows(spark: SparkSession, target: str, schema: str | StructType) -> DataFrame:
    """The table as of all stored deliveries, with the number of ``deliveries`` that held each game."""
    stored = spark.read.schema(schema).parquet(target)
    return join_null_safe(stored, latest_deliveries(stored), ["game_id", *DELIVERY])
