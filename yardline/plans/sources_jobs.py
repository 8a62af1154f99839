"""Source jobs: landing, write-once partitions, the ingest log, stored pages and payloads."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.operators import names, quality
from yardline.plans.context import Warehouse
from yardline.sources import deliveries, landing, pages, schedule
from yardline.sources.feeds import FEED_DDL, SEASON_FEEDS, scan_csv_by_name
from yardline.sources.sinks import publish_table
from yardline.sources.storage import new_output_dir, work_root

log = logging.getLogger(__name__)

AUDITED_FEEDS = ("plays", "games", "betting_lines", "sp_ratings", "team_seasons")


def land_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the six season feeds as bronze tables partitioned by season; rows per feed and season."""
    wh = Warehouse.of(spark, data_dir)
    feeds = {n: wh.feed(n) for n in SEASON_FEEDS}
    return landing.land_bronze(feeds, new_output_dir(spark, "bronze"))


def append_season_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each season of the game feed once, then repeat the write as after a restart.

    The second attempt finds every partition in place and writes nothing.
    """
    games = Warehouse.of(spark, data_dir).games
    target = new_output_dir(spark, "games_by_season")
    rows = landing.append_seasons(games, target, 1) + landing.append_seasons(games, target, 2)
    return spark.createDataFrame(rows, "season int, attempt int, rows_written bigint")


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit rows per feed, season and pull, appended to the ingest log table."""
    wh = Warehouse.of(spark, data_dir)
    audit = landing.ingest_audit({n: wh.feed(n) for n in AUDITED_FEEDS})
    stored = new_output_dir(spark, "ingest_audit")
    audit.write.parquet(stored)
    out = spark.read.parquet(stored)
    out.write.mode("append").parquet(f"{work_root(spark)}/yardline/ingest_log")
    return out


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest load time, total rows and loads per source of the ingest log."""
    return quality.load_summary(Warehouse.of(spark, data_dir).feed("ingest_log"))


def land_csv_plays(spark: SparkSession, files: list[str]) -> DataFrame:
    """Land play files in CSV, whose columns may differ, as one bronze table partitioned by season."""
    return publish_table(scan_csv_by_name(spark, files, FEED_DDL["plays"]), "bronze_csv_plays", partition_by=["feed_season"])


def apply_play_deliveries(plays: DataFrame, target: str | None = None) -> DataFrame:
    """Bring the play table in the folder ``target`` (a new one by default) up to date with the deliveries in ``plays``.

    The updated table is published for readers. Returns one row per game: the
    delivery that it now comes from, how many held it, its plays and their EPA.
    """
    spark = plays.sparkSession
    target = target or new_output_dir(spark, "play_deliveries")
    deliveries.store_deliveries(plays, target)
    table = publish_table(deliveries.current_rows(spark, target, plays.schema), "delivered_plays", partition_by=["feed_season"])
    return table.groupBy("game_id", "feed_season", "feed_pull_id", "deliveries").agg(
        F.count(F.lit(1)).alias("plays"), F.sum("EPA").alias("epa_total")).select(
        "game_id", "feed_season", "feed_pull_id", "deliveries", "plays", "epa_total")


def recruiting_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class ranks per page and team, from the stored ranking pages."""
    return pages.extract_rank_table(Warehouse.of(spark, data_dir).feed("recruiting_pages"))


def recruiting_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract class ranks from stored pages, reporting pages without a rank table."""
    raw = Warehouse.of(spark, data_dir).feed("recruiting_pages")
    missing = publish_table(pages.pages_without_rank_table(raw), "pages_without_rank_table")
    if n_missing := missing.count():
        log.warning("%d pages have no rank table; the table pages_without_rank_table names them", n_missing)
    return pages.extract_rank_table(raw)


def resolve_team_names(spark: SparkSession, data_dir: str, aliases: Mapping[str, str] = names.ALIASES) -> DataFrame:
    """The team behind every name that the rating, ranking and player feeds use, and how it was found."""
    wh = Warehouse.of(spark, data_dir)
    used = {"ratings": wh.ratings_raw, "recruiting": recruiting_table(spark, data_dir), "player_stats": wh.feed("player_stats")}
    given = quality.union_all([df.filter(F.col("team").isNotNull()).select(F.lit(source).alias("source"), F.col("team").alias("name"))
                               .distinct() for source, df in used.items()])
    return names.resolve_names(given, wh.team_seasons.select("school", "team_id"), aliases)


def schedule_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per scheduled game of the stored schedule payloads."""
    return schedule.schedule_from_json(Warehouse.of(spark, data_dir).feed("schedule_payloads"))


def incremental_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the game feed through the streaming landing job twice with one
    checkpoint, as a scheduled job and its rerun; the rerun lands nothing."""
    from yardline.streaming import land_incrementally
    root = new_output_dir(spark, "stream_landing")
    runs = []
    for attempt in (1, 2):
        # As a pattern, the path may be a file or a folder of part files.
        n = land_incrementally(spark, f"{data_dir}/games.parquet*", "*.parquet", FEED_DDL["games"], f"{root}/games",
                               f"{root}/_checkpoint")
        if attempt == 1 and n == 0:
            raise landing.EmptyFeedError("the game feed delivered no rows")
        runs.append((attempt, n))
    return spark.createDataFrame(runs, "attempt int, rows_landed bigint")
