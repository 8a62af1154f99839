"""The weekly refresh: stored season tables brought up to date with new results, and a report of what changed.

Only seasons with new results are built again. A new game can change older rows
of its season (a postseason game may precede regular ones in the order of weeks),
so a season is replaced whole; all other seasons are taken over as stored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from yardline.operators import aggregates, conform, dimensions, facts, features
from yardline.plans.context import Warehouse
from yardline.sources.sinks import publish_table, read_published

KEYS = {
    "dim_game": ["game_id"],
    "fct_team_game": ["game_id", "team_id"],
    "mart_team_efficiency": ["game_id", "team"],
    "player_rushing": ["rusher", "season", "team"],
    "season_record": ["team", "season"],
}
# Keys of team versions depend on the team history, not on results.
NOT_COMPARED = {"team_key", "opponent_key"}
LEAST_CHANGE = 1e-9


def season_tables(wh: Warehouse) -> dict[str, DataFrame]:
    """The tables that results change, built from the feeds of ``wh``."""
    return {
        "dim_game": dimensions.dim_game(wh.games, wh.lines),
        "fct_team_game": facts.team_game_fact(wh.games, wh.lines, wh.efficiency, wh.members, wh.dim_team),
        "mart_team_efficiency": features.mart_view(wh.mart),
        "player_rushing": aggregates.player_rushing(wh.clean, wh.members),
        "season_record": aggregates.season_record(wh.games),
    }


def store_season_tables(wh: Warehouse) -> None:
    """The full build: publish every season table."""
    for name, table in season_tables(wh).items():
        publish_table(table, name, partition_by=["season"])


def _seasons_with_news(wh: Warehouse, known_games: DataFrame) -> list[int]:
    """Seasons of settled games that are not stored yet, and of their plays."""
    new = conform.settled_game_rows(wh.games).join(
        known_games.select(F.col("game_id").alias("id")), "id", "left_anti").select(F.col("id").alias("game_id"), "season")
    played = wh.plays.select("game_id", F.col("year").alias("season")).join(new.select("game_id"), "game_id", "left_semi")
    return sorted(r[0] for r in new.select("season").union(played.select("season")).distinct().collect())


def _of_seasons(wh: Warehouse, seasons: list[int]) -> dict[str, DataFrame]:
    """The season tables of some seasons, built from no more than the rows that they need."""
    part = Warehouse(wh.spark, wh.data_dir)
    part.games = wh.games.filter(F.col("season").isin(seasons))
    ids = part.games.select(F.col("id").alias("game_id"))
    part.plays = wh.plays.join(ids, "game_id", "left_semi")
    part.lines = wh.lines.join(ids, "game_id", "left_semi")
    part.stored("efficiency")
    # Rushing lines follow the season of the play, whichever season lists its game.
    plays = conform.clean_plays_light(wh.plays.filter(F.col("year").isin(seasons)))
    return season_tables(part) | {"player_rushing": aggregates.player_rushing(plays, wh.members)}


def _differs(before: str, after: str, is_double: bool) -> Column:
    a, b = F.col(before), F.col(after)
    same = a.eqNullSafe(b)
    return ~(same | F.coalesce(F.abs(a - b) <= LEAST_CHANGE, F.lit(False))) if is_double else ~same


def changes(before: DataFrame, after: DataFrame, key: list[str]) -> DataFrame:
    """One row: how many rows two versions of a table have, and how many are unchanged, changed, removed or added.

    Rows are matched by ``key``, whose values are unique and not NULL.
    """
    values = [f for f in before.schema.fields if f.name not in {*key, *NOT_COMPARED}]
    old = before.select(*key, F.lit(True).alias("in_before"), *[F.col(f.name).alias(f"before_{f.name}") for f in values])
    new = after.select(*key, F.lit(True).alias("in_after"), *[F.col(f.name).alias(f"after_{f.name}") for f in values])
    differs = reduce(Column.__or__, [_differs(f"before_{f.name}", f"after_{f.name}", isinstance(f.dataType, DoubleType))
                                     for f in values])
    was, is_now = F.col("in_before").isNotNull(), F.col("in_after").isNotNull()
    return old.join(new, key, "full_outer").agg(
        F.count_if(was).alias("rows_before"), F.count_if(was & is_now & ~differs).alias("unchanged"),
        F.count_if(was & is_now & differs).alias("changed"), F.count_if(was & ~is_now).alias("removed"),
        F.count_if(~was & is_now).alias("added"), F.count_if(is_now).alias("rows_after"))


def weekly_refresh(spark: SparkSession, data_dir: str | Warehouse) -> DataFrame:
    """Bring the published season tables up to date with the feeds; one row per table says what changed.

    New are settled games that the stored game table lacks, so a missed week is
    caught up and a repeated refresh changes nothing. Results corrected after
    they were stored need the full build.
    """
    wh = Warehouse.of(spark, data_dir)
    stored = {name: read_published(spark, name) for name in KEYS}
    seasons = _seasons_with_news(wh, stored["dim_game"])
    renewed = _of_seasons(wh, seasons) if seasons else {}
    in_news = F.col("season").isin(seasons)
    reports = []
    for name, before in stored.items():
        after = before
        if seasons:
            after = publish_table(before.filter(~in_news).unionByName(renewed[name].select(*before.columns)), name,
                                  partition_by=["season"])
        reports.append(changes(before, after, KEYS[name]).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.union, reports)
