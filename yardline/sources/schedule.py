"""Scheduled games from stored JSON payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# One scheduled game in a payload; absent keys read as NULL, extra keys are ignored.
GAME_JSON = ("array<struct<id: bigint, week: int, startDate: string, neutralSite: boolean, "
             "homeTeam: string, awayTeam: string>>")


def schedule_from_json(payloads: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per game object of each payload; team names are kept as given.

    ``keep`` names payload columns (such as ``fetched_at``) to carry along.
    """
    g = payloads.select("payload_id", "season", *keep, F.inline(F.from_json("payload", GAME_JSON)))
    return g.select("payload_id", F.col("id").alias("game_id"), "season", "week",
                    F.col("startDate").alias("start_date"), F.col("neutralSite").alias("neutral_site"),
                    F.col("homeTeam").alias("home_team"), F.col("awayTeam").alias("away_team"), *keep)


def latest_schedule(payloads: DataFrame) -> DataFrame:
    """One row per scheduled game id: the copy from the most recently fetched payload."""
    from yardline.functions.columns import latest_by
    g = schedule_from_json(payloads, ("fetched_at",)).filter(F.col("game_id").isNotNull())
    return latest_by(g, ["game_id"], ["fetched_at", "payload_id"]).drop("fetched_at")
