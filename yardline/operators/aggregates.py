"""Season-level and play-level aggregates; each is one partial-then-final aggregate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardline.operators import cells
from yardline.operators.conform import team_game_sides
from yardline.operators.facts import keep_members


def season_efficiency(sides: DataFrame, min_games: int = 8) -> DataFrame:
    """Per member team-season: games, win rate and plain means of per-game EPA.

    ``sides`` are member sides with per-game efficiency; a tie counts as a loss.
    """
    agg = sides.groupBy("team", "season").agg(
        F.count(F.lit(1)).alias("games"),
        F.avg(F.col("won").cast("double")).alias("win_pct"),
        F.avg("net_epa").alias("net_epa"), F.avg("off_epa_per_play").alias("off_epa"),
        F.avg("def_epa_per_play").alias("def_epa"),
        F.avg("off_success_rate").alias("off_success_rate"),
        F.avg("def_success_rate").alias("def_success_rate"))
    return agg.filter(F.col("games") >= min_games)


def season_record(games: DataFrame) -> DataFrame:
    """Won-lost record and mean points for and against per team name and season."""
    s = team_game_sides(games)
    agg = s.groupBy("team", "season").agg(
        F.count(F.lit(1)).alias("games"), F.count_if(F.col("won")).alias("wins"),
        F.avg(F.col("points_for").cast("double")).alias("points_for_avg"),
        F.avg(F.col("points_against").cast("double")).alias("points_against_avg"))
    agg = agg.withColumn("losses", F.col("games") - F.col("wins"))
    return agg.select("team", "season", "games", "wins", "losses", "points_for_avg", "points_against_avg",
                      F.concat_ws("-", F.col("wins").cast("string"), F.col("losses").cast("string")).alias("record"))


def season_yardage(clean: DataFrame, big: int = 15) -> DataFrame:
    """Yards gained and allowed per team-season over all clean plays, and the
    share of non-garbage scrimmage plays (as offence) gaining ``big`` or more."""
    scrim = ~F.col("is_garbage_time") & ((F.col("rush") == 1) | (F.col("pass") == 1))
    rows = clean.select(
        F.col("year").alias("season"), "game_id",
        F.inline(F.array(
            F.struct(F.col("pos_team").alias("team"), F.lit(True).alias("off"),
                     F.col("yards_gained").alias("yards"), scrim.alias("scrim")),
            F.struct(F.col("def_pos_team").alias("team"), F.lit(False).alias("off"),
                     F.col("yards_gained").alias("yards"), scrim.alias("scrim")))))
    off = F.col("off")
    scrim_off = off & F.col("scrim")
    agg = rows.groupBy("team", "season").agg(
        F.count_distinct(F.when(off, F.col("game_id"))).alias("games"),
        F.sum(F.when(off, F.col("yards"))).cast("bigint").alias("yards_for"),
        F.sum(F.when(~off, F.col("yards"))).cast("bigint").alias("yards_allowed"),
        F.count_if(scrim_off).alias("_n_scrim"),
        F.count_if(scrim_off & (F.col("yards") >= big)).alias("_n_big"))
    return agg.select(
        "team", "season", "games", "yards_for", "yards_allowed",
        F.try_divide(F.col("yards_for").cast("double"), F.col("games")).alias("yards_per_game"),
        F.try_divide(F.col("_n_big").cast("double"), F.col("_n_scrim")).alias("big_play_rate"))


def margin_series(games: DataFrame, order: Sequence[str] = ("week", "game_id")) -> DataFrame:
    """Each team's point margins in a season as an array in game order.

    Collected per team-season: a season has a bounded number of games.
    """
    s = team_game_sides(games)
    packed = F.struct(*[F.col(c) for c in order], F.col("margin"))
    agg = s.groupBy("team", "season").agg(F.array_sort(F.collect_list(packed)).alias("_m"))
    return agg.select("team", "season", F.size("_m").alias("games"),
                      F.transform("_m", lambda x: x["margin"]).alias("margins"))


def player_rushing(clean: DataFrame, members: DataFrame) -> DataFrame:
    """Season rushing line per rusher, season and team over named non-garbage
    rushes with yards, with odd and even play-number splits."""
    r = clean.filter((F.col("rush") == 1) & ~F.col("is_garbage_time")
                     & F.col("rusher_player_name").isNotNull() & F.col("yards_gained").isNotNull())
    r = keep_members(r, members, "pos_team")
    odd = (F.col("game_play_number") % 2) != 0
    even = (F.col("game_play_number") % 2) == 0
    agg = r.groupBy(F.col("rusher_player_name").alias("rusher"), F.col("year").alias("season"),
                    F.col("pos_team").alias("team")).agg(
        F.count(F.lit(1)).alias("rush_attempts"),
        F.sum("yards_gained").cast("bigint").alias("rush_yards"),
        F.count_if(F.col("touchdown") == 1).alias("rush_tds"),
        F.avg(F.col("yards_gained").cast("double")).alias("yards_per_carry"),
        F.avg("EPA").alias("rush_epa_per_attempt"), F.sum("EPA").alias("rush_epa_total"),
        F.count_if(F.col("success") == 1).alias("_ok"),
        F.count_if(odd).alias("attempts_odd"), F.count_if(even).alias("attempts_even"),
        F.avg(F.when(odd, F.col("yards_gained").cast("double"))).alias("ypc_odd"),
        F.avg(F.when(even, F.col("yards_gained").cast("double"))).alias("ypc_even"))
    return agg.select("rusher", "season", "team", "rush_attempts", "rush_yards", "rush_tds",
                      "yards_per_carry", "rush_epa_per_attempt", "rush_epa_total",
                      (F.col("_ok") / F.col("rush_attempts")).alias("rush_success_rate"),
                      "attempts_odd", "attempts_even", "ypc_odd", "ypc_even")


def team_style_profile(clean: DataFrame, members: DataFrame, min_games: int = 8) -> DataFrame:
    """Seven style features per member team-season, from non-garbage rushes and
    pass attempts with EPA; needs ``min_games`` distinct games on offence."""
    e = clean.filter(~F.col("is_garbage_time") & ((F.col("rush") == 1) | (F.col("pass_attempt") == 1))
                     & F.col("EPA").isNotNull())
    rows = e.select(
        F.col("year").alias("season"), "game_id",
        F.inline(F.array(
            F.struct(F.col("pos_team").alias("team"), F.lit(True).alias("off"), F.col("EPA").alias("epa"),
                     F.coalesce(F.col("success") == 1, F.lit(False)).alias("ok"),
                     (F.col("rush") == 1).alias("is_rush")),
            F.struct(F.col("def_pos_team").alias("team"), F.lit(False).alias("off"), F.col("EPA").alias("epa"),
                     F.coalesce(F.col("success") == 1, F.lit(False)).alias("ok"),
                     (F.col("rush") == 1).alias("is_rush")))))
    rows = keep_members(rows, members, "team")
    off = F.col("off")
    agg = rows.groupBy("team", "season").agg(
        F.count_distinct(F.when(off, F.col("game_id"))).alias("games"),
        F.count_if(off).alias("_n_off"),
        F.avg(F.when(off, F.col("epa"))).alias("off_epa_play"),
        F.count_if(off & F.col("ok")).alias("_ok_off"),
        F.avg(F.when(off & F.col("ok"), F.col("epa"))).alias("off_explosiveness"),
        F.count_if(off & F.col("is_rush")).alias("_rush_off"),
        F.avg(F.when(~off, F.col("epa"))).alias("def_epa_play"),
        F.count_if(~off).alias("_n_def"), F.count_if(~off & F.col("ok")).alias("_ok_def"))
    agg = agg.filter(F.col("games") >= min_games)
    return agg.select(
        "team", "season", "games", "off_epa_play",
        F.try_divide(F.col("_ok_off").cast("double"), F.col("_n_off")).alias("off_success_rate"),
        "off_explosiveness",
        F.try_divide(F.col("_rush_off").cast("double"), F.col("_n_off")).alias("rush_rate"),
        F.try_divide(F.col("_n_off").cast("double"), F.col("games")).alias("off_pace"),
        "def_epa_play",
        F.try_divide(F.col("_ok_def").cast("double"), F.col("_n_def")).alias("def_success_rate"))


def expected_points_surface(clean: DataFrame, min_n: int = 20) -> DataFrame:
    """Mean pre-play expected points by down and yards to goal, non-garbage."""
    p = clean.filter(~F.col("is_garbage_time") & F.col("down").between(1, 4)
                     & F.col("yards_to_goal").between(1, 99) & F.col("ep_before").isNotNull())
    agg = p.groupBy("down", "yards_to_goal").agg(
        F.avg("ep_before").alias("expected_points"), F.count(F.lit(1)).alias("n_plays"))
    return agg.filter(F.col("n_plays") >= min_n)


def metric_distribution(df: DataFrame, entity: str, metrics: dict[str, bool]) -> DataFrame:
    """Per metric, over non-NULL values: min, median, max, and the leading and
    trailing entity. ``metrics`` maps a column to True when high is good; ties
    go to the entity name first in order."""
    long = df.select(entity, F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"),
                 F.lit(hi).alias("high_good")) for m, hi in metrics.items()])).alias("_x")
    ).select(entity, "_x.*").filter(F.col("value").isNotNull())
    # The median comes from rank counts, so one metric's values are never buffered in one task.
    med = cells.exact_quantile(long, ["metric"], "value", 0.5, "median")
    agg = (long.groupBy("metric", "high_good").agg(F.min("value").alias("min"), F.max("value").alias("max"))
           .join(med, "metric"))
    # The top entity with the first name on ties: among rows at the max value, the min name.
    top = (long.join(agg.select("metric", F.col("max").alias("_mx")), "metric")
           .filter(F.col("value") == F.col("_mx")).groupBy("metric").agg(F.min(entity).alias("_top")))
    bottom = (long.join(agg.select("metric", F.col("min").alias("_mn")), "metric")
              .filter(F.col("value") == F.col("_mn")).groupBy("metric").agg(F.min(entity).alias("_bot")))
    out = agg.join(top, "metric").join(bottom, "metric")
    return out.select(
        "metric", "min", "median", "max",
        F.when(F.col("high_good"), F.col("_top")).otherwise(F.col("_bot")).alias("leader"),
        F.when(F.col("high_good"), F.col("_bot")).otherwise(F.col("_top")).alias("trailer"))


def category_leaders(stats: DataFrame, season: int) -> DataFrame:
    """Top player by yards per team and stat category for one season.

    Long stats are pivoted per player; yards and touchdowns are parsed after
    removing thousands commas, unparsable or missing as 0, the largest value
    winning among repeated rows. Ties go to the name first in code-point order.
    """
    s = stats.filter(F.col("season") == season)
    parsed = F.coalesce(F.regexp_replace(F.trim(F.col("stat")), ",", "").try_cast("bigint"), F.lit(0))
    s = s.withColumn("_v", parsed)
    per_player = s.groupBy("team", "category", "player").agg(
        F.max(F.when(F.col("stat_type") == "YDS", F.col("_v"))).alias("yards"),
        F.max(F.when(F.col("stat_type") == "TD", F.col("_v"))).alias("touchdowns"))
    per_player = per_player.select("team", "category", "player",
                                   F.coalesce("yards", F.lit(0)).alias("yards"),
                                   F.coalesce("touchdowns", F.lit(0)).alias("touchdowns"))
    # Most yards, then the smallest name: max over (yards, inverted name order) via two steps.
    best = per_player.groupBy("team", "category").agg(F.max("yards").alias("_best"))
    lead = (per_player.join(best, ["team", "category"]).filter(F.col("yards") == F.col("_best"))
            .groupBy("team", "category").agg(F.min(F.struct("player", "yards", "touchdowns")).alias("_l")))
    return lead.select("team", "category", F.col("_l.player").alias("leader"),
                       F.col("_l.yards").cast("bigint").alias("yards"),
                       F.col("_l.touchdowns").cast("bigint").alias("touchdowns"))
