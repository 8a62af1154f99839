"""Warehouse jobs: staging, silver, dimensions, facts, marts and model feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.functions.columns import normal_cdf
from yardline.models import margins, opponents
from yardline.operators import aggregates, conform, dimensions, facts, features, ranking
from yardline.plans.context import Warehouse
from yardline.sources.sinks import export_feed, publish_table
from yardline.sources.storage import new_output_dir


def stage_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, renamed game feed; one row per game id."""
    return conform.stage_games(Warehouse.of(spark, data_dir).games)


def settled_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed games with both scores: margin, total and whether the home side won."""
    return conform.settled_games(Warehouse.of(spark, data_dir).games)


def team_game_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two rows per settled game, one per side."""
    return conform.team_game_sides_view(Warehouse.of(spark, data_dir).games)


def clean_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned plays with a stable row key, written once as the silver play table."""
    return publish_table(conform.clean_plays(Warehouse.of(spark, data_dir).plays), "clean_plays")


def consensus_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """One consensus betting line per game."""
    return Warehouse.of(spark, data_dir).consensus


def conform_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One rating row per season and team name."""
    return Warehouse.of(spark, data_dir).ratings


def team_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 team history from all season snapshots."""
    return dimensions.team_history(Warehouse.of(spark, data_dir).team_seasons)


def team_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the last season's team batch into the stored history of earlier seasons.

    The history of all but the last season is written, the merge result is
    written to a new location, and the same batch is merged again into that
    result to confirm the step is a no-op on rerun.
    """
    wh = Warehouse.of(spark, data_dir)
    snaps = dimensions.season_batches(wh.team_seasons)
    seasons = sorted(r[0] for r in snaps.select("season").distinct().collect())
    last, prev = seasons[-1], (seasons[-2] if len(seasons) > 1 else seasons[-1] - 1)
    earlier = wh.team_seasons.filter(F.col("feed_season") < last)
    history = (publish_table(dimensions.team_history(earlier), "team_history")
               if len(seasons) > 1 else spark.createDataFrame([], ", ".join(
                   f"{c} {t}" for c, t in zip(dimensions.HISTORY_COLUMNS,
                                              ["bigint", "string", "string", "string", "string",
                                               "int", "int", "boolean"]))))
    batch = snaps.filter(F.col("season") == last)
    merged = publish_table(dimensions.team_history_merge(history, prev, batch, last), "team_history")
    return dimensions.team_history_merge(merged, last, batch, last)


def dim_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team dimension with inclusive validity ranges and an unknown member."""
    return Warehouse.of(spark, data_dir).dim_team


def dim_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week dimension over the calendar feed and the weeks with games."""
    wh = Warehouse.of(spark, data_dir)
    return dimensions.dim_calendar(wh.calendar, wh.games)


def dim_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settled games with the consensus line."""
    wh = Warehouse.of(spark, data_dir)
    return dimensions.dim_game(wh.games, wh.lines)


def side_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offensive and defensive EPA efficiency per game and team."""
    return Warehouse.of(spark, data_dir).efficiency


def fct_team_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team-game fact, written partitioned by season."""
    wh = Warehouse.of(spark, data_dir)
    fact = facts.team_game_fact(wh.games, wh.lines, wh.efficiency, wh.members, wh.dim_team)
    return publish_table(fact, "fct_team_game", partition_by=["season"])


def fct_play(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play fact with game and week keys."""
    wh = Warehouse.of(spark, data_dir)
    return facts.play_fact(wh.clean_keyed, wh.games)


def fct_drive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drive fact: one row per possession, written as a table."""
    plays = conform.clean_plays_light(Warehouse.of(spark, data_dir).plays, facts.DRIVE_COLUMNS)
    return publish_table(facts.drive_fact(plays), "fct_drive")


def margin_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opponent-adjusted rating in points of every team and season, from game margins alone."""
    return margins.margin_ratings(conform.team_game_sides(Warehouse.of(spark, data_dir).games))


def adjusted_efficiency(spark: SparkSession, data_dir: str, penalty: float = 100.0) -> DataFrame:
    """Offence and defence of every team and season in expected points per play, adjusted for the opponents met."""
    plays = conform.clean_plays_light(Warehouse.of(spark, data_dir).plays, facts.EFFICIENCY_COLUMNS)
    return opponents.adjusted_efficiency(plays.filter(facts.eligible_scrimmage(plays)).select(
        F.col("year").alias("season"), F.col("pos_team").alias("offence"), F.col("def_pos_team").alias("defence"),
        F.col("EPA").alias("points")), penalty)


def entering_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form entering each member team-game from earlier games of the season."""
    return features.entering_form_view(features.entering_form(Warehouse.of(spark, data_dir).member_sides))


def mart_team_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """The team-efficiency mart, written as a table."""
    return publish_table(features.mart_view(Warehouse.of(spark, data_dir).mart), "mart_team_efficiency")


def player_rushing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season rushing lines per rusher and team."""
    wh = Warehouse.of(spark, data_dir)
    return aggregates.player_rushing(wh.clean, wh.members)


def team_game_passing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passing volume and efficiency per game and member offence."""
    return Warehouse.of(spark, data_dir).passing


def team_style_profile(spark: SparkSession, data_dir: str, min_games: int = 8) -> DataFrame:
    """Seven style features per member team-season."""
    wh = Warehouse.of(spark, data_dir)
    return aggregates.team_style_profile(wh.clean, wh.members, min_games)


def ep_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean pre-play expected points by down and yards to goal."""
    return aggregates.expected_points_surface(Warehouse.of(spark, data_dir).clean)


def season_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member team-season EPA efficiency (eight games or more)."""
    return Warehouse.of(spark, data_dir).season_efficiency(8)


def _export(df: DataFrame, name: str) -> DataFrame:
    stored = publish_table(df, name)
    export_feed(stored, new_output_dir(df.sparkSession, f"{name}_csv"))
    return stored


def plays_model_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play-level model feed, also exported as CSV."""
    return _export(Warehouse.of(spark, data_dir).plays_feed, "plays_model")


def game_model_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Game-level entering-form differences for the win model, also exported as CSV."""
    return _export(Warehouse.of(spark, data_dir).game_feed, "game_model")


def game_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous-season differences per settled game."""
    return Warehouse.of(spark, data_dir).priors


def schedule_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating of opponents faced per team-season."""
    wh = Warehouse.of(spark, data_dir)
    return features.schedule_strength(wh.games, wh.ratings)


def rest_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of rest and distance travelled for each side of every game."""
    wh = Warehouse.of(spark, data_dir)
    return features.rest_and_travel(wh.games, wh.team_seasons)


def season_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Won-lost record and scoring per team-season."""
    return aggregates.season_record(Warehouse.of(spark, data_dir).games)


def season_yardage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yards for and against and big-play share per team-season."""
    return aggregates.season_yardage(Warehouse.of(spark, data_dir).clean)


def margin_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's margins for a season, in game order."""
    return aggregates.margin_series(Warehouse.of(spark, data_dir).games)


def competition_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rank of teams within each season."""
    r = Warehouse.of(spark, data_dir).ratings.select("season", "team", "sp_rating")
    return ranking.competition_rank(r, ["season"], "sp_rating")


def percentile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average-rank percentiles of each team on four rating axes per season."""
    r = Warehouse.of(spark, data_dir).ratings
    r = ranking.average_rank_percentiles(r, ["season"], [
        ("sp_rating", "pct_rating", False), ("offense_rating", "pct_offense", False),
        ("defense_rating", "pct_defense", True), ("sos", "pct_sos", False)])
    return r.select("team", "season", "pct_rating", "pct_offense", "pct_defense", "pct_sos")


def top_teams_by_net_epa(spark: SparkSession, data_dir: str, min_games: int = 8, n: int = 12) -> DataFrame:
    """The n most efficient member teams of each season by mean net EPA."""
    se = Warehouse.of(spark, data_dir).season_efficiency(min_games).filter(F.col("net_epa").isNotNull())
    top = ranking.top_n_per_group(se, ["season"], [F.col("net_epa").desc(), F.col("team").asc()], n)
    return top.select("season", F.col("rank").cast("int"), "team", "games", "net_epa")


def metric_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, median, max and leading and trailing team of the latest season's metrics."""
    wh = Warehouse.of(spark, data_dir)
    se = wh.season_efficiency(1)
    latest = wh.latest(se)
    se = se.filter(F.col("season") == latest)
    return aggregates.metric_distribution(
        se, "team", {"net_epa": True, "off_epa": True, "win_pct": True, "def_epa": False})


def category_leaders(spark: SparkSession, data_dir: str, season: int | None = None) -> DataFrame:
    """Top player by yards per team and stat category (latest season by default)."""
    stats = Warehouse.of(spark, data_dir).feed("player_stats")
    if season is None:
        season = stats.agg(F.max("season")).first()[0]
    return aggregates.category_leaders(stats, season)


def market_probability(spark: SparkSession, data_dir: str, sd: float = 13.5) -> DataFrame:
    """Home win probability implied by each game's consensus spread."""
    c = Warehouse.of(spark, data_dir).consensus
    return c.select("game_id", "spread", normal_cdf(-F.col("spread") / sd).alias("market_win_prob"))
