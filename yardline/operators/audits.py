"""Compare feeds with one another: betting lines with results, and plays with served player statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardline.operators.conform import consensus_line, flag, settled_games

# Kinds of line and what each forecasts; a spread is given from the home side, with its sign turned.
LINE_FORECASTS = {"spread": "margin", "spread_open": "margin", "over_under": "total", "over_under_open": "total"}
# Yards by category: which plays count, and whose name they count for.
YARD_NAMES = {"rushing": ("rush", "rusher_player_name"), "passing": ("completion", "passer_player_name"),
              "receiving": ("completion", "receiver_player_name")}
YARD_COLUMNS = ("year", "pos_team", "period", "pos_score_diff_start", "yards_gained", "rush", "completion",
                "rusher_player_name", "passer_player_name", "receiver_player_name")


def line_errors(lines: DataFrame, games: DataFrame) -> DataFrame:
    """Per season, bookmaker and kind of line: how far forecasts miss the results of settled games.

    A bookmaker that posts a game twice counts with the mean of its values. The
    consensus of all has a NULL provider.
    """
    values = [F.avg(c).alias(c) for c in LINE_FORECASTS]
    by_book = lines.filter(F.col("provider").isNotNull()).groupBy("game_id", "provider").agg(*values)
    consensus = consensus_line(lines).select("game_id", F.lit(None).cast("string").alias("provider"), *LINE_FORECASTS)
    results = settled_games(games).select("game_id", "season", "margin", "total")
    error = lambda kind, actual: F.col(actual) - (-F.col(kind) if actual == "margin" else F.col(kind))
    errors = by_book.unionByName(consensus).join(results, "game_id").select("season", "provider", F.inline(F.array(*[
        F.struct(F.lit(kind).alias("kind"), error(kind, actual).cast("double").alias("error"))
        for kind, actual in LINE_FORECASTS.items()]))).filter(F.col("error").isNotNull())
    return errors.groupBy("season", "provider", "kind").agg(
        F.count(F.lit(1)).alias("games"), F.avg("error").alias("bias"), F.avg(F.abs("error")).alias("mae"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"))


def player_yards(plays: DataFrame, stats: DataFrame) -> DataFrame:
    """Yards of every player by the plays and by the served statistics, and whether they agree.

    ``plays`` are deduplicated plays with ``YARD_COLUMNS``. Names are compared in
    lower case without outer white space; rows without a name are dropped, as
    are statistics that are no whole number.
    """
    player = lambda c: F.lower(F.regexp_replace(c, r"^\s+|\s+$", "")).alias("player")
    key = ["season", "team", "category", "player"]
    played = plays.select(F.col("year").alias("season"), F.col("pos_team").alias("team"), F.coalesce("yards_gained", F.lit(0)).alias("yards"),
                          F.inline(F.array(*[F.struct(F.lit(category).alias("category"), F.when(flag(counts), player(name)).alias("player"))
                                             for category, (counts, name) in YARD_NAMES.items()])))
    number = F.replace("stat", F.lit(","), F.lit(""))
    served = stats.filter((F.col("stat_type") == "YDS") & F.col("category").isin(*YARD_NAMES) & number.rlike("^[+-]?[0-9]{1,18}$")).select(
        "season", "team", "category", player("player"), number.cast("bigint").alias("yards"))
    named = F.col("player") != ""
    both = (played.filter(named).groupBy(*key).agg(F.sum("yards").alias("played_yards"))
            .join(served.filter(named).groupBy(*key).agg(F.max("yards").alias("served_yards")), key, "full_outer"))
    status = (F.when(F.col("served_yards").isNull(), "plays_only").when(F.col("played_yards").isNull(), "stats_only")
              .when(F.col("played_yards") == F.col("served_yards"), "match").otherwise("differs"))
    return both.select(*key, "played_yards", "served_yards", status.alias("status"))
