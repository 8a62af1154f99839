"""Staging and silver: typed, cleaned and conformed feeds.

Every function takes and returns DataFrames and stays lazy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yardline.functions.columns import garbage_time, latest_by, surrogate_key


def stage_games(games: DataFrame) -> DataFrame:
    """Typed, renamed game header; one row per id, the latest fetched row winning."""
    staged = games.select(
        F.col("id").alias("game_id"), "season", "week", "season_type", "start_date",
        F.col("completed").alias("is_completed"),
        F.col("neutral_site").alias("is_neutral_site"),
        F.col("conference_game").alias("is_conference_game"),
        F.col("home_id").alias("home_team_id"), "home_team", "home_conference", "home_points",
        F.col("away_id").alias("away_team_id"), "away_team", "away_conference", "away_points",
        F.col("feed_fetched_at").alias("fetched_at"),
        # Full row order for a deterministic pick among same-time copies.
        F.col("feed_pull_id").alias("_pull"),
    )
    staged = staged.filter(F.col("game_id").isNotNull())
    out = latest_by(staged, ["game_id"], ["fetched_at", "_pull", "home_points", "away_points"])
    return out.drop("_pull")


def settled_games(games: DataFrame) -> DataFrame:
    """Completed games with both scores, adding margin, total and ``home_won``.

    ``home_won`` is NULL on a tie, so a tie is neither a home win nor a loss.
    """
    g = games.filter(F.col("completed") & F.col("home_points").isNotNull()
                     & F.col("away_points").isNotNull())
    margin = F.col("home_points") - F.col("away_points")
    return g.select(
        F.col("id").alias("game_id"), "season", "week", "season_type",
        F.col("home_id").alias("home_team_id"), F.col("away_id").alias("away_team_id"),
        "home_points", "away_points",
        margin.alias("margin"),
        (F.col("home_points") + F.col("away_points")).alias("total"),
        F.when(margin != 0, margin > 0).alias("home_won"),
    )


def settled_game_rows(games: DataFrame) -> DataFrame:
    """Settled games keeping the raw header columns (names, sites, dates)."""
    return games.filter(F.col("completed") & F.col("home_points").isNotNull()
                        & F.col("away_points").isNotNull())


def team_game_sides(games: DataFrame) -> DataFrame:
    """Two rows per settled game, one per side, with team and opponent swapped.

    Both sides come from one scan through ``inline`` of a two-element array.
    ``is_home`` is NULL for both sides at a neutral site; a tie is not won.
    """
    g = settled_game_rows(games)
    neutral = F.coalesce(F.col("neutral_site"), F.lit(False))

    def side(home: bool) -> F.Column:
        me, opp = ("home", "away") if home else ("away", "home")
        return F.struct(
            F.col(f"{me}_id").alias("team_id"), F.col(f"{me}_team").alias("team"),
            F.col(f"{opp}_id").alias("opponent_id"), F.col(f"{opp}_team").alias("opponent"),
            F.when(~neutral, F.lit(home)).alias("is_home"),
            F.col(f"{me}_points").alias("points_for"), F.col(f"{opp}_points").alias("points_against"),
            F.col(f"{me}_conference").alias("conference"),
            F.lit(home).alias("listed_home"),
        )

    sides = g.select(F.col("id").alias("game_id"), "season", "week", "season_type", "start_date",
                     F.inline(F.array(side(True), side(False))))
    margin = F.col("points_for") - F.col("points_against")
    return sides.withColumn("margin", margin).withColumn("won", margin > 0)


def team_game_sides_view(games: DataFrame) -> DataFrame:
    """The published two-sides table: the columns a consumer of team games sees."""
    return team_game_sides(games).select(
        "game_id", "season", "week", "team_id", "team", "opponent_id", "opponent", "is_home",
        "points_for", "points_against", "margin", "won")


# Columns, after the partial key (game_id, game_play_number), that order plays
# sharing a partial key when minting row keys: every other delivered column,
# so that the order is total and the key does not depend on input order.
def _play_order_columns(plays: DataFrame) -> list[str]:
    return [c for c in plays.columns if c not in ("game_id", "game_play_number")]


def dedup_plays(plays: DataFrame) -> DataFrame:
    """Drop rows without a game and keep one copy of rows equal in every column."""
    return plays.filter(F.col("game_id").isNotNull()).distinct()


def mint_play_key(plays: DataFrame) -> DataFrame:
    """Add ``play_key``: md5 of game id, play number and the row's rank among
    rows sharing them, ranked by every other column (NULLs last)."""
    order = [F.col(f"`{c}`").asc_nulls_last() for c in _play_order_columns(plays)]
    w = Window.partitionBy("game_id", "game_play_number").orderBy(*order)
    return plays.withColumn("_n", F.row_number().over(w)).withColumn(
        "play_key", surrogate_key("game_id", "game_play_number", "_n")).drop("_n")


def flag(col: str) -> F.Column:
    """A 0/1 feed flag as a boolean: true exactly when it is 1."""
    return F.coalesce(F.col(col) == 1, F.lit(False))


def success_flag(col: str = "success") -> F.Column:
    """Success is three-valued: 1 true, 0 false, anything else NULL."""
    return F.when(F.col(col) == 1, True).when(F.col(col) == 0, False)


def clean_plays_full(plays: DataFrame) -> DataFrame:
    """Deduplicated plays with every delivered column, a row key and the garbage flag.

    Whole rows are wide, so they are shuffled once, by what the row key is
    minted within; equal rows meet there too.
    """
    together = plays.repartition("game_id", "game_play_number")
    return mint_play_key(dedup_plays(together)).withColumn("is_garbage_time", garbage_time())


def clean_plays(plays: DataFrame) -> DataFrame:
    """The cleaned play table: key, situation, booleans and the garbage-time mark."""
    return clean_plays_view(clean_plays_full(plays))


def clean_plays_view(full: DataFrame) -> DataFrame:
    """The columns of the cleaned play table, from deduplicated plays that have a key."""
    return full.select(
        "play_key", "game_id", "game_play_number", F.col("year").alias("season"), "week",
        F.col("pos_team").alias("offense"), F.col("def_pos_team").alias("defense"),
        "period", "down", "distance", "yards_to_goal", "yards_gained",
        F.col("EPA").alias("epa"),
        success_flag().alias("is_success"),
        flag("rush").alias("is_rush"), flag("pass").alias("is_pass"),
        flag("pass_attempt").alias("is_pass_attempt"), flag("completion").alias("is_completion"),
        flag("touchdown").alias("is_touchdown"),
        F.col("rusher_player_name").alias("rusher"),
        "is_garbage_time",
    )


# Play columns the key-free aggregates read (garbage time needs period and gap).
AGGREGATE_COLUMNS = ("game_id", "year", "week", "game_play_number", "pos_team", "def_pos_team", "period",
                     "pos_score_diff_start", "down", "yards_to_goal", "yards_gained", "EPA", "ep_before",
                     "success", "rush", "pass", "pass_attempt", "completion", "touchdown", "rusher_player_name")


def row_hash(df: DataFrame) -> F.Column:
    """A 160-bit fingerprint of every column: two 64-bit xxhash values (columns
    in order and reversed) and a 32-bit murmur3 value.

    Spark's hashes skip NULLs, so each column also counts as NULL or not;
    otherwise a value would hash alike in whichever nullable column it stands.
    """
    cols = [x for c in df.columns for x in (F.col(f"`{c}`"), F.col(f"`{c}`").isNull())]
    return F.struct(F.xxhash64(*cols).alias("a"), F.xxhash64(*reversed(cols)).alias("b"),
                    F.hash(*cols).alias("c"))


def clean_plays_light(plays: DataFrame, columns: tuple[str, ...] | None = AGGREGATE_COLUMNS) -> DataFrame:
    """Deduplicated plays with the garbage flag but no row key, narrowed to ``columns``.

    Rows equal in every column are kept once: ``distinct`` runs over the kept
    columns plus a fingerprint of the whole row, so the shuffle carries only
    those columns while rows that differ anywhere stay apart. Filters that
    callers apply on kept columns are still pushed below the deduplication.
    ``columns=None`` keeps every column.
    """
    p = plays.filter(F.col("game_id").isNotNull())
    if columns is None:
        d = p.distinct()
    else:
        d = p.select(*[F.col(f"`{c}`") for c in columns], row_hash(p).alias("_row")).distinct().drop("_row")
    return d.withColumn("is_garbage_time", garbage_time())


def consensus_line(lines: DataFrame) -> DataFrame:
    """One line per game: medians of spreads and totals across bookmakers.

    Repeated bookmaker rows and NULL spreads count as providers; medians skip
    NULLs.
    """
    def med(c: str) -> F.Column:
        return F.median(c).alias(c)

    return lines.groupBy("game_id").agg(
        F.min("season").alias("season"), F.min("week").alias("week"),
        med("spread"), med("spread_open"), med("over_under"), med("over_under_open"),
        F.count(F.lit(1)).alias("provider_count"),
        F.max("feed_fetched_at").alias("fetched_at"),
    ).filter(F.col("game_id").isNotNull())


def conform_ratings(ratings: DataFrame) -> DataFrame:
    """One rating row per season and team name (as given), the latest fetched winning.

    Ties on fetch time go to the larger rating. Rows with no rating are dropped.
    """
    latest = latest_by(ratings.filter(F.col("year").isNotNull() & F.col("team").isNotNull()),
                       ["year", "team"], ["feed_fetched_at", "rating", "feed_pull_id", "ranking"])
    return latest.filter(F.col("rating").isNotNull()).select(
        F.col("year").alias("season"), "team", "conference",
        F.col("rating").alias("sp_rating"), F.col("ranking").alias("sp_ranking"),
        "offense_rating", "defense_rating", "special_teams_rating", "sos",
    )


def member_names(team_seasons: DataFrame) -> DataFrame:
    """Distinct school names that were in the top division in any season."""
    return (team_seasons.filter(F.col("classification") == "fbs")
            .select(F.col("school").alias("member")).distinct())


def latest_team_snapshots(team_seasons: DataFrame) -> DataFrame:
    """One snapshot per team and season: the row fetched last."""
    ts = team_seasons.filter(F.col("team_id").isNotNull() & F.col("feed_season").isNotNull())
    order = ["feed_fetched_at", "feed_pull_id", "school", "conference", "division", "classification"]
    return latest_by(ts, ["team_id", "feed_season"], order)
