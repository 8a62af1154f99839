"""Dimensions: type-2 team history, the team, calendar and game dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yardline.functions.columns import surrogate_key
from yardline.operators.conform import consensus_line, latest_team_snapshots, settled_game_rows

TRACKED = ("conference", "division", "classification", "school")
OPEN_END = 9999
HISTORY_COLUMNS = ("team_id", "school", "conference", "division", "classification",
                   "valid_from", "valid_to", "is_current")


def _snapshots(team_seasons: DataFrame) -> DataFrame:
    return latest_team_snapshots(team_seasons).select(
        "team_id", F.col("feed_season").alias("season"), *TRACKED)


def _season_index(snap: DataFrame) -> DataFrame:
    """Loaded seasons with their position in the season list.

    One row per season: a small, fixed-size table, so the single-partition
    window over it is cheap and broadcasting it is safe.
    """
    seasons = snap.select("season").distinct()
    return (seasons.withColumn("_idx", F.dense_rank().over(Window.orderBy("season")))
            .withColumn("_last", F.max("season").over(Window.partitionBy())))


def team_history(team_seasons: DataFrame, tracked: Sequence[str] = TRACKED) -> DataFrame:
    """Whole type-2 history from per-season snapshots in one pass.

    A team's first season opens a version; a change in a tracked attribute
    (NULL-safe) or a return after a loaded season without the team opens
    another. ``valid_to`` is the last season a version held, NULL while open.
    Equal to applying ``team_history_merge`` season by season to nothing.
    """
    snap = _snapshots(team_seasons)
    idx = _season_index(snap)
    s = snap.join(F.broadcast(idx), "season")
    w = Window.partitionBy("team_id").orderBy("season")
    cur = F.struct(*[F.col(c) for c in tracked])
    prev = F.lag(cur).over(w)
    gap = F.coalesce(F.lag("_idx").over(w) != F.col("_idx") - 1, F.lit(True))
    changed = ~cur.eqNullSafe(prev)
    s = s.withColumn("_new", (gap | changed).cast("int"))
    s = s.withColumn("_ver", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    v = s.groupBy("team_id", "_ver").agg(
        F.min("season").alias("valid_from"), F.max("season").alias("_held_to"),
        F.min_by(cur, F.col("season")).alias("_attrs"), F.max("_last").alias("_last"))
    open_ = F.col("_held_to") == F.col("_last")
    return v.select(
        "team_id", *[F.col(f"_attrs.{c}").alias(c) for c in ("school", "conference", "division", "classification")],
        "valid_from", F.when(~open_, F.col("_held_to")).alias("valid_to"),
        open_.alias("is_current"))


def team_history_merge(history: DataFrame, history_through: int, batch: DataFrame,
                       batch_season: int, tracked: Sequence[str] = TRACKED) -> DataFrame:
    """One snapshot step: merge a season's team batch into the history.

    ``history`` is current through ``history_through``; ``batch`` holds one
    snapshot row per team for ``batch_season``. Open versions absent from the
    batch close at ``history_through``; changed keys close and reopen; new keys
    open; unchanged keys stay open; closed versions are kept. A batch the
    history already covers changes nothing, so rerunning a step is a no-op.
    """
    if batch_season <= history_through:
        return history.select(*HISTORY_COLUMNS)
    b = batch.select("team_id", *tracked).alias("b")
    opened = history.filter(F.col("is_current")).alias("h")
    closed = history.filter(~F.col("is_current"))
    j = opened.join(b, F.col("h.team_id") == F.col("b.team_id"), "full_outer")
    same = F.struct(*[F.col(f"h.{c}") for c in tracked]).eqNullSafe(
        F.struct(*[F.col(f"b.{c}") for c in tracked]))
    in_h, in_b = F.col("h.team_id").isNotNull(), F.col("b.team_id").isNotNull()
    keep_open = j.filter(in_h & in_b & same).select(*[F.col(f"h.{c}") for c in HISTORY_COLUMNS])
    close = j.filter(in_h & ~(in_b & same)).select(
        *[F.col(f"h.{c}") for c in HISTORY_COLUMNS if c not in ("valid_to", "is_current")],
        F.lit(history_through).alias("valid_to"), F.lit(False).alias("is_current"))
    open_new = j.filter(in_b & ~(in_h & same)).select(
        F.col("b.team_id").alias("team_id"), *[F.col(f"b.{c}") for c in ("school", "conference", "division", "classification")],
        F.lit(batch_season).alias("valid_from"), F.lit(None).cast("int").alias("valid_to"),
        F.lit(True).alias("is_current"))
    return (closed.select(*HISTORY_COLUMNS).unionByName(keep_open.select(*HISTORY_COLUMNS))
            .unionByName(close.select(*HISTORY_COLUMNS)).unionByName(open_new.select(*HISTORY_COLUMNS)))


def season_batches(team_seasons: DataFrame) -> DataFrame:
    """Snapshot rows (latest per team and season) ready to feed the merge step."""
    return _snapshots(team_seasons)


def validity_ranges(history: DataFrame, open_end: int = OPEN_END) -> DataFrame:
    """Inclusive season ranges that ignore removals.

    A version ends one season before the team's next version starts, or at
    ``open_end``; ``is_current`` marks that open version.
    """
    w = Window.partitionBy("team_id").orderBy("valid_from")
    nxt = F.lead("valid_from").over(w)
    return history.withColumn("valid_to", F.coalesce(nxt - 1, F.lit(open_end))).withColumn(
        "is_current", F.col("valid_to") == open_end)


def dim_team(team_seasons: DataFrame) -> DataFrame:
    """Team dimension with inclusive validity ranges and an unknown member '-1'."""
    v = validity_ranges(team_history(team_seasons))
    v = v.select(surrogate_key("team_id", "valid_from").alias("team_key"), "team_id", "school",
                 "conference", "classification", "valid_from", "valid_to", "is_current")
    spark = team_seasons.sparkSession
    unknown = spark.createDataFrame(
        [("-1", -1, "Unknown", None, None, 0, OPEN_END, True)],
        "team_key string, team_id bigint, school string, conference string, classification string, "
        "valid_from int, valid_to int, is_current boolean")
    return v.unionByName(unknown)


def dim_calendar(calendar: DataFrame, games: DataFrame) -> DataFrame:
    """Every week in the calendar feed or with a game, with a postseason flag.

    Repeated calendar rows collapse to the earliest first and latest last kick-off.
    """
    key = ["season", "week", "season_type"]
    cal = (calendar.filter(F.col("season").isNotNull() & F.col("week").isNotNull())
           .groupBy(*key).agg(F.min("first_game_start").alias("first_game_start"),
                              F.max("last_game_start").alias("last_game_start")))
    played = (games.filter(F.col("season").isNotNull() & F.col("week").isNotNull())
              .select(*key).distinct().withColumn("has_games", F.lit(True)))
    d = cal.join(played, key, "full_outer")
    return d.select(
        surrogate_key(*key).alias("week_key"), *key, "first_game_start", "last_game_start",
        F.coalesce(F.col("has_games"), F.lit(False)).alias("has_games"),
        F.coalesce(F.col("season_type") == "postseason", F.lit(False)).alias("is_postseason"))


def dim_game(games: DataFrame, lines: DataFrame) -> DataFrame:
    """Settled games with the consensus line; ``has_betting_line`` means any line row exists."""
    g = settled_game_rows(games).select(
        F.col("id").alias("game_id"), "season", "week", "season_type",
        F.col("home_id").alias("home_team_id"), F.col("away_id").alias("away_team_id"),
        F.col("neutral_site").alias("is_neutral_site"),
        F.col("conference_game").alias("is_conference_game"), "start_date")
    c = consensus_line(lines).select(
        "game_id", F.col("spread").alias("home_spread_consensus"),
        F.col("over_under").alias("over_under_consensus"), F.col("provider_count").alias("_n"))
    d = g.join(c, "game_id", "left")
    return d.select(
        *g.columns, "home_spread_consensus", "over_under_consensus",
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("provider_count"),
        F.col("_n").isNotNull().alias("has_betting_line"))
