"""Facts: per-side efficiency, the team-game fact, the play fact and the drive fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yardline.operators.conform import (
    consensus_line,
    flag,
    member_names,
    settled_game_rows,
    team_game_sides,
)


# Play columns that tell a team's efficiency over a season.
EFFICIENCY_COLUMNS = ("year", "pos_team", "def_pos_team", "period", "pos_score_diff_start", "EPA", "rush", "pass")


def eligible_scrimmage(plays: DataFrame) -> F.Column:
    """Non-garbage rushes or passes with an EPA value."""
    return (~F.col("is_garbage_time") & ((F.col("rush") == 1) | (F.col("pass") == 1))
            & F.col("EPA").isNotNull())


def side_efficiency(clean: DataFrame) -> DataFrame:
    """Per game and team name: offensive and defensive EPA efficiency.

    ``clean`` is deduplicated plays with ``is_garbage_time``. Each eligible play
    counts for the offence and against the defence; both roles come from one
    scan (``inline``) and one partial-then-final aggregate. A NULL success is a
    failure in the rates; a side with no plays has count 0 and NULL means.
    """
    e = clean.filter(eligible_scrimmage(clean)).select(
        "game_id",
        F.inline(F.array(
            F.struct(F.col("pos_team").alias("team"), F.lit(True).alias("off"),
                     F.col("EPA").alias("epa"), (F.col("success") == 1).alias("ok")),
            F.struct(F.col("def_pos_team").alias("team"), F.lit(False).alias("off"),
                     F.col("EPA").alias("epa"), (F.col("success") == 1).alias("ok")),
        )))
    off, dfn = F.col("off"), ~F.col("off")
    ok = F.coalesce(F.col("ok"), F.lit(False))
    agg = e.groupBy("game_id", "team").agg(
        F.count_if(off).alias("off_plays"),
        F.sum(F.when(off, F.col("epa"))).alias("off_epa_total"),
        F.avg(F.when(off, F.col("epa"))).alias("off_epa_per_play"),
        F.count_if(off & ok).alias("_off_ok"),
        F.count_if(dfn).alias("def_plays"),
        F.avg(F.when(dfn, F.col("epa"))).alias("def_epa_per_play"),
        F.count_if(dfn & ok).alias("_def_ok"),
    )
    return agg.select(
        "game_id", "team", "off_plays", "off_epa_total", "off_epa_per_play",
        F.try_divide(F.col("_off_ok").cast("double"), F.col("off_plays")).alias("off_success_rate"),
        "def_plays", "def_epa_per_play",
        F.try_divide(F.col("_def_ok").cast("double"), F.col("def_plays")).alias("def_success_rate"),
    )


def keep_if_either_member(sides: DataFrame, members: DataFrame,
                          team: str = "team", opponent: str = "opponent") -> DataFrame:
    """Keep rows where the team or the opponent was ever a member (by exact name)."""
    m = members.select(F.col("member").alias("_m")).distinct()
    flagged = (sides.join(m.withColumnRenamed("_m", "_mt").withColumn("_is_t", F.lit(True)),
                          F.col(team) == F.col("_mt"), "left")
               .join(m.withColumnRenamed("_m", "_mo").withColumn("_is_o", F.lit(True)),
                     F.col(opponent) == F.col("_mo"), "left"))
    return flagged.filter(F.coalesce(F.col("_is_t"), F.col("_is_o"), F.lit(False))).drop(
        "_mt", "_is_t", "_mo", "_is_o")


def keep_members(df: DataFrame, members: DataFrame, col: str) -> DataFrame:
    """Semi-join on the member names."""
    return df.join(members, F.col(col) == F.col("member"), "left_semi")


def scd2_lookup(fact: DataFrame, dim: DataFrame, id_col: str, at_col: str, out: str) -> DataFrame:
    """As-of lookup: the version of ``id_col`` whose inclusive range holds ``at_col``.

    An equi-join on the id with the range as a residual condition; a miss gives '-1'.
    """
    d = dim.filter(F.col("team_id") >= 0).select(
        F.col("team_id").alias("_dim_id"), F.col("team_key").alias("_dim_key"),
        F.col("valid_from").alias("_vf"), F.col("valid_to").alias("_vt"))
    cond = ((F.col(id_col) == F.col("_dim_id"))
            & F.col(at_col).between(F.col("_vf"), F.col("_vt")))
    return (fact.join(d, cond, "left")
            .withColumn(out, F.coalesce(F.col("_dim_key"), F.lit("-1")))
            .drop("_dim_id", "_dim_key", "_vf", "_vt"))


def team_game_fact(games: DataFrame, lines: DataFrame, efficiency: DataFrame,
                   members: DataFrame, dim_team: DataFrame) -> DataFrame:
    """Each side of a settled game, scoped to games with a member side.

    Adds the side's consensus spread (flipped for the away side), the cover
    result (a push is false, no line is NULL), efficiency by game and team
    name, and the versioned team and opponent keys valid in the season.
    """
    sides = keep_if_either_member(team_game_sides(games), members)
    cons = consensus_line(lines).select("game_id", F.col("spread").alias("_spread"))
    s = sides.join(cons, "game_id", "left").join(
        efficiency.select("game_id", "team", "off_epa_per_play", "def_epa_per_play", "off_success_rate"),
        ["game_id", "team"], "left")
    # is_home is NULL at neutral sites; the listed home side still owns the line.
    team_spread = F.when(F.col("listed_home"), F.col("_spread")).otherwise(-F.col("_spread"))
    s = s.withColumn("team_spread", team_spread).withColumn(
        "covered", (F.col("margin") + F.col("team_spread")) > 0)
    s = scd2_lookup(s, dim_team, "team_id", "season", "team_key")
    s = scd2_lookup(s, dim_team, "opponent_id", "season", "opponent_key")
    return s.select(
        "game_id", "team_id", "team", "opponent_id", "season", "week", "points_for",
        "points_against", "margin", "won", "team_spread", "covered", "off_epa_per_play",
        "def_epa_per_play", "off_success_rate", "team_key", "opponent_key")


def play_fact(clean_full: DataFrame, games: DataFrame) -> DataFrame:
    """Every cleaned play with game and week keys; no membership filter.

    ``game_in_dimension`` says whether the play's game is a settled game.
    """
    settled = settled_game_rows(games).select(F.col("id").alias("_gid")).distinct().withColumn(
        "_in", F.lit(True))
    p = clean_full.join(settled, F.col("game_id") == F.col("_gid"), "left")
    return p.select(
        "play_key", "game_id", F.col("year").alias("season"), "week", "season_type",
        F.col("pos_team").alias("offense"), F.col("def_pos_team").alias("defense"),
        "down", "distance", "yards_to_goal", "yards_gained", "play_type",
        F.col("EPA").alias("epa"), flag("rush").alias("is_rush"),
        flag("pass_attempt").alias("is_pass_attempt"), "is_garbage_time",
        F.coalesce(F.col("_in"), F.lit(False)).alias("game_in_dimension"),
    )


# Last period of the parts of a game that a possession cannot outlast; overtime is the part after them.
GAME_PARTS = (2, 4)
DRIVE_COLUMNS = ("game_id", "game_play_number", "id_play", "pos_team", "period", "pos_score_diff_start",
                 "yards_to_goal", "yards_gained", "EPA", "rush", "pass", "rush_td", "pass_td")


def drive_fact(plays: DataFrame) -> DataFrame:
    """One row per drive: a longest run of rushes and passes by one team within one part of a game.

    ``plays`` are deduplicated plays with ``DRIVE_COLUMNS``; other rows neither
    count nor break a drive. Plays are ordered by play number and id inside
    their game, a few hundred rows, so each game is one small window. A drive
    whose first place is shared by several plays starts at the largest
    distance to the goal among them.
    """
    game = Window.partitionBy("game_id").orderBy("game_play_number", "id_play", "pos_team", "period")
    part = sum((F.coalesce(F.col("period") > last, F.lit(False)).cast("int") for last in GAME_PARTS), F.lit(0))
    run = F.struct("pos_team", part.alias("part"))
    runs = (plays.filter(flag("rush") | flag("pass")).withColumn("_run", run)
            .withColumn("_new", (~F.col("_run").eqNullSafe(F.lag("_run").over(game))).cast("int"))
            .withColumn("drive_number", F.sum("_new").over(game.rowsBetween(Window.unboundedPreceding, 0)).cast("int")))
    first = F.min(F.struct("game_play_number", "id_play", F.col("yards_to_goal").isNull(), -F.col("yards_to_goal")))
    return runs.groupBy("game_id", "drive_number").agg(
        F.first("pos_team").alias("offense"), F.min("period").alias("first_period"), first.alias("_first"),
        F.count(F.lit(1)).alias("plays"), F.sum("yards_gained").alias("yards"), F.sum("EPA").alias("epa_total"),
        F.bool_or(flag("rush_td") | flag("pass_td")).alias("touchdown")).select(
        "game_id", "drive_number", "offense", "first_period", (-F.col("_first")["col4"]).alias("start_yards_to_goal"),
        "plays", "yards", "epa_total", "touchdown")
