"""Form and matchup features computed from earlier games only, and model feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yardline.operators import cells, ranking
from yardline.operators.conform import flag, settled_game_rows, team_game_sides
from yardline.operators.facts import keep_members

# Default ordering of a team's games within a season. Week numbers restart in
# the postseason, so callers may pass ("start_date", "game_id") instead.
FORM_ORDER = ("week", "game_id")


def member_sides(games: DataFrame, efficiency: DataFrame, members: DataFrame) -> DataFrame:
    """Member sides of settled games with their per-game efficiency (by name)."""
    sides = keep_members(team_game_sides(games), members, "team")
    eff = efficiency.select("game_id", "team", "off_epa_per_play", "def_epa_per_play",
                            "off_success_rate", "def_success_rate")
    s = sides.join(eff, ["game_id", "team"], "left")
    return s.withColumn("net_epa", F.col("off_epa_per_play") - F.col("def_epa_per_play"))


def entering_form(sides: DataFrame, order: tuple[str, ...] = FORM_ORDER,
                  extra_means: dict[str, str] | None = None) -> DataFrame:
    """Form entering each game from the earlier games of the team's season.

    The opener has count 0 and NULL means; NULLs are skipped in means and a
    NULL still takes a slot in the three-game rolling window. One team can
    play in a large share of all games, so the running means are built from
    order-preserving cells of each team-season instead of one window per
    team-season (see ``cells.running_means``).
    """
    means = {
        "entering_net_epa": F.col("net_epa"),
        "entering_off_epa": F.col("off_epa_per_play"),
        "entering_def_epa": F.col("def_epa_per_play"),
        "entering_win_pct": F.col("won"),
    }
    for name, src in (extra_means or {}).items():
        means[name] = F.col(src)
    form = cells.running_means(sides, ["team", "season"], order, means,
                               include_current={"net_epa_to_date": F.col("net_epa")},
                               lags={"roll3_net_epa": (F.col("net_epa"), 3)},
                               count_col="games_entering")
    cols = ["games_entering", "entering_net_epa", "entering_off_epa", "entering_def_epa", "entering_win_pct",
            "roll3_net_epa", "net_epa_to_date", *(extra_means or {})]
    return form.select(*sides.columns, *cols)


def entering_form_view(form: DataFrame) -> DataFrame:
    return form.select("game_id", "team", "season", "week", "net_epa", "won", "games_entering",
                       "entering_net_epa", "entering_win_pct", "roll3_net_epa", "net_epa_to_date")


def team_efficiency_mart(sides: DataFrame, ratings: DataFrame,
                         order: tuple[str, ...] = FORM_ORDER) -> DataFrame:
    """Member team-games with same-season opponent and team ratings and entering form.

    ``ratings`` is the conformed rating table (one row per season and name).
    """
    r = ratings.select("season", "team", "sp_rating")
    s = (sides.join(r.withColumnRenamed("team", "opponent").withColumnRenamed("sp_rating", "opponent_sp_rating"),
                    ["season", "opponent"], "left")
              .join(r.withColumnRenamed("sp_rating", "team_sp_rating"), ["season", "team"], "left"))
    return entering_form(s, order, {"entering_opp_rating": "opponent_sp_rating"})


def mart_view(mart: DataFrame) -> DataFrame:
    return mart.select("game_id", "team", "opponent", "season", "week", "net_epa", "games_entering",
                       "entering_net_epa", "entering_win_pct", "roll3_net_epa", "opponent_sp_rating",
                       "entering_opp_rating", "team_sp_rating")


def matchup_features(games: DataFrame, mart: DataFrame, lines_consensus: DataFrame,
                     min_games: int = 2) -> DataFrame:
    """One row per settled game: home minus away of the entering form.

    Needs both sides in the mart, a winner, a consensus spread, ``min_games``
    earlier games per side and non-NULL entering net EPA, rolling EPA and
    opponent rating on both sides.
    """
    g = settled_game_rows(games).select(F.col("id").alias("game_id"), "season", "week",
                                        "home_team", "away_team", "home_points", "away_points")
    cols = ["games_entering", "entering_net_epa", "entering_off_epa", "entering_def_epa",
            "roll3_net_epa", "entering_win_pct", "entering_opp_rating"]
    m = mart.select("game_id", "team", *cols)
    h = m.select("game_id", F.col("team").alias("home_team"), *[F.col(c).alias(f"h_{c}") for c in cols])
    a = m.select("game_id", F.col("team").alias("away_team"), *[F.col(c).alias(f"a_{c}") for c in cols])
    j = (g.join(h, ["game_id", "home_team"]).join(a, ["game_id", "away_team"])
          .join(lines_consensus.select("game_id", F.col("spread").alias("home_spread_consensus")),
                "game_id", "left"))
    j = j.filter((F.col("home_points") != F.col("away_points"))
                 & F.col("home_spread_consensus").isNotNull()
                 & (F.col("h_games_entering") >= min_games) & (F.col("a_games_entering") >= min_games))
    for side in ("h", "a"):
        for c in ("entering_net_epa", "roll3_net_epa", "entering_opp_rating"):
            j = j.filter(F.col(f"{side}_{c}").isNotNull())

    def diff(c: str) -> F.Column:
        return F.col(f"h_{c}") - F.col(f"a_{c}")

    return j.select(
        "game_id", "season", "week",
        (F.col("home_points") > F.col("away_points")).cast("int").alias("home_won"),
        "home_spread_consensus",
        diff("entering_net_epa").alias("net_epa_diff"), diff("entering_off_epa").alias("off_epa_diff"),
        diff("entering_def_epa").alias("def_epa_diff"), diff("roll3_net_epa").alias("roll3_net_epa_diff"),
        diff("entering_win_pct").alias("win_pct_diff"), diff("entering_opp_rating").alias("sos_diff"),
        F.least("h_games_entering", "a_games_entering").alias("min_games_entering"))


def _form_after_each_day(sides: DataFrame, recent: int) -> DataFrame:
    """Form of each team after every start time of its season on which it played.

    Games are first summed by start time. A season has few start times, however
    many games share one, so the running sums pass over little.
    """
    day = ["season", "team", "start_date"]
    means = {"off_epa": "off_epa_per_play", "def_epa": "def_epa_per_play", "win_pct": "won", "opp_rating": "opponent_sp_rating"}
    value = lambda c: F.col(c).cast("double")
    sums = sides.groupBy(*day).agg(F.count(F.lit(1)).alias("games"), *[
        x for name, c in means.items() for x in (F.sum(value(c)).alias(f"{name}_sum"), F.count(c).alias(f"{name}_n"))])
    last = ranking.top_n_per_group(sides.select(*day, "game_id", "net_epa"), day, [F.col("game_id").desc()], recent).groupBy(*day).agg(
        F.sort_array(F.collect_list(F.struct("start_date", "game_id", "net_epa"))).alias("last_games"))
    so_far = Window.partitionBy("season", "team").orderBy("start_date").rowsBetween(Window.unboundedPreceding, 0)
    lately = so_far.rowsBetween(1 - recent, 0)
    games = F.slice(F.reverse(F.flatten(F.collect_list("last_games").over(lately))), 1, recent)
    known = F.filter(F.transform("recent_games", lambda g: g["net_epa"]), lambda x: x.isNotNull())
    running = lambda c: F.sum(c).over(so_far)
    return (sums.join(last, day).withColumn("recent_games", games)
            .select(*day, running("games").alias("games"),
                    F.try_divide(F.aggregate(known, F.lit(0.0), lambda a, x: a + x), F.size(known)).alias("roll3_net_epa"),
                    *[F.try_divide(running(f"{name}_sum"), running(f"{name}_n")).alias(name) for name in means]))


def upcoming_matchups(games: DataFrame, sides: DataFrame, ratings: DataFrame, members: DataFrame,
                      min_games: int = 2, recent: int = 3) -> DataFrame:
    """Games still to be played between members: home minus away of this season's form before the game starts.

    ``sides`` are the member sides of settled games. Games in which a side has
    played fewer than ``min_games`` games, or a difference is unknown, are left out.
    """
    rated = sides.join(ratings.select("season", F.col("team").alias("opponent"), F.col("sp_rating").alias("opponent_sp_rating")),
                       ["season", "opponent"], "left")
    form = _form_after_each_day(rated, recent).select("season", "team", "start_date", F.struct(
        "games", "off_epa", "def_epa", "roll3_net_epa", "win_pct", "opp_rating").alias("form"))
    ahead = keep_members(keep_members(games.filter(~F.col("completed")), members, "home_team"), members, "away_team")
    ahead = ahead.select(F.col("id").alias("game_id"), "season", "week", "season_type", "start_date", "home_team", "away_team")
    # Start times of games ahead are put among those played; each takes the form of the last one before it.
    asked = ahead.select("season", "start_date", F.explode(F.array("home_team", "away_team")).alias("team")).distinct()
    times = form.join(asked.withColumn("asked", F.lit(True)), ["season", "team", "start_date"], "full_outer")
    earlier = Window.partitionBy("season", "team").orderBy("start_date").rowsBetween(Window.unboundedPreceding, -1)
    entering = times.withColumn("form", F.last("form", ignorenulls=True).over(earlier)).filter("asked and form.games >= %d" % min_games)
    side = lambda name: entering.select("season", "start_date", F.col("team").alias(f"{name}_team"), F.col("form").alias(name))
    both = ahead.join(side("home"), ["season", "start_date", "home_team"]).join(side("away"), ["season", "start_date", "away_team"])
    diffs = {"off_epa_diff": "off_epa", "def_epa_diff": "def_epa", "roll3_net_epa_diff": "roll3_net_epa",
             "win_pct_diff": "win_pct", "sos_diff": "opp_rating"}
    return both.select("game_id", "season", "week", "season_type", "home_team", "away_team", *[
        (F.col(f"home.{c}") - F.col(f"away.{c}")).alias(name) for name, c in diffs.items()]).dropna(subset=list(diffs))


def prior_season_features(games: DataFrame, ratings: DataFrame, season_eff: DataFrame) -> DataFrame:
    """Per settled game with a winner: home minus away of the previous season's
    rating, mean net EPA and win rate, looked up at exactly season - 1.

    Games lacking either side's prior rating or prior net EPA are dropped.
    """
    g = settled_game_rows(games).filter(F.col("home_points") != F.col("away_points")).select(
        F.col("id").alias("game_id"), "season", "home_team", "away_team",
        (F.col("home_points") > F.col("away_points")).cast("int").alias("home_won"))
    pri = (ratings.select((F.col("season") + 1).alias("season"), "team", "sp_rating")
           .join(season_eff.select((F.col("season") + 1).alias("season"), "team", "net_epa", "win_pct"),
                 ["season", "team"], "full_outer"))

    def side(prefix: str, name: str) -> DataFrame:
        return pri.select("season", F.col("team").alias(name),
                          *[F.col(c).alias(f"{prefix}_{c}") for c in ("sp_rating", "net_epa", "win_pct")])

    j = g.join(side("h", "home_team"), ["season", "home_team"]).join(side("a", "away_team"), ["season", "away_team"])
    j = j.filter(F.col("h_sp_rating").isNotNull() & F.col("a_sp_rating").isNotNull()
                 & F.col("h_net_epa").isNotNull() & F.col("a_net_epa").isNotNull())
    return j.select(
        "game_id", "season", "home_won",
        (F.col("h_sp_rating") - F.col("a_sp_rating")).alias("prior_sp_diff"),
        (F.col("h_net_epa") - F.col("a_net_epa")).alias("prior_net_epa_diff"),
        (F.col("h_win_pct") - F.col("a_win_pct")).alias("prior_win_pct_diff"))


def play_features(clean_full: DataFrame, members: DataFrame, ratings: DataFrame) -> DataFrame:
    """Non-garbage rushes and pass attempts by member offences, with the
    defence's same-season overall and defence ratings (NULL when unrated)."""
    p = clean_full.filter(~F.col("is_garbage_time") & ((F.col("rush") == 1) | (F.col("pass_attempt") == 1)))
    p = keep_members(p, members, "pos_team")
    r = ratings.select(F.col("season").alias("_rs"), F.col("team").alias("_rt"),
                       F.col("sp_rating").alias("defense_sp_rating"),
                       F.col("defense_rating").alias("defense_def_rating"))
    p = p.join(r, (F.col("year") == F.col("_rs")) & (F.col("def_pos_team") == F.col("_rt")), "left")
    return p.select(
        "play_key", "game_id", F.col("year").alias("season"), "week",
        F.col("pos_team").alias("offense"), F.col("def_pos_team").alias("defense"),
        F.col("rusher_player_name").alias("rusher"), F.col("passer_player_name").alias("passer"),
        "down", "distance", "yards_to_goal", F.col("pos_score_diff_start").alias("score_diff"), "period",
        flag("rush").alias("is_rush"), flag("pass_attempt").alias("is_pass_attempt"),
        flag("completion").alias("is_completion"), "yards_gained", F.col("EPA").alias("epa"),
        "defense_sp_rating", "defense_def_rating")


def team_game_passing(clean: DataFrame, members: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per game and member offence with an attempt: passing volume and EPA,
    plus the defence's same-season defence rating."""
    p = clean.filter(~F.col("is_garbage_time") & (F.col("pass_attempt") == 1))
    p = keep_members(p, members, "pos_team")
    agg = p.groupBy("game_id", F.col("pos_team").alias("offense")).agg(
        F.min("year").alias("season"), F.min("week").alias("week"), F.min("def_pos_team").alias("defense"),
        F.count(F.lit(1)).alias("pass_attempts"),
        F.count_if(F.col("completion") == 1).alias("completions"),
        F.count_if(F.col("touchdown") == 1).alias("passing_tds"),
        F.avg("EPA").alias("pass_epa_per_attempt"))
    r = ratings.select(F.col("season").alias("_rs"), F.col("team").alias("_rt"),
                       F.col("defense_rating").alias("opponent_defense_rating"))
    out = agg.join(r, (F.col("season") == F.col("_rs")) & (F.col("defense") == F.col("_rt")), "left")
    return out.select("game_id", "offense", "season", "week", "defense", "pass_attempts", "completions",
                      "passing_tds", "pass_epa_per_attempt", "opponent_defense_rating")


def schedule_strength(games: DataFrame, ratings: DataFrame) -> DataFrame:
    """Mean same-season rating of the opponents a team faced, per game played.

    Unrated opponents are left out; teams with no rated opponent have no row.
    """
    s = team_game_sides(games).select("season", "team", "opponent")
    r = ratings.select("season", F.col("team").alias("opponent"), "sp_rating")
    return (s.join(r, ["season", "opponent"]).groupBy("team", "season")
            .agg(F.count(F.lit(1)).alias("games_rated"), F.avg("sp_rating").alias("sos")))


def recruiting_production(ranks: DataFrame, ratings: DataFrame, games: DataFrame) -> DataFrame:
    """Class rank per team-season with that season's rating and win rate.

    A name ranked on several pages of one season keeps its lowest 247 rank.
    Win rate is the share of the team's settled-game sides won (ties lose).
    """
    best = (ranks.groupBy("season", "team")
            .agg(F.min(F.struct("rank_247", "rank_rivals", "rank_on3")).alias("_r"))
            .select("season", "team", "_r.*"))
    wins = (team_game_sides(games).groupBy("season", "team")
            .agg(F.avg(F.col("won").cast("double")).alias("win_pct")))
    out = best.join(ratings.select("season", "team", "sp_rating"), ["season", "team"]).join(wins, ["season", "team"])
    return out.select("team", "season", "rank_247", "rank_rivals", "rank_on3", "sp_rating", "win_pct")


EARTH_RADIUS_KM = 6371.0


def _distance_km(a: F.Column, b: F.Column) -> F.Column:
    """Great-circle distance between two places, given as structs of latitude and longitude."""
    lat_a, lat_b = F.radians(a["latitude"]), F.radians(b["latitude"])
    half = lambda angle: F.pow(F.sin(angle / 2), F.lit(2))
    chord = half(lat_b - lat_a) + F.cos(lat_a) * F.cos(lat_b) * half(F.radians(b["longitude"] - a["longitude"]))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def _latest_place(team_seasons: DataFrame, key: list[str], name: str) -> DataFrame:
    """The place in the row fetched last for each key (ties: smallest team id, latitude, longitude)."""
    order = F.struct("feed_fetched_at", -F.col("team_id"), -F.col("latitude"), -F.col("longitude"))
    return team_seasons.groupBy(*key).agg(F.max_by(F.struct("latitude", "longitude"), order).alias(name))


def rest_and_travel(games: DataFrame, team_seasons: DataFrame) -> DataFrame:
    """Two rows per game: days since each side's previous game of the season, and its way to the venue.

    The previous start is looked up among a team's distinct start times, which
    stay few however many games share them.
    """
    side = lambda c, home: F.struct(F.lit(home).alias("is_home"), F.col(c).alias("team_id"))
    sides = games.select(F.col("id").alias("game_id"), "season", "start_date", "venue_id",
                         F.inline(F.array(side("home_id", True), side("away_id", False))))
    team = ["season", "team_id"]
    starts = sides.select(*team, "start_date").distinct().withColumn(
        "previous", F.lag("start_date").over(Window.partitionBy(*team).orderBy("start_date")))
    home = _latest_place(team_seasons.withColumn("season", F.col("feed_season")), team, "home")
    venue = _latest_place(team_seasons.filter(F.col("venue_id").isNotNull()), ["venue_id"], "venue")
    return (sides.join(starts, [*team, "start_date"], "left").join(home, team, "left").join(venue, "venue_id", "left")
            .select("game_id", "is_home", "season", "team_id", F.date_diff("start_date", "previous").alias("rest_days"),
                    _distance_km(F.col("home"), F.col("venue")).alias("travel_km")))
