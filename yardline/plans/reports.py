"""Report jobs: forecasts of the coming season, team scorecards and documents,
head-to-head comparisons and leader lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.functions.columns import normal_cdf
from yardline.models import glm
from yardline.operators import aggregates, cells, features, ranking, win_totals
from yardline.plans import modeling
from yardline.plans.context import Warehouse
from yardline.plans.sources_jobs import recruiting_table
from yardline.sources.schedule import latest_schedule
from yardline.sources.sinks import publish_table
from yardline.sources.storage import materialize, new_output_dir

PLACEHOLDER_TEAM = "TBD"


def _team_priors(wh: Warehouse) -> DataFrame:
    """Per team name and season: rating, mean net EPA and win rate, shifted to
    the following season so they can be looked up as priors."""
    se = wh.season_form.select("team", "season", "net_epa", "win_pct")
    r = wh.ratings.select("team", "season", "sp_rating")
    pri = r.join(se, ["team", "season"])
    return pri.select("team", (F.col("season") + 1).alias("season"), "sp_rating", "net_epa", "win_pct")


def schedule_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the forecast schedule with the stored preseason model; written as a table.

    Games need all three priors for both teams; placeholder teams are skipped.
    The home intercept applies at neutral sites too.
    """
    wh = Warehouse.of(spark, data_dir)
    fit = modeling.preseason_fit(wh)
    b = dict(zip(fit.design.terms, fit.beta))
    games = latest_schedule(wh.feed("schedule_payloads")).filter(
        (F.col("home_team") != PLACEHOLDER_TEAM) & (F.col("away_team") != PLACEHOLDER_TEAM))
    pri = _team_priors(wh).dropna(subset=["sp_rating", "net_epa", "win_pct"])
    h = pri.select(F.col("team").alias("home_team"), "season", *[F.col(c).alias(f"h_{c}") for c in ("sp_rating", "net_epa", "win_pct")])
    a = pri.select(F.col("team").alias("away_team"), "season", *[F.col(c).alias(f"a_{c}") for c in ("sp_rating", "net_epa", "win_pct")])
    g = games.join(h, ["home_team", "season"]).join(a, ["away_team", "season"])
    z = (F.lit(float(b["(Intercept)"]))
         + float(b["prior_sp_diff"]) * (F.col("h_sp_rating") - F.col("a_sp_rating"))
         + float(b["prior_net_epa_diff"]) * (F.col("h_net_epa") - F.col("a_net_epa"))
         + float(b["prior_win_pct_diff"]) * (F.col("h_win_pct") - F.col("a_win_pct")))
    p = 1.0 / (1.0 + F.exp(-z))
    out = g.select("game_id", "week", "home_team", "away_team", F.col("season").alias("forecast_season"),
                   p.alias("home_win_prob"))
    out = out.withColumn("favourite", F.when(F.col("home_win_prob") >= 0.5, F.col("home_team")).otherwise(F.col("away_team")))
    stored = publish_table(out, "game_forecast")
    return stored.select("game_id", "week", "home_team", "away_team", "home_win_prob", "favourite")


def upcoming_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the games still to be played with the in-season win model, next to the market; written as a table.

    The model learns from every settled game with form on both sides, the
    running season included. It is only fitted where a game lies ahead.
    """
    wh = Warehouse.of(spark, data_dir).stored("member_sides")
    ahead = materialize(features.upcoming_matchups(wh.games, wh.member_sides, wh.ratings, wh.members))
    chance = F.lit(None).cast("double")
    if not ahead.isEmpty():
        chance = glm.fit_glm(wh.game_feed, "home_won", modeling.WIN_FEATURES, "binomial").mean()
    out = ahead.withColumn("home_win_prob", chance).join(wh.consensus.select("game_id", "spread"), "game_id", "left").select(
        "game_id", "season", "week", "season_type", "home_team", "away_team", "home_win_prob",
        F.when(F.col("home_win_prob") >= 0.5, F.col("home_team")).otherwise(F.col("away_team")).alias("favourite"),
        normal_cdf(-F.col("spread") / modeling.MARKET_SD).alias("market_win_prob"))
    return publish_table(out, "upcoming_forecast")


def _forecast_with_season(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = schedule_forecast(spark, data_dir)
    wh = Warehouse.of(spark, data_dir)
    seasons = latest_schedule(wh.feed("schedule_payloads")).select("game_id", F.col("season").alias("forecast_season"))
    return stored.join(seasons, "game_id")


def _team_chances(forecast: DataFrame) -> DataFrame:
    """Two rows per forecast game: each team with its chance to win."""
    return forecast.select("forecast_season", "game_id", F.inline(F.array(
        F.struct(F.col("home_team").alias("team"), F.col("home_win_prob").alias("p")),
        F.struct(F.col("away_team").alias("team"), (1.0 - F.col("home_win_prob")).alias("p")))))


def win_total_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact chance of every possible number of wins per team, and of that many or more."""
    chances = _team_chances(_forecast_with_season(spark, data_dir))
    totals = win_totals.distribution(chances, ["team", "forecast_season"], "p", "game_id")
    return totals.select("team", "forecast_season", "wins", "probability", "at_least")


def projected_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected wins per team from game probabilities, ranked; written as a table."""
    agg = _team_chances(_forecast_with_season(spark, data_dir)).groupBy("team", "forecast_season").agg(
        F.count(F.lit(1)).alias("games"), F.sum("p").alias("projected_wins"), F.avg("p").alias("avg_win_prob"))
    agg = agg.withColumn("projected_losses", F.col("games") - F.col("projected_wins"))
    # Place = teams with more wins, plus the place by name among those with as many.
    counted = ranking.number_rows(cells.with_value_counts(agg, ["forecast_season"], "projected_wins"),
                                  ["forecast_season", "projected_wins"], [F.col("team")], "place_in_tie")
    rank = F.col("n_total") - F.col("n_below") - F.col("n_equal") + F.col("place_in_tie")
    out = counted.select("team", "forecast_season", "games", "projected_wins", "projected_losses",
                         "avg_win_prob", rank.cast("int").alias("projected_rank"))
    return publish_table(out, "team_forecast")


def tossups_and_locks(spark: SparkSession, data_dir: str, week: int | None = None,
                      n_tossups: int = 10, n_locks: int = 8) -> DataFrame:
    """The games of a forecast week nearest a coin flip and the strongest favourites, ties kept."""
    f = schedule_forecast(spark, data_dir)
    if week is None:
        week = f.agg(F.min("week")).first()[0]
    wk = f.filter(F.col("week") == week).withColumns({
        "_edge": F.abs(F.col("home_win_prob") - 0.5),
        "win_prob": F.greatest(F.col("home_win_prob"), 1.0 - F.col("home_win_prob"))}).persist()
    toss = ranking.within_rank(wk, "_edge", n_tossups, ascending=True).withColumn("list", F.lit("tossup"))
    lock = ranking.within_rank(wk, "win_prob", n_locks, ascending=False).withColumn("list", F.lit("lock"))
    return toss.unionByName(lock).select("list", "game_id", "favourite", "win_prob")


def _comparison_inputs(wh: Warehouse):
    """Profile of the latest rated season's teams with a settled game, and all pairs of them."""
    season = wh.latest(wh.ratings)
    rec = aggregates.season_record(wh.games).filter(F.col("season") == season)
    prof = materialize(wh.ratings.filter(F.col("season") == season)
                       .select("team", "sp_rating", "offense_rating", "defense_rating")
                       .join(rec.select("team", "points_for_avg", "points_against_avg"), "team"))
    return prof, ranking.all_pairs(prof)


def head_to_head(spark: SparkSession, data_dir: str, sd: float = 13.5) -> DataFrame:
    """Predicted spread, win probability, total and scores for every pair of teams rated in the latest season."""
    prof, pairs = _comparison_inputs(Warehouse.of(spark, data_dir))
    return ranking.head_to_head(pairs, prof, sd)


COMPARISON_METRICS = {"sp_rating": True, "offense_rating": True, "points_for_avg": True,
                      "defense_rating": False, "points_against_avg": False}


def pair_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair of rated teams and each metric: both values, the gap and the better side."""
    prof, pairs = _comparison_inputs(Warehouse.of(spark, data_dir))
    return ranking.pair_comparison(pairs, prof, COMPARISON_METRICS)


# Missing class rank used on the talent axis, worse than any ranked class.
UNRANKED_CLASS = 130


def _scorecard(wh: Warehouse, spark: SparkSession, data_dir: str, season: int) -> DataFrame:
    r = wh.ratings.filter(F.col("season") == season)
    rec = aggregates.season_record(wh.games).filter(F.col("season") == season)
    eff = wh.season_efficiency(0).filter(F.col("season") == season)
    yd = aggregates.season_yardage(wh.clean).filter(F.col("season") == season)
    sos = features.schedule_strength(wh.games, wh.ratings).filter(F.col("season") == season)
    ranks = (recruiting_table(spark, data_dir).filter(F.col("season") == season)
             .groupBy("team").agg(F.min("rank_247").alias("class_rank")))
    out = (r.select("team", "season", "conference", "sp_rating", "sp_ranking", "offense_rating", "defense_rating")
           .join(rec.select("team", "games", "wins", "losses", "record", "points_for_avg", "points_against_avg"), "team", "left")
           .join(eff.select("team", "net_epa", "off_epa", "def_epa", "off_success_rate", "def_success_rate"), "team", "left")
           .join(yd.select("team", "yards_for", "yards_allowed", "yards_per_game", "big_play_rate"), "team", "left")
           .join(sos.select("team", F.col("sos").alias("schedule_strength")), "team", "left")
           .join(ranks, "team", "left"))
    return out


def team_scorecard(spark: SparkSession, data_dir: str, season: int | None = None) -> DataFrame:
    """One comparison row per rated team of a season (the latest rated by default)."""
    wh = Warehouse.of(spark, data_dir)
    season = season or wh.latest(wh.ratings)
    return _scorecard(wh, spark, data_dir, season)


def team_documents(spark: SparkSession, data_dir: str, season: int | None = None) -> DataFrame:
    """One nested JSON document per rated team, also written as JSON lines.

    Stats are rounded half-even to three places; a missing schedule strength
    or net EPA falls back to the season median and a missing class rank to
    130; percentiles use average ranks; leader lines come from player stats
    and margins are in game order.
    """
    wh = Warehouse.of(spark, data_dir)
    season = season or wh.latest(wh.ratings)
    sc = _scorecard(wh, spark, data_dir, season)
    sc = materialize(sc)
    med = {k: (r[0] if r else None) for k, r in (
        ("m_sos", cells.exact_quantile(sc, [], "schedule_strength", 0.5).first()),
        ("m_net", cells.exact_quantile(sc, [], "net_epa", 0.5).first()))}
    sc = sc.withColumns({
        "schedule_strength": F.coalesce("schedule_strength", F.lit(med["m_sos"]).cast("double")),
        "net_epa": F.coalesce("net_epa", F.lit(med["m_net"]).cast("double")),
        "class_rank": F.coalesce(F.col("class_rank"), F.lit(UNRANKED_CLASS))})
    sc = sc.withColumn("_s", F.lit(season))
    sc = ranking.average_rank_percentiles(sc, ["_s"], [
        ("sp_rating", "pct_rating", False), ("offense_rating", "pct_offense", False),
        ("defense_rating", "pct_defense", True), ("net_epa", "pct_efficiency", False),
        ("schedule_strength", "pct_schedule", False), ("class_rank", "pct_talent", True)])
    stats = Warehouse.of(spark, data_dir).feed("player_stats")
    stat_season = stats.filter(F.col("season") <= season).agg(F.max("season")).first()[0]
    leaders = aggregates.category_leaders(stats, stat_season) if stat_season is not None else None
    docs = sc
    if leaders is not None:
        line = F.concat(F.col("leader"), F.lit(": "), F.format_number(F.col("yards"), 0), F.lit(" yds, "),
                        F.col("touchdowns").cast("string"), F.lit(" TD"))
        lines = leaders.groupBy("team").agg(F.map_from_entries(F.collect_list(F.struct("category", line))).alias("leaders"))
        docs = docs.join(lines, "team", "left")
    else:
        docs = docs.withColumn("leaders", F.lit(None).cast("map<string,string>"))
    margins = aggregates.margin_series(wh.games).filter(F.col("season") == season).select("team", "margins")
    docs = docs.join(margins, "team", "left")
    slug = F.regexp_replace(F.regexp_replace(F.lower(F.trim("team")), "[^a-z0-9]+", "-"), "(^-|-$)", "")

    def r3(c: str) -> F.Column:
        return F.bround(F.col(c), 3).alias(c)

    doc = F.struct(
        F.col("team"), slug.alias("slug"), F.col("conference"), F.col("record"),
        F.struct(r3("sp_rating"), r3("offense_rating"), r3("defense_rating"), r3("net_epa"),
                 r3("off_epa"), r3("def_epa"), r3("points_for_avg"), r3("points_against_avg"),
                 r3("yards_per_game"), r3("big_play_rate"), r3("schedule_strength"), F.col("class_rank")).alias("stats"),
        F.struct(*[F.bround(F.col(f"pct_{k}"), 1).alias(k) for k in
                   ("rating", "offense", "defense", "efficiency", "schedule", "talent")]).alias("percentiles"),
        F.col("leaders"), F.coalesce(F.col("margins"), F.array().cast("array<int>")).alias("margins"))
    out = docs.select("team", F.lit(season).alias("season"), slug.alias("slug"), F.to_json(doc).alias("document"))
    out.select("document").write.mode("overwrite").text(new_output_dir(spark, "team_documents"))
    return out


def conference_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean team rating and record against other conferences, per conference and season."""
    wh = Warehouse.of(spark, data_dir)
    rated = wh.ratings.filter(F.col("conference").isNotNull()).groupBy("season", "conference").agg(
        F.count(F.lit(1)).alias("rated_teams"), F.avg("sp_rating").alias("mean_rating"))
    settled = wh.feed("games").filter(
        F.col("completed") & F.col("home_points").isNotNull() & F.col("away_points").isNotNull()
        & (F.col("home_conference") != F.col("away_conference")))
    gap = F.col("home_points") - F.col("away_points")
    sides = settled.select("season", F.inline(F.array(
        F.struct(F.col("home_conference").alias("conference"), F.signum(gap).alias("result")),
        F.struct(F.col("away_conference").alias("conference"), F.signum(-gap).alias("result")))))
    record = sides.groupBy("season", "conference").agg(
        F.count(F.lit(1)).alias("games"), F.count_if(F.col("result") > 0).alias("wins"),
        F.count_if(F.col("result") < 0).alias("losses"), F.count_if(F.col("result") == 0).alias("ties"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return rated.join(record, ["season", "conference"], "full_outer").select(
        F.col("season").cast("int").alias("season"), "conference", count("rated_teams"), "mean_rating",
        *map(count, ("games", "wins", "losses", "ties")), (F.col("wins") / F.col("games")).alias("win_pct"))
