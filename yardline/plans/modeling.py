"""Modelling jobs: expected-yards and completion models, count models, style
components and clusters, variance components, recruiting and win models."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.functions.columns import normal_cdf, safe_corr
from yardline.models import glm, linear, mixed, multivariate
from yardline.operators import aggregates, ranking
from yardline.plans.context import Warehouse
from yardline.plans.sources_jobs import recruiting_table
from yardline.sources.sinks import publish_table
from yardline.sources.storage import materialize

RYOE_FEATURES = ("down", "distance", "yards_to_goal", "score_diff", "defense_sp_rating")
CPOE_FEATURES = ("down", "distance", "yards_to_goal", "score_diff")
WIN_FEATURES = ("off_epa_diff", "def_epa_diff", "roll3_net_epa_diff", "win_pct_diff", "sos_diff")
PRIOR_FEATURES = ("prior_sp_diff", "prior_net_epa_diff", "prior_win_pct_diff")
STYLE_FEATURES = ("off_epa_play", "off_success_rate", "off_explosiveness", "rush_rate", "off_pace",
                  "def_epa_play", "def_success_rate")
MARKET_SD = 13.5

COEF_SCHEMA = "model string, term string, estimate double, std_error double, statistic double, p_value double"


def _coef_df(spark: SparkSession, rows: list[tuple], ratio: str | None = None) -> DataFrame:
    schema = COEF_SCHEMA + (f", {ratio} double" if ratio else "")
    return spark.createDataFrame(rows if ratio else [r[:6] for r in rows], schema)


# Rushing yards over expected.

def ryoe_sample(wh: Warehouse) -> DataFrame:
    """Rushes of the play feed with a complete situation; the defence rating
    NULLs are filled with its mean over the sample."""
    s = wh.plays_feed.filter(F.col("is_rush") & F.col("yards_gained").isNotNull() & F.col("down").isNotNull()
                             & F.col("distance").isNotNull() & F.col("yards_to_goal").isNotNull()
                             & F.col("score_diff").isNotNull())
    fill = s.agg(F.avg("defense_sp_rating")).first()[0]
    return s.withColumn("defense_sp_rating", F.coalesce(F.col("defense_sp_rating"), F.lit(fill).cast("double")))


def ryoe_variables(wh: Warehouse) -> DataFrame:
    """What the rushing model learns from, without the plays' keys and names, which are costly to make and keep."""
    return ryoe_sample(wh).select("yards_gained", *RYOE_FEATURES).persist()


def _ryoe_fit(spark: SparkSession, data_dir: str):
    s = ryoe_variables(Warehouse.of(spark, data_dir))
    return s, linear.fit_ols(s, "yards_gained", RYOE_FEATURES)


def rushing_over_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected rush yards per carry from a linear fit on the situation, and the residual."""
    s = ryoe_sample(Warehouse.of(spark, data_dir)).persist()
    fit = linear.fit_ols(s, "yards_gained", RYOE_FEATURES)
    out = s.withColumn("expected_rush_yards", fit.predict())
    return out.select("play_key", "rusher", "season", "offense", "yards_gained", "expected_rush_yards",
                      (F.col("yards_gained") - F.col("expected_rush_yards")).alias("ryoe"))


def ryoe_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient table of the rushing-yards model, stored as the saved model."""
    _, fit = _ryoe_fit(spark, data_dir)
    return publish_table(_coef_df(spark, fit.coefficient_rows("ryoe")), "ryoe_coefficients")


def ryoe_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE, R squared, n and the RMSE of predicting the mean, as long rows."""
    s, fit = _ryoe_fit(spark, data_dir)
    base = s.agg(F.stddev_pop(F.col("yards_gained").cast("double"))).first()[0]
    rows = [("ryoe", "rmse", fit.rmse), ("ryoe", "r2", fit.r2), ("ryoe", "n", float(fit.n)),
            ("ryoe", "baseline_rmse", float(base))]
    return spark.createDataFrame(rows, "model string, metric string, value double")


def simple_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of rush yards on yards to goal over the feed's rushes."""
    feed = Warehouse.of(spark, data_dir).plays_feed.filter(F.col("is_rush"))
    return linear.simple_regression(feed, "yards_gained", "yards_to_goal")


def ryoe_leaderboard(spark: SparkSession, data_dir: str, min_n: int = 100, n: int = 10) -> DataFrame:
    """Top rushers per season by mean RYOE with at least ``min_n`` carries."""
    r = rushing_over_expected(spark, data_dir).filter(F.col("rusher").isNotNull())
    agg = (r.groupBy("season", "rusher", F.col("offense").alias("team"))
           .agg(F.count(F.lit(1)).alias("carries"), F.avg("ryoe").alias("mean_ryoe"))
           .filter(F.col("carries") >= min_n))
    top = ranking.top_n_per_group(agg, ["season"], [F.col("mean_ryoe").desc(), F.col("rusher"), F.col("team")], n)
    return top.select("season", F.col("rank").cast("int"), "rusher", "team", "carries", "mean_ryoe")


def ryoe_extremes(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Plays with the highest and lowest RYOE, ties at the cut kept."""
    r = rushing_over_expected(spark, data_dir).select("play_key", "ryoe").persist()
    high = ranking.within_rank(r, "ryoe", n, ascending=False).withColumn("side", F.lit("high"))
    low = ranking.within_rank(r, "ryoe", n, ascending=True).withColumn("side", F.lit("low"))
    return high.unionByName(low).select("play_key", "side", "ryoe")


# Completion over expected.

def _cpoe(spark: SparkSession, data_dir: str):
    wh = Warehouse.of(spark, data_dir)
    s = wh.plays_feed.filter(F.col("is_pass_attempt") & F.col("down").isNotNull() & F.col("distance").isNotNull()
                             & F.col("yards_to_goal").isNotNull() & F.col("score_diff").isNotNull())
    s = s.withColumn("completed", F.col("is_completion").cast("int")).persist()
    fit = glm.fit_glm(s, "completed", CPOE_FEATURES, "binomial", on_separation="error")
    return s, fit


def _scored_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    s, fit = _cpoe(spark, data_dir)
    out = s.withColumn("completion_prob", fit.mean())
    return out.select("play_key", "passer", "season", "completion_prob",
                      (F.col("completed") - F.col("completion_prob")).alias("cpoe"), "offense")


def completion_over_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completion probability per pass attempt from a logistic fit, and completion over expected."""
    return _scored_passes(spark, data_dir).drop("offense")


def cpoe_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient table of the completion model with odds ratios."""
    _, fit = _cpoe(spark, data_dir)
    return _coef_df(spark, fit.coefficient_rows("cpoe"), "odds_ratio")


def cpoe_leaderboard(spark: SparkSession, data_dir: str, min_n: int = 200, n: int = 10) -> DataFrame:
    """Top passers per season by mean CPOE with at least ``min_n`` attempts."""
    c = _scored_passes(spark, data_dir).filter(F.col("passer").isNotNull())
    agg = (c.groupBy("season", "passer", F.col("offense").alias("team"))
           .agg(F.count(F.lit(1)).alias("attempts"), F.avg("cpoe").alias("mean_cpoe"))
           .filter(F.col("attempts") >= min_n))
    top = ranking.top_n_per_group(agg, ["season"], [F.col("mean_cpoe").desc(), F.col("passer"), F.col("team")], n)
    return top.select("season", F.col("rank").cast("int"), "passer", "team", "attempts", "mean_cpoe")


# Passing touchdown counts.

def _td_sample(wh: Warehouse) -> DataFrame:
    return wh.passing.filter(F.col("opponent_defense_rating").isNotNull()).withColumn(
        "log_attempts", F.log(F.col("pass_attempts").cast("double")))


TD_FEATURES = ("log_attempts", "opponent_defense_rating")


def _poisson(spark: SparkSession, data_dir: str):
    s = _td_sample(Warehouse.of(spark, data_dir)).persist()
    return s, glm.fit_glm(s, "passing_tds", TD_FEATURES, "poisson", on_separation="warn")


def passing_td_poisson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poisson regression of passing touchdowns per team-game."""
    _, fit = _poisson(spark, data_dir)
    return _coef_df(spark, fit.coefficient_rows("pass_td_poisson"), "rate_ratio")


def count_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson dispersion, AIC, mean and variance of the touchdown count."""
    s, fit = _poisson(spark, data_dir)
    y = F.col("passing_tds").cast("double")
    mu = fit.mean()
    r = s.agg(F.sum((y - mu) * (y - mu) / mu).alias("x2"), F.avg(y).alias("m"), F.var_samp(y).alias("v"),
              F.count(F.lit(1)).alias("n")).first()
    p = fit.design.p
    rows = [("dispersion", r["x2"] / (r["n"] - p)), ("aic", -2 * fit.loglik + 2 * p),
            ("mean_y", r["m"]), ("var_y", r["v"]), ("n", float(r["n"]))]
    return spark.createDataFrame([("pass_td_poisson", k, float(v)) for k, v in rows],
                                 "model string, metric string, value double")


def passing_td_negbin(spark: SparkSession, data_dir: str, theta: float | None = None) -> DataFrame:
    """Negative binomial touchdown model with theta estimated (or fixed) and its AIC."""
    s = _td_sample(Warehouse.of(spark, data_dir))
    fit = glm.fit_glm(s, "passing_tds", TD_FEATURES, "negbin", theta=theta, on_separation="warn")
    rows = fit.coefficient_rows("pass_td_negbin")
    k = fit.design.p + (1 if theta is None else 0)
    rows += [("pass_td_negbin", "theta", fit.theta, None, None, None, None),
             ("pass_td_negbin", "aic", -2 * fit.loglik + 2 * k, None, None, None, None)]
    return _coef_df(spark, rows, "rate_ratio")


# Team style components and clusters.

def style_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team style profile rows with all features present, plus z-scores."""
    prof = Warehouse.of(spark, data_dir).stored("style_profile").style_profile.dropna(subset=list(STYLE_FEATURES))
    z, _ = multivariate.standardize(prof, STYLE_FEATURES)
    return z.persist()


ZCOLS = tuple(f"{c}_z" for c in STYLE_FEATURES)


def team_archetypes_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """First two principal-component scores of the standardized style features."""
    z = style_zscores(spark, data_dir)
    fit = multivariate.principal_components(z, ZCOLS)
    share = fit.var_share
    return z.select("team", "season", fit.score(0, ZCOLS).alias("pc1"), fit.score(1, ZCOLS).alias("pc2"),
                    F.lit(float(share[0])).alias("var_share1"), F.lit(float(share[1])).alias("var_share2"))


def kmeans_archetypes(spark: SparkSession, data_dir: str, k: int = 5, restarts: int = 50,
                      seed: int = 42) -> DataFrame:
    """Five style archetypes: the best of many k-means runs on the z-scores."""
    z = style_zscores(spark, data_dir)
    fit = multivariate.kmeans_restarts(z, ZCOLS, ["team", "season"], k, restarts, seed)
    return z.select("team", "season", fit.label(ZCOLS).alias("cluster"),
                    F.lit(fit.total_wss).alias("total_wss"))


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and unscaled mean features of each style cluster."""
    z = style_zscores(spark, data_dir)
    fit = multivariate.kmeans_restarts(z, ZCOLS, ["team", "season"])
    lab = z.withColumn("cluster", fit.label(ZCOLS))
    return lab.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_teams"), *[F.avg(c).alias(c) for c in STYLE_FEATURES])


# Variance components of RYOE by rusher.

def _ryoe_groups(spark: SparkSession, data_dir: str, min_n: int = 5) -> DataFrame:
    r = rushing_over_expected(spark, data_dir).filter(F.col("rusher").isNotNull())
    return mixed.group_summaries(r, "ryoe", "rusher", min_n).persist()


def rusher_variance_components(spark: SparkSession, data_dir: str, min_n: int = 5) -> DataFrame:
    """REML random-intercept fit of RYOE by rusher name."""
    vc = mixed.fit_random_intercept(_ryoe_groups(spark, data_dir, min_n))
    rows = [("mu", vc.mu), ("tau", math.sqrt(vc.tau2)), ("sigma", math.sqrt(vc.sigma2)), ("icc", vc.icc),
            ("n_groups", float(vc.n_groups)), ("n", float(vc.n))]
    return spark.createDataFrame([("ryoe_random_intercept", k, float(v)) for k, v in rows],
                                 "model string, metric string, value double")


def rusher_shrinkage(spark: SparkSession, data_dir: str, min_n: int = 5) -> DataFrame:
    """Raw and pooled mean RYOE per rusher."""
    g = _ryoe_groups(spark, data_dir, min_n)
    vc = mixed.fit_random_intercept(g)
    return mixed.shrink_group_means(g, vc, "rusher")


def rusher_ryoe_by_season(spark: SparkSession, data_dir: str, min_n: int = 5) -> DataFrame:
    """Raw and pooled mean RYOE per rusher and season, beside the season before.

    One fit covers all seasons, so that they share a scale.
    """
    carries = rushing_over_expected(spark, data_dir).filter(F.col("rusher").isNotNull())
    groups = materialize(mixed.group_summaries(
        carries.withColumn("rusher_season", F.struct("rusher", "season")), "ryoe", "rusher_season", min_n))
    pooled = mixed.shrink_group_means(groups, mixed.fit_random_intercept(groups), "rusher_season").select(
        "rusher_season.rusher", F.col("rusher_season.season").cast("int").alias("season"), "carries", "raw_ryoe", "shrunk_ryoe")
    before = pooled.select("rusher", (F.col("season") + 1).alias("season"), F.col("shrunk_ryoe").alias("previous_shrunk_ryoe"))
    return pooled.join(before, ["rusher", "season"], "left")


# Recruiting.

def recruiting_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class rank with the same season's rating and win rate per team-season."""
    from yardline.operators.features import recruiting_production as build
    wh = Warehouse.of(spark, data_dir)
    return build(recruiting_table(spark, data_dir), wh.ratings, wh.games)


def recruiting_overperformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating regressed on class rank: prediction, residual, R squared and correlation."""
    rp = recruiting_production(spark, data_dir).persist()
    fit = linear.fit_ols(rp, "sp_rating", ["rank_247"])
    corr = rp.agg(safe_corr("sp_rating", "rank_247")).first()[0]
    out = rp.withColumn("predicted", fit.predict())
    return out.select("team", "season", "rank_247", "sp_rating", "predicted",
                      (F.col("sp_rating") - F.col("predicted")).alias("residual"),
                      F.lit(fit.r2).alias("r2"), F.lit(corr).cast("double").alias("correlation"))


# Reliability of yards per carry.

def split_half_reliability(spark: SparkSession, data_dir: str, min_half: int = 40, min_n: int = 10) -> DataFrame:
    """Per season: odd-play against even-play yards per carry, stepped up to full length."""
    wh = Warehouse.of(spark, data_dir)
    pr = aggregates.player_rushing(wh.clean, wh.members)
    pr = pr.filter((F.col("attempts_odd") >= min_half) & (F.col("attempts_even") >= min_half))
    agg = pr.groupBy("season").agg(F.count(F.lit(1)).alias("n"), safe_corr("ypc_odd", "ypc_even").alias("r"))
    agg = agg.filter(F.col("n") >= min_n)
    return agg.select("season", "n", "r", (2 * F.col("r") / (1 + F.col("r"))).alias("spearman_brown"))


def period_stability(spark: SparkSession, data_dir: str, periods: tuple[int, int] = (2023, 2024),
                     min_volume: int = 50, min_n: int = 10) -> DataFrame:
    """Correlation of rusher yards per carry between two seasons, paired by name."""
    wh = Warehouse.of(spark, data_dir)
    pr = aggregates.player_rushing(wh.clean, wh.members).filter(F.col("rush_attempts") >= min_volume)
    per = pr.groupBy("rusher", "season").agg(F.avg("yards_per_carry").alias("ypc"))
    a = per.filter(F.col("season") == periods[0]).select("rusher", F.col("ypc").alias("a"))
    b = per.filter(F.col("season") == periods[1]).select("rusher", F.col("ypc").alias("b"))
    agg = a.join(b, "rusher").agg(F.count(F.lit(1)).alias("n"), safe_corr("a", "b").alias("r"))
    return agg.filter(F.col("n") >= min_n).select(F.lit(periods[0]).alias("season_a"),
                                                  F.lit(periods[1]).alias("season_b"), "n", "r")


# Win models.

def _holdout(spark: SparkSession, data_dir: str):
    wh = Warehouse.of(spark, data_dir)
    feed = materialize(wh.game_feed)
    test_season = wh.latest(feed)
    train = feed.filter(F.col("season") < test_season)
    fit = glm.fit_glm(train, "home_won", WIN_FEATURES, "binomial", on_separation="warn", cache=False)
    return feed, train, test_season, fit


def scored_holdout(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Forecasts of the latest season's games, and the earlier games that the model learnt from."""
    feed, train, test_season, fit = _holdout(spark, data_dir)
    publish_table(_coef_df(spark, fit.coefficient_rows("win_prob"), "odds_ratio"), "win_model_coefficients")
    test = feed.filter(F.col("season") == test_season)
    return test.select("game_id", "season", "week", "home_won", fit.mean().alias("home_win_prob"),
                       normal_cdf(-F.col("home_spread_consensus") / MARKET_SD).alias("market_win_prob")), train


def win_probability_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win model trained before the latest season, scored on it, with the market's probability.

    The coefficient table of the fit is written alongside.
    """
    return scored_holdout(spark, data_dir)[0]


def win_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the holdout win model with odds ratios."""
    *_, fit = _holdout(spark, data_dir)
    return _coef_df(spark, fit.coefficient_rows("win_prob"), "odds_ratio")


def walk_forward_predictions(spark: SparkSession, data_dir: str, warmup: int = 2,
                             min_train: int = 30) -> DataFrame:
    """Weekly walk-forward validation in the last training season.

    Every fold is fitted in the same IRLS passes: each training row is
    exploded into the folds whose cut-off week lies after it.
    """
    wh = Warehouse.of(spark, data_dir)
    feed = wh.game_feed
    latest = wh.latest(feed)
    hist = materialize(feed.filter(F.col("season") < latest))
    last = wh.latest(hist)
    if last is None:
        return spark.createDataFrame([], "game_id bigint, fold_week int, home_won int, home_win_prob double")
    weeks = sorted(r[0] for r in hist.filter(F.col("season") == last).select("week").distinct().collect())
    w0 = weeks[0]
    folds = [k for k in weeks if k >= w0 + warmup]
    if not folds:
        return spark.createDataFrame([], "game_id bigint, fold_week int, home_won int, home_win_prob double")
    fold_arr = F.array(*[F.lit(k) for k in folds])
    in_fold = F.filter(fold_arr, lambda k: (F.col("season") < last) | (F.col("week") < k))
    train = hist.select("*", F.explode(in_fold).alias("fold_week"))
    sizes = {r["fold_week"]: r["count"] for r in train.groupBy("fold_week").count().collect()}
    keep = [k for k in folds if sizes.get(k, 0) >= min_train]
    if not keep:
        return spark.createDataFrame([], "game_id bigint, fold_week int, home_won int, home_win_prob double")
    train = train.filter(F.col("fold_week").isin(keep))
    fits = glm.fit_glm(train, "home_won", WIN_FEATURES, "binomial", group="fold_week", on_separation="warn",
                       cache=False)
    test = hist.filter((F.col("season") == last) & F.col("week").isin(keep))
    parts = []
    for k, fit in fits.items():
        parts.append(test.filter(F.col("week") == k).select(
            "game_id", F.lit(k).cast("int").alias("fold_week"), "home_won", fit.mean().alias("home_win_prob")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _preseason(wh: Warehouse):
    pri = materialize(wh.priors)
    test_season = wh.latest(pri)
    fit = glm.fit_glm(pri.filter(F.col("season") < test_season), "home_won", PRIOR_FEATURES, "binomial",
                      on_separation="warn", cache=False)
    return pri, test_season, fit


def preseason_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win model on last season's differences: test-game probabilities from priors.

    The four-term coefficient table is written alongside.
    """
    pri, test_season, fit = _preseason(Warehouse.of(spark, data_dir))
    publish_table(_coef_df(spark, fit.coefficient_rows("preseason"), "odds_ratio"), "preseason_coefficients")
    return pri.filter(F.col("season") == test_season).select(
        "game_id", "season", "home_won", fit.mean().alias("preseason_prob"))


def preseason_fit(wh: Warehouse) -> glm.GLMFit:
    return _preseason(wh)[2]
