"""Evaluation jobs: forecast quality on the holdout season, blends, the parity
gate between independent fits, and agreement between clusterings and fits."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.functions.columns import safe_corr
from yardline.models import glm, mixed, mllib_fits, multivariate
from yardline.operators import evaluate
from yardline.operators.quality import union_all
from yardline.plans import modeling
from yardline.plans.context import Warehouse
from yardline.sources.sinks import publish_table
from yardline.sources.storage import materialize

Y, P, Q = "home_won", "home_win_prob", "market_win_prob"


def _holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.win_probability_holdout(spark, data_dir).persist()


def probability_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brier, clipped log loss, accuracy, AUC and n of the model and the market."""
    return evaluate.probability_metrics(_holdout(spark, data_dir), Y, {"model": P, "market": Q})


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model against the training base rate, the market and the preseason model."""
    h, train = modeling.scored_holdout(spark, data_dir)
    base = train.agg(F.avg(F.col(Y).cast("double"))).first()[0]
    pre = modeling.preseason_model(spark, data_dir).select("game_id", "preseason_prob")
    rows = h.join(pre, "game_id", "left").persist()
    return evaluate.baseline_comparison(rows, Y, {
        "model": F.col(P), "naive": F.lit(base).cast("double"), "market": F.col(Q),
        "preseason": F.col("preseason_prob")})


def calibration_table(spark: SparkSession, data_dir: str, bins: int = 10, closed: str = "right") -> DataFrame:
    """Reliability table of the model's holdout probabilities."""
    return evaluate.calibration(_holdout(spark, data_dir), Y, P, bins, closed)


def weekly_brier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brier score of model and market per holdout week."""
    return evaluate.brier_by_group(_holdout(spark, data_dir), Y, {"model": P, "market": Q}, "week")


def blend_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brier of model-market blends over 21 weights, the best weight and the gain."""
    return evaluate.blend_sweep(_holdout(spark, data_dir), Y, P, Q)


def _logit(c: str, eps: float) -> F.Column:
    p = F.least(F.greatest(F.col(c), F.lit(eps)), F.lit(1 - eps))
    return F.log(p / (1 - p))


def encompassing_test(spark: SparkSession, data_dir: str, eps: float = 1e-6) -> DataFrame:
    """Logit of the outcome on both forecasts' logits, with McFadden R squared
    of the full and the market-only fits."""
    h = _holdout(spark, data_dir).filter(F.col(Q).isNotNull())
    h = h.withColumns({"logit_market": _logit(Q, eps), "logit_model": _logit(P, eps)})
    full = glm.fit_glm(h, Y, ["logit_market", "logit_model"], "binomial", on_separation="warn")
    market = glm.fit_glm(h, Y, ["logit_market"], "binomial", on_separation="warn")
    rows = [r[:6] for r in full.coefficient_rows("encompassing")]
    rows += [("encompassing", "mcfadden_r2_full", 1 - full.deviance / full.null_deviance, None, None, None),
             ("encompassing", "mcfadden_r2_market", 1 - market.deviance / market.null_deviance, None, None, None)]
    return spark.createDataFrame(rows, modeling.COEF_SCHEMA)


def forecast_disagreement(spark: SparkSession, data_dir: str, q: float = 0.75) -> DataFrame:
    """Accuracy of model and market where their forecasts differ most."""
    return evaluate.disagreement(_holdout(spark, data_dir), Y, P, Q, q)


# Reconciliation of independent fits.

def _left_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_all([modeling.ryoe_coefficients(spark, data_dir).select("model", "term", "estimate"),
                      modeling.cpoe_coefficients(spark, data_dir).select("model", "term", "estimate"),
                      modeling.passing_td_poisson(spark, data_dir).select("model", "term", "estimate")])


def _right_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same three models fitted again with MLlib's solvers."""
    wh = Warehouse.of(spark, data_dir)
    ryoe = modeling.ryoe_sample(wh)
    cp = wh.plays_feed.filter(F.col("is_pass_attempt") & F.col("down").isNotNull() & F.col("distance").isNotNull()
                              & F.col("yards_to_goal").isNotNull() & F.col("score_diff").isNotNull()).withColumn(
        "completed", F.col("is_completion").cast("int"))
    td = modeling._td_sample(wh)
    rows = (mllib_fits.linear_rows(ryoe, "yards_gained", modeling.RYOE_FEATURES, "ryoe")
            + mllib_fits.glm_rows(cp, "completed", modeling.CPOE_FEATURES, "binomial", "cpoe")
            + mllib_fits.glm_rows(td, "passing_tds", modeling.TD_FEATURES, "poisson", "pass_td_poisson"))
    return spark.createDataFrame(rows, modeling.COEF_SCHEMA)


def coefficient_parity(spark: SparkSession, data_dir: str, rtol: float = 1e-4) -> DataFrame:
    """Term-by-term agreement of two independent fits; the table is written,
    then the run fails if any term disagrees or is missing on one side."""
    wh = Warehouse.of(spark, data_dir).stored("plays_feed", "passing")
    parity = evaluate.coefficient_parity(_left_coefficients(spark, wh), _right_coefficients(spark, wh), rtol)
    stored = publish_table(parity, "model_parity")
    return evaluate.gate_parity(stored)


def adjusted_rand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement between the best-of-restarts k-means labels and an MLlib k-means run."""
    wh = Warehouse.of(spark, data_dir).stored("style_profile")
    z = modeling.style_zscores(spark, wh)
    ours = modeling.kmeans_archetypes(spark, wh).select("team", "season", F.col("cluster").alias("a"))
    theirs = mllib_fits.kmeans_labels(z, modeling.ZCOLS, ["team", "season"]).withColumnRenamed("cluster", "b")
    return evaluate.adjusted_rand(ours.join(theirs, ["team", "season"]), "a", "b")


def _reml_grid(groups: DataFrame, passes: int = 8, points: int = 41) -> mixed.VarianceComponents:
    """A second REML fit that evaluates the criterion over the per-group rows
    in Spark: each pass scores a grid of lambda values in one aggregate and
    narrows the grid around the best value."""
    lo, hi = -12.0, 8.0  # log10 lambda range
    best = None
    n_col = F.col("n").cast("double")
    totals = groups.agg(F.sum("ssw").alias("ssw"), F.sum("n").alias("N"), F.count(F.lit(1)).alias("G")).first()
    ssw, big_n = float(totals["ssw"]), float(totals["N"])
    for _ in range(passes):
        lams = [0.0] + [10 ** (lo + (hi - lo) * i / (points - 1)) for i in range(points)]
        exprs = []
        for i, lam in enumerate(lams):
            w = n_col / (1.0 + n_col * lam)
            exprs += [F.sum(w).alias(f"sw{i}"), F.sum(w * F.col("mean")).alias(f"swy{i}"),
                      F.sum(w * F.col("mean") * F.col("mean")).alias(f"swyy{i}"),
                      F.sum(F.log1p(n_col * lam)).alias(f"sl{i}")]
        r = groups.agg(*exprs).first()
        scored = []
        for i, lam in enumerate(lams):
            sw, swy, swyy = r[f"sw{i}"], r[f"swy{i}"], r[f"swyy{i}"]
            mu = swy / sw
            qv = ssw + swyy - 2 * mu * swy + mu * mu * sw
            scored.append(((big_n - 1) * math.log(qv) + r[f"sl{i}"] + math.log(sw), lam, mu, qv))
        crit, lam, mu, qv = min(scored)
        if best is None or crit <= best[0]:
            best = (crit, lam, mu, qv)
        center = math.log10(best[1]) if best[1] > 0 else lo
        step = (hi - lo) / (points - 1)
        lo, hi = center - 2 * step, center + 2 * step
    _, lam, mu, qv = best
    sigma2 = qv / (big_n - 1)
    return mixed.VarianceComponents(mu, lam * sigma2, sigma2, int(totals["G"]), int(big_n))


def fit_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement of two fits of the style components (aggregate eigen-solve
    against MLlib PCA) and of the shrinkage model (two REML solvers)."""
    wh = Warehouse.of(spark, data_dir).stored("style_profile")
    z = modeling.style_zscores(spark, wh)
    ours = modeling.team_archetypes_pca(spark, wh)
    theirs, shares = mllib_fits.pca_scores(z, modeling.ZCOLS, ["team", "season"])
    j = ours.join(theirs.select("team", "season", F.col("pc1").alias("m1"), F.col("pc2").alias("m2")),
                  ["team", "season"])
    pr = j.agg(safe_corr("pc1", "m1").alias("c1"), safe_corr("pc2", "m2").alias("c2"),
               F.first("var_share1").alias("v1")).first()
    groups = modeling._ryoe_groups(spark, data_dir)
    vc_a = mixed.fit_random_intercept(groups)
    vc_b = _reml_grid(groups)
    sh_a = mixed.shrink_group_means(groups, vc_a, "rusher").select("rusher", F.col("shrunk_ryoe").alias("a"))
    sh_b = mixed.shrink_group_means(groups, vc_b, "rusher").select("rusher", F.col("shrunk_ryoe").alias("b"))
    sc = sh_a.join(sh_b, "rusher").agg(safe_corr("a", "b")).first()[0]

    def absn(v):
        return None if v is None else abs(v)

    rows = [("pc1_corr", absn(pr["c1"])), ("pc2_corr", absn(pr["c2"])),
            ("var_share_gap", abs(pr["v1"] - shares[0]) if pr["v1"] is not None else None),
            ("shrunk_corr", sc), ("mu_gap", abs(vc_a.mu - vc_b.mu)),
            ("tau_gap", abs(math.sqrt(vc_a.tau2) - math.sqrt(vc_b.tau2)))]
    return spark.createDataFrame([(k, None if v is None else float(v)) for k, v in rows], "metric string, value double")


def union_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every coefficient table stacked by column name with a run label; the
    published results table is replaced."""
    wh = Warehouse.of(spark, data_dir).stored("plays_feed", "passing", "game_feed", "priors")
    frames = [f(spark, wh) for f in (
        modeling.ryoe_coefficients, modeling.cpoe_coefficients, modeling.passing_td_poisson, modeling.passing_td_negbin,
        modeling.win_model_coefficients, _preseason_coefficients)]
    stacked = union_all([f for f in frames if not f.isEmpty()]).withColumn("run", F.lit("spark"))
    cols = ["model", "term", "run", "estimate", "std_error", "statistic", "p_value", "odds_ratio", "rate_ratio"]
    for c in cols:
        if c not in stacked.columns:
            stacked = stacked.withColumn(c, F.lit(None).cast("double"))
    return publish_table(stacked.select(*cols), "model_coefficients")


def _preseason_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    fit = modeling.preseason_fit(Warehouse.of(spark, data_dir))
    return modeling._coef_df(spark, fit.coefficient_rows("preseason"), "odds_ratio")


def reshape_metrics(spark: SparkSession, data_dir: str, runs: tuple[str, ...] = ("spark", "reference")) -> DataFrame:
    """Long metric rows of two runs to one column per run.

    The 'spark' run is the aggregate fit of the rushing model, the 'reference'
    run the same model fitted by MLlib; a repeated (model, metric, run) is an error.
    """
    wh = Warehouse.of(spark, data_dir)
    ours = modeling.ryoe_metrics(spark, wh).withColumn("run", F.lit("spark"))
    sample = modeling.ryoe_variables(wh)
    from pyspark.ml.regression import LinearRegression
    data = mllib_fits._assemble(sample, modeling.RYOE_FEATURES).withColumn(
        "yards_gained", F.col("yards_gained").cast("double"))
    s = LinearRegression(featuresCol="features", labelCol="yards_gained", solver="normal").fit(data).summary
    theirs = spark.createDataFrame([("ryoe", "rmse", float(s.rootMeanSquaredError), "reference"),
                                    ("ryoe", "r2", float(s.r2), "reference"),
                                    ("ryoe", "n", float(s.numInstances), "reference")],
                                   "model string, metric string, value double, run string")
    return long_to_wide(ours.unionByName(theirs), runs)


def long_to_wide(long: DataFrame, runs: tuple[str, ...]) -> DataFrame:
    """Pivot (model, metric, run, value) rows to one double column per run."""
    dup = long.groupBy("model", "metric", "run").count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"repeated (model, metric, run): {tuple(dup[0])[:3]}")
    return long.groupBy("model", "metric").pivot("run", list(runs)).agg(F.first("value"))


def wide_to_long(wide: DataFrame, runs: tuple[str, ...]) -> DataFrame:
    """Unpivot the wide form back to its non-NULL long rows."""
    return wide.unpivot(["model", "metric"], list(runs), "run", "value").filter(F.col("value").isNotNull())


def _metric_rows(model: str, row: DataFrame) -> DataFrame:
    """The columns of a one-row table as long rows (model, metric, value)."""
    return row.select(F.lit(model).alias("model"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in row.columns])).alias("m")).select(
        "model", "m.metric", "m.value")


def completion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit quality of the completion model against always predicting the base rate."""
    scored = modeling.completion_over_expected(spark, data_dir).select(
        F.round(F.col("completion_prob") + F.col("cpoe")).alias("y"), F.col("completion_prob").alias("p"))
    clipped = F.least(F.greatest("p", F.lit(1e-15)), F.lit(1 - 1e-15))
    rate = F.avg("y")
    return _metric_rows("cpoe", scored.agg(
        F.avg((F.col("y") - F.col("p")) ** 2).alias("brier"), rate.alias("completion_rate"),
        (rate * (1 - rate)).alias("brier_baseline"),
        (-F.avg(F.col("y") * F.log(clipped) + (1 - F.col("y")) * F.log(1 - clipped))).alias("log_loss"),
        F.count(F.lit(1)).alias("n_obs")))


def walk_forward_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of the weekly forecasts, pooled over all predicted games."""
    games = materialize(modeling.walk_forward_predictions(spark, data_dir))
    auc = evaluate.roc_auc(games, "home_won", "home_win_prob")
    s = evaluate.probability_summary(games, "home_won", "home_win_prob")
    return _metric_rows("win_prob", s.select(
        F.col("brier").alias("cv_brier"), F.col("log_loss").alias("cv_log_loss"),
        F.lit(auc).cast("double").alias("cv_auc"), F.col("n").alias("cv_n")))
