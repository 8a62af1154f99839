"""Model fits against known answers and independent NumPy computations."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from yardline.models import SingularDesignError, glm, linear, mixed


def test_simple_regression_known_answer(spark):
    df = spark.createDataFrame([(float(x), float(y)) for x, y in zip(range(1, 6), [2, 4, 5, 4, 5])], "x double, y double")
    r = linear.simple_regression(df, "y", "x").first()
    assert abs(r["intercept"] - 2.2) < 1e-12 and abs(r["slope"] - 0.6) < 1e-12
    assert abs(r["r2"] - 0.6) < 1e-12 and r["n"] == 5 and abs(r["rmse"] - 0.692820) < 1e-6
    fit = linear.fit_ols(df, "y", ["x"])
    assert np.allclose(fit.beta, [2.2, 0.6]) and abs(fit.r2 - 0.6) < 1e-12 and abs(fit.rmse - 0.6928203) < 1e-6


def test_ols_matches_numpy_and_residuals_sum_to_zero(spark):
    rng = np.random.default_rng(1)
    X = rng.normal(size=(400, 3))
    y = 1.5 + X @ [0.5, -2.0, 0.25] + rng.normal(size=400)
    df = spark.createDataFrame([(float(a), float(b), float(c), float(t)) for (a, b, c), t in zip(X, y)],
                               "a double, b double, c double, y double")
    fit = linear.fit_ols(df, "y", ["a", "b", "c"])
    A = np.column_stack([np.ones(400), X])
    beta, *_ = np.linalg.lstsq(A, y, rcond=None)
    assert np.allclose(fit.beta, beta, atol=1e-9)
    resid = y - A @ beta
    sigma2 = resid @ resid / (400 - 4)
    se = np.sqrt(np.diag(sigma2 * np.linalg.inv(A.T @ A)))
    assert np.allclose(fit.std_error, se, rtol=1e-8)
    total = df.select((F.col("y") - fit.predict()).alias("r")).agg(F.sum("r")).first()[0]
    assert abs(total) < 1e-8


def test_collinear_feature_is_a_singular_design(spark):
    rows = [(float(i), float(i % 3), float(i - i % 3), float(i * 2 % 7)) for i in range(30)]
    df = spark.createDataFrame(rows, "a double, b double, c double, y double")
    with pytest.raises(SingularDesignError):
        linear.fit_ols(df, "y", ["a", "b", "c"])
    with pytest.raises(SingularDesignError):
        glm.fit_glm(df.withColumn("z", (F.col("y") > 3).cast("int")), "z", ["a", "b", "c"], "binomial")


def _newton_logit(X, y):
    b = np.zeros(X.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-X @ b))
        H = X.T @ (X * (p * (1 - p))[:, None])
        step = np.linalg.solve(H, X.T @ (y - p))
        b += step
        if np.max(np.abs(step)) < 1e-13:
            break
    return b, np.sqrt(np.diag(np.linalg.inv(H)))


def test_logistic_matches_numpy_newton_and_cpoe_sums_to_zero(spark):
    rng = np.random.default_rng(7)
    X = rng.normal(size=(600, 2))
    y = (rng.random(600) < 1 / (1 + np.exp(-(0.3 + X @ [1.0, -0.7])))).astype(int)
    df = spark.createDataFrame([(float(a), float(b), int(t)) for (a, b), t in zip(X, y)], "a double, b double, y int")
    fit = glm.fit_glm(df, "y", ["a", "b"], "binomial")
    b, se = _newton_logit(np.column_stack([np.ones(600), X]), y)
    assert np.allclose(fit.beta, b, atol=1e-8) and np.allclose(fit.std_error, se, rtol=1e-6)
    resid = df.select((F.col("y") - fit.mean()).alias("r")).agg(F.sum("r")).first()[0]
    assert abs(resid) < 1e-6


def test_separated_classes_raise(spark):
    from yardline.models import SeparationError
    df = spark.createDataFrame([(float(i), int(i > 10)) for i in range(20)], "x double, y int")
    with pytest.raises((SeparationError, Exception)):
        glm.fit_glm(df, "y", ["x"], "binomial", on_separation="error")


def test_poisson_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=500)
    y = rng.poisson(np.exp(0.2 + 0.5 * x))
    df = spark.createDataFrame([(float(a), int(t)) for a, t in zip(x, y)], "x double, y int")
    fit = glm.fit_glm(df, "y", ["x"], "poisson")
    X = np.column_stack([np.ones(500), x])
    b = np.zeros(2)
    for _ in range(100):
        mu = np.exp(X @ b)
        b = b + np.linalg.solve(X.T @ (X * mu[:, None]), X.T @ (y - mu))
    assert np.allclose(fit.beta, b, atol=1e-8)
    ll = float(np.sum(y * (X @ b) - np.exp(X @ b) - [math.lgamma(v + 1) for v in y]))
    assert abs(fit.loglik - ll) < 1e-6


def test_negative_binomial_solves_its_score_equations(spark):
    rng = np.random.default_rng(11)
    x = rng.normal(size=800)
    mu = np.exp(0.5 + 0.4 * x)
    theta = 2.0
    y = rng.poisson(rng.gamma(theta, mu / theta))
    df = spark.createDataFrame([(float(a), int(t)) for a, t in zip(x, y)], "x double, y int")
    fit = glm.fit_glm(df, "y", ["x"], "negbin")
    X = np.column_stack([np.ones(800), x])

    def ll(b, t):
        m = np.exp(X @ b)
        return float(sum(math.lgamma(v + t) - math.lgamma(t) - math.lgamma(v + 1) for v in y)
                     + np.sum(t * np.log(t) + y * np.log(m) - (y + t) * np.log(t + m)))

    b, t = fit.beta, fit.theta
    assert abs(fit.loglik - ll(b, t)) < 1e-6
    h = 1e-5
    for j in range(2):
        e = np.zeros(2)
        e[j] = h
        assert abs((ll(b + e, t) - ll(b - e, t)) / (2 * h)) < 1e-3
    assert abs((ll(b, t * (1 + h)) - ll(b, t * (1 - h))) / (2 * h * t)) < 1e-3
    assert 1.0 < t < 4.0


def test_grouped_fits_equal_separate_fits(spark):
    rng = np.random.default_rng(5)
    rows = []
    for g in (1, 2):
        x = rng.normal(size=300)
        y = (rng.random(300) < 1 / (1 + np.exp(-(g * 0.5 * x)))).astype(int)
        rows += [(g, float(a), int(t)) for a, t in zip(x, y)]
    df = spark.createDataFrame(rows, "g int, x double, y int")
    fits = glm.fit_glm(df, "y", ["x"], "binomial", group="g")
    for g in (1, 2):
        alone = glm.fit_glm(df.filter(F.col("g") == g), "y", ["x"], "binomial")
        assert np.allclose(fits[g].beta, alone.beta, atol=1e-9)


def test_reml_known_answer_and_shrinkage(spark):
    rows = [("a", float(v)) for v in range(1, 6)] + [("b", float(v)) for v in range(3, 8)] + [("c", float(v)) for v in range(5, 10)]
    df = spark.createDataFrame(rows, "g string, y double")
    groups = mixed.group_summaries(df, "y", "g")
    vc = mixed.fit_random_intercept(groups)
    assert abs(vc.mu - 5) < 1e-9 and abs(vc.sigma2 - 2.5) < 1e-6 and abs(vc.tau2 - 3.5) < 1e-6
    assert abs(vc.icc - 7 / 12) < 1e-6
    sh = {r["g"]: r["shrunk_ryoe"] for r in mixed.shrink_group_means(groups, vc, "g").collect()}
    assert all(abs(sh[k] - v) < 1e-6 for k, v in {"a": 3.25, "b": 5.0, "c": 6.75}.items())
    from yardline.plans.evaluation import _reml_grid
    vb = _reml_grid(groups)
    assert abs(vb.tau2 - 3.5) < 1e-4 and abs(vb.mu - 5) < 1e-6


def test_reml_without_between_variance_gives_zero_tau(spark):
    rows = [(g, float(v)) for g in "abcd" for v in (1, 2, 3)]
    vc = mixed.fit_random_intercept(mixed.group_summaries(spark.createDataFrame(rows, "g string, y double"), "y", "g"))
    # All group means equal: tau^2 sits at its bound and sigma^2 = total SS / (N - 1) = 8 / 11.
    assert vc.tau2 < 1e-9 and abs(vc.sigma2 - 8 / 11) < 1e-9
