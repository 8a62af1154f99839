"""Generalized linear models by iteratively reweighted least squares.

Each IRLS step is one Spark aggregate of X'WX and X'Wz at the current
coefficients (passed in as literals), so the rows are read once per step and
never leave the executors. Several independent fits (for example the folds of
a walk-forward validation) run in the same passes with ``group``.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardline.models.design import (
    Design,
    check_full_rank,
    linear_predictor,
    make_design,
    weighted_cross_products,
)
from yardline.models.errors import ConvergenceError, SeparationError, SingularDesignError
from yardline.models.stats import digamma, normal_two_sided_p, trigamma

log = logging.getLogger(__name__)

FAMILIES = ("binomial", "poisson", "negbin")


@dataclass
class GLMFit:
    design: Design
    family: str
    beta: np.ndarray
    cov: np.ndarray
    n: int
    deviance: float
    loglik: float
    null_deviance: float
    iterations: int
    converged: bool
    theta: float | None = None
    extras: dict = field(default_factory=dict)

    @property
    def std_error(self) -> np.ndarray:
        return np.sqrt(np.clip(np.diag(self.cov), 0, None))

    def eta(self) -> Column:
        return linear_predictor(self.design, self.beta)

    def mean(self) -> Column:
        eta = self.eta()
        return 1.0 / (1.0 + F.exp(-eta)) if self.family == "binomial" else F.exp(eta)

    def coefficient_rows(self, model: str) -> list[tuple]:
        """(model, term, estimate, std_error, z, p, exp(estimate)) per term."""
        rows = []
        for t, b, se in zip(self.design.terms, self.beta, self.std_error):
            z = b / se if se > 0 else float("nan")
            rows.append((model, t, float(b), float(se), float(z), float(normal_two_sided_p(z)),
                         float(math.exp(b)) if b < 700 else float("inf")))
        return rows


def _with_coefficients(data: DataFrame, design: Design, betas: dict, group: str | None):
    """Attach the current coefficients and return (rows, eta column).

    Without a group they are literals; with one, a table of one row per group
    (as many rows as fits, not as data) is joined on the group key.
    """
    p = design.p
    if group is None:
        b = betas[None]
        return data, _dot(design, [F.lit(float(v)) for v in b])
    spark = data.sparkSession
    dtype = dict(data.dtypes)[group]
    table = spark.createDataFrame([(g, *[float(v) for v in b]) for g, b in betas.items()],
                                  f"{group} {dtype}, " + ", ".join(f"_b{j} double" for j in range(p)))
    rows = data.join(F.broadcast(table), group)
    return rows, _dot(design, [F.col(f"_b{j}") for j in range(p)])


def _dot(design: Design, coefs) -> Column:
    acc = None
    for c, b in zip(design.cols, coefs):
        t = c * b
        acc = t if acc is None else acc + t
    return acc


def _eta(design: Design, betas: dict, group: str | None) -> Column:
    """eta for an ungrouped fit (coefficients as literals)."""
    return _dot(design, [F.lit(float(v)) for v in betas[None]])


def _family_terms(family: str, y: Column, eta: Column, theta: float | None):
    """(weight, working response times weight, log-likelihood part, mu) columns."""
    if family == "binomial":
        mu = 1.0 / (1.0 + F.exp(-eta))
        w = mu * (1.0 - mu)
        wz = w * eta + (y - mu)
        ll = y * eta - (F.greatest(eta, F.lit(0.0)) + F.log1p(F.exp(-F.abs(eta))))
        return w, wz, ll, mu
    mu = F.exp(eta)
    if family == "poisson":
        return mu, mu * eta + (y - mu), y * eta - mu, mu
    k = 1.0 / theta
    w = mu / (1.0 + mu * k)
    wz = w * eta + (y - mu) / (1.0 + mu * k)
    ll = y * eta - (y + theta) * F.log(mu + theta) + theta * math.log(theta)
    return w, wz, ll, mu


def _count_constants(df: DataFrame, y: str, group: str | None) -> dict:
    """Sum of log(y!) per group from the histogram of y (counts are small integers)."""
    keys = [group, y] if group else [y]
    hist = df.groupBy(*keys).count().collect()
    out: dict = {}
    for r in hist:
        g = r[group] if group else None
        out[g] = out.get(g, 0.0) + r["count"] * math.lgamma(float(r[y]) + 1.0)
    return out


def _y_histogram(df: DataFrame, y: str, group: str | None) -> dict:
    keys = [group, y] if group else [y]
    out: dict = {}
    for r in df.groupBy(*keys).count().collect():
        out.setdefault(r[group] if group else None, []).append((float(r[y]), int(r["count"])))
    return out


def fit_glm(df: DataFrame, y: str, features: Sequence[str] | Mapping[str, Column], family: str,
            intercept: bool = True, group: str | None = None, theta: float | None = None,
            max_iter: int = 100, tol: float = 1e-10, on_separation: str = "error",
            cache: bool = True) -> GLMFit | dict:
    """Maximum-likelihood GLM with canonical (binomial) or log link.

    ``family`` is 'binomial', 'poisson' or 'negbin' (variance mu + mu^2/theta;
    theta=None estimates it by alternating IRLS and Newton steps, capped at 1e6).
    With ``group``, one independent fit per group value runs in the same passes
    and a dict of fits is returned. ``on_separation`` = 'error' raises on fitted
    probabilities of 0 or 1, 'warn' logs and returns the last iterate. With
    ``cache`` the rows are stored first; leave it off where they are already.
    """
    if family not in FAMILIES:
        raise ValueError(f"family must be one of {FAMILIES}")
    design = make_design(features, intercept)
    p = design.p
    yc = F.col(y).cast("double")
    from yardline.sources.storage import materialize
    if cache:  # each pass reads the rows again: store only what it needs
        named = [] if isinstance(features, Mapping) else [*([group] if group else []), y, *features]
        df = materialize(df.select(*dict.fromkeys(named)) if named else df)
    data = df
    base = data.groupBy(group).agg(F.count(F.lit(1)).alias("n"), F.sum(yc).alias("sy")).collect() \
        if group else data.agg(F.count(F.lit(1)).alias("n"), F.sum(yc).alias("sy")).collect()
    stats = {(r[group] if group else None): (int(r["n"]), float(r["sy"] or 0.0)) for r in base}
    if not stats:
        raise SingularDesignError("no rows to fit")
    betas = {}
    for g, (n, sy) in stats.items():
        if n <= p:
            raise SingularDesignError(f"{n} rows for {p} terms")
        ybar = sy / n
        b0 = np.zeros(p)
        if intercept:
            if family == "binomial":
                ybar = min(max(ybar, 1e-6), 1 - 1e-6)
                b0[0] = math.log(ybar / (1 - ybar))
            else:
                b0[0] = math.log(max(ybar, 1e-6))
        betas[g] = b0
    thetas = {g: (theta if theta is not None else 1.0) for g in stats}
    estimate_theta = family == "negbin" and theta is None
    hist = _y_histogram(data, y, group) if family == "negbin" else None
    const = _count_constants(data, y, group) if family in ("poisson", "negbin") else None

    def one_pass(betas_now: dict, thetas_now: dict) -> dict:
        out = {}
        if family == "negbin" and len(set(thetas_now.values())) > 1:
            raise NotImplementedError("grouped negative binomial fits need one theta")
        th = next(iter(thetas_now.values())) if family == "negbin" else None
        rows, eta = _with_coefficients(data, design, betas_now, group)
        w, wz, ll, mu = _family_terms(family, yc, eta, th)
        extra = {"ll": F.sum(ll)}
        if family == "binomial":
            extra["sat"] = F.count_if((mu < 1e-10) | (mu > 1 - 1e-10))
        res = weighted_cross_products(rows, design, w, wz, extra, group)
        for g, (m, v, ex) in res.items():
            out[g] = (m, v, float(ex["ll"]), ex.get("sat", 0))
        return out

    iters, converged = 0, False
    prev_ll = {g: -math.inf for g in stats}
    info = {}
    for outer in range(50 if estimate_theta else 1):
        for it in range(max_iter):
            iters += 1
            res = one_pass(betas, thetas)
            done = True
            for g, (m, v, ll, sat) in res.items():
                check_full_rank(m, design.terms)
                new = np.linalg.solve(m, v)
                step = np.max(np.abs(new - betas[g]) / (np.abs(betas[g]) + 1e-3))
                if step > tol and abs(ll - prev_ll[g]) > tol * (abs(ll) + 1e-3):
                    done = False
                betas[g], prev_ll[g] = new, ll
                info[g] = (m, ll, sat)
            if done:
                converged = True
                break
        if not estimate_theta:
            break
        g0 = next(iter(stats))
        new_theta = _theta_newton(data, yc, design, betas, group, thetas[g0], hist[g0])
        change = abs(new_theta - thetas[g0]) / thetas[g0]
        for g in thetas:
            thetas[g] = new_theta
        if change < 1e-8:
            break
        converged = False
    # Final pass at the solution for the information matrix and likelihood.
    res = one_pass(betas, thetas)
    fits = {}
    for g, (m, v, ll, sat) in res.items():
        n, sy = stats[g]
        if family == "binomial" and sat:
            msg = f"{sat} fitted probabilities are 0 or 1: the classes are separated"
            if on_separation == "error":
                raise SeparationError(msg)
            log.warning(msg)
        if not converged and not (family == "binomial" and sat):
            raise ConvergenceError(f"IRLS did not converge in {iters} iterations")
        cov = np.linalg.inv(m)
        th = thetas[g] if family == "negbin" else None
        loglik = ll
        if family == "poisson":
            loglik = ll - const[g]
        elif family == "negbin":
            loglik = ll + sum(c * (math.lgamma(yv + th) - math.lgamma(th)) for yv, c in hist[g]) - const[g]
        if family == "binomial":
            ybar = sy / n
            null_ll = 0.0 if ybar in (0.0, 1.0) else sy * math.log(ybar) + (n - sy) * math.log(1 - ybar)
            dev, null_dev = -2 * loglik, -2 * null_ll
        else:
            dev, null_dev = float("nan"), float("nan")
        fits[g] = GLMFit(design, family, betas[g], cov, n, dev, loglik, null_dev, iters, converged, th)
    return fits if group else fits[None]


THETA_CAP = 1e6


def _theta_newton(data: DataFrame, yc: Column, design: Design, betas: dict, group: str | None,
                  theta: float, hist: list[tuple[float, int]]) -> float:
    """Maximum-likelihood theta given the current means, by Newton steps on log theta.

    The digamma terms depend only on the histogram of y; the terms in mu come
    from one aggregate per step.
    """
    rows, eta = _with_coefficients(data, design, betas, group)
    mu = F.exp(eta)
    t = min(max(theta, 1e-8), THETA_CAP)
    for _ in range(30):
        r = rows.agg(F.sum(F.log(mu + t)).alias("a"), F.sum((yc + t) / (mu + t)).alias("b"),
                     F.sum(1.0 / (mu + t)).alias("c"), F.sum((yc + t) / ((mu + t) * (mu + t))).alias("d"),
                     F.count(F.lit(1)).alias("n")).first()
        n = r["n"]
        score = sum(c * (digamma(yv + t) - digamma(t)) for yv, c in hist) + n * (math.log(t) + 1) - r["a"] - r["b"]
        hess = (sum(c * (trigamma(yv + t) - trigamma(t)) for yv, c in hist) + n / t - 2 * r["c"] + r["d"])
        # Newton in log(theta) for a positive, scale-free step.
        g1 = score * t
        g2 = hess * t * t + score * t
        step = -g1 / g2 if g2 < 0 else (1.0 if score > 0 else -1.0)
        step = max(min(step, 2.0), -2.0)
        new_t = min(t * math.exp(step), THETA_CAP)
        if abs(new_t - t) <= 1e-10 * t or new_t >= THETA_CAP:
            return new_t
        t = new_t
    return t
