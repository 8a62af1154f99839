"""Random-intercept model by restricted maximum likelihood (REML).

Spark reduces each group to its size, mean and within-group sum of squares,
and then reduces again by group size, so the driver optimises the REML
criterion over a table whose length is the number of distinct group sizes.
For lambda = tau^2 / sigma^2, w_i = n_i / (1 + n_i lambda),
mu = sum w_i ybar_i / sum w_i and Q = SSW + sum w_i (ybar_i - mu)^2, REML
minimises (N - 1) ln Q + sum ln(1 + n_i lambda) + ln sum w_i, and then
sigma^2 = Q / (N - 1) (Patterson and Thompson, 1971).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class VarianceComponents:
    mu: float
    tau2: float
    sigma2: float
    n_groups: int
    n: int

    @property
    def icc(self) -> float:
        return self.tau2 / (self.tau2 + self.sigma2)


def group_summaries(df: DataFrame, y: str, group: str, min_n: int = 1) -> DataFrame:
    """Per group: size, mean and within-group sum of squares."""
    g = df.filter(F.col(y).isNotNull() & F.col(group).isNotNull()).groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col(y).cast("double")).alias("mean"),
        (F.coalesce(F.var_samp(F.col(y).cast("double")), F.lit(0.0)) * (F.count(F.lit(1)) - 1)).alias("ssw"))
    return g.filter(F.col("n") >= min_n)


def fit_random_intercept(groups: DataFrame) -> VarianceComponents:
    """REML fit from per-group (n, mean, ssw) rows."""
    by_n = groups.groupBy("n").agg(F.count(F.lit(1)).alias("g"), F.sum("mean").alias("a"),
                                   F.sum(F.col("mean") * F.col("mean")).alias("b"),
                                   F.sum("ssw").alias("ssw")).collect()
    if not by_n:
        raise ValueError("no groups to fit")
    nn = np.array([float(r["n"]) for r in by_n])
    g = np.array([float(r["g"]) for r in by_n])
    a = np.array([float(r["a"]) for r in by_n])
    b = np.array([float(r["b"]) for r in by_n])
    ssw = float(sum(r["ssw"] for r in by_n))
    big_n = float((nn * g).sum())

    def parts(lam: float):
        w = nn / (1.0 + nn * lam)
        sw = float((w * g).sum())
        mu = float((w * a).sum()) / sw
        q = ssw + float((w * (b - 2 * mu * a + g * mu * mu)).sum())
        return w, sw, mu, q

    def crit(lam: float) -> float:
        _, sw, _, q = parts(lam)
        return (big_n - 1) * math.log(q) + float((g * np.log1p(nn * lam)).sum()) + math.log(sw)

    # Coarse scan on a log grid, then golden-section refinement around the best point.
    grid = [0.0] + list(np.logspace(-8, 6, 300))
    vals = [crit(x) for x in grid]
    i = int(np.argmin(vals))
    lo, hi = grid[max(i - 1, 0)], grid[min(i + 1, len(grid) - 1)]
    phi = (math.sqrt(5) - 1) / 2
    x1, x2 = hi - phi * (hi - lo), lo + phi * (hi - lo)
    f1, f2 = crit(x1), crit(x2)
    for _ in range(200):
        if f1 < f2:
            hi, x2, f2 = x2, x1, f1
            x1 = hi - phi * (hi - lo)
            f1 = crit(x1)
        else:
            lo, x1, f1 = x1, x2, f2
            x2 = lo + phi * (hi - lo)
            f2 = crit(x2)
        if hi - lo < 1e-14 * max(1.0, hi):
            break
    cands = [(vals[i], grid[i]), (f1, x1), (f2, x2)]
    lam = min(cands)[1]
    _, _, mu, q = parts(lam)
    sigma2 = q / (big_n - 1)
    return VarianceComponents(mu, lam * sigma2, sigma2, int(g.sum()), int(big_n))


def shrink_group_means(groups: DataFrame, vc: VarianceComponents, group: str) -> DataFrame:
    """Pooled estimate per group: mu + n tau^2 / (n tau^2 + sigma^2) (mean - mu)."""
    n = F.col("n").cast("double")
    factor = n * vc.tau2 / (n * vc.tau2 + vc.sigma2)
    shrunk = F.lit(vc.mu) + factor * (F.col("mean") - vc.mu)
    return groups.select(group, F.col("n").alias("carries"), F.col("mean").alias("raw_ryoe"),
                         shrunk.alias("shrunk_ryoe")).withColumn(
        "shrinkage", F.col("raw_ryoe") - F.col("shrunk_ryoe"))
