"""Ordinary least squares from one cross-product aggregate."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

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
from yardline.models.stats import student_t_two_sided_p


@dataclass
class LinearFit:
    design: Design
    beta: np.ndarray
    std_error: np.ndarray
    n: int
    sse: float
    sst: float

    @property
    def df_resid(self) -> int:
        return self.n - self.design.p

    @property
    def r2(self) -> float:
        return float(1.0 - self.sse / self.sst) if self.sst > 0 else float("nan")

    @property
    def rmse(self) -> float:
        return float(math.sqrt(self.sse / self.n))

    def predict(self) -> Column:
        return linear_predictor(self.design, self.beta)

    def coefficient_rows(self, model: str) -> list[tuple]:
        rows = []
        for t, b, se in zip(self.design.terms, self.beta, self.std_error):
            stat = b / se if se > 0 else float("nan")
            rows.append((model, t, float(b), float(se), float(stat),
                         float(student_t_two_sided_p(stat, self.df_resid))))
        return rows


def fit_ols(df: DataFrame, y: str, features: Sequence[str] | Mapping[str, Column],
            intercept: bool = True) -> LinearFit:
    """Least squares of ``y`` on ``features``; rows must have no NULLs in them.

    Standard errors use the residual variance over n - p. A singular design
    raises SingularDesignError.
    """
    design = make_design(features, intercept)
    yc = F.col(y).cast("double")
    extra = {"n": F.count(F.lit(1)), "sy": F.sum(yc), "syy": F.sum(yc * yc)}
    m, v, ex = weighted_cross_products(df, design, F.lit(1.0), yc, extra)[None]
    n = int(ex["n"] or 0)
    if n <= design.p:
        from yardline.models.errors import SingularDesignError
        raise SingularDesignError(f"{n} rows for {design.p} terms")
    check_full_rank(m, design.terms)
    beta = np.linalg.solve(m, v)
    syy, sy = float(ex["syy"]), float(ex["sy"])
    sse = float(max(syy - 2 * beta @ v + beta @ m @ beta, 0.0))
    sst = syy - sy * sy / n
    sigma2 = sse / (n - design.p)
    cov = sigma2 * np.linalg.inv(m)
    return LinearFit(design, beta, np.sqrt(np.clip(np.diag(cov), 0, None)), n, sse, sst)


def simple_regression(df: DataFrame, y: str, x: str) -> DataFrame:
    """Intercept, slope, R squared, n and RMSE (divisor n) of y on x, as one aggregate."""
    s = df.filter(F.col(y).isNotNull() & F.col(x).isNotNull())
    yv, xv = F.col(y).cast("double"), F.col(x).cast("double")
    agg = s.agg(F.regr_intercept(yv, xv).alias("intercept"), F.regr_slope(yv, xv).alias("slope"),
                F.regr_r2(yv, xv).alias("r2"), F.count(F.lit(1)).alias("n"),
                F.regr_syy(yv, xv).alias("_syy"))
    # SSE = Syy (1 - R^2); RMSE divides by n.
    return agg.select("intercept", "slope", "r2", "n",
                      F.sqrt(F.col("_syy") * (1 - F.col("r2")) / F.col("n")).alias("rmse"))
