"""Design matrices as lists of columns, and cross-product aggregates over them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardline.models.errors import SingularDesignError

INTERCEPT = "(Intercept)"


@dataclass(frozen=True)
class Design:
    """Named model terms; ``cols[i]`` computes term ``terms[i]`` from a row."""

    terms: tuple[str, ...]
    cols: tuple[Column, ...]

    @property
    def p(self) -> int:
        return len(self.terms)


def make_design(features: Sequence[str] | Mapping[str, Column], intercept: bool = True) -> Design:
    """Build a design from feature names (or name -> expression), intercept first."""
    if isinstance(features, Mapping):
        items = [(k, v) for k, v in features.items()]
    else:
        items = [(f, F.col(f)) for f in features]
    terms = ([INTERCEPT] if intercept else []) + [k for k, _ in items]
    cols = ([F.lit(1.0)] if intercept else []) + [v.cast("double") for _, v in items]
    return Design(tuple(terms), tuple(cols))


def linear_predictor(design: Design, beta: Sequence[float]) -> Column:
    """x'beta as a native column expression."""
    acc = None
    for c, b in zip(design.cols, beta):
        term = c * F.lit(float(b))
        acc = term if acc is None else acc + term
    return acc


def upper_pairs(p: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(p) for j in range(i, p)]


def weighted_cross_products(df: DataFrame, design: Design, weight: Column, response: Column,
                            extra: Mapping[str, Column] | None = None,
                            group: str | None = None) -> dict:
    """One aggregate: sum of w x_i x_j (i <= j), sum of x_i r and extra sums.

    Returns, per group (key None without a group), the symmetric matrix, the
    vector and the extra values as floats.
    """
    p = design.p
    pairs = upper_pairs(p)
    w = weight
    exprs = [F.sum(w * design.cols[i] * design.cols[j]).alias(f"m{i}_{j}") for i, j in pairs]
    exprs += [F.sum(design.cols[i] * response).alias(f"v{i}") for i in range(p)]
    extra = dict(extra or {})
    exprs += [e.alias(f"e_{k}") for k, e in extra.items()]
    rows = (df.groupBy(group).agg(*exprs) if group else df.agg(*exprs)).collect()
    out = {}
    for r in rows:
        m = np.zeros((p, p))
        for i, j in pairs:
            v = r[f"m{i}_{j}"] or 0.0
            m[i, j] = m[j, i] = v
        vec = np.array([r[f"v{i}"] or 0.0 for i in range(p)])
        ex = {k: r[f"e_{k}"] for k in extra}
        out[r[group] if group else None] = (m, vec, ex)
    return out


def check_full_rank(xtx: np.ndarray, terms: Sequence[str], tol: float = 1e-10) -> None:
    """Raise SingularDesignError when X'X is rank deficient (after scaling)."""
    d = np.sqrt(np.clip(np.diag(xtx), 0, None))
    if np.any(d == 0):
        bad = [t for t, v in zip(terms, d) if v == 0]
        raise SingularDesignError(f"constant-zero design columns: {bad}")
    scaled = xtx / np.outer(d, d)
    eig = np.linalg.eigvalsh(scaled)
    if eig.min() <= tol * max(eig.max(), 1.0):
        raise SingularDesignError(
            f"design matrix is singular (collinear terms among {list(terms)}); smallest scaled eigenvalue {eig.min():.3g}")
