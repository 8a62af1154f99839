"""Column-level building blocks.

Everything here returns a ``Column`` so it stays inside whole-stage codegen;
no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Marker that stands for NULL inside a surrogate key, so that NULL and the
# empty string hash differently.
NULL_MARKER = "_null_"

# Score-gap limits above which a play counts as garbage time, by period.
GARBAGE_TIME_LIMITS = {2: 38, 3: 28, 4: 22}


def surrogate_key(*cols: str | Column) -> Column:
    """Deterministic md5 key of ordered columns, joined by '-', NULL as a marker.

    Only integer and string columns should be keyed: their text form is the
    same in every engine, while doubles are not.
    """
    parts = [
        F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"), F.lit(NULL_MARKER))
        for c in cols
    ]
    return F.md5(F.concat_ws("-", *parts))


def garbage_time(period: str = "period", gap: str = "pos_score_diff_start",
                 limits: dict[int, int] | None = None) -> Column:
    """True when the absolute score gap exceeds the period's limit.

    Any other row, a NULL gap or overtime included, is not garbage time.
    """
    limits = limits or GARBAGE_TIME_LIMITS
    cond = None
    for p, lim in sorted(limits.items()):
        c = (F.col(period) == p) & (F.abs(F.col(gap)) > lim)
        cond = c if cond is None else (cond | c)
    return F.coalesce(cond, F.lit(False))


def safe_corr(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation that is NULL, not an error, for a constant column."""
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    # Only pairs with both values count, as in corr().
    both = x.isNotNull() & y.isNotNull()
    xs = F.when(both, x)
    ys = F.when(both, y)
    return F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys))


# Coefficients of the double-precision rational approximation of the normal
# tail (Hart 1968, as arranged by West 2005), for |x| below 7.07.
_NUM = [0.0352624965998911, 0.700383064443688, 6.37396220353165, 33.912866078383,
        112.079291497871, 221.213596169931, 220.206867912376]
_DEN = [0.0883883476483184, 1.75566716318264, 16.064177579207, 86.7807322029461,
        296.564248779674, 637.333633378831, 793.826512519948, 440.413735824752]
_SQRT_2PI = 2.506628274631


def _horner(coefs: Sequence[float], x: Column) -> Column:
    acc = F.lit(coefs[0])
    for c in coefs[1:]:
        acc = acc * x + F.lit(c)
    return acc


def normal_cdf(x: str | Column) -> Column:
    """Standard normal distribution function as a native column expression.

    Accurate to about 1e-14; NULL in, NULL out.
    """
    x = F.col(x) if isinstance(x, str) else x
    ax = F.abs(x)
    expo = F.exp(-(ax * ax) / 2.0)
    near = expo * _horner(_NUM, ax) / _horner(_DEN, ax)
    cf = ax + F.lit(0.65)
    for k in (4.0, 3.0, 2.0, 1.0):
        cf = ax + F.lit(k) / cf
    far = expo / cf / _SQRT_2PI
    tail = F.when(ax > 37.0, F.lit(0.0)).when(ax < 7.07106781186547, near).otherwise(far)
    return F.when(x.isNull(), F.lit(None).cast("double")).when(x > 0, 1.0 - tail).otherwise(tail)


def latest_by(df: DataFrame, key: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Keep one row per key: the one with the largest ``order`` tuple.

    Written as ``max(struct(order..., row...))`` so Spark aggregates partially
    before the shuffle; a key holding a large share of the rows never lands
    whole in one task the way a window would put it.
    """
    key = list(key)
    rest = [c for c in df.columns if c not in key]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)],
                      *[F.col(c) for c in rest])
    return (df.groupBy(*key).agg(F.max(packed).alias("_best"))
              .select(*key, *[F.col(f"_best.{c}").alias(c) for c in rest])
              .select(*df.columns))
