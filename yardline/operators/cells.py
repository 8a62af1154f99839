"""Order-preserving cells: cut a large ordered group into balanced pieces.

A window partitioned by a key sorts the whole key in one task. Here one key
can hold a large share of the rows: one season of five holds a fifth of every
team table, and one team plays in about a fifth of all games. These helpers
cut each key group into cells of contiguous values, using approximate
quantiles computed per key, so that

- ranks become "rows in earlier cells" plus a rank inside one cell, and
- running means become "totals of the earlier cells" (a table of at most
  ``parts`` rows per key) plus a running sum inside one cell.

Equal values always share a cell and cells follow the order of the values,
so results are exact; the quantiles only decide how balanced the cells are.
Each helper reads its input several times (cuts, rows, cell totals), so the
input is first written once to the shared checkpoint folder; the upstream plan
then runs once, however many branches read it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardline.sources.storage import materialize

# Cells per key group: enough to spread one hot group over many tasks, few
# enough that the per-key table of cell totals stays tiny.
DEFAULT_PARTS = 16


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL, keeping one copy of each key."""
    renamed = {k: f"_r_{k}" for k in keys}
    r = right.withColumnsRenamed(renamed)
    cond = [left[k].eqNullSafe(r[renamed[k]]) for k in keys]
    return left.join(r, cond, how).drop(*renamed.values())


def ordered_cells(df: DataFrame, keys: Sequence[str], value: str, parts: int = DEFAULT_PARTS,
                  out: str = "_cell") -> DataFrame:
    """Number each row's cell within its key group: 0 .. parts-1, following ``value``.

    Cell c holds the values above c of the group's approximate quantile cuts,
    so a smaller value never lands in a later cell and equal values share one.
    NULL values go to cell 0. The cut table has one row per key group.
    """
    probs = [i / parts for i in range(1, parts)]
    cuts = (df.filter(F.col(value).isNotNull()).groupBy(*keys)
              .agg(F.percentile_approx(value, probs).alias("_cuts")))
    j = join_null_safe(df, cuts, keys, "left")
    n_below = F.size(F.filter(F.col("_cuts"), lambda c: c < F.col(value)))
    cell = F.when(F.col("_cuts").isNull() | F.col(value).isNull(), F.lit(0)).otherwise(n_below)
    return j.withColumn(out, cell.cast("int")).drop("_cuts")


def value_counts(df: DataFrame, group: Sequence[str], value: str, parts: int = DEFAULT_PARTS) -> DataFrame:
    """Per group and distinct non-NULL value: rows below it, rows equal to it and rows in the group.

    Columns: group..., value, n_below, n_equal, n_total. Rows collapse to
    distinct values first (a partial aggregate, so a repeated value costs one
    row per task), then ranks come from cell totals plus a window in one cell.
    """
    eq = (df.filter(F.col(value).isNotNull()).groupBy(*group, value)
            .agg(F.count(F.lit(1)).alias("n_equal")))
    cell_key = [*group, "_cell"]
    cells = ordered_cells(eq, group, value, parts).repartition(*cell_key)
    w_in = Window.partitionBy(*cell_key).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    within = cells.withColumn("_below_in", F.coalesce(F.sum("n_equal").over(w_in), F.lit(0)))
    per_cell = cells.groupBy(*cell_key).agg(F.sum("n_equal").alias("_n"))
    w_cells = Window.partitionBy(*group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    per_cell = per_cell.select(
        *cell_key,
        F.coalesce(F.sum("_n").over(w_cells), F.lit(0)).alias("_below_cells"),
        F.sum("_n").over(Window.partitionBy(*group)).alias("n_total"))
    j = join_null_safe(within, per_cell, cell_key)
    return j.select(*group, value, (F.col("_below_cells") + F.col("_below_in")).alias("n_below"),
                    "n_equal", "n_total")


def with_value_counts(df: DataFrame, group: Sequence[str], value: str, parts: int = DEFAULT_PARTS) -> DataFrame:
    """``df`` with n_below, n_equal and n_total of its value (NULL where the value is NULL)."""
    df = materialize(df)
    vc = value_counts(df, group, value, parts)
    return join_null_safe(df, vc, [*group, value], "left")


def running_means(df: DataFrame, key: Sequence[str], order: Sequence[str], means: Mapping[str, Column],
                  include_current: Mapping[str, Column] | None = None, lags: Mapping[str, tuple[Column, int]] | None = None,
                  count_col: str = "n_before", parts: int = DEFAULT_PARTS) -> DataFrame:
    """Means over the earlier rows of each key group, ordered by ``order``.

    Adds ``count_col`` (rows before this one), one mean per entry of ``means``
    over the rows before, one per ``include_current`` over the rows up to and
    including this one, and one per ``lags`` entry (expression, k) over the k
    rows right before this one. NULL values are skipped in every mean but
    still take a slot among the k rows; a mean over no values is NULL.

    The last order column is split into cells within groups of the other
    order columns, so no task holds a whole key group.
    """
    include_current = dict(include_current or {})
    lags = dict(lags or {})
    exprs = {**means, **include_current}
    xs = {name: f"_x{i}" for i, name in enumerate(exprs)}
    s = materialize(df.withColumns({xs[n]: e.cast("double") for n, e in exprs.items()}))
    *outer, inner = order
    cell_key = [*key, *outer, "_cell"]
    s = ordered_cells(s, [*key, *outer], inner, parts).repartition(*cell_key)

    before_in = Window.partitionBy(*cell_key).orderBy(inner).rowsBetween(Window.unboundedPreceding, -1)
    within = {"_pos": F.row_number().over(Window.partitionBy(*cell_key).orderBy(inner)) - 1}
    for x in xs.values():
        within[f"{x}_s"] = F.sum(x).over(before_in)
        within[f"{x}_c"] = F.count(x).over(before_in)
    s = s.withColumns(within)

    totals = s.groupBy(*cell_key).agg(F.count(F.lit(1)).alias("_n"),
                                      *[F.sum(x).alias(f"{x}_S") for x in xs.values()],
                                      *[F.count(x).alias(f"{x}_C") for x in xs.values()])
    earlier = Window.partitionBy(*key).orderBy(*outer, "_cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*cell_key, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_n0"),
                            *[F.sum(f"{x}_S").over(earlier).alias(f"{x}_S0") for x in xs.values()],
                            *[F.coalesce(F.sum(f"{x}_C").over(earlier), F.lit(0)).alias(f"{x}_C0")
                              for x in xs.values()])
    s = join_null_safe(s, offsets, cell_key)

    def mean_before(x: str, current: bool) -> Column:
        total = F.coalesce(F.col(f"{x}_S0"), F.lit(0.0)) + F.coalesce(F.col(f"{x}_s"), F.lit(0.0))
        count = F.col(f"{x}_C0") + F.col(f"{x}_c")
        if current:
            total = total + F.coalesce(F.col(x), F.lit(0.0))
            count = count + F.col(x).isNotNull().cast("bigint")
        return F.when(count > 0, total / count)

    pos = (F.col("_n0") + F.col("_pos")).cast("bigint")
    out = {count_col: pos}
    out.update({n: mean_before(xs[n], False) for n in means})
    out.update({n: mean_before(xs[n], True) for n in include_current})
    s = s.withColumns(out)

    for name, (expr, k) in lags.items():
        # Each row sends its value to the k rows after it; the key includes the
        # position, so this shuffle is balanced whatever the size of the group.
        sent = s.select(*key, F.explode(F.sequence(F.col(count_col) + 1, F.col(count_col) + k)).alias("_to"),
                        expr.cast("double").alias("_v"))
        got = sent.groupBy(*key, "_to").agg(F.avg("_v").alias(name)).withColumnRenamed("_to", count_col)
        s = join_null_safe(s, got, [*key, count_col], "left")
    return s.select(*df.columns, count_col, *means, *include_current, *lags)


def exact_quantile(df: DataFrame, group: Sequence[str], value: str, q: float, out: str = "quantile") -> DataFrame:
    """The q-quantile of ``value`` per group, exact and linearly interpolated.

    Same definition as Spark's ``percentile``: over the n non-NULL values in
    order, position (n - 1) q, interpolating between the values at its floor
    and ceiling. The values at those positions are found from rank counts
    (rows below and equal), so no task holds a whole group. One row per group
    with a non-NULL value; with no ``group``, one row.
    """
    if not group:
        return exact_quantile(df.withColumn("_all", F.lit(0)), ["_all"], value, q, out).drop("_all")
    vc = value_counts(df.withColumn(value, F.col(value).cast("double")), group, value)
    pos = (F.col("n_total") - 1) * F.lit(q)
    lo, hi = F.floor(pos), F.ceil(pos)

    def at(k: Column) -> Column:
        return F.when((F.col("n_below") <= k) & (k < F.col("n_below") + F.col("n_equal")), F.col(value))

    g = vc.groupBy(*group).agg(F.max(at(lo)).alias("_lo"), F.max(at(hi)).alias("_hi"),
                               F.max(pos).alias("_pos"))
    lo_c, hi_c = F.floor("_pos"), F.ceil("_pos")
    mixed = (hi_c - F.col("_pos")) * F.col("_lo") + (F.col("_pos") - lo_c) * F.col("_hi")
    return g.select(*group, F.when(lo_c == hi_c, F.col("_lo")).otherwise(mixed).alias(out))
