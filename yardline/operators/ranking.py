"""Ranks, percentiles, top-k lists and head-to-head pairs.

Per-group top-n uses ``row_number() <= n`` directly, which Spark turns into a
partial group limit before the shuffle. Global top-n with ties kept uses a
threshold from a distributed ``orderBy().limit()`` instead of an unpartitioned
window. Ranks and percentiles within a group count rows by order-preserving
cells (see ``cells``), because one group (a season) can hold a large share of
the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardline.functions.columns import normal_cdf
from yardline.operators import cells
from yardline.sources.storage import materialize


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group by ``order`` (which must be total), numbered 1..n."""
    return number_rows(df, group, order, rank_col).filter(F.col(rank_col) <= n)


def number_rows(df: DataFrame, group: Sequence[str], order: Sequence[Column], out: str) -> DataFrame:
    """Every row with its place (from 1) in its group by ``order``, which must be total."""
    return df.withColumn(out, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))


def within_rank(df: DataFrame, value: str, n: int, ascending: bool) -> DataFrame:
    """Rows whose rank by ``value`` is at most ``n``, ties counted equal (1, 2, 2, 4).

    rank(x) <= n exactly when x is at or before the n-th value in sorted order,
    so a distributed top-n gives the cut and a filter keeps every tie.
    """
    v = F.col(value)
    nonnull = df.filter(v.isNotNull())
    cut_rows = nonnull.select(value).orderBy(v.asc() if ascending else v.desc()).limit(n)
    # One value: the n-th value in order, read back from a distributed top-n.
    cut_value = cut_rows.agg((F.max if ascending else F.min)(value)).first()[0]
    if cut_value is None:
        return nonnull.limit(0)
    return nonnull.filter(v <= F.lit(cut_value) if ascending else v >= F.lit(cut_value))


def competition_rank(df: DataFrame, group: Sequence[str], value: str, out: str = "rank") -> DataFrame:
    """Descending rank within groups; ties share the lowest number, NULL stays NULL.

    rank = 1 + rows with a larger value, counted from order-preserving cells,
    so a large group is never sorted in one task.
    """
    r = cells.with_value_counts(df, group, value)
    rank = F.col("n_total") - F.col("n_below") - F.col("n_equal") + 1
    return r.select(*df.columns, rank.cast("int").alias(out))


def average_rank_percentile(df: DataFrame, group: Sequence[str], value: str, out: str,
                            invert: bool = False) -> DataFrame:
    """100 x average ascending rank / count of non-NULL values within groups.

    Ties share the mean of their 1-based positions. Inverted axes give
    100 x (1 - r), so their best value is below 100. NULL stays NULL.
    """
    return average_rank_percentiles(df, group, [(value, out, invert)])


def average_rank_percentiles(df: DataFrame, group: Sequence[str],
                             axes: Sequence[tuple[str, str, bool]]) -> DataFrame:
    """Average-rank percentiles on several axes (source, output, invert) in one pass.

    The axes are stacked into one long table of (group, axis, value), so one
    set of counting stages serves every axis; each axis then joins its counts
    back by value.
    """
    df = materialize(df)
    long = df.select(*group, F.explode(F.array(*[
        F.struct(F.lit(i).alias("_axis"), F.col(src).cast("double").alias("_v"))
        for i, (src, _, _) in enumerate(axes)])).alias("_a")).select(*group, "_a.*")
    counts = materialize(cells.value_counts(long, [*group, "_axis"], "_v"))
    avg_rank = (F.col("n_below") + (F.col("n_equal") + 1) / 2.0) / F.col("n_total")
    out = df
    for i, (src, name, invert) in enumerate(axes):
        pct = 100.0 * ((1.0 - avg_rank) if invert else avg_rank)
        t = counts.filter(F.col("_axis") == i).select(*group, F.col("_v").alias("_key"), pct.alias(name))
        out = cells.join_null_safe(out.withColumn("_key", F.col(src).cast("double")), t, [*group, "_key"],
                                   "left").drop("_key")
    return out.select(*df.columns, *[name for _, name, _ in axes])


def head_to_head(pairs: DataFrame, profile: DataFrame, sd: float = 13.5) -> DataFrame:
    """Predicted spread, win probability, total and scores for each pair (A, B).

    ``profile`` has one row per team: rating, points_for_avg, points_against_avg.
    The gap is rating A - rating B; P(A) = Phi(gap / sd); a gap under 1 is a
    pick'em; A is the favourite on a tie; halves round away from zero.
    """
    p = profile.select("team", "sp_rating", "points_for_avg", "points_against_avg")
    a = p.select(*[F.col(c).alias(f"a_{c}") for c in p.columns])
    b = p.select(*[F.col(c).alias(f"b_{c}") for c in p.columns])
    j = pairs.join(a, F.col("team_a") == F.col("a_team")).join(b, F.col("team_b") == F.col("b_team"))
    gap = F.col("a_sp_rating") - F.col("b_sp_rating")
    total = F.round((F.col("a_points_for_avg") + F.col("a_points_against_avg")
                     + F.col("b_points_for_avg") + F.col("b_points_against_avg")) / 2.0)
    j = j.withColumn("gap", gap).withColumn("total", total.cast("bigint"))
    return j.select(
        "team_a", "team_b", "gap", normal_cdf(F.col("gap") / sd).alias("p_a"),
        (F.abs(F.col("gap")) < 1).alias("pick_em"),
        F.when(F.col("gap") >= 0, F.col("team_a")).otherwise(F.col("team_b")).alias("favourite"),
        "total",
        F.round((F.col("total") + F.col("gap")) / 2.0).cast("bigint").alias("score_a"),
        F.round((F.col("total") - F.col("gap")) / 2.0).cast("bigint").alias("score_b"))


def pair_comparison(pairs: DataFrame, profile: DataFrame, metrics: dict[str, bool]) -> DataFrame:
    """Per pair and metric: both values, the gap and the better side.

    ``metrics`` maps a profile column to True when high is good. The better
    side is 'A' on a tie and NULL when either value is NULL.
    """
    long = profile.select("team", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"), F.lit(hi).alias("hi"))
        for m, hi in metrics.items()])).alias("_x")).select("team", "_x.*")
    a = long.select(F.col("team").alias("team_a"), "metric", "hi", F.col("value").alias("value_a"))
    b = long.select(F.col("team").alias("team_b"), "metric", F.col("value").alias("value_b"))
    j = pairs.select("team_a", "team_b").join(a, "team_a").join(b, ["team_b", "metric"])
    gap = F.col("value_a") - F.col("value_b")
    better = (F.when(F.col("value_a").isNull() | F.col("value_b").isNull(), F.lit(None).cast("string"))
              .when(gap == 0, "A")
              .when(F.col("hi"), F.when(gap > 0, "A").otherwise("B"))
              .otherwise(F.when(gap < 0, "A").otherwise("B")))
    return j.select("team_a", "team_b", "metric", "value_a", "value_b", gap.alias("gap"), better.alias("better"))


def all_pairs(teams: DataFrame) -> DataFrame:
    """Every pair of different teams, with team_a before team_b by name.

    The result grows with the square of the teams, so the teams are first
    spread over all tasks: few rows would otherwise stay in one.
    """
    tasks = int(teams.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    a = teams.select(F.col("team").alias("team_a")).distinct().repartition(tasks, "team_a")
    b = teams.select(F.col("team").alias("team_b")).distinct()
    return a.join(b, F.col("team_a") < F.col("team_b"))
