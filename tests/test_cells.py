"""Cell-split ranks and running means equal plain windows, hot groups included."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from yardline.operators import cells, ranking


def near(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))


def hot_rows(n_hot=400, seed=7):
    """One hot group (a third of the rows and more), small groups, ties, NULL values and a NULL key."""
    rnd = random.Random(seed)
    rows = []
    gid = 0
    for team, season, n in [("hot", 2023, n_hot), ("a", 2023, 5), ("b", 2024, 3), ("c", 2024, 1), (None, 2024, 4)]:
        for _ in range(n):
            gid += 1
            week = rnd.randint(0, 4)
            v = None if rnd.random() < 0.1 else float(rnd.randint(-5, 5))
            rows.append((team, season, week, gid, v, rnd.randint(0, 1)))
    return rows


def test_running_means_match_windows(spark):
    df = spark.createDataFrame(hot_rows(), "team string, season int, week int, game_id bigint, x double, won int")
    got = cells.running_means(df, ["team", "season"], ("week", "game_id"),
                              {"m": F.col("x"), "w": F.col("won")},
                              include_current={"to_date": F.col("x")}, lags={"r3": (F.col("x"), 3)},
                              count_col="n", parts=4)
    w = Window.partitionBy("team", "season").orderBy("week", "game_id")
    want = df.select("game_id",
                     F.count(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("n"),
                     F.avg("x").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("m"),
                     F.avg(F.col("won").cast("double")).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("w"),
                     F.avg("x").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("to_date"),
                     F.avg("x").over(w.rowsBetween(-3, -1)).alias("r3"))
    g = {r["game_id"]: r for r in got.collect()}
    e = {r["game_id"]: r for r in want.collect()}
    assert g.keys() == e.keys()
    assert got.columns == [*df.columns, "n", "m", "w", "to_date", "r3"]
    for k, r in e.items():
        assert g[k]["n"] == r["n"], k
        for c in ("m", "w", "to_date", "r3"):
            assert near(g[k][c], r[c]), (k, c, g[k][c], r[c])


def test_ranks_match_windows(spark):
    df = spark.createDataFrame(hot_rows(), "team string, season int, week int, game_id bigint, x double, won int")
    got = ranking.competition_rank(df, ["team"], "x", "rk")
    got = ranking.average_rank_percentile(got, ["team"], "x", "pct")
    assert got.columns == [*df.columns, "rk", "pct"]
    desc = Window.partitionBy("team").orderBy(F.col("x").desc_nulls_last())
    asc = Window.partitionBy("team").orderBy(F.col("x").asc_nulls_last())
    ties = Window.partitionBy("team", "x")
    n = F.count("x").over(Window.partitionBy("team"))
    want = df.select("game_id", F.when(F.col("x").isNotNull(), F.rank().over(desc)).alias("rk"),
                     F.when(F.col("x").isNotNull(),
                            100.0 * (F.rank().over(asc) + (F.count(F.lit(1)).over(ties) - 1) / 2.0) / n).alias("pct"))
    g = {r["game_id"]: r for r in got.collect()}
    assert len(g) == df.count()
    for r in want.collect():
        assert g[r["game_id"]]["rk"] == r["rk"], r
        assert near(g[r["game_id"]]["pct"], r["pct"]), r


def test_cells_follow_the_order_and_keep_ties_together(spark):
    df = spark.createDataFrame([("k", float(v % 37)) for v in range(1000)] + [("k", None), ("j", 1.0)],
                               "k string, v double")
    rows = cells.ordered_cells(df, ["k"], "v", parts=8).collect()
    by_value = {}
    for r in rows:
        if r["v"] is not None:
            by_value.setdefault((r["k"], r["v"]), set()).add(r["_cell"])
    assert all(len(c) == 1 for c in by_value.values())
    hot = sorted((v, c.pop()) for (k, v), c in by_value.items() if k == "k")
    assert [c for _, c in hot] == sorted(c for _, c in hot)
    assert len({c for _, c in hot}) > 4
    assert all(0 <= r["_cell"] < 8 for r in rows)


def test_exact_quantile_matches_percentile(spark):
    rnd = random.Random(3)
    rows = [("hot", float(rnd.randint(0, 40))) for _ in range(500)] + [("one", 2.5), ("two", 1.0), ("two", 4.0),
                                                                       ("nulls", None), ("two", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    for q in (0.5, 0.75, 0.1):
        got = {r["g"]: r["quantile"] for r in cells.exact_quantile(df, ["g"], "v", q).collect()}
        want = {r["g"]: r["p"] for r in df.groupBy("g").agg(F.percentile("v", q).alias("p")).collect()
                if r["p"] is not None}
        assert got.keys() == want.keys()
        assert all(near(got[k], want[k]) for k in want), (q, got, want)
    whole = cells.exact_quantile(df, [], "v", 0.5).first()[0]
    assert near(whole, df.agg(F.median("v")).first()[0])
