"""Whole jobs against brute-force answers computed in NumPy/pandas from their own input feeds.

Each test reads the feed a job fits or ranks (built by the library's own
warehouse), solves the same problem directly on the driver with dense
algebra or plain sorting, and compares every row the job returns.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from yardline.plans import evaluation, modeling, reports, warehouse
from yardline.plans.context import Warehouse
from tests.conftest import data_root


def close(a, b, tol=1e-6):
    return abs(a - b) <= tol * max(1.0, abs(a), abs(b))


def phi(x):
    return 0.5 * (1.0 + math.erf(x / math.sqrt(2.0)))


def newton_logistic(x, y, iters=100):
    beta = np.zeros(x.shape[1])
    for _ in range(iters):
        p = 1.0 / (1.0 + np.exp(-x @ beta))
        w = p * (1 - p)
        step = np.linalg.solve(x.T @ (x * w[:, None]), x.T @ (y - p))
        beta += step
        if np.max(np.abs(step)) < 1e-12:
            break
    p = 1.0 / (1.0 + np.exp(-x @ beta))
    cov = np.linalg.inv(x.T @ (x * (p * (1 - p))[:, None]))
    return beta, np.sqrt(np.diag(cov))


def coef_table(df):
    return {r["term"]: r for r in df.collect()}


@pytest.fixture(scope="module")
def rush_sample(spark, sf001):
    feed = Warehouse(spark, sf001).plays_feed.toPandas()
    s = feed[feed["is_rush"] & feed[["yards_gained", "down", "distance", "yards_to_goal", "score_diff"]]
             .notna().all(axis=1)].copy()
    s["defense_sp_rating"] = s["defense_sp_rating"].fillna(s["defense_sp_rating"].mean())
    return s


def test_ryoe_family_matches_least_squares(spark, sf001, rush_sample):
    s = rush_sample
    feats = list(modeling.RYOE_FEATURES)
    x = np.column_stack([np.ones(len(s))] + [s[c].astype(float) for c in feats])
    y = s["yards_gained"].astype(float).to_numpy()
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    n, p = x.shape
    se = np.sqrt(np.diag(resid @ resid / (n - p) * np.linalg.inv(x.T @ x)))

    got = coef_table(modeling.ryoe_coefficients(spark, sf001))
    assert set(got) == {"(Intercept)", *feats}
    for i, term in enumerate(["(Intercept)", *feats]):
        assert close(got[term]["estimate"], beta[i]), term
        assert close(got[term]["std_error"], se[i]), term

    expected = dict(zip(s["play_key"], x @ beta))
    rows = modeling.rushing_over_expected(spark, sf001).collect()
    assert len(rows) == len(s)
    for r in rows:
        assert close(r["expected_rush_yards"], expected[r["play_key"]])
        assert close(r["ryoe"], r["yards_gained"] - expected[r["play_key"]])

    m = {r["metric"]: r["value"] for r in modeling.ryoe_metrics(spark, sf001).collect()}
    sst = ((y - y.mean()) ** 2).sum()
    assert close(m["rmse"], math.sqrt((resid ** 2).mean()))
    assert close(m["r2"], 1 - (resid ** 2).sum() / sst)
    assert m["n"] == n
    assert close(m["baseline_rmse"], y.std())


@pytest.mark.parametrize("min_n", [100, 3])
def test_ryoe_leaderboard_is_a_sorted_top_ten(spark, sf001, min_n):
    r = modeling.rushing_over_expected(spark, sf001).toPandas()
    r = r[r["rusher"].notna()]
    agg = (r.groupby(["season", "rusher", "offense"]).agg(carries=("ryoe", "size"), mean_ryoe=("ryoe", "mean"))
             .reset_index().rename(columns={"offense": "team"}))
    agg = agg[agg["carries"] >= min_n]
    want = []
    for season, g in agg.groupby("season"):
        # Sort by mean descending, then names ascending (a stable multi-key sort).
        g = g.sort_values(["team"]).sort_values(["rusher"], kind="stable").sort_values(
            ["mean_ryoe"], ascending=False, kind="stable").head(10)
        want += [(season, i + 1, a, b, c) for i, (a, b, c) in enumerate(zip(g["rusher"], g["team"], g["carries"]))]
    got = sorted((r["season"], r["rank"], r["rusher"], r["team"], r["carries"])
                 for r in modeling.ryoe_leaderboard(spark, sf001, min_n=min_n).collect())
    assert got == sorted(want)


def test_completion_model_matches_newton(spark, sf001):
    feed = Warehouse(spark, sf001).plays_feed.toPandas()
    s = feed[feed["is_pass_attempt"] & feed[["down", "distance", "yards_to_goal", "score_diff"]].notna().all(axis=1)]
    feats = list(modeling.CPOE_FEATURES)
    x = np.column_stack([np.ones(len(s))] + [s[c].astype(float) for c in feats])
    y = s["is_completion"].astype(float).to_numpy()
    beta, se = newton_logistic(x, y)
    got = coef_table(modeling.cpoe_coefficients(spark, sf001))
    for i, term in enumerate(["(Intercept)", *feats]):
        assert close(got[term]["estimate"], beta[i]), term
        assert close(got[term]["std_error"], se[i]), term
        assert close(got[term]["odds_ratio"], math.exp(beta[i])), term
    prob = dict(zip(s["play_key"], 1.0 / (1.0 + np.exp(-x @ beta))))
    rows = modeling.completion_over_expected(spark, sf001).collect()
    assert len(rows) == len(s)
    assert all(close(r["completion_prob"], prob[r["play_key"]]) for r in rows)


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_projected_wins_and_tossups_follow_the_forecast(spark, size):
    sf001 = os.path.join(data_root(), size)
    fc = reports.schedule_forecast(spark, sf001).toPandas()
    p = pd.concat([fc[["home_team", "home_win_prob"]].set_axis(["team", "p"], axis=1),
                   fc[["away_team", "home_win_prob"]].assign(home_win_prob=lambda d: 1 - d["home_win_prob"])
                   .set_axis(["team", "p"], axis=1)])
    want = p.groupby("team")["p"].agg(["size", "sum"])
    got = {r["team"]: r for r in reports.projected_wins(spark, sf001).collect()}
    assert set(got) == set(want.index)
    for team, (games, wins) in want.iterrows():
        assert got[team]["games"] == games and close(got[team]["projected_wins"], wins)
        assert close(got[team]["projected_losses"], games - wins)
    assert close(sum(r["projected_wins"] for r in got.values()), len(fc))
    order = sorted(got.values(), key=lambda r: (-r["projected_wins"], r["team"]))
    assert [r["projected_rank"] for r in order] == list(range(1, len(order) + 1))

    # The default lists, and short lists so the cut falls inside the week.
    w = fc[fc["week"] == fc["week"].min()]
    gap = (w["home_win_prob"] - 0.5).abs()
    strength = np.maximum(w["home_win_prob"], 1 - w["home_win_prob"])
    for n_t, n_l in ((10, 8), (2, 1)):
        tossups = set(w["game_id"][gap <= np.sort(gap.to_numpy())[min(n_t, len(w)) - 1]])
        locks = set(w["game_id"][strength >= np.sort(strength.to_numpy())[::-1][min(n_l, len(w)) - 1]])
        got = reports.tossups_and_locks(spark, sf001, n_tossups=n_t, n_locks=n_l).collect()
        assert {r["game_id"] for r in got if r["list"] == "tossup"} == tossups
        assert {r["game_id"] for r in got if r["list"] == "lock"} == locks


@pytest.fixture(scope="module")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.1")


def test_holdout_win_model_and_its_evaluations(spark, sf01):
    feed = warehouse.game_model_feed(spark, sf01).toPandas()
    test_season = feed["season"].max()
    train, test = feed[feed["season"] < test_season], feed[feed["season"] == test_season]
    feats = list(modeling.WIN_FEATURES)

    def design(d):
        return np.column_stack([np.ones(len(d))] + [d[c].astype(float) for c in feats])

    beta, _ = newton_logistic(design(train), train["home_won"].astype(float).to_numpy())
    p = dict(zip(test["game_id"], 1.0 / (1.0 + np.exp(-design(test) @ beta))))
    q = dict(zip(test["game_id"], [phi(-s / modeling.MARKET_SD) for s in test["home_spread_consensus"]]))
    pred = modeling.win_probability_holdout(spark, sf01).toPandas()
    assert set(pred["game_id"]) == set(p)
    for r in pred.itertuples():
        assert close(r.home_win_prob, p[r.game_id]) and close(r.market_win_prob, q[r.game_id])

    # Calibration: ten right-closed bins, p = 0 in bin 1.
    b = np.maximum(np.ceil(pred["home_win_prob"] * 10), 1).astype(int)
    want = pred.assign(bin=b).groupby("bin").agg(n=("home_won", "size"), mean_pred=("home_win_prob", "mean"),
                                                 observed_rate=("home_won", "mean"))
    got = {r["bin"]: r for r in evaluation.calibration_table(spark, sf01).collect()}
    assert set(got) == set(want.index)
    for k, r in want.iterrows():
        assert got[k]["n"] == r["n"] and close(got[k]["mean_pred"], r["mean_pred"])
        assert close(got[k]["observed_rate"], r["observed_rate"])

    # Weekly Brier of each forecaster over its non-NULL forecasts.
    got = {(r["week"], r["forecaster"]): r for r in evaluation.weekly_brier(spark, sf01).collect()}
    for name, col in (("model", "home_win_prob"), ("market", "market_win_prob")):
        d = pred[pred[col].notna()]
        for week, g in d.groupby("week"):
            assert got[(week, name)]["n"] == len(g)
            assert close(got[(week, name)]["brier"], ((g[col] - g["home_won"]) ** 2).mean())


def pearson(a, b):
    a, b = np.asarray(a, float), np.asarray(b, float)
    if a.std() == 0 or b.std() == 0:
        return None
    return float(np.corrcoef(a, b)[0, 1])


@pytest.mark.parametrize("size,min_half,min_n", [("sf0.1", 40, 10), ("sf0.01", 5, 2)])
def test_split_half_reliability(spark, size, min_half, min_n):
    d = os.path.join(data_root(), size)
    pr = warehouse.player_rushing(spark, d).toPandas()
    pr = pr[(pr["attempts_odd"] >= min_half) & (pr["attempts_even"] >= min_half)]
    want = {}
    for season, g in pr.groupby("season"):
        if len(g) >= min_n:
            want[season] = (len(g), pearson(g["ypc_odd"], g["ypc_even"]))
    got = {r["season"]: r for r in modeling.split_half_reliability(spark, d, min_half, min_n).collect()}
    assert set(got) == set(want) and want
    for season, (n, r) in want.items():
        assert got[season]["n"] == n and close(got[season]["r"], r)
        assert close(got[season]["spearman_brown"], 2 * r / (1 + r))


@pytest.mark.parametrize("size,min_volume,min_n", [("sf0.1", 50, 10), ("sf0.01", 5, 2)])
def test_period_stability(spark, size, min_volume, min_n):
    d = os.path.join(data_root(), size)
    pr = warehouse.player_rushing(spark, d).toPandas()
    pr = pr[pr["rush_attempts"] >= min_volume]
    per = pr.groupby(["rusher", "season"])["yards_per_carry"].mean()
    a, b = per.xs(2023, level="season"), per.xs(2024, level="season")
    both = a.index.intersection(b.index)
    got = modeling.period_stability(spark, d, (2023, 2024), min_volume, min_n).collect()
    if len(both) < min_n:
        assert got == []
        return
    assert len(got) == 1 and got[0]["n"] == len(both)
    assert close(got[0]["r"], pearson(a[both], b[both]))


def test_baseline_comparison(spark, sf01):
    feed = warehouse.game_model_feed(spark, sf01).toPandas()
    base = feed.loc[feed["season"] < feed["season"].max(), "home_won"].mean()
    pred = modeling.win_probability_holdout(spark, sf01).toPandas()
    pre = modeling.preseason_model(spark, sf01).toPandas()[["game_id", "preseason_prob"]]
    pred = pred.merge(pre, on="game_id", how="left").assign(naive=base)
    got = {r["forecaster"]: r for r in evaluation.baseline_comparison(spark, sf01).collect()}
    cols = {"model": "home_win_prob", "naive": "naive", "market": "market_win_prob", "preseason": "preseason_prob"}
    assert set(got) == set(cols)
    for name, col in cols.items():
        d = pred[pred[col].notna()]
        y = d["home_won"].astype(float)
        brier = ((d[col] - y) ** 2).mean()
        brier_naive = ((base - y) ** 2).mean()
        assert got[name]["n"] == len(d)
        assert close(got[name]["brier"], brier)
        assert close(got[name]["accuracy"], ((d[col] >= 0.5).astype(float) == y).mean())
        assert close(got[name]["brier_gain"], 1 - brier / brier_naive)


def test_rusher_variance_components_maximise_the_restricted_likelihood(spark, sf001):
    r = modeling.rushing_over_expected(spark, sf001).toPandas()
    r = r[r["rusher"].notna() & r["ryoe"].notna()]
    groups = [g.to_numpy() for _, g in r.groupby("rusher")["ryoe"] if len(g) >= 5]
    big_n = sum(len(g) for g in groups)

    def reml(lam):
        # -2 restricted log-likelihood with sigma^2 profiled out, evaluated group by group over the raw
        # values: (I + lam J)^-1 = I - lam / (1 + n lam) J and det(I + lam J) = 1 + n lam.
        xvx = xvy = logdet = 0.0
        for g in groups:
            c = lam / (1 + len(g) * lam)
            logdet += math.log1p(len(g) * lam)
            xvx += len(g) - c * len(g) ** 2
            xvy += g.sum() - c * len(g) * g.sum()
        mu = xvy / xvx
        q = sum(((g - mu) ** 2).sum() - lam / (1 + len(g) * lam) * (g - mu).sum() ** 2 for g in groups)
        return (big_n - 1) * math.log(q / (big_n - 1)) + logdet + math.log(xvx), mu, q / (big_n - 1)

    got = {r["metric"]: r["value"] for r in modeling.rusher_variance_components(spark, sf001).collect()}
    lam = got["tau"] ** 2 / got["sigma"] ** 2
    best, mu, sigma2 = reml(lam)
    assert got["n_groups"] == len(groups) and got["n"] == big_n
    assert close(got["mu"], mu) and close(got["sigma"] ** 2, sigma2)
    for other in (lam * 0.9, lam * 1.1, lam * 0.5, lam * 2.0, 0.0):
        assert best <= reml(other)[0] + 1e-9

    shrunk = {r["rusher"]: r for r in modeling.rusher_shrinkage(spark, sf001).collect()}
    tau2, s2 = got["tau"] ** 2, got["sigma"] ** 2
    assert len(shrunk) == len(groups)
    for name, g in r.groupby("rusher")["ryoe"]:
        if len(g) < 5:
            continue
        n, m = len(g), g.mean()
        want = got["mu"] + n * tau2 / (n * tau2 + s2) * (m - got["mu"])
        assert shrunk[name]["carries"] == n and close(shrunk[name]["raw_ryoe"], m)
        assert close(shrunk[name]["shrunk_ryoe"], want) and close(shrunk[name]["shrinkage"], m - want)


def test_kmeans_archetypes_are_a_lloyd_fixed_point(spark, sf01):
    z = modeling.style_zscores(spark, sf01).toPandas()
    km = modeling.kmeans_archetypes(spark, sf01).toPandas()
    j = z.merge(km, on=["team", "season"])
    assert len(j) == len(z) == len(km)
    zc = list(modeling.ZCOLS)
    centers = j.groupby("cluster")[zc].mean()
    assert len(centers) == 5
    x = j[zc].to_numpy()
    d2 = ((x[:, None, :] - centers.to_numpy()[None, :, :]) ** 2).sum(axis=2)
    own = d2[np.arange(len(j)), centers.index.get_indexer(j["cluster"])]
    # Every team-season is at least as near its own cluster's mean as any other.
    assert np.all(own <= d2.min(axis=1) + 1e-9)
    assert close(km["total_wss"].iloc[0], own.sum())

    prof = {r["cluster"]: r for r in modeling.cluster_profile(spark, sf01).collect()}
    sizes = j.groupby("cluster").size()
    assert sorted(r["n_teams"] for r in prof.values()) == sorted(sizes)


def test_pca_archetypes_match_an_eigen_decomposition(spark, sf01):
    z = modeling.style_zscores(spark, sf01).toPandas()
    pca = modeling.team_archetypes_pca(spark, sf01).toPandas()
    j = z.merge(pca, on=["team", "season"])
    assert len(j) == len(z) == len(pca)
    x = j[list(modeling.ZCOLS)].to_numpy()
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for i, col in enumerate(("pc1", "pc2")):
        want = (x - x.mean(axis=0)) @ vecs[:, i]
        got = j[col].to_numpy()
        sign = 1.0 if got @ want >= 0 else -1.0
        # Scores are defined up to the sign of the component and a shift by a constant.
        assert np.allclose(sign * got - (sign * got).mean(), want - want.mean(), atol=1e-6)
        assert close(j[f"var_share{i + 1}"].iloc[0], vals[i] / vals.sum())


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_recruiting_overperformance_is_a_least_squares_line(spark, size):
    d = os.path.join(data_root(), size)
    rp = modeling.recruiting_production(spark, d).toPandas()
    full = rp[rp["rank_247"].notna() & rp["sp_rating"].notna()]
    x, y = full["rank_247"].astype(float).to_numpy(), full["sp_rating"].astype(float).to_numpy()
    slope, intercept = np.polyfit(x, y, 1)
    resid = y - (intercept + slope * x)
    r2 = 1 - (resid ** 2).sum() / ((y - y.mean()) ** 2).sum()
    got = modeling.recruiting_overperformance(spark, d).toPandas()
    assert len(got) == len(rp)
    g = got.merge(full[["team", "season"]], on=["team", "season"])
    assert len(g) == len(full)
    for r in g.itertuples():
        assert close(r.predicted, intercept + slope * r.rank_247)
        assert close(r.residual, r.sp_rating - r.predicted)
    assert close(got["r2"].iloc[0], r2)
    assert close(got["correlation"].iloc[0], pearson(x, y))


def test_passing_td_poisson_matches_newton(spark, sf01):
    s = Warehouse(spark, sf01).passing.toPandas()
    s = s[s["opponent_defense_rating"].notna()]
    x = np.column_stack([np.ones(len(s)), np.log(s["pass_attempts"].astype(float)),
                         s["opponent_defense_rating"].astype(float)])
    y = s["passing_tds"].astype(float).to_numpy()
    beta = np.zeros(3)
    beta[0] = math.log(y.mean())
    for _ in range(100):
        mu = np.exp(x @ beta)
        step = np.linalg.solve(x.T @ (x * mu[:, None]), x.T @ (y - mu))
        beta += step
        if np.max(np.abs(step)) < 1e-12:
            break
    se = np.sqrt(np.diag(np.linalg.inv(x.T @ (x * np.exp(x @ beta)[:, None]))))
    got = coef_table(modeling.passing_td_poisson(spark, sf01))
    for i, term in enumerate(["(Intercept)", *modeling.TD_FEATURES]):
        assert close(got[term]["estimate"], beta[i]), term
        assert close(got[term]["std_error"], se[i]), term
        assert close(got[term]["rate_ratio"], math.exp(beta[i])), term
