"""Reports, forecasts and diagnostics recomputed apart from the library."""

from __future__ import annotations

import json

import numpy as np
import pytest

from tests.test_jobs import newton_logistic
from yardline.plans import evaluation, modeling, quality_jobs, reports, warehouse
from yardline.plans.context import Warehouse
from yardline.sources import sinks


def design(rows, features):
    return np.column_stack([np.ones(len(rows)), rows[list(features)].astype(float)])


def logistic(z):
    return 1 / (1 + np.exp(-z))


def test_walk_forward_folds_learn_from_earlier_games_only(spark, sf01):
    feed = Warehouse(spark, sf01).game_feed.toPandas().dropna(subset=[*modeling.WIN_FEATURES, "home_won"])
    feed = feed[feed["season"] < feed["season"].max()]
    last = feed[feed["season"] == feed["season"].max()]
    expected = {}
    for week in sorted(last["week"].unique()):
        train = feed[(feed["season"] < last["season"].max()) | (feed["week"] < week)]
        if week < last["week"].min() + 2 or len(train) < 30:
            continue
        beta, _ = newton_logistic(design(train, modeling.WIN_FEATURES), train["home_won"].astype(float).to_numpy())
        test = last[last["week"] == week]
        expected |= dict(zip(test["game_id"], zip([week] * len(test), logistic(design(test, modeling.WIN_FEATURES) @ beta))))
    found = {r["game_id"]: (r["fold_week"], r["home_win_prob"]) for r in modeling.walk_forward_predictions(spark, sf01).collect()}
    assert found.keys() == expected.keys() and found
    for game, (week, p) in expected.items():
        assert found[game] == (week, pytest.approx(p, abs=1e-6))


def test_preseason_forecasts_follow_from_last_seasons_differences(spark, sf01):
    priors = warehouse.game_priors(spark, sf01).toPandas().dropna(subset=[*modeling.PRIOR_FEATURES, "home_won"])
    train, test = (priors[(priors["season"] == priors["season"].max()) == latest] for latest in (False, True))
    beta, _ = newton_logistic(design(train, modeling.PRIOR_FEATURES), train["home_won"].astype(float).to_numpy())
    expected = dict(zip(test["game_id"], logistic(design(test, modeling.PRIOR_FEATURES) @ beta)))
    found = {r["game_id"]: r["preseason_prob"] for r in modeling.preseason_model(spark, sf01).collect() if r["preseason_prob"] is not None}
    assert found == pytest.approx(expected, abs=1e-6)

    # The coming schedule is scored with the same coefficients on the ratings and form of the latest season.
    rating = {(r["team"], r["season"]): r["sp_rating"] for r in warehouse.conform_ratings(spark, sf01).collect()}
    form = {(r["team"], r["season"]): (r["net_epa"], r["win_pct"]) for r in Warehouse(spark, sf01).season_efficiency(0).collect()}
    forecast = reports.schedule_forecast(spark, sf01).collect()
    season = max(s for _, s in rating)
    assert forecast
    for r in forecast:
        home, away = ((rating[r[t], season], *form[r[t], season]) for t in ("home_team", "away_team"))
        p = logistic(beta[0] + sum(b * (h - a) for b, h, a in zip(beta[1:], home, away, strict=True)))
        assert r["home_win_prob"] == pytest.approx(p, abs=1e-6)
        assert r["favourite"] == r["home_team" if p >= 0.5 else "away_team"]


def test_encompassing_regression(spark, sf01):
    held = modeling.win_probability_holdout(spark, sf01).toPandas().dropna(subset=["market_win_prob", "home_won"])
    logit = lambda p: np.log(p.clip(1e-6, 1 - 1e-6) / (1 - p.clip(1e-6, 1 - 1e-6)))
    x = np.column_stack([np.ones(len(held)), logit(held["market_win_prob"]), logit(held["home_win_prob"])])
    y = held["home_won"].astype(float).to_numpy()
    found = {r["term"]: r for r in evaluation.encompassing_test(spark, sf01).collect()}
    fit = lambda d: -2 * np.sum(y * np.log(logistic(d @ newton_logistic(d, y)[0])) + (1 - y) * np.log(1 - logistic(d @ newton_logistic(d, y)[0])))
    beta, error = newton_logistic(x, y)
    for term, b, e in zip(("(Intercept)", "logit_market", "logit_model"), beta, error, strict=True):
        assert (found[term]["estimate"], found[term]["std_error"]) == (pytest.approx(b, rel=1e-4), pytest.approx(e, rel=1e-4))
    for term, d in (("mcfadden_r2_full", x), ("mcfadden_r2_market", x[:, :2])):
        assert found[term]["estimate"] == pytest.approx(1 - fit(d) / fit(x[:, :1]), abs=1e-6)


def test_count_diagnostics(spark, sf01):
    found = {r["metric"]: r["value"] for r in modeling.count_diagnostics(spark, sf01).collect()}
    rows = warehouse.team_game_passing(spark, sf01).toPandas().dropna(subset=["opponent_defense_rating"])
    rows = rows[rows["pass_attempts"] > 0]
    y = rows["passing_tds"].astype(float).to_numpy()
    beta = {r["term"]: r["estimate"] for r in modeling.passing_td_poisson(spark, sf01).collect()}
    slopes = [b for term, b in beta.items() if term != "(Intercept)"]
    mu = np.exp(beta["(Intercept)"] + slopes[0] * np.log(rows["pass_attempts"].astype(float)) + slopes[1] * rows["opponent_defense_rating"])
    assert found["n"] == len(y) and found["mean_y"] == pytest.approx(y.mean()) and found["var_y"] == pytest.approx(y.var(ddof=1))
    assert found["dispersion"] == pytest.approx(np.sum((y - mu) ** 2 / mu) / (len(y) - 3), rel=1e-6)


def test_two_fits_of_components_and_shrinkage_agree(spark, sf01):
    found = {r["metric"]: r["value"] for r in evaluation.fit_agreement(spark, sf01).collect()}
    assert all(found[m] > 0.9999 for m in ("pc1_corr", "pc2_corr", "shrunk_corr"))
    assert all(found[m] < 1e-3 for m in ("var_share_gap", "mu_gap", "tau_gap"))


def test_metrics_keep_their_values_in_both_shapes(spark, sf001):
    rows = [("m", "a", 1.0, "x"), ("m", "a", 2.0, "y"), ("m", "b", 3.0, "x")]
    long = spark.createDataFrame(rows, "model string, metric string, value double, run string")
    wide = evaluation.long_to_wide(long, ("x", "y"))
    assert sorted(map(tuple, wide.collect())) == [("m", "a", 1.0, 2.0), ("m", "b", 3.0, None)]
    back = evaluation.wide_to_long(wide, ("x", "y")).select("model", "metric", "value", "run")
    assert sorted(map(tuple, back.collect())) == sorted(rows)
    with pytest.raises(ValueError, match="repeated"):
        evaluation.long_to_wide(long.union(long), ("x", "y"))
    assert all(r["spark"] == pytest.approx(r["reference"], rel=1e-6) for r in evaluation.reshape_metrics(spark, sf001).where(
        "reference is not null").collect())


def test_layer_counts_add_up(spark, sf001):
    rows = quality_jobs.layer_counts(spark, sf001).collect()
    tables = [r for r in rows if r["level"] == "table"]
    for r in rows:
        under = [t for t in tables if r["level"] == "all" or t["layer"] == r["layer"]]
        if r["level"] != "table":
            assert (r["tables"], r["rows"]) == (len(under), sum(t["rows"] for t in under))
    assert {t["table_name"]: t["rows"] for t in tables}["games"] == spark.read.parquet(f"{sf001}/games.parquet").count()


def test_exported_feeds_hold_flags_as_digits_and_null_as_nothing(spark, tmp_path):
    rows = spark.createDataFrame([(1, True, None), (2, False, "x"), (3, None, "y")], "id int, flag boolean, name string")
    sinks.export_feed(rows, f"{tmp_path}/feed")
    lines = [r[0] for r in spark.read.text(f"{tmp_path}/feed").collect()]
    assert set(lines) == {"id,flag,name", "1,1,", "2,0,x", "3,,y"}


def test_team_documents_hold_the_scorecard(spark, sf01):
    cards = {r["team"]: r for r in reports.team_scorecard(spark, sf01).collect()}
    documents = {r["team"]: json.loads(r["document"]) for r in reports.team_documents(spark, sf01).collect()}
    season = next(iter(cards.values()))["season"]
    rated = {r["team"]: r["sp_rating"] for r in warehouse.conform_ratings(spark, sf01).collect() if r["season"] == season}
    record = {r["team"]: r for r in warehouse.season_record(spark, sf01).collect() if r["season"] == season}
    margins = {r["team"]: r["margins"] for r in warehouse.margin_series(spark, sf01).collect() if r["season"] == season}
    assert cards.keys() == documents.keys() == rated.keys()
    for team, card in cards.items():
        assert card["sp_rating"] == rated[team] and card["record"] == (record[team]["record"] if team in record else None)
        assert documents[team]["stats"]["sp_rating"] == pytest.approx(rated[team], abs=6e-4)
        assert documents[team]["margins"] == margins.get(team, [])
        assert all(0 <= v <= 100 for v in documents[team]["percentiles"].values() if v is not None)
