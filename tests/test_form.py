"""Opponent-adjusted efficiency and forecasts of games still to be played, against plain computations."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import T0, feed, game
from yardline.models import opponents
from yardline.operators import features
from yardline.plans import reports
from yardline.plans.context import Warehouse

PLAY = "season int, offence string, defence string, points double"


def test_effects_of_two_teams(spark):
    rows = [(2024, "A", "B", 1.0)] * 100 + [(2024, "B", "A", 0.0)] * 100 + [(2024, None, "A", 9.0), (2024, "A", "B", None)]
    a, b = opponents.adjusted_efficiency(spark.createDataFrame(rows, PLAY)).orderBy("team").collect()
    assert (a["adj_off_epa"], a["adj_def_epa"], a["adj_net_epa"]) == pytest.approx((1 / 6, -1 / 6, 1 / 3))
    assert (b["adj_off_epa"], b["adj_def_epa"]) == pytest.approx((-1 / 6, 1 / 6))
    assert (a["off_plays"], a["def_plays"], a["off_epa"], a["def_epa"]) == (100, 100, 1.0, 0.0)
    assert opponents.adjusted_efficiency(spark.createDataFrame([], PLAY)).count() == 0


def test_effects_equal_a_dense_ridge_regression(spark):
    rng = np.random.default_rng(5)
    rows = [(s, f"t{o}", f"t{d}", float(rng.normal(o / 4 - d / 8))) for s, n in ((2023, 400), (2024, 900))
            for o, d in rng.integers(0, 9, (n, 2)) ** 2 // 9 if o != d]
    rows.append((2024, "only offence", "t1", 2.0))
    found = {(r["season"], r["team"]): r for r in opponents.adjusted_efficiency(spark.createDataFrame(rows, PLAY), 20.0).collect()}
    for season in (2023, 2024):
        plays = [r for r in rows if r[0] == season]
        teams = sorted({t for r in plays for t in r[1:3]})
        x = np.array([[1.0] + [r[1] == t for t in teams] + [r[2] == t for t in teams] for r in plays])
        ridge = 20.0 * np.eye(x.shape[1])
        ridge[0, 0] = 0
        exact = np.linalg.solve(x.T @ x + ridge, x.T @ np.array([r[3] for r in plays]))[1:]
        assert len(teams) == sum(s == season for s, _ in found)
        for i, t in enumerate(teams):
            assert found[season, t]["adj_off_epa"] == pytest.approx(exact[i], abs=1e-8)
            assert found[season, t]["adj_def_epa"] == pytest.approx(exact[len(teams) + i], abs=1e-8)
    assert found[2024, "only offence"]["def_epa"] is None and found[2024, "only offence"]["def_plays"] == 0


def test_form_of_games_ahead_equals_a_plain_count(spark):
    rng = np.random.default_rng(8)
    teams = ["a", "b", "c", "d", "outsider"]
    games = []
    for i in range(60):
        home, away = rng.choice(5, 2, replace=False)
        games.append(game(i, 2023 + i % 2, 1, teams[home], teams[away], int(rng.integers(0, 40)), int(rng.integers(0, 40)),
                          completed=i % 4 != 3, start_date=T0 + dt.timedelta(days=int(rng.integers(0, 12)))))
    value = lambda: None if rng.random() < 0.15 else float(rng.normal())
    played = [(g["id"], g[t], value(), value(), 0.5, 0.5) for g in games for t in ("home_team", "away_team")]
    efficiency = spark.createDataFrame(played, "game_id long, team string, off_epa_per_play double, def_epa_per_play double, "
                                               "off_success_rate double, def_success_rate double")
    members = spark.createDataFrame([(t,) for t in teams[:4]], "member string")
    ratings = {(s, t): 10.0 * i + s - 2023 for s in (2023, 2024) for i, t in enumerate(teams[:3])}
    rated = spark.createDataFrame([(*k, v) for k, v in ratings.items()], "season int, team string, sp_rating double")
    feed_games = feed(spark, "games", games)
    found = {r["game_id"]: r for r in features.upcoming_matchups(
        feed_games, features.member_sides(feed_games, efficiency, members), rated, members).collect()}

    epa = {(g, t): (o, d) for g, t, o, d, *_ in played}
    mean = lambda xs: np.mean(known) if (known := [x for x in xs if x is not None]) else None

    def form(team, ahead):
        before = sorted((g["start_date"], g["id"], g) for g in games if g["completed"] and g["season"] == ahead["season"]
                        and team in (g["home_team"], g["away_team"]) and g["start_date"] < ahead["start_date"])
        if len(before) < 2:
            return [None] * 5
        sides = [(g, *epa[g["id"], team]) for *_, g in before]
        net = [None if None in (o, d) else o - d for _, o, d in sides]
        won = [(g["home_points"] - g["away_points"]) * (1 if g["home_team"] == team else -1) > 0 for g, *_ in sides]
        other = [ratings.get((g["season"], g["away_team"] if g["home_team"] == team else g["home_team"])) for g, *_ in sides]
        return [mean([o for _, o, _ in sides]), mean([d for *_, d in sides]), mean(net[-3:]), mean(won), mean(other)]

    expected = {}
    for g in games:
        if not g["completed"] and "outsider" not in (g["home_team"], g["away_team"]):
            home, away = form(g["home_team"], g), form(g["away_team"], g)
            if None not in home + away:
                expected[g["id"]] = [h - a for h, a in zip(home, away, strict=True)]
    assert expected and found.keys() == expected.keys()
    for i, diffs in expected.items():
        assert [found[i][c] for c in ("off_epa_diff", "def_epa_diff", "roll3_net_epa_diff", "win_pct_diff", "sos_diff")] == pytest.approx(diffs)


def test_points_of_games_ahead_change_nothing(spark, sf01):
    wh = Warehouse(spark, sf01)
    wh.games = wh.games.withColumns({c: F.when(F.col("completed"), F.col(c)).otherwise(99) for c in ("home_points", "away_points")})
    found = lambda source: {r["game_id"]: tuple(r) for r in reports.upcoming_forecast(spark, source).collect()}
    plain, changed = found(sf01), found(wh)
    assert plain.keys() == changed.keys() and plain
    for key, row in plain.items():
        assert changed[key][:6] == row[:6] and changed[key][6] == pytest.approx(row[6]) and 0 < row[6] < 1


def test_no_forecast_without_games_ahead(spark, sf001):
    assert reports.upcoming_forecast(spark, sf001).count() == 0
