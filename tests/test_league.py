"""Ratings, win totals, drives, team names and data tests on small inputs with known answers, and by their laws."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import T0, feed, game, play
from yardline.models import margins
from yardline.operators import conform, facts, names, quality, quarantine, win_totals
from yardline.plans import quality_jobs, reports, sources_jobs, warehouse
from yardline.sources import sinks


def ratings(spark, games):
    """Ratings by (season, team) of (season, home, away, margin) games."""
    rows = [game(i, s, 1, f"t{h}", f"t{a}", 20 + m, 20, h, a) for i, (s, h, a, m) in enumerate(games)]
    found = margins.margin_ratings(conform.team_game_sides(feed(spark, "games", rows))).collect()
    return {(r["season"], r["team_id"]): r for r in found}


def test_ratings_of_linked_groups(spark):
    found = ratings(spark, [(2024, 1, 2, 10), (2024, 2, 3, 4), (2024, 8, 9, 0), (2025, 1, 3, 6)])
    assert {k: round(r["rating"], 9) for k, r in found.items()} == {
        (2024, 1): 8, (2024, 2): -2, (2024, 3): -6, (2024, 8): 0, (2024, 9): 0, (2025, 1): 3, (2025, 3): -3}
    assert [found[2024, t]["linked_teams"] for t in (1, 8)] == [3, 2]
    assert found[2024, 2]["mean_margin"] == -3 and found[2024, 2]["games"] == 2
    assert ratings(spark, []) == {}


def test_ratings_equal_least_squares_on_a_long_chain_and_a_busy_team(spark):
    rng = np.random.default_rng(3)
    pairs = [(i, i + 1) for i in range(15)] + [(3, int(i)) for i in rng.integers(4, 16, 20)] + [(3, 4)] * 5
    made_up = [(2024, a, b, int(m)) for (a, b), m in zip(pairs, rng.integers(-30, 31, len(pairs)), strict=True)]
    x, y = np.zeros((len(pairs), 16)), np.array([g[3] for g in made_up])
    for row, (a, b) in enumerate(pairs):
        x[row, a], x[row, b] = 1, -1
    expected = np.linalg.lstsq(x, y, rcond=None)[0]
    found = ratings(spark, made_up)
    assert np.allclose([found[2024, t]["rating"] for t in range(16)], expected - expected.mean(), atol=1e-7)
    assert found[2024, 0]["linked_teams"] == 16


def test_each_rating_is_the_mean_margin_plus_the_opponents(spark, sf001):
    found = {(r["season"], r["team_id"]): r for r in warehouse.margin_ratings(spark, sf001).collect()}
    met = defaultdict(list)
    for g in spark.read.parquet(f"{sf001}/games.parquet").where("completed and home_points + away_points is not null").collect():
        met[g["season"], g["home_id"]].append((g["season"], g["away_id"]))
        met[g["season"], g["away_id"]].append((g["season"], g["home_id"]))
    assert met.keys() == found.keys()
    for team, opponents in met.items():
        law = found[team]["mean_margin"] + np.mean([found[o]["rating"] for o in opponents])
        assert found[team]["rating"] == pytest.approx(law, abs=1e-7)


@pytest.mark.parametrize("block", [2, 32])
def test_win_totals_equal_all_outcomes(spark, monkeypatch, block):
    monkeypatch.setattr(win_totals, "BLOCK", block)
    chances = {"a": [0.5, 0.8], "b": [0.1, 0.25, 0.9, 1.0, 0.0, 0.6, 0.3, 0.7, 0.45], "c": [0.2]}
    rows = [(t, i, p) for t, ps in chances.items() for i, p in enumerate(ps)] + [("d", 1, None)]
    df = spark.createDataFrame(rows, "team string, game int, p double")
    found = {(r["team"], r["wins"]): r for r in win_totals.distribution(df, ["team"], "p", "game").collect()}
    assert len(found) == sum(len(ps) + 1 for ps in chances.values())
    for team, ps in chances.items():
        exact = np.zeros(len(ps) + 1)
        for wins in itertools.product([0, 1], repeat=len(ps)):
            exact[sum(wins)] += np.prod([p if w else 1 - p for p, w in zip(ps, wins, strict=True)])
        for k in range(len(exact)):
            assert found[team, k]["probability"] == pytest.approx(exact[k], abs=1e-12)
            assert found[team, k]["at_least"] == pytest.approx(exact[k:].sum(), abs=1e-12)


def test_mean_wins_equal_the_projection(spark, sf01):
    mean = defaultdict(float)
    for r in reports.win_total_distribution(spark, sf01).collect():
        mean[r["team"]] += r["wins"] * r["probability"]
    projected = {r["team"]: r["projected_wins"] for r in reports.projected_wins(spark, sf01).collect()}
    assert projected and mean == pytest.approx(projected)


def test_drives_break_at_halves_and_ignore_other_rows(spark):
    rows = [play(1, 1, "A", "B", yards_to_goal=75, EPA=None), play(1, 2, "A", "B", rush=0, play_type="Penalty"),
            play(1, 3, "A", "B", period=2, EPA=None), play(1, 4, "A", "B", period=3, rush_td=1),
            play(1, 5, "B", "A", period=4, yards_gained=None), play(1, 6, "B", "A", period=5),
            # Two plays share the first place of a drive.
            play(1, 7, "A", "B", period=5, yards_to_goal=None), play(1, 7, "A", "B", period=5, yards_to_goal=20),
            play(1, 7, "A", "B", period=5, yards_to_goal=25), play(2, 1, "A", "B")]
    plays = conform.clean_plays_light(feed(spark, "plays", rows * 2), facts.DRIVE_COLUMNS)
    found = {(r["game_id"], r["drive_number"]): r for r in facts.drive_fact(plays).collect()}
    assert [(found[1, i]["offense"], found[1, i]["first_period"], found[1, i]["plays"]) for i in range(1, 6)] == [
        ("A", 1, 2), ("A", 3, 1), ("B", 4, 1), ("B", 5, 1), ("A", 5, 3)]
    assert len(found) == 6 and found[1, 5]["start_yards_to_goal"] == 25 and found[1, 1]["start_yards_to_goal"] == 75
    assert found[1, 1]["epa_total"] is None and found[1, 3]["yards"] is None
    assert [k for k, r in found.items() if r["touchdown"]] == [(1, 2)]


def test_plays_over_all_drives_are_the_plays_used(spark, sf001):
    used = spark.read.parquet(f"{sf001}/plays.parquet").where("game_id is not null and (rush = 1 or pass = 1)").distinct()
    assert warehouse.fct_drive(spark, sf001).agg(F.sum("plays")).first()[0] == used.count()


def test_names_are_found_exactly_or_by_alias(spark):
    schools = spark.createDataFrame([("Ash State", 1), ("Oak St.", 2), ("Oak State", 3), ("Elm", 4), ("Elm", 5), ("Fir", 6),
                                     ("Fir", 6), ("Est.", 7), ("State Elm", 8)], "school string, team_id long")
    expected = {"Ash State": (1, "exact"), "Ash St. ": (1, "alias"), "Oak St.": (2, "exact"), " Oak State": (None, "ambiguous"),
                "Elm": (None, "ambiguous"), "\tFir\n": (6, "alias"), "fir": (None, "unknown"), "Est. ": (7, "alias"),
                "St. Elm": (8, "alias"), "Ash Stx": (None, "unknown"), "": (None, "unknown")}
    given = spark.createDataFrame([(n,) for n in expected], "name string")
    found = {r["name"]: (r["team_id"], r["status"]) for r in names.resolve_names(given, schools).collect()}
    assert found == expected
    other = names.resolve_names(given, schools, {"Stx": "$1"}).collect()
    assert {r["name"]: r["status"] for r in other}["Ash St. "] == "unknown"


def test_every_name_of_the_feeds_has_one_row(spark, sf001):
    rows = sources_jobs.resolve_team_names(spark, sf001).collect()
    given = {("ratings", r["team"]) for r in spark.read.parquet(f"{sf001}/sp_ratings.parquet").collect()}
    given |= {("player_stats", r["team"]) for r in spark.read.parquet(f"{sf001}/player_stats.parquet").collect()}
    given |= {("recruiting", r["team"]) for r in sources_jobs.recruiting_ranks(spark, sf001).collect()}
    assert sorted((r["source"], r["name"]) for r in rows) == sorted(given)
    assert {r["status"] for r in rows} >= {"exact", "alias"}
    assert all((r["team_id"] is None) == (r["status"] in ("ambiguous", "unknown")) for r in rows)


def test_one_row_per_key_is_accepted_and_none_is_lost(spark):
    """Made-up betting lines: repeated rows, revisions, a missing key and a game that nobody knows."""
    line = lambda g, p, day, spread: dict(game_id=g, provider=p, feed_fetched_at=T0.replace(day=day), spread=spread)
    rows = ([line(1, "x", 1, 3.0)] * 3 + [line(1, "x", 2, 4.0)] * 2 + [line(1, "X", 1, 3.0), line(1, None, 1, 3.0),
            line(None, "x", 1, 3.0), line(7, "x", 1, 3.0), line(7, "x", 1, 3.0)])
    found = quarantine.with_reason(feed(spark, "betting_lines", rows), ["game_id", "provider"],
                                   parent_ids=spark.createDataFrame([(1,), (1,), (2,), (None,)], "id long"))
    assert found.groupBy("reason").count().collect() and found.count() == len(rows)
    assert sorted((r["game_id"], r["provider"], r["spread"]) for r in found.where("reason = 'accepted'").collect()) == [
        (1, "X", 3.0), (1, "x", 4.0)]
    assert {r["reason"]: r["count"] for r in found.groupBy("reason").count().collect()} == {
        "accepted": 2, "repeated_key": 4, "null_key": 2, "orphan": 2}


def test_head_to_head_holds_every_pair_of_rated_teams(spark, sf001):
    rated = [r for r in warehouse.conform_ratings(spark, sf001).collect()]
    season = max(r["season"] for r in rated)
    record = {r["team"]: r for r in warehouse.season_record(spark, sf001).collect() if r["season"] == season}
    rating = {r["team"]: r["sp_rating"] for r in rated if r["season"] == season and r["team"] in record}
    found = {(r["team_a"], r["team_b"]): r for r in reports.head_to_head(spark, sf001).collect()}
    assert found.keys() == set(itertools.combinations(sorted(rating), 2)) and len(found) > 1
    for (a, b), r in found.items():
        gap = rating[a] - rating[b]
        half = sum(record[t][c] for t in (a, b) for c in ("points_for_avg", "points_against_avg")) / 2
        assert r["gap"] == pytest.approx(gap) and r["p_a"] == pytest.approx(0.5 * math.erfc(-gap / 13.5 / math.sqrt(2)))
        assert r["pick_em"] == (abs(gap) < 1) and r["favourite"] == (a if gap >= 0 else b)
        assert abs(r["total"] - half) <= 0.5 and abs(r["score_a"] - (r["total"] + gap) / 2) <= 0.5


def test_stale_feeds_age_until_they_are_errors(spark, sf001):
    newest = max(r["newest"] for r in quality_jobs.check_freshness(spark, sf001).collect())
    for days, statuses in ((0, {"pass", "warn", "error"}), (40, {"warn", "error"}), (2000, {"error"})):
        rows = quality_jobs.check_freshness(spark, sf001, newest + dt.timedelta(days=days)).collect()
        assert {r["status"] for r in rows} <= statuses
        assert all(r["age_days"] == (newest + dt.timedelta(days=days) - r["newest"]).days for r in rows)
    assert {r["status"] for r in quality_jobs.check_freshness(spark, sf001).collect()} == {"error"}


def test_a_failed_warehouse_test_stops_the_run_after_all_results_are_written(spark, sf001, tmp_path):
    """One game gets a made-up score that no game can have."""
    results = quality_jobs.run_data_tests(spark, sf001)
    expected = results.select("scope", "check", "table_name", "column_name").collect()
    assert len(set(expected)) == len(expected) and {r["scope"] for r in expected} == {"feed", "warehouse"}
    assert results.where("scope = 'feed' and status = 'fail'").count()
    for table in os.listdir(sf001):
        os.symlink(f"{sf001}/{table}", f"{tmp_path}/{table}")
    os.unlink(f"{tmp_path}/games.parquet")
    games = spark.read.parquet(f"{sf001}/games.parquet")
    one = games.where("completed and home_points + away_points > 0").agg(F.min("id")).first()[0]
    games.withColumn("home_points", F.when(F.col("id") == one, 900).otherwise(F.col("home_points"))).write.parquet(
        f"{tmp_path}/games.parquet")
    with pytest.raises(quality.DataTestFailure, match="settled_games.total=1"):
        quality_jobs.run_data_tests(spark, str(tmp_path))
    assert sinks.read_published(spark, "data_test_results").count() == len(expected)
