"""Cases where rows could be lost: look-alike plays, stopped writes, odd pages, reruns."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.builders import feed, play
from yardline.operators import conform, facts
from yardline.plans import evaluation, modeling, quality_jobs, reports, sources_jobs
from yardline.plans.context import Warehouse
from yardline.sources import landing, pages, sinks


def test_plays_that_differ_in_which_column_is_null_both_count(spark, sf0001):
    """The two plays are made up: one lacks the down, the other the distance, with the same value in the other."""
    play = spark.read.parquet(f"{sf0001}/plays.parquet").where("rush = 1 and EPA is not null").limit(1)
    empty = F.lit(None).cast("int")
    two = play.withColumns({"yds_rushed": F.lit(7), "yds_receiving": empty}).union(
        play.withColumns({"yds_rushed": empty, "yds_receiving": F.lit(7)}))
    assert conform.clean_plays_light(two.union(two)).count() == 2
    assert conform.clean_plays_light(two.union(two), None).count() == 2
    sides = facts.side_efficiency(conform.clean_plays_light(two))
    assert sides.count() == facts.side_efficiency(conform.clean_plays_light(two, None)).count()


def test_a_season_that_was_half_written_is_written_again(spark, tmp_path):
    rows = spark.createDataFrame([(2021, 1), (2021, 2), (2022, 3)], "feed_season int, id int")
    os.makedirs(f"{tmp_path}/season=2021")
    assert [n for _, _, n in landing.append_seasons(rows, str(tmp_path), 1)] == [2, 1]
    assert [n for _, _, n in landing.append_seasons(rows, str(tmp_path), 2)] == [0, 0]
    assert sorted(map(tuple, spark.read.parquet(str(tmp_path)).select("season", "id").collect())) == [
        (2021, 1), (2021, 2), (2022, 3)]


def test_incremental_landing_takes_a_feed_of_part_files(spark, sf0001, tmp_path):
    games = spark.read.parquet(f"{sf0001}/games.parquet")
    games.repartition(3).write.parquet(f"{tmp_path}/games.parquet")
    for folder in (sf0001, str(tmp_path)):
        assert [r["rows_landed"] for r in sources_jobs.incremental_landing(spark, folder).collect()] == [games.count(), 0]


def test_rank_rows_with_header_cells_and_line_breaks(spark):
    html = ("<table><thead><tr><th>Rank</th><th>School</th><th>247Sports</th></tr></thead>"
            "<tr><td>1</td><th>\n Alder [a]\n</th><td>\n 12 (tie)</td></tr><tr><td>2</td><td>Birch</td><td>NR</td></tr></table>")
    found = pages.extract_rank_table(spark.createDataFrame([(1, 2024, "u", html)], "page_id long, season int, url string, html string"))
    assert [(r["team"], r["rank_247"]) for r in found.collect()] == [("Alder", 12)]


def test_every_page_without_a_table_is_reported(spark, tmp_path):
    rows = [(i, 2024, f"u{i}", None, "<p>none</p>", 2024, "p", None) for i in range(21)]
    spark.createDataFrame(rows, "page_id long, season int, url string, fetched_at timestamp, html string, feed_season int, "
                                "feed_pull_id string, feed_fetched_at timestamp").write.parquet(f"{tmp_path}/recruiting_pages.parquet")
    assert sources_jobs.recruiting_ranks(spark, str(tmp_path)).count() == 0
    assert sinks.read_published(spark, "pages_without_rank_table").count() == 21


def test_a_rerun_replaces_a_published_table(spark):
    for n in (5, 3):
        sinks.publish_table(spark.range(n), "test_numbers")
        assert sinks.read_published(spark, "test_numbers").count() == n
    with pytest.raises(LookupError):
        sinks.read_published(spark, "never_published")


def test_conference_strength(spark, sf001):
    record = defaultdict(lambda: [0, 0, 0])
    for g in spark.read.parquet(f"{sf001}/games.parquet").collect():
        a, b, x, y = g["home_conference"], g["away_conference"], g["home_points"], g["away_points"]
        if g["completed"] and None not in (a, b, x, y) and a != b:
            record[g["season"], a][0 if x > y else 1 if x < y else 2] += 1
            record[g["season"], b][0 if y > x else 1 if y < x else 2] += 1
    rows = reports.conference_strength(spark, sf001).collect()
    assert {(r["season"], r["conference"]): [r["wins"], r["losses"], r["ties"]] for r in rows if r["games"]} == dict(record)
    assert len({(r["season"], r["conference"]) for r in rows}) == len(rows)
    assert all(r["mean_rating"] is not None for r in rows if r["rated_teams"])


def test_completion_metrics(spark, sf001):
    scored = modeling.completion_over_expected(spark, sf001).collect()
    y, p = [round(r["completion_prob"] + r["cpoe"]) for r in scored], [r["completion_prob"] for r in scored]
    n, rate = len(y), sum(y) / len(y)
    expected = {"brier": sum((a - b) ** 2 for a, b in zip(y, p, strict=True)) / n, "completion_rate": rate,
                "brier_baseline": rate * (1 - rate), "n_obs": n,
                "log_loss": -sum(math.log(b if a else 1 - b) for a, b in zip(y, p, strict=True)) / n}
    assert {r["metric"]: r["value"] for r in evaluation.completion_metrics(spark, sf001).collect()} == pytest.approx(expected)


def test_rusher_seasons_are_pooled_towards_one_mean(spark, sf001):
    rows = {(r["rusher"], r["season"]): r for r in modeling.rusher_ryoe_by_season(spark, sf001).collect()}
    assert rows and all(r["carries"] >= 5 for r in rows.values())
    for (rusher, season), r in rows.items():
        before = rows.get((rusher, season - 1))
        assert r["previous_shrunk_ryoe"] == (before["shrunk_ryoe"] if before else None)


def test_the_warehouse_build_stores_keyed_plays_and_team_history(spark, sf001):
    sizes = {r["table_name"]: r["rows"] for r in quality_jobs.build_warehouse(spark, sf001).collect()}
    plays, history = (sinks.read_published(spark, t) for t in ("clean_plays", "team_history"))
    assert plays.select("play_key").distinct().count() == sizes["clean_plays"] == sizes["fct_play"]
    assert history.count() == sizes["team_history"] > 0


def test_passers_are_ranked_by_the_mean_of_their_scored_passes(spark, sf001):
    passes = defaultdict(list)
    for r in modeling.completion_over_expected(spark, sf001).where("passer is not null").collect():
        passes[r["season"], r["passer"]].append(r["cpoe"])
    ranked = modeling.cpoe_leaderboard(spark, sf001, min_n=2, n=1000).collect()
    whole = [r for r in ranked if r["attempts"] == len(passes[r["season"], r["passer"]])]
    assert whole
    for r in whole:
        assert math.isclose(r["mean_cpoe"], sum(passes[r["season"], r["passer"]]) / r["attempts"], abs_tol=1e-9)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_whole_plays_are_shuffled_once(spark):
    plays = feed(spark, "plays", [play(1, 1, "A", "B"), play(1, 1, "A", "B"), play(1, 1, "A", "B", EPA=0.7)])
    clean = conform.clean_plays_full(plays)
    assert clean.count() == 2 == clean.select("play_key").distinct().count()
    assert _plan(clean).count("Exchange hashpartitioning") == 1


def _plays_and_ratings(spark, folder) -> str:
    """Two teams' rushes and the tables that the play feed needs."""
    rushes = [play(1, i, "A", "B", down=1 + i % 4, distance=i % 7, yards_to_goal=10 + i * i % 80, pos_score_diff_start=i % 5,
                   yards_gained=i * 3 % 11) for i in range(40)]
    feed(spark, "plays", rushes).write.parquet(f"{folder}/plays.parquet")
    feed(spark, "team_seasons", [{"school": "A", "classification": "fbs"}]).write.parquet(f"{folder}/team_seasons.parquet")
    feed(spark, "sp_ratings", [{"year": 2024, "team": "B", "rating": 3.0}]).write.parquet(f"{folder}/sp_ratings.parquet")
    return str(folder)


def test_the_rushing_fit_makes_no_play_keys(spark, tmp_path):
    variables = modeling.ryoe_variables(Warehouse(spark, _plays_and_ratings(spark, tmp_path)))
    assert variables.count() == 40
    assert variables.columns == ["yards_gained", *modeling.RYOE_FEATURES]
    assert "row_number" not in _plan(variables)


def test_tables_derive_from_the_stored_plays(spark, tmp_path):
    wh = Warehouse(spark, _plays_and_ratings(spark, tmp_path)).with_stored_plays()
    assert wh.clean.count() == 40
    assert not [f for f in wh.clean.inputFiles() + wh.plays_feed.inputFiles() if "/plays.parquet/" in f]
