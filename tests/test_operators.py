"""Operators on small inputs with known answers, odd rows included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.builders import T0, feed, game, play
from yardline.functions.columns import garbage_time, normal_cdf
from yardline.operators import aggregates, conform, dimensions, facts, features, ranking


def test_garbage_time_limits(spark):
    cases = [(2, 38, False), (2, -39, True), (3, 29, True), (4, 22, False), (5, 50, False), (4, None, False)]
    df = spark.createDataFrame([(p, g) for p, g, _ in cases], "period int, pos_score_diff_start int")
    got = [r[0] for r in df.select(garbage_time()).collect()]
    assert got == [e for _, _, e in cases]


def test_settled_games_tie_and_unfinished(spark):
    g = feed(spark, "games", [game(1, 2024, 1, "A", "B", 21, 21), game(2, 2024, 1, "A", "C", None, None, completed=False),
                              game(3, 2024, 2, "A", "C", 10, 3)])
    s = {r["game_id"]: r for r in conform.settled_games(g).collect()}
    assert set(s) == {1, 3}
    assert s[1]["home_won"] is None and s[3]["home_won"] is True
    sides = conform.team_game_sides(g).filter("game_id = 1").collect()
    assert [r["won"] for r in sides] == [False, False]
    assert sum(r["margin"] for r in conform.team_game_sides(g).collect() if r["game_id"] == 3) == 0


def test_neutral_site_has_no_home_side(spark):
    g = feed(spark, "games", [game(1, 2024, 1, "A", "B", 7, 3, neutral=True)])
    assert {r["is_home"] for r in conform.team_game_sides(g).collect()} == {None}


def test_repeated_plays_and_penalty_keys_are_distinct_and_order_free(spark):
    rows = [play(1, 5, "A", "B"), play(1, 5, "A", "B"), play(1, 5, "A", "B", play_type="Penalty", yards_gained=-5)]
    df = feed(spark, "plays", rows)
    keys = conform.clean_plays(df).select("play_key").collect()
    assert len(keys) == 2 and len({k[0] for k in keys}) == 2
    rev = feed(spark, "plays", list(reversed(rows))).repartition(3)
    assert sorted(k[0] for k in keys) == sorted(k[0] for k in conform.clean_plays(rev).select("play_key").collect())


def test_rows_differing_only_by_pull_stay(spark):
    rows = [play(1, 1, "A", "B"), play(1, 1, "A", "B", feed_pull_id="2024-b")]
    assert conform.clean_plays(feed(spark, "plays", rows)).count() == 2


def test_consensus_median_counts_null_spreads(spark):
    lines = feed(spark, "betting_lines", [
        dict(game_id=1, season=2024, week=1, provider=p, spread=s, feed_fetched_at=T0) for p, s in
        (("a", -3.0), ("b", -4.0), ("c", None))])
    r = conform.consensus_line(lines).first()
    assert r["spread"] == -3.5 and r["provider_count"] == 3


def test_success_rate_counts_null_as_failure(spark):
    rows = [play(1, 1, "A", "B", success=1), play(1, 2, "A", "B", success=0), play(1, 3, "A", "B", success=None)]
    eff = facts.side_efficiency(conform.clean_plays_light(feed(spark, "plays", rows)))
    a = eff.filter("team = 'A'").first()
    assert abs(a["off_success_rate"] - 1 / 3) < 1e-12 and a["def_plays"] == 0 and a["def_epa_per_play"] is None


def test_spread_cover_push_and_missing_line(spark):
    # Home favoured by 7 wins by 7: a push for both sides; the second game has no line.
    games = feed(spark, "games", [game(1, 2024, 1, "A", "B", 14, 7, 1, 2), game(2, 2024, 2, "A", "B", 3, 0, 1, 2)])
    lines = feed(spark, "betting_lines", [dict(game_id=1, season=2024, week=1, provider="x", spread=-7.0, feed_fetched_at=T0)])
    teams = feed(spark, "team_seasons", [dict(team_id=1, school="A", classification="fbs", feed_season=2024, feed_fetched_at=T0),
                                         dict(team_id=2, school="B", classification="fcs", feed_season=2024, feed_fetched_at=T0)])
    eff = facts.side_efficiency(conform.clean_plays_light(feed(spark, "plays", [play(1, 1, "A", "B")])))
    fact = facts.team_game_fact(games, lines, eff, conform.member_names(teams), dimensions.dim_team(teams))
    got = {(r["game_id"], r["team"]): r for r in fact.collect()}
    assert got[(1, "A")]["team_spread"] == -7.0 and got[(1, "A")]["covered"] is False
    assert got[(1, "B")]["team_spread"] == 7.0 and got[(1, "B")]["covered"] is False
    assert got[(2, "A")]["covered"] is None
    assert got[(1, "A")]["team_key"] != "-1" and got[(1, "B")]["team_key"] != "-1"


def test_membership_scope_keeps_member_games_only(spark):
    games = feed(spark, "games", [game(1, 2024, 1, "M", "X", 7, 3, 1, 2), game(2, 2024, 1, "X", "Y", 7, 3, 2, 3)])
    teams = feed(spark, "team_seasons", [dict(team_id=1, school="M", classification="fbs", feed_season=2024, feed_fetched_at=T0)])
    eff = facts.side_efficiency(conform.clean_plays_light(feed(spark, "plays", [play(1, 1, "M", "X")])))
    fact = facts.team_game_fact(games, feed(spark, "betting_lines", []), eff, conform.member_names(teams),
                                dimensions.dim_team(teams))
    rows = {(r["team"], r["team_key"]) for r in fact.collect()}
    assert {t for t, _ in rows} == {"M", "X"} and ("X", "-1") in rows


def _teams(spark, confs):
    return feed(spark, "team_seasons", [
        dict(team_id=7, school="T", conference=c, classification="fbs", feed_season=s,
             feed_fetched_at=dt.datetime(s, 8, 1)) for s, c in confs])


def test_history_versions_and_ranges(spark):
    t = _teams(spark, [(2021, "A"), (2022, "B"), (2023, "B"), (2024, "A")])
    h = sorted((r["valid_from"], r["valid_to"], r["is_current"]) for r in dimensions.team_history(t).collect())
    assert h == [(2021, 2021, False), (2022, 2023, False), (2024, None, True)]
    d = sorted((r["valid_from"], r["valid_to"]) for r in dimensions.dim_team(t).filter("team_id = 7").collect())
    assert d == [(2021, 2021), (2022, 2023), (2024, 9999)]
    assert dimensions.dim_team(t).filter("team_key = '-1'").count() == 1


def test_history_gap_reopens_and_merge_equals_history(spark):
    base = [(2021, "A"), (2023, "A")]
    other = [dict(team_id=8, school="U", conference="C", classification="fbs", feed_season=s,
                  feed_fetched_at=dt.datetime(s, 8, 1)) for s in (2021, 2022, 2023)]
    t = _teams(spark, base).unionByName(feed(spark, "team_seasons", other))
    h = sorted((r["team_id"], r["valid_from"], r["valid_to"]) for r in dimensions.team_history(t).collect())
    assert h == [(7, 2021, 2021), (7, 2023, None), (8, 2021, None)]
    earlier = dimensions.team_history(t.filter("feed_season < 2023"))
    batch = dimensions.season_batches(t).filter("season = 2023")
    merged = dimensions.team_history_merge(earlier, 2022, batch, 2023)
    rows = sorted((r["team_id"], r["valid_from"], r["valid_to"], r["is_current"]) for r in merged.collect())
    assert rows == sorted((r["team_id"], r["valid_from"], r["valid_to"], r["is_current"])
                          for r in dimensions.team_history(t).collect())
    again = dimensions.team_history_merge(merged, 2023, batch, 2023)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in merged.collect())


def test_entering_rolling_and_to_date_form(spark):
    vals = [1.0, 2.0, None, 4.0, 8.0]
    rows = [("T", 2024, w + 1, 100 + w, v, True) for w, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "team string, season int, week int, game_id bigint, net_epa double, won boolean")
    df = df.withColumn("off_epa_per_play", F.col("net_epa")).withColumn("def_epa_per_play", F.lit(0.0))
    got = sorted(features.entering_form(df).collect(), key=lambda r: r["week"])

    def near(a, b):
        return (a is None and b is None) or (a is not None and b is not None and abs(a - b) < 1e-12)

    for r, e, rl, td in zip(got, [None, 1, 1.5, 1.5, 7 / 3], [None, 1, 1.5, 1.5, 3], [1, 1.5, 1.5, 7 / 3, 3.75]):
        assert near(r["entering_net_epa"], e) and near(r["roll3_net_epa"], rl) and near(r["net_epa_to_date"], td)
    assert [r["games_entering"] for r in got] == [0, 1, 2, 3, 4]


def test_two_games_in_a_week_order_by_game_id(spark):
    df = spark.createDataFrame([("T", 2024, 3, 20, 5.0, True), ("T", 2024, 3, 10, 1.0, False)],
                               "team string, season int, week int, game_id bigint, net_epa double, won boolean")
    df = df.withColumn("off_epa_per_play", F.col("net_epa")).withColumn("def_epa_per_play", F.lit(0.0))
    got = {r["game_id"]: r["games_entering"] for r in features.entering_form(df).collect()}
    assert got == {10: 0, 20: 1}


def test_percentiles_and_competition_rank(spark):
    df = spark.createDataFrame([(1, "a", 10.0), (1, "b", 20.0), (1, "c", 20.0), (1, "d", 40.0), (1, "e", None)],
                               "season int, team string, v double")
    p = {r["team"]: r["pct"] for r in ranking.average_rank_percentile(df, ["season"], "v", "pct").collect()}
    assert p == {"a": 25.0, "b": 62.5, "c": 62.5, "d": 100.0, "e": None}
    r = {x["team"]: x["rank"] for x in ranking.competition_rank(df, ["season"], "v").collect()}
    assert r == {"a": 4, "b": 2, "c": 2, "d": 1, "e": None}


def test_within_rank_keeps_ties_at_the_cut(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([5.0, 4.0, 4.0, 3.0, 1.0])], "id int, v double")
    assert sorted(r["id"] for r in ranking.within_rank(df, "v", 2, ascending=False).collect()) == [0, 1, 2]
    assert sorted(r["id"] for r in ranking.within_rank(df, "v", 1, ascending=True).collect()) == [4]


def test_normal_cdf_against_erfc(spark):
    import math
    xs = [-40.0, -8.0, -3.3, -1.0, 0.0, 0.5, 1.96, 7.5, 38.0]
    got = [r[0] for r in spark.createDataFrame([(x,) for x in xs], "x double").select(normal_cdf("x")).collect()]
    for x, g in zip(xs, got):
        assert abs(g - 0.5 * math.erfc(-x / math.sqrt(2))) < 1e-13
    spreads = spark.createDataFrame([(0.0,), (-13.5,), (None,)], "s double")
    got = [r[0] for r in spreads.select(normal_cdf(-F.col("s") / 13.5)).collect()]
    assert got[0] == 0.5 and abs(got[1] - 0.841345) < 1e-6 and got[2] is None


def test_category_leaders_parse_and_ties(spark):
    rows = [(2024, "T", "rushing", "Bo", "YDS", "1,024"), (2024, "T", "rushing", "Al", "YDS", "1024"),
            (2024, "T", "rushing", "Al", "TD", "5"), (2024, "T", "rushing", "Cy", "YDS", "--"),
            (2024, "T", "rushing", "Bo", "YDS", "900")]
    stats = spark.createDataFrame(rows, "season int, team string, category string, player string, stat_type string, stat string")
    r = aggregates.category_leaders(stats, 2024).first()
    assert (r["leader"], r["yards"], r["touchdowns"]) == ("Al", 1024, 5)


def test_margin_series_in_week_order(spark):
    g = feed(spark, "games", [game(2, 2024, 2, "A", "B", 3, 10), game(1, 2024, 1, "A", "B", 14, 7)])
    r = aggregates.margin_series(g).filter("team = 'A'").first()
    assert r["margins"] == [7, -7] and r["games"] == 2


def test_head_to_head_rounding_and_favourite(spark):
    prof = spark.createDataFrame([("A", 10.0, 30.0, 20.0), ("B", 10.5, 20.0, 25.0)],
                                 "team string, sp_rating double, points_for_avg double, points_against_avg double")
    pairs = spark.createDataFrame([("A", "B")], "team_a string, team_b string")
    r = ranking.head_to_head(pairs, prof).first()
    assert r["pick_em"] and r["favourite"] == "B" and r["total"] == 48
    assert (r["score_a"], r["score_b"]) == (24, 24)
