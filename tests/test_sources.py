"""Sources: stored pages, schedule payloads, CSV landing and write-once partitions."""

from __future__ import annotations

import csv
import gzip
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.builders import T0, feed, game, play
from yardline.plans import sources_jobs
from yardline.sources import feeds, landing, pages, schedule

# A made-up ranking page for the test: a player table first, then the rank
# table with a footnote, a tie mark, an unranked school and a note row.
PAGE = ("<html><body><table><tr><th>Player</th><th>Team</th></tr><tr><td>X</td><td>Alpha</td></tr></table>"
        "<table class='wikitable'><tr><th>Rank</th><th>School</th><th>247Sports</th><th>Rivals</th><th>On3</th></tr>"
        "<tr><td>1</td><td><a href='/t'>Alpha[a]</a></td><td>3 (tie)</td><td>2</td><td>&mdash;</td></tr>"
        "<tr><td>2</td><td> Beta </td><td>NR</td><td>1</td><td>1</td></tr>"
        "<tr><td>3</td><td>Alpha</td><td>9</td><td>9</td><td>9</td></tr>"
        "<tr><td></td><td>Note: as of signing day</td><td></td><td></td><td></td></tr></table></body></html>")


def test_rank_table_extraction(spark):
    df = spark.createDataFrame([(1, 2024, "u", T0, PAGE), (2, 2020, "v", T0, "<html>none</html>")],
                               feeds.FEED_DDL["recruiting_pages"])
    rows = [tuple(r) for r in pages.extract_rank_table(df).collect()]
    assert rows == [(1, 2024, "Alpha", 3, 2, None)]
    assert [r["page_id"] for r in pages.pages_without_rank_table(df).collect()] == [2]


def test_schedule_payload_absent_keys_and_duplicates(spark):
    # Made-up payloads: the second omits neutralSite and carries an extra key.
    p1 = '[{"id": 5, "week": 1, "startDate": "2026-09-01", "homeTeam": "A", "awayTeam": "B", "neutralSite": true}]'
    p2 = '[{"id": 5, "week": 1, "startDate": "2026-09-02", "homeTeam": "A", "awayTeam": "TBD", "venue": "V"}]'
    df = spark.createDataFrame([(1, 2026, T0, p1), (2, 2026, T0.replace(hour=13), p2)], feeds.FEED_DDL["schedule_payloads"])
    rows = sorted(tuple(r) for r in schedule.schedule_from_json(df).collect())
    assert rows == [(1, 5, 2026, 1, "2026-09-01", True, "A", "B"), (2, 5, 2026, 1, "2026-09-02", None, "A", "TBD")]
    assert [r["payload_id"] for r in schedule.latest_schedule(df).collect()] == [2]


def test_csv_by_name_aligns_layouts_and_keeps_long_ids(spark):
    d = tempfile.mkdtemp(prefix="yardline-csv-")
    a = os.path.join(d, "games__2023.csv")
    b = os.path.join(d, "games__2024.csv.gz")
    with open(a, "w") as f:
        f.write("id,season,home_team\n401520000000000001,2023,A\n")
    with gzip.open(b, "wt") as f:
        f.write("home_team,extra,id,season\nB,zzz,401520000000000002,2024\n")
    df = feeds.scan_csv_by_name(spark, [a, b], "id bigint, season int, home_team string, away_team string")
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [(401520000000000001, 2023, "A", None), (401520000000000002, 2024, "B", None)]


def test_csv_text_comes_back_unchanged(spark, tmp_path):
    """Made-up names with quotes, commas, line breaks, outer blanks and accents; the files differ in columns and order."""
    names = ['O"Neil, "J"', "two\nlines", "cr\r\nlf\rcr", "  blanks ", "É\\n", '"', "\\", "NULL", "#x", None, ""]
    rows = [(i, n, 0.1 * i) for i, n in enumerate(names)]
    for folder, season, columns in (("a", 2023, ["id_play", "pos_team", "EPA"]), ("b.gz", 2024, ["pos_team", "id_play"])):
        with (gzip.open if folder.endswith("gz") else open)(f"{tmp_path}/{folder}", "wt", newline="", encoding="utf-8") as f:
            out = csv.writer(f, lineterminator="\n")
            out.writerow([*columns, "feed_season"])
            for r in rows:
                out.writerow([dict(zip(["id_play", "pos_team", "EPA"], r, strict=True))[c] for c in columns] + [season])
    landed = sources_jobs.land_csv_plays(spark, [f"{tmp_path}/a", f"{tmp_path}/b.gz"])
    assert landed.columns == [c.split()[0] for c in feeds.FEED_DDL["plays"].split(", ")]
    found = sorted(map(tuple, landed.select("feed_season", "id_play", "pos_team", "EPA").collect()))
    assert found == [(s, i, n or None, e if s == 2023 else None) for s in (2023, 2024) for i, n, e in rows]
    with pytest.raises(ValueError, match="no input files"):
        sources_jobs.land_csv_plays(spark, [])


@pytest.mark.parametrize(("end", "name", "shared"), [
    ("\n", 'O"Neil, J', True), ("\r\n", 'O"Neil, J', True), ("\n", "two\nlines", False), ("\n", "a\rb", False),
    ("\r\n", "two\nlines", False), ("\n", '"\n"', False)])
def test_tasks_share_a_large_csv_file(spark, tmp_path, end, name, shared):
    """Made-up names; only text with a line break keeps a file in one task."""
    rows = [(i, name if i == 700 else f"  team {i}") for i in range(1000)]
    with open(f"{tmp_path}/a.csv", "w", newline="") as f:
        csv.writer(f, lineterminator=end).writerows([("id", "home_team"), *rows])
    part = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(part)
    spark.conf.set(part, "2000")
    try:
        df = feeds.scan_csv_by_name(spark, [f"{tmp_path}/a.csv"], "id bigint, home_team string")
        assert sorted(map(tuple, df.collect())) == rows
        assert (df.rdd.getNumPartitions() > 1) == shared
    finally:
        spark.conf.set(part, before)


def test_a_later_delivery_replaces_the_games_it_holds(spark, tmp_path):
    """Three made-up deliveries: the second corrects game 1, the third, of another season, repeats game 2."""
    def delivery(season, pull, day, *plays):
        return [play(g, n, "A", "B", EPA=e, feed_season=season, feed_pull_id=pull, feed_fetched_at=T0.replace(day=day))
                for g, n, e in plays]

    first = delivery(2023, "a", 1, (1, 1, 1.0), (1, 2, 1.0), (1, 2, 1.0), (2, 1, None))
    second, third = delivery(2023, "b", 3, (1, 1, 0.25)), delivery(2024, "a", 2, (2, 1, 2.0), (3, 1, 4.0))
    no_game = [play(1, 9, "A", "B", EPA=9.0) | {"game_id": None}]
    expected = [(1, 2023, "b", 2, 1, 0.25), (2, 2024, "a", 2, 1, 2.0), (3, 2024, "a", 1, 1, 4.0)]
    for run, steps in enumerate(([first, second, third, third, first], [third + second + first + no_game])):
        for rows in steps:
            found = sources_jobs.apply_play_deliveries(feed(spark, "plays", rows), f"{tmp_path}/{run}")
        assert sorted(map(tuple, found.collect())) == expected


def test_write_once_partitions_add_nothing_on_rerun(spark):
    g = feed(spark, "games", [game(1, 2023, 1, "A", "B", 1, 0), game(2, 2024, 1, "A", "B", 1, 0),
                              game(3, 2024, 2, "A", "B", 1, 0)])
    target = tempfile.mkdtemp(prefix="yardline-part-") + "/games"
    first = landing.append_seasons(g, target, 1)
    second = landing.append_seasons(g, target, 2)
    assert first == [(2023, 1, 1), (2024, 1, 2)] and second == [(2023, 2, 0), (2024, 2, 0)]
    assert spark.read.parquet(target).count() == 3


def test_land_bronze_counts_and_empty_feed_fails(spark):
    g = feed(spark, "games", [game(1, 2023, 1, "A", "B", 1, 0), game(2, 2024, 1, "A", "B", 1, 0)])
    target = tempfile.mkdtemp(prefix="yardline-bronze-")
    got = sorted(tuple(r) for r in landing.land_bronze({"games": g}, target).collect())
    assert got == [("games", 2023, 1), ("games", 2024, 1)]
    with pytest.raises(landing.EmptyFeedError):
        landing.land_bronze({"games": g, "plays": feed(spark, "plays", [])}, tempfile.mkdtemp(prefix="yardline-bronze-"))


def test_declared_schema_reads_missing_columns_as_null(spark):
    d = tempfile.mkdtemp(prefix="yardline-pq-")
    spark.createDataFrame([(1, 2024)], "page_id bigint, season int").write.parquet(f"{d}/recruiting_pages.parquet")
    df = feeds.read_feed(spark, d, "recruiting_pages")
    assert df.columns == ["page_id", "season", "url", "fetched_at", "html"]
    assert df.filter(F.col("html").isNull()).count() == 1


def test_streaming_landing_takes_each_file_once(spark):
    from yardline.streaming import land_incrementally
    src = tempfile.mkdtemp(prefix="yardline-src-")
    out = tempfile.mkdtemp(prefix="yardline-out-")
    ddl = "id bigint, season int, feed_season int"
    spark.createDataFrame([(1, 2023, 2023), (2, 2023, 2023)], ddl).coalesce(1).write.parquet(f"{src}/a")
    args = (spark, src, "*.parquet", ddl, f"{out}/t", f"{out}/cp")
    assert land_incrementally(*args, recursive=True) == 2
    assert land_incrementally(*args, recursive=True) == 0
    spark.createDataFrame([(3, 2024, 2024)], ddl).coalesce(1).write.parquet(f"{src}/b")
    assert land_incrementally(*args, recursive=True) == 1
    assert sorted(r["id"] for r in spark.read.parquet(f"{out}/t").collect()) == [1, 2, 3]
