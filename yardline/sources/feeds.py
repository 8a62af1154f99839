"""Declared schemas of the raw feeds and readers that apply them.

Every feed carries three lineage columns: ``feed_season`` (the season file
the row came from), ``feed_pull_id`` and ``feed_fetched_at``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LINEAGE = "feed_season int, feed_pull_id string, feed_fetched_at timestamp_ntz"

# Declared column lists of each feed, in delivery order.
FEED_DDL = {
    "plays": (
        "id_play bigint, game_id bigint, year int, week int, season_type string, "
        "game_play_number int, pos_team string, def_pos_team string, home string, away string, "
        "neutral_site boolean, conference_game boolean, pos_team_score int, def_pos_team_score int, "
        "pos_score_diff_start int, half int, period int, clock_minutes int, clock_seconds int, "
        "TimeSecsRem int, down int, distance int, yards_to_goal int, yards_gained int, "
        "play_type string, Goal_To_Go boolean, EPA double, ep_before double, ep_after double, "
        "success int, wp_before double, wp_after double, rush int, rush_td int, pass int, "
        "pass_td int, completion int, pass_attempt int, target int, sack int, td_play int, "
        "touchdown int, fg_made int, rusher_player_name string, yds_rushed int, "
        "passer_player_name string, receiver_player_name string, yds_receiving int, " + LINEAGE
    ),
    "games": (
        "id bigint, season int, week int, season_type string, start_date timestamp_ntz, "
        "start_time_tbd boolean, completed boolean, neutral_site boolean, conference_game boolean, "
        "attendance int, venue_id int, venue string, home_id bigint, home_team string, "
        "home_conference string, home_division string, home_points int, home_post_win_prob double, "
        "home_pregame_elo int, home_postgame_elo int, away_id bigint, away_team string, "
        "away_conference string, away_division string, away_points int, away_post_win_prob double, "
        "away_pregame_elo int, away_postgame_elo int, excitement_index double, " + LINEAGE
    ),
    "betting_lines": (
        "game_id bigint, season int, season_type string, week int, start_date timestamp_ntz, "
        "home_team_id bigint, home_team string, home_conference string, home_score int, "
        "away_team_id bigint, away_team string, away_conference string, away_score int, "
        "provider string, spread double, formatted_spread string, spread_open double, "
        "over_under double, over_under_open double, home_moneyline int, away_moneyline int, " + LINEAGE
    ),
    "sp_ratings": (
        "year int, team string, conference string, rating double, ranking int, "
        "second_order_wins double, sos double, offense_ranking int, offense_rating double, "
        "offense_success double, offense_explosiveness double, offense_rushing double, "
        "offense_passing double, offense_standard_downs double, offense_passing_downs double, "
        "offense_run_rate double, offense_pace double, defense_ranking int, defense_rating double, "
        "defense_success double, defense_explosiveness double, defense_rushing double, "
        "defense_passing double, defense_havoc_total double, special_teams_rating double, " + LINEAGE
    ),
    "team_seasons": (
        "team_id bigint, school string, mascot string, abbreviation string, conference string, "
        "division string, classification string, color string, alt_color string, logo string, "
        "venue_id int, venue_name string, city string, state string, capacity int, "
        "latitude double, longitude double, elevation double, dome boolean, grass boolean, " + LINEAGE
    ),
    "calendar_weeks": (
        "season int, week int, season_type string, first_game_start timestamp_ntz, "
        "last_game_start timestamp_ntz, " + LINEAGE
    ),
    "recruiting_pages": "page_id bigint, season int, url string, fetched_at timestamp_ntz, html string",
    "player_stats": "season int, team string, category string, player string, stat_type string, stat string",
    "schedule_payloads": "payload_id bigint, season int, fetched_at timestamp_ntz, payload string",
    "ingest_log": (
        "table_name string, season int, rows bigint, source string, pull_id string, "
        "fetched_at timestamp_ntz"
    ),
}

# Declared schemas as DDL strings; Spark parses them when a reader uses them.
FEED_SCHEMAS: dict[str, str] = dict(FEED_DDL)

# The six season feeds landed as bronze tables.
SEASON_FEEDS = ("plays", "games", "betting_lines", "sp_ratings", "team_seasons", "calendar_weeks")


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored feed from ``data_dir/<name>.parquet`` with its declared schema.

    Columns are matched by name; a declared column the files lack reads as NULL.
    """
    schema = FEED_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {n: read_feed(spark, data_dir, n) for n in names}


# Quoted text may hold line breaks, and a doubled quote stands for one.
CSV_OPTIONS = {"header": True, "multiLine": True, "escape": '"'}


def csv_layouts(spark: SparkSession, paths: Iterable[str]) -> dict[tuple[str, ...], list[str]]:
    """Group CSV files by their header row, so each layout is read with its own order."""
    groups: dict[tuple[str, ...], list[str]] = {}
    for p in paths:
        cols = tuple(spark.read.options(**CSV_OPTIONS).csv(p).columns)
        groups.setdefault(cols, []).append(p)
    return groups


# Fields in quotes, or without any quote, between commas.
CSV_RECORD = r'\A{0}(?:,{0})*+\r?\z'.format(r'(?:"(?:[^"\r]++|"")*+"|[^",\r]*+)')


def every_line_is_a_record(spark: SparkSession, path: str) -> bool:
    """Whether Spark can cut a CSV file into parts, and each of its lines is a whole record.

    Lines must also end alike, as a carriage return may be part of the text.
    """
    lines = spark.read.text(path, lineSep="\n")
    if lines.rdd.getNumPartitions() <= len(lines.inputFiles()):
        return False  # small or compressed
    line = F.col("value")
    returns = line.endswith("\r")
    whole, least, most = lines.agg(F.min(line.rlike(CSV_RECORD)), F.min(returns), F.max(returns)).first()
    return whole and least == most


def scan_csv_by_name(spark: SparkSession, paths: Iterable[str], schema: StructType | str,
                     overrides: dict[str, str] | None = None) -> DataFrame:
    """Read plain or gzip CSV files whose column sets or orders differ.

    Each header layout is read with the declared types of its own columns, in
    file order, so nothing is matched by position across layouts; the parts are
    then aligned by name and absent columns are NULL. 64-bit ids are parsed
    straight into ``bigint`` and never pass through a double. Empty fields are
    NULL, quoted or not; other text is kept as it is, line breaks and outer
    blanks included. ``overrides`` replaces the declared type of a column.

    Several tasks share a large file if none of its text has a line break. One
    task reads any other file, and any compressed one, from start to end.
    """
    overrides = overrides or {}
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    declared = {f.name: f.dataType.simpleString() for f in schema.fields}
    declared.update(overrides)
    parts = []
    for cols, files in csv_layouts(spark, paths).items():
        ddl = ", ".join(f"`{c}` {declared.get(c, 'string')}" for c in cols)
        # The only field of a line may be blank, and Spark skips blank lines when it reads line by line.
        shared = [p for p in files if len(cols) > 1 and every_line_is_a_record(spark, p)]
        for group, multiline in ((shared, False), ([p for p in files if p not in shared], True)):
            if group:
                options = CSV_OPTIONS | {"multiLine": multiline, "mode": "FAILFAST"}
                parts.append(spark.read.options(**options).schema(ddl).csv(group))
    if not parts:
        raise ValueError("no input files")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)

    def column(name: str) -> Column:
        if name not in out.columns:
            return F.lit(None)
        c = F.col(f"`{name}`")
        return F.nullif(c, F.lit("")) if declared[name] == "string" else c

    return out.select(*[column(f.name).cast(declared[f.name]).alias(f.name) for f in schema.fields])
