"""Data-test jobs over the feeds and the built warehouse."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.operators import aggregates, audits, conform, dimensions, facts, features, quality, quarantine
from yardline.plans.context import Warehouse
from yardline.sources.feeds import SEASON_FEEDS
from yardline.sources.sinks import export_feed, publish_table
from yardline.sources.storage import materialize, new_output_dir

# Declared tests on the feeds.
NOT_NULL = {"games": ["id", "season", "home_id", "away_id"],
            "plays": ["game_id", "year", "game_play_number"],
            "betting_lines": ["game_id", "provider"],
            "sp_ratings": ["year", "team", "rating"],
            "team_seasons": ["team_id", "feed_season", "school"]}
UNIQUE = {"games": ["id"], "betting_lines": ["game_id", "provider"], "sp_ratings": ["year", "team"],
          "team_seasons": ["team_id", "feed_season"], "calendar_weeks": ["season", "week", "season_type"]}
ACCEPTED = {"games": {"season_type": ["regular", "postseason"]},
            "team_seasons": {"classification": ["fbs", "fcs", "ii", "iii"]},
            "plays": {"success": [0, 1], "down": [1, 2, 3, 4]}}
RANGES = {"games": {"season": (2023, 2025), "home_points": (0, None)},
          "plays": {"year": (2023, 2025), "yards_to_goal": (0, 100)},
          "sp_ratings": {"year": (2023, 2025)}}
RELATIONSHIPS = [("plays", "game_id", "games", "id"), ("betting_lines", "game_id", "games", "id"),
                 ("games", "home_id", "team_seasons", "team_id"), ("games", "away_id", "team_seasons", "team_id")]
ROW_COUNTS = {"plays": (1, 10**12), "games": (1, 10**9)}


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the declared not-null columns."""
    wh = Warehouse.of(spark, data_dir)
    return quality.union_all([quality.check_not_null(wh.feed(t), t, cols) for t, cols in NOT_NULL.items()])


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated values of declared keys."""
    wh = Warehouse.of(spark, data_dir)
    return quality.union_all([quality.check_unique(wh.feed(t), t, k) for t, k in UNIQUE.items()])


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside the declared lists."""
    wh = Warehouse.of(spark, data_dir)
    return quality.union_all([quality.check_accepted_values(wh.feed(t), t, tests) for t, tests in ACCEPTED.items()])


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside the declared bounds."""
    wh = Warehouse.of(spark, data_dir)
    return quality.union_all([quality.check_range(wh.feed(t), t, tests) for t, tests in RANGES.items()])


def check_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foreign keys without a parent row."""
    wh = Warehouse.of(spark, data_dir)
    return quality.union_all([quality.check_relationship(wh.feed(c), c, col, wh.feed(p), key)
                              for c, col, p, key in RELATIONSHIPS])


def check_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table sizes within declared bounds."""
    wh = Warehouse.of(spark, data_dir)
    return quality.union_all([quality.check_row_count(wh.feed(t), t, lo, hi) for t, (lo, hi) in ROW_COUNTS.items()])


FRESHNESS_FEEDS = ("games", "plays", "betting_lines", "sp_ratings", "team_seasons", "calendar_weeks")


def check_freshness(spark: SparkSession, data_dir: str, as_of: datetime | None = None,
                    warn: int = 30, error: int = 120) -> DataFrame:
    """Age in days of each feed's newest load at ``as_of`` (UTC; the time of the run by default)."""
    wh = Warehouse.of(spark, data_dir)
    as_of = as_of or datetime.now(timezone.utc).replace(tzinfo=None)
    return quality.union_all([quality.check_freshness(wh.feed(t), t, as_of, warn=warn, error=error)
                              for t in FRESHNESS_FEEDS])


FEED_CHECKS = (check_not_null, check_unique, check_accepted_values, check_range, check_relationship, check_row_count)


def check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of feed tests by status, with the failed total."""
    results = quality.union_all([f(spark, data_dir) for f in FEED_CHECKS])
    return quality.check_report(results)


def _layers(wh: Warehouse) -> dict[str, tuple[str, DataFrame]]:
    t = {name: ("bronze", wh.feed(name)) for name in SEASON_FEEDS}
    t.update({
        "settled_games": ("silver", conform.settled_games(wh.games)),
        "clean_plays": ("silver", wh.clean),
        "consensus_line": ("silver", wh.consensus),
        "conform_ratings": ("silver", wh.ratings),
        "dim_team": ("gold", wh.dim_team),
        "dim_game": ("gold", dimensions.dim_game(wh.games, wh.lines)),
        "dim_calendar": ("gold", dimensions.dim_calendar(wh.calendar, wh.games)),
        "fct_team_game": ("gold", facts.team_game_fact(wh.games, wh.lines, wh.efficiency, wh.members, wh.dim_team)),
        "fct_play": ("gold", facts.play_fact(wh.clean_keyed, wh.games)),
    })
    return t


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per warehouse table, then tables and rows per layer and in total."""
    return quality.layer_counts(spark, _layers(Warehouse.of(spark, data_dir)))


# Declared tests on the stored warehouse tables: the key of each, columns that
# are never NULL where a table has them, parents and bounds.
TABLE_KEYS = {"settled_games": ["game_id"], "team_game_sides": ["game_id", "team_id"], "clean_plays": ["play_key"],
              "consensus_line": ["game_id"], "conform_ratings": ["season", "team"], "dim_team": ["team_id", "valid_from"],
              "dim_calendar": ["season", "week", "season_type"], "dim_game": ["game_id"],
              "fct_team_game": ["game_id", "team_id"], "fct_play": ["play_key"], "mart_team_efficiency": ["game_id", "team"],
              "player_rushing": ["rusher", "season", "team"]}
TABLE_FILLED = ("season", "points_for", "sp_rating", "yards_per_carry")
TABLE_PARENTS = [("fct_team_game", "game_id", "dim_game", "game_id"), ("fct_team_game", "team_key", "dim_team", "team_key")]
TABLE_RANGES = {"settled_games": {"total": (0, 200)}, "consensus_line": {"provider_count": (1, None)},
                "player_rushing": {"rush_attempts": (1, None)}}


def warehouse_tests(tables: dict[str, DataFrame]) -> DataFrame:
    """Declared tests of the built warehouse tables."""
    checks = []
    for name, key in TABLE_KEYS.items():
        checks += [quality.check_unique(tables[name], name, key), quality.check_key_filled(tables[name], name, key)]
        if filled := [c for c in TABLE_FILLED if c in tables[name].columns]:
            checks.append(quality.check_not_null(tables[name], name, filled))
    checks += [quality.check_relationship(tables[t], t, c, tables[p], k) for t, c, p, k in TABLE_PARENTS]
    return quality.union_all(checks + [quality.check_range(tables[t], t, tests) for t, tests in TABLE_RANGES.items()])


def stored_warehouse(spark: SparkSession, data_dir: str) -> dict[str, tuple[str, DataFrame]]:
    """Build and store every silver and gold table: name to (layer, stored table).

    Each step reads what earlier steps stored, so plays are deduplicated and
    keyed once and their efficiency is summed once.
    """
    wh = Warehouse(spark, data_dir)
    wh.clean = wh.clean_keyed = publish_table(wh.clean_keyed, "keyed_plays")
    wh.ratings = publish_table(wh.ratings, "conform_ratings")
    wh.consensus = publish_table(wh.consensus, "consensus_line")
    wh.dim_team = publish_table(wh.dim_team, "dim_team")
    wh.efficiency = publish_table(wh.efficiency, "side_efficiency")
    silver = {"settled_games": conform.settled_games(wh.games), "team_game_sides": conform.team_game_sides_view(wh.games),
              "clean_plays": conform.clean_plays_view(wh.clean_keyed), "team_history": dimensions.team_history(wh.team_seasons)}
    gold = {"dim_game": dimensions.dim_game(wh.games, wh.lines), "dim_calendar": dimensions.dim_calendar(wh.calendar, wh.games),
            "fct_team_game": facts.team_game_fact(wh.games, wh.lines, wh.efficiency, wh.members, wh.dim_team),
            "fct_play": facts.play_fact(wh.clean_keyed, wh.games), "mart_team_efficiency": features.mart_view(wh.mart),
            "player_rushing": aggregates.player_rushing(wh.clean, wh.members)}
    stored = {"conform_ratings": ("silver", wh.ratings), "consensus_line": ("silver", wh.consensus),
              "dim_team": ("gold", wh.dim_team), "side_efficiency": ("gold", wh.efficiency)}
    for layer, tables in (("silver", silver), ("gold", gold)):
        stored |= {name: (layer, publish_table(df, name)) for name, df in tables.items()}
    return stored


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage, clean, snapshot, build dimensions, facts and marts, write them,
    then run the warehouse tests (stopping on failure). Returns one row per
    table with its layer and size, the raw feeds included."""
    built = stored_warehouse(spark, data_dir)
    quality.raise_on_failure(warehouse_tests({name: df for name, (_, df) in built.items()}))
    feeds = {name: ("bronze", Warehouse.of(spark, data_dir).feed(name)) for name in SEASON_FEEDS}
    return quality.layer_counts(spark, feeds | built).filter(F.col("level") == "table").drop("level", "tables")


def run_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the feeds and the warehouse tables stored from them.

    All results are written; then a failed test of a warehouse table stops the
    run. Feeds may be dirty, as the build cleans them.
    """
    built = {name: df for name, (_, df) in stored_warehouse(spark, data_dir).items()}
    scoped = [quality.union_all([f(spark, data_dir) for f in FEED_CHECKS]).select(F.lit("feed").alias("scope"), "*"),
              warehouse_tests(built).select(F.lit("warehouse").alias("scope"), "*")]
    return quality.raise_on_failure(quality.union_all(scoped), "warehouse")


# Keys of the feeds whose rows are sorted out before the build. A play has no key: the whole row counts.
QUARANTINE_KEYS = {"games": ["id"], "betting_lines": ["game_id", "provider"], "sp_ratings": ["year", "team"],
                   "team_seasons": ["team_id", "feed_season"], "plays": []}
PLAY_FILLED = ["game_id", "year", "game_play_number"]


def quarantine_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give every raw row a reason and store it with the accepted or the quarantined rows of its feed.

    The tables are published as accepted_<feed> and quarantined_<feed>.
    Returns the rows per feed and reason, counted in the stored tables.
    """
    wh = Warehouse.of(spark, data_dir)
    counts = []
    for name, key in QUARANTINE_KEYS.items():
        games = wh.games.select("id") if name in ("plays", "betting_lines") else None
        rows = materialize(quarantine.with_reason(wh.feed(name), key, PLAY_FILLED if name == "plays" else [], games))
        accepted = F.col("reason") == quarantine.ACCEPTED
        for kind, part in (("accepted", rows.filter(accepted)), ("quarantined", rows.filter(~accepted))):
            counts.append(publish_table(part, f"{kind}_{name}").groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
                          .select(F.lit(name).alias("table_name"), "reason", "rows"))
    return quality.union_all(counts)


def line_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far betting lines miss the results, per season, bookmaker and kind of line."""
    wh = Warehouse.of(spark, data_dir)
    return audits.line_errors(wh.lines, wh.games)


def player_yards_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's yards in the plays beside the served season statistics."""
    wh = Warehouse.of(spark, data_dir)
    return audits.player_yards(conform.clean_plays_light(wh.plays, audits.YARD_COLUMNS), wh.feed("player_stats"))


def export_model_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the eight model feeds as CSV (header, NULL empty, flags 0/1);
    one row per feed with its size and location."""
    from yardline.plans.modeling import recruiting_production
    wh = Warehouse(spark, data_dir).with_stored_plays()
    feeds = {
        "plays_model": wh.plays_feed,
        "player_rushing": aggregates.player_rushing(wh.clean, wh.members),
        "team_game_passing": wh.passing,
        "game_model": wh.game_feed,
        "team_profile": wh.style_profile,
        "ep_surface": aggregates.expected_points_surface(wh.clean),
        "recruiting_production": recruiting_production(spark, wh),
        "game_priors": wh.priors,
    }
    rows = []
    root = new_output_dir(spark, "model_feeds")
    for name, df in feeds.items():
        stored = publish_table(df, f"feed_{name}")
        path = export_feed(stored, f"{root}/{name}")
        rows.append((name, stored.count(), path))
    return spark.createDataFrame(rows, "feed string, rows bigint, path string")
