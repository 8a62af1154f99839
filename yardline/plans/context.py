"""Shared building blocks of the jobs: the feeds and the derived tables most jobs need."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.operators import aggregates, conform, dimensions, facts, features
from yardline.sources.feeds import read_feed
from yardline.sources.storage import materialize, store_columns


class Warehouse:
    """Lazy views of one data folder; every property is a DataFrame plan.

    Properties are built once per instance, so a job that uses a table twice
    shares one plan (and Spark reuses identical exchanges within a query).
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._stored: set[str] = set()

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str | Warehouse) -> Warehouse:
        """The tables of a folder. Jobs that call other jobs pass their own instance instead, to share its tables."""
        return data_dir if isinstance(data_dir, cls) else cls(spark, data_dir)

    def stored(self, *names: str) -> Warehouse:
        """Write the named tables once and read them from there, for jobs that use them several times."""
        for name in set(names) - self._stored:
            setattr(self, name, materialize(getattr(self, name)))
        self._stored.update(names)
        return self

    def with_stored_plays(self) -> Warehouse:
        """Deduplicate and key the plays once, and derive every other table from the result."""
        if "clean_keyed" not in self._stored:
            self.clean = self.clean_keyed = store_columns(self.clean_keyed)
            self._stored.add("clean_keyed")
        return self

    def feed(self, name: str) -> DataFrame:
        return read_feed(self.spark, self.data_dir, name)

    # Raw feeds.
    @cached_property
    def plays(self) -> DataFrame:
        return self.feed("plays")

    @cached_property
    def games(self) -> DataFrame:
        return self.feed("games")

    @cached_property
    def lines(self) -> DataFrame:
        return self.feed("betting_lines")

    @cached_property
    def ratings_raw(self) -> DataFrame:
        return self.feed("sp_ratings")

    @cached_property
    def team_seasons(self) -> DataFrame:
        return self.feed("team_seasons")

    @cached_property
    def calendar(self) -> DataFrame:
        return self.feed("calendar_weeks")

    # Silver.
    @cached_property
    def clean(self) -> DataFrame:
        """Deduplicated plays with the garbage flag (no row key)."""
        return conform.clean_plays_light(self.plays)

    @cached_property
    def clean_keyed(self) -> DataFrame:
        """Deduplicated plays with every column, the row key and the garbage flag."""
        return conform.clean_plays_full(self.plays)

    @cached_property
    def ratings(self) -> DataFrame:
        return conform.conform_ratings(self.ratings_raw)

    @cached_property
    def members(self) -> DataFrame:
        return conform.member_names(self.team_seasons)

    @cached_property
    def consensus(self) -> DataFrame:
        return conform.consensus_line(self.lines)

    # Gold.
    @cached_property
    def efficiency(self) -> DataFrame:
        return facts.side_efficiency(self.clean)

    @cached_property
    def dim_team(self) -> DataFrame:
        return dimensions.dim_team(self.team_seasons)

    @cached_property
    def member_sides(self) -> DataFrame:
        return features.member_sides(self.games, self.efficiency, self.members)

    @cached_property
    def mart(self) -> DataFrame:
        return features.team_efficiency_mart(self.member_sides, self.ratings)

    @cached_property
    def game_feed(self) -> DataFrame:
        return features.matchup_features(self.games, self.mart, self.consensus)

    def season_efficiency(self, min_games: int = 8) -> DataFrame:
        return aggregates.season_efficiency(self.member_sides, min_games)

    @cached_property
    def season_form(self) -> DataFrame:
        """Efficiency of every team-season, stored: priors look it up for both teams of a game."""
        return materialize(self.season_efficiency(0))

    @cached_property
    def priors(self) -> DataFrame:
        return features.prior_season_features(self.games, self.ratings, self.season_form)

    @cached_property
    def plays_feed(self) -> DataFrame:
        return features.play_features(self.clean_keyed, self.members, self.ratings)

    @cached_property
    def passing(self) -> DataFrame:
        return features.team_game_passing(self.clean, self.members, self.ratings)

    @cached_property
    def style_profile(self) -> DataFrame:
        return aggregates.team_style_profile(self.clean, self.members)

    def latest(self, df: DataFrame, col: str = "season") -> int | None:
        """The largest value of a column: one value read back from an aggregate."""
        return df.agg(F.max(col)).first()[0]
