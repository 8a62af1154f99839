"""Opponent-adjusted team ratings from game margins: least squares over the graph of games.

The ratings of one season solve a linear system with one equation per team:
``games * rating - sum of the opponents' ratings = sum of the margins``. It is
solved by preconditioned conjugate gradients in which every step is one pass
over the pairs of teams that met; only three sums per step reach the caller.
Each pass also hands every team the smallest linked team it has heard of, so
the groups of linked teams are known when the ratings have settled: news and
ratings cross the same chains of games.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardline.sources.storage import materialize

TEAM = ["season", "team_id"]
OWN = ["games", "mean_margin", "rating", "residual", "direction", "image"]


class UnsettledRatingsError(RuntimeError):
    """The ratings did not settle within the given number of passes."""


def _pairs(sides: DataFrame) -> DataFrame:
    """How often each team met each opponent in a season, and a row for each team with itself."""
    both = sides.select(*TEAM, F.explode(F.array("opponent_id", "team_id")).alias("opponent_id"))
    return both.groupBy(*TEAM, "opponent_id").agg(
        F.count_if(F.col("team_id") != F.col("opponent_id")).alias("meetings"))


def _hear(state: DataFrame, pairs: DataFrame) -> DataFrame:
    """Apply the system to the preconditioned residual (residual / games) and pass on the smallest linked team."""
    own = F.col("team_id") == F.col("opponent_id")
    heard = pairs.join(state.withColumnRenamed("team_id", "opponent_id"), ["season", "opponent_id"]).groupBy(*TEAM).agg(
        *[F.sum(F.when(own, F.col(c))).alias(c) for c in OWN], F.min("group").alias("group"),
        F.sum(F.when(own, F.col("group"))).alias("known_group"),
        F.sum(F.col("meetings") * F.col("residual") / F.col("games")).alias("from_opponents"))
    return heard.withColumn("image_of_residual", F.col("residual") - F.col("from_opponents"))


def _advance(heard: DataFrame, alpha: float, beta: float) -> DataFrame:
    """One step of length ``alpha`` along the new search direction."""
    direction = F.col("residual") / F.col("games") + beta * F.col("direction")
    image = F.col("image_of_residual") + beta * F.col("image")
    return heard.select(*TEAM, "group", "games", "mean_margin", (F.col("rating") + alpha * direction).alias("rating"),
                        (F.col("residual") - alpha * image).alias("residual"),
                        direction.alias("direction"), image.alias("image"))


def margin_ratings(sides: DataFrame, tolerance: float = 1e-11, max_passes: int = 10_000) -> DataFrame:
    """One row per season and team: games, mean margin, rating and the size of its linked group.

    ``sides`` has two rows per game: season, team_id, opponent_id and margin
    from the team's side. In each group of teams linked by games the ratings
    have mean 0. Rows without a season, team or opponent are left out, as are
    games of a team with itself. Passes end when the residual has shrunk by
    ``tolerance`` and no team hears of a smaller linked team.
    """
    sides = sides.where("season is not null and team_id != opponent_id").select(*TEAM, "opponent_id", "margin")
    pairs = materialize(_pairs(sides))
    zero = F.lit(0.0)
    state = sides.groupBy(*TEAM).agg(F.count(F.lit(1)).alias("games"), F.sum("margin").cast("double").alias("residual")).select(
        *TEAM, F.col("team_id").alias("group"), "games", (F.col("residual") / F.col("games")).alias("mean_margin"),
        zero.alias("rating"), "residual", zero.alias("direction"), zero.alias("image"))
    first = last = alpha = 0.0
    for _ in range(max_passes):
        heard = materialize(_hear(state, pairs))
        step = F.col("residual") / F.col("games")
        size, curve, news = heard.agg(F.sum(F.col("residual") * step), F.sum(F.col("image_of_residual") * step),
                                      F.bool_or(F.col("group") < F.col("known_group"))).first()
        size, first = size or 0.0, first or size or 0.0
        if size <= tolerance**2 * first:
            if not news:
                break
            alpha = beta = 0.0  # the ratings have settled; groups are still being linked
        else:
            beta = size / last if alpha else 0.0
            alpha = size / (curve - (beta * size / alpha if beta else 0.0))
        last = size
        state = _advance(heard, alpha, beta)
    else:
        raise UnsettledRatingsError(f"ratings still change after {max_passes} passes")
    groups = heard.groupBy("season", "group").agg(F.avg("rating").alias("centre"), F.count(F.lit(1)).alias("linked_teams"))
    return heard.join(groups, ["season", "group"]).select(
        F.col("season").cast("int").alias("season"), "team_id", "games", "mean_margin",
        (F.col("rating") - F.col("centre")).alias("rating"), "linked_teams")
