"""Opponent-adjusted efficiency: how many points a play an offence adds, and a defence allows, against average opponents.

Each play's expected points are explained by a season's mean, an effect of the
offence and one of the defence. A ridge penalty draws the effects of teams with
few plays towards zero. Plays are first summed by season and pair of teams, so
the fit reads rows by pairs that met, however many plays they had.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardline.models import sparse
from yardline.sources.storage import materialize

MEAN, OFFENCE, DEFENCE = range(3)


def adjusted_efficiency(plays: DataFrame, penalty: float = 100.0) -> DataFrame:
    """One row per season and team: plays, mean and adjusted points per play on both sides of the ball.

    ``plays`` has the columns season, offence, defence and points. Plays that
    lack one of them are left out. A side without plays has a NULL mean and an
    effect of 0. Over a season the effects of either side sum to 0.
    """
    if penalty <= 0:
        raise ValueError("the penalty must be positive")
    term = lambda role, team: F.struct("season", F.lit(role).alias("role"), team.alias("team"))
    met = plays.dropna(subset=["season", "offence", "defence", "points"]).groupBy("season", "offence", "defence").agg(
        F.count(F.lit(1)).alias("plays"), F.sum("points").alias("points"))
    terms = F.array(term(MEAN, F.lit("")), term(OFFENCE, F.col("offence")), term(DEFENCE, F.col("defence")))
    rows = materialize(met.select(F.explode(terms).alias("term"), terms.alias("others"), "plays", "points"))
    ridge = F.when((F.col("term") == F.col("other")) & (F.col("term.role") != MEAN), penalty).otherwise(0.0)
    matrix = materialize(rows.select("term", F.explode("others").alias("other"), "plays").groupBy("term", "other").agg(
        F.sum("plays").alias("plays")).select("term", "other", (F.col("plays") + ridge).alias("weight")))
    totals = materialize(rows.groupBy("term").agg(F.sum("plays").alias("plays"), F.sum("points").alias("value")))
    effects = totals.join(sparse.solve(matrix, totals.select("term", "value")), "term").filter(F.col("term.role") != MEAN)

    def side(role: int, value) -> F.Column:
        return F.max(F.when(F.col("term.role") == role, value))

    found = effects.groupBy(F.col("term.season").cast("int").alias("season"), F.col("term.team").alias("team")).agg(*[
        expression for role, name in ((OFFENCE, "off"), (DEFENCE, "def")) for expression in (
            F.coalesce(side(role, F.col("plays")), F.lit(0)).alias(f"{name}_plays"),
            side(role, F.col("value") / F.col("plays")).alias(f"{name}_epa"),
            F.coalesce(side(role, F.col("solution")), F.lit(0.0)).alias(f"adj_{name}_epa"))])
    return found.select("season", "team", "off_plays", "def_plays", "off_epa", "def_epa", "adj_off_epa", "adj_def_epa",
                        (F.col("adj_off_epa") - F.col("adj_def_epa")).alias("adj_net_epa"))
