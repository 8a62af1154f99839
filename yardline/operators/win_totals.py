"""Exact distribution of the number of wins over independent games.

One game is the distribution (1 - p, p) of 0 and 1 wins, and the distribution
of several games is the convolution of theirs. A team's games are combined in
rounds of small blocks, so that a team with very many games is spread over
many tasks until its last few blocks meet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Distributions that one task combines at a time, roughly.
BLOCK = 32


def convolved(a: Column, b: Column) -> Column:
    """Distribution of the sum of two independent counts, given as arrays of chances of 0, 1, ... wins."""
    def chance(total: Column) -> Column:
        of_a = F.sequence(F.greatest(F.lit(0), total - F.size(b) + 1), F.least(total, F.size(a) - 1))
        return F.aggregate(of_a, F.lit(0.0), lambda s, i: s + F.get(a, i) * F.get(b, total - i))

    return F.transform(F.sequence(F.lit(0), F.size(a) + F.size(b) - 2), chance)


def distribution(chances: DataFrame, key: Sequence[str], p: str, game: str) -> DataFrame:
    """One row per key and number of wins from 0 to its games: ``probability`` and ``at_least`` (that many or more).

    ``chances`` has one row per key and game with the chance ``p`` to win it;
    rows without a chance are left out.
    """
    one = F.array((1.0 - F.col(p)).alias("lost"), F.col(p))
    games = chances.filter(F.col(p).isNotNull()).select(*key, F.xxhash64(game).alias("_block"), one.alias("_wins"))
    most = games.groupBy(*key).count().agg(F.max("count")).first()[0] or 0
    blocks = 1
    while blocks * BLOCK < most:
        blocks *= BLOCK
    while True:
        combined = F.aggregate(F.collect_list("_wins"), F.array(F.lit(1.0)), convolved)
        games = games.groupBy(*key, F.pmod("_block", F.lit(blocks)).alias("_block")).agg(combined.alias("_wins"))
        if blocks == 1:
            break
        blocks //= BLOCK
    at_least = F.transform("_wins", lambda _, wins: F.aggregate(
        F.slice("_wins", wins + 1, F.size("_wins")), F.lit(0.0), lambda s, x: s + x))
    return games.select(*key, F.posexplode(F.arrays_zip(F.col("_wins").alias("probability"), at_least.alias("at_least")))
                        .alias("wins", "_chance")).select(*key, "wins", "_chance.probability", "_chance.at_least")
