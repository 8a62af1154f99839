"""Build small feed tables from dicts; columns not given are NULL."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from yardline.plans.context import Warehouse
from yardline.plans.modeling import STYLE_FEATURES
from yardline.sources.feeds import FEED_DDL

T0 = dt.datetime(2024, 1, 1, 12, 0)


def feed(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = StructType.fromDDL(FEED_DDL[name])
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def game(gid, season, week, home, away, hp, ap, home_id=None, away_id=None, completed=True, neutral=False, **kw):
    r = dict(id=gid, season=season, week=week, season_type="regular", start_date=T0, completed=completed,
             neutral_site=neutral, home_team=home, away_team=away, home_points=hp, away_points=ap,
             home_id=home_id if home_id is not None else abs(hash(home)) % 1000,
             away_id=away_id if away_id is not None else abs(hash(away)) % 1000,
             feed_season=season, feed_pull_id=f"{season}-a", feed_fetched_at=T0)
    r.update(kw)
    return r


def play(gid, num, off, dfn, **kw):
    r = dict(id_play=gid * 1000 + num, game_id=gid, year=2024, week=1, season_type="regular", game_play_number=num,
             pos_team=off, def_pos_team=dfn, home=off, away=dfn, period=1, pos_score_diff_start=0,
             play_type="Rush", rush=1, **{"pass": 0}, pass_attempt=0, completion=0, touchdown=0, success=1,
             EPA=0.5, yards_gained=4, down=1, distance=10, yards_to_goal=50,
             feed_season=2024, feed_pull_id="2024-a", feed_fetched_at=T0)
    r.update(kw)
    return r


def round_styles(spark: SparkSession, n: int = 1600) -> Warehouse:
    """A warehouse whose ``n`` made-up teams have styles on a nearly even circle.

    Five clusters can turn along it at almost no cost, so some k-means runs need more than 100 passes.
    """
    rows = []
    for i in range(n):
        u = 2 * math.pi * i / n
        t = u + 0.004 * math.sin(5 * u)
        rows.append((f"Team {i}", 2024, *[math.cos(t + 2 * math.pi * j / 7) for j in range(7)]))
    wh = Warehouse(spark, "")
    wh.style_profile = spark.createDataFrame(
        rows, "team string, season int, " + ", ".join(f"{c} double" for c in STYLE_FEATURES)).coalesce(2)
    return wh
