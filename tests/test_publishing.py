"""Published model results: tables with fixed names that a second run replaces."""

from __future__ import annotations

import numpy as np
import pytest

from tests.builders import round_styles
from yardline.plans import modeling, publishing
from yardline.sources import sinks


def test_every_result_is_published(spark, sf01):
    rows = {r["table_name"]: r["rows"] for r in publishing.publish_results(spark, sf01).collect()}
    assert rows.keys() == publishing.RESULTS.keys()
    read = lambda name: sinks.read_published(spark, name)
    assert read("player_shrinkage").count() == modeling.rusher_shrinkage(spark, sf01).count() == rows["player_shrinkage"]
    assert read("predictions").where("ryoe is null and cpoe is null").isEmpty()
    coefficients = read("model_coefficients")
    assert coefficients.select("model", "term", "run").distinct().count() == rows["model_coefficients"]
    assert {r["model"] for r in coefficients.collect()} == {
        "ryoe", "cpoe", "pass_td_poisson", "pass_td_negbin", "win_prob", "preseason"}
    assert {r["model"] for r in read("model_metrics").collect()} >= {"model", "market", "ryoe", "cpoe", "win_prob"}


def test_a_second_run_replaces_the_tables_and_empty_results_publish_none(spark, sf001, monkeypatch):
    none = lambda spark, wh: modeling.ryoe_metrics(spark, wh).limit(0)
    monkeypatch.setattr(publishing, "RESULTS", {"quality_of_ryoe": modeling.ryoe_metrics, "no_result": none})
    runs = [[tuple(r) for r in publishing.publish_results(spark, sf001).collect()] for _ in range(2)]
    assert runs[0] == runs[1] == [("quality_of_ryoe", sinks.read_published(spark, "quality_of_ryoe").count())]
    with pytest.raises(LookupError):
        sinks.read_published(spark, "no_result")


def test_archetypes_are_published_when_their_clusters_settle_slowly(spark):
    sinks.publish_table(publishing.team_archetypes(spark, round_styles(spark)), "slow_archetypes")
    teams = sinks.read_published(spark, "slow_archetypes").toPandas()
    assert len(teams) == teams["team"].nunique() == 1600
    # The styles lie in a plane, so the two components keep all distances.
    x = teams[["pc1", "pc2"]].to_numpy()
    means = teams.groupby("cluster")[["pc1", "pc2"]].mean()
    dist = ((x[:, None, :] - means.to_numpy()) ** 2).sum(axis=2)
    own = dist[np.arange(len(x)), means.index.get_indexer(teams["cluster"])]
    assert len(means) == 5 and np.all(own <= dist.min(axis=1) + 1e-9)
