"""Publish the results of all models as tables that readers find by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.operators.quality import union_all
from yardline.plans import evaluation, modeling
from yardline.plans.context import Warehouse
from yardline.sources.sinks import publish_table, read_published


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every model as rows (model, metric, value)."""
    forecasts = evaluation.probability_metrics(spark, data_dir).withColumnRenamed("forecaster", "model")
    return union_all([f(spark, data_dir) for f in (
        modeling.ryoe_metrics, evaluation.completion_metrics, modeling.count_diagnostics,
        modeling.rusher_variance_components, evaluation.walk_forward_metrics)] + [forecasts])


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected and actual outcome of every scored rush and pass."""
    return union_all([modeling.rushing_over_expected(spark, data_dir), modeling.completion_over_expected(spark, data_dir)])


def team_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Style components of every team-season with its style cluster."""
    clusters = modeling.kmeans_archetypes(spark, data_dir).select("team", "season", "cluster")
    return modeling.team_archetypes_pca(spark, data_dir).join(clusters, ["team", "season"])


# Table name and the job whose rows it holds. The parity gate comes last, as it may stop the run.
RESULTS = {
    "model_coefficients": evaluation.union_results,
    "model_metrics": model_metrics,
    "predictions": predictions,
    "game_predictions": modeling.win_probability_holdout,
    "priors_predictions": modeling.preseason_model,
    "team_archetypes": team_archetypes,
    "player_shrinkage": modeling.rusher_shrinkage,
    "recruiting_performance": modeling.recruiting_overperformance,
    "model_parity": evaluation.coefficient_parity,
}


def publish_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each model result under its fixed name, replacing the table of an earlier run.

    All models learn from feeds that are built and stored once. A result
    without rows publishes nothing. Returns the rows of each published table,
    read back by its name. The parity table is written by its own job before a
    disagreement between two fits stops the run.
    """
    wh = Warehouse(spark, data_dir).with_stored_plays().stored("plays_feed", "passing", "game_feed", "priors", "style_profile")
    counts = []
    for name, job in RESULTS.items():
        rows = job(spark, wh)
        if not rows.isEmpty():
            publish_table(rows, name)
            counts.append(read_published(spark, name).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"), "rows"))
    return union_all(counts)
