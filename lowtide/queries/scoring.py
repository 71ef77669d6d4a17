"""Queries that score the test snapshots, or validate, blend and publish their logged scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lowtide.functions.scores import mean_score
from lowtide.models.blends import ALTERNATES, PAIR, TARGETS
from lowtide.models.scorecard import Scorecard
from lowtide.operators import score_log
from lowtide.operators.ranking import rank_normalize
from lowtide.plans import publishing
from lowtide.queries.common import MODELS, load, load_tables
from lowtide.runtime.workspace import checkpointed, new_temp_path
from lowtide.schema import ID


def score_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test snapshot's probability and risk flag with the saved scorecard."""
    test, scorecard = load_tables(spark, data_dir, "test_snapshots", "scorecard")
    return (
        Scorecard.from_table(scorecard)
        .transform(test)
        .select(ID, "probability", "predicted")
    )


def default_score_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the default score file, with both scores set to 0.5 for every test id."""
    return publishing.publish_default_scores(
        load(spark, data_dir, "test_snapshots"), new_temp_path(spark, "scores")
    )


def stack_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the score log to one row per snapshot and one column per model."""
    return score_log.pivot_predictions(load(spark, data_dir, "model_scores"), MODELS)


def score_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's minimum score, maximum score and invalid score count."""
    return score_log.compute_score_range(load(spark, data_dir, "model_scores"))


def reconcile_score_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids that fail reconciliation across the snapshots, template, scores and outcomes."""
    tables = load_tables(
        spark,
        data_dir,
        "test_snapshots",
        "score_template",
        "model_scores",
        "test_outcomes",
    )
    return score_log.reconcile_ids(*tables, MODELS)


def score_against_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's AUC and log loss against the delayed ground-truth outcomes."""
    model_scores, outcomes = load_tables(
        spark, data_dir, "model_scores", "test_outcomes"
    )
    return score_log.evaluate_scores(
        score_log.get_latest_scores(model_scores), outcomes
    )


def scorecard_against_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved scorecard's test AUC and log loss to check that it generalizes to new customers."""
    scores = score_snapshots(spark, data_dir).selectExpr(
        ID, "'scorecard' AS model_name", "probability AS score"
    )
    return score_log.evaluate_scores(scores, load(spark, data_dir, "test_outcomes"))


def mean_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unweighted mean of the three models' latest scores and its normalized rank."""
    predictions = score_log.get_complete_predictions(
        load(spark, data_dir, "model_scores"), MODELS
    )
    means = checkpointed(predictions.select(ID, mean_score(MODELS).alias("mean_score")))
    return rank_normalize(means, {"mean_score": "mean_rank"})


def publish_fast_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish fixed-weight blends of two models' latest scores."""
    model_scores, template = load_tables(
        spark, data_dir, "model_scores", "score_template"
    )
    predictions = score_log.get_complete_predictions(model_scores, PAIR)
    return publishing.publish_fast_scores(
        predictions, template, new_temp_path(spark, "scores")
    ).select(ID, *TARGETS)


def publish_full_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stack, rank-blend and publish two models' latest scores, tuning on the holdout scores."""
    holdout, model_scores, template = load_tables(
        spark, data_dir, "holdout_scores", "model_scores", "score_template"
    )
    predictions = score_log.get_complete_predictions(model_scores, PAIR)
    scores = publishing.publish_full_scores(
        holdout, predictions, template, new_temp_path(spark, "scores")
    )
    return scores.select(ID, "w", *TARGETS)


def publish_ensemble_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish main and alternate blends of three models' latest scores, tuned on the holdout scores."""
    holdout, model_scores, template = load_tables(
        spark, data_dir, "holdout_scores", "model_scores", "score_template"
    )
    predictions = score_log.get_complete_predictions(model_scores, MODELS)
    scores = publishing.publish_ensemble_scores(
        holdout, predictions, template, new_temp_path(spark, "scores")
    )
    return scores.select(ID, *TARGETS, *ALTERNATES)
