"""Queries that rank, evaluate and blend the stored holdout scores of three models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lowtide.models import logistic
from lowtide.models.blends import PAIR
from lowtide.operators import blending, metrics, ranking
from lowtide.plans import publishing
from lowtide.queries.common import MODELS, load
from lowtide.runtime.sizing import create_small_dataframe
from lowtide.runtime.workspace import new_temp_path
from lowtide.schema import ID, TEXT_COLUMNS

RANK_NAMES = {model: f"rank{number}" for number, model in enumerate(MODELS, 1)}


def _load_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "holdout_scores")


def rank_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each model's scores using exact global ranks."""
    return ranking.rank_normalize(
        _load_holdout_scores(spark, data_dir).select(ID, *MODELS), RANK_NAMES
    ).drop(*MODELS)


def approx_rank_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each model's scores using approximate global ranks, without shuffling the rows."""
    return ranking.rank_normalize(
        _load_holdout_scores(spark, data_dir).select(ID, *MODELS),
        RANK_NAMES,
        exact=False,
    ).drop(*MODELS)


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact AUC and log loss."""
    return metrics.compute_model_metrics(
        _load_holdout_scores(spark, data_dir), MODELS
    ).drop("negatives")


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's AUC from a bounded-size summary."""
    return metrics.estimate_auc(_load_holdout_scores(spark, data_dir), MODELS)


def metrics_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's AUC and log loss per customer category."""
    train = load(spark, data_dir, "train_snapshots")
    group_metrics = metrics.compute_metrics_by_level(
        _load_holdout_scores(spark, data_dir), MODELS, train, TEXT_COLUMNS
    )
    return group_metrics.select(
        "model_name",
        "column_name",
        "level_name",
        "row_count",
        "positives",
        "auc",
        "logloss",
    )


def calibration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted and observed stress rates per score decile, highest risk first."""
    return metrics.build_calibration_report(
        _load_holdout_scores(spark, data_dir), MODELS
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's rows by actual and predicted label."""
    return metrics.compute_confusion_matrix(
        _load_holdout_scores(spark, data_dir), MODELS
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's per-class and average precision, recall and F1."""
    return metrics.build_classification_report(
        _load_holdout_scores(spark, data_dir), MODELS
    )


def search_probability_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search 81 blend weights for the first two models' probabilities and flag the best ones."""
    return blending.search_probability_blend(
        _load_holdout_scores(spark, data_dir), *PAIR
    )


def search_rank_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search 81 blend weights for the first two models' ranks and flag the best ones."""
    return blending.search_rank_blend(_load_holdout_scores(spark, data_dir), *PAIR)


def search_rank_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search 36 weight combinations for the three models' ranks and flag the best one."""
    return blending.search_rank_weights(_load_holdout_scores(spark, data_dir), MODELS)


def fit_stacker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression that stacks the three models and return its weights."""
    stacker = logistic.fit_stacker(_load_holdout_scores(spark, data_dir), MODELS)
    terms = {"intercept": stacker.intercept, **stacker.weights} if stacker else {}
    return create_small_dataframe(spark, terms.items(), "term string, weight double")


def metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the validation report for the first two models, their best blends and their stacker."""
    return publishing.metrics_report(
        _load_holdout_scores(spark, data_dir), new_temp_path(spark, "metrics")
    )
