"""Queries that train models on the labelled snapshots, including the four end-to-end recipes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lowtide.models import ensemble, importance, logistic, presets
from lowtide.models.presets import BoosterConfig
from lowtide.models.scorecard import Scorecard
from lowtide.operators.columns import union_tables
from lowtide.plans import recipes, training
from lowtide.queries.common import load, load_tables, table_path, load_train_and_test
from lowtide.runtime.workspace import new_temp_path
from lowtide.schema import ID, LABEL


def recipe_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full recipe: two boosters, a stacker and a tuned rank blend."""
    return recipes.run_full(
        spark, *_get_recipe_input_paths(data_dir), new_temp_path(spark, "full")
    )


def recipe_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ensemble recipe: three boosters, with main and alternate scores."""
    return recipes.run_ensemble(
        spark, *_get_recipe_input_paths(data_dir), new_temp_path(spark, "ensemble")
    )


def recipe_fast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the fast recipe: two boosters trained on all rows and blended with fixed weights."""
    return recipes.run_fast(
        spark, *_get_recipe_input_paths(data_dir), new_temp_path(spark, "fast")
    )


def recipe_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the baseline recipe: a validated and refitted logistic regression model."""
    train_path, test_path, _ = _get_recipe_input_paths(data_dir)
    return recipes.run_baseline(
        spark, train_path, test_path, new_temp_path(spark, "baseline")
    )


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression model on the training split and return its holdout predictions."""
    model, holdout = logistic.validate_logistic(
        load(spark, data_dir, "train_snapshots")
    )
    return model.transform(holdout).select(ID, LABEL, "probability", "predicted")


def baseline_top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic baseline's top 25 features by permutation importance on the holdout set."""
    model, holdout = logistic.validate_logistic(
        load(spark, data_dir, "train_snapshots")
    )
    return importance.permutation_importance(
        model, holdout, k=importance.NUM_TOP_FEATURES
    )


def cross_validate_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline's five-fold AUC and log loss for four penalties; refit and save the best model."""
    return training.tune_baseline(
        load(spark, data_dir, "train_snapshots"), new_temp_path(spark, "tuning")
    )


def refit_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the scorecard on all labelled rows, including test rows with known outcomes."""
    outcomes = load(spark, data_dir, "test_outcomes")
    return training.refit_full(
        *load_train_and_test(spark, data_dir), outcomes, new_temp_path(spark, "refit")
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the permutation importance of each feature in the saved scorecard."""
    train, scorecard = load_tables(spark, data_dir, "train_snapshots", "scorecard")
    return training.explain_scorecard(
        Scorecard.from_table(scorecard), train, new_temp_path(spark, "importance")
    )


def fit_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 900 boosted trees on all labelled rows and return the test probabilities."""
    train, test = load_train_and_test(spark, data_dir)
    return ensemble.fit_ensemble(train, {"probability": presets.FAST["p1"]}).predict(
        test
    )


def fit_boosted_early_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout probabilities from depth-8 boosted trees with early stopping on holdout AUC."""
    return _predict_holdout(spark, data_dir, presets.FULL["p1"])


def fit_boosted_subsampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout probabilities from an early-stopped booster with column subsampling.

    Categories are ordinal-encoded, and each tree has up to 64 large leaves.
    """
    return _predict_holdout(spark, data_dir, presets.FULL["p2"])


def fit_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three boosters with early stopping and return their holdout and test probabilities."""
    train, test = load_train_and_test(spark, data_dir)
    models = training.validate_boosters(
        train, presets.ENSEMBLE, new_temp_path(spark, "boosters")
    )
    return union_tables(holdout=models.holdout, test=models.predict(test))


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-iteration training and holdout metrics for the ensemble's third model."""
    return training.record_learning_curve(
        load(spark, data_dir, "train_snapshots"), new_temp_path(spark, "curve")
    )


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the ensemble's third model, then load it to score the latest delivered record per id."""
    model_path = new_temp_path(spark, "model")
    training.train_and_store(load(spark, data_dir, "train_snapshots"), model_path)
    lines, dictionary = load_tables(
        spark, data_dir, "snapshot_lines", "column_dictionary"
    )
    return training.score_deliveries(
        model_path, lines, dictionary, new_temp_path(spark, "delivery-scores")
    )


def _get_recipe_input_paths(data_dir: str) -> list[str]:
    return [
        table_path(data_dir, name)
        for name in ("train_snapshots", "test_snapshots", "score_template")
    ]


def _predict_holdout(
    spark: SparkSession, data_dir: str, config: BoosterConfig
) -> DataFrame:
    train = load(spark, data_dir, "train_snapshots")
    models = training.validate_boosters(
        train,
        {"probability": config},
        new_temp_path(spark, "boosters"),
        flow_trends=True,
    )
    return models.holdout.withColumn(
        "best_iter", lit(models.boosters["probability"].best_iteration)
    )
