"""Operators for the model score log, which may contain repeated or failed scoring attempts per snapshot."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    when,
)

from lowtide.functions import sql
from lowtide.functions.scores import balanced_sum, is_probability
from lowtide.operators.metrics import score_metrics
from lowtide.runtime.workspace import checkpointed
from lowtide.schema import ID, LABEL

NEUTRAL_SCORE = 0.5


def get_latest_scores(log: DataFrame) -> DataFrame:
    """Return the latest valid score per id and model, breaking ties by highest score. Supports streaming.

    A failed rescoring is ignored and leaves the earlier score in place.
    """
    valid_df = log.filter(is_probability(col("score")))
    latest_df = valid_df.groupBy(ID, "model_name").agg(
        F.max(struct("scored_at", "score")).alias("latest")
    )
    return latest_df.select(ID, "model_name", "latest.score", "latest.scored_at")


def pivot_predictions(log: DataFrame, models: Sequence[str]) -> DataFrame:
    """Pivot the log to one row per id and one column per model, holding its latest valid score or null."""

    def get_latest_score(model: str) -> Column:
        is_valid = (col("model_name") == model) & is_probability(col("score"))
        return F.max(when(is_valid, struct("scored_at", "score"))).score.alias(model)

    return log.groupBy(ID).agg(*map(get_latest_score, models))


def get_complete_predictions(log: DataFrame, models: Sequence[str]) -> DataFrame:
    """Return ``pivot_predictions`` for the ids that have a valid score from every model."""
    return pivot_predictions(
        log.filter(col("model_name").isin(*models)), models
    ).dropna(subset=list(models))


def get_known_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return ids with their true label from ``target_rauc``, dropping rows where it is not 0 or 1."""
    return outcomes.filter(col("target_rauc").isin(0, 1)).select(
        ID, col("target_rauc").cast("int").alias(LABEL)
    )


def score_template(snapshots: DataFrame, default: float = NEUTRAL_SCORE) -> DataFrame:
    """Build a placeholder score table with both score columns set to ``default`` for every id."""
    return snapshots.select(
        ID, lit(default).alias("target_logloss"), lit(default).alias("target_rauc")
    )


def filter_to_template(predictions: DataFrame, template: DataFrame) -> DataFrame:
    """Return the predictions whose id is in the template."""
    return predictions.join(template.select(ID), ID, "left_semi")


def find_unscored_ids(template: DataFrame, scores: DataFrame) -> DataFrame:
    """Return the template ids that are missing from ``scores``."""
    return template.select(ID).join(scores.select(ID), ID, "left_anti")


def compute_score_range(log: DataFrame) -> DataFrame:
    """Return each model's row count, invalid score count, and minimum and maximum finite scores."""
    finite_score = expr(sql.finite_or("score"))
    return log.groupBy("model_name").agg(
        count("*").alias("row_count"),
        count_if(~is_probability(col("score"))).alias("unusable_count"),
        F.min(finite_score).alias("min_score"),
        F.max(finite_score).alias("max_score"),
    )


def evaluate_scores(scores: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Compute AUC and log loss per model over the ids with a known outcome, and count the ids without one.

    ``scores`` must have one ``score`` per id and ``model_name``.
    """
    joined_df = checkpointed(
        scores.select(ID, "model_name", "score").join(
            get_known_outcomes(outcomes), ID, "left"
        )
    )
    coverage_df = joined_df.groupBy("model_name").agg(
        count(LABEL).alias("matched"),
        count_if(col(LABEL).isNull()).alias("unmatched"),
        count_if(col(LABEL) == 1).alias("positives"),
    )
    metrics_df = score_metrics(joined_df.dropna(subset=[LABEL]), ["model_name"])
    return coverage_df.join(
        metrics_df.select("model_name", "auc", "logloss"), "model_name", "left"
    )


def reconcile_ids(
    snapshots: DataFrame,
    template: DataFrame,
    log: DataFrame,
    outcomes: DataFrame,
    models: Sequence[str],
) -> DataFrame:
    """Return the ids that are missing a snapshot, a template row, a model's score or an outcome.

    Each source sets one bit in a per-id bitmask, so a single aggregation replaces three outer joins.
    """
    test_bit, template_bit, outcome_bit, *model_bits = (
        1 << bit for bit in range(3 + len(models))
    )
    model_bit = balanced_sum(
        [
            when(col("model_name") == m, bit).otherwise(0)
            for m, bit in zip(models, model_bits)
        ]
    )
    source_dfs = [
        snapshots.select(ID, lit(test_bit).alias("seen")),
        template.select(ID, lit(template_bit)),
        outcomes.select(
            ID, when(col("target_rauc").isin(0, 1), outcome_bit).otherwise(0)
        ),
        log.select(ID, when(is_probability(col("score")), model_bit).otherwise(0)),
    ]
    bitmasks_df = (
        reduce(DataFrame.union, source_dfs)
        .groupBy(ID)
        .agg(bit_or("seen").alias("seen"))
    )
    bitmask = col("seen")
    return bitmasks_df.filter(bit_count(bitmask) < 3 + len(models)).select(
        ID,
        (bitmask.bitwiseAND(test_bit) > 0).alias("in_test"),
        (bitmask.bitwiseAND(template_bit) > 0).alias("in_template"),
        bit_count(bitmask.bitwiseAND(sum(model_bits))).alias("models_scored"),
        (bitmask.bitwiseAND(outcome_bit) > 0).alias("has_outcome"),
    )
