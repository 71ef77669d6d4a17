"""Queries on the training logs of previous boosting runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lowtide.operators.stopping import best_iterations
from lowtide.queries.common import load


def best_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay early stopping to find each logged run's best and stopping iterations, by AUC and by log loss."""
    return best_iterations(load(spark, data_dir, "training_logs"))
