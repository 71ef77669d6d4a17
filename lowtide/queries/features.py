"""Queries that derive trend and cash-flow features from snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from lowtide.operators import features
from lowtide.plans import intake
from lowtide.queries.common import compact_features, array_column, load
from lowtide.runtime.workspace import new_temp_path
from lowtide.schema import ID, LABEL


def compact_derived(snapshot_columns: list[str]) -> list[Column]:
    """Return a feature table's monthly ``flows`` and ``family_stats`` as two array columns."""
    return [
        array_column("flows", features.flow_columns(snapshot_columns)),
        array_column(
            "family_stats",
            features.statistic_columns(features.find_families(snapshot_columns)),
        ),
    ]


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store all 503 features of the training snapshots."""
    train = load(spark, data_dir, "train_snapshots")
    saved_features = intake.store_features(train, new_temp_path(spark, "features"))
    cashflow_stats = array_column(
        "cashflow_stats", features.statistic_columns(features.FLOW_FAMILIES)
    )
    return saved_features.select(
        ID,
        *compact_features(train.schema),
        LABEL,
        *compact_derived(train.columns),
        cashflow_stats,
    )


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshape each training snapshot into one six-month series per feature family."""
    return features.monthly_series(load(spark, data_dir, "train_snapshots"))


def monthwise_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary and trend statistics per feature family for each test snapshot."""
    return features.monthwise_stats(load(spark, data_dir, "test_snapshots"))


def monthly_cashflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net flows and inflow-to-outflow ratios for each training snapshot and month."""
    return features.monthly_cashflow(load(spark, data_dir, "train_snapshots"))


def cashflow_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary and trend statistics for each training snapshot's net flows and flow ratios."""
    return features.cashflow_trends(load(spark, data_dir, "train_snapshots"))
