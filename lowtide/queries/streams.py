"""Queries that read tables as streams, process all available data, and return the result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lowtide.models.scorecard import Scorecard
from lowtide.operators.deliveries import VERSION_ORDER
from lowtide.queries.common import compact_features, load, table_path
from lowtide.queries.features import compact_derived
from lowtide.runtime.workspace import new_temp_path
from lowtide.schema import (
    DELIVERY_LINES_SCHEMA,
    ID,
    LABEL,
    LEDGER_SCHEMA,
    OUTCOME_SCHEMA,
    SCORE_LOG_SCHEMA,
    snapshot_schema,
)
from lowtide.streaming import scores, snapshots, wallets
from lowtide.streaming.runner import read_stream

SCHEMAS = {
    "wallet_txns": LEDGER_SCHEMA,
    "snapshot_lines": DELIVERY_LINES_SCHEMA,
    "test_snapshots": snapshot_schema(labelled=False),
    "model_scores": SCORE_LOG_SCHEMA,
    "test_outcomes": OUTCOME_SCHEMA,
}


def _read_table_stream(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    return read_stream(spark, table_path(data_dir, table_name), SCHEMAS[table_name])


def stream_channel_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transactions by customer, channel and calendar month."""
    return wallets.channel_rollup(
        _read_table_stream(spark, data_dir, "wallet_txns"),
        new_temp_path(spark, "stream"),
    ).finish()


def stream_daily_cashflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's daily inflow and outflow from transactions posted at most three days late."""
    return wallets.daily_cashflow(
        _read_table_stream(spark, data_dir, "wallet_txns"),
        new_temp_path(spark, "stream"),
    ).finish()


def stream_wallet_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the balance of each active wallet."""
    transactions = _read_table_stream(spark, data_dir, "wallet_txns")
    profiles = load(spark, data_dir, "wallet_profiles")
    return wallets.wallet_balance(
        transactions, profiles, new_temp_path(spark, "stream")
    ).finish()


def stream_activity_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each recently active customer's share of active days in the 90 days up to the latest posting."""
    return wallets.activity_rate(
        _read_table_stream(spark, data_dir, "wallet_txns"),
        new_temp_path(spark, "stream"),
    ).finish()


def stream_snapshot_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest delivered version of each snapshot."""
    lines = _read_table_stream(spark, data_dir, "snapshot_lines")
    dictionary = load(spark, data_dir, "column_dictionary")
    latest = snapshots.snapshot_deliveries(
        lines, dictionary, new_temp_path(spark, "stream")
    ).finish()
    return latest.select(
        ID, *compact_features(latest.drop(*VERSION_ORDER).schema), LABEL, *VERSION_ORDER
    )


def stream_snapshot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 467 cleaned features for each test snapshot."""
    test = _read_table_stream(spark, data_dir, "test_snapshots")
    features = snapshots.snapshot_features(
        test, new_temp_path(spark, "stream")
    ).finish()
    return features.select(
        ID, *compact_features(test.schema), *compact_derived(test.columns)
    )


def stream_score_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each test snapshot that the saved scorecard flags as at risk."""
    test = _read_table_stream(spark, data_dir, "test_snapshots")
    model = Scorecard.from_table(load(spark, data_dir, "scorecard"))
    return snapshots.score_snapshots(
        test, model, new_temp_path(spark, "stream")
    ).finish()


def stream_current_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest score for each model and snapshot."""
    return scores.current_scores(
        _read_table_stream(spark, data_dir, "model_scores"),
        new_temp_path(spark, "stream"),
    ).finish()


def stream_outcome_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's log loss and confusion matrix counts over the outcomes received so far."""
    model_scores = _read_table_stream(spark, data_dir, "model_scores")
    outcomes = _read_table_stream(spark, data_dir, "test_outcomes")
    return scores.outcome_metrics(
        model_scores, outcomes, new_temp_path(spark, "stream")
    ).finish()
