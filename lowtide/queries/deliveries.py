"""Queries on the CSV deliveries of new and corrected snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lowtide.operators import deliveries
from lowtide.operators.columns import dictionary_schema
from lowtide.operators.deliveries import LINE_KEY
from lowtide.plans import intake
from lowtide.queries.common import compact_features, load, load_tables
from lowtide.runtime.workspace import new_temp_path
from lowtide.schema import ID, LABEL


def _load_lines_and_dictionary(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return load_tables(spark, data_dir, "snapshot_lines", "column_dictionary")


def ingest_snapshot_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all deliveries using the data dictionary's schema and quarantine invalid lines."""
    records = intake.ingest_deliveries(
        *_load_lines_and_dictionary(spark, data_dir), new_temp_path(spark, "deliveries")
    )
    return records.select(
        *LINE_KEY, ID, *compact_features(records.drop(*LINE_KEY).schema), LABEL
    )


def delivery_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each delivery's lines by load outcome."""
    lines, dictionary = _load_lines_and_dictionary(spark, data_dir)
    return deliveries.load_report(lines, dictionary_schema(dictionary))


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivered column's type and role from its values."""
    return deliveries.infer_schemas(load(spark, data_dir, "snapshot_lines"))


def delivery_schema_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each delivery's missing and extra columns relative to the data dictionary."""
    lines, dictionary = _load_lines_and_dictionary(spark, data_dir)
    return deliveries.schema_differences(lines, dictionary_schema(dictionary))


def align_and_coerce_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align delivered records to the training feature columns and coerce every feature to numeric."""
    lines, dictionary = _load_lines_and_dictionary(spark, data_dir)
    features = [
        name for name in dictionary_schema(dictionary).names if name not in (ID, LABEL)
    ]
    return deliveries.numeric_records(lines, features)


def delivery_monthwise_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each delivered record's monthly statistics for the feature families in its header."""
    return deliveries.monthwise_stats(load(spark, data_dir, "snapshot_lines"))


def upsert_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training table upserted with the latest labelled record for each delivered id."""
    train = load(spark, data_dir, "train_snapshots")
    merged = intake.merge_deliveries(
        train,
        *_load_lines_and_dictionary(spark, data_dir),
        new_temp_path(spark, "training"),
    )
    return merged.select(ID, *compact_features(train.schema), LABEL, "merge_action")
