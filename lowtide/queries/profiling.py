"""Queries that profile and validate the snapshot tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lowtide.operators import drift, profiling, statistics
from lowtide.operators.columns import union_tables
from lowtide.plans import intake
from lowtide.queries.common import compact_features, load, load_train_and_test
from lowtide.runtime.workspace import new_temp_path
from lowtide.schema import ID, LABEL, TEXT_COLUMNS, numeric_columns


def profile_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the type, role and non-missing count of each train and test column, and write a preview."""
    return intake.profile_snapshots(
        *load_train_and_test(spark, data_dir), new_temp_path(spark, "profile")
    )


def preview_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five snapshots by id from each of the train and test tables."""
    train, test = load_train_and_test(spark, data_dir)
    previews = union_tables(
        train=profiling.preview(train), test=profiling.preview(test)
    )
    return previews.select("source_table", ID, *compact_features(train.schema), LABEL)


def validate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data quality rule violations in the train and test tables."""
    return intake.validate_snapshots(
        *load_train_and_test(spark, data_dir), new_temp_path(spark, "validation")
    )


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 training columns with the most missing values."""
    return profiling.build_missing_report(load(spark, data_dir, "train_snapshots"))


def missing_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing feature values in each table before and after imputation."""
    return profiling.count_missing_cells(*load_train_and_test(spark, data_dir))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution of the stress label in the training set."""
    return profiling.compute_class_distribution(
        load(spark, data_dir, "train_snapshots")
    )


def category_level_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each category level occurs in train, test or both."""
    return profiling.build_category_level_report(
        *load_train_and_test(spark, data_dir), TEXT_COLUMNS
    )


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of the six key training features."""
    return profiling.compute_histograms(load(spark, data_dir, "train_snapshots"))


def feature_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates of the six key training features."""
    return profiling.estimate_densities(load(spark, data_dir, "train_snapshots"))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift from train to test with the population stability index (PSI)."""
    return drift.feature_drift(*load_train_and_test(spark, data_dir))


def approx_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median of every numeric training column in a single scan."""
    train = load(spark, data_dir, "train_snapshots")
    return statistics.estimate_medians(train, numeric_columns(train))
