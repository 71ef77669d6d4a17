"""Queries that split, clean and encode snapshots for model training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lowtide.operators import cleaning, encoding, splitting
from lowtide.operators.columns import union_tables
from lowtide.plans import intake
from lowtide.queries.common import (
    compact_features,
    array_column,
    load,
    load_train_and_test,
)
from lowtide.runtime.workspace import new_temp_path
from lowtide.schema import ID, LABEL, TEXT_COLUMNS, numeric_columns

ROW_KEY = ("source_table", ID)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a deterministic, stratified 20% of the training rows as the holdout set."""
    return splitting.stratified_split(
        load(spark, data_dir, "train_snapshots").select(ID, LABEL)
    )


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training sample weights that give both classes the same total weight."""
    return splitting.add_balanced_weights(
        load(spark, data_dir, "train_snapshots").select(ID, LABEL)
    )


def clean_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing categories and replace missing or infinite numeric values with zero in train and test."""
    train, test = load_train_and_test(spark, data_dir)
    cleaned = union_tables(
        train=cleaning.clean_features(train), test=cleaning.clean_features(test)
    )
    return cleaned.select(*ROW_KEY, *compact_features(train.schema), LABEL)


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode the train and test categorical columns with codes fitted on the training set."""
    train, test = load_train_and_test(spark, data_dir)
    encoded = encoding.fit_ordinal_encoding(train, TEXT_COLUMNS).apply(
        _union_categorical_columns(train, test), "_code"
    )
    return encoded.drop(*TEXT_COLUMNS)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the train and test categorical columns using the training set's levels."""
    train, test = load_train_and_test(spark, data_dir)
    return encoding.one_hot_encode(
        train, _union_categorical_columns(train, test), TEXT_COLUMNS, ROW_KEY
    )


def target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode the test categorical columns with smoothed stress rates from the training set."""
    train, test = load_train_and_test(spark, data_dir)
    encoder = encoding.fit_target_encoding(train, TEXT_COLUMNS)
    return encoder.apply(test.select(ID, *TEXT_COLUMNS), "_rate").drop(*TEXT_COLUMNS)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the train and test numeric columns with training medians and report any remaining missing values."""
    train, test = load_train_and_test(spark, data_dir)
    imputed = intake.impute_snapshots(train, test, new_temp_path(spark, "imputation"))
    return imputed.select(
        *ROW_KEY, array_column("numeric_features", numeric_columns(train))
    )


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the train and test numeric columns using training set statistics."""
    train, test = load_train_and_test(spark, data_dir)
    columns = numeric_columns(train)
    scaled = cleaning.standardize(train, union_tables(train=train, test=test), columns)
    return scaled.select(*ROW_KEY, array_column("numeric_features", columns))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the raw train and test features into one numeric array per snapshot."""
    train, test = load_train_and_test(spark, data_dir)
    return encoding.assemble_features(
        train, union_tables(train=train, test=test)
    ).select(*ROW_KEY, "features", LABEL)


def _union_categorical_columns(train: DataFrame, test: DataFrame) -> DataFrame:
    return union_tables(
        train=train.select(ID, *TEXT_COLUMNS), test=test.select(ID, *TEXT_COLUMNS)
    )
