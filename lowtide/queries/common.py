"""Shared constants and helpers for the predefined queries."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import DoubleType, LongType, StructType

from lowtide.functions import sql
from lowtide.schema import TEXT_COLUMNS, get_column_role

AS_OF = date(2025, 9, 1)
MODELS = ("p1", "p2", "p3")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from the data directory."""
    return [load(spark, data_dir, name) for name in names]


def load_train_and_test(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the labelled training snapshots and the unlabelled test snapshots."""
    return load_tables(spark, data_dir, "train_snapshots", "test_snapshots")


def array_column(name: str, columns: Iterable[str]) -> Column:
    """Combine columns into one array column to keep wide results readable."""
    return expr(sql.array(map(sql.quoted, columns))).alias(name)


def compact_features(schema: StructType) -> list[Column | str]:
    """Return a snapshot's features as five text columns plus the ``int_features`` and ``float_features`` arrays."""
    numeric_fields = [
        field
        for field in schema
        if get_column_role(field.name, field.dataType) == "numeric"
    ]
    return [
        *TEXT_COLUMNS,
        array_column(
            "int_features",
            (field.name for field in numeric_fields if field.dataType == LongType()),
        ),
        array_column(
            "float_features",
            (field.name for field in numeric_fields if field.dataType == DoubleType()),
        ),
    ]
