"""Snapshot preprocessing for model training and scoring: imputation, type coercion and scaling.

Statistics are fitted on the training table only, so one scored row never affects another.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from lowtide.functions import fields, sql
from lowtide.operators.columns import replace_columns
from lowtide.operators.statistics import column_moments, exact_medians
from lowtide.schema import UNKNOWN_CATEGORY, categorical_columns, numeric_columns


def fill_categories(
    df: DataFrame, columns: Sequence[str], level: str = UNKNOWN_CATEGORY
) -> DataFrame:
    """Replace null categories with ``level``, leaving all other strings unchanged."""
    return df.withColumns(
        {c: coalesce(col(sql.quoted(c)).cast("string"), lit(level)) for c in columns}
    )


def zero_fill_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace null, NaN and infinities with 0, preserving each column's type."""
    types = dict(df.dtypes)

    def zero_fill(column: str) -> str:
        value = sql.quoted(column)
        zero = f"CAST(0 AS {types[column]})"
        return (
            sql.finite_or(value, zero)
            if types[column] in ("double", "float")
            else f"coalesce({value}, {zero})"
        )

    return replace_columns(df, {column: zero_fill(column) for column in columns})


def clean_features(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Fill missing categorical features and zero-fill numeric ones, restricted to ``columns`` if given."""
    selected = df if columns is None else df.selectExpr(*map(sql.quoted, columns))
    return zero_fill_numeric(
        fill_categories(df, categorical_columns(selected)), numeric_columns(selected)
    )


def number_or_zero(text: Column) -> Column:
    """Parse a string as a double, returning 0 if it is not a finite number."""
    value = fields.to_double(text)
    return when(F.abs(value) < float("inf"), value).otherwise(0.0)


def coerce_numeric(
    df: DataFrame, columns: Sequence[str], suffix: str = ""
) -> DataFrame:
    """Coerce string columns to doubles, in place or with a suffix. Non-numeric values become 0 and carry no signal."""
    return df.withColumns(
        {column + suffix: number_or_zero(col(sql.quoted(column))) for column in columns}
    )


def fill_numeric(df: DataFrame, fill_values: Mapping[str, float | None]) -> DataFrame:
    """Cast the columns to double and replace null and non-finite values with each column's fill value."""
    return replace_columns(
        df,
        {
            c: sql.finite_or(sql.as_double(c), sql.number(v))
            for c, v in fill_values.items()
        },
    )


def impute_median(train: DataFrame, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute the columns with their exact training medians, or null if training has no finite value."""
    medians = exact_medians(train, columns)
    return fill_numeric(df, {column: medians.get(column) for column in columns})


def standardize(train: DataFrame, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Standardize with the training mean and population standard deviation. Non-finite values become null."""
    scaled = dict.fromkeys(columns, sql.number(None))
    for column, moments in column_moments(train, columns).items():
        value = sql.finite_or(sql.as_double(column))
        scaled[column] = (
            f"({value} - {sql.number(moments.center)}) / {sql.number(moments.spread)}"
        )
    return replace_columns(df, scaled)
