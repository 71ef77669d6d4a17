"""Feature drift between the training data and a scoring batch."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    get,
    greatest,
    lit,
    log,
    when,
)

from lowtide.functions import sql
from lowtide.functions.constants import literal_element_at
from lowtide.functions.scores import balanced_sum
from lowtide.operators.columns import melt, require_columns, union_tables
from lowtide.operators.encoding import melt_categories
from lowtide.operators.statistics import exact_cut_points
from lowtide.schema import categorical_columns, feature_columns, numeric_columns

DRIFT_BINS = 10

# Lower bound on a bin's share of rows, which keeps the PSI finite when the bin is empty in one table.
MIN_SHARE = 1e-6


def feature_drift(
    train: DataFrame, batch: DataFrame, bins: int = DRIFT_BINS
) -> DataFrame:
    """Compute the population stability index ``psi`` and the number of non-empty bins per ``column_name``.

    Numeric features are binned at the exact training quantiles and categorical features by level. Null and
    non-finite values share a separate bin. Only bin counts are shuffled. Returns no rows if either table is empty.
    """
    require_columns(batch, feature_columns(train), "the scoring batch")
    numeric = numeric_columns(train)
    categorical = categorical_columns(train)
    df = union_tables(train=train, batch=batch)
    row_counts = {"train": train.count(), "batch": batch.count()}
    shares = [
        greatest(
            count_if(col("source_table") == name) / max(num_rows, 1), lit(MIN_SHARE)
        ).alias(name)
        for name, num_rows in row_counts.items()
    ]

    histograms = []
    if numeric:
        cut_points = exact_cut_points(train, numeric, bins)
        edges = literal_element_at(
            [cut_points.get(column, []) for column in numeric],
            "position",
            "array<double>",
        )
        bin_index = balanced_sum(
            [
                when(get(edges, n) < col("value"), 1).otherwise(0)
                for n in range(bins - 1)
            ]
        )
        melted = melt(
            df, [sql.as_double(column) for column in numeric], ["source_table"]
        )
        binned = melted.groupBy(
            "position", when(expr(sql.is_finite("value")), bin_index)
        ).agg(*shares)
        histograms.append(
            binned.select(
                literal_element_at(numeric, "position").alias("column_name"),
                *row_counts,
            )
        )
    if categorical:
        levels = (
            melt_categories(df, categorical, ["source_table"])
            .groupBy("column_name", "level_name")
            .agg(*shares)
        )
        histograms.append(levels.drop("level_name"))

    psi = F.sum((col("batch") - col("train")) * log(col("batch") / col("train")))
    by_column = reduce(DataFrame.union, histograms).groupBy("column_name")
    return by_column.agg(count("*").alias("bin_count"), psi.alias("psi")).filter(
        lit(all(row_counts.values()))
    )
