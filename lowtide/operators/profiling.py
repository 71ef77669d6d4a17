"""Data profiling for snapshot tables: sizes, missing values, category levels and distributions."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from lowtide.functions import sql
from lowtide.functions.constants import literal_element_at
from lowtide.operators.columns import melt_finite, union_tables
from lowtide.operators.encoding import melt_categories
from lowtide.operators.ordering import top_k
from lowtide.operators.statistics import Moments, column_moments, exact_quantiles
from lowtide.runtime.sizing import create_small_dataframe
from lowtide.schema import ID, LABEL, numeric_columns, get_column_role

# Features whose distributions should be checked in every new training table.
KEY_FEATURES = (
    "arpu",
    "age",
    "x_90_d_activity_rate",
    "m1_daily_avg_bal",
    "m1_withdraw_total_value",
    "m1_received_total_value",
)

# At this many bandwidths, the Gaussian kernel underflows to exactly 0 in double precision.
_KERNEL_CUTOFF_BANDWIDTHS = 39

_SAMPLE_ROWS = 20


def preview(df: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the rows with the lowest ids, as a deterministic ``head`` for an unordered table.

    The ids are collected first, so the full-width scan can skip row groups that contain none of them.
    """
    return df.filter(
        col(ID).isin([row[0] for row in df.select(ID).orderBy(ID).take(num_rows)])
    )


def profile_table(df: DataFrame) -> DataFrame:
    """Return each column's position, type, role, row count and count of non-null, non-NaN values."""
    non_missing_counts = sql.array(
        f"count({sql.nan_as_null(sql.quoted(name)) if data_type in ('double', 'float') else sql.quoted(name)})"
        for name, data_type in df.dtypes
    )
    counts_df = df.selectExpr(
        "count(*) AS row_count",
        f"posexplode({non_missing_counts}) AS (position, filled_count)",
    )
    return counts_df.select(
        literal_element_at(df.columns, "position").alias("column_name"),
        (col("position") + 1).alias("column_no"),
        literal_element_at([data_type for _, data_type in df.dtypes], "position").alias(
            "data_type"
        ),
        literal_element_at(
            [get_column_role(field.name, field.dataType) for field in df.schema],
            "position",
        ).alias("column_role"),
        "row_count",
        "filled_count",
    )


def build_missing_report(df: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` columns with the most null or NaN values, excluding columns with none."""
    counts_df = profile_table(df).selectExpr(
        "column_name", "row_count - filled_count AS missing_count"
    )
    return top_k(
        counts_df.filter("missing_count > 0"),
        [-col("missing_count"), col("column_name")],
        k,
    )


def count_missing_cells(train: DataFrame, test: DataFrame) -> DataFrame:
    """Count each table's feature cells: total, missing, and missing with no training median to impute."""
    profiles_df = union_tables(train=profile_table(train), test=profile_table(test))
    missing_count = col("row_count") - col("filled_count")
    has_no_median = col("column_name").isin(_find_columns_without_finite_values(train))
    return (
        profiles_df.filter("column_role IN ('numeric', 'categorical')")
        .groupBy("source_table")
        .agg(
            F.sum("row_count").alias("cell_count"),
            F.sum(missing_count).alias("missing_cells"),
            F.sum(when(has_no_median, missing_count).otherwise(0)).alias(
                "missing_after_fill"
            ),
        )
    )


def _find_columns_without_finite_values(df: DataFrame) -> list[str]:
    """Return the numeric columns that have no finite values.

    One finite value rules a column out, so a small sample eliminates most. The rest are scanned in full.
    """
    columns = numeric_columns(df)
    sample_rows = df.selectExpr(
        *(sql.is_finite(sql.as_double(column)) for column in columns)
    ).take(_SAMPLE_ROWS)
    candidate_cols = [
        column
        for position, column in enumerate(columns)
        if not any(row[position] for row in sample_rows)
    ]
    moments_by_col = column_moments(df, candidate_cols) if candidate_cols else {}
    return [column for column in candidate_cols if column not in moments_by_col]


def compute_class_distribution(df: DataFrame) -> DataFrame:
    """Return the count and fraction of rows for each label present."""
    class_structs = [
        struct(
            lit(label).alias(LABEL), count_if(col(LABEL) == label).alias("row_count")
        )
        for label in (0, 1)
    ]
    counts_df = df.agg(
        array(*class_structs).alias("classes"), count("*").alias("rows")
    ).select(inline("classes"), "rows")
    return counts_df.filter("row_count > 0").selectExpr(
        LABEL, "row_count", "row_count / rows AS row_share"
    )


def build_category_level_report(
    train: DataFrame, test: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count each category level in both tables, to reveal levels that an encoder would treat as unseen."""
    levels_df = union_tables(
        train=melt_categories(train, columns), test=melt_categories(test, columns)
    ).dropna()
    counts_df = levels_df.groupBy("column_name", "level_name").agg(
        *(
            count_if(col("source_table") == table).alias(f"{table}_rows")
            for table in ("train", "test")
        )
    )
    found_in = (
        when(col("test_rows") == 0, "train")
        .when(col("train_rows") == 0, "test")
        .otherwise("both")
    )
    return counts_df.withColumn("found_in", found_in)


def compute_histograms(
    df: DataFrame, columns: Sequence[str] = KEY_FEATURES, bins: int | None = None
) -> DataFrame:
    """Return the non-empty equal-width bins of each listed column that exists. The last bin is right-inclusive.

    If ``bins`` is omitted, use the larger of the Sturges and Freedman-Diaconis bin counts.
    """
    columns = [column for column in columns if column in df.columns]
    quartiles = {} if bins else exact_quantiles(df, columns, [0.25, 0.75])
    bin_specs = [
        (
            columns.index(name),
            name,
            m.minimum,
            m.maximum - m.minimum,
            bins or _auto_bin_count(m, *quartiles[name]),
        )
        for name, m in column_moments(df, columns).items()
    ]
    schema = (
        "position int, column_name string, low double, span double, bin_count bigint"
    )
    values_df = melt_finite(df, columns).join(
        broadcast(create_small_dataframe(df.sparkSession, bin_specs, schema)),
        "position",
    )
    bin_no = expr(
        "least(floor(try_divide((value - low) * bin_count, span)), bin_count - 1)"
    ).alias("bin_no")
    return (
        values_df.groupBy("column_name", bin_no, "bin_count", "low", "span")
        .count()
        .selectExpr(
            "column_name",
            "bin_no",
            "bin_count",
            "low + bin_no * span / bin_count AS bin_start",
            "low + (bin_no + 1) * span / bin_count AS bin_end",
            "count AS row_count",
        )
    )


def _auto_bin_count(
    moments: Moments, first_quartile: float, third_quartile: float
) -> int:
    if moments.is_constant:
        return 1
    bin_count = math.log2(moments.count) + 1
    if third_quartile > first_quartile:
        span = moments.maximum - moments.minimum
        bin_count = max(
            bin_count,
            span * moments.count ** (1 / 3) / (2 * (third_quartile - first_quartile)),
        )
    if bin_count >= 1 << 63:
        raise ValueError(
            f"The data call for {bin_count:.3g} bins, which no bigint can number. Give a number of bins."
        )
    return math.ceil(bin_count)


def estimate_densities(
    df: DataFrame, columns: Sequence[str] = KEY_FEATURES, num_points: int = 200
) -> DataFrame:
    """Compute a Gaussian KDE with Scott's bandwidth on an evenly spaced grid for each non-constant column.

    Each distinct value contributes once, weighted by its count, to the grid points within the kernel cutoff.
    """
    columns = [column for column in columns if column in df.columns]
    kde_specs = [
        (
            columns.index(name),
            name,
            m.count,
            m.minimum,
            m.maximum - m.minimum,
            _scott_bandwidth(m),
        )
        for name, m in column_moments(df, columns).items()
        if not m.is_constant
    ]
    schema = "position int, column_name string, rows bigint, low double, span double, bandwidth double"
    kde_specs_df = create_small_dataframe(df.sparkSession, kde_specs, schema)
    max_index = num_points - 1
    x = f"(low + point_no * span / {max_index})"
    start_index = f"int(greatest(floor((value - {_KERNEL_CUTOFF_BANDWIDTHS} * bandwidth - low) / span * {max_index}), 0))"
    end_index = f"int(least(ceil((value + {_KERNEL_CUTOFF_BANDWIDTHS} * bandwidth - low) / span * {max_index}), {max_index}))"
    kernel_sums_df = (
        melt_finite(df, columns)
        .groupBy("position", "value")
        .count()
        .join(broadcast(kde_specs_df), "position")
        .selectExpr("*", f"explode(sequence({start_index}, {end_index})) AS point_no")
        .selectExpr(
            "position", "point_no", "count", f"try_divide({x} - value, bandwidth) AS z"
        )
        .groupBy("position", "point_no")
        .agg(expr("sum(count * exp(-z * z / 2)) AS kernels"))
    )
    grid_df = kde_specs_df.selectExpr(
        "*", f"explode(sequence(0, {max_index})) AS point_no"
    )
    density = "try_divide(coalesce(kernels, 0D) / rows, bandwidth * sqrt(2 * pi())) AS density"
    return grid_df.join(kernel_sums_df, ["position", "point_no"], "left").selectExpr(
        "column_name", "point_no", f"{x} AS x", density
    )


def _scott_bandwidth(moments: Moments) -> float:
    sample_variance = moments.variance * moments.count / (moments.count - 1)
    return math.sqrt(sample_variance) * moments.count ** (-1 / 5)
