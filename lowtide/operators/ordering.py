"""Global ordering without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
)

from lowtide.runtime.workspace import checkpointed

# Per the Spark docs, the lower 33 bits of monotonically_increasing_id hold the row index within a partition.
_ROW_INDEX_MASK = (1 << 33) - 1


def range_partition_and_sort(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Sort across partitions, adding the partition id as ``range_no`` and the row index within it as ``row_no``."""
    sorted_df = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    row_no = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    return sorted_df.withColumns({"range_no": spark_partition_id(), "row_no": row_no})


def add_row_number(
    df: DataFrame, group_col: str, order_col: str, output_col: str
) -> DataFrame:
    """Add a 0-based row number within each group. Scales to groups too large for a single task."""
    sorted_df = checkpointed(range_partition_and_sort(df, [group_col, order_col]))
    range_stats_df = sorted_df.groupBy(group_col, "range_no").agg(
        count("*").alias("rows"), F.min("row_no").alias("first_row")
    )
    preceding_rows = F.sum("rows").over(
        Window.partitionBy(group_col).orderBy("range_no")
    ) - col("rows")
    offsets_df = range_stats_df.select(
        group_col, "range_no", (preceding_rows - col("first_row")).alias("offset")
    )
    joined_df = sorted_df.join(offsets_df, [group_col, "range_no"])
    return joined_df.select(
        *df.columns, (col("offset") + col("row_no")).alias(output_col)
    )


def add_running_total(
    df: DataFrame, group_col: str, order_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the sum of ``value_col`` over the preceding rows of each group. Scales to groups too large for a single task.

    ``order_col`` must be unique within each group.
    """
    sorted_df = checkpointed(range_partition_and_sort(df, [group_col, order_col]))
    range_totals_df = sorted_df.groupBy(group_col, "range_no").agg(
        F.sum(value_col).alias("total")
    )
    range_offset = F.sum("total").over(
        Window.partitionBy(group_col).orderBy("range_no")
    ) - col("total")
    sum_within_range = F.sum(value_col).over(
        Window.partitionBy(group_col, "range_no").orderBy(order_col)
    ) - col(value_col)
    joined_df = sorted_df.join(
        range_totals_df.select(group_col, "range_no", range_offset.alias("offset")),
        [group_col, "range_no"],
    )
    return joined_df.select(
        *df.columns, (col("offset") + sum_within_range).alias(output_col)
    )


def top_k(df: DataFrame, order_cols: Sequence[Column], k: int) -> DataFrame:
    """Return the first ``k`` rows by ascending ``order_cols``, with their 1-based position as ``place``.

    Each task keeps only its local top ``k``, which avoids a full sort. Negate a key to sort descending.
    """
    top_df = df.orderBy(*order_cols).limit(k)
    keyed_row = struct(struct(*order_cols).alias("key"), struct("*").alias("row"))
    ranked_df = top_df.agg(sort_array(collect_list(keyed_row)).alias("entries")).select(
        posexplode("entries")
    )
    return ranked_df.select("col.row.*", (col("pos") + 1).alias("place"))
