"""Attach per-group aggregates to every row, with handling for skewed keys."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast

from lowtide.runtime.session import get_shuffle_partitions

# A key is hot once it reaches about half an average task's rows, so there are at most twice as many hot keys as tasks.
_SAMPLE_ROWS_PER_TASK = 40
_MIN_HOT_KEY_ROWS = 100


def find_hot_keys(rows: DataFrame, key: str) -> pa.Table:
    """Find keys that would overload a task, using a sample whose size depends only on the number of tasks."""
    row_count = rows.count()
    fraction = min(
        _SAMPLE_ROWS_PER_TASK
        * get_shuffle_partitions(rows.sparkSession)
        / max(row_count, 1),
        1.0,
    )
    keys, counts = pc.value_counts(
        rows.select(key).sample(fraction, seed=0).toArrow()[key]
    ).flatten()
    return pa.table(
        {
            key: keys.filter(
                counts.to_numpy()
                >= max(_SAMPLE_ROWS_PER_TASK / 2, _MIN_HOT_KEY_ROWS * fraction)
            )
        }
    )


def with_group_aggregates(
    rows: DataFrame, key: str, hot_keys: pa.Table | None = None, **aggregates: Column
) -> DataFrame:
    """Add aggregates over all rows with the same ``key``, which must be short and non-null.

    Small groups use one shuffle and a window. To avoid skew, ``hot_keys`` use partial aggregation and a
    broadcast join instead. The choice of hot keys affects only the query plan, never the result.
    Unless an empty ``hot_keys`` table is passed, ``rows`` is scanned several times and should be materialized.
    """
    hot_keys = find_hot_keys(rows, key) if hot_keys is None else hot_keys
    window_exprs = {
        name: expr.over(Window.partitionBy(key)) for name, expr in aggregates.items()
    }
    if not hot_keys.num_rows:
        return rows.withColumns(window_exprs)

    broadcast_keys = broadcast(rows.sparkSession.createDataFrame(hot_keys))
    hot_rows = rows.join(broadcast_keys, key, "left_semi")
    other_rows = rows.join(broadcast_keys, key, "left_anti")
    hot_aggregates = hot_rows.groupBy(key).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return other_rows.withColumns(window_exprs).unionByName(
        rows.join(broadcast(hot_aggregates), key)
    )
