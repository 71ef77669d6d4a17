"""Helpers for creating and repartitioning small DataFrames and collecting them with row limits."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Inputs in this size range benefit from repartitioning but may be too small for Spark to split automatically.
_REPARTITION_MIN_BYTES = 512 << 10
_REPARTITION_MAX_BYTES_PER_CORE = 16 << 20


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores, by ``keys`` or round-robin, before expensive per-row work.

    A Parquet row group is read by one task, and a 100 MB table may have only one row group.
    Larger inputs are already partitioned by the scan and are returned unchanged to avoid a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return (
        df.repartition(num_cores, *keys)
        if _REPARTITION_MIN_BYTES
        <= size_bytes
        <= num_cores * _REPARTITION_MAX_BYTES_PER_CORE
        else df
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow so the optimizer has accurate size statistics."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_if_small(df: DataFrame, max_rows: int) -> list[Row] | None:
    """Collect all rows, or return None if there are more than ``max_rows``. Fetches at most one extra row."""
    rows = df.take(max_rows + 1)
    return rows if len(rows) <= max_rows else None


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a column metadata or model table, raising ValueError if it exceeds ``max_rows``."""
    rows = collect_if_small(df, max_rows)
    if rows is None:
        raise ValueError(f"Expected at most {max_rows} {description}.")
    return rows
