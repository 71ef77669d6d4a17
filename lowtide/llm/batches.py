"""Helpers for applying NumPy kernels to a DataFrame's text column in size-bounded chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lowtide.llm.documents import TEXT, clean_text
from lowtide.runtime.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Intermediate arrays are many times larger than the input text; at this size they still fit in the CPU cache.
CHUNK_BYTES = 1 << 20

# Spark's default limit allows document batches of tens of megabytes, held in both JVM and Python memory.
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20

Columns = Sequence[np.ndarray | pa.Array | list]


def chunk_ranges(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Return ``(start, end)`` ranges whose item sizes sum to about ``target_size``. Items are never split."""
    chunk_ids = (np.cumsum(sizes) - sizes) // target_size
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks of about ``max_bytes`` of text."""
    for batch in batches:
        for start, end in chunk_ranges(
            pc.binary_length(batch[TEXT]).to_numpy(), max_bytes
        ):
            yield batch.slice(start, end - start)


def map_texts(
    docs: DataFrame,
    passthrough_cols: Sequence[str | Column],
    kernel: Callable[[pa.Array], Columns],
    schema: str,
    max_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to each row's full text, returning ``passthrough_cols`` plus the columns in ``schema``."""
    return explode_texts(
        docs,
        passthrough_cols,
        lambda texts: (np.arange(len(texts)), *kernel(texts)),
        schema,
        max_bytes,
    )


def explode_texts(
    docs: DataFrame,
    passthrough_cols: Sequence[str | Column],
    kernel: Callable[[pa.Array], Columns],
    schema: str,
    max_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Like ``map_texts``, but emit any number of rows per text. The kernel's first column is the input row index.

    Sets the session's Arrow batch byte limit to ``BATCH_BYTES`` unless it is already configured.
    """
    if docs.sparkSession.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        docs.sparkSession.conf.set(_ARROW_BATCH_BYTES_CONF, BATCH_BYTES)
    input_df = docs.select(*passthrough_cols, clean_text().alias(TEXT))
    kernel_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(kernel_schema)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, max_bytes):
            row_indices, *columns = kernel(chunk[TEXT])
            output_batch = chunk.drop_columns([TEXT]).take(row_indices)
            for field, values in zip(arrow_schema, columns, strict=True):
                output_batch = output_batch.append_column(
                    field, pa.array(values, field.type)
                )
            yield output_batch

    return input_df.mapInArrow(
        apply_kernel, StructType([*input_df.schema[:-1], *kernel_schema])
    )


def sum_over_partitions(
    df: DataFrame,
    aggregate_partition: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum the per-partition matrices from ``aggregate_partition``. Only the total is collected to the driver."""
    columns = [f"c{i}" for i in range(shape[1])]

    def emit_nonzero_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrix = aggregate_partition(batches)
        row_indices = np.flatnonzero(matrix.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [row_indices, *matrix[row_indices].astype(float).T], ["line", *columns]
        )

    schema = ", ".join(["line bigint", *(f"{column} double" for column in columns)])
    row_indices, *sums = (
        df.mapInArrow(emit_nonzero_rows, schema)
        .groupBy("line")
        .sum(*columns)
        .toArrow()
        .columns
    )
    total = np.zeros(shape)
    total[row_indices.to_numpy()] = np.column_stack(
        [column.to_numpy() for column in sums]
    )
    return total
