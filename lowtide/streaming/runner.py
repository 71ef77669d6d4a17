"""Shared streaming utilities: the file source and exactly-once micro-batch processing.

The jobs intentionally use no watermark. Transactions can be posted weeks late and duplicates later still,
so a watermark would drop the late rows and double-count the duplicates. State is stored in RocksDB
instead, where it is bounded by disk rather than by memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from lowtide.sources import files
from lowtide.sources.versioned import VersionedTable

# State store defaults, each applied only if the session does not already set it.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a directory of Parquet files, or a single Parquet file, as a stream."""
    if files.is_file(spark, path):
        # The file source accepts a directory or a glob pattern, but not a plain file path.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


def start_upsert_stream(
    stream_df: DataFrame,
    table: VersionedTable,
    checkpoint_path: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that upserts the updated rows of a streaming aggregation into ``table``."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.newest_version() < batch_id:
            table.upsert(batch_df, batch_id)
        else:
            # This batch was written before a restart, but must still be evaluated to commit its state.
            batch_df.write.format("noop").mode("append").save()

    return start_foreach_batch(stream_df, upsert_batch, checkpoint_path, interval)


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch's new or updated rows and its id.

    The last batch may be replayed after a restart, so ``process_batch`` must use the batch id as the table version.
    It must evaluate a stateful batch fully and exactly once, for example by checkpointing the batch.
    Without a trigger ``interval`` such as "1 minute", the query processes all available data and terminates.
    """
    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return _start_query(stream_df.sparkSession, writer, checkpoint_path, interval)


def start_append_stream(
    stream_df: DataFrame, path: str, checkpoint_path: str, interval: str | None
) -> StreamingQuery:
    """Start a query that appends to a Parquet table. Its commit log ensures Spark reads each row exactly once."""
    return _start_query(
        stream_df.sparkSession,
        stream_df.writeStream.format("parquet").option("path", path),
        checkpoint_path,
        interval,
    )


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_path: str,
    interval: str | None,
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _state_settings(spark):
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )


@contextmanager
def _state_settings(spark: SparkSession) -> Iterator[None]:
    """Apply state store defaults temporarily, since a query copies the session config when it starts."""
    unset_keys = [key for key in STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
