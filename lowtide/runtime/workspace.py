"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lowtide.runtime.session import is_local
from lowtide.sources.files import remove_owned_directory

SHARED_DIR_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    with _setup_lock:
        shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
        if not shared_dir:
            if not is_local(spark):
                raise RuntimeError(
                    f"Set {SHARED_DIR_SETTING} to a folder that all executors share."
                )
            shared_dir = tempfile.mkdtemp(prefix="lowtide-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, preserving its partitioning and truncating its lineage."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


class TemporaryCheckpoint:
    """A large, short-lived checkpoint. As a context manager, it returns ``table`` and deletes it on exit."""

    def __init__(self, df: DataFrame):
        self.table = checkpointed(df)
        self._own_folder = self.table._jdf.logicalPlan().rdd().getCheckpointFile().get()

    def remove(self) -> None:
        """Delete this checkpoint's directory, after which ``table`` cannot be read."""
        remove_owned_directory(self.table.unpersist().sparkSession, self._own_folder)

    def __enter__(self) -> DataFrame:
        return self.table

    def __exit__(self, *exc_info) -> None:
        self.remove()


def materialize_as_parquet(
    df: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Materialize ``df`` as Parquet for reads that benefit from column or partition pruning.

    Partition columns come last in the result.
    """
    return _write_and_reload(df, new_temp_path(df.sparkSession, "table"), partition_by)


class ScratchDirectory:
    """A temporary directory for one operation's intermediate tables, deleted when its ``with`` block exits.

    Any result needed afterwards must be written elsewhere or checkpointed before the block exits.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._own_folder = new_temp_path(spark, "scratch")

    def table(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Materialize ``df`` as Parquet. Partition columns come last in the result."""
        return _write_and_reload(
            df, f"{self._own_folder}/{uuid.uuid4().hex}", partition_by
        )

    def __enter__(self) -> ScratchDirectory:
        return self

    def __exit__(self, *exc_info) -> None:
        remove_owned_directory(self._spark, self._own_folder)


def _write_and_reload(
    df: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
