"""Spark session setup and job execution helpers."""

from __future__ import annotations

import sys
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager
from itertools import islice
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_CANCEL_INTERVAL_SECONDS = 0.02


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with default settings. If ``master`` is omitted, use the spark-submit master.

    The library does not depend on these defaults and works with any session.
    """
    builder = SparkSession.builder.appName("lowtide").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS, None) is None:
        spark.conf.set(_SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int | None = None
) -> list[Any]:
    """Run independent Spark actions concurrently, limited to ``at_once`` if set, and return results in order.

    Iterative fits leave cores idle between jobs, so running several concurrently improves utilization.
    """
    with ThreadPoolExecutor(at_once or len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def get_first_result(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int
) -> Any:
    """Return the first non-None result in action order, running up to ``at_once`` Spark actions concurrently.

    Remaining actions are cancelled or never submitted, and none is still running when this call returns.
    """
    sc = spark.sparkContext
    job_tag = f"unneeded-{uuid.uuid4().hex}"

    def run_with_job_tag(action: Callable[[], Any]) -> Any:
        sc.addJobTag(job_tag)
        return action()

    with ThreadPoolExecutor(at_once) as pool:
        submissions = (
            pool.submit(inheritable_thread_target(spark)(run_with_job_tag), action)
            for action in actions
        )
        running = list(islice(submissions, at_once))
        try:
            while running:
                if (result := running[0].result()) is not None:
                    return result
                running = [*running[1:], *islice(submissions, 1)]
            return None
        finally:
            # Cancellation misses an action that is between jobs, so retry until all have finished.
            while wait(running, _CANCEL_INTERVAL_SECONDS).not_done:
                sc.cancelJobsWithTag(job_tag)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a ``with`` block."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
