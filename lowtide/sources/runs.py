"""Atomic publishing of job outputs.

Each run writes to a new numbered directory under the job's output directory and adds a completion marker
at the end. The job's current outputs are those of its latest complete run. A rerun therefore replaces all
outputs atomically, an interrupted run leaves them unchanged, and no result is ever overwritten or deleted.

Jobs with an as-of date store their runs under ``as_of=YYYY-MM-DD`` and number them across all dates. For
readers that do not use this library, the ``_CURRENT`` text file in the output directory lists the current runs.
"""

from __future__ import annotations

import logging
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract

from lowtide.sources import files

POINTER_FILE = "_CURRENT"

_RUN_NUMBER_DIGITS = 6
_RUN_PATTERN = "run-" + "[0-9]" * _RUN_NUMBER_DIGITS
_DATED_RUN_PATTERN = f"as_of=*/{_RUN_PATTERN}"
_COMPLETION_MARKER = "_COMPLETE"

logger = logging.getLogger(__name__)
_metadata_lock = threading.Lock()


def get_as_of_path(output: str, as_of: date) -> str:
    """Return the partition path for an as-of date under the output directory."""
    return f"{output}/as_of={as_of}"


@contextmanager
def new_run(
    spark: SparkSession, output: str, as_of: date | None = None
) -> Iterator[str]:
    """Yield a new run directory and publish it for the job, or the as-of date, if the ``with`` block succeeds."""
    pattern = _DATED_RUN_PATTERN if as_of else _RUN_PATTERN
    with _metadata_lock:
        run_numbers = [
            int(path[-_RUN_NUMBER_DIGITS:])
            for path in files.glob_paths(spark, f"{output}/{pattern}")
        ]
        run_dir = f"{get_as_of_path(output, as_of) if as_of else output}/run-{max(run_numbers, default=0) + 1:0{_RUN_NUMBER_DIGITS}d}"
        # Reserve the run number so that a concurrent job on the same output takes the next one or fails.
        files.create_empty_file(spark, f"{run_dir}/_STARTED")
    yield run_dir
    with _metadata_lock:
        files.create_empty_file(spark, f"{run_dir}/{_COMPLETION_MARKER}")
        pointer_text = "".join(
            f"{run}\n" for run in _find_latest_complete_runs(spark, output, pattern)
        )
        files.write_text_atomically(
            spark, f"{output}/{POINTER_FILE}", pointer_text, renew=True
        )
    logger.info("Published %s", run_dir)


def get_latest_run(spark: SparkSession, output: str) -> str:
    """Return the directory of the job's latest complete run."""
    runs = _find_latest_complete_runs(spark, output, _RUN_PATTERN)
    if not runs:
        raise FileNotFoundError(f"No complete run in {output}.")
    return f"{output}/{runs[0]}"


def list_current_runs(spark: SparkSession, output: str) -> list[str]:
    """Return the current run for each as-of date, oldest date first, as paths relative to ``output``."""
    return _find_latest_complete_runs(spark, output, _DATED_RUN_PATTERN)


def read_current(spark: SparkSession, output: str, table_name: str) -> DataFrame:
    """Read a table, such as ``scores`` or ``rollup``, from the current run of every as-of date.

    Adds ``as_of`` and ``run_no`` columns, and an ``is_latest`` flag for rows from the most recent date.
    """
    runs = list_current_runs(spark, output)
    if not runs:
        raise FileNotFoundError(f"No complete run in {output}.")
    df = spark.read.parquet(*(f"{output}/{run}/{table_name}" for run in runs))
    as_of, run_no = (
        regexp_extract("_metadata.file_path", r".*/as_of=([0-9-]+)/run-([0-9]+)/", n)
        for n in (1, 2)
    )
    is_latest = as_of == runs[-1].removeprefix("as_of=").partition("/")[0]
    run_columns = (
        as_of.cast("date").alias("as_of"),
        run_no.cast("int").alias("run_no"),
        is_latest.alias("is_latest"),
    )
    return df.select(
        *run_columns, *(df[column] for column in df.columns if column != "as_of")
    )


def _find_latest_complete_runs(
    spark: SparkSession, output: str, pattern: str
) -> list[str]:
    depth = pattern.count("/") + 1
    runs = [
        marker.split("/")[-depth - 1 : -1]
        for marker in files.glob_paths(
            spark, f"{output}/{pattern}/{_COMPLETION_MARKER}"
        )
    ]
    return list({tuple(run[:-1]): "/".join(run) for run in sorted(runs)}.values())
