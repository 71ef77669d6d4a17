"""Fault injection: fail the first attempt of a third of the tasks that write a checkpoint or run Python code."""

import json
import subprocess
import sys
from collections.abc import Callable
from pathlib import Path
from unittest.mock import patch

from pyspark import TaskContext

from lowtide.runtime.session import build_session


def run_with_failures(job: Callable, data_dir: str, work_dir: Path) -> tuple[list, int]:
    """Run ``job(spark, data_dir)`` with injected failures and return its result and the failed task count.

    Retries require a separate Spark session. Running it in ``work_dir`` keeps the package off the workers' path.
    """
    script = (
        f"import sys; sys.path.append({str(Path(__file__).parents[1])!r}); import {job.__module__}, {__name__};"
        f"{__name__}.main({job.__module__}.{job.__name__}, {data_dir!r})"
    )
    subprocess.run(
        [sys.executable, "-c", script], cwd=work_dir, check=True, timeout=900
    )
    return json.loads((work_dir / "result.json").read_text()), len(
        list(work_dir.glob("failures/*"))
    )


def main(job: Callable, data_dir: str) -> None:
    """Run the job, writing its result to the working directory and a marker file per failed task to ``failures``."""
    failures_dir = Path.cwd() / "failures"
    failures_dir.mkdir()
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.checkpoint.dir": str(Path.cwd() / "shared"),
    }
    spark = build_session("local[4,2]", settings)
    spark.sparkContext.setLogLevel("OFF")
    dataframe_class = type(spark.range(1))
    map_in_arrow = dataframe_class.mapInArrow
    checkpoint = dataframe_class.checkpoint

    def flaky_map(df, function, schema):
        def process_and_inject_failure(batches):
            yield from function(batches)
            task_context = TaskContext.get()
            if (
                task_context.attemptNumber() == 0
                and task_context.partitionId() % 3 == 0
            ):
                (failures_dir / str(task_context.taskAttemptId())).touch()
                raise InterruptedError("Failing on purpose.")

        return map_in_arrow(df, process_and_inject_failure, schema)

    def flaky_checkpoint(df):
        return checkpoint(flaky_map(df, lambda batches: batches, df.schema))

    with patch.multiple(
        dataframe_class, mapInArrow=flaky_map, checkpoint=flaky_checkpoint
    ):
        Path("result.json").write_text(json.dumps(job(spark, data_dir)))
