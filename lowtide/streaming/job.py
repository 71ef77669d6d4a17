"""A handle for managing a running streaming job."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

_POLL_SECONDS = 5


@dataclass(frozen=True)
class StreamingJob:
    """A job's streaming queries and a function that reads their result table.

    Checkpoints are stored in the job's output directory, so restarting with the same directory resumes the job.
    """

    queries: Sequence[StreamingQuery]
    result: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for all queries to terminate and return the result. If one fails, stop the others."""
        try:
            while not all(
                [query.awaitTermination(_POLL_SECONDS) for query in self.queries]
            ):
                continue
        finally:
            self.stop()
        return self.result()

    def stop(self) -> None:
        """Stop all queries."""
        for query in self.queries:
            query.stop()
