"""Scratch storage for the narrow intermediate tables of ids and hashes written during deduplication."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from lowtide.runtime.session import get_shuffle_partitions
from lowtide.runtime.workspace import ScratchDirectory

_INPUT_BYTES_PER_FILE = 16 << 20
_MAX_TASKS_PER_FILE = 4


class CorpusScratch(ScratchDirectory):
    """Scratch directory that derives its target file count from the estimated corpus size."""

    def __init__(self, corpus: DataFrame):
        spark = corpus.sparkSession
        super().__init__(spark)
        estimated_bytes = int(
            corpus._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        )
        self._files = max(
            math.ceil(estimated_bytes / _INPUT_BYTES_PER_FILE),
            spark.sparkContext.defaultParallelism,
        )

    def shuffled(self, df: DataFrame) -> DataFrame:
        """Materialize shuffle output, repartitioning to avoid small files if there are too many shuffle partitions."""
        is_overpartitioned = (
            get_shuffle_partitions(df.sparkSession) > _MAX_TASKS_PER_FILE * self._files
        )
        return self.table(df.repartition(self._files) if is_overpartitioned else df)
