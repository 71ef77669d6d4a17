"""Joins, deduplication and upserts that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnull,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from lowtide.functions import sql
from lowtide.runtime.workspace import checkpointed
from lowtide.schema import ID

MAX_BROADCAST_BYTES = 32 << 20
ROWS_PER_TASK = 250_000

# A key outside the 10,000 most frequent has less than 0.01% of the rows and needs no salting.
MAX_SALTED_KEYS = 10_000


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join a large DataFrame to a lookup table whose size is not known in advance.

    The lookup is measured first and broadcast if it is small. Otherwise this falls back to ``salted_join``.
    The lookup is read twice, so materialize it first if it is expensive to compute.
    """
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, spread_by, how)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast. Measuring its size requires a full scan."""
    return (
        df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    ) <= MAX_BROADCAST_BYTES


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], spread_by: str, how: str
) -> DataFrame:
    """Run a shuffle join, salting hot and null keys with the hash of ``spread_by`` to distribute them across tasks."""
    keys = list(keys)
    key_tasks = rows.groupBy(*keys).agg(
        ceil(count("*") / ROWS_PER_TASK).alias("_tasks")
    )
    hot_keys = broadcast(
        checkpointed(
            key_tasks.filter("_tasks > 1")
            .orderBy(desc("_tasks"))
            .limit(MAX_SALTED_KEYS)
        )
    )
    tasks = coalesce("_tasks", lit(1))
    null_key = reduce(or_, map(isnull, keys))
    hashed = xxhash64(spread_by)
    salted = rows.join(hot_keys, keys, "left").withColumn(
        "_salt", when(null_key, hashed).otherwise(pmod(hashed, tasks))
    )
    replicated = lookup.join(hot_keys, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), tasks - 1))
    )
    return (
        salted.drop("_tasks")
        .join(replicated.drop("_tasks"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def attach_features(df: DataFrame, *feature_dfs: DataFrame) -> DataFrame:
    """Left-join each feature DataFrame to ``df``, matching rows by id rather than by position."""
    return reduce(
        lambda joined, feature_df: joined.join(feature_df, ID, "left"), feature_dfs, df
    )


def deduplicate(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key in a batch or streaming DataFrame.

    In batch queries Spark deduplicates map-side before the shuffle. In streaming it does not, so all duplicates
    of a hot key would land in one task. Streams are therefore deduplicated within each Arrow batch first.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "_row", pa.array(np.arange(len(batch)))
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )["_row_min"]
            yield batch.take(first_indices.combine_chunks())

    return (
        df.mapInArrow(deduplicate_batches, df.schema) if df.isStreaming else df
    ).dropDuplicates(keys)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key.

    Uses an aggregate rather than a window, so each task shuffles only one row per key.
    """
    latest = df.groupBy(*keys).agg(max_by(struct("*"), struct(*order_by)).alias("_row"))
    return latest.select("_row.*")


def filter_newer_rows(
    rows: DataFrame, existing: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep rows whose key is not in ``existing``, or whose ``order_by`` values exceed the existing row's."""
    existing_versions = existing.select(*keys, struct(*order_by).alias("_stored"))
    is_newer = col("_stored").isNull() | (struct(*order_by) > col("_stored"))
    return (
        rows.join(existing_versions, list(keys), "left")
        .filter(is_newer)
        .drop("_stored")
    )


def upsert_rows(
    existing: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``updates`` into ``existing``, replacing rows with matching keys and inserting the rest."""
    unchanged = existing.join(updates.select(*keys), list(keys), "left_anti")
    return unchanged.selectExpr(*map(sql.quoted, existing.columns)).unionByName(updates)
