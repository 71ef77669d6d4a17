"""Global score ranking, with ties assigned their average rank.

Ranks put differently calibrated models on a common scale. Scores are bucketed at approximate
quantiles and ranked within each bucket; bucket sizes are counted exactly, so the approximation
affects only load balancing. Every split value gets its own bucket. A score shared by a large
fraction of the rows is always a split value, and is ranked from its count alone.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from lowtide.functions import sql
from lowtide.functions.constants import literal_element_at
from lowtide.functions.scores import weighted_sum
from lowtide.operators.columns import melt
from lowtide.runtime.session import get_shuffle_partitions

# Buckets and salts are hash-partitioned, so each partition needs several of them to balance the load.
BUCKETS_PER_PARTITION = 8
SALTS_PER_PARTITION = 256


@dataclass(frozen=True)
class Ranking:
    """A DataFrame with rank positions for its ranked score columns, and the non-missing count of each."""

    table: DataFrame
    counts: Mapping[str, int]

    @staticmethod
    def position(score: str) -> str:
        """Return the name of the column holding the score's 1-based ascending position."""
        return f"_{score}_position"

    def rank(self, score: str) -> Column:
        """Return the score's position divided by the row count, a normalized rank in (0, 1]."""
        return self.blend([score], [1])

    def blend(self, scores: Sequence[str], weights: Sequence[int]) -> Column:
        """Return the weighted mean of the scores' ranks. Integer ``weights`` ensure equal blends tie exactly."""
        total = weighted_sum([self.position(score) for score in scores], weights)
        return try_divide(total, lit(sum(weights) * self.counts[scores[0]]))


def bucket_of(score: str) -> str:
    """Return the name of the bucket column that ``bucket_scores`` adds for the score."""
    return f"_{score}_bucket"


def bucket_scores(df: DataFrame, scores: Sequence[str], num_buckets: int) -> DataFrame:
    """Add an ascending bucket number for each score; null for a missing score.

    A bucket holds either a single distinct value or at most ``1.5 / num_buckets`` of the rows.
    """
    # Adding zero normalizes -0.0 to 0.0; a binary search would otherwise treat them as distinct.
    value_exprs = {
        f"_{score}_value": expr(f"{sql.nan_as_null(sql.as_double(score))} + 0D")
        for score in scores
    }
    prepared_df = df.withColumns(value_exprs)
    quantiles = prepared_df.approxQuantile(
        list(value_exprs),
        [i / num_buckets for i in range(num_buckets + 1)],
        0.25 / num_buckets,
    )
    splits = [
        sorted(
            {
                -math.inf,
                0.0,
                math.inf,
                *boundaries,
                *(math.nextafter(boundary, math.inf) for boundary in boundaries),
            }
        )
        for boundaries in quantiles
    ]
    output_cols = [bucket_of(score) for score in scores]
    bucketed_df = Bucketizer(
        splitsArray=splits, inputCols=list(value_exprs), outputCols=output_cols
    ).transform(prepared_df)
    return bucketed_df.select(
        *map(sql.quoted, df.columns),
        *(col(name).cast("int").alias(name) for name in output_cols),
    )


@dataclass(frozen=True)
class _BucketStats:
    """Statistics for the bucket that contains a row's score."""

    rows_below: Column
    rows: Column
    single_value: Column

    @property
    def middle(self) -> Column:
        return self.rows_below + (self.rows + 1) / 2


def _compute_bucket_stats(
    bucketed: DataFrame, scores: Sequence[str]
) -> tuple[dict[str, _BucketStats], dict[str, int]]:
    bucket_structs = [
        sql.struct(bucket=bucket_of(score), score=sql.as_double(score))
        for score in scores
    ]
    stats_rows = (
        melt(bucketed, bucket_structs)
        .filter("value.bucket IS NOT NULL")
        .groupBy("position", "value.bucket")
        .agg(count("*"), F.min("value.score") == F.max("value.score"))
        .collect()
    )
    num_buckets = max((row.bucket for row in stats_rows), default=0) + 1
    sizes = {score: [0] * num_buckets for score in scores}
    single_value_flags = {score: [False] * num_buckets for score in scores}
    for position, bucket, row_count, is_single_value in stats_rows:
        sizes[scores[position]][bucket] = row_count
        single_value_flags[scores[position]][bucket] = is_single_value
    bucket_stats = {
        score: _BucketStats(
            rows_below=literal_element_at(
                [0, *accumulate(sizes[score])], bucket_of(score), "bigint"
            ),
            rows=literal_element_at(sizes[score], bucket_of(score), "bigint"),
            single_value=literal_element_at(
                single_value_flags[score], bucket_of(score), "boolean"
            ),
        )
        for score in scores
    }
    return bucket_stats, {score: sum(sizes[score]) for score in scores}


def rank_scores(df: DataFrame, scores: Sequence[str]) -> Ranking:
    """Compute exact rank positions with one shuffle per score column. Missing scores get null.

    ``df`` is read three times, so materialize it first if it is expensive. It should have an id column:
    rows sharing a skewed score are spread across tasks by salting with the hash of the whole row.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    ranked_df = bucket_scores(df, scores, BUCKETS_PER_PARTITION * num_partitions)
    bucket_stats, counts = _compute_bucket_stats(ranked_df, scores)
    salt = pmod(
        xxhash64(*map(sql.quoted, df.columns)),
        lit(SALTS_PER_PARTITION * num_partitions),
    )
    for score, bucket in bucket_stats.items():
        window = Window.partitionBy(
            bucket_of(score), when(~bucket.single_value, 0).otherwise(salt)
        ).orderBy(score)
        min_rank = F.rank().over(window)
        max_rank = count("*").over(window)
        position = when(bucket.single_value, bucket.middle).otherwise(
            bucket.rows_below + (min_rank + max_rank) / 2
        )
        ranked_df = ranked_df.withColumn(Ranking.position(score), position).drop(
            bucket_of(score)
        )
    return Ranking(ranked_df, counts)


def estimate_ranks(
    df: DataFrame, scores: Sequence[str], error: float = 0.0015
) -> Ranking:
    """Estimate rank positions to within ``error`` times the row count, without shuffling input rows.

    Equal scores get equal positions, and a higher score never gets a lower one.
    """
    bucketed_df = bucket_scores(df, scores, math.ceil(0.75 / error))
    bucket_stats, counts = _compute_bucket_stats(bucketed_df, scores)
    ranked_df = bucketed_df.withColumns(
        {
            Ranking.position(score): bucket.middle
            for score, bucket in bucket_stats.items()
        }
    )
    return Ranking(ranked_df.drop(*map(bucket_of, scores)), counts)


def rank_normalize(
    df: DataFrame, output_cols: Mapping[str, str], exact: bool = True
) -> DataFrame:
    """Add each score's normalized rank in (0, 1]. ``output_cols`` maps score columns to output column names."""
    ranking = (rank_scores if exact else estimate_ranks)(df, list(output_cols))
    return ranking.table.select(
        *df.columns,
        *(ranking.rank(score).alias(name) for score, name in output_cols.items()),
    )
