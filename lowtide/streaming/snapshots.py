"""Streaming jobs for snapshot ingestion, feature engineering and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from lowtide.models.scorecard import Scorecard
from lowtide.operators import deliveries
from lowtide.operators.cleaning import clean_features
from lowtide.operators.columns import dictionary_schema
from lowtide.operators.deliveries import LINE_KEY, NO_HEADER, VERSION_ORDER
from lowtide.operators.features import build_features
from lowtide.runtime.session import cached, run_concurrently
from lowtide.runtime.sizing import spread
from lowtide.schema import ID
from lowtide.sources.versioned import VersionedTable, hash_bucket
from lowtide.streaming.job import StreamingJob
from lowtide.streaming.runner import start_foreach_batch

ALERT_COLUMNS = (ID, "probability", "region", "segment")


def snapshot_features(
    snapshots: DataFrame,
    output: str,
    interval: str | None = None,
    keep_versions: int | None = None,
) -> StreamingJob:
    """Append the 467 cleaned features of each incoming snapshot to ``features``."""
    table = VersionedTable(
        snapshots.sparkSession, f"{output}/features", keep_versions=keep_versions
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Build features before cleaning, so that statistics skip a missing month instead of treating it as zero.
        features_df = build_features(spread(batch_df, ID), flow_trends=False, fill=0.0)
        table.upsert(clean_features(features_df, batch_df.columns), batch_id)

    return StreamingJob(
        [
            start_foreach_batch(
                snapshots, process_batch, f"{output}/checkpoint", interval
            )
        ],
        table.read,
    )


def score_snapshots(
    snapshots: DataFrame,
    scorecard: Scorecard,
    output: str,
    interval: str | None = None,
    keep_versions: int | None = None,
) -> StreamingJob:
    """Append each incoming snapshot's probability to ``scores`` and upsert at-risk snapshots into ``alerts``."""
    spark = snapshots.sparkSession
    scores_table = VersionedTable(
        spark, f"{output}/scores", keep_versions=keep_versions
    )
    alerts_table = VersionedTable(
        spark, f"{output}/alerts", [ID], keep_versions=keep_versions
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            scorecard.transform(batch_df).select(*ALERT_COLUMNS, "predicted")
        ) as scored_df:
            scores_table.upsert(scored_df.select(ID, "probability"), batch_id)
            alerts_table.upsert(
                scored_df.filter("predicted = 1").select(*ALERT_COLUMNS), batch_id
            )

    return StreamingJob(
        [
            start_foreach_batch(
                snapshots, process_batch, f"{output}/checkpoint", interval
            )
        ],
        alerts_table.read,
    )


def snapshot_deliveries(
    lines: DataFrame,
    dictionary: DataFrame,
    output: str,
    interval: str | None = None,
    keep_versions: int | None = None,
) -> StreamingJob:
    """Upsert each snapshot's latest delivered version into ``snapshots`` and invalid lines into ``quarantine``.

    A line that arrives before its delivery's header (line 1) cannot be parsed yet. It is quarantined as
    missing a header and reprocessed when a header arrives in the same delivery bucket. Each batch reads and
    writes only the buckets for its own deliveries and ids.
    """
    spark = lines.sparkSession
    schema = dictionary_schema(dictionary)
    delivery_bucket_expr = hash_bucket(spark, "delivery_id")
    missing_header_expr = f"int(reason = '{NO_HEADER}')"
    headers_table = VersionedTable(
        spark,
        f"{output}/first_lines",
        ["delivery_id"],
        [delivery_bucket_expr],
        keep_versions,
    )
    quarantine_table = VersionedTable(
        spark,
        f"{output}/quarantine",
        LINE_KEY,
        [missing_header_expr, delivery_bucket_expr],
        keep_versions,
    )
    snapshots = VersionedTable(
        spark, f"{output}/snapshots", [ID], [hash_bucket(spark, ID)], keep_versions
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_headers_df = batch_df.filter("line_no = 1").distinct()
        headers_table.upsert(new_headers_df, batch_id)
        pending_df, retry_partitions = batch_df, set()
        if quarantine_table.exists(batch_id - 1):
            retry_partitions = quarantine_table.partitions_of(
                new_headers_df.withColumn("reason", lit(NO_HEADER))
            )
            pending_df = batch_df.unionByName(
                quarantine_table.read(batch_id - 1, retry_partitions).drop("reason")
            )
        bucket_headers_df = headers_table.read(
            batch_id, headers_table.partitions_of(pending_df)
        )
        matched_headers_df = bucket_headers_df.join(
            pending_df.select("delivery_id").distinct(), "delivery_id", "left_semi"
        )
        with deliveries.classify_once(
            pending_df, schema, matched_headers_df
        ) as classified_df:
            latest_df = deliveries.typed_records(
                deliveries.newest_versions(classified_df), schema
            )
            run_concurrently(
                spark,
                lambda: snapshots.upsert_newer(latest_df, VERSION_ORDER, batch_id),
                lambda: quarantine_table.upsert(
                    deliveries.rejected_lines(classified_df, ["delivered_at"]),
                    batch_id,
                    retry_partitions,
                ),
            )

    return StreamingJob(
        [start_foreach_batch(lines, process_batch, f"{output}/checkpoint", interval)],
        snapshots.read,
    )
