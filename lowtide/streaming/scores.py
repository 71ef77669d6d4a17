"""Streaming jobs for model scores and observed outcomes, which may arrive in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct

from lowtide.functions.scores import is_probability, row_log_loss
from lowtide.operators import score_log
from lowtide.operators.joins import join_lookup, upsert_rows
from lowtide.operators.metrics import CONFUSION_CELLS, in_confusion_cell
from lowtide.runtime.workspace import ScratchDirectory
from lowtide.schema import ID, LABEL
from lowtide.sources.versioned import VersionedTable, hash_bucket
from lowtide.streaming.job import StreamingJob
from lowtide.streaming.runner import start_foreach_batch, start_upsert_stream


def current_scores(
    log: DataFrame,
    output: str,
    interval: str | None = None,
    keep_versions: int | None = None,
) -> StreamingJob:
    """Maintain the latest valid score per id and model in ``current_scores``. Older scores never overwrite it."""
    partition_by = [hash_bucket(log.sparkSession, ID)]
    table = VersionedTable(
        log.sparkSession,
        f"{output}/current_scores",
        [ID, "model_name"],
        partition_by,
        keep_versions,
    )
    updates_df = score_log.get_latest_scores(log)
    return StreamingJob(
        [start_upsert_stream(updates_df, table, f"{output}/checkpoint", interval)],
        table.read,
    )


def outcome_metrics(
    log: DataFrame,
    outcomes: DataFrame,
    output: str,
    interval: str | None = None,
    keep_versions: int | None = None,
) -> StreamingJob:
    """Maintain per-model log loss and confusion counts in ``metrics``, whether scores or outcomes arrive first.

    For each id in a batch, its previous contribution is retracted from the totals and its new contribution
    is added. Losses are summed as decimals so that retractions cause no floating-point drift.
    The per-id state in ``known`` is read once per batch, and only from the affected buckets.
    """
    spark = log.sparkSession
    keys = [ID, "is_outcome", "model_name"]
    state_table = VersionedTable(
        spark, f"{output}/known", keys, [hash_bucket(spark, ID)], keep_versions
    )
    metrics_table = VersionedTable(
        spark, f"{output}/metrics", keep_versions=keep_versions
    )

    # Represent outcomes as rows with a null model name, so one query and one checkpoint cover both sources.
    valid_scores_df = log.filter(is_probability(col("score")))
    events_df = valid_scores_df.unionByName(
        score_log.get_known_outcomes(outcomes), allowMissingColumns=True
    )
    updates_df = events_df.groupBy(ID, "model_name").agg(
        F.max(struct("scored_at", "score")).score.alias("score"),
        F.max(LABEL).alias(LABEL),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchDirectory(spark) as scratch:
            changed_df = scratch.table(
                batch_df.withColumn("is_outcome", isnull("model_name")).fillna(
                    {"model_name": ""}
                )
            )
            if metrics_table.exists(batch_id - 1):
                bucket_state_df = state_table.read(
                    batch_id - 1, state_table.partitions_of(changed_df)
                )
                previous_df = scratch.table(
                    join_lookup(
                        bucket_state_df,
                        changed_df.select(ID),
                        [ID],
                        "model_name",
                        "left_semi",
                    )
                )
                contributions_df = _compute_metric_deltas(
                    upsert_rows(previous_df, changed_df, keys), sign=1
                ).unionByName(_compute_metric_deltas(previous_df, sign=-1))
                contributions_df = contributions_df.unionByName(
                    metrics_table.read(batch_id - 1).drop("logloss")
                )
            else:
                contributions_df = _compute_metric_deltas(changed_df, sign=1)
            totals_df = contributions_df.groupBy("model_name").agg(
                *(F.sum(name).alias(name) for name in contributions_df.columns[1:])
            )
            state_table.upsert(changed_df, batch_id)
            metrics_table.replace(
                totals_df.withColumn(
                    "logloss", col("loss").cast("double") / col("matched")
                ),
                batch_id,
            )

    query = start_foreach_batch(
        updates_df, process_batch, f"{output}/checkpoint", interval
    )
    return StreamingJob(
        [query],
        lambda: metrics_table.read().select(
            "model_name", "matched", "logloss", *CONFUSION_CELLS
        ),
    )


def _compute_metric_deltas(state_df: DataFrame, sign: int) -> DataFrame:
    matched_df = (
        state_df.filter("NOT is_outcome")
        .drop(LABEL)
        .join(state_df.filter("is_outcome").select(ID, LABEL), ID)
    )
    return matched_df.select(
        "model_name",
        lit(sign).alias("matched"),
        (row_log_loss(col(LABEL), col("score")) * sign)
        .cast("decimal(38,18)")
        .alias("loss"),
        *(
            (in_confusion_cell(cell).cast("int") * sign).alias(cell)
            for cell in CONFUSION_CELLS
        ),
    )
