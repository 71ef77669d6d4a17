"""Per-wallet aggregates, maintained incrementally from the transaction stream.

Each job updates only the rows that a batch changes. Arrival order, batch boundaries, duplicate rows and
restarts do not affect the result. State values never contain sets, so they stay small for high-volume wallets.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    datediff,
    expr,
    floor,
    greatest,
    lit,
    make_dt_interval,
    when,
)

from lowtide.functions.constants import literal_element_at
from lowtide.operators import ledger
from lowtide.operators.joins import deduplicate
from lowtide.operators.ledger import MONTH_PARTITION_EXPRS, MONTHLY_ROLLUP_KEYS
from lowtide.operators.snapshots import ACTIVITY_DAYS
from lowtide.runtime.workspace import TemporaryCheckpoint
from lowtide.schema import ACTIVITY_RATE
from lowtide.sources.versioned import VersionedTable, hash_bucket
from lowtide.streaming.job import StreamingJob
from lowtide.streaming.runner import (
    start_foreach_batch,
    start_append_stream,
    start_upsert_stream,
)

ALLOWED_DELAY_HOURS = 72

_DAYS_PER_SPAN = 32
_EPOCH_DATE = date(1970, 1, 1)


def channel_rollup(
    transactions: DataFrame,
    output: str,
    interval: str | None = None,
    keep_versions: int | None = None,
) -> StreamingJob:
    """Maintain aggregates per customer, channel and calendar month in ``monthly_rollup``.

    Counterparties are deduplicated per group and unioned in as separate rows, so a plain count gives the distinct count.
    """
    table = VersionedTable(
        transactions.sparkSession,
        f"{output}/monthly_rollup",
        MONTHLY_ROLLUP_KEYS,
        MONTH_PARTITION_EXPRS,
        keep_versions,
    )
    amounts_df = ledger.deduplicate_valid_transactions(transactions).select(
        *MONTHLY_ROLLUP_KEYS, "amount"
    )
    valid_df = ledger.with_status(transactions.filter(ledger.is_valid())).select(
        *MONTHLY_ROLLUP_KEYS, "counterparty_id"
    )
    counterparties_df = deduplicate(valid_df, valid_df.columns)
    grouped = amounts_df.unionByName(
        counterparties_df, allowMissingColumns=True
    ).groupBy(*MONTHLY_ROLLUP_KEYS)
    updates_df = grouped.agg(
        *ledger.amount_aggregates(), count("counterparty_id").alias("counterparties")
    )
    return StreamingJob(
        [start_upsert_stream(updates_df, table, f"{output}/checkpoint", interval)],
        table.read,
    )


def daily_cashflow(
    transactions: DataFrame,
    output: str,
    interval: str | None = None,
    allowed_hours: int = ALLOWED_DELAY_HOURS,
    keep_versions: int | None = None,
) -> StreamingJob:
    """Maintain ``daily_cashflow`` and route transactions posted over ``allowed_hours`` late to ``too_late``.

    Lateness compares a row's posting time with its event time, so it does not depend on processing time.
    """
    keys = ["customer_id", "txn_date"]
    partition_by = ["year(txn_date)", "month(txn_date)"]
    table = VersionedTable(
        transactions.sparkSession,
        f"{output}/daily_cashflow",
        keys,
        partition_by,
        keep_versions,
    )
    is_late = col("posted_at") > col("ts") + make_dt_interval(hours=lit(allowed_hours))
    daily_df = ledger.daily_cashflow(transactions.filter(~is_late))
    late_df = deduplicate(
        ledger.filter_valid_transactions(transactions.filter(is_late)), ["txn_id"]
    )
    queries = [
        start_upsert_stream(daily_df, table, f"{output}/checkpoint/days", interval),
        start_append_stream(
            late_df, f"{output}/too_late", f"{output}/checkpoint/too_late", interval
        ),
    ]
    return StreamingJob(queries, table.read)


def wallet_balance(
    transactions: DataFrame,
    profiles: DataFrame,
    output: str,
    interval: str | None = None,
    keep_versions: int | None = None,
) -> StreamingJob:
    """Maintain ``balances`` for every customer with a profile and at least one valid transaction."""
    spark = transactions.sparkSession
    table = VersionedTable(
        spark, f"{output}/balances", ["customer_id"], keep_versions=keep_versions
    )
    net_flows_df = (
        ledger.deduplicate_valid_transactions(transactions)
        .groupBy("customer_id")
        .agg(
            F.sum("signed_amount").alias("net"),
            count("*").alias("txn_count"),
            F.max("ts").alias("last_ts"),
        )
    )
    balance = (
        (coalesce("opening_balance", lit(0)) + col("net"))
        .cast("decimal(28,2)")
        .alias("balance")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with TemporaryCheckpoint(batch_df) as checkpointed_df:
            wallets_df = checkpointed_df.join(
                profiles.select("customer_id", "opening_balance"), "customer_id"
            )
            table.upsert(
                wallets_df.select("customer_id", balance, "txn_count", "last_ts"),
                batch_id,
            )

    return StreamingJob(
        [
            start_foreach_batch(
                net_flows_df, process_batch, f"{output}/checkpoint", interval
            )
        ],
        table.read,
    )


def activity_rate(
    transactions: DataFrame,
    output: str,
    interval: str | None = None,
    days: int = ACTIVITY_DAYS,
    keep_versions: int | None = None,
) -> StreamingJob:
    """Maintain ``activity`` over a sliding window of ``days`` days ending on the latest posting date.

    Each customer's active days are stored as one bitmap per 32-day span. While the window is unchanged, only
    customers in the batch are updated, reading only their buckets. When it advances, all customers are
    recomputed so that inactive customers age out too. Spans that end before the window are dropped.
    """
    spark = transactions.sparkSession
    partition_by = ["span", hash_bucket(spark, "customer_id")]
    spans_table = VersionedTable(
        spark,
        f"{output}/active_days",
        ["customer_id", "span"],
        partition_by,
        keep_versions,
    )
    window_end_table = VersionedTable(
        spark, f"{output}/clock", keep_versions=keep_versions
    )
    activity_table = VersionedTable(
        spark, f"{output}/activity", ["customer_id"], keep_versions=keep_versions
    )

    # Invalid rows are grouped under a null customer id: they add no active day, but still advance the window.
    epoch_day = when(
        ledger.is_valid(), datediff(col("ts").cast("date"), lit(_EPOCH_DATE))
    )
    day_bits_df = transactions.withColumn("day", epoch_day).select(
        when(col("day").isNotNull(), col("customer_id")).alias("customer_id"),
        floor(col("day") / _DAYS_PER_SPAN).alias("span"),
        expr(f"shiftleft(1L, pmod(day, {_DAYS_PER_SPAN}))").alias("bit"),
        col("posted_at").cast("date").alias("posted"),
    )
    updates_df = day_bits_df.groupBy("customer_id", "span").agg(
        bit_or("bit").alias("bits"), F.max("posted").alias("posted")
    )

    def update_activity(changed_df: DataFrame, batch_id: int) -> None:
        previous_end = (
            window_end_table.read(batch_id - 1).first().window_end
            if window_end_table.exists(batch_id - 1)
            else None
        )
        window_end_table.replace(
            changed_df.agg(
                greatest(F.max("posted"), lit(previous_end)).alias("window_end")
            ),
            batch_id,
        )
        window_end = window_end_table.read(batch_id).first().window_end or _EPOCH_DATE
        first_span = _get_first_span_index(window_end, days)
        unexpired_df = changed_df.filter(col("span") >= first_span).drop("posted")
        spans_table.upsert(
            unexpired_df,
            batch_id,
            clearing={
                partition
                for partition in spans_table.partitions()
                if partition[0] < first_span
            },
        )
        if window_end != previous_end:
            activity_table.replace(
                _compute_activity_rates(spans_table.read(batch_id), window_end, days),
                batch_id,
            )
        else:
            affected_buckets = {
                bucket for _, bucket in spans_table.partitions_of(unexpired_df)
            }
            bucket_spans_df = spans_table.read(
                batch_id,
                {
                    partition
                    for partition in spans_table.partitions(batch_id)
                    if partition[1] in affected_buckets
                },
            )
            activity_table.upsert(
                _compute_activity_rates(
                    bucket_spans_df.join(unexpired_df, "customer_id", "left_semi"),
                    window_end,
                    days,
                ),
                batch_id,
            )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with TemporaryCheckpoint(batch_df) as checkpointed_df:
            update_activity(checkpointed_df, batch_id)

    return StreamingJob(
        [
            start_foreach_batch(
                updates_df, process_batch, f"{output}/checkpoint", interval
            )
        ],
        activity_table.read,
    )


def _get_first_span_index(window_end: date, days: int) -> int:
    return ((window_end - _EPOCH_DATE).days - days + 1) // _DAYS_PER_SPAN


def _compute_activity_rates(
    spans_df: DataFrame, window_end: date, days: int
) -> DataFrame:
    last_day = (window_end - _EPOCH_DATE).days
    first_span = _get_first_span_index(window_end, days)
    last_span = last_day // _DAYS_PER_SPAN
    window_masks = [0] * (last_span - first_span + 1)
    for day in range(last_day - days + 1, last_day + 1):
        window_masks[day // _DAYS_PER_SPAN - first_span] |= 1 << day % _DAYS_PER_SPAN
    masked_bits = col("bits").bitwiseAND(
        literal_element_at(
            window_masks, (col("span") - first_span).cast("int"), "bigint"
        )
    )
    window_spans_df = spans_df.filter(col("span").between(first_span, last_span))
    active_days_df = window_spans_df.groupBy("customer_id").agg(
        F.sum(bit_count(masked_bits)).cast("int").alias("active_days")
    )
    window_end_col = lit(window_end).alias("window_end")
    rate_col = (col("active_days") / days).alias(ACTIVITY_RATE)
    return active_days_df.filter("active_days > 0").select(
        "customer_id", window_end_col, "active_days", rate_col
    )
