"""Validate the transaction ledger and roll it up by customer, channel and month.

All aggregations support partial aggregation, so skew adds no cost, even if one wallet holds a third
of the ledger. Amounts stay decimal, which makes sums exact and independent of row order.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    lower,
    struct,
    trim,
    trunc,
    when,
)

from lowtide.functions.constants import collection_literal, literal_element_at
from lowtide.functions.periods import Periods, midnight
from lowtide.operators.joins import deduplicate
from lowtide.operators.ordering import top_k
from lowtide.schema import CHANNELS

CHANNEL_NAMES = [channel.name for channel in CHANNELS]
INFLOW_NAMES = [channel.name for channel in CHANNELS if channel.inflow]

# Grouping keys for rollups by period before an as-of date and by calendar month.
PERIOD_ROLLUP_KEYS = ("customer_id", "channel", "month_index")
MONTHLY_ROLLUP_KEYS = ("customer_id", "channel", "txn_month")
MONTH_PARTITION_EXPRS = ("year(txn_month)", "month(txn_month)")

# 2^14 HLL registers give a standard error under 1%; small sets stay nearly exact and use little memory.
_SKETCH_BITS = 14


def clean_channel() -> Column:
    """Return ``channel`` trimmed and lowercased."""
    return lower(trim("channel"))


def is_inflow() -> Column:
    """Return whether the cleaned ``channel`` is an inflow to the wallet."""
    return col("channel").isin(INFLOW_NAMES)


def _signed_amount() -> Column:
    return when(is_inflow(), col("amount")).otherwise(-col("amount"))


def _calendar_month() -> Column:
    return trunc(col("ts").cast("date"), "month")


def _validation_rules() -> dict[str, Column]:
    """Return the validation rules for raw rows in evaluation order, keyed by failure status."""
    return {
        "no_customer": col("customer_id").isNotNull(),
        "no_time": col("ts").isNotNull(),
        "bad_channel": col("channel").isNotNull() & clean_channel().isin(CHANNEL_NAMES),
        "bad_amount": col("amount").isNotNull() & (col("amount") > 0),
    }


def is_valid() -> Column:
    """Return whether a raw ledger row has a customer, a timestamp, a known channel and a positive amount."""
    return reduce(operator.and_, _validation_rules().values())


def with_status(ledger: DataFrame) -> DataFrame:
    """Clean the channel and add ``status``; valid rows also get ``signed_amount`` and ``txn_month``."""
    failures = [when(~rule, status) for status, rule in _validation_rules().items()]
    validated_df = ledger.withColumns(
        {"status": coalesce(*failures, lit("ok")), "channel": clean_channel()}
    )
    is_ok = col("status") == "ok"
    return validated_df.withColumns(
        {
            "signed_amount": when(is_ok, _signed_amount()),
            "txn_month": when(is_ok, _calendar_month()),
        }
    )


def filter_valid_transactions(ledger: DataFrame) -> DataFrame:
    """Return valid rows with the channel cleaned. Duplicates remain, but do not affect distinct counts."""
    return ledger.filter(is_valid()).withColumn("channel", clean_channel())


def deduplicate_valid_transactions(ledger: DataFrame) -> DataFrame:
    """Deduplicate valid transactions and add ``signed_amount`` and ``txn_month``. Supports streaming.

    The channel is encoded as an integer for the shuffle: with only fixed-width columns, Spark
    deduplicates with a hash aggregate instead of a sort aggregate.
    """
    channel_index = (
        array_position(
            collection_literal(CHANNEL_NAMES, "array<string>"), col("channel")
        )
        - 1
    ).cast("int")
    encoded_df = (
        filter_valid_transactions(ledger)
        .drop("memo")
        .withColumn("channel", channel_index)
    )
    deduplicated_df = deduplicate(encoded_df, ["txn_id"]).withColumn(
        "channel", literal_element_at(CHANNEL_NAMES, "channel")
    )
    return deduplicated_df.withColumns(
        {"signed_amount": _signed_amount(), "txn_month": _calendar_month()}
    )


def amount_aggregates() -> list[Column]:
    """Return aggregate expressions for the transaction count, exact total and maximum amount."""
    return [
        F.count("amount").alias("volume"),
        F.sum("amount").alias("total_value"),
        F.max("amount").alias("highest_amount"),
    ]


def rollup_aggregates() -> list[Column]:
    """Return ``amount_aggregates`` plus the exact distinct count of counterparties."""
    return [
        *amount_aggregates(),
        count_distinct("counterparty_id").alias("counterparties"),
    ]


def _filter_to_periods(ledger: DataFrame, periods: Periods) -> DataFrame:
    return ledger.filter(periods.contain(col("ts"))).withColumn(
        "month_index", periods.index_of(col("ts"))
    )


def channel_rollup(ledger: DataFrame, periods: Periods) -> DataFrame:
    """Compute the transaction count, total and maximum amount per customer, channel and period."""
    return (
        deduplicate_valid_transactions(_filter_to_periods(ledger, periods))
        .groupBy(*PERIOD_ROLLUP_KEYS)
        .agg(*amount_aggregates())
    )


def distinct_counterparties(
    ledger: DataFrame, periods: Periods, exact: bool = True
) -> DataFrame:
    """Count distinct counterparties per customer, channel and period.

    The approximate count keeps one bounded-size HLL sketch per group and avoids the shuffle by counterparty.
    """
    approx_count = hll_sketch_estimate(hll_sketch_agg("counterparty_id", _SKETCH_BITS))
    count = count_distinct("counterparty_id") if exact else approx_count
    return (
        filter_valid_transactions(_filter_to_periods(ledger, periods))
        .groupBy(*PERIOD_ROLLUP_KEYS)
        .agg(count.alias("counterparties"))
    )


def point_in_time_rollups(ledger: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Compute the rollup for each ``as_of`` date from transactions posted before it, in a single scan.

    Training features must exclude late-arriving transactions that a production run could not have seen.
    """
    event_time = col("ts")
    filters_by_date = {
        as_of: Periods(as_of).contain(event_time) & (col("posted_at") < midnight(as_of))
        for as_of in dates
    }
    as_of_structs = [
        struct(
            lit(as_of).alias("as_of"),
            when(is_visible, Periods(as_of).index_of(event_time)).alias("month_index"),
        )
        for as_of, is_visible in filters_by_date.items()
    ]
    transactions_df = deduplicate_valid_transactions(
        ledger.filter(reduce(operator.or_, filters_by_date.values()))
    )
    visible_df = transactions_df.select("*", inline(array(*as_of_structs))).filter(
        col("month_index").isNotNull()
    )
    return visible_df.groupBy("as_of", *PERIOD_ROLLUP_KEYS).agg(*rollup_aggregates())


def with_merge_action(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Mark each monthly rollup row as ``kept``, ``updated`` or ``inserted`` relative to a previous version."""
    joined_df = current.join(
        previous.select(*MONTHLY_ROLLUP_KEYS, col("volume").alias("earlier")),
        list(MONTHLY_ROLLUP_KEYS),
        "left",
    )
    action = when(col("earlier").isNull(), "inserted").when(
        col("earlier") == col("volume"), "kept"
    )
    return joined_df.withColumn("merge_action", action.otherwise("updated")).drop(
        "earlier"
    )


def daily_cashflow(ledger: DataFrame) -> DataFrame:
    """Compute inflow, outflow and net cash flow per customer and day. Supports streaming."""
    inflow = F.sum(when(is_inflow(), col("amount")).otherwise(0))
    outflow = F.sum(when(~is_inflow(), col("amount")).otherwise(0))
    return (
        deduplicate_valid_transactions(ledger)
        .groupBy("customer_id", col("ts").cast("date").alias("txn_date"))
        .agg(
            inflow.alias("inflow_value"),
            outflow.alias("outflow_value"),
            (inflow - outflow).cast("decimal(28,2)").alias("net_total_value"),
            F.sum(when(is_inflow(), 1).otherwise(-1)).alias("net_volume"),
        )
    )


def steepest_cashflow_drops(
    ledger: DataFrame, profiles: DataFrame, periods: Periods, k: int = 20
) -> DataFrame:
    """Return the ``k`` customers whose mean net cash flow fell most from the prior three periods to the latest three."""
    is_recent = col("month_index") <= 3
    amount = col("signed_amount")
    net_flows_df = (
        deduplicate_valid_transactions(_filter_to_periods(ledger, periods))
        .groupBy("customer_id")
        .agg(
            F.sum(when(is_recent, amount)).alias("recent"),
            F.sum(when(~is_recent, amount)).alias("old"),
        )
    )
    customers_df = (
        profiles.select("customer_id")
        .join(net_flows_df, "customer_id", "left")
        .fillna(0, ["recent", "old"])
    )
    net_change = col("recent") - col("old")
    return top_k(customers_df, [net_change, col("customer_id")], k).select(
        "customer_id",
        "place",
        (col("recent").cast("double") / 3).alias("recent3_mean"),
        (col("old").cast("double") / 3).alias("old3_mean"),
        (net_change.cast("double") / 3).alias("recent_old_gap"),
    )
