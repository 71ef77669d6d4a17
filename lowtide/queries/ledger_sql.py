"""DuckDB reference SQL for the ledger queries."""

from lowtide.queries.common_sql import (
    INFLOWS,
    OUTFLOWS,
    TEXT_COLUMNS_SQL,
    clipped,
    format_each,
    feature_lists,
    rank,
    scorecard_probability,
)
from lowtide.schema import CHANNELS, MONTHS

INGEST_LEDGER = f"""
    SELECT txn_id, customer_id, ts, channel, status,
        CASE WHEN status = 'ok' THEN if(channel IN {INFLOWS}, amount, -amount) END AS signed_amount,
        CASE WHEN status = 'ok' THEN date_trunc('month', ts)::DATE END AS txn_month
    FROM (
        SELECT *, CASE
            WHEN customer_id IS NULL THEN 'no_customer'
            WHEN ts IS NULL THEN 'no_time'
            WHEN channel IS NULL OR channel NOT IN {INFLOWS + OUTFLOWS} THEN 'bad_channel'
            WHEN amount IS NULL OR amount <= 0 THEN 'bad_amount'
            ELSE 'ok' END AS status
        FROM (SELECT DISTINCT * REPLACE (lower(trim(channel, ' ')) AS channel) FROM wallet_txns))"""

VALID_TRANSACTIONS = f"""(
    SELECT *, if(channel IN {INFLOWS}, amount, -amount) AS signed_amount, ts::DATE AS txn_date,
        date_trunc('month', ts)::DATE AS txn_month, date_diff('month', ts, DATE '2025-09-01')::INT AS month_index
    FROM (SELECT DISTINCT * REPLACE (lower(trim(channel, ' ')) AS channel) FROM wallet_txns)
    WHERE customer_id IS NOT NULL AND ts IS NOT NULL AND amount > 0 AND channel IN {INFLOWS + OUTFLOWS})"""

AMOUNT_AGGREGATES = "count(*) AS volume, sum(amount)::DECIMAL(28,2) AS total_value, max(amount) AS highest_amount"
COUNTERPARTY_COUNT = "count(DISTINCT counterparty_id) AS counterparties"

CHANNEL_ROLLUP = f"""
    SELECT customer_id, channel, month_index, {AMOUNT_AGGREGATES}
    FROM {VALID_TRANSACTIONS} WHERE month_index BETWEEN 1 AND 6 GROUP BY ALL"""

DISTINCT_COUNTERPARTIES = f"""
    SELECT customer_id, channel, month_index, {COUNTERPARTY_COUNT}
    FROM {VALID_TRANSACTIONS} WHERE month_index BETWEEN 1 AND 6 GROUP BY ALL"""

DAILY_AVG_BALANCE = f"""
    WITH calendar AS (
        SELECT customer_id, opening_balance,
            unnest(range(DATE '2025-03-01', DATE '2025-09-01', INTERVAL 1 DAY))::DATE AS today
        FROM wallet_profiles),
    flows AS (SELECT customer_id, txn_date, sum(signed_amount) AS net FROM {VALID_TRANSACTIONS} GROUP BY ALL),
    closings AS (
        SELECT c.customer_id, today, coalesce(any_value(opening_balance), 0) + coalesce(sum(net), 0) AS balance
        FROM calendar c LEFT JOIN flows f ON c.customer_id = f.customer_id AND txn_date <= today GROUP BY ALL)
    SELECT customer_id, date_diff('month', today, DATE '2025-09-01')::INT AS month_index,
        sum(balance)::DOUBLE / count(*) AS daily_avg_bal
    FROM closings GROUP BY ALL"""

ACTIVITY_RATE = f"""
    SELECT customer_id, count(DISTINCT txn_date)::INT AS active_days,
        count(DISTINCT txn_date) / 90 AS x_90_d_activity_rate
    FROM wallet_profiles
    LEFT JOIN (FROM {VALID_TRANSACTIONS} WHERE txn_date BETWEEN '2025-06-03' AND '2025-08-31') USING (customer_id)
    GROUP BY ALL"""

_MEASURES = (
    "volume",
    "total_value::DOUBLE",
    "highest_amount::DOUBLE",
    "counterparties::DOUBLE",
)
_CHANNEL_FEATURES = ", ".join(
    f"coalesce(max(CASE WHEN channel = '{channel.name}' AND month_index = {month} THEN {measure} END), 0) AS {column}"
    for channel in CHANNELS
    for month in MONTHS
    for measure, column in zip(_MEASURES, channel.columns(month))
)
_WITH_SNAPSHOTS = f"""
    WITH figures AS (SELECT customer_id, channel, month_index, {AMOUNT_AGGREGATES}, {COUNTERPARTY_COUNT} FROM {VALID_TRANSACTIONS} GROUP BY ALL),
    behaviour AS (
        SELECT customer_id, {_CHANNEL_FEATURES} FROM wallet_profiles LEFT JOIN figures USING (customer_id) GROUP BY ALL),
    balances AS (
        SELECT customer_id, {format_each("max(daily_avg_bal) FILTER (month_index = {0}) AS m{0}_daily_avg_bal", MONTHS)}
        FROM ({DAILY_AVG_BALANCE}) GROUP BY ALL),
    snapshots AS MATERIALIZED (
        SELECT *, printf('ID_%010d', customer_id) AS id
        FROM wallet_profiles JOIN behaviour USING (customer_id) JOIN balances USING (customer_id)
        JOIN ({ACTIVITY_RATE}) USING (customer_id))"""

BUILD_SNAPSHOT = f"{_WITH_SNAPSHOTS} SELECT customer_id, id, {TEXT_COLUMNS_SQL}, {feature_lists()} FROM snapshots"

SCORE_WALLETS = f"""{_WITH_SNAPSHOTS}
    SELECT customer_id, target_logloss, {rank("round(target_logloss, 12)")} AS target_rauc
    FROM (
        SELECT customer_id, {clipped("probability", "1e-6")} AS target_logloss
        FROM {scorecard_probability("snapshots")} JOIN snapshots USING (id))"""

BACKFILL_ROLLUPS = f"""
    SELECT as_of, customer_id, channel, date_diff('month', ts, as_of)::INT AS month_index, {AMOUNT_AGGREGATES}, {COUNTERPARTY_COUNT}
    FROM (SELECT *, unnest(['2025-07-01', '2025-08-01', '2025-09-01'])::DATE AS as_of FROM {VALID_TRANSACTIONS})
    WHERE posted_at < as_of AND date_diff('month', ts, as_of) BETWEEN 1 AND 6
    GROUP BY ALL"""

MERGE_LATE_TRANSACTIONS = f"""
    SELECT customer_id, channel, txn_month, {AMOUNT_AGGREGATES}, {COUNTERPARTY_COUNT},
        CASE WHEN max(posted_at) < '2025-08-04' THEN 'kept'
            WHEN min(posted_at) >= '2025-08-04' THEN 'inserted' ELSE 'updated' END AS merge_action
    FROM {VALID_TRANSACTIONS} GROUP BY ALL"""

STEEPEST_CASHFLOW_DROPS = f"""
    SELECT customer_id, row_number() OVER (ORDER BY recent - older, customer_id)::INT AS place,
        recent::DOUBLE / 3 AS recent3_mean, older::DOUBLE / 3 AS old3_mean,
        (recent - older)::DOUBLE / 3 AS recent_old_gap
    FROM (
        SELECT customer_id,
            coalesce(sum(signed_amount) FILTER (month_index BETWEEN 1 AND 3), 0) AS recent,
            coalesce(sum(signed_amount) FILTER (month_index BETWEEN 4 AND 6), 0) AS older
        FROM wallet_profiles LEFT JOIN {VALID_TRANSACTIONS} USING (customer_id) GROUP BY ALL)
    ORDER BY place LIMIT 20"""
