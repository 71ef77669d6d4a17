"""DuckDB SQL that reproduces the final results of the streaming queries."""

from lowtide.queries.common_sql import (
    CURRENT_SCORES,
    feature_lists,
    finite_or_zero,
    log_loss,
    scorecard_probability,
)
from lowtide.queries.deliveries_sql import IS_LATEST, WITH_RECORDS
from lowtide.queries.features_sql import (
    FLOW_LIST,
    monthly_flows_sql,
    monthly_series_sql,
    statistics_list,
)
from lowtide.queries.ledger_sql import (
    AMOUNT_AGGREGATES,
    VALID_TRANSACTIONS,
    COUNTERPARTY_COUNT,
)
from lowtide.queries.preparation_sql import FILLED_TEXT_COLUMNS
from lowtide.queries.scoring_sql import KNOWN_OUTCOMES

STREAM_CHANNEL_ROLLUP = f"SELECT customer_id, channel, txn_month, {AMOUNT_AGGREGATES}, {COUNTERPARTY_COUNT} FROM {VALID_TRANSACTIONS} GROUP BY ALL"

STREAM_DAILY_CASHFLOW = f"""
    SELECT customer_id, txn_date,
        sum(greatest(signed_amount, 0))::DECIMAL(28,2) AS inflow_value,
        sum(greatest(-signed_amount, 0))::DECIMAL(28,2) AS outflow_value,
        sum(signed_amount)::DECIMAL(28,2) AS net_total_value, sum(sign(signed_amount))::BIGINT AS net_volume
    FROM {VALID_TRANSACTIONS} WHERE posted_at <= ts + INTERVAL 72 HOUR GROUP BY ALL"""

STREAM_WALLET_BALANCE = f"""
    SELECT customer_id, (coalesce(any_value(opening_balance), 0) + sum(signed_amount))::DECIMAL(28,2) AS balance,
        count(*) AS txn_count, max(ts) AS last_ts
    FROM {VALID_TRANSACTIONS} JOIN wallet_profiles USING (customer_id) GROUP BY customer_id"""

STREAM_ACTIVITY_RATE = f"""
    SELECT customer_id, window_end, count(DISTINCT txn_date)::INT AS active_days,
        count(DISTINCT txn_date) / 90 AS x_90_d_activity_rate
    FROM (SELECT *, (SELECT max(posted_at)::DATE FROM wallet_txns) AS window_end FROM {VALID_TRANSACTIONS})
    WHERE txn_date BETWEEN window_end - 89 AND window_end GROUP BY ALL"""

STREAM_SNAPSHOT_DELIVERIES = f"""{WITH_RECORDS}
    SELECT * EXCLUDE (delivery_id, line_no), delivery_id, line_no FROM typed QUALIFY {IS_LATEST}"""

STREAM_SNAPSHOT_FEATURES = f"""
    SELECT id, {FILLED_TEXT_COLUMNS}, {feature_lists(finite_or_zero)},
        [coalesce(x, 0) FOR x IN {FLOW_LIST}] AS flows, [coalesce(x, 0) FOR x IN raw_stats] AS family_stats
    FROM test_snapshots JOIN {monthly_flows_sql("test_snapshots")} USING (id)
    JOIN {statistics_list(monthly_series_sql("test_snapshots"), "raw_stats")} USING (id)"""

STREAM_SCORE_SNAPSHOTS = f"""
    SELECT id, probability, region, segment
    FROM {scorecard_probability("test_snapshots")} JOIN test_snapshots USING (id) WHERE probability >= 0.5"""

STREAM_CURRENT_SCORES = f"SELECT * FROM {CURRENT_SCORES}"

STREAM_OUTCOME_METRICS = f"""
    SELECT model_name, count(*) AS "matched", {log_loss("1e-7")} AS logloss,
        count(*) FILTER (y = 1 AND score >= 0.5) AS true_pos, count(*) FILTER (y = 0 AND score >= 0.5) AS false_pos,
        count(*) FILTER (y = 1 AND score < 0.5) AS false_neg, count(*) FILTER (y = 0 AND score < 0.5) AS true_neg
    FROM {CURRENT_SCORES} JOIN {KNOWN_OUTCOMES} USING (id) GROUP BY model_name"""
