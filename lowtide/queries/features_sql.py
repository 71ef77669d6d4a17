"""DuckDB reference SQL for the feature queries."""

from lowtide.operators.features import STATISTICS
from lowtide.queries.common_sql import (
    INFLOWS,
    NUMERIC,
    OUTFLOWS,
    TEXT_COLUMNS_SQL,
    format_each,
    feature_lists,
    finite_or_null,
    nan_to_null,
    series_statistics,
)
from lowtide.schema import MONTHS

_FAMILIES = [name.removeprefix("m1_") for name in NUMERIC if name.startswith("m1_")]
_MONTH_FLOWS = [
    "net_total_value",
    "inflow_to_outflow_value_ratio",
    "net_volume",
    "inflow_to_outflow_volume_ratio",
]
_FLOW_FAMILIES = [
    "net_total_value",
    "net_volume",
    "inflow_to_outflow_value_ratio",
    "inflow_to_outflow_volume_ratio",
]


def monthly_series_sql(table: str, families: list[str] = _FAMILIES) -> str:
    """Build SQL that returns one row per id and feature family, with ``family_no`` and the ``months`` list."""
    month_lists = ", ".join(
        "[" + format_each(nan_to_null("m{0}_" + family), MONTHS) + "]"
        for family in families
    )
    return f"""(
        SELECT id, unnest({families}) AS family, unnest(range({len(families)})) AS family_no,
            unnest([{month_lists}]) AS months
        FROM {table})"""


def monthly_flows_sql(table: str) -> str:
    """Build SQL that returns one row per id with its 24 monthly flow features, which may be infinite or NaN."""
    columns = []
    for month in MONTHS:
        for measure, ratio_name in (("total_value", "value"), ("volume", "volume")):
            template = "coalesce(" + nan_to_null(f"m{month}_{{0}}_{measure}") + ", 0)"
            inflow = format_each(template, INFLOWS, " + ")
            outflow = format_each(template, OUTFLOWS, " + ")
            columns.append(f"({inflow}) - ({outflow}) AS m{month}_net_{measure}")
            columns.append(
                f"({inflow}) / (abs({outflow}) + 1) AS m{month}_inflow_to_outflow_{ratio_name}_ratio"
            )
    return f"(SELECT id, {', '.join(columns)} FROM {table})"


def statistics_list(series_relation: str, alias: str) -> str:
    """Build SQL that returns one row per id with the statistics of all its series flattened into one list."""
    return f"""(
        SELECT id, flatten(list([{", ".join(STATISTICS)}] ORDER BY family_no)) AS {alias}
        FROM {series_statistics(series_relation, "id, family_no")} GROUP BY id)"""


FLOW_LIST = (
    "["
    + ", ".join(
        finite_or_null(f"m{month}_{flow}") for month in MONTHS for flow in _MONTH_FLOWS
    )
    + "]"
)

_FLOW_SERIES = monthly_series_sql(monthly_flows_sql("train_snapshots"), _FLOW_FAMILIES)

BUILD_FEATURES = f"""
    SELECT id, {TEXT_COLUMNS_SQL}, {feature_lists()}, stress_next_30d, {FLOW_LIST} AS flows, family_stats, cashflow_stats
    FROM train_snapshots JOIN {monthly_flows_sql("train_snapshots")} USING (id)
    JOIN {statistics_list(monthly_series_sql("train_snapshots"), "family_stats")} USING (id)
    JOIN {statistics_list(_FLOW_SERIES, "cashflow_stats")} USING (id)"""

MONTHLY_SERIES = f"""
    SELECT id, family, {format_each("months[{0}] AS m{0}", MONTHS)}, list_count(months)::INT AS months_present
    FROM {monthly_series_sql("train_snapshots")}"""

MONTHWISE_STATS = f"SELECT * FROM {series_statistics(monthly_series_sql('test_snapshots'), 'id, family')}"

MONTHLY_CASHFLOW = f"""
    SELECT id, unnest({list(MONTHS)}) AS month_index,
        {", ".join(f"unnest([{format_each(finite_or_null('m{0}_' + flow), MONTHS)}]) AS {flow}" for flow in _MONTH_FLOWS)}
    FROM {monthly_flows_sql("train_snapshots")}"""

CASHFLOW_TRENDS = f"SELECT * FROM {series_statistics(_FLOW_SERIES, 'id, family')}"
