"""Shared SQL fragments for the DuckDB reference queries. These favour simplicity over performance."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from lowtide.schema import CHANNELS, ID, LABEL, TEXT_COLUMNS, snapshot_schema

TYPES = {field.name: field.dataType.simpleString() for field in snapshot_schema()}
FEATURES = [name for name in TYPES if name not in (ID, LABEL)]
NUMERIC = [name for name in FEATURES if name not in TEXT_COLUMNS]
INT_COLUMNS = [name for name in NUMERIC if TYPES[name] == "bigint"]
FLOAT_COLUMNS = [name for name in NUMERIC if TYPES[name] == "double"]
TEXT_COLUMNS_SQL = ", ".join(TEXT_COLUMNS)
INFLOWS = tuple(channel.name for channel in CHANNELS if channel.inflow)
OUTFLOWS = tuple(channel.name for channel in CHANNELS if not channel.inflow)

TRAIN_TEST_UNION = """(
    SELECT 'train' AS source_table, * FROM train_snapshots
    UNION ALL BY NAME SELECT 'test' AS source_table, * FROM test_snapshots)"""

CURRENT_SCORES = """(
    SELECT id, model_name, score, scored_at FROM model_scores WHERE isfinite(score) AND score BETWEEN 0 AND 1
    QUALIFY row_number() OVER (PARTITION BY id, model_name ORDER BY scored_at DESC, score DESC) = 1)"""


def format_each(template: str, names: Iterable, separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in the template and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


def finite_or_null(value: str) -> str:
    """Build SQL that replaces non-finite values with null."""
    return f"(CASE WHEN isfinite({value}) THEN {value} END)"


def nan_to_null(value: str) -> str:
    """Build SQL that casts the value to double and replaces NaN with null."""
    return f"(CASE WHEN NOT isnan({value}) THEN {value}::DOUBLE END)"


def finite_or_zero(value: str) -> str:
    """Build SQL that replaces null and non-finite values with 0."""
    return f"coalesce({finite_or_null(value)}, 0)"


def clipped(value: str, epsilon: str) -> str:
    """Build SQL that clips the value to ``[epsilon, 1 - epsilon]``."""
    return f"least(greatest({value}, {epsilon}), 1 - {epsilon})"


def position(value: str, partition_by: str = "1") -> str:
    """Build SQL for the 1-based ascending rank, with ties assigned their average rank."""
    tie_count = f"count(*) OVER (PARTITION BY {partition_by}, {value})"
    return f"(rank() OVER (PARTITION BY {partition_by} ORDER BY {value}) + ({tie_count} - 1) / 2)"


def rank(value: str) -> str:
    """Build SQL for the normalized rank: the average rank divided by the row count."""
    return f"({position(value)} / count(*) OVER ())"


def log_loss(epsilon: str) -> str:
    """Build SQL for the mean log loss of ``score`` against the label ``y``."""
    return f"-avg(ln(if(y = 1, {clipped('score', epsilon)}, 1 - {clipped('score', epsilon)})))"


def grouped_metrics(relation: str, keys: str, epsilon: str) -> str:
    """Build SQL for row count, positives, rank-sum AUC and log loss per key of a relation with ``score`` and ``y``."""
    return f"""(
        SELECT {keys}, count(*) AS row_count, sum(y)::BIGINT AS positives,
            (sum(y * place) - sum(y) * (sum(y) + 1) / 2) / nullif(sum(y) * sum(1 - y), 0) AS auc,
            {log_loss(epsilon)} AS logloss
        FROM (SELECT *, {position("score", keys)} AS place FROM {relation}) GROUP BY {keys})"""


def feature_lists(value: Callable[[str], str] = str) -> str:
    """Build SQL for the ``int_features`` and ``float_features`` lists of a wide snapshot."""
    return f"[{format_each(value('{0}'), INT_COLUMNS)}] AS int_features, [{format_each(value('{0}'), FLOAT_COLUMNS)}] AS float_features"


def unpivot(
    table: str, keys: str, columns: Iterable[str], value_type: str = "DOUBLE"
) -> str:
    """Build SQL that unpivots the columns to long format: the keys, ``column_name``, ``column_no`` and ``value``."""
    columns = list(columns)
    return f"""(
        SELECT {keys}, unnest({columns}) AS column_name, unnest(range(1, {len(columns) + 1})) AS column_no,
            unnest([{format_each("{0}::" + value_type, columns)}]) AS value
        FROM {table})"""


def series_statistics(series_relation: str, keys: str) -> str:
    """Build SQL for the nine series statistics. The ``months`` list must be ordered newest first and contain no NaN."""
    return f"""(
        SELECT {keys}, {finite_or_null("mean")} AS mean6, {finite_or_null("deviation")} AS std6,
            {finite_or_null("list_min(months)")} AS min6, {finite_or_null("list_max(months)")} AS max6,
            {finite_or_null("months[1] - months[-1]")} AS m1_m6_diff,
            {finite_or_null("recent")} AS recent3_mean, {finite_or_null("older")} AS old3_mean,
            {finite_or_null("recent - older")} AS recent_old_gap, {finite_or_null("recent / (abs(older) + 1)")} AS recent_old_ratio
        FROM (
            SELECT *, sqrt(list_sum([(x - mean) * (x - mean) FOR x IN months]) / nullif(list_count(months) - 1, 0))
                AS deviation
            FROM (
                SELECT *, list_avg(months) AS mean, list_avg(months[:3]) AS recent, list_avg(months[4:]) AS older
                FROM {series_relation})))"""


def scorecard_probability(snapshots: str) -> str:
    """Build SQL that scores every snapshot with the stored scorecard, returning ``id`` and ``probability``."""
    return f"""(
        WITH inputs AS (
            SELECT id, feature, coalesce({finite_or_null("value")}, fill_value) AS x
            FROM {unpivot(snapshots, "id", NUMERIC)} JOIN scorecard ON feature = column_name
            UNION ALL
            SELECT id, feature, (feature IS NOT DISTINCT FROM column_name || '=' || value)::DOUBLE
            FROM {unpivot(snapshots, "id", TEXT_COLUMNS, "VARCHAR")}
            JOIN scorecard ON starts_with(feature, column_name || '='))
        SELECT id, 1 / (1 + exp(-sum(weight * (coalesce(x, fill_value) - center) / spread ORDER BY feature)))
            AS probability
        FROM (SELECT id, unnest((SELECT list(feature) FROM scorecard)) AS feature FROM {snapshots})
        JOIN scorecard USING (feature) LEFT JOIN inputs USING (id, feature) GROUP BY id)"""
