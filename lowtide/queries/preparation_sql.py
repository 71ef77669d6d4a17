"""DuckDB SQL equivalents of the splitting, cleaning and encoding queries."""

from lowtide.queries.common_sql import (
    TRAIN_TEST_UNION,
    FEATURES,
    NUMERIC,
    unpivot,
    format_each,
    feature_lists,
    finite_or_null,
    finite_or_zero,
)
from lowtide.schema import TEXT_COLUMNS

FILLED_TEXT_COLUMNS = format_each("coalesce({0}, 'Unknown') AS {0}", TEXT_COLUMNS)

_LEVELS = unpivot(
    TRAIN_TEST_UNION, "source_table, id, stress_next_30d", TEXT_COLUMNS, "VARCHAR"
)
_FILLED_LEVELS = (
    f"(SELECT * REPLACE (coalesce(value, 'Unknown') AS value) FROM {_LEVELS})"
)
_NUMERIC_VALUES = f"(SELECT * REPLACE ({finite_or_null('value')} AS value) FROM {unpivot(TRAIN_TEST_UNION, 'source_table, id', NUMERIC)})"

STRATIFIED_SPLIT = """
    WITH classes AS (
        SELECT stress_next_30d, count(*) AS c, sum(count(*)) OVER () AS n FROM train_snapshots GROUP BY 1),
    claims AS (SELECT *, (n + 4) // 5 AS h, h * c // n AS whole, h * c % n AS remainder FROM classes),
    quotas AS (
        SELECT stress_next_30d,
            whole + (row_number() OVER (ORDER BY remainder DESC, stress_next_30d) <= h - sum(whole) OVER ())::INT
                AS quota
        FROM claims)
    SELECT id, stress_next_30d,
        row_number() OVER (PARTITION BY stress_next_30d ORDER BY md5('42:' || id), id) <= quota AS in_holdout
    FROM train_snapshots JOIN quotas USING (stress_next_30d)"""

BALANCED_WEIGHTS = """
    SELECT id, stress_next_30d, count(*) OVER () / (2 * count(*) OVER (PARTITION BY stress_next_30d)) AS weight
    FROM train_snapshots"""

CLEAN_SNAPSHOTS = f"""
    SELECT source_table, id, {FILLED_TEXT_COLUMNS}, {feature_lists(finite_or_zero)}, stress_next_30d FROM {TRAIN_TEST_UNION}"""

ORDINAL_ENCODE = f"""
    WITH known AS (
        SELECT column_name, list(DISTINCT value ORDER BY value) AS levels
        FROM {_FILLED_LEVELS} WHERE source_table = 'train' GROUP BY ALL)
    SELECT source_table, id, {format_each("max(code) FILTER (column_name = '{0}')::INT AS {0}_code", TEXT_COLUMNS)}
    FROM (
        SELECT *, coalesce(list_position(levels, value) - 1, len(levels)) AS code
        FROM {_FILLED_LEVELS} JOIN known USING (column_name))
    GROUP BY ALL"""

ONE_HOT_ENCODE = f"""
    WITH flags AS (
        SELECT column_name, unnest(list(DISTINCT value ORDER BY value)[2:]) AS flagged
        FROM {_LEVELS} WHERE source_table = 'train' AND value IS NOT NULL GROUP BY column_name)
    SELECT source_table, id, column_name || '_' || flagged AS flag_name,
        (value IS NOT DISTINCT FROM flagged)::INT AS flag
    FROM {_LEVELS} JOIN flags USING (column_name)"""

TARGET_ENCODE = f"""
    WITH counts AS (
        SELECT column_name, value, count(*) AS c, sum(stress_next_30d) AS s
        FROM {_FILLED_LEVELS} WHERE source_table = 'train' GROUP BY ALL)
    SELECT id, {format_each("max(rate) FILTER (column_name = '{0}') AS {0}_rate", TEXT_COLUMNS)}
    FROM (
        SELECT *, (coalesce(s, 0) + (SELECT avg(stress_next_30d) FROM train_snapshots)) / (coalesce(c, 0) + 1) AS rate
        FROM {_FILLED_LEVELS} LEFT JOIN counts USING (column_name, value) WHERE source_table = 'test')
    GROUP BY id"""

IMPUTE_MEDIAN = f"""
    WITH medians AS (
        SELECT column_name, quantile_cont(value, 0.5) AS fill FROM {_NUMERIC_VALUES} WHERE source_table = 'train' GROUP BY ALL)
    SELECT source_table, id, list(coalesce(value, fill) ORDER BY column_no) AS numeric_features
    FROM {_NUMERIC_VALUES} JOIN medians USING (column_name) GROUP BY ALL"""

STANDARDIZE = f"""
    WITH scales AS (
        SELECT column_name, avg(value) AS center, if(min(value) = max(value), 1, stddev_pop(value)) AS spread
        FROM {_NUMERIC_VALUES} WHERE source_table = 'train' GROUP BY ALL)
    SELECT source_table, id, list((value - center) / spread ORDER BY column_no) AS numeric_features
    FROM {_NUMERIC_VALUES} JOIN scales USING (column_name) GROUP BY ALL"""

ASSEMBLE_FEATURES = f"""
    SELECT source_table, id,
        [{", ".join(f"{name}_code" if name in TEXT_COLUMNS else finite_or_zero(name) for name in FEATURES)}]::DOUBLE[]
            AS features,
        stress_next_30d
    FROM {TRAIN_TEST_UNION} JOIN ({ORDINAL_ENCODE}) USING (source_table, id)"""
