"""DuckDB SQL equivalents of the profiling and validation queries."""

from lowtide.operators.profiling import KEY_FEATURES
from lowtide.queries.common_sql import (
    TRAIN_TEST_UNION,
    NUMERIC,
    TEXT_COLUMNS_SQL,
    TYPES,
    unpivot,
    feature_lists,
)
from lowtide.schema import CHANNELS, ID, LABEL, TEXT_COLUMNS

_COLUMN_COUNTS = f"""(
    SELECT source_table, column_name, count(*) AS row_count, count(*) FILTER (NOT isnan(value)) AS filled_count,
        count(*) FILTER (isfinite(value)) AS finite_count
    FROM {unpivot(TRAIN_TEST_UNION, "source_table", [*NUMERIC, LABEL])}
    WHERE source_table = 'train' OR column_name <> 'stress_next_30d' GROUP BY ALL
    UNION ALL
    SELECT source_table, column_name, count(*), count(value), NULL
    FROM {unpivot(TRAIN_TEST_UNION, "source_table", [ID, *TEXT_COLUMNS], "VARCHAR")} GROUP BY ALL)"""

PROFILE_SNAPSHOTS = f"""
    SELECT source_table, column_name, list_position({list(TYPES)}, column_name) AS column_no,
        {list(TYPES.values())}[column_no] AS data_type,
        CASE WHEN column_name = 'id' THEN 'identifier' WHEN column_name = 'stress_next_30d' THEN 'target'
            WHEN data_type = 'string' THEN 'categorical' ELSE 'numeric' END AS column_role,
        row_count, filled_count
    FROM {_COLUMN_COUNTS}"""

PREVIEW_SNAPSHOTS = f"""
    SELECT source_table, id, {TEXT_COLUMNS_SQL}, {feature_lists()}, stress_next_30d
    FROM {TRAIN_TEST_UNION} QUALIFY row_number() OVER (PARTITION BY source_table ORDER BY id) <= 5"""

MISSING_REPORT = f"""
    SELECT column_name, row_count - filled_count AS missing_count,
        row_number() OVER (ORDER BY missing_count DESC, column_name)::INT AS place
    FROM {_COLUMN_COUNTS} WHERE source_table = 'train' AND filled_count < row_count ORDER BY place LIMIT 20"""

MISSING_TOTAL = f"""
    WITH counts AS MATERIALIZED (FROM {_COLUMN_COUNTS} WHERE column_name NOT IN ('id', 'stress_next_30d')),
    unfillable AS (SELECT column_name FROM counts WHERE source_table = 'train' AND finite_count = 0)
    SELECT source_table, sum(row_count)::BIGINT AS cell_count, sum(row_count - filled_count)::BIGINT AS missing_cells,
        sum(if(column_name IN (FROM unfillable), row_count - filled_count, 0))::BIGINT AS missing_after_fill
    FROM counts GROUP BY source_table"""

CLASS_DISTRIBUTION = """
    SELECT stress_next_30d, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS row_share
    FROM train_snapshots GROUP BY 1"""

CATEGORY_LEVEL_REPORT = f"""
    SELECT column_name, value AS level_name,
        count(*) FILTER (source_table = 'train') AS train_rows, count(*) FILTER (source_table = 'test') AS test_rows,
        if(count(DISTINCT source_table) = 2, 'both', min(source_table)) AS found_in
    FROM {unpivot(TRAIN_TEST_UNION, "source_table", TEXT_COLUMNS, "VARCHAR")} WHERE value IS NOT NULL GROUP BY ALL"""

_CHANNEL_MONTH = "^m[1-6]_(" + "|".join(channel.name for channel in CHANNELS) + ")_"

VALIDATE_SNAPSHOTS = f"""
    WITH numbers AS MATERIALIZED (
        SELECT *, regexp_extract(column_name, '{_CHANNEL_MONTH}') AS prefix, column_name[len(prefix) + 1:] AS measure
        FROM {unpivot(TRAIN_TEST_UNION, "source_table, id", NUMERIC)}),
    siblings AS (
        SELECT source_table, id, prefix,
            max(value) FILTER (measure = 'volume') AS volume, max(value) FILTER (measure = 'total_value') AS total
        FROM numbers WHERE isfinite(value) GROUP BY ALL),
    verdicts AS (
        SELECT source_table, id, column_name, unnest(if(NOT isfinite(value), ['not_finite'], [
            CASE WHEN (column_name = 'age' OR prefix <> '') AND value < 0 THEN 'negative' END,
            CASE WHEN column_name = 'x_90_d_activity_rate' AND value NOT BETWEEN 0 AND 1 THEN 'rate_range' END,
            CASE WHEN measure = 'highest_amount' AND value > total THEN 'highest_above_total' END,
            CASE WHEN measure NOT IN ('total_value', 'highest_amount') AND value > volume
                THEN 'parties_above_volume' END,
            CASE WHEN measure = 'total_value' AND value > 0 AND volume = 0 THEN 'value_without_volume' END
        ])) AS rule_name
        FROM numbers LEFT JOIN siblings USING (source_table, id, prefix))
    SELECT * FROM verdicts WHERE rule_name IS NOT NULL"""

_KEY_FEATURE_VALUES = (
    f"(FROM {unpivot('train_snapshots', 'id', KEY_FEATURES)} WHERE isfinite(value))"
)

FEATURE_HISTOGRAMS = f"""
    WITH layouts AS (
        SELECT column_name, count(*) AS n, min(value) AS low, max(value) - min(value) AS r,
            quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr,
            if(r = 0, 1, ceil(greatest(log2(n) + 1, r * pow(n, 1 / 3) / (2 * nullif(iqr, 0)))))::BIGINT AS bin_count
        FROM {_KEY_FEATURE_VALUES} GROUP BY column_name),
    binned AS (
        SELECT *, if(r = 0, 0, least(floor((value - low) * bin_count / r), bin_count - 1))::BIGINT AS bin_no
        FROM {_KEY_FEATURE_VALUES} JOIN layouts USING (column_name))
    SELECT column_name, bin_no, bin_count, low + bin_no * r / bin_count AS bin_start,
        low + (bin_no + 1) * r / bin_count AS bin_end, count(*) AS row_count
    FROM binned GROUP BY ALL"""

FEATURE_DENSITIES = f"""
    WITH layouts AS (
        SELECT column_name, min(value) AS low, max(value) AS high, stddev_samp(value) * pow(count(*), -0.2) AS h
        FROM {_KEY_FEATURE_VALUES} GROUP BY column_name HAVING low < high),
    points AS (
        SELECT *, low + point_no * (high - low) / 199 AS x
        FROM (SELECT *, unnest(range(200))::INT AS point_no FROM layouts))
    SELECT column_name, point_no, x, avg(exp(-pow((x - value) / h, 2) / 2)) / (h * sqrt(2 * pi())) AS density
    FROM points JOIN {_KEY_FEATURE_VALUES} USING (column_name) GROUP BY column_name, point_no, x, h"""

FEATURE_DRIFT = f"""
    WITH numbers AS (FROM {unpivot(TRAIN_TEST_UNION, "source_table", NUMERIC)}),
    deciles AS (
        SELECT column_name, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS edges
        FROM (
            SELECT column_name, list(value ORDER BY value) AS sorted
            FROM numbers WHERE source_table = 'train' AND isfinite(value) GROUP BY ALL)),
    binned AS (
        SELECT source_table, column_name,
            CASE WHEN isfinite(value) THEN coalesce(len([1 FOR edge IN edges IF edge < value]), 0)::VARCHAR END AS bin
        FROM numbers LEFT JOIN deciles USING (column_name)
        UNION ALL
        SELECT source_table, column_name, value FROM {unpivot(TRAIN_TEST_UNION, "source_table", TEXT_COLUMNS, "VARCHAR")}),
    shares AS (
        SELECT column_name,
            greatest(count(*) FILTER (source_table = 'train') / (SELECT count(*) FROM train_snapshots), 1e-6) AS a,
            greatest(count(*) FILTER (source_table = 'test') / (SELECT count(*) FROM test_snapshots), 1e-6) AS b
        FROM binned GROUP BY column_name, bin)
    SELECT column_name, count(*) AS bin_count, sum((b - a) * ln(b / a)) AS psi FROM shares GROUP BY ALL"""
