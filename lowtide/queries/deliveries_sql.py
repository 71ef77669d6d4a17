"""DuckDB reference SQL for the delivery queries."""

from lowtide.functions.fields import MISSING_MARKERS
from lowtide.queries.common_sql import (
    TEXT_COLUMNS_SQL,
    format_each,
    feature_lists,
    finite_or_zero,
    series_statistics,
)
from lowtide.schema import TEXT_COLUMNS

_FIELD = '("(?:[^"]|"")*"|[^,"]*)'
_NUMBER = r" *[+-]?(inf|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *"

WITH_RECORDS = f"""
    WITH lines AS MATERIALIZED (
        SELECT *, CASE WHEN regexp_full_match(line_text, '{_FIELD}(,{_FIELD})*') THEN
            [if(f[1] = '"', replace(f[2:-2], '""', '"'), f)
                FOR f IN regexp_extract_all(line_text || ',', '{_FIELD},', 1)]
            END AS fields
        FROM (SELECT DISTINCT * FROM snapshot_lines)),
    headers AS MATERIALIZED (SELECT delivery_id, [lower(f) FOR f IN fields] AS header FROM lines WHERE line_no = 1),
    header_names AS (
        SELECT delivery_id, column_name, min(place)::INT AS place
        FROM (SELECT delivery_id, unnest(header) AS column_name, generate_subscripts(header, 1) AS place FROM headers)
        GROUP BY ALL),
    data_lines AS MATERIALIZED (
        SELECT delivery_id, line_no, delivered_at, fields, fields[list_position(header, 'id')] AS id, CASE
            WHEN line_text = '' THEN 'empty'
            WHEN header IS NULL OR fields IS NULL OR len(fields) <> len(header) THEN 'malformed'
            WHEN id IS NULL OR id IN {MISSING_MARKERS} THEN 'no_id'
            ELSE 'record' END AS kind
        FROM lines LEFT JOIN headers USING (delivery_id) WHERE line_no > 1),
    records AS (SELECT delivery_id, line_no, delivered_at, id FROM data_lines WHERE kind = 'record'),
    cells AS MATERIALIZED (
        SELECT *, field IN {MISSING_MARKERS} AS is_missing,
            CASE WHEN regexp_full_match(field, '{_NUMBER}') THEN try_cast(field AS DOUBLE) END AS number,
            CASE WHEN regexp_full_match(field, ' *[+-]?[0-9]+ *') THEN try_cast(field AS BIGINT) END AS plain_integer
        FROM (
            SELECT delivery_id, line_no, unnest(fields) AS field, generate_subscripts(fields, 1) AS place
            FROM data_lines WHERE kind = 'record')
        JOIN header_names USING (delivery_id, place)),
    aligned AS (
        SELECT *, CASE WHEN number = floor(number) THEN try_cast(field AS BIGINT) END AS whole
        FROM (SELECT *, unnest((SELECT list(column_name) FROM column_dictionary)) AS column_name FROM records)
        JOIN column_dictionary USING (column_name) LEFT JOIN cells USING (delivery_id, line_no, column_name)),
    typed AS (
        SELECT delivery_id, line_no, id,
            {format_each("max(field) FILTER (column_name = '{0}' AND NOT is_missing) AS {0}", TEXT_COLUMNS)},
            list(whole ORDER BY column_no) FILTER (data_type = 'int64') AS int_features,
            list(number ORDER BY column_no) FILTER (data_type = 'float64') AS float_features,
            max(whole) FILTER (data_type = 'binary' AND whole IN (0, 1))::INT AS stress_next_30d,
            delivered_at
        FROM aligned GROUP BY ALL)"""

IS_LATEST = "row_number() OVER (PARTITION BY id ORDER BY delivered_at DESC, delivery_id DESC, line_no DESC) = 1"

INGEST_SNAPSHOT_CSV = f"{WITH_RECORDS} SELECT * EXCLUDE (delivered_at) FROM typed"

DELIVERY_LOAD_REPORT = f"""{WITH_RECORDS},
    unreadable AS (
        SELECT delivery_id, count(*) AS bad FROM aligned
        WHERE data_type IN ('int64', 'float64', 'binary') AND NOT is_missing AND number IS NULL GROUP BY ALL)
    SELECT delivery_id, count(kind) AS data_lines,
        {format_each("count(*) FILTER (kind = '{0}') AS {0}_lines", ["empty", "malformed", "no_id"])},
        count(*) FILTER (kind = 'record') AS records, coalesce(max(bad), 0) AS bad_fields
    FROM (SELECT DISTINCT delivery_id FROM lines)
    LEFT JOIN data_lines USING (delivery_id) LEFT JOIN unreadable USING (delivery_id)
    GROUP BY ALL"""

INFER_CSV_SCHEMA = f"""{WITH_RECORDS}
    SELECT delivery_id, column_name, place::INT AS column_no,
        CASE WHEN count(plain_integer) = count(*) THEN 'int64'
            WHEN bool_and(is_missing OR number IS NOT NULL) THEN 'float64' ELSE 'object' END AS inferred_type,
        CASE WHEN column_name = 'id' THEN 'identifier' WHEN column_name = 'stress_next_30d' THEN 'target'
            WHEN inferred_type = 'object' THEN 'categorical' ELSE 'numeric' END AS column_role,
        count(*) FILTER (is_missing) AS missing_count
    FROM cells GROUP BY delivery_id, column_name, place"""

DELIVERY_SCHEMA_DIFF = f"""{WITH_RECORDS},
    expected AS (
        SELECT delivery_id, unnest((SELECT list(column_name) FROM column_dictionary)) AS column_name
        FROM (SELECT DISTINCT delivery_id FROM lines))
    SELECT delivery_id, column_name, 'missing' AS difference, feature_group
    FROM expected JOIN column_dictionary USING (column_name) ANTI JOIN header_names USING (delivery_id, column_name)
    UNION ALL
    SELECT delivery_id, column_name, 'extra', NULL FROM header_names ANTI JOIN column_dictionary USING (column_name)"""

ALIGN_AND_COERCE_DELIVERIES = f"""{WITH_RECORDS}
    SELECT delivery_id, line_no, id, list({finite_or_zero("number")} ORDER BY column_no) AS features
    FROM aligned WHERE feature_group NOT IN ('identifier', 'target') GROUP BY ALL"""

DELIVERY_MONTHWISE_STATS = f"""{WITH_RECORDS},
    series AS (
        SELECT delivery_id, line_no, column_name[4:] AS family, id, list(number ORDER BY column_name) AS months
        FROM cells JOIN records USING (delivery_id, line_no)
        WHERE regexp_full_match(column_name, '(?s)m[1-6]_.+') GROUP BY ALL HAVING count(*) >= 3)
    FROM {series_statistics("series", "delivery_id, line_no, family, id")}"""

UPSERT_SNAPSHOTS = f"""{WITH_RECORDS},
    winners AS MATERIALIZED (FROM typed WHERE stress_next_30d IS NOT NULL QUALIFY {IS_LATEST})
    SELECT id, {TEXT_COLUMNS_SQL}, int_features, float_features, stress_next_30d,
        if(id IN (SELECT id FROM train_snapshots), 'updated', 'inserted') AS merge_action
    FROM winners
    UNION ALL
    SELECT id, {TEXT_COLUMNS_SQL}, {feature_lists()}, stress_next_30d, 'kept' FROM train_snapshots ANTI JOIN winners USING (id)"""
