"""DuckDB reference SQL for the ranking, evaluation and blend search queries."""

from lowtide.queries.common_sql import unpivot, clipped, grouped_metrics, position, rank
from lowtide.schema import TEXT_COLUMNS

_SCORES_BY_MODEL = """(
    SELECT id, stress_next_30d AS y, unnest(['p1', 'p2', 'p3']) AS model_name, unnest([p1, p2, p3]) AS score
    FROM holdout_scores)"""

_RANK_POSITIONS = f"""(
    SELECT stress_next_30d AS y, count(*) OVER () AS n,
        {position("p1")} AS r1, {position("p2")} AS r2, {position("p3")} AS r3
    FROM holdout_scores)"""

RANK_NORMALIZE = f"SELECT id, {rank('p1')} AS rank1, {rank('p2')} AS rank2, {rank('p3')} AS rank3 FROM holdout_scores"

HOLDOUT_METRICS = (
    f"SELECT * FROM {grouped_metrics(_SCORES_BY_MODEL, 'model_name', '1e-7')}"
)

METRICS_BY_GROUP = f"""
    WITH scored AS (
        SELECT *, coalesce(value, 'Unknown') AS level_name
        FROM {_SCORES_BY_MODEL} JOIN {unpivot("train_snapshots", "id", TEXT_COLUMNS, "VARCHAR")} USING (id))
    SELECT * FROM {grouped_metrics("scored", "model_name, column_name, level_name", "1e-7")}"""

CALIBRATION_REPORT = f"""
    WITH banded AS (
        SELECT *, (10 * (rank() OVER (PARTITION BY model_name ORDER BY score DESC) - 1)
            // count(*) OVER (PARTITION BY model_name) + 1)::INT AS band
        FROM {_SCORES_BY_MODEL})
    SELECT model_name, band, count(*) AS row_count, sum(y)::BIGINT AS positives, min(score) AS min_score,
        avg(score) AS mean_score, avg(y) AS stress_rate,
        sum(sum(y)) OVER (PARTITION BY model_name ORDER BY band)
            / nullif(sum(sum(y)) OVER (PARTITION BY model_name), 0) AS captured
    FROM banded GROUP BY model_name, band"""

CONFUSION_MATRIX = f"""
    SELECT model_name, actual, predicted, count(*) FILTER (y = actual AND (score >= 0.5)::INT = predicted) AS row_count
    FROM (SELECT *, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted FROM {_SCORES_BY_MODEL})
    GROUP BY ALL"""

CLASSIFICATION_REPORT = f"""
    WITH classes AS (
        SELECT model_name, class, count(*) FILTER (y = class) AS support,
            count(*) FILTER (y = class AND predicted = class) AS hits,
            coalesce(hits / nullif(count(*) FILTER (predicted = class), 0), 0) AS p,
            coalesce(hits / nullif(support, 0), 0) AS r, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
        FROM (SELECT *, (score >= 0.5)::INT AS predicted, unnest([0, 1]) AS class FROM {_SCORES_BY_MODEL})
        GROUP BY model_name, class)
    SELECT model_name, class::VARCHAR AS entry, p AS precision_score, r AS recall_score, f AS f1_score, support
    FROM classes
    UNION ALL
    SELECT model_name, 'macro_avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes GROUP BY 1
    UNION ALL
    SELECT model_name, 'weighted_avg', wavg(p, support), wavg(r, support), wavg(f, support), sum(support)::BIGINT
    FROM classes GROUP BY 1
    UNION ALL
    SELECT model_name, 'accuracy', sum(hits) / sum(support) AS correct, correct, correct, sum(support)::BIGINT
    FROM classes GROUP BY 1"""


def _blend_search_sql(source: str, blend_expr: str) -> str:
    return f"""
        WITH scored AS (SELECT *, {blend_expr} AS score FROM (SELECT *, unnest(range(81))::INT AS step_no FROM {source}))
        SELECT step_no, step_no / 80 AS w, auc, logloss,
            auc IS NOT NULL AND row_number() OVER (ORDER BY auc DESC, step_no) = 1 AS best_auc,
            row_number() OVER (ORDER BY round(logloss, 12), step_no) = 1 AS best_logloss
        FROM {grouped_metrics("scored", "step_no", "1e-6")}"""


SEARCH_PROBABILITY_BLEND = _blend_search_sql(
    "(SELECT stress_next_30d AS y, p1, p2 FROM holdout_scores)",
    f"round({clipped('step_no / 80 * p1 + (1 - step_no / 80) * p2', '1e-6')}, 12)",
)

SEARCH_RANK_BLEND = _blend_search_sql(
    _RANK_POSITIONS, clipped("(step_no * r1 + (80 - step_no) * r2) / (80 * n)", "1e-6")
)

SEARCH_RANK_WEIGHTS = f"""
    WITH scored AS (
        SELECT *, 10 - tenths1 - tenths2 AS tenths3, (tenths1 * r1 + tenths2 * r2 + tenths3 * r3) / (10 * n) AS score
        FROM (
            SELECT *, unnest(range(1, 10 - tenths1))::INT AS tenths2
            FROM (SELECT *, unnest(range(1, 9))::INT AS tenths1 FROM {_RANK_POSITIONS})))
    SELECT tenths1, tenths2, tenths3, auc,
        auc IS NOT NULL AND row_number() OVER (ORDER BY auc DESC, tenths1, tenths2) = 1 AS chosen
    FROM {grouped_metrics("scored", "tenths1, tenths2, tenths3", "1e-6")}"""
