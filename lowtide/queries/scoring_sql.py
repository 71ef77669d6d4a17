"""DuckDB SQL equivalents of the scoring and score log queries."""

from lowtide.queries.common_sql import (
    CURRENT_SCORES,
    clipped,
    format_each,
    grouped_metrics,
    rank,
    scorecard_probability,
)

KNOWN_OUTCOMES = (
    "(SELECT id, target_rauc AS y FROM test_outcomes WHERE target_rauc IN (0, 1))"
)

SCORE_SNAPSHOTS = f"SELECT *, (probability >= 0.5)::INT AS predicted FROM {scorecard_probability('test_snapshots')}"

DEFAULT_SCORE_TABLE = "SELECT id, 0.5::DOUBLE AS target_logloss, 0.5::DOUBLE AS target_rauc FROM test_snapshots"

STACK_PREDICTIONS = f"""
    SELECT id, {format_each("max(score) FILTER (model_name = '{0}') AS {0}", ["p1", "p2", "p3"])}
    FROM (SELECT DISTINCT id FROM model_scores) LEFT JOIN {CURRENT_SCORES} USING (id) GROUP BY id"""

SCORE_RANGE = """
    SELECT model_name, count(*) AS row_count,
        count(*) - count(*) FILTER (isfinite(score) AND score BETWEEN 0 AND 1) AS unusable_count,
        min(score) FILTER (isfinite(score)) AS min_score, max(score) FILTER (isfinite(score)) AS max_score
    FROM model_scores GROUP BY model_name"""

RECONCILE_SCORE_IDS = f"""
    WITH ids AS (
        {format_each("SELECT id FROM {0}", ["test_snapshots", "score_template", "model_scores", "test_outcomes"], " UNION ")}),
    scored AS (SELECT id, count(*) AS models FROM {CURRENT_SCORES} WHERE model_name IN ('p1', 'p2', 'p3') GROUP BY id),
    checked AS (
        SELECT id, id IN (SELECT id FROM test_snapshots) AS in_test,
            id IN (SELECT id FROM score_template) AS in_template,
            coalesce(models, 0)::INT AS models_scored, id IN (SELECT id FROM {KNOWN_OUTCOMES}) AS has_outcome
        FROM ids LEFT JOIN scored USING (id))
    SELECT * FROM checked WHERE NOT (in_test AND in_template AND has_outcome AND models_scored = 3)"""


def _evaluate_scores_sql(scores: str) -> str:
    return f"""
        WITH paired AS (FROM {scores} LEFT JOIN {KNOWN_OUTCOMES} USING (id)),
        coverage AS (
            SELECT model_name, count(y) AS "matched", count(*) - count(y) AS unmatched,
                count(*) FILTER (y = 1) AS positives
            FROM paired GROUP BY model_name)
        SELECT coverage.*, auc, logloss FROM coverage
        LEFT JOIN {grouped_metrics("(FROM paired WHERE y IS NOT NULL)", "model_name", "1e-7")} USING (model_name)"""


SCORE_AGAINST_TRUTH = _evaluate_scores_sql(CURRENT_SCORES)

SCORECARD_AGAINST_TRUTH = _evaluate_scores_sql(
    f"(SELECT id, 'scorecard' AS model_name, probability AS score FROM ({SCORE_SNAPSHOTS}))"
)

MEAN_BLEND = f"""
    SELECT id, mean_score, {rank("mean_score")} AS mean_rank
    FROM (SELECT id, round((p1 + p2 + p3) / 3, 12) AS mean_score FROM ({STACK_PREDICTIONS}))
    WHERE mean_score IS NOT NULL"""

PUBLISH_FAST_SCORES = f"""
    SELECT id, {clipped("0.7 * p1 + 0.3 * p2", "1e-7")} AS target_logloss,
        {clipped(f"0.5 * {rank('p1')} + 0.5 * {rank('p2')}", "1e-7")} AS target_rauc
    FROM ({STACK_PREDICTIONS}) SEMI JOIN score_template USING (id) WHERE p1 IS NOT NULL AND p2 IS NOT NULL"""
