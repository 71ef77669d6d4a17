"""DuckDB SQL equivalent of the early-stopping query."""

BEST_ITERATION = """
    WITH points AS (
        SELECT run_id, iter, round_limit, unnest(['auc', 'logloss']) AS metric, unnest([auc, logloss]) AS value
        FROM (SELECT DISTINCT * FROM training_logs WHERE split_name = 'valid')),
    running AS (
        SELECT run_id, metric, iter,
            min({'cost': if(metric = 'auc', 0 - value, value), 'iter': iter, 'value': value, 'planned': round_limit})
                OVER (PARTITION BY run_id, metric ORDER BY iter) AS best
        FROM points WHERE isfinite(value))
    SELECT run_id, metric, best.iter AS best_iter, best.value AS best_value, stopped, iter AS stop_iter,
        greatest(if(best.iter > 0, best.iter, best.planned), 250) AS reported_iter
    FROM (SELECT *, iter - best.iter >= 120 AS stopped FROM running)
    QUALIFY row_number() OVER (PARTITION BY run_id, metric ORDER BY stopped DESC, if(stopped, iter, -iter)) = 1"""
