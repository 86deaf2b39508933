"""DuckDB SQL for hyperparameter search over any number of datasets, keyed by ``data_set``."""

from collections.abc import Callable

from fadeline.models.tuning import K_VALUES
from fadeline.queries.common_sql import RMSE, WEIGHTED_LABEL, WITH_SPLIT, neighbours_of

SearchSqlBuilder = Callable[..., str]

_METRICS = ("euclidean", "manhattan")
_PREDICTION = f"CASE weights WHEN 'uniform' THEN avg(label) ELSE {WEIGHTED_LABEL} END"
_VALID_K_CONDITION = (
    "CASE WHEN train_rows > 3 THEN k > 1 AND k < train_rows ELSE k = 1 END"
)


def fold_scores_sql(
    split_sql: str,
    k_condition: str = _VALID_K_CONDITION,
    search: SearchSqlBuilder = neighbours_of,
) -> str:
    """Build SQL for the per-fold RMSE of each candidate that satisfies ``k_condition``."""
    validation_sql = (
        f"SELECT (data_set, fold) AS fit, * FROM ({split_sql}) WHERE fold IS NOT NULL"
    )
    train_sql = f"""
        SELECT (f.data_set, f.fold) AS fit, r.*
        FROM ({split_sql}) r JOIN (SELECT DISTINCT data_set, fold FROM ({split_sql})) f
            ON r.data_set = f.data_set AND r.fold != f.fold"""
    candidates_sql = f"""
        SELECT *, row_number() OVER (PARTITION BY data_set ORDER BY metric, k, weights DESC)
            AS candidate_id
        FROM (SELECT data_set, count(fold) AS train_rows FROM ({split_sql}) GROUP BY ALL),
            (SELECT unnest({[1, *K_VALUES]})::BIGINT AS k),
            (SELECT unnest(['uniform', 'distance']) AS weights),
            (SELECT unnest({list(_METRICS)}) AS metric)
        WHERE {k_condition}"""
    return f"""
    SELECT data_set, train_rows, candidate_id, fold, k, weights, metric,
        count(*) AS validation_rows, {RMSE} AS rmse
    FROM (
        SELECT data_set, train_rows, candidate_id, fit[2] AS fold, k, weights, c.metric, actual_rul,
            CASE WHEN count(label) = k THEN {_PREDICTION} END AS predicted_rul
        FROM ({search(validation_sql, train_sql, max(K_VALUES), _METRICS)}) n
            JOIN ({candidates_sql}) c
                ON fit[1] = data_set AND n.metric = c.metric AND neighbour_rank <= k
        GROUP BY data_set, train_rows, candidate_id, fit, k, weights, c.metric,
            battery_id, cycle_number, actual_rul)
    GROUP BY ALL"""


def candidate_ranking_sql(scores_sql: str) -> str:
    """Build SQL for each candidate's ``cv_rmse`` and ``cv_rank``."""
    return f"""
    WITH means AS MATERIALIZED (
        SELECT data_set, train_rows, candidate_id, k, weights, metric,
            CASE WHEN count(rmse) = count(*) THEN avg(rmse) END AS cv_rmse
        FROM ({scores_sql}) GROUP BY ALL)
    SELECT *, count(*) OVER (PARTITION BY data_set) AS candidate_count,
        1 + (SELECT count(o.cv_rmse) FROM means o
             WHERE o.data_set = m.data_set AND (m.cv_rmse IS NULL OR o.cv_rmse < m.cv_rmse - 1e-9))
            AS cv_rank
    FROM means m"""


def best_candidates_sql(
    split_sql: str,
    k_condition: str = _VALID_K_CONDITION,
    search: SearchSqlBuilder = neighbours_of,
) -> str:
    """Build SQL that selects the best candidate for each dataset."""
    return f"""
    SELECT DISTINCT ON (data_set) * FROM ({candidate_ranking_sql(fold_scores_sql(split_sql, k_condition, search))})
    WHERE cv_rmse IS NOT NULL ORDER BY cv_rank, candidate_id"""


def tuned_predictions_sql(
    split_sql: str,
    query_points_sql: str | None = None,
    k_condition: str = _VALID_K_CONDITION,
    search: SearchSqlBuilder = neighbours_of,
) -> str:
    """Build SQL that refits the best candidate and predicts each query point.

    Query points default to the test set. Each row includes the hyperparameters and ``cv_rmse``.
    """
    query_points_sql = query_points_sql or f"FROM ({split_sql}) WHERE fold IS NULL"
    train_sql = f"SELECT data_set AS fit, * FROM ({split_sql}) WHERE fold IS NOT NULL"
    keyed_points_sql = f"SELECT data_set AS fit, * FROM ({query_points_sql})"
    neighbours_sql = search(keyed_points_sql, train_sql, max(K_VALUES), _METRICS)
    return f"""
    WITH w AS MATERIALIZED ({best_candidates_sql(split_sql, k_condition, search)})
    SELECT data_set, train_rows, k, weights, w.metric, cv_rmse, battery_id, cycle_number,
        actual_rul,
        {_PREDICTION} AS predicted_rul
    FROM ({neighbours_sql}) n JOIN w ON fit = data_set AND n.metric = w.metric AND neighbour_rank <= k
    GROUP BY data_set, train_rows, k, weights, w.metric, cv_rmse, battery_id, cycle_number,
        actual_rul"""


LAB_SPLIT = "SELECT 0 AS data_set, * FROM split"
WITH_TUNED_PREDICTIONS = f"{WITH_SPLIT}, tuned AS ({tuned_predictions_sql(LAB_SPLIT)})"
