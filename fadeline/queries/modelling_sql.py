"""DuckDB SQL equivalents of the modelling queries."""

from collections.abc import Sequence

from fadeline.queries.common_sql import (
    ALL_ROWS,
    FIT_METRICS,
    TEST_ROWS,
    TRAINING_ROWS,
    WITH_CYCLES,
    WITH_SPLIT,
    unpivot_features_sql,
    neighbours_of,
    scaling_statistics_sql,
    standard_predictions_sql,
    standardise_features_sql,
)
from fadeline.queries.exploration_sql import REQUESTED_FINDINGS
from fadeline.queries.tuning_sql import (
    LAB_SPLIT,
    WITH_TUNED_PREDICTIONS,
    fold_scores_sql,
    candidate_ranking_sql,
    tuned_predictions_sql,
)
from fadeline.schema import CYCLE_COLUMNS, FEATURES


def _neighbour_pairs_sql(k: int, metric: str) -> str:
    return f"""{WITH_SPLIT}
    SELECT battery_id, cycle_number, neighbour_rank, neighbour_battery_id, neighbour_cycle_number,
        distance
    FROM ({neighbours_of(TEST_ROWS, TRAINING_ROWS, k, [metric])}) WHERE distance IS NOT NULL"""


_TRAIN_ROWS_PER_FIT = """
SELECT fit, split.* FROM split JOIN (SELECT DISTINCT coalesce(fold, 0) AS fit FROM split)
    ON fold != fit"""

SPLIT_ASSIGNMENT = f"""{WITH_SPLIT}
SELECT battery_id, cycle_number, shuffle_position,
    if(fold IS NULL, 'test', 'train') AS split_name, fold
FROM split"""

FOLD_STATISTICS = f"""{WITH_SPLIT}
SELECT fit AS held_out_fold, * EXCLUDE (fit) FROM ({scaling_statistics_sql(_TRAIN_ROWS_PER_FIT)})"""

EUCLIDEAN_NEIGHBOURS = _neighbour_pairs_sql(31, "euclidean")

MANHATTAN_NEIGHBOURS = _neighbour_pairs_sql(3, "manhattan")

UNIFORM_PREDICTIONS = f"""{WITH_SPLIT}
SELECT battery_id, cycle_number, actual_rul, avg(label) AS predicted_rul
FROM ({neighbours_of(TEST_ROWS, TRAINING_ROWS, 5, ["euclidean"])}) GROUP BY ALL"""

WEIGHTED_PREDICTIONS = f"""{WITH_SPLIT}
SELECT battery_id, cycle_number, actual_rul, predicted_rul
FROM ({standard_predictions_sql(TEST_ROWS, TRAINING_ROWS)})"""

FOLD_SCORES = f"""{WITH_SPLIT}
SELECT * EXCLUDE (data_set, train_rows) FROM ({fold_scores_sql(LAB_SPLIT)})"""

LEADERBOARD = f"""{WITH_SPLIT}
SELECT k, weights, metric, -cv_rmse AS mean_score, cv_rank, cv_rmse
FROM ({candidate_ranking_sql(fold_scores_sql(LAB_SPLIT))})
ORDER BY cv_rank, candidate_id LIMIT 12"""

BATTERY_FOLD_SCORES = f"""{WITH_CYCLES},
dealt AS MATERIALIZED (
    SELECT 0 AS data_set, *,
        (dense_rank() OVER (ORDER BY md5('42|' || battery_id)) - 1) % 5 + 1 AS fold
    FROM cycles)
SELECT k, weights, metric, cv_rmse FROM ({candidate_ranking_sql(fold_scores_sql("FROM dealt", "k > 1"))})"""


def _relabelled_neighbours_sql(
    queries: str, train: str, k: int, metrics: Sequence[str]
) -> str:
    """Build SQL that finds neighbours at the lowest EOL ratio and joins in each ratio's labels.

    Repeating the all-pairs comparison for every ratio would not fit in memory.
    """
    min_ratio_filter = "WHERE data_set = (SELECT min(data_set) FROM at_ratio)"
    neighbours_sql = neighbours_of(
        f"FROM ({queries}) {min_ratio_filter}",
        f"FROM ({train}) {min_ratio_filter}",
        k,
        metrics,
    )
    return f"""
    SELECT q.fit, metric, q.battery_id, q.cycle_number, q.rul_cycles AS actual_rul,
        t.rul_cycles AS label, distance, neighbour_rank
    FROM ({neighbours_sql}) n JOIN ({queries}) q USING (battery_id, cycle_number)
        LEFT JOIN at_ratio t ON t.data_set = q.data_set AND t.battery_id = neighbour_battery_id
            AND t.cycle_number = neighbour_cycle_number"""


REQUESTED_MODELS = f"""{WITH_SPLIT},
asked AS MATERIALIZED (
    SELECT request_id, status, if(status = 'ok', coalesce(eol_ratio, 0.8e0), NULL) AS data_set
    FROM ({REQUESTED_FINDINGS}) JOIN view_requests USING (request_id)),
at_ratio AS MATERIALIZED (
    SELECT * REPLACE (greatest(0, -cycle_number + coalesce(
        min(cycle_number) FILTER (capacity_ah <= data_set * initial_capacity_ah) OVER history,
        max(cycle_number) OVER history)) AS rul_cycles)
    FROM split, (SELECT DISTINCT data_set FROM asked WHERE status = 'ok')
    WINDOW history AS (PARTITION BY data_set, battery_id)),
runs AS (
    SELECT data_set, train_rows, count(*) AS test_rows, k, weights, metric, cv_rmse, {FIT_METRICS}
    FROM ({tuned_predictions_sql("FROM at_ratio", search=_relabelled_neighbours_sql)}) GROUP BY ALL)
SELECT * EXCLUDE (data_set) FROM asked LEFT JOIN runs USING (data_set)"""


def _preview_sql(
    name: str, source: str, columns: Sequence[str], limit: int, order: str
) -> str:
    numbered_sql = f"SELECT *, row_number() OVER (ORDER BY {order}) AS preview_position FROM {source}"
    return f"""
    SELECT '{name}' AS preview_name, preview_position, battery_id, cycle_number,
        feature AS column_name, value AS cell_value
    FROM ({unpivot_features_sql(numbered_sql, columns)}) WHERE preview_position <= {limit}"""


_ORDER_BY_KEY = "battery_id, cycle_number"
_PREDICTION_COLUMNS = ("actual_rul", "predicted_rul", "residual")

DERIVED_PREVIEWS = f"""{WITH_TUNED_PREDICTIONS},
scaled AS (WITH scaling AS ({scaling_statistics_sql(ALL_ROWS)}) {standardise_features_sql(ALL_ROWS)}),
residuals AS (
    SELECT *, actual_rul - predicted_rul AS residual FROM tuned JOIN split USING ({_ORDER_BY_KEY}))
{_preview_sql("cycles", "cycles", CYCLE_COLUMNS[1:], 25, _ORDER_BY_KEY)}
UNION ALL {_preview_sql("features", "cycles", FEATURES, 10, _ORDER_BY_KEY)}
UNION ALL {_preview_sql("scaled_features", "scaled", [f"{name}_z" for name in FEATURES], 10, _ORDER_BY_KEY)}
UNION ALL {_preview_sql("predictions", "residuals", _PREDICTION_COLUMNS, 30, "shuffle_position")}"""
