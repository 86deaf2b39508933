"""DuckDB SQL equivalents of the in-service battery queries."""

from fadeline.queries.common_sql import (
    ALL_ROWS,
    ERROR_METRICS,
    TRAINING_ROWS,
    WITH_CYCLES,
    WITH_SPLIT,
    clean_readings_sql,
    labelled_cycles_sql,
    unpivot_features_sql,
    neighbours_of,
    scaling_statistics_sql,
    standard_predictions_sql,
)
from fadeline.schema import IN_SERVICE_FEATURES

_FIELD_CYCLES = labelled_cycles_sql(clean_readings_sql("field_readings"))
_WITH_FIELD = (
    f"{WITH_SPLIT}, field AS MATERIALIZED (SELECT 0 AS fit, * FROM ({_FIELD_CYCLES}))"
)
_WITH_LATEST = f"""{_WITH_FIELD},
latest AS (FROM field QUALIFY cycle_number = max(cycle_number) OVER (PARTITION BY battery_id))"""
_REACHED_EOL_ROWS = f"{ALL_ROWS} WHERE crossing IS NOT NULL"

FIELD_PREDICTIONS = f"""{_WITH_FIELD}
SELECT battery_id, cycle_number, predicted_rul, nearest_distance
FROM ({standard_predictions_sql("FROM field", TRAINING_ROWS)})"""

LIFE_ESTIMATES = f"""{_WITH_LATEST}
SELECT battery_id, cycle_number AS latest_cycle, soh_percent, predicted_rul,
    cycle_number + predicted_rul AS predicted_eol_cycle
FROM ({standard_predictions_sql("FROM latest", _REACHED_EOL_ROWS, features=IN_SERVICE_FEATURES)})
    JOIN latest USING (battery_id, cycle_number)"""

ESTIMATE_EVIDENCE = f"""{_WITH_LATEST}
SELECT battery_id, neighbour_rank, neighbour_battery_id, neighbour_cycle_number,
    label AS neighbour_rul_cycles, distance,
    weight / sum(weight) OVER (PARTITION BY battery_id) AS weight_share
FROM (
    SELECT *,
        if(min(distance) OVER (PARTITION BY battery_id) = 0, (distance = 0)::DOUBLE, 1 / distance)
            AS weight
    FROM ({neighbours_of("FROM latest", _REACHED_EOL_ROWS, 3, features=IN_SERVICE_FEATURES)}))
WHERE distance IS NOT NULL"""

_OUT_OF_FOLD_PREDICTIONS = standard_predictions_sql(
    "SELECT fold AS fit, * FROM dealt",
    "FROM dealt JOIN range(1, 6) AS folds(fit) ON fold != fit",
    features=IN_SERVICE_FEATURES,
)
BACKTEST_ERRORS = f"""{WITH_CYCLES},
dealt AS MATERIALIZED (
    SELECT *, (dense_rank() OVER (ORDER BY md5('42|' || battery_id)) - 1) % 5 + 1 AS fold
    FROM cycles WHERE crossing IS NOT NULL)
SELECT (actual_rul + 24) // 25 * 25 AS rul_band_end, count(*) AS test_rows, {ERROR_METRICS}
FROM ({_OUT_OF_FOLD_PREDICTIONS}) WHERE predicted_rul IS NOT NULL GROUP BY ALL"""

FEATURE_DRIFT = f"""{_WITH_FIELD}
SELECT feature, avg(missing) AS missing_share,
    (avg(filled) - mean_value) / scale_value AS mean_shift,
    stddev_pop(filled) / scale_value AS spread_ratio
FROM (
    SELECT *, CASE WHEN battery_id IS NOT NULL THEN coalesce(value, median_value) END AS filled,
        CASE WHEN battery_id IS NOT NULL THEN (value IS NULL)::INT END AS missing
    FROM ({scaling_statistics_sql(TRAINING_ROWS)})
        LEFT JOIN ({unpivot_features_sql("FROM field")}) USING (fit, feature))
GROUP BY feature, mean_value, scale_value"""

BATTERY_HEALTH = f"""
SELECT battery_id, count(*) AS cycle_rows, max(cycle_number) AS latest_cycle, initial_capacity_ah,
    arg_max(capacity_ah, cycle_number) AS latest_capacity_ah,
    latest_capacity_ah / nullif(initial_capacity_ah, 0) * 100 AS soh_percent,
    crossing AS crossing_cycle
FROM ({_FIELD_CYCLES})
GROUP BY battery_id, initial_capacity_ah, crossing"""
