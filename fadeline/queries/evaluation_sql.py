"""DuckDB reference SQL for the evaluation queries."""

from fadeline.queries.common_sql import (
    ALL_ROWS,
    ERROR_METRICS,
    FIT_METRICS,
    RMSE,
    TEST_ROWS,
    TRAINING_ROWS,
    WEIGHTED_LABEL,
    WITH_CYCLES,
    WITH_SPLIT,
    neighbours_of,
    standard_predictions_sql,
)
from fadeline.queries.labelling_sql import EOL_BY_RATIO
from fadeline.queries.modelling_sql import WEIGHTED_PREDICTIONS
from fadeline.queries.tuning_sql import WITH_TUNED_PREDICTIONS
from fadeline.schema import FEATURES

_RESIDUALS = f"""
SELECT *, actual_rul - predicted_rul AS residual
FROM ({WEIGHTED_PREDICTIONS}) WHERE predicted_rul IS NOT NULL"""
_FOLDS = "(SELECT DISTINCT fold AS fit FROM split WHERE fold IS NOT NULL)"

PARITY_POINTS = f"""{WITH_TUNED_PREDICTIONS}
SELECT battery_id, cycle_number, actual_rul, predicted_rul, actual_rul - predicted_rul AS residual,
    min(least(actual_rul, predicted_rul)) OVER () AS line_low,
    max(greatest(actual_rul, predicted_rul)) OVER () AS line_high
FROM tuned"""

ERRORS_BY_LIFE_STAGE = f"""
SELECT (actual_rul + 24) // 25 * 25 AS rul_band_end, count(*) AS test_rows, {ERROR_METRICS}
FROM ({_RESIDUALS}) GROUP BY ALL"""

LARGEST_ERRORS = f"""
SELECT *,
    row_number() OVER (ORDER BY round(abs(residual), 10) DESC, battery_id, cycle_number)
        AS error_rank,
    residual ** 2 / nullif(sum(residual ** 2) OVER (), 0) AS error_share
FROM ({_RESIDUALS}) QUALIFY error_rank <= 20"""

DENSITY_GRID = f"""
SELECT actual_rul // 10 * 10 AS actual_bin,
    floor(round(predicted_rul, 9) + 0.5)::BIGINT // 10 * 10 AS predicted_bin,
    count(*) AS test_rows, avg(residual) AS mean_residual
FROM ({_RESIDUALS}) GROUP BY ALL"""

_FOLD_PREDICTIONS = standard_predictions_sql(
    f"FROM split JOIN {_FOLDS} ON fold = fit",
    f"FROM split JOIN {_FOLDS} ON fold != fit",
)
PREDICTION_INTERVALS = f"""{WITH_SPLIT},
calibration AS (
    SELECT abs(actual_rul - predicted_rul) AS margin FROM ({_FOLD_PREDICTIONS})
    QUALIFY row_number() OVER (ORDER BY margin) = (9 * count(*) OVER () + 9) // 10)
SELECT battery_id, cycle_number, actual_rul, predicted_rul, margin,
    CASE WHEN margin IS NOT NULL THEN greatest(predicted_rul - margin, 0) END AS lower_rul,
    predicted_rul + margin AS upper_rul
FROM ({standard_predictions_sql(TEST_ROWS, TRAINING_ROWS)}) LEFT JOIN calibration ON true"""

ACCURACY_BY_RATIO = f"""{WITH_SPLIT},
ends AS MATERIALIZED ({EOL_BY_RATIO}),
relabelled AS (
    SELECT own.ratio_percent, n.battery_id, cycle_number, distance,
        greatest(own.eol_cycle - cycle_number, 0) AS actual_rul,
        greatest(other.eol_cycle, neighbour_cycle_number) - neighbour_cycle_number AS label
    FROM ({neighbours_of(TEST_ROWS, TRAINING_ROWS, 3)}) n
        JOIN ends own ON own.battery_id = n.battery_id
        LEFT JOIN ends other
            ON other.battery_id = neighbour_battery_id AND other.ratio_percent = own.ratio_percent)
SELECT ratio_percent, count(*) AS test_rows, avg(actual_rul) AS mean_actual_rul, {FIT_METRICS}
FROM (
    SELECT ratio_percent, battery_id, cycle_number, actual_rul, {WEIGHTED_LABEL} AS predicted_rul
    FROM relabelled GROUP BY ALL)
GROUP BY ratio_percent"""

UNSEEN_BATTERY_ACCURACY = f"""{WITH_CYCLES},
train AS (SELECT 0 AS fit, * FROM cycles ANTI JOIN holdout_batteries USING (battery_id)),
test AS (SELECT 0 AS fit, * FROM cycles SEMI JOIN holdout_batteries USING (battery_id))
SELECT (SELECT count(*) FROM train) AS train_rows, count(*) AS test_rows,
    count(DISTINCT battery_id) AS test_batteries, {FIT_METRICS}
FROM ({standard_predictions_sql("FROM test", "FROM train")})"""

LEFT_OUT_BATTERY_ACCURACY = f"""{WITH_CYCLES}
SELECT battery_id, count(*) AS cycle_rows, {ERROR_METRICS}
FROM ({standard_predictions_sql(ALL_ROWS, ALL_ROWS, eligible="q.battery_id != t.battery_id")})
GROUP BY battery_id"""

_FIRST_FOLDS = f"FROM split JOIN {_FOLDS} ON fold <= fit"
ACCURACY_BY_TRAINING_SIZE = f"""{WITH_SPLIT}
SELECT fit AS folds_used, (SELECT count(*) FROM split WHERE fold <= fit) AS train_rows,
    {FIT_METRICS}
FROM ({standard_predictions_sql(f"FROM split JOIN {_FOLDS} ON fold IS NULL", _FIRST_FOLDS)})
GROUP BY fit"""

_ABLATION_TRIALS = f"FROM split, (SELECT unnest({['none', *FEATURES]}) AS fit)"
_ABLATION_PREDICTIONS = standard_predictions_sql(
    f"{_ABLATION_TRIALS} WHERE fold IS NULL",
    f"{_ABLATION_TRIALS} WHERE fold IS NOT NULL",
    scaled="feature != fit",
)
FEATURE_ABLATION = f"""{WITH_SPLIT},
errors AS MATERIALIZED (SELECT fit, {RMSE} AS rmse FROM ({_ABLATION_PREDICTIONS}) GROUP BY fit)
SELECT feature, (SELECT rmse FROM errors WHERE fit = feature) AS rmse_without,
    (SELECT rmse FROM errors WHERE fit = 'none') AS rmse_with_all
FROM (SELECT unnest({list(FEATURES)}) AS feature)"""
