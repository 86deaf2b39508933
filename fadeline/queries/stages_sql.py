"""DuckDB SQL equivalents of the pipeline stage outputs."""

from fadeline.queries.common_sql import (
    CLEAN_READINGS,
    FIT_METRICS,
    WITH_CYCLES,
    WITH_SPLIT,
    unpivot_features_sql,
)
from fadeline.queries.tuning_sql import (
    LAB_SPLIT,
    WITH_TUNED_PREDICTIONS,
    best_candidates_sql,
)
from fadeline.schema import LIGHT_CYCLE_COLUMNS, READING_COLUMNS, get_column_type

COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, '{get_column_type(name)}' AS data_type,
        count({name}) AS present_count, count(*) - count({name}) AS missing_count,
        avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
        quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
        max(x) AS max_value
    FROM (
        SELECT *, {"NULL" if name == "battery_id" else name}::DOUBLE AS x
        FROM ({CLEAN_READINGS}))""" for name in READING_COLUMNS)

LIGHT_CYCLES = f"{WITH_CYCLES} SELECT {', '.join(LIGHT_CYCLE_COLUMNS)} FROM cycles"

BEST_SETTINGS = f"""{WITH_SPLIT}
SELECT k, weights, metric, cv_rmse, candidate_count, train_rows,
    (SELECT count(*) FROM split WHERE fold IS NULL) AS test_rows
FROM ({best_candidates_sql(LAB_SPLIT)})"""

TEST_METRICS = f"""{WITH_TUNED_PREDICTIONS}
SELECT count(*) AS test_rows, {FIT_METRICS}, k, weights, metric FROM tuned GROUP BY ALL"""

HANDOFF_INVENTORY = f"""{WITH_CYCLES}
SELECT output_name, stage_name,
    CASE WHEN output_name = 'metrics' THEN 1 WHEN run = 1 THEN n ELSE (n + 4) // 5 END AS row_count,
    run::BIGINT AS written_in_run
FROM (SELECT count(*) AS n FROM cycles), (VALUES
    ('cycle_table', 'preprocessing', 1),
    ('modelling_unscaled', 'preprocessing', 1),
    ('modelling_scaled', 'preprocessing', 1),
    ('test_features', 'modelling', 2),
    ('test_labels', 'modelling', 2),
    ('predictions', 'evaluation', 2),
    ('metrics', 'evaluation', 2)) AS outputs(output_name, stage_name, run)"""

HEADLINE_FIGURES = f"""{WITH_TUNED_PREDICTIONS}
SELECT (SELECT count(*) FROM readings) AS reading_rows, (SELECT count(*) FROM cycles) AS cycle_rows,
    0.8e0 AS eol_ratio, 18::BIGINT AS feature_count,
    (SELECT count(*) - count(value) FROM ({unpivot_features_sql("FROM cycles")})) AS missing_feature_cells,
    train_rows, count(*) AS test_rows, k, weights, metric, cv_rmse, {FIT_METRICS}
FROM tuned
GROUP BY train_rows, k, weights, metric, cv_rmse"""
