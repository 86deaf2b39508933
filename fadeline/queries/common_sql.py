"""Shared SQL fragments for the DuckDB reference queries, written for readability over speed."""

from collections.abc import Sequence

from fadeline.schema import CYCLE_COLUMNS, FEATURES, MEASUREMENT_COLUMNS, SENSOR_COLUMNS


def clean_readings_sql(table: str) -> str:
    """Build SQL that replaces NaN and infinite measurements in ``table`` with null."""
    finite_exprs = ", ".join(
        f"CASE WHEN isfinite({name}) THEN {name} END AS {name}"
        for name in MEASUREMENT_COLUMNS
    )
    return f"SELECT * REPLACE ({finite_exprs}) FROM {table}"


def cycle_statistics_sql(readings_sql: str, scope: str = "", also: str = "") -> str:
    """Build SQL for per-cycle statistics. ``scope`` and ``also`` are comma-terminated column lists."""
    sensor_aggs = ", ".join(
        f"avg({sensor}) AS {sensor}_mean, coalesce(stddev_samp({sensor} ORDER BY {sensor}), 0) AS {sensor}_std, "
        f"min({sensor}) AS {sensor}_min, max({sensor}) AS {sensor}_max"
        for sensor in SENSOR_COLUMNS
    )
    return f"""
    SELECT {scope} battery_id, cycle_number, {also} max(time_seconds) AS time_seconds_max,
        {sensor_aggs},
        avg(capacity_ah) AS capacity_ah
    FROM ({readings_sql})
    WHERE battery_id IS NOT NULL AND cycle_number IS NOT NULL
    GROUP BY {scope} battery_id, cycle_number"""


def labelled_cycles_sql(readings_sql: str, scope: str = "") -> str:
    """Build SQL for labelled cycles.

    ``crossing`` is each battery's first cycle at or below the end-of-life capacity threshold.
    """
    return f"""
    SELECT {scope} {", ".join(CYCLE_COLUMNS)}, crossing FROM (
        SELECT *,
            capacity_ah / nullif(initial_capacity_ah, 0) * 100 AS soh_percent,
            min(cycle_number) FILTER (capacity_ah <= 0.8e0 * initial_capacity_ah) OVER battery
                AS crossing,
            coalesce(crossing, max(cycle_number) OVER battery) AS eol_cycle,
            greatest(eol_cycle - cycle_number, 0) AS rul_cycles,
            (cycle_number - min(cycle_number) OVER battery)
                / greatest(max(cycle_number) OVER battery - min(cycle_number) OVER battery, 1)
                AS normalized_cycle
        FROM (
            SELECT *, arg_min(capacity_ah, cycle_number) OVER (PARTITION BY {scope} battery_id)
                AS initial_capacity_ah
            FROM ({cycle_statistics_sql(readings_sql, scope)}))
        WINDOW battery AS (PARTITION BY {scope} battery_id))"""


def split_cycles_sql(cycles_sql: str, scope: str = "0") -> str:
    """Build SQL that adds ``shuffle_position`` and ``fold`` (null for test rows) to the cycles."""
    return f"""
    SELECT * EXCLUDE (is_test),
        CASE WHEN NOT is_test
            THEN ntile(5) OVER (PARTITION BY {scope}, is_test ORDER BY shuffle_position) END AS fold
    FROM (
        SELECT *,
            row_number() OVER (
                PARTITION BY {scope}
                ORDER BY md5('42|' || battery_id || '|' || cycle_number), battery_id, cycle_number
            ) AS shuffle_position,
            shuffle_position <= (count(*) OVER (PARTITION BY {scope}) + 4) // 5 AS is_test
        FROM ({cycles_sql}))"""


def unpivot_features_sql(source_sql: str, features: Sequence[str] = FEATURES) -> str:
    """Build SQL that unpivots ``features`` into ``feature`` and ``value`` columns."""
    feature_casts = ", ".join(f"{name}::DOUBLE" for name in features)
    return f"""
    SELECT *, unnest({list(features)}) AS feature, unnest([{feature_casts}]) AS value FROM ({source_sql})"""


def scaling_statistics_sql(train: str, features: Sequence[str] = FEATURES) -> str:
    """Build SQL for the training median, mean and scale per ``fit`` and feature, unless all null."""
    return f"""
    SELECT fit, feature, median_value, avg(filled) AS mean_value,
        CASE WHEN min(filled) = max(filled) THEN 1 ELSE stddev_pop(filled) END AS scale_value
    FROM (
        SELECT *, median(value) OVER (PARTITION BY fit, feature) AS median_value,
            coalesce(value, median_value) AS filled
        FROM ({unpivot_features_sql(train, features)}))
    WHERE median_value IS NOT NULL
    GROUP BY ALL"""


def standardise_features_sql(
    source_sql: str, features: Sequence[str] = FEATURES
) -> str:
    """Build SQL for each row's ``fit``, key, label and ``<feature>_z``, using the ``scaling`` table."""
    z_score_exprs = ", ".join(
        f"max((coalesce(value, median_value) - mean_value) / scale_value) "
        f"FILTER (feature = '{name}') AS {name}_z"
        for name in features
    )
    return f"""
    SELECT fit, battery_id, cycle_number, {z_score_exprs}, rul_cycles
    FROM ({unpivot_features_sql(source_sql, features)}) LEFT JOIN scaling USING (fit, feature)
    GROUP BY ALL"""


def neighbours_of(
    queries: str,
    train: str,
    k: int,
    metrics: Sequence[str] = ("manhattan",),
    features: Sequence[str] = FEATURES,
    eligible: str = "true",
    scaled: str = "true",
) -> str:
    """Build SQL for a brute-force k-nearest-neighbour search of training rows with the same ``fit``.

    ``eligible`` is a join condition on the query row ``q`` and the training row ``t``. ``scaled``
    is a predicate on ``fit`` and ``feature`` that selects the features used in the distance.
    """
    abs_diffs = [f"coalesce(abs(q.{name}_z - t.{name}_z), 0)" for name in features]
    sum_of_squares = " + ".join(f"{diff} * {diff}" for diff in abs_diffs)
    return f"""
    WITH scaling AS MATERIALIZED (FROM ({scaling_statistics_sql(train, features)}) WHERE {scaled})
    SELECT q.fit, metric, q.battery_id, q.cycle_number, q.rul_cycles AS actual_rul,
        t.battery_id AS neighbour_battery_id, t.cycle_number AS neighbour_cycle_number,
        t.rul_cycles AS label,
        CASE WHEN t.battery_id IS NULL THEN NULL WHEN metric = 'manhattan' THEN {" + ".join(abs_diffs)}
            ELSE sqrt({sum_of_squares}) END AS distance,
        row_number() OVER (
            PARTITION BY q.fit, metric, q.battery_id, q.cycle_number
            ORDER BY distance, t.battery_id, t.cycle_number) AS neighbour_rank
    FROM ({standardise_features_sql(queries, features)}) q
        LEFT JOIN ({standardise_features_sql(train, features)}) t ON q.fit = t.fit AND {eligible},
        (SELECT unnest({list(metrics)}) AS metric)
    QUALIFY neighbour_rank <= {k}"""


def standard_predictions_sql(
    queries: str, train: str, **search_options: str | Sequence[str]
) -> str:
    """Build SQL for the standard model's predictions, using training rows with the same ``fit``."""
    return f"""
    SELECT fit, battery_id, cycle_number, actual_rul, {WEIGHTED_LABEL} AS predicted_rul,
        min(distance) AS nearest_distance
    FROM ({neighbours_of(queries, train, 3, **search_options)})
    GROUP BY ALL"""


WEIGHTED_LABEL = """coalesce(
    avg(label) FILTER (distance = 0),
    sum(label / nullif(distance, 0)) / sum(1 / nullif(distance, 0)))"""
MAE = "avg(abs(actual_rul - predicted_rul))"
RMSE = "sqrt(avg((actual_rul - predicted_rul) ** 2))"
FIT_METRICS = f"""{MAE} AS mae, {RMSE} AS rmse,
    CASE WHEN count(predicted_rul) < 2 THEN NULL
        WHEN min(actual_rul) = max(actual_rul) THEN ({RMSE} <= 1e-9)::DOUBLE
        ELSE 1 - avg((actual_rul - predicted_rul) ** 2) / var_pop(actual_rul) END AS r2"""
ERROR_METRICS = (
    f"{MAE} AS mae, {RMSE} AS rmse, avg(actual_rul - predicted_rul) AS mean_residual"
)

CLEAN_READINGS = clean_readings_sql("readings")
WITH_CYCLES = f"WITH cycles AS MATERIALIZED ({labelled_cycles_sql(CLEAN_READINGS)})"
WITH_SPLIT = f"{WITH_CYCLES}, split AS MATERIALIZED ({split_cycles_sql('FROM cycles')})"
ALL_ROWS = "SELECT 0 AS fit, * FROM cycles"
TRAINING_ROWS = "SELECT 0 AS fit, * FROM split WHERE fold IS NOT NULL"
TEST_ROWS = "SELECT 0 AS fit, * FROM split WHERE fold IS NULL"
