"""DuckDB SQL queries that reproduce the final output of the feed jobs."""

from fadeline.queries.common_sql import (
    CLEAN_READINGS,
    RMSE,
    WITH_SPLIT,
    clean_readings_sql,
    labelled_cycles_sql,
    split_cycles_sql,
    cycle_statistics_sql,
)
from fadeline.queries.tuning_sql import LAB_SPLIT, tuned_predictions_sql
from fadeline.schema import READING_COLUMNS

_CLEAN_FEED = clean_readings_sql("reading_feed")
_DEDUPLICATED_MESSAGES = f"SELECT DISTINCT ON (message_id) * FROM ({_CLEAN_FEED})"

LATEST_READINGS = f"""
SELECT {", ".join(READING_COLUMNS)}, message_id, received_at FROM ({_CLEAN_FEED})
WHERE battery_id IS NOT NULL AND cycle_number IS NOT NULL AND time_seconds IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY battery_id, cycle_number, time_seconds
    ORDER BY received_at DESC, message_id DESC) = 1"""

MERGED_READINGS = f"""
WITH winners AS MATERIALIZED ({LATEST_READINGS})
SELECT * EXCLUDE (received_at) FROM winners
UNION ALL
SELECT *, NULL FROM ({CLEAN_READINGS})
    ANTI JOIN winners USING (battery_id, cycle_number, time_seconds)"""

_WITH_REFRESHED = (
    f"{WITH_SPLIT}, refreshed AS MATERIALIZED ({labelled_cycles_sql(MERGED_READINGS)})"
)

REFRESHED_CYCLES = f"""{_WITH_REFRESHED}
SELECT refreshed.* EXCLUDE (crossing), cycles.rul_cycles AS previous_rul_cycles
FROM refreshed LEFT JOIN cycles USING (battery_id, cycle_number)"""

_PROMOTED = """
SELECT *, (model_name = 'retrained') = (
    SELECT max(rmse) FILTER (model_name = 'retrained')
        < max(rmse) FILTER (model_name = 'saved') - 1e-9
    FROM scores) AS promoted
FROM scores"""

RETRAINING_DECISION = f"""{_WITH_REFRESHED},
new_split AS MATERIALIZED (SELECT 0 AS data_set, * FROM ({split_cycles_sql("FROM refreshed")})),
unseen AS MATERIALIZED (
    FROM new_split ANTI JOIN (FROM split WHERE fold IS NOT NULL) USING (battery_id, cycle_number)
    WHERE fold IS NULL),
scores AS MATERIALIZED (
    SELECT model_name, k, weights, metric, train_rows, count(*) AS test_rows, {RMSE} AS rmse
    FROM (
        SELECT 'saved' AS model_name, * FROM ({tuned_predictions_sql(LAB_SPLIT, "FROM unseen")})
        UNION ALL
        SELECT 'retrained', * FROM ({tuned_predictions_sql("FROM new_split", "FROM unseen")}))
    GROUP BY ALL)
{_PROMOTED}"""

PROMOTION_DECISION = f"""{_WITH_REFRESHED},
dealt AS MATERIALIZED (
    SELECT *, (dense_rank() OVER (PARTITION BY data_set ORDER BY md5('42|' || battery_id)) - 1)
        % 5 + 1 AS fold
    FROM (SELECT 'saved' AS data_set, * FROM cycles UNION ALL SELECT 'retrained', * FROM refreshed)
        ANTI JOIN holdout_batteries USING (battery_id)),
unseen AS MATERIALIZED (
    SELECT unnest(['saved', 'retrained']) AS data_set, *
    FROM refreshed SEMI JOIN holdout_batteries USING (battery_id)),
scores AS MATERIALIZED (
    SELECT data_set AS model_name, k, weights, metric, cv_rmse, train_rows, count(*) AS test_rows,
        count(DISTINCT battery_id) AS test_batteries, {RMSE} AS rmse
    FROM ({tuned_predictions_sql("FROM dealt", "FROM unseen", "k > 1")}) GROUP BY ALL)
{_PROMOTED}"""

MESSAGE_CYCLE_STATISTICS = cycle_statistics_sql(
    _DEDUPLICATED_MESSAGES, also="count(*) AS message_count,"
)

HOURLY_PROFILE = f"""
SELECT to_timestamp(floor(epoch(coalesce(measured_at, received_at)) / 3600) * 3600) AS window_start,
    sum(deliveries)::BIGINT AS delivery_count, count(*) AS message_count,
    count(DISTINCT battery_id) AS battery_count,
    {" + ".join(f"count(*) - count({name})" for name in READING_COLUMNS)} AS missing_cells,
    count(*) FILTER (epoch_us(received_at) - epoch_us(measured_at) > 3600000000) AS late_messages
FROM (SELECT *, count(*) AS deliveries FROM ({_CLEAN_FEED}) GROUP BY ALL)
GROUP BY window_start"""

OPEN_ALERTS = f"""{_WITH_REFRESHED}
SELECT battery_id, earlier.crossing AS old_crossing_cycle, later.crossing AS new_crossing_cycle,
    CASE WHEN earlier.crossing IS NULL THEN 'reached' WHEN later.crossing IS NULL THEN 'withdrawn'
        ELSE 'moved' END AS alert
FROM (SELECT DISTINCT battery_id, crossing FROM cycles) earlier
    FULL JOIN (SELECT DISTINCT battery_id, crossing FROM refreshed) later USING (battery_id)
WHERE earlier.crossing IS DISTINCT FROM later.crossing"""
