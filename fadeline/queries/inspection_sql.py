"""DuckDB SQL equivalents of the inspection queries."""

from fadeline.queries.common_sql import CLEAN_READINGS, WITH_CYCLES
from fadeline.schema import MEASUREMENT_COLUMNS, READING_COLUMNS

OVERVIEW = f"""
SELECT count(*) AS row_count, 7::BIGINT AS column_count,
    count(DISTINCT battery_id) AS battery_count,
    {" + ".join(f"count(*) - count({name})" for name in READING_COLUMNS)} AS missing_cells
FROM ({CLEAN_READINGS})"""

FIRST_READINGS = f"""
SELECT row_number() OVER (ORDER BY {", ".join(f"{name} NULLS LAST" for name in READING_COLUMNS)})
    AS preview_position, *
FROM ({CLEAN_READINGS})
QUALIFY preview_position <= 20"""

SORTED_BATTERIES = """
SELECT battery_id, row_number() OVER (ORDER BY battery_id) AS list_position
FROM readings WHERE battery_id IS NOT NULL AND cycle_number IS NOT NULL
GROUP BY battery_id"""

READING_QUALITY = f"""
WITH clean AS ({CLEAN_READINGS} WHERE battery_id IS NOT NULL),
different AS (SELECT DISTINCT * FROM clean),
conflicts AS (
    SELECT battery_id FROM different WHERE cycle_number IS NOT NULL AND time_seconds IS NOT NULL
    GROUP BY battery_id, cycle_number, time_seconds HAVING count(*) > 1)
SELECT battery_id, count(*) AS reading_rows, count(*) - count(cycle_number) AS rows_without_cycle,
    {" + ".join(f"count(*) - count({name})" for name in MEASUREMENT_COLUMNS)} AS missing_cells,
    count(*) - (SELECT count(*) FROM different WHERE battery_id = r.battery_id) AS repeated_rows,
    (SELECT count(*) FROM conflicts c WHERE c.battery_id = r.battery_id) AS conflicting_times
FROM clean r GROUP BY battery_id"""

CHARGE_BALANCE = f"""{WITH_CYCLES},
points AS (
    SELECT battery_id, cycle_number, time_seconds AS t, avg(current_a) AS i
    FROM readings WHERE isfinite(time_seconds) AND isfinite(current_a) GROUP BY ALL),
trapezoids AS (
    SELECT *, (t - lag(t) OVER in_time) * (i + lag(i) OVER in_time) / 2 AS area
    FROM points WINDOW in_time AS (PARTITION BY battery_id, cycle_number ORDER BY t))
SELECT battery_id, cycle_number, capacity_ah, count(t) AS point_count,
    -sum(area) / 3600 AS discharged_ah, discharged_ah / nullif(capacity_ah, 0) AS charge_ratio
FROM cycles LEFT JOIN trapezoids USING (battery_id, cycle_number)
GROUP BY battery_id, cycle_number, capacity_ah"""
