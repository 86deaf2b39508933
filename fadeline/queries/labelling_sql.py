"""DuckDB SQL equivalents of the labelling queries."""

from fadeline.queries.common_sql import (
    ALL_ROWS,
    WITH_CYCLES,
    unpivot_features_sql,
    scaling_statistics_sql,
    standardise_features_sql,
)
from fadeline.schema import FEATURES, LABEL, MODELLING_COLUMNS

LABELLED_CYCLES = f"{WITH_CYCLES} SELECT * EXCLUDE (crossing) FROM cycles"

CYCLES_BELOW_EOL = f"""{WITH_CYCLES}
SELECT battery_id, cycle_number, capacity_ah, initial_capacity_ah,
    0.8e0 * initial_capacity_ah AS threshold_ah
FROM cycles WHERE capacity_ah <= threshold_ah"""

EOL_BY_RATIO = f"""{WITH_CYCLES}
SELECT battery_id, ratio_percent, coalesce(bool_or(worn), false) AS reached_eol,
    coalesce(min(cycle_number) FILTER (worn), max(cycle_number)) AS eol_cycle
FROM (
    SELECT *, capacity_ah <= (ratio_percent / 100) * initial_capacity_ah AS worn
    FROM cycles, range(70, 91) AS percents(ratio_percent))
GROUP BY battery_id, ratio_percent"""

LABEL_AUDIT = f"""{WITH_CYCLES}
SELECT battery_id, eol_cycle,
    CASE WHEN initial_capacity_ah IS NULL THEN 'no_capacity'
        WHEN crossing IS NULL THEN 'not_reached'
        WHEN max(capacity_ah) FILTER (cycle_number = eol_cycle) <= 0 THEN 'zero_capacity'
        WHEN max(capacity_ah) FILTER (cycle_number > eol_cycle) > 0.8e0 * initial_capacity_ah
            THEN 'recovered'
        ELSE 'worn' END AS basis,
    count(*) AS cycle_rows, count(*) FILTER (cycle_number >= eol_cycle) AS zero_label_rows
FROM cycles GROUP BY battery_id, eol_cycle, initial_capacity_ah, crossing"""

SMOOTHING_SHIFTS = f"""{WITH_CYCLES},
smooth AS (
    SELECT battery_id, cycle_number, median(capacity_ah) OVER (
        PARTITION BY battery_id ORDER BY cycle_number
        ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) AS ah
    FROM cycles WHERE capacity_ah IS NOT NULL),
worn AS (FROM smooth QUALIFY ah <= 0.8e0 * arg_min(ah, cycle_number) OVER (PARTITION BY battery_id))
SELECT *, smoothed_eol_cycle - eol_cycle AS shift_cycles FROM (
    SELECT battery_id, eol_cycle,
        coalesce(min(worn.cycle_number), max(cycles.cycle_number)) AS smoothed_eol_cycle
    FROM cycles LEFT JOIN worn USING (battery_id, cycle_number)
    GROUP BY battery_id, eol_cycle)"""

MODELLING_TABLE = f"{WITH_CYCLES} SELECT {', '.join(MODELLING_COLUMNS)} FROM cycles"

MISSING_FEATURES = f"""{WITH_CYCLES}
SELECT column_name, count(feature) - count(value) AS missing_count, count(value) AS present_count
FROM (SELECT unnest({[*FEATURES, LABEL]}) AS column_name)
    LEFT JOIN ({unpivot_features_sql("FROM cycles", [*FEATURES, LABEL])}) ON feature = column_name
GROUP BY ALL"""

IMPUTED_FEATURES = f"""{WITH_CYCLES}
SELECT battery_id, cycle_number,
    {", ".join(f"coalesce({name}, median({name}) OVER ()) AS {name}" for name in FEATURES[1:])},
    rul_cycles
FROM cycles"""

SCALED_FEATURES = f"""{WITH_CYCLES}, scaling AS ({scaling_statistics_sql(ALL_ROWS)})
SELECT * EXCLUDE (fit) FROM ({standardise_features_sql(ALL_ROWS)})"""
