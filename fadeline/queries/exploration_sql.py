"""DuckDB SQL equivalents of the exploration queries."""

from fadeline.operators.degradation import HEAT_MAP_COLUMNS, RUL_CORRELATES
from fadeline.queries.common_sql import (
    ALL_ROWS,
    WITH_CYCLES,
    unpivot_features_sql,
    neighbours_of,
)


def _correlation_sql(x: str, y: str) -> str:
    non_null_filter = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL)"
    has_variance = " AND ".join(
        f"min({v}) {non_null_filter} < max({v}) {non_null_filter}" for v in (x, y)
    )
    return f"CASE WHEN {has_variance} THEN corr({x}, {y}) END"


def _rul_correlations_sql(cycles_sql: str) -> str:
    return f"""
    SELECT ratio, feature, {_correlation_sql("value", "rul_cycles")} AS correlation,
        row_number() OVER (PARTITION BY ratio ORDER BY round(abs(correlation), 12) DESC, feature)
            AS strength_rank
    FROM ({unpivot_features_sql(cycles_sql, RUL_CORRELATES)})
    GROUP BY ratio, feature HAVING correlation IS NOT NULL"""


_DEFAULT_CORRELATIONS = _rul_correlations_sql("SELECT 0.8e0 AS ratio, * FROM cycles")
_REQUESTS = """
SELECT *, coalesce(eol_ratio, 0.8e0) AS ratio, ratio BETWEEN 0.7e0 AND 0.9e0 AS valid
FROM view_requests"""
_WITH_RANKING = f"""{WITH_CYCLES},
ranking AS (
    SELECT battery_id, min(cycle_number) AS first_cycle, max(cycle_number) AS last_cycle,
        arg_min(capacity_ah, cycle_number) AS first_capacity_ah,
        arg_max(capacity_ah, cycle_number) AS last_capacity_ah,
        min(soh_percent) AS soh_minimum, min(eol_cycle) AS eol_cycle,
        arg_max(rul_cycles, cycle_number) AS last_rul,
        first_capacity_ah - last_capacity_ah AS drop_ah,
        drop_ah / nullif(first_capacity_ah, 0) * 100 AS drop_percent,
        row_number() OVER (ORDER BY drop_percent DESC NULLS LAST, battery_id) AS drop_rank
    FROM cycles GROUP BY battery_id)"""

CAPACITY_CURVES = (
    f"{WITH_CYCLES} SELECT battery_id, cycle_number, capacity_ah FROM cycles"
)

HEALTH_CURVES = f"""{WITH_CYCLES}
SELECT battery_id, cycle_number, soh_percent, 80e0 AS threshold_percent FROM cycles"""

DEGRADATION_RANKING = f"{_WITH_RANKING} FROM ranking"

CORRELATION_MATRIX = f"""{WITH_CYCLES}, cells AS ({unpivot_features_sql("FROM cycles", HEAT_MAP_COLUMNS)}),
names AS (SELECT unnest({list(HEAT_MAP_COLUMNS)}) AS name)
SELECT x.name AS feature_a, y.name AS feature_b, {_correlation_sql("a.value", "b.value")} AS correlation
FROM names x CROSS JOIN names y
    LEFT JOIN (cells a JOIN cells b USING (battery_id, cycle_number))
        ON a.feature = x.name AND b.feature = y.name
GROUP BY x.name, y.name"""

RUL_CORRELATIONS = (
    f"{WITH_CYCLES} SELECT feature, correlation FROM ({_DEFAULT_CORRELATIONS})"
)

STRONGEST_CORRELATIONS = f"""{WITH_CYCLES}
SELECT feature, correlation, strength_rank,
    if(correlation >= 0, 'positive', 'negative') AS direction
FROM ({_DEFAULT_CORRELATIONS}) WHERE strength_rank <= 8"""

FLEET_FINDINGS = f"""{_WITH_RANKING}
SELECT battery_id AS worst_battery_id, drop_percent, first_capacity_ah, last_capacity_ah,
    (SELECT min(soh_minimum) FROM ranking) AS soh_minimum,
    (SELECT count(*) FROM ranking r WHERE r.soh_minimum <= 80) AS batteries_at_eol,
    feature AS top_feature, correlation AS top_correlation,
    CASE WHEN correlation > 0 THEN 'positive' WHEN correlation <= 0 THEN 'negative' END AS direction
FROM ranking LEFT JOIN ({_DEFAULT_CORRELATIONS}) ON strength_rank = 1
WHERE drop_rank = 1"""

REQUESTED_FINDINGS = f"""{_WITH_RANKING},
requests AS ({_REQUESTS}),
ends AS (
    SELECT * REPLACE (coalesce(
        min(cycle_number) FILTER (capacity_ah <= ratio * initial_capacity_ah) OVER history,
        max(cycle_number) OVER history) AS eol_cycle)
    FROM cycles, (SELECT DISTINCT ratio FROM requests WHERE valid)
    WINDOW history AS (PARTITION BY ratio, battery_id)),
relabelled AS (SELECT * REPLACE (greatest(eol_cycle - cycle_number, 0) AS rul_cycles) FROM ends),
correlates AS (FROM ({_rul_correlations_sql("FROM relabelled")}) WHERE strength_rank = 1),
findings AS (
    SELECT request_id, ratio, count(*) AS battery_count,
        first(battery_id ORDER BY drop_rank) AS worst_battery_id,
        first(drop_percent ORDER BY drop_rank) AS drop_percent, min(soh_minimum) AS soh_minimum,
        count(*) FILTER (soh_minimum <= ratio * 100) AS batteries_at_eol
    FROM requests JOIN ranking
        ON valid AND (battery_ids IS NULL OR list_contains(battery_ids, battery_id))
    GROUP BY request_id, ratio)
SELECT request_id,
    CASE WHEN NOT valid THEN 'bad_ratio' WHEN battery_count IS NULL THEN 'empty' ELSE 'ok' END
        AS status,
    battery_count, worst_battery_id, drop_percent, soh_minimum, batteries_at_eol,
    feature AS top_feature, correlation AS top_correlation
FROM requests LEFT JOIN findings USING (request_id)
    LEFT JOIN correlates ON correlates.ratio = findings.ratio"""

REQUESTED_CURVES = f"""{WITH_CYCLES}
SELECT request_id, battery_id, cycle_number, capacity_ah, soh_percent,
    ratio * 100 AS threshold_percent
FROM (SELECT DISTINCT * FROM (
        SELECT request_id, ratio, unnest(battery_ids) AS battery_id FROM ({_REQUESTS}) WHERE valid))
    JOIN cycles USING (battery_id)"""

HEALTH_BANDS = f"""{WITH_CYCLES}
SELECT floor(cycle_number / 25)::BIGINT * 25 AS band_start, count(*) AS cycle_rows,
    count(DISTINCT battery_id) AS battery_count, quantile_cont(soh_percent, 0.25) AS soh_q25,
    quantile_cont(soh_percent, 0.5) AS soh_q50, quantile_cont(soh_percent, 0.75) AS soh_q75
FROM cycles WHERE soh_percent IS NOT NULL GROUP BY ALL"""

SURVIVAL_CURVE = f"""{WITH_CYCLES},
exits AS (
    SELECT eol_cycle AS cycle_number,
        sum(count(*)) OVER (ORDER BY eol_cycle DESC)::BIGINT AS at_risk,
        count(crossing) AS failed, count(*) - count(crossing) AS censored
    FROM (SELECT DISTINCT battery_id, eol_cycle, crossing FROM cycles) GROUP BY eol_cycle)
SELECT *, product(1 - failed / at_risk) OVER (ORDER BY cycle_number) AS survival FROM exits"""

LIFE_BY_CONDITION = f"""{WITH_CYCLES}
SELECT temperature_band, load_band, count(*) AS battery_count, count(crossing) AS reached_count,
    median(crossing)::DOUBLE AS median_eol_cycle
FROM (
    SELECT crossing, floor(avg(temperature_c_mean) / 10)::BIGINT * 10 AS temperature_band,
        floor(abs(avg(current_a_mean)))::BIGINT AS load_band
    FROM cycles GROUP BY battery_id, crossing)
WHERE temperature_band IS NOT NULL AND load_band IS NOT NULL
GROUP BY ALL"""

LINEAR_FADE = f"""{WITH_CYCLES}
SELECT battery_id, count(capacity_ah) AS point_count,
    CASE WHEN point_count < 2 THEN NULL WHEN min(capacity_ah) = max(capacity_ah) THEN 0
        ELSE regr_slope(capacity_ah, cycle_number) END AS slope_ah_per_cycle,
    avg(capacity_ah) - slope_ah_per_cycle * regr_avgx(capacity_ah, cycle_number) AS intercept_ah,
    CASE WHEN slope_ah_per_cycle < 0
        THEN (0.8e0 * max(initial_capacity_ah) - intercept_ah) / slope_ah_per_cycle
    END AS projected_eol_cycle
FROM cycles GROUP BY battery_id"""

_EXCLUDE_SELF_CONDITION = (
    "(q.battery_id != t.battery_id OR q.cycle_number != t.cycle_number)"
)
TOP_OUTLIER_CYCLES = f"""{WITH_CYCLES}
SELECT battery_id, cycle_number, avg(distance ORDER BY distance) AS outlier_score,
    row_number() OVER (ORDER BY outlier_score DESC, battery_id, cycle_number) AS outlier_rank
FROM ({neighbours_of(ALL_ROWS, ALL_ROWS, 5, eligible=_EXCLUDE_SELF_CONDITION)})
WHERE distance IS NOT NULL
GROUP BY battery_id, cycle_number
QUALIFY outlier_rank <= 100"""
