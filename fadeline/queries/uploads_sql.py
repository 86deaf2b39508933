"""DuckDB SQL equivalents of the upload queries. Assumes well-formed CSV quoting."""

from fadeline.functions.csv_text import MISSING_TOKENS
from fadeline.operators.degradation import RUL_CORRELATES
from fadeline.queries.common_sql import (
    FIT_METRICS,
    labelled_cycles_sql,
    unpivot_features_sql,
    split_cycles_sql,
)
from fadeline.queries.tuning_sql import tuned_predictions_sql
from fadeline.schema import CSV_HEADER, MEASUREMENT_COLUMNS, READING_COLUMNS


def _is_decimal_sql(expr: str) -> str:
    return rf"""isfinite(try_cast({expr} AS DOUBLE)) IS TRUE
        AND regexp_full_match({expr}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"""


_MAPPED_FIELDS = ", ".join(
    f"CASE WHEN NOT list_contains({list(MISSING_TOKENS)}, fields[list_position(header, '{header_name}')]) "
    f"THEN fields[list_position(header, '{header_name}')] END AS {column_name}"
    for header_name, column_name in zip(CSV_HEADER, READING_COLUMNS)
)
_ALL_NUMBERS_ARE_DECIMAL = " AND ".join(
    f"({name} IS NULL OR {_is_decimal_sql(name)})"
    for name in ("cycle_number", *MEASUREMENT_COLUMNS)
)
_WITH_RECORDS = rf"""
WITH files AS (
    SELECT upload_id, list_filter(
        list_transform(
            regexp_extract_all(ltrim(content, chr(65279)), '(?:"[^"]*"|[^"\n])+'),
            lambda line: regexp_replace(line, '\r$', '')),
        lambda line: line != '') AS lines
    FROM uploads),
lines AS MATERIALIZED (
    SELECT upload_id, record_number, list_transform(
        regexp_extract_all(',' || line, ',((?:"[^"]*"|[^",])*)', 1),
        lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)) AS fields
    FROM (
        SELECT upload_id, generate_subscripts(lines, 1) - 1 AS record_number, unnest(lines) AS line
        FROM files)),
verdicts AS MATERIALIZED (
    SELECT upload_id, fields AS header,
        list_filter({sorted(CSV_HEADER)}, lambda name: list_contains(fields, name) IS NOT TRUE)
            AS missing,
        len(missing) = 0 AS accepted, coalesce(array_to_string(missing, ','), '') AS missing_columns
    FROM uploads LEFT JOIN (FROM lines WHERE record_number = 0) USING (upload_id)),
records AS MATERIALIZED (
    SELECT upload_id, record_number, fields, {_MAPPED_FIELDS},
        len(fields) <= len(header) AND {_ALL_NUMBERS_ARE_DECIMAL}
            AND try_cast(cycle_number AS BIGINT)
                IS NOT DISTINCT FROM try_cast(cycle_number AS DOUBLE)
            AS good
    FROM lines JOIN verdicts USING (upload_id) WHERE accepted AND record_number > 0)"""

UPLOAD_VALIDATION_RESULTS = (
    f"{_WITH_RECORDS} SELECT upload_id, accepted, missing_columns FROM verdicts"
)

VALID_RECORDS = f"""{_WITH_RECORDS}
SELECT upload_id, record_number, battery_id, cycle_number::BIGINT AS cycle_number,
    {", ".join(f"{name}::DOUBLE AS {name}" for name in MEASUREMENT_COLUMNS)}
FROM records WHERE good"""

UPLOAD_LEDGER = f"""{_WITH_RECORDS}
SELECT upload_id, accepted, missing_columns, count(*) FILTER (good) AS good_records,
    count(*) FILTER (NOT good) AS bad_records
FROM verdicts LEFT JOIN records USING (upload_id) GROUP BY ALL"""

UPLOAD_CYCLES = f"SELECT * EXCLUDE (crossing) FROM ({labelled_cycles_sql(VALID_RECORDS, 'upload_id,')})"

UPLOAD_MODELS = f"""
WITH cycles AS MATERIALIZED (SELECT upload_id AS data_set, * FROM ({UPLOAD_CYCLES})),
split AS MATERIALIZED (
    FROM ({split_cycles_sql("FROM cycles", "upload_id")})
    QUALIFY count(*) OVER (PARTITION BY upload_id) >= 3),
runs AS (
    SELECT data_set AS upload_id, train_rows, count(*) AS test_rows, k, weights, metric, cv_rmse,
        {FIT_METRICS}
    FROM ({tuned_predictions_sql("FROM split")}) GROUP BY ALL)
SELECT v.upload_id, (SELECT count(*) FROM cycles WHERE data_set = v.upload_id) AS cycle_rows,
    runs.* EXCLUDE (upload_id)
FROM ({UPLOAD_VALIDATION_RESULTS}) v LEFT JOIN runs ON runs.upload_id = v.upload_id
WHERE accepted"""

UPLOAD_PROFILES = rf"""{_WITH_RECORDS},
names AS (
    SELECT upload_id, header, generate_subscripts(header, 1) AS column_position,
        unnest(header) AS column_name
    FROM verdicts WHERE accepted),
cells AS (
    SELECT upload_id, column_position, column_name, record_number,
        if(list_position(header, column_name) = column_position,
            list_position({list(CSV_HEADER)}, column_name), NULL) AS bound,
        if(list_contains({list(MISSING_TOKENS)}, fields[column_position]), NULL,
            fields[column_position]) AS cell,
        if({_is_decimal_sql("cell")}, try_cast(cell AS DOUBLE), NULL) AS number
    FROM names LEFT JOIN (FROM records WHERE good) USING (upload_id)),
typed AS (
    SELECT *, CASE WHEN bound = 1 THEN 'string' WHEN bound = 2 THEN 'bigint'
            WHEN bound > 2 THEN 'double'
            WHEN count(number) OVER own < count(cell) OVER own THEN 'string'
            WHEN bool_and(try_cast(cell AS BIGINT) IS NOT NULL
                AND regexp_full_match(cell, ' *[+-]?\d+ *')) OVER own THEN 'bigint'
            ELSE 'double' END AS data_type,
        if(data_type = 'string', NULL, number) AS x
    FROM cells WINDOW own AS (PARTITION BY upload_id, column_position))
SELECT upload_id, column_position, column_name, data_type, count(cell) AS present_count,
    count(record_number) - count(cell) AS missing_count, avg(x) AS mean_value,
    stddev_samp(x) AS std_value, min(x) AS min_value, quantile_cont(x, 0.25) AS q25,
    quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max_value
FROM typed GROUP BY ALL"""

UPLOAD_FINDINGS = f"""
WITH cycles AS MATERIALIZED ({UPLOAD_CYCLES}),
batteries AS MATERIALIZED (
    SELECT upload_id, battery_id, min(soh_percent) AS lowest,
        arg_min(capacity_ah, cycle_number) AS first_capacity_ah,
        arg_max(capacity_ah, cycle_number) AS last_capacity_ah,
        (first_capacity_ah - last_capacity_ah) / nullif(first_capacity_ah, 0) * 100 AS drop_percent
    FROM cycles GROUP BY upload_id, battery_id),
worst AS (
    SELECT DISTINCT ON (upload_id) * FROM batteries
    QUALIFY coalesce(drop_percent, -1e308)
        >= coalesce(max(drop_percent) OVER (PARTITION BY upload_id), -1e308) - 1e-9
    ORDER BY battery_id),
correlates AS (
    SELECT upload_id, feature, corr(value, rul_cycles) AS correlation
    FROM ({unpivot_features_sql("FROM cycles", RUL_CORRELATES)}) WHERE value IS NOT NULL GROUP BY ALL
    HAVING max(value) - min(value) >= 1e-9 AND min(rul_cycles) < max(rul_cycles)),
strongest AS (
    SELECT DISTINCT ON (upload_id) * FROM correlates
    QUALIFY abs(correlation) >= max(abs(correlation)) OVER (PARTITION BY upload_id) - 1e-9
    ORDER BY feature),
wear AS (
    SELECT upload_id, count(*) AS battery_count, min(lowest) AS soh_minimum,
        count(*) FILTER (lowest <= 80) AS batteries_at_eol
    FROM batteries GROUP BY ALL)
SELECT upload_id, battery_count, battery_id AS worst_battery_id, drop_percent, first_capacity_ah,
    last_capacity_ah, soh_minimum, batteries_at_eol, feature AS top_feature,
    correlation AS top_correlation,
    CASE WHEN correlation > 0 THEN 'positive' WHEN correlation <= 0 THEN 'negative' END AS direction
FROM wear JOIN worst USING (upload_id) LEFT JOIN strongest USING (upload_id)"""
