"""Data profiling and exploratory analysis of uploaded files, each as a separate dataset."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    count_distinct,
    expr,
    isnull,
    lit,
    posexplode,
    row_number,
    size,
    struct,
    transform,
    xxhash64,
)

from fadeline.functions.accuracy import TOLERANCE
from fadeline.functions.csv_text import decimal_number, present_text, split_fields
from fadeline.operators import correlation, degradation
from fadeline.operators.balancing import join_lookup_table
from fadeline.operators.joins import get_max_group_size
from fadeline.operators.profile import QUARTILES, described
from fadeline.operators.quantiles import compute_summary_statistics
from fadeline.schema import (
    CSV_HEADER,
    CYCLE_KEY,
    LABEL,
    READING_COLUMNS,
    get_column_type,
)
from fadeline.sources.uploads import RECORD_KEY, get_accepted_headers, parse_uploads
from fadeline.workspace import materialise

_UPLOAD_KEY = ["upload_id"]
_COLUMN_KEY = ["upload_id", "column_position"]
_PREVIEW_RECORDS = 20
_TOP_CORRELATION_COUNT = 8


@dataclass(frozen=True)
class PageResult:
    """A page's main ``result`` and its supporting ``tables``, keyed by name."""

    result: DataFrame
    tables: dict[str, DataFrame]


def inspect_uploads(uploads_df: DataFrame) -> PageResult:
    """Profile each column of the accepted uploads, using only valid records.

    An extra column is inferred as string if any value is non-numeric, bigint if all values are
    non-null integers, and double otherwise. Supporting tables are each upload's ``overview`` and
    ``preview``.
    """
    headers_df = materialise(get_accepted_headers(uploads_df))
    valid_df = parse_uploads(uploads_df).filter("problem IS NULL")
    fields = transform(split_fields(col("record")), present_text)
    records_df = materialise(
        valid_df.select(*RECORD_KEY, "battery_id", fields.alias("fields"))
    )
    overview_df = materialise(_build_overview(headers_df, records_df))

    cells_df = records_df.select(
        "upload_id", posexplode("fields").alias("index", "text")
    ).dropna()
    cells_df = cells_df.withColumns(
        {"column_position": expr("index + 1L"), "value": decimal_number(col("text"))}
    )
    type_counts_df = cells_df.groupBy(*_COLUMN_KEY).agg(
        count("*").alias("texts"),
        expr(
            "count_if(value IS NOT NULL AND try_cast(text AS bigint) IS NOT NULL) AS integers"
        ),
    )
    numeric_stats_df = compute_summary_statistics(
        cells_df, _COLUMN_KEY, QUARTILES, get_max_group_size(records_df, _UPLOAD_KEY)
    )
    profile_df = (
        _explode_header_columns(overview_df)
        .join(type_counts_df, _COLUMN_KEY, "left")
        .join(numeric_stats_df, _COLUMN_KEY, "left")
        .fillna(0, ["texts", "integers", "present_count"])
        .withColumn("data_type", _infer_data_type())
    )
    result_df = profile_df.select(
        *(*_COLUMN_KEY, "column_name", "data_type"),
        col("texts").alias("present_count"),
        expr("good_records - texts").alias("missing_count"),
        *described(col("data_type") != "string"),
    )
    position = row_number().over(
        Window.partitionBy("upload_id").orderBy("record_number")
    )
    first_records_df = records_df.withColumn("position", position).filter(
        f"position <= {_PREVIEW_RECORDS}"
    )
    preview_df = first_records_df.join(headers_df, "upload_id").select(
        *RECORD_KEY, "position", "names", "fields"
    )
    return PageResult(
        result_df, {"overview": overview_df.drop("names"), "preview": preview_df}
    )


def explore_uploads(cycles_df: DataFrame, eol_ratio: float) -> PageResult:
    """Find each upload's most degraded battery and the feature most correlated with remaining life.

    Expects labelled cycles. Values within ``TOLERANCE`` are ties, broken by the lowest ID or name.
    Supporting tables are ``ranking``, ``curves``, ``correlations`` and ``strongest``.
    """
    cycles_df = materialise(cycles_df)
    degradation_df = materialise(
        degradation.degradation_summary(cycles_df, _UPLOAD_KEY)
    )
    rul_correlations_df = materialise(
        correlation.target_correlations(
            cycles_df, degradation.RUL_CORRELATES, LABEL, _UPLOAD_KEY, TOLERANCE
        )
    )
    capacity_cols = ["drop_percent", "first_capacity_ah", "last_capacity_ah"]
    worst_battery_df = _select_max_per_upload(
        degradation_df, col("drop_percent"), ["battery_id", *capacity_cols]
    )
    top_feature_df = _select_max_per_upload(
        rul_correlations_df, F.abs("correlation"), ["feature", "correlation"]
    )
    upload_stats_df = degradation_df.groupBy("upload_id").agg(
        *degradation.wear_findings(eol_ratio)
    )
    result_df = (
        upload_stats_df.join(worst_battery_df, "upload_id")
        .join(top_feature_df, "upload_id", "left")
        .selectExpr(
            *(
                "upload_id",
                "battery_count",
                "battery_id AS worst_battery_id",
                *capacity_cols,
            ),
            *("soh_minimum", "batteries_at_eol"),
            *("feature AS top_feature", "correlation AS top_correlation"),
            "nvl2(correlation, if(correlation > 0, 'positive', 'negative'), NULL) AS direction",
        )
    )
    eol_threshold = lit(eol_ratio * 100).alias("threshold_percent")
    correlation_matrix_df = correlation.pairwise_correlations(
        cycles_df, degradation.HEAT_MAP_COLUMNS, _UPLOAD_KEY
    )
    tables = {
        "ranking": degradation.rank_by_drop(degradation_df, _UPLOAD_KEY),
        "curves": cycles_df.select(
            "upload_id", *CYCLE_KEY, "capacity_ah", "soh_percent", eol_threshold
        ),
        "correlations": correlation_matrix_df,
        "strongest": correlation.strongest(
            rul_correlations_df, _TOP_CORRELATION_COUNT, _UPLOAD_KEY
        ),
    }
    return PageResult(result_df, tables)


def _build_overview(headers_df: DataFrame, records_df: DataFrame) -> DataFrame:
    counts_df = records_df.groupBy("upload_id").agg(
        count("*").alias("good_records"),
        count_distinct("battery_id").alias("battery_count"),
        F.sum(size(array_compact("fields"))).alias("present"),
    )
    return (
        headers_df.join(counts_df, "upload_id", "left")
        .fillna(0)
        .selectExpr(
            *("upload_id", "names", "good_records"),
            "bigint(size(names)) AS column_count",
            "battery_count",
            "good_records * size(names) - present AS missing_cells",
        )
    )


def _explode_header_columns(overview_df: DataFrame) -> DataFrame:
    return overview_df.select(
        "*", posexplode("names").alias("index", "column_name")
    ).selectExpr(
        *("upload_id", "index + 1L AS column_position", "column_name", "good_records"),
        "array_position(names, column_name) = index + 1 AS is_first",
    )


def _infer_data_type() -> Column:
    known_column_cases = " ".join(
        f"WHEN is_first AND column_name = '{header}' THEN '{get_column_type(name)}'"
        for header, name in zip(CSV_HEADER, READING_COLUMNS)
    )
    return expr(f"""CASE {known_column_cases}
        WHEN present_count < texts THEN 'string'
        WHEN integers = good_records AND integers > 0 THEN 'bigint'
        ELSE 'double' END""")


def _select_max_per_upload(
    df: DataFrame, metric: Column, columns: list[str]
) -> DataFrame:
    """Select the row with the highest ``metric`` per upload, breaking near-ties by ``columns``."""
    max_df = materialise(df.groupBy("upload_id").agg(F.max(metric).alias("largest")))
    df = join_lookup_table(df, max_df, _UPLOAD_KEY, xxhash64(columns[0]))
    tied_df = df.filter(isnull("largest") | (metric >= col("largest") - TOLERANCE))
    return (
        tied_df.groupBy("upload_id")
        .agg(F.min(struct(*columns)).alias("first"))
        .select("upload_id", "first.*")
    )
