"""Process dashboard requests in one batch, each with its own ratio and battery selection.

A request has a ``request_id``, an ``eol_ratio`` (null for the default) and ``battery_ids`` (null
for the whole fleet). Fleet-wide computation is shared by all requests, regardless of their ratios.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    nvl2,
    struct,
    when,
    xxhash64,
)

from fadeline.operators import correlation
from fadeline.operators.balancing import SLICE, balance_join_inputs, join_lookup_table
from fadeline.operators.degradation import degradation_summary, wear_findings
from fadeline.operators.joins import join_group_summary
from fadeline.operators.ratios import Ratios
from fadeline.schema import DEFAULT_EOL_RATIO, MAX_EOL_RATIO, CYCLE_KEY, MIN_EOL_RATIO
from fadeline.workspace import materialise

# Per-task join limits: the maximum number of selections, and of cycles joined to each selection.
SELECTIONS_PER_SLICE = 2000
_CYCLES_PER_SEGMENT = 4096
_FINDING_EXPRS = {
    "battery_count": "wear.battery_count",
    "worst_battery_id": "wear.worst.battery_id",
    "drop_percent": "wear.worst.drop_percent",
    "soh_minimum": "wear.soh_minimum",
    "batteries_at_eol": "wear.batteries_at_eol",
    "top_feature": "top_feature",
    "top_correlation": "top_correlation",
}


def compute_request_findings(requests: DataFrame, cycles: DataFrame) -> DataFrame:
    """Return each request's ``status`` and, if it is 'ok', its findings from labelled ``cycles``."""
    requests = _with_default_ratio(requests)
    salt = xxhash64("request_id")
    valid_requests = requests.filter(_has_valid_ratio())
    cycles = materialise(cycles)
    ratios = Ratios.of(valid_requests)
    batteries = materialise(degradation_summary(cycles))

    selections = join_lookup_table(
        _explode_selected_batteries(valid_requests), batteries, ["battery_id"], salt
    )
    selection_findings = selections.groupBy("request_id").agg(
        struct(*wear_findings(col("ratio"))).alias("picked")
    )
    fleet_findings = batteries.agg(
        struct(*wear_findings(DEFAULT_EOL_RATIO)).alias("fleet")
    )
    top_correlations = correlation.strongest_per_group(
        ratios.rul_correlations(cycles), ["slot"]
    )
    ratio_findings = materialise(
        ratios.batteries_at_eol(batteries).join(top_correlations, "slot", "left")
    )

    results = join_lookup_table(requests, ratio_findings, ["ratio"], salt, "left")
    results = results.join(selection_findings, "request_id", "left")
    fleet_wear = col("fleet").withField("batteries_at_eol", col("batteries_at_eol"))
    wear = when(isnull("battery_ids"), fleet_wear).otherwise(col("picked"))
    status = _build_status_column(col("wear.battery_count") > 0)
    finding_columns = (
        when(status == "ok", col(path)).alias(name)
        for name, path in _FINDING_EXPRS.items()
    )
    results = join_group_summary(results, fleet_findings).withColumn("wear", wear)
    return results.select("request_id", status.alias("status"), *finding_columns)


def compute_request_statuses(requests: DataFrame, cycles: DataFrame) -> DataFrame:
    """Return each request's ``ratio``, and its ``status`` as in ``compute_request_findings``."""
    requests = _with_default_ratio(requests)
    matched = _get_matched_request_ids(requests, cycles).withColumn(
        "matched", lit(True)
    )
    has_batteries = nvl2("battery_ids", "matched", lit(not cycles.isEmpty()))
    joined = requests.join(matched, "request_id", "left")
    return joined.select(
        "request_id", "ratio", _build_status_column(has_batteries).alias("status")
    )


def get_requested_curves(requests: DataFrame, cycles: DataFrame) -> DataFrame:
    """Return each request's threshold with the capacity and health of the batteries it lists."""
    segment_keys = ["battery_id", "_stretch"]
    cycles = cycles.withColumn(
        "_stretch", expr(f"cycle_number div {_CYCLES_PER_SEGMENT}")
    )
    selections = _explode_selected_batteries(
        _with_default_ratio(requests).filter(_has_valid_ratio())
    )
    selections = selections.join(cycles.select(*segment_keys).distinct(), "battery_id")
    selections, cycles = balance_join_inputs(
        selections, cycles, segment_keys, xxhash64("request_id"), SELECTIONS_PER_SLICE
    )
    return selections.join(cycles, [*segment_keys, SLICE]).selectExpr(
        "request_id",
        *CYCLE_KEY,
        "capacity_ah",
        "soh_percent",
        "ratio * 100 AS threshold_percent",
    )


def find_unmatched_requests(requests: DataFrame, cycles: DataFrame) -> DataFrame:
    """Return the requests with explicit ``battery_ids``, none of which appears in ``cycles``."""
    explicit_requests = requests.filter("battery_ids IS NOT NULL")
    return explicit_requests.join(
        _get_matched_request_ids(_with_default_ratio(explicit_requests), cycles),
        "request_id",
        "left_anti",
    )


def _get_matched_request_ids(requests: DataFrame, cycles: DataFrame) -> DataFrame:
    known_batteries = materialise(cycles.select("battery_id").distinct())
    selections = join_lookup_table(
        _explode_selected_batteries(requests),
        known_batteries,
        ["battery_id"],
        xxhash64("request_id"),
    )
    return selections.select("request_id").distinct()


def _build_status_column(has_batteries: Column) -> Column:
    return (
        when(~_has_valid_ratio(), "bad_ratio")
        .when(has_batteries, "ok")
        .otherwise("empty")
    )


def _with_default_ratio(requests: DataFrame) -> DataFrame:
    return requests.withColumn("ratio", coalesce("eol_ratio", lit(DEFAULT_EOL_RATIO)))


def _has_valid_ratio() -> Column:
    return col("ratio").between(MIN_EOL_RATIO, MAX_EOL_RATIO)


def _explode_selected_batteries(requests: DataFrame) -> DataFrame:
    battery_id = explode(array_distinct("battery_ids")).alias("battery_id")
    return requests.select("request_id", "ratio", battery_id).filter(
        "battery_id IS NOT NULL"
    )
