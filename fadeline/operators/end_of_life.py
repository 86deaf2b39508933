"""Reliability checks for the end-of-life (EOL) label: threshold sweeps, audits and smoothing.

``capacities`` has one row per battery and cycle with its ``capacity_ah``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from fadeline.functions import health
from fadeline.operators.cycles import build_capacity_histories
from fadeline.operators.histories import Histories
from fadeline.operators.ordering import add_row_numbers
from fadeline.schema import EOL_PERCENTS, DEFAULT_EOL_RATIO, CYCLE_KEY
from fadeline.workspace import materialise


def find_eol_crossings(
    capacities: DataFrame, eol_ratio: float = DEFAULT_EOL_RATIO
) -> DataFrame:
    """Return each battery's first cycle at or below the EOL threshold, or null if there is none."""
    cycles = build_capacity_histories(capacities).rows
    crossing = health.first_eol_cycle(eol_ratio).alias("crossing_cycle")
    return cycles.groupBy("battery_id").agg(crossing)


def with_eol_cycles(cycles: DataFrame, ratios: Sequence[float]) -> DataFrame:
    """Add ``eol_cycles``, an array of the battery's EOL cycle at each ratio, to labelled cycles."""
    crossings = {
        f"_crossing{i}": health.first_eol_cycle(ratio) for i, ratio in enumerate(ratios)
    }
    crossings_df = (
        Histories.of(cycles).add(**crossings, _last=F.max("cycle_number")).rows
    )
    eol_cycles = array(*[coalesce(name, "_last") for name in crossings])
    return crossings_df.withColumn("eol_cycles", eol_cycles).drop(*crossings, "_last")


def sweep_eol_ratios(
    capacities: DataFrame, percents: Sequence[int] = EOL_PERCENTS
) -> DataFrame:
    """Return the EOL cycle and whether it was reached, per battery and ``ratio_percent``."""
    crossing_structs = [
        struct(lit(p).alias("percent"), health.first_eol_cycle(p / 100).alias("cycle"))
        for p in percents
    ]
    return (
        build_capacity_histories(capacities)
        .rows.groupBy("battery_id")
        .agg(
            F.max("cycle_number").alias("last"),
            array(*crossing_structs).alias("crossings"),
        )
        .select("battery_id", "last", inline("crossings"))
        .selectExpr(
            "battery_id",
            "bigint(percent) AS ratio_percent",
            "cycle IS NOT NULL AS reached_eol",
            "coalesce(cycle, last) AS eol_cycle",
        )
    )


def audit_eol_labels(
    capacities: DataFrame, eol_ratio: float = DEFAULT_EOL_RATIO
) -> DataFrame:
    """Return each battery's EOL cycle, the ``basis`` for it, and the number of rows labelled 0."""
    cycles = (
        build_capacity_histories(capacities)
        .add(crossing=health.first_eol_cycle(eol_ratio))
        .rows
    )
    is_recovered = expr("cycle_number > crossing") & ~health.is_at_or_below_eol(
        eol_ratio
    )
    basis = (
        when(count("capacity_ah") == 0, "no_capacity")
        .when(count("crossing") == 0, "not_reached")
        .when(
            expr("bool_or(cycle_number = crossing AND capacity_ah <= 0)"),
            "zero_capacity",
        )
        .when(bool_or(is_recovered), "recovered")
        .otherwise("worn")
    )
    return cycles.groupBy("battery_id").agg(
        health.eol_cycle(eol_ratio).alias("eol_cycle"),
        basis.alias("basis"),
        count("*").alias("cycle_rows"),
        # If the threshold is never crossed, only the last cycle has label 0.
        expr("greatest(count_if(cycle_number >= crossing), 1)").alias(
            "zero_label_rows"
        ),
    )


def smooth_capacities(capacities: DataFrame, half_window: int = 2) -> DataFrame:
    """Smooth non-null capacities with a rolling median of up to ``half_window`` rows on each side.

    Each capacity is exploded to its neighbouring positions, so no battery's history has to be
    sorted in a single task. The rows are stored in order, so the copies are partially aggregated
    before the shuffle.
    """
    numbered_df, _ = add_row_numbers(
        capacities.filter("capacity_ah IS NOT NULL"), CYCLE_KEY, "position"
    )
    exploded_df = numbered_df.withColumn(
        "step", explode(sequence(lit(-half_window), lit(half_window)))
    )
    median = expr("(near[(size(near) - 1) >> 1] + near[size(near) >> 1]) / 2")
    return (
        exploded_df.groupBy("battery_id", expr("position + step"))
        .agg(
            expr("max(if(step = 0, cycle_number, NULL))").alias("cycle_number"),
            sort_array(collect_list("capacity_ah")).alias("near"),
        )
        .filter("cycle_number IS NOT NULL")
        .select(*CYCLE_KEY, median.alias("capacity_ah"))
    )


def compute_smoothing_shifts(
    capacities: DataFrame, eol_ratio: float = DEFAULT_EOL_RATIO
) -> DataFrame:
    """Return each battery's EOL cycle on the raw and smoothed curves, and the difference."""
    capacities = materialise(capacities)
    by_battery = build_capacity_histories(capacities).rows.groupBy("battery_id")
    last_cycle = F.max("cycle_number").alias("last")
    raw_eol_df = by_battery.agg(
        health.eol_cycle(eol_ratio).alias("eol_cycle"), last_cycle
    )
    smoothed_eol_df = find_eol_crossings(smooth_capacities(capacities), eol_ratio)
    return raw_eol_df.join(smoothed_eol_df, "battery_id", "left").selectExpr(
        "battery_id",
        "eol_cycle",
        "coalesce(crossing_cycle, last) AS smoothed_eol_cycle",
        "try_subtract(coalesce(crossing_cycle, last), eol_cycle) AS shift_cycles",
    )
