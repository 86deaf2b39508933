"""Aggregate sensor readings into one labelled row per battery and cycle.

``scope`` lists extra grouping columns that separate independent data sets in one table, such as
uploads. ``compute_cycle_statistics`` and ``compute_cycle_capacities`` also work on streams.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, isnotnull, max_by

from fadeline.errors import BadInputError
from fadeline.functions import health
from fadeline.functions.moments import steady_mean, steady_std
from fadeline.operators.histories import Histories
from fadeline.schema import (
    CYCLE_COLUMNS,
    DEFAULT_EOL_RATIO,
    MAX_EOL_RATIO,
    CYCLE_KEY,
    LABEL,
    LIGHT_CYCLE_COLUMNS,
    MIN_EOL_RATIO,
    MODELLING_COLUMNS,
    SENSOR_COLUMNS,
)


def validate_eol_ratio(eol_ratio: float) -> None:
    """Reject a ratio outside the supported range, such as one entered as a percentage."""
    if not MIN_EOL_RATIO <= eol_ratio <= MAX_EOL_RATIO:
        raise BadInputError(
            f"the end-of-life ratio must lie between {MIN_EOL_RATIO} and {MAX_EOL_RATIO}, "
            f"not {eol_ratio}"
        )


def filter_valid_cycle_keys(readings: DataFrame) -> DataFrame:
    """Return the readings with a non-null ``battery_id`` and ``cycle_number``."""
    return readings.filter("battery_id IS NOT NULL AND cycle_number IS NOT NULL")


def compute_cycle_statistics(
    readings: DataFrame,
    scope: Sequence[str] = (),
    also: Sequence[Column] = (),
    strays: bool = False,
) -> DataFrame:
    """Compute each cycle's duration, sensor statistics, capacity and extra aggregates ``also``.

    If ``strays`` is true, readings with a null battery or cycle key are aggregated too.
    """
    agg_functions = {"mean": steady_mean, "std": steady_std, "min": F.min, "max": F.max}
    input_df = readings if strays else filter_valid_cycle_keys(readings)
    return input_df.groupBy(*scope, *CYCLE_KEY).agg(
        *also,
        F.max("time_seconds").alias("time_seconds_max"),
        *[
            agg_fn(sensor).alias(f"{sensor}_{name}")
            for sensor in SENSOR_COLUMNS
            for name, agg_fn in agg_functions.items()
        ],
        steady_mean("capacity_ah").alias("capacity_ah"),
    )


def compute_cycle_capacities(
    readings: DataFrame, also: Sequence[Column] = ()
) -> DataFrame:
    """Compute each cycle's mean capacity and the extra aggregates ``also``."""
    capacity = steady_mean("capacity_ah").alias("capacity_ah")
    return filter_valid_cycle_keys(readings).groupBy(*CYCLE_KEY).agg(*also, capacity)


def build_capacity_histories(cycles: DataFrame, scope: Sequence[str] = ()) -> Histories:
    """Build histories with the battery's first non-null capacity added to every row."""
    return Histories.of(cycles, scope).add(
        initial_capacity_ah=health.first_non_null("capacity_ah")
    )


def with_health(cycles: DataFrame) -> DataFrame:
    """Add ``initial_capacity_ah`` and the state of health, ``soh_percent``."""
    return build_capacity_histories(cycles).rows.withColumn(
        "soh_percent", _state_of_health()
    )


def with_labels(
    statistics: DataFrame,
    eol_ratio: float = DEFAULT_EOL_RATIO,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Add state of health, end of life, remaining life and normalised age to cycle statistics.

    ``reached_eol`` distinguishes batteries that reached end of life from right-censored ones.
    """
    validate_eol_ratio(eol_ratio)
    histories = build_capacity_histories(statistics, scope).add(
        _crossing=health.first_eol_cycle(eol_ratio),
        _first=F.min("cycle_number"),
        _last=F.max("cycle_number"),
    )
    eol_cycle = coalesce("_crossing", "_last")
    normalised_age = "try_subtract(cycle_number, _first) / try_subtract(_last, _first)"
    labels = {
        "soh_percent": _state_of_health(),
        "eol_cycle": eol_cycle,
        LABEL: health.remaining_life(eol_cycle),
        "normalized_cycle": expr(f"if(_first = _last, 0d, {normalised_age})"),
        "reached_eol": isnotnull("_crossing"),
    }
    return histories.rows.withColumns(labels).select(
        *scope, *CYCLE_COLUMNS, "reached_eol"
    )


def build_labelled_cycles(
    readings: DataFrame, eol_ratio: float = DEFAULT_EOL_RATIO, scope: Sequence[str] = ()
) -> DataFrame:
    """Build the full cycle table used to train every model."""
    return with_labels(
        compute_cycle_statistics(readings, scope), eol_ratio, scope
    ).drop("reached_eol")


def build_unlabelled_cycles(readings: DataFrame) -> DataFrame:
    """Build a table of cycle means and state of health, without labels, for exploration."""
    statistics = compute_cycle_statistics(readings)
    selected_cols = [name for name in statistics.columns if name in LIGHT_CYCLE_COLUMNS]
    return with_health(statistics.select(*selected_cols)).select(*LIGHT_CYCLE_COLUMNS)


def build_health_cycles(readings: DataFrame) -> DataFrame:
    """Return capacity, initial capacity and state of health per cycle. Reads only three columns."""
    return with_health(compute_cycle_capacities(readings))


def build_modelling_table(cycles: DataFrame) -> DataFrame:
    """Select the battery, features and label, excluding ``eol_cycle`` to avoid label leakage."""
    return cycles.select(*MODELLING_COLUMNS)


def get_latest_cycles(statistics: DataFrame) -> DataFrame:
    """Return each battery's highest-numbered cycle with its state of health."""
    value_cols = [name for name in statistics.columns if name != "battery_id"]
    return (
        statistics.groupBy("battery_id")
        .agg(
            *[max_by(name, "cycle_number").alias(name) for name in value_cols],
            health.first_non_null("capacity_ah").alias("initial_capacity_ah"),
        )
        .withColumn("soh_percent", _state_of_health())
    )


def _state_of_health() -> Column:
    return health.percent_of("capacity_ah", "initial_capacity_ah")
