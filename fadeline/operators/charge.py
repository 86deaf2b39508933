"""Reconcile each cycle's reported capacity with the charge integrated from its current readings."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    lag,
    max_by,
    min_by,
    try_divide,
    when,
    zeroifnull,
)

from fadeline.operators.cycles import compute_cycle_capacities, filter_valid_cycle_keys
from fadeline.operators.joins import broadcast_if_small
from fadeline.operators.ordering import RUN, materialise_sorted_runs
from fadeline.schema import CYCLE_KEY, READING_KEY
from fadeline.workspace import materialise

# A cycle with more readings than this is integrated by several tasks.
DENSE_CYCLE_READINGS = 200_000
# Target number of readings that each task averages and sorts, regardless of input size.
TASK_READINGS = 250_000
_SECONDS_PER_HOUR = 3600


def compute_charge_balance(readings: DataFrame) -> DataFrame:
    """Return each cycle's capacity, the trapezoidal integral of its current, and their ratio."""
    cycles = materialise(
        compute_cycle_capacities(readings, also=[count("*").alias("readings")])
    )
    dense_cycles = cycles.filter(col("readings") > DENSE_CYCLE_READINGS).select(
        *CYCLE_KEY
    )
    samples = (
        filter_valid_cycle_keys(readings).select(*READING_KEY, "current_a").dropna()
    )
    integrals = _integrate_runs(
        _build_point_runs(samples, dense_cycles, _estimate_task_count(cycles))
    )
    discharged_ah = expr(f"(0 - ampere_seconds) / {_SECONDS_PER_HOUR}")
    return cycles.join(integrals, list(CYCLE_KEY), "left").select(
        *CYCLE_KEY,
        "capacity_ah",
        zeroifnull("point_count").alias("point_count"),
        discharged_ah.alias("discharged_ah"),
        try_divide(discharged_ah, "capacity_ah").alias("charge_ratio"),
    )


def _estimate_task_count(cycles: DataFrame) -> int:
    reading_count = cycles.agg(F.sum("readings")).first()[0] or 0
    cores = cycles.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(reading_count / TASK_READINGS), cores)


def _build_point_runs(
    samples: DataFrame, dense_cycles: DataFrame, num_partitions: int
) -> DataFrame:
    """Return one row per contiguous run of a cycle's points. A non-dense cycle is a single run."""
    if dense_cycles.isEmpty():
        return _integrate_whole_cycles(samples, num_partitions)
    dense_cycles = broadcast_if_small(dense_cycles)
    points = _average_current_by_time(
        samples.join(dense_cycles, list(CYCLE_KEY), "left_semi")
    )
    dense_runs = _summarise_runs(
        materialise_sorted_runs(points, READING_KEY), [*CYCLE_KEY, RUN]
    ).drop(RUN)
    regular_samples = samples.join(dense_cycles, list(CYCLE_KEY), "left_anti")
    return _integrate_whole_cycles(regular_samples, num_partitions).unionByName(
        dense_runs
    )


def _integrate_whole_cycles(samples: DataFrame, num_partitions: int) -> DataFrame:
    """Integrate each cycle as one run, reusing a single shuffle to average, sort and sum."""
    return _summarise_runs(
        _average_current_by_time(samples.repartition(num_partitions, *CYCLE_KEY)),
        list(CYCLE_KEY),
    )


def _average_current_by_time(samples: DataFrame) -> DataFrame:
    return samples.groupBy(*READING_KEY).agg(avg("current_a").alias("current_a"))


def _summarise_runs(points: DataFrame, run_keys: list[str]) -> DataFrame:
    point_cols = ("time_seconds", "current_a")
    return (
        points.withColumn("area", _trapezoid_area(point_cols, point_cols, run_keys))
        .groupBy(*run_keys)
        .agg(
            count("*").alias("point_count"),
            F.sum("area").alias("area"),
            F.min("time_seconds").alias("first_time"),
            min_by("current_a", "time_seconds").alias("first_current"),
            F.max("time_seconds").alias("last_time"),
            max_by("current_a", "time_seconds").alias("last_current"),
        )
    )


def _integrate_runs(runs: DataFrame) -> DataFrame:
    """Sum the areas of each cycle's runs and the trapezoids between consecutive runs."""
    gap_area = _trapezoid_area(
        ("last_time", "last_current"), ("first_time", "first_current"), list(CYCLE_KEY)
    )
    point_count = F.sum("point_count")
    total_area = F.sum(zeroifnull("area") + zeroifnull("bridge"))
    return (
        runs.withColumn("bridge", gap_area)
        .groupBy(*CYCLE_KEY)
        .agg(
            point_count.alias("point_count"),
            when(point_count >= 2, total_area).alias("ampere_seconds"),
        )
    )


def _trapezoid_area(
    start: tuple[str, str], end: tuple[str, str], partition_cols: list[str]
) -> Column:
    """Return the area from the previous row's ``start`` to this row's ``end``.

    Both are (time, current) pairs of column names.
    """
    end_time, end_current = map(col, end)
    window = Window.partitionBy(*partition_cols).orderBy(end_time)
    start_time, start_current = (lag(name).over(window) for name in start)
    return (end_time - start_time) * (end_current + start_current) / 2
