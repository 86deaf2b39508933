"""Tests that the partition count for current integration scales with the number of readings."""

import re

from fadeline.operators import charge
from tests.support import assert_same_rows, get_physical_plan


def test_partition_count_scales_with_reading_count(spark, monkeypatch):
    num_partitions = 3 * spark.sparkContext.defaultParallelism + 1
    monkeypatch.setattr(charge, "TASK_READINGS", 100)
    readings = spark.range(100 * num_partitions).selectExpr(
        "'a' AS battery_id",
        "id div 10 AS cycle_number",
        "id % 10 * 400d AS time_seconds",
        "-2d AS current_a",
        "4d AS capacity_ah",
    )
    balance = charge.compute_charge_balance(readings)
    assert re.search(
        rf"hashpartitioning\(.*, {num_partitions}\), REPARTITION_BY_NUM",
        get_physical_plan(balance),
    )
    assert_same_rows(
        balance,
        [("a", cycle, 4.0, 10, 2.0, 0.5) for cycle in range(10 * num_partitions)],
    )
