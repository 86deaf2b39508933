"""Tests for the physical plan properties that matter at scale: scans, shuffles and pushdown."""

import re

import pytest
from fadeline.queries import exploration, labelling, modelling
from tests.support import executed_plans, get_physical_plan


def capture_readings_scan_plans(spark, job) -> list[str]:
    """Run ``job`` and return the plan for each raw readings scan, including eager actions."""
    with executed_plans(spark) as plans:
        job().collect()
    return [
        plan
        for plan in plans
        for node_id in re.findall(
            r"Scan parquet +\((\d+)\)", plan.split("== Initial Plan ==")[0]
        )
        if re.search(
            rf"\({node_id}\) Scan parquet.*\n(.+\n)*?Location.*readings.parquet", plan
        )
    ]


def test_labelling_scans_once_and_shuffles_only_aggregates(spark, lab):
    (plan,) = capture_readings_scan_plans(
        spark, lambda: labelling.cycle_dataset(spark, lab)
    )
    assert plan.index("partial_") < plan.index(") Exchange")
    assert "Python" not in plan and "Arrow" not in plan


def test_scan_pushes_down_battery_filter_and_prunes_columns(spark, lab):
    battery_ids = ["flat", "grows"]
    plan = capture_readings_scan_plans(
        spark, lambda: exploration.soh_curve(spark, lab, batteries=battery_ids)
    )[-1]
    assert re.search(r"PushedFilters: .*In\(battery_id, \[flat,grows\]\)", plan)
    assert (
        "ReadSchema: struct<battery_id:string,cycle_number:bigint,capacity_ah:double>"
        in plan
    )


def test_grid_search_uses_one_join_and_one_shuffle_per_side(spark, lab):
    plan = get_physical_plan(modelling.grid_search_fold_scores(spark, lab))
    assert plan.count("FlatMapCoGroupsInArrow") == 1
    assert plan[plan.index("FlatMapCoGroupsInArrow") :].count(" Exchange ") == 2
