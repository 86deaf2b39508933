"""Tests that statistics for many small datasets are computed with a single shuffle."""

import numpy as np
import pytest

from fadeline.operators import quantiles, scaling
from fadeline.operators.scaling import (
    Scaler,
    compute_feature_statistics,
    compute_fold_statistics,
)
from tests.support import assert_same_rows, executed_plans, get_physical_plan

SCHEMA = "owner bigint, fold bigint, x double, `it's a.b` bigint"
FEATURE_NAMES = ["x", "it's a.b"]
FOLDS = [1, 2, 3]
REGULAR_ROWS = [(n % 10, n % 3 + 1, n / 7, n % 4) for n in range(90)]
EDGE_CASE_ROWS = [
    *[(10, n % 3 + 1, None if n % 5 == 0 else n / 3, 8) for n in range(60)],
    *[(11, 1, 0.5, 1), (11, 2, None, None)] * 2,
    *[(None, 1, 1.0, 2), (None, 2, 4.0, None), (12, 3, 2.0, None), (13, 1, None, None)],
]


def expected_statistics(rows: list[tuple]) -> list[tuple]:
    statistics = []
    for column_index, name in enumerate(FEATURE_NAMES, start=2):
        if non_null := [
            row[column_index] for row in rows if row[column_index] is not None
        ]:
            median = float(np.median(non_null))
            imputed = non_null + [median] * (len(rows) - len(non_null))
            mean = float(np.mean(imputed))
            scale = float(np.std(imputed)) or 1.0
            statistics.append((name, len(non_null), median, mean, scale))
    return statistics


def test_scaler_fit_shuffles_once_without_partial_aggregation(spark, table):
    df = table(SCHEMA, REGULAR_ROWS)
    for statistics, group_keys in [
        (
            compute_fold_statistics(df, FOLDS, FEATURE_NAMES, ["owner"]),
            ["owner", "fold"],
        ),
        (compute_feature_statistics(df, FEATURE_NAMES, ["owner"]), ["owner"]),
    ]:
        with executed_plans(spark) as plans:
            Scaler.of(statistics, FEATURE_NAMES, group_keys)
        plan = plans[0].split("\n\n")[0].split("== Initial Plan ==")[0]
        assert (
            plan.count("Exchange") == 1
            and "Aggregate" not in plan[plan.index("Exchange") :]
        )


def test_partitions_scale_with_row_count_and_large_datasets_stay_distributed(
    spark, table, monkeypatch
):
    monkeypatch.setattr(scaling, "GATHER_ROWS", 10)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    df = table(SCHEMA, [*REGULAR_ROWS, *[(10, 1, 1.0, 1), (None, 1, 1.0, 1)] * 15])
    small_df, large_df = scaling._split_by_dataset_size(df, ["owner"])
    assert_same_rows(small_df, REGULAR_ROWS)
    assert large_df.count() == 30
    assert ", 12), REPARTITION_BY_NUM" in get_physical_plan(
        compute_feature_statistics(df, FEATURE_NAMES, ["owner"])
    )


@pytest.mark.parametrize("gather_rows, sort_rows", [(100, 100), (10, 100), (10, 20)])
def test_edge_case_dataset_statistics_match_numpy(
    table, monkeypatch, gather_rows, sort_rows
):
    monkeypatch.setattr(scaling, "GATHER_ROWS", gather_rows)
    monkeypatch.setattr(quantiles, "SORT_ROWS", sort_rows)
    df = table(SCHEMA, REGULAR_ROWS + EDGE_CASE_ROWS)
    expected_overall = []
    expected_by_fold = []
    for owner in {row[0] for row in REGULAR_ROWS + EDGE_CASE_ROWS}:
        owner_rows = [row for row in REGULAR_ROWS + EDGE_CASE_ROWS if row[0] == owner]
        expected_overall += [
            (owner, *stats) for stats in expected_statistics(owner_rows)
        ]
        for fold in FOLDS:
            train_rows = [row for row in owner_rows if row[1] != fold]
            expected_by_fold += [
                (owner, fold, *stats) for stats in expected_statistics(train_rows)
            ]
    assert_same_rows(
        compute_feature_statistics(df, FEATURE_NAMES, ["owner"]), expected_overall
    )
    assert_same_rows(
        compute_fold_statistics(df, FOLDS, FEATURE_NAMES, ["owner"]), expected_by_fold
    )


def test_empty_input_returns_no_statistics(table):
    assert compute_fold_statistics(
        table(SCHEMA, []), FOLDS, FEATURE_NAMES, ["owner"]
    ).isEmpty()
