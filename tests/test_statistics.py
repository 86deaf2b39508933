import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fadeline.models.evaluation import metrics
from fadeline.operators.quantiles import quantiles
from fadeline.operators.scaling import (
    Scaler,
    compute_feature_statistics,
    compute_fold_statistics,
)
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows

SAMPLE = [(1.0,), (2.0,), (3.0,), (10.0,), (None,)]
CLOSE_OR_EXTREME_FLOATS = st.sampled_from(
    [0.0, -0.0, 5e-324, 1.0, 1 + 2**-52, 1 + 2**-30, -1e300]
)


def test_scaling_imputes_nulls_first_and_uses_population_stddev(table):
    statistics = compute_feature_statistics(table("x double", SAMPLE), ["x"])
    assert_same_rows(statistics, [("x", 4, 2.5, 3.7, 3.218695387886)])


def test_constant_and_all_null_features_do_not_affect_distance(table):
    schema = "constant double, empty double"
    scaler = Scaler.fit(
        table(schema, [(0.1, None)] * 7 + [(None, None)]), ["constant", "empty"]
    )
    assert collect_sorted_rows(scaler.statistics()) == [("constant", 0.1, 0.1, 1.0)]
    test_df = table(schema, [(None, 5.0)])
    assert scaler.vectors(test_df).first().vector == [0, 0]
    assert scaler.standardise(test_df).first()[2:] == (0, None)


@pytest.mark.parametrize(
    "pairs, expected",
    [
        ([(0, 1.0), (4, 1.0), (8, 8.0)], (3, 4 / 3, (10 / 3) ** 0.5, 1 - 10 / 32)),
        ([(0, 0.0), (0, 0.0)], (2, 0.0, 0.0, 1.0)),
        ([(0, 0.0), (0, 1.0)], (2, 0.5, 0.5**0.5, 0.0)),
        ([(3, 1.0)], (1, 2.0, 2.0, None)),
        ([(3, None), (4, None)], (2, None, None, None)),
    ],
)
def test_metrics(table, pairs, expected):
    assert_same_rows(
        metrics(table("actual_rul bigint, predicted_rul double", pairs)), [expected]
    )


def test_large_folds_are_aggregated_before_explode(table, monkeypatch):
    values = [(n % 3 + 1, None if n % 7 == 0 else n % 40 / 3, 0.1) for n in range(90)]
    df = table(
        "fold bigint, x double, y double", [*values, (4, None, None), (None, 9.0, 9.0)]
    )
    expected = collect_sorted_rows(compute_fold_statistics(df, range(5), ["x", "y"]))
    monkeypatch.setattr("fadeline.operators.quantiles.SORT_ROWS", 2)
    statistics = compute_fold_statistics(df, range(5), ["x", "y"])
    explode_input_plan = (
        get_physical_plan(statistics).split("Generate explode")[1].split("Scan ")[0]
    )
    assert "Aggregate" in explode_input_plan
    assert_same_rows(statistics, expected)
