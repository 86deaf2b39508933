"""Tests for empty tables, single-row tables and all-null features."""

import pytest

from fadeline.queries import (
    evaluation,
    exploration,
    field,
    modelling,
    uploads,
)
from tests import odd_rows
from tests.support import assert_same_rows, collect_sorted_rows

ONE_CYCLE = odd_rows.make_readings("a", [(1, 2.0)])
NO_TEMPERATURE = [
    (*row[:5], None, row[6])
    for row in odd_rows.make_readings("a", [(1, 2.0), (5, 1.75), (9, 1.0)])
]
TABLES = {
    "empty": {"view_requests": odd_rows.make_edge_case_requests()},
    "one cycle": {"readings": ONE_CYCLE, "field_readings": ONE_CYCLE},
    "no temperature": {"readings": NO_TEMPERATURE},
}


def test_regime_count_does_not_exceed_distinct_cycle_count(spark, samples, tmp_path):
    odd_rows.write_tables(samples / "sf0.001", tmp_path, TABLES["no temperature"])
    regimes_df = exploration.cycle_regimes(spark, str(tmp_path))
    assert collect_sorted_rows(regimes_df.select("regime", "centre_distance")) == [
        (1, 0),
        (2, 0),
        (3, 0),
    ]


def test_upload_with_extreme_values_does_not_affect_other_uploads(
    spark, samples, tmp_path
):
    # Synthetic values at the limits of their numeric types.
    extreme_rows = [
        f"x,{cycle},1e308,1e308,-1e308,1e-320,1e308"
        for cycle in (2**63 - 1, -(2**63), 5)
    ]
    contents = [
        odd_rows.make_upload_csv(20),
        "\n".join([odd_rows.make_upload_csv(300), *extreme_rows * 2]),
    ]
    results = []
    for upload_count in (1, 2):
        rows = [
            (upload_id, odd_rows.NOON, "a.csv", contents[upload_id])
            for upload_id in range(upload_count)
        ]
        odd_rows.write_tables(samples / "sf0.001", tmp_path, {"uploads": rows})
        results.append(
            collect_sorted_rows(uploads.upload_model_runs(spark, str(tmp_path)))
        )
    baseline_runs, combined_runs = results
    assert len(combined_runs) == 2
    assert_same_rows(combined_runs[:1], baseline_runs)


def test_fold_search_and_eol_accuracy_return_null_metrics_for_empty_input(
    spark, samples, tmp_path
):
    odd_rows.write_tables(samples / "sf0.001", tmp_path, {})
    scores = modelling.battery_fold_search(spark, str(tmp_path)).collect()
    assert len(set(scores)) == 32 and {row.cv_rmse for row in scores} == {None}
    errors = collect_sorted_rows(evaluation.eol_ratio_accuracy(spark, str(tmp_path)))
    assert errors == [(percent, 0, None, None, None, None) for percent in range(70, 91)]
