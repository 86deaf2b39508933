"""Small test cases with hand-computed expected results."""

from datetime import timedelta
from math import sqrt

import pytest

from fadeline.models import evaluation, in_service, studies
from fadeline.models.knn import Hyperparameters
from fadeline.operators.quality import compute_reading_quality
from fadeline.operators.scaling import Scaler
from fadeline.operators.splitting import Split
from fadeline.queries import labelling, modelling, uploads
from fadeline.schema import FEATURES
from fadeline.sources.versions import load_table
from tests.odd_rows import HEADER, NOON, READING_SCHEMA, write_tables
from tests.support import assert_same_rows, collect_sorted_rows

# Each battery's current, temperature and capacity by cycle. Every cycle lasts an hour.
FLEET = {
    "a": (-2.0, 24.0, {10: 2.0, 20: 1.75, 30: 1.5}),
    "b": (-2.5, 26.0, {10: 4.0, 20: 2.0}),
    "c": (-1.0, 44.0, {10: 1.0, 20: 1.0}),
}
READINGS = [
    (battery, cycle, second, 4.0, current, temperature, capacity)
    for battery, (current, temperature, capacities) in FLEET.items()
    for cycle, capacity in capacities.items()
    for second in (0.0, 3600.0)
]
HOUR = timedelta(hours=1)
MESSAGES = [
    (1, NOON + HOUR, NOON, *READINGS[0]),
    (1, NOON + HOUR, NOON, *READINGS[0]),
    (2, NOON + 2 * HOUR, NOON + HOUR / 2, *READINGS[1]),
    (3, NOON + HOUR, None, None, None, *READINGS[0][2:]),
]
UPLOAD = f"""{HEADER},Rig,Note,Load
x,1,0,4,-1,20,2,7,new,1
x,2,0,4,-1,20,1.75,8,3,NA
x,9,0,broken,-1,20,1,0,,
x,3,0,4,-1,20,1,12"""


@pytest.fixture(scope="module")
def fleet(samples, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("fleet")
    tables = {
        "readings": READINGS,
        "reading_feed": MESSAGES,
        "holdout_batteries": [("b", NOON)],
    }
    write_tables(
        samples / "sf0.001", folder, tables | {"uploads": [(1, NOON, "x.csv", UPLOAD)]}
    )
    return str(folder)


def test_prediction_error_breakdowns(table):
    rows = [
        ("a", 1, 0, 0.0),
        ("a", 2, 10, 14.0),
        ("a", 3, 25, 22.0),
        ("b", 1, 26, 38.0),
    ]
    predictions = table(
        "battery_id string, cycle_number long, actual_rul long, predicted_rul double",
        rows,
    )
    expected_stages = [
        (0, 1, 0, 0, 0),
        (25, 2, 3.5, sqrt(12.5), -0.5),
        (50, 1, 12, 12, -12),
    ]
    assert_same_rows(evaluation.errors_by_life_stage(predictions), expected_stages)
    expected_largest = [(*rows[3], -12, 1, 144 / 169), (*rows[1], -4, 2, 16 / 169)]
    assert_same_rows(evaluation.largest_errors(predictions, count=2), expected_largest)
    expected_grid = [(0, 0, 1, 0), (10, 10, 1, -4), (20, 20, 1, 3), (20, 30, 1, -12)]
    assert_same_rows(evaluation.density_grid(predictions), expected_grid)


def test_knn_learning_curve_and_prediction_intervals(table):
    rows = [
        ("a", 0.0, 0, 1),
        ("b", 10.0, 100, 1),
        ("c", 4.0, 30, 2),
        ("d", 9.0, 110, 2),
    ]
    rows += [("e", 3.0, 20, None), ("f", 8.0, 100, None)]
    cycles = table(
        "battery_id string, capacity_ah double, rul_cycles long, fold int", rows
    )
    constants = [f"0L AS {name}" for name in FEATURES if name != "capacity_ah"]
    split = Split.given(cycles.selectExpr("*", *constants))
    params = Hyperparameters(1, "uniform", "manhattan")
    curve = [(1, 2, 10, sqrt(200), 1 - 200 / 1600), (2, 4, 10, 10, 1 - 100 / 1600)]
    assert_same_rows(studies.accuracy_by_training_size(split, params), curve)
    intervals = [("e", 0, 20, 30, 30, 0, 60), ("f", 0, 100, 110, 30, 80, 140)]
    assert_same_rows(studies.predictions_with_intervals(split, 0.9, params), intervals)


def test_feature_drift(table):
    scaler = Scaler.fit(table("x double", [(1.0,), (3.0,)]), ["x"])
    drift = in_service.feature_drift(scaler, table("x double", [(6.0,), (None,)]))
    assert_same_rows(drift, [("x", 0.5, 2, 2)])


def test_reading_quality(table):
    first = READINGS[0]
    rows = [
        first,
        first,
        (*first[:-1], None),
        ("a", None, None, *first[3:]),
        (None, *first[1:]),
    ]
    assert collect_sorted_rows(
        compute_reading_quality(table(READING_SCHEMA, rows))
    ) == [("a", 4, 1, 2, 1, 1)]


def test_upload_inspection(spark, fleet, tmp_path):
    profile = uploads.upload_inspection(spark, fleet, output=str(tmp_path))
    extra_column_profiles = [
        (1, 8, "Rig", "bigint", 3, 0, 9, sqrt(7), 7, 7.5, 8, 10, 12),
        (1, 9, "Note", "string", 2, 1, *[None] * 7),
        (1, 10, "Load", "double", 1, 2, 1, None, 1, 1, 1, 1, 1),
    ]
    assert_same_rows(profile.filter("column_position > 7"), extra_column_profiles)
    assert collect_sorted_rows(load_table(spark, f"{tmp_path}/overview")) == [
        (1, 3, 10, 1, 3)
    ]
    preview = load_table(spark, f"{tmp_path}/preview").selectExpr(
        "position", "fields[7]"
    )
    assert collect_sorted_rows(preview) == [(1, "7"), (2, "8"), (3, "12")]


def test_upload_exploration(spark, fleet, tmp_path):
    findings = uploads.upload_exploration(
        spark, fleet, output=str(tmp_path), eol_ratio=0.75
    )
    assert_same_rows(
        findings, [(1, 1, "x", 50, 2, 1, 50, 1, "cycle_number", -1, "negative")]
    )
    row_counts = {"ranking": 1, "curves": 3, "correlations": 64, "strongest": 4}
    assert {
        name: load_table(spark, f"{tmp_path}/{name}").count() for name in row_counts
    } == row_counts


def test_previews_use_custom_eol_ratio(spark, fleet):
    previews = modelling.derived_table_previews(spark, fleet, eol_ratio=0.9).collect()
    cells = {
        (row.preview_name, row.preview_position, row.column_name): row.cell_value
        for row in previews
    }
    assert len(cells) == 7 * (20 + 18 + 18) + 2 * 3
    assert [cells["cycles", position, "rul_cycles"] for position in (1, 2, 3)] == [
        10,
        0,
        0,
    ]
    assert cells["scaled_features", 3, "cycle_number_z"] == pytest.approx(9 / sqrt(24))


def test_eol_ratio_propagates_to_derived_table_labels(spark, fleet):
    for query in (labelling.scaled_feature_table, labelling.modelling_table_handoff):
        labels = (
            query(spark, fleet, eol_ratio=0.9)
            .filter("battery_id = 'a'")
            .select("rul_cycles")
        )
        assert collect_sorted_rows(labels) == [(0,), (0,), (10,)]
    labels = uploads.upload_cycle_labels(spark, fleet, eol_ratio=0.9).select(
        "rul_cycles"
    )
    assert collect_sorted_rows(labels) == [(0,), (0,), (1,)]
    # The labels sum to 30, and all five training rows are neighbours.
    predictions = modelling.knn_predict_uniform(spark, fleet, eol_ratio=0.9).collect()
    assert (
        5 * predictions[0].predicted_rul + sum(row.actual_rul for row in predictions)
        == 30
    )
