import random

import pytest

from fadeline.errors import BadInputError
from fadeline.operators import cycles, end_of_life
from fadeline.operators.selection import select_batteries
from fadeline.sources.readings import normalize_readings
from tests.odd_rows import CAPACITY_HISTORIES, READING_SCHEMA, make_readings
from tests.support import assert_same_rows, collect_sorted_rows

# Hand-computed per battery: state of health, end-of-life cycle, remaining life, normalized cycle.
EXPECTED_LABELS = {
    "recovers": ([100, 87.5, 75, 87.5], 6, [4, 2, 0, 0], [0, 0.25, 0.5, 1]),
    "grows": ([100, 112.5, 87.5], 3, [2, 1, 0], [0, 0.5, 1]),
    "lone": ([100], 5, [0], [0]),
    "on-the-line": ([100, 80, 40], 2, [1, 0, 0], [0, 0.5, 1]),
    "late-start": ([None, 100, 50, None], 3, [2, 1, 0, 0], [0, 1 / 3, 2 / 3, 1]),
    "starts-at-zero": ([None, None], 1, [0, 0], [0, 1]),
    "no-capacity": ([None, None], 7, [6, 0], [0, 1]),
}


@pytest.fixture
def readings(table):
    rows = [
        row
        for name, history in CAPACITY_HISTORIES.items()
        for row in make_readings(name, history)
    ]
    return normalize_readings(table(READING_SCHEMA, rows))


def test_labels_match_hand_computed_values(readings):
    labelled = select_batteries(
        cycles.build_labelled_cycles(readings), list(EXPECTED_LABELS)
    )
    expected = [
        (battery, cycle, soh, eol, rul, age)
        for battery, (sohs, eol, ruls, ages) in EXPECTED_LABELS.items()
        for (cycle, _), soh, rul, age in zip(
            CAPACITY_HISTORIES[battery], sohs, ruls, ages
        )
    ]
    label_columns = ["soh_percent", "eol_cycle", "rul_cycles", "normalized_cycle"]
    assert_same_rows(
        labelled.select("battery_id", "cycle_number", *label_columns), expected
    )


def test_eol_cycle_depends_on_ratio(readings):
    def get_eol_cycle(ratio):
        labelled = cycles.build_labelled_cycles(
            select_batteries(readings, ["recovers"]), ratio
        )
        return labelled.first().eol_cycle

    assert [get_eol_cycle(ratio) for ratio in (0.7, 0.75, 0.9)] == [10, 6, 4]


@pytest.mark.parametrize("ratio", [0.69, 80.0, float("nan")])
def test_rejects_unsupported_eol_ratio(readings, ratio):
    with pytest.raises(BadInputError, match="ratio"):
        cycles.build_labelled_cycles(readings, ratio)


@pytest.mark.parametrize("choice", [[], ["unknown"], ["RECOVERS"]])
def test_rejects_selection_matching_no_battery(readings, choice):
    with pytest.raises(BadInputError, match="no known battery"):
        select_batteries(readings, choice)


def test_audit_reports_basis_of_each_eol_label(readings):
    audit = end_of_life.audit_eol_labels(cycles.compute_cycle_capacities(readings))
    basis_by_battery = dict(audit.select("battery_id", "basis").collect())
    battery_ids = ["recovers", "grows", "on-the-line", "one-bad-cycle", "no-capacity"]
    expected = ["recovered", "not_reached", "worn", "zero_capacity", "no_capacity"]
    assert [basis_by_battery[battery_id] for battery_id in battery_ids] == expected


def test_smoothing_ignores_single_outlier_cycle(readings):
    shifts = end_of_life.compute_smoothing_shifts(
        cycles.compute_cycle_capacities(readings)
    )
    assert ("one-bad-cycle", 3, 5, 2) in collect_sorted_rows(shifts)


def test_statistics_are_bitwise_equal_regardless_of_row_order(table):
    rng = random.Random(1)
    samples = [
        (rng.randrange(9999) / 8192, -2 - rng.randrange(40) / 16384) for _ in range(60)
    ]
    rows = [
        (f"copy-{copy}", 1, 0.0, voltage, current, 23.1, 1.85)
        for copy in range(20)
        for voltage, current in rng.sample(samples, len(samples))
    ]
    statistics = cycles.compute_cycle_statistics(
        table(READING_SCHEMA, rows).repartition(7)
    )
    (row,) = statistics.drop("battery_id").distinct().collect()
    assert (row.capacity_ah, row.temperature_c_mean, row.temperature_c_std) == (
        1.85,
        23.1,
        0,
    )


def test_stddev_is_numerically_stable_for_large_close_values(table):
    rows = [
        ("b", 1, 0.0, 1e9 + offset, None, None, None) for offset in (0.25, 0.5, 0.75)
    ]
    statistics = cycles.compute_cycle_statistics(table(READING_SCHEMA, rows)).first()
    assert statistics.voltage_v_std == pytest.approx(0.25)
    assert (statistics.current_a_mean, statistics.current_a_std) == (None, 0)
