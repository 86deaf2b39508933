"""Tests for requests with any number of distinct end-of-life ratios."""

import math

import numpy as np
import pytest
from fadeline.operators.ratios import Ratios
from fadeline.operators.requests import compute_request_findings

REQUEST_SCHEMA = "request_id bigint, eol_ratio double, battery_ids array<string>"


def test_steps_match_eol_labels_at_floating_point_boundaries(table):
    histories = {
        "rounded": [3.0, 2.4, 2.7, 2.1, 1.0],
        "negative": [-2.0, -1.5, 1.0],
        "zero": [0.0, 1.0],
        "healthy": [1.0, 0.95],
        "unknown": [None, None],
    }
    boundary_ratios = [
        math.nextafter(r, target)
        for r in (0.7, 0.8, 2.4 / 3, 2.1 / 3)
        for target in (0, r, 1)
    ]
    ratios = sorted({ratio for ratio in boundary_ratios if ratio >= 0.7} | {0.9})
    cycles = [
        (name, n, c, history[0])
        for name, history in histories.items()
        for n, c in enumerate(history)
    ]
    schema = "battery_id string, cycle_number bigint, capacity_ah double, initial_capacity_ah double"
    steps = Ratios.of(table("ratio double", [(r,) for r in ratios])).steps(
        table(schema, cycles)
    )

    def find_eol_cycle(history, ratio):
        degraded_cycles = [
            n
            for n, capacity in enumerate(history)
            if history[0] is not None and capacity <= history[0] * ratio
        ]
        return min(degraded_cycles, default=len(history) - 1)

    actual = [
        (s.battery_id, r, s.cycle_number)
        for s in steps.collect()
        for r in ratios[s.low : s.high]
    ]
    expected = [
        (name, r, find_eol_cycle(history, r))
        for name, history in histories.items()
        for r in ratios
    ]
    assert sorted(actual) == sorted(expected)
