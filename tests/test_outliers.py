"""Tests that the top outliers are exact even though only a few candidates get an exact search."""

import math

import numpy as np
import pytest

from fadeline.models import outliers
from fadeline.neighbours import join
from fadeline.schema import FEATURES
from tests import brute_force
from tests.support import assert_same_rows

FEATURE_SCHEMA = ", ".join(
    f"{name} double" for name in FEATURES if name != "cycle_number"
)
CYCLE_SCHEMA = f"battery_id string, cycle_number bigint, {FEATURE_SCHEMA}"


@pytest.mark.parametrize("suspects, cell_rows, searches", [(20, 5000, 1), (1, 300, 2)])
def test_exact_search_runs_only_on_outlier_candidates(
    table, monkeypatch, suspects, cell_rows, searches
):
    exact_query_counts = []

    def search_spy(queries, *args, stretch=1.0):
        if stretch < math.inf:
            exact_query_counts.append(queries.count())
        return join.nearest_neighbours(queries, *args, stretch=stretch)

    monkeypatch.setattr(outliers, "nearest_neighbours", search_spy)
    monkeypatch.setattr(outliers, "_SUSPECTS", suspects)
    monkeypatch.setattr(join, "CELL_ROWS", cell_rows)
    values = np.random.default_rng(1).normal(size=(2000, len(FEATURES) - 1))
    cycles = table(
        CYCLE_SCHEMA, [("a", cycle, *row) for cycle, row in enumerate(values.tolist())]
    )
    values = np.column_stack([np.arange(len(values)), values])
    points = (values - values.mean(axis=0)) / values.std(axis=0)
    scores = [
        np.sort(brute_force.compute_distances(p, points, "manhattan"))[1:6].mean()
        for p in points
    ]
    top_indices = np.argsort(scores)[::-1][:10].tolist()
    expected = [
        ("a", n, float(scores[n]), rank) for rank, n in enumerate(top_indices, start=1)
    ]
    assert_same_rows(outliers.find_top_outliers(cycles, count=10), expected)
    assert len(exact_query_counts) == searches and sum(exact_query_counts) <= 200
