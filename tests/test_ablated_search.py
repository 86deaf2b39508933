"""Test that feature ablation runs in a single search and matches separate per-feature searches."""

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from fadeline.errors import BadInputError
from fadeline.models import feature_selection, knn
from fadeline.neighbours.block import ABLATED_AXIS
from fadeline.neighbours.join import METRICS, nearest_neighbours
from fadeline.operators import joins
from tests import brute_force

POINT_SCHEMA = "id bigint, vector array<double>"


@pytest.mark.parametrize("route", ["block", "cells", "joined cells"])
def test_each_ablation_matches_brute_force(table, monkeypatch, route):
    if route == "joined cells":
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    vectors = np.random.default_rng(1).integers(-8, 9, (2000, 4)) / 4
    vectors[:2, 1] = 1e18
    points_df = table(POINT_SCHEMA, list(enumerate(vectors.tolist())))
    actual = nearest_neighbours(
        points_df.filter("id < 400"),
        points_df,
        3,
        lit(list(METRICS))[expr("int(id % 2)")],
        carry=["id"],
        tie_order=["id"],
        ablate=True,
        cell_rows=None if route == "block" else 700,
    ).collect()

    expected = {}
    for ablated_axis in range(-1, 4):
        projected = vectors[:, np.arange(4) != ablated_axis]
        for query_id in range(400):
            distances = brute_force.compute_distances(
                projected[query_id], projected, METRICS[query_id % 2]
            )
            nearest = np.argsort(distances, kind="stable")[:3]
            expected[query_id, ablated_axis] = [(distances[n], n) for n in nearest]
    assert len(actual) == len(expected)
    assert {
        (row.id, row[ABLATED_AXIS]): list(map(tuple, row.neighbours)) for row in actual
    } == expected


def test_ablation_scoring_queries_each_cycle_once(table, monkeypatch):
    query_counts = []

    def search_spy(queries_df, *args, **kwargs):
        query_counts.append(queries_df.count())
        return nearest_neighbours(queries_df, *args, **kwargs)

    monkeypatch.setattr(knn, "nearest_neighbours", search_spy)
    schema = "battery_id string, cycle_number bigint, rul_cycles bigint, age double, noise double"
    cycles_df = table(
        schema, [("a", n, 40 - n, float(n), float(n * 7 % 11)) for n in range(40)]
    )
    model = knn.NeighbourModel.fit(
        cycles_df.filter("cycle_number % 4 > 0"), features=["age", "noise"]
    )
    errors = feature_selection._ablation_errors(
        model, cycles_df.filter("cycle_number % 4 = 0")
    )
    assert errors["noise"] < errors[None] < errors["age"]
    assert query_counts == [10]


def test_ignore_and_ablate_are_mutually_exclusive(table):
    points_df = table(POINT_SCHEMA, [(1, [0.0, 1.0])])
    with pytest.raises(BadInputError):
        nearest_neighbours(
            points_df, points_df, 1, "manhattan", ignore=lit(0), ablate=True
        )
