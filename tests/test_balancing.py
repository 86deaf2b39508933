"""Test that examples are replicated to only as many tasks as the query load justifies."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fadeline.neighbours import join
from fadeline.operators import balancing
from tests import brute_force

SCHEMA = "fold bigint, id bigint, vector array<double>"


@pytest.fixture
def dealt(spark, monkeypatch):
    """Provide a helper that returns a search's sliced queries and examples for a given core count."""
    captured_results = []

    def balancing_spy(*args):
        captured_results.append(balancing.deal(*args))
        return captured_results[-1]

    def partition_inputs(queries_df, examples_df, num_cores, by=("fold",)):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", num_cores)
        join.nearest_neighbours(
            queries_df, examples_df, 3, "manhattan", by=by, tie_order=["id"]
        )
        return captured_results[-1][:2]

    monkeypatch.setattr(join, "deal", balancing_spy)
    return partition_inputs


def points(spark, num_rows: int, fold_expr: str = "id % 5"):
    return spark.range(num_rows).selectExpr(
        f"{fold_expr} AS fold", "id", "array(double(id)) AS vector"
    )


def test_fold_is_not_split_to_use_an_idle_core(spark, dealt):
    _, examples_df = dealt(points(spark, 10_000), points(spark, 20_000), num_cores=6)
    assert [
        row_count
        for _, row_count in examples_df.groupBy(balancing.SLICE).count().collect()
    ] == [4000] * 5


@pytest.mark.parametrize("by", [[], ["fold"]])
def test_replication_does_not_grow_with_core_count(spark, dealt, by):
    inputs = points(spark, 10_000, "1"), points(spark, 40_000, "1")
    assert [dealt(*inputs, num_cores, by)[1].count() for num_cores in (6, 600)] == [
        80_000,
        80_000,
    ]


def test_hot_key_is_split_and_small_keys_share_slices(spark, dealt, monkeypatch):
    monkeypatch.setattr(join, "SLICE_ROWS", 1000)
    monkeypatch.setattr(join, "BLOCK_COST", 1)
    fold_expr = "if(id < 4000, id % 400, -1)"
    queries_df, _ = dealt(
        points(spark, 10_000, fold_expr), points(spark, 60_000, fold_expr), num_cores=2
    )
    sizes = [
        row_count
        for _, row_count in queries_df.groupBy(balancing.SLICE).count().collect()
    ]
    assert sum(sizes) == 10_000 and max(sizes) <= 1000 and len(sizes) <= 13


def test_small_keys_are_not_grouped_by_size(table):
    lengths_df = table(
        "fold bigint, _length bigint", list(enumerate([5, 1, 5, 1, 990, 5, 1]))
    )
    offsets_df, _, slice_size = balancing._compute_key_offsets(
        lengths_df, ["fold"], balancing._SliceConfig(2, 1000, 0, 600)
    )
    assert [row.fold for row in offsets_df.orderBy("_end").collect()] == [
        4,
        0,
        1,
        2,
        3,
        5,
        6,
    ]
    assert offsets_df.agg(F.min("_end")).first()[0] == slice_size


def test_every_edge_case_query_returns_a_result(table, monkeypatch):
    monkeypatch.setattr(join, "SLICE_ROWS", 100)
    monkeypatch.setattr(join, "BLOCK_COST", 1)
    folds = [1] * 250 + [2] * 40 + [None] * 30 + [*range(3, 23)]
    vectors = np.random.default_rng(1).integers(-4, 5, (len(folds), 2)) / 2
    examples = list(zip(folds, range(len(folds)), vectors.tolist()))
    queries = [*examples, *examples[:5], *[(99, 0, [0.0, 0.0])] * 20]

    def search(queries, examples):
        inputs = table(SCHEMA, queries), table(SCHEMA, examples)
        options = {"carry": ["id"], "by": ["fold"], "tie_order": ["id"]}
        return join.nearest_neighbours(*inputs, 3, "manhattan", **options).collect()

    actual = search(queries, examples)
    assert sorted(row.id for row in actual) == sorted(
        query_id for _, query_id, _ in queries
    )
    for row in actual:
        distances = brute_force.compute_distances(vectors[row.id], vectors, "manhattan")
        same_fold_ids = [
            n for n, fold in enumerate(folds) if fold is not None and fold == row.fold
        ]
        assert (
            list(map(tuple, row.neighbours))
            == sorted(zip(distances[same_fold_ids].tolist(), same_fold_ids))[:3]
        )
    assert search([], examples) == []
    assert [row.neighbours for row in search(queries[:2], [])] == [[], []]
