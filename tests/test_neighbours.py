from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, expr, lit, spark_partition_id, xxhash64

from fadeline.functions.weighting import WEIGHTS, weighted_mean_vote, vote_columns
from fadeline.models.knn import NeighbourModel
from fadeline.neighbours.cells import CELL, CellTree, stored_at_root
from fadeline.neighbours.join import METRICS, nearest_neighbours
from fadeline.operators import balancing
from fadeline.operators.balancing import SLICE, balance_join_inputs
from fadeline.queries.common import load_lab_split
from fadeline.schema import CYCLE_KEY
from fadeline.workspace import materialise
from tests import brute_force
from tests.support import assert_same_rows

POINT_SCHEMA = "id bigint, site bigint, owner string, vector array<double>"


def make_synthetic_points(count: int, seed: int) -> list[tuple]:
    """Generate lattice points with many distance ties, one-third duplicates and a skewed site."""
    rng = np.random.default_rng(seed)
    vectors = rng.integers(-8, 9, (count, 3)) / 4
    vectors[::3] = 0.25
    sites = rng.choice(3, count, p=[0.9, 0.095, 0.005])
    owners = rng.choice(list("abcd"), count, p=[0.7, 0.1, 0.1, 0.1])
    return list(zip(range(count), sites.tolist(), owners.tolist(), vectors.tolist()))


def test_hand_computed_neighbours_and_predictions(table):
    vectors = [[0, 0], [3, 0], [2, 2], [0, 0], [10, 10]]
    example_rows = list(zip([1, 2, 3, 4, 5], vectors, [10, 20, 40, 30, 100]))
    examples = table("id int, vector array<double>, rul_cycles int", example_rows)
    query_rows = [
        (1, [0, 0], "euclidean", 3),
        (2, [0, 0], "manhattan", 3),
        (3, [3, 1], "euclidean", 2),
        (4, [3, 1], "manhattan", 3),
    ]
    queries = table(
        "number int, vector array<double>, metric string, k int", query_rows
    )
    actual = nearest_neighbours(
        queries,
        examples,
        3,
        col("metric"),
        carry=["id", "rul_cycles"],
        tie_order=["id"],
    )
    for weights in WEIGHTS:
        actual = actual.withColumns(vote_columns(weights)).withColumn(
            weights, weighted_mean_vote("k")
        )
    expected = [
        (1, [1, 4, 3], 80 / 3, 20.0),
        (2, [1, 4, 2], 20.0, 20.0),
        (3, [2, 3], 30.0, 20 * 2**0.5),
        (4, [2, 3, 1], 70 / 3, 170 / 7),
    ]
    neighbour_ids = expr("slice(neighbours.id, 1, k)")
    assert_same_rows(actual.select("number", neighbour_ids, *WEIGHTS), expected)


def test_cell_size_is_bounded_and_queries_visit_few_cells(table):
    vectors = np.random.default_rng(4).lognormal(size=(20_000, 2))
    points = table("id bigint, vector array<double>", list(enumerate(vectors.tolist())))
    tree = CellTree.grow(points, [], cell_rows=100)
    cell_sizes = [row["count"] for row in tree.examples.groupBy(CELL).count().collect()]
    assert sum(cell_sizes) == 20_000 and max(cell_sizes) <= 100 and len(tree.levels) > 1
    probes = points.selectExpr(
        "*", "2 _power", "-1 _ignored", "0.02d _reach", "'' _home"
    )
    assert (
        20_000
        <= tree.within_reach(stored_at_root(probes), stretch=1).count()
        < 2 * 20_000
    )


@pytest.mark.parametrize("cell_rows, share", [(1000, 0.5), (200, 0.25)])
def test_fraction_of_cells_visited_decreases_with_smaller_cells(
    spark, samples, record_property, cell_rows, share
):
    split = load_lab_split(spark, str(samples / "sf0.1"))
    model = NeighbourModel.fit(split.train)
    tree = CellTree.grow(model.examples, [], cell_rows)
    query_cycles = split.test.filter("shuffle_position <= 300")
    query_cycles = query_cycles.withColumn("metric", explode(lit(list(METRICS))))
    queries = materialise(
        model.scaler.vectors(query_cycles).select(*CYCLE_KEY, "metric", "vector")
    )

    def search(examples):
        return sorted(
            nearest_neighbours(
                queries, examples, 31, col("metric"), carry=CYCLE_KEY
            ).collect()
        )

    def within_reach_spy(*args):
        candidates = within_reach(*args)
        visits.update(candidates.groupBy("_power").count().collect())
        return candidates

    visits, within_reach = {}, CellTree.within_reach
    with mock.patch.object(CellTree, "within_reach", within_reach_spy):
        assert search(tree) == search(model.examples)
    num_cells = tree.examples.select(CELL).distinct().count()
    visits_per_query = {power: 1 + count / 300 for power, count in visits.items()}
    record_property("visits", (num_cells, visits_per_query))
    assert (
        len(visits_per_query) == 2
        and max(visits_per_query.values()) < share * num_cells
    )


def test_incrementally_updated_tree_matches_brute_force(table):
    vectors = np.random.default_rng(6).normal(size=(700, 3))
    vectors[600:] *= 3
    points = table("id bigint, vector array<double>", list(enumerate(vectors.tolist())))
    tree = CellTree.grow(points.filter("id < 600"), [], cell_rows=60)
    patched = tree.patched(
        points.filter("id < 200").select("id"), points.filter("id >= 600")
    )
    for row in nearest_neighbours(
        points, patched, 3, "manhattan", tie_order=["id"]
    ).collect():
        expected = np.sort(
            brute_force.compute_distances(vectors[row.id], vectors[200:], "manhattan")
        )[:3]
        assert [neighbour.distance for neighbour in row.neighbours] == pytest.approx(
            expected
        )
    duplicate_points = points.withColumn("vector", lit([0.0, 0.0, 0.0]))
    assert tree.patched(points.select("id").limit(0), duplicate_points) is None


@pytest.mark.parametrize("few_keys", [10, 10_000])
def test_skewed_join_is_balanced_and_replicates_only_hot_key(
    spark, monkeypatch, few_keys
):
    monkeypatch.setattr(balancing, "FEW_KEYS", few_keys)
    skewed_df = spark.range(3000).selectExpr("id", "if(id < 1000, -1, id) AS key")
    left, right = balance_join_inputs(
        skewed_df, skewed_df.select("key").distinct(), ["key"], xxhash64("id"), 100
    )
    partition_sizes = [
        row["count"] for row in left.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 140
    assert right.count() <= 2000 + len(partition_sizes)
    assert left.join(right, ["key", SLICE]).count() == 3000
