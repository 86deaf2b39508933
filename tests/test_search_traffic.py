"""Cross-cell searches avoid replicating the examples for every query slice."""

import numpy as np
from pyspark.sql.functions import udf

from fadeline.neighbours import join
from fadeline.neighbours.cells import CELL, CellTree
from fadeline.operators import balancing, joins
from tests import brute_force
from tests.support import get_physical_plan


def test_large_query_set_limits_example_replication(spark, table, monkeypatch):
    monkeypatch.setattr(join, "SLICE_ROWS", 50)
    monkeypatch.setattr(join, "BLOCK_COST", 1)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    row_counts = []

    def record_row_counts(*args):
        queries, examples, slices = balancing.deal(*args)
        row_counts.append((queries.count(), examples.count()))
        return queries, examples, slices

    monkeypatch.setattr(join, "deal", record_row_counts)
    vectors = np.random.default_rng(1).normal(size=(4000, 4))
    points = table("id bigint, vector array<double>", list(enumerate(vectors.tolist())))
    result_df = join.nearest_neighbours(
        points,
        points.filter("id < 600"),
        3,
        "manhattan",
        tie_order=["id"],
        cell_rows=200,
    )
    assert result_df.filter("size(neighbours) = 3").count() == 4000
    assert len(row_counts) == 2 and all(
        n_examples < n_queries for n_queries, n_examples in row_counts
    )


def test_intermediate_neighbour_lists_are_stored_in_compact_batches(table, monkeypatch):
    stored_dfs = []
    original_store = join.stored_at_root

    def record_stored_df(df):
        stored_dfs.append(original_store(df))
        return stored_dfs[-1]

    monkeypatch.setattr(join, "stored_at_root", record_stored_df)
    monkeypatch.setattr(join.block, "_RESULT_QUERIES", 150, raising=False)
    vectors = np.random.default_rng(2).integers(-6, 7, (1500, 3)) / 2
    names = [f"battery-{i:08}" for i in range(len(vectors))]
    points = table(
        "name string, vector array<double>", list(zip(names, vectors.tolist()))
    )
    result_df = join.nearest_neighbours(
        points,
        points,
        31,
        "manhattan",
        carry=["name"],
        tie_order=["name"],
        cell_rows=500,
    )
    assert {
        row.name: list(map(tuple, row.neighbours)) for row in result_df.collect()
    } == {
        name: sorted(
            zip(
                brute_force.compute_distances(vector, vectors, "manhattan").tolist(),
                names,
            )
        )[:31]
        for name, vector in zip(names, vectors)
    }
    (home_cell_df,) = stored_dfs
    assert (
        home_cell_df.count() < 50
        and joins.estimate_table_bytes(home_cell_df.select("_contents"))
        < 1500 * 31 * 16
    )


def test_queries_from_small_cells_need_no_second_python_worker(table, monkeypatch):
    plans = []
    original_within_reach = CellTree.within_reach

    def record_query_plan(tree, queries, stretch):
        plans.append(get_physical_plan(queries))
        return original_within_reach(tree, queries, stretch)

    monkeypatch.setattr(CellTree, "within_reach", record_query_plan)
    points = table(
        "id bigint, vector array<double>", [(n, [float(n)]) for n in range(40)]
    )
    result_df = join.nearest_neighbours(
        points, points, 25, "manhattan", tie_order=["id"], cell_rows=24
    )
    assert result_df.filter("size(neighbours) = 25").count() == 40
    assert len(plans) == 1 and "InArrow" not in plans[0]


def test_build_search_index_computes_each_vector_once(spark):
    calls = spark.sparkContext.accumulator(0)

    def make_vector(row_id):
        calls.add(1)
        return [float(row_id)]

    points = spark.range(50).withColumn(
        "vector", udf(make_vector, "array<double>")("id")
    )
    tree = join.build_search_index(points, 3, tie_order=["id"], cell_rows=30)
    assert tree.examples.count() == 50 and calls.value == 50


def test_search_inputs_batch_examples_and_omit_duplicate_query_vector(
    table, monkeypatch
):
    search_inputs = []
    original_distribute = join._KnnSearch._dealt

    def record_search_inputs(*args):
        search_inputs.append(original_distribute(*args))
        return search_inputs[-1]

    monkeypatch.setattr(join._KnnSearch, "_dealt", record_search_inputs)
    vectors = np.random.default_rng(3).integers(-20, 21, (12_000, 3)) / 2
    points = table("id bigint, vector array<double>", list(enumerate(vectors.tolist())))
    options = {"carry": ["id"], "tie_order": ["id"], "cell_rows": 8000}
    result_df = join.nearest_neighbours(
        points.filter("id < 60"), points, 9, "manhattan", **options
    )
    distances = [
        brute_force.compute_distances(vector, vectors, "manhattan")
        for vector in vectors[:60]
    ]
    assert {
        row.id: list(map(tuple, row.neighbours)) for row in result_df.collect()
    } == {
        query_id: sorted(zip(query_distances.tolist(), range(len(vectors))))[:9]
        for query_id, query_distances in enumerate(distances)
    }
    assert len(search_inputs) == 2
    for queries, examples, _ in search_inputs:
        assert (
            examples.count() < 50 and "vector" not in queries.select("_probe.*").columns
        )


def test_cell_assignment_matches_one_split_row_per_level(table):
    vectors = np.random.default_rng(4).integers(-8, 9, (3000, 3)) / 4
    points = table("id bigint, vector array<double>", list(enumerate(vectors.tolist())))
    tree = CellTree.grow(points, [], cell_rows=90)
    assert len(tree.forks) == len(tree.levels) > 1
    assert all(
        joins.get_max_group_size(splits_df, ["_parent"]) == 1
        for splits_df in tree.forks
    )
    leaf_bounds = tree.levels[-1].toPandas()
    low, high = (
        leaf_bounds[[f"_{bound}{i}" for i in range(3)]].to_numpy()
        for bound in ("low", "high")
    )
    in_bounds = ((low <= vectors[:, None]) & (vectors[:, None] <= high)).all(axis=2)
    assert (in_bounds.sum(axis=1) == 1).all()
    cell_by_id = dict(tree.at_home(points).select("id", CELL).collect())
    assert cell_by_id == dict(enumerate(leaf_bounds[CELL][in_bounds.argmax(axis=1)]))


def test_search_limits_arrow_batch_size(spark, table, monkeypatch):
    config_key = join._BATCH_BYTES[0]
    original_unpack = join.parcels.unpack_cells

    def unpack_with_size_check(batches, fields):
        for batch in batches:
            if batch["_contents"].nbytes > 200_000:
                raise ValueError("a whole cell came in one batch")
            yield from original_unpack([batch], fields)

    monkeypatch.setattr(join, "_BATCH_BYTES", (config_key, "50k"))
    monkeypatch.setattr(join.parcels, "unpack_cells", unpack_with_size_check)
    vectors = np.random.default_rng(5).normal(size=(20_000, 3))
    points = table("id bigint, vector array<double>", list(enumerate(vectors.tolist())))
    result_df = join.nearest_neighbours(
        points.filter("id < 60"),
        points,
        3,
        "manhattan",
        tie_order=["id"],
        cell_rows=15_000,
    )
    assert (
        result_df.filter("size(neighbours) = 3 AND neighbours[0].distance = 0").count()
        == 60
    )
    assert spark.conf.get(config_key, None) != "50k"
