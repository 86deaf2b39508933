"""Batched bounding-box checks find the same query-cell pairs as a row-level join."""

import numpy as np

from fadeline.neighbours.cells import CELL, CellTree, stored_at_root
from fadeline.operators import joins
from tests.support import executed_plans, collect_sorted_rows


def test_small_tree_checks_bounding_boxes_without_join(spark, table, monkeypatch):
    vectors = np.random.default_rng(1).normal(size=(1200, 3))
    points = table("id bigint, vector array<double>", list(enumerate(vectors.tolist())))
    points = points.selectExpr("*", "nullif(id % 4, 3) AS site")
    tree = CellTree.grow(
        points.filter("site < 2 AND id >= 200"), ["site"], cell_rows=80
    )
    queries = tree.at_home(points.filter("id < 200")).selectExpr(
        "*",
        f"{CELL} AS _home",
        "int(id div 4 % 2 + 1) AS _power",
        "int(id div 8 % 4 - 1) AS _ignored",
        "if(id % 7 = 6, double('infinity'), id % 7 / 5) AS _reach",
    )
    queries = stored_at_root(queries)
    with executed_plans(spark) as plans:
        query_cell_pairs = collect_sorted_rows(tree.within_reach(queries, stretch=1.5))
    assert plans and not any("Join" in plan for plan in plans)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    assert len(query_cell_pairs) > 100 and query_cell_pairs == collect_sorted_rows(
        tree.within_reach(queries, stretch=1.5)
    )
