"""Tests that candidates are scored in batches and their errors match the weighting formulas."""

from dataclasses import astuple

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fadeline.functions.weighting import weighted_mean_vote, vote_columns
from fadeline.models import scoring, tuning
from fadeline.schema import LABEL, build_schema_ddl
from tests.support import assert_same_rows, get_physical_plan


def test_rows_are_not_exploded_per_candidate_after_search(table):
    rows = [("b", n, n / 7, 50 - n, n % 2 + 1) for n in range(50)]
    train = table(
        f"{build_schema_ddl('battery_id', 'cycle_number', 'x', LABEL)}, fold bigint",
        rows,
    )
    plan = get_physical_plan(
        tuning.compute_fold_scores(
            train, [1, 2], tuning.build_param_grid(), features=["x"]
        )
    )
    assert (
        "Generate" not in plan[: plan.index("InArrow")] and plan.count("InArrow") == 1
    )


def test_scoring_matches_prediction_for_zero_distances_short_lists_and_null_labels(
    table,
):
    rng = np.random.default_rng(1)
    labels = [None, *range(0, 90, 7)]

    def make_neighbours(size):
        distances = np.sort(rng.integers(0, 6, size) / 3).tolist()
        return [
            {"distance": distance, LABEL: rng.choice(labels)} for distance in distances
        ]

    neighbours_df = table(
        f"fold bigint, metric string, {LABEL} bigint, "
        f"neighbours array<struct<distance: double, {LABEL}: bigint>>",
        [
            (n % 2, "manhattan", rng.choice(labels), make_neighbours(n % 5))
            for n in range(200)
        ],
    )
    grid = {
        candidate_id: astuple(params)
        for candidate_id, params in tuning.build_param_grid([1, 3, 5]).items()
    }
    candidates_df = table(
        "number bigint, k bigint, weights string, metric string",
        [(n, *grid[n]) for n in grid],
    )
    squared_error = F.pow(
        col(LABEL) - when(F.size("neighbours") >= col("k"), weighted_mean_vote("k")), 2
    )
    expected = (
        neighbours_df.join(candidates_df, "metric")
        .withColumns(vote_columns(col("weights")))
        .groupBy("fold", *candidates_df.columns)
        .agg(count("*"), count(squared_error), F.sum(squared_error))
    )
    schema = to_arrow_schema(
        StructType.fromDDL(f"fold bigint, {scoring.ERROR_SUMS_SCHEMA}")
    )
    batches = neighbours_df.toArrow().combine_chunks().to_batches()
    (sums,) = scoring.error_sums(batches, schema, grid, ["fold"], LABEL)
    assert_same_rows([tuple(row.values()) for row in sums.to_pylist()], expected)
