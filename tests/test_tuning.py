from dataclasses import astuple
from unittest import mock

import pytest
from pyspark.sql.functions import expr, xxhash64

from fadeline.errors import BadInputError, InsufficientRowsError
from fadeline.models import feature_selection, knn, tuning
from fadeline.models.knn import Hyperparameters
from fadeline.neighbours import join
from fadeline.neighbours.cells import CellTree
from fadeline.operators.splitting import Split, split_cycles
from fadeline.queries import modelling
from fadeline.queries.common import load_lab_cycles
from fadeline.schema import FEATURES, CYCLE_KEY, LABEL
from fadeline.workspace import materialise
from tests import brute_force
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def cycles(spark, lab):
    return materialise(load_lab_cycles(spark, lab))


def get_fold_sizes(split: Split) -> list[int]:
    return [
        size for _, size in collect_sorted_rows(split.train.groupBy("fold").count())
    ]


@pytest.mark.parametrize(
    "count, test_rows, folds",
    [(23, 5, [4, 4, 4, 3, 3]), (15, 3, [3, 3, 2, 2, 2]), (3, 1, [1, 1])],
)
def test_split_sizes(cycles, count, test_rows, folds):
    split = split_cycles(cycles.orderBy(*CYCLE_KEY).limit(count))
    assert (split.test.count(), split.test_rows, get_fold_sizes(split)) == (
        test_rows,
        test_rows,
        folds,
    )


def test_split_depends_on_parameters_not_partitioning(cycles):
    keys = materialise(cycles.select(*CYCLE_KEY).orderBy(*CYCLE_KEY).limit(100))
    split = split_cycles(keys, seed=7, test_share=0.07, folds=3)
    assert get_fold_sizes(split) == [31, 31, 31]
    assert collect_sorted_rows(split.rows) == collect_sorted_rows(
        split_cycles(keys.repartition(5), 7, 0.07, 3).rows
    )
    assert collect_sorted_rows(split.rows) != collect_sorted_rows(
        split_cycles(keys, 8, 0.07, 3).rows
    )


def test_shared_search_matches_fitting_each_candidate_and_fold(cycles):
    split = split_cycles(cycles.orderBy(xxhash64(*CYCLE_KEY)).limit(23))
    grid = tuning.build_feasible_grid(split.train_rows)
    folds_pdf = split.train.toPandas()
    expected = []
    for candidate_id, params in grid.items():
        for fold in split.folds:
            train = folds_pdf[folds_pdf.fold != fold]
            held_out = folds_pdf[folds_pdf.fold == fold]
            predicted = brute_force.predict(train, held_out, *astuple(params))
            rmse = brute_force.rmse(held_out[LABEL], predicted)
            if params.k > len(train):
                rmse = None
            expected.append((candidate_id, fold, *astuple(params), len(held_out), rmse))
    scores = materialise(tuning.compute_fold_scores(split.train, split.folds, grid))
    assert_same_rows(scores, expected)
    unscored_df = tuning.rank_candidates(scores).filter("cv_rmse IS NULL")
    assert (
        len(grid) == 24
        and collect_sorted_rows(unscored_df.select("k", "cv_rank")) == [(15, 21)] * 4
    )


def test_scores_within_tolerance_tie_and_first_candidate_is_selected(table):
    errors = [(1, 5.0), (2, 2.0 + 5e-10), (3, 2.0), (4, None), (5, 2.1)]
    scores = table("candidate_id int, rmse double", errors)
    scores = scores.selectExpr(
        "*", "3 AS k", "'uniform' AS weights", "'euclidean' AS metric"
    )
    ranks = tuning.rank_candidates(scores).select("candidate_id", "cv_rank")
    assert collect_sorted_rows(ranks) == [(1, 4), (2, 1), (3, 1), (4, 5), (5, 3)]
    assert tuning.select_best_candidates(scores).first().candidate_id == 2


@pytest.mark.parametrize("late_k, searches", [(3, 2), (5, 3)])
def test_racing_search_minimises_recomputation_when_best_candidate_changes(
    cycles, table, monkeypatch, late_k, searches
):
    initial_best = Hyperparameters(3, "distance", "manhattan")
    final_best = Hyperparameters(late_k, "uniform", "manhattan")
    # Synthetic per-fold RMSE: the best candidate on the first three folds is outperformed on the rest.
    fold_errors = {initial_best: [10.0, 10.0, 10.0, 30.0, 30.0], final_best: [16.0] * 5}
    schema = "candidate_id long, fold long, k long, weights string, metric string, rmse double"

    def fake_score_grid(grid, models, held_out):
        tuning.find_grid_neighbours(grid, models, held_out)
        rows = [
            (
                candidate_id,
                fold,
                *astuple(params),
                fold_errors.get(params, [99.0] * 5)[fold - 1],
            )
            for (fold,) in held_out.select("fold").distinct().collect()
            for candidate_id, params in grid.items()
        ]
        return table(schema, rows)

    mock_grow, mock_search = mock.Mock(), mock.Mock()
    monkeypatch.setattr(join, "CELL_ROWS", 5)
    monkeypatch.setattr(CellTree, "grow", mock_grow)
    monkeypatch.setattr(knn, "nearest_neighbours", mock_search)
    monkeypatch.setattr(tuning, "score_grid", fake_score_grid)
    result = tuning.run_racing_search(split_cycles(cycles))
    assert (result.settings, result.cv_rmse, mock_grow.call_count) == (
        final_best,
        16.0,
        2,
    )
    assert [call.args[1] for call in mock_search.call_args_list] == [
        mock_grow.return_value
    ] * searches


def test_tuning_does_not_leak_test_data(cycles):
    split = split_cycles(cycles)
    perturbed_columns = {
        c: expr(f"if(fold IS NULL, {c} + 99, {c})") for c in (*FEATURES, LABEL)
    }
    model, result = tuning.fit_tuned_model(split)
    perturbed_model, perturbed_result = tuning.fit_tuned_model(
        Split.given(split.rows.withColumns(perturbed_columns))
    )
    assert perturbed_result.figures() == pytest.approx(result.figures())
    assert_same_rows(perturbed_model.scaler.statistics(), model.scaler.statistics())


def test_grid_search_requires_at_least_three_cycles(cycles):
    with pytest.raises(InsufficientRowsError, match="at least 3"):
        tuning.run_grid_search(split_cycles(cycles.orderBy(*CYCLE_KEY).limit(2)))


def test_hyperparameters_and_features_are_configurable(spark, lab, cycles):
    options = {
        "k": 7,
        "weights": "uniform",
        "features": ["soh_percent", "voltage_v_mean"],
    }
    predictions_df = modelling.knn_predict_weighted(
        spark, lab, metric="euclidean", **options
    )
    split = split_cycles(cycles)
    test_pdf = split.test.toPandas()
    expected = brute_force.predict(
        split.train.toPandas(), test_pdf, metric="euclidean", **options
    )
    assert_same_rows(
        predictions_df,
        zip(
            test_pdf.battery_id,
            test_pdf.cycle_number,
            test_pdf[LABEL],
            expected.tolist(),
        ),
    )
    with pytest.raises(BadInputError):
        Hyperparameters(3, "distance", "cosine")


def test_backward_elimination_matches_refitting_for_every_trial(cycles):
    split = split_cycles(cycles)
    folds_pdf = split.train.toPandas()
    train = folds_pdf[folds_pdf.fold != 1]
    held_out = folds_pdf[folds_pdf.fold == 1]

    def score(features):
        predicted = brute_force.predict(train, held_out, features=features)
        return brute_force.rmse(held_out[LABEL], predicted)

    remaining_features = list(FEATURES)
    expected = [(0, None, len(remaining_features), score(remaining_features))]
    while len(remaining_features) > 1:
        rmse, feature_to_drop = min(
            (round(score([f for f in remaining_features if f != n]), 10), n)
            for n in remaining_features
        )
        if rmse >= 0.99 * expected[-1][3]:
            break
        remaining_features.remove(feature_to_drop)
        expected.append((len(expected), feature_to_drop, len(remaining_features), rmse))
    assert len(expected) > 2
    assert_same_rows(feature_selection.backward_elimination(split), expected)
