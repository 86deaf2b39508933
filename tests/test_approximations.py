"""Test that approximate results stay within their documented error bounds."""

import numpy as np
import pytest

from fadeline.models import regimes, tuning
from fadeline.neighbours.join import CELL_ROWS
from fadeline.operators.splitting import Split
from fadeline.queries import exploration, inspection, modelling, modelling_sql
from fadeline.queries.common import load_lab_cycles, load_lab_readings, load_lab_split
from fadeline.schema import FEATURES, CYCLE_KEY
from fadeline.sources.versions import load_table
from tests import brute_force
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


@pytest.fixture
def sample(samples):
    return str(samples / "sf0.01")


def is_within_rank_tolerance(values, estimate: float, share: float) -> bool:
    n = len(values)
    within_upper_bound = (values < estimate).sum() <= (share + 0.001) * n + 1
    return within_upper_bound and (values <= estimate).sum() >= (share - 0.001) * n - 1


def test_approximate_profile_is_within_error_bounds(spark, sample):
    readings = load_lab_readings(spark, sample).toPandas()
    profile = inspection.approx_reading_profile(spark, sample).collect()
    assert [row.column_name for row in profile] == list(readings.columns)
    for row in profile:
        values = readings[row.column_name].dropna()
        assert row.present_count == len(values)
        assert row.distinct_estimate == pytest.approx(values.nunique(), rel=0.05, abs=2)
        for estimate, quantile in zip((row.q25, row.q50, row.q75), (0.25, 0.5, 0.75)):
            assert (
                estimate is None
                if values.dtype == object
                else is_within_rank_tolerance(values, estimate, quantile)
            )


def test_statistics_with_approximate_medians(spark, sample):
    train = load_lab_split(spark, sample).train.toPandas()
    statistics = modelling.approx_feature_statistics(spark, sample).collect()
    assert {row.feature for row in statistics} == set(FEATURES)
    for row in statistics:
        values = train[row.feature].dropna()
        imputed = train[row.feature].fillna(row.median_value)
        assert row.median_value in values.values and is_within_rank_tolerance(
            values, row.median_value, 0.5
        )
        expected = (len(values), imputed.mean(), imputed.std(ddof=0))
        assert (row.present_count, row.mean_value, row.scale_value) == pytest.approx(
            expected
        )


@pytest.mark.parametrize("cell_rows", [CELL_ROWS, 80])
def test_approximate_knn_join_has_high_recall(spark, sample, cell_rows):
    exact = run_sql(modelling_sql.EUCLIDEAN_NEIGHBOURS, sample).to_pandas()
    approx = modelling.approx_knn_join(spark, sample, cell_rows=cell_rows).toPandas()
    join_keys = [*CYCLE_KEY, "neighbour_battery_id", "neighbour_cycle_number"]
    assert len(approx.drop_duplicates(join_keys)) == len(approx) == len(exact)
    matched = approx.merge(exact, on=join_keys)
    assert len(matched) >= 0.9 * len(exact)
    assert np.allclose(matched.distance_x, matched.distance_y, rtol=0, atol=1e-9)


@pytest.mark.parametrize("cell_rows", [CELL_ROWS, 80])
def test_approximate_predictions_are_within_error_bounds(spark, sample, cell_rows):
    exact = run_sql(modelling_sql.WEIGHTED_PREDICTIONS, sample).to_pandas()
    approx = modelling.approx_knn_predictions(
        spark, sample, cell_rows=cell_rows
    ).toPandas()
    matched = exact.merge(
        approx, on=[*CYCLE_KEY, "actual_rul"], suffixes=("", "_approx")
    )
    assert len(matched) == len(approx) == len(exact)
    assert (
        (matched.predicted_rul - matched.predicted_rul_approx).abs() <= 0.001
    ).mean() >= 0.8
    max_rmse = 1.1 * brute_force.rmse(matched.actual_rul, matched.predicted_rul) + 1
    assert (
        brute_force.rmse(matched.actual_rul, matched.predicted_rul_approx) <= max_rmse
    )


def test_racing_search_is_near_optimal_and_reports_exact_cv_score(spark, sample):
    fold_scores = run_sql(modelling_sql.FOLD_SCORES, sample).to_pandas()
    cv_scores = fold_scores.groupby(["k", "weights", "metric"]).rmse.mean()
    selected = modelling.approx_parameter_search(spark, sample).first()
    assert selected.cv_rmse == pytest.approx(
        cv_scores[selected.k, selected.weights, selected.metric]
    )
    assert selected.cv_rmse <= 1.1 * cv_scores.min() and selected.candidate_count == 32


def test_racing_search_is_robust_to_unrepresentative_first_fold(table):
    rows = [(float(x), 0, x % 5 + 1) for x in range(1000)]
    # Duplicate points with a high label favour distance weighting; one row in fold 1 penalises it.
    duplicates = zip([100.5, 300.5, 500.5, 700.5], [(2, 3), (3, 4), (4, 5), (5, 2)])
    rows += [(x, 800, fold) for x, folds in duplicates for fold in folds] + [
        (100.501, 0, 1)
    ]
    rows_with_ids = [(str(i), *row) for i, row in enumerate(rows)]
    cycles_df = table(
        "battery_id string, capacity_ah double, rul_cycles bigint, fold int",
        rows_with_ids,
    )
    constant_features = [f"0L AS {name}" for name in FEATURES if name != "capacity_ah"]
    split = Split.given(cycles_df.selectExpr("*", *constant_features))
    assert (
        tuning.run_racing_search(split).cv_rmse
        <= 1.1 * tuning.run_grid_search(split).cv_rmse
    )


def test_fade_curve_fit_is_as_accurate_as_fine_grid_search(spark, lab):
    points = load_lab_cycles(spark, lab).toPandas().dropna(subset="soh_percent")
    histories = {
        battery_id: rows
        for battery_id, rows in points.groupby("battery_id")
        if len(rows) >= 4
    }
    fits = exploration.fade_curve_fit(spark, lab).collect()
    assert sorted(fit.battery_id for fit in fits) == sorted(histories)
    for fit in fits:
        history = histories[fit.battery_id]
        cycle = history.cycle_number.to_numpy()
        loss = 100 - history.soh_percent.to_numpy()
        age = (cycle - cycle.min()) / np.ptp(cycle)
        basis = age ** np.geomspace(0.25, 4, 20_001)[:, None]
        curves = basis * (basis @ loss / (basis * basis).sum(axis=1))[:, None]
        best_grid_rmse = np.sqrt(((curves - loss) ** 2).mean(axis=1)).min()
        fit_rmse = brute_force.rmse(loss, fit.loss_percent * age**fit.exponent)
        assert fit.point_count == len(age) and 0.25 <= fit.exponent <= 4
        assert (
            fit.fit_rmse == pytest.approx(fit_rmse)
            and fit_rmse <= 1.001 * best_grid_rmse + 1e-9
        )


def test_regime_clustering_converges_and_is_deterministic(spark, lab, tmp_path):
    assignments_df = exploration.cycle_regimes(spark, lab, output=str(tmp_path))
    cycles_df = load_lab_cycles(spark, lab)
    rows = cycles_df.toPandas().merge(
        assignments_df.toPandas(), on=list(CYCLE_KEY), how="outer"
    )
    points = brute_force.standardise(rows, rows)
    assert set(rows.regime) == set(range(1, 9))
    centroids = np.array(
        [points[rows.regime == regime].mean(axis=0) for regime in range(1, 9)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert np.allclose(
        rows.centre_distance, distances[np.arange(len(rows)), rows.regime - 1]
    )
    assert (distances.argmin(axis=1) + 1 == rows.regime).mean() >= 0.99
    stored = np.array(collect_sorted_rows(load_table(spark, f"{tmp_path}/centres")))
    assert np.allclose(stored[:, 2:], centroids) and stored[:, 1].sum() == len(rows)
    assert_same_rows(
        regimes.find_regimes(cycles_df.repartition(3)).assignments, assignments_df
    )


def test_empty_clusters_are_reseeded_while_distinct_points_remain(table):
    points_df = table(
        "vector array<double>", [([0.1],)] * 50 + [([0.7],)] * 3 + [([9.0],)]
    )
    _, centroids, sizes = regimes.run_kmeans_to_convergence(
        points_df, [(0.0,), (100.0,)], count=8
    )
    assert (centroids, sizes) == ([(0.1,), (0.7,), (9.0,)], [50, 3, 1])
