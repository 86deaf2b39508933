import numpy as np
import pytest

from fadeline.errors import BadInputError, MissingInputError
from fadeline.models.knn import NeighbourModel
from fadeline.models.linear import RidgeModel, SupportVectorModel
from fadeline.models.trees import BoostedTreesModel, ForestModel
from fadeline.queries import regressors, stages_sql
from fadeline.queries.common import load_lab_split
from fadeline.schema import FEATURES, LABEL
from fadeline.sources.versions import load_table
from tests import brute_force
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


@pytest.fixture(scope="module")
def split(spark, lab):
    return load_lab_split(spark, lab)


def test_ridge_regression_matches_closed_form_solution(spark, lab, split, tmp_path):
    train = split.train.toPandas()
    test = split.test.toPandas()
    x = brute_force.standardise(train, train)
    y = train[LABEL].to_numpy()
    weights = np.linalg.solve(x.T @ x + np.eye(len(FEATURES)), x.T @ y)
    expected = np.maximum(y.mean() + brute_force.standardise(train, test) @ weights, 0)
    actual = regressors.linear_rul(spark, lab, output=str(tmp_path))
    assert_same_rows(
        actual, zip(test.battery_id, test.cycle_number, test[LABEL], expected.tolist())
    )
    coefficients = [("intercept", float(y.mean())), *zip(FEATURES, weights.tolist())]
    assert_same_rows(load_table(spark, f"{tmp_path}/coefficients"), coefficients)


@pytest.mark.parametrize(
    "query, kind",
    [
        (regressors.linear_rul, RidgeModel),
        (regressors.forest_rul, ForestModel),
        (regressors.boosted_trees_rul, BoostedTreesModel),
        (regressors.support_vector_rul, SupportVectorModel),
    ],
)
def test_loaded_or_refitted_model_reproduces_predictions(
    spark, lab, split, tmp_path, query, kind
):
    predictions = collect_sorted_rows(query(spark, lab, output=str(tmp_path)))
    assert len(predictions) == split.test_rows
    assert all(0 <= row[-1] < np.inf for row in predictions)
    assert (
        collect_sorted_rows(kind.load(spark, f"{tmp_path}/model").evaluate(split.test))
        == predictions
    )
    assert_same_rows(
        kind.fit(split.train.repartition(3)).evaluate(split.test), predictions, 1e-6
    )


def test_neighbour_model_save_and_load_preserves_predictions(spark, split, tmp_path):
    path = str(tmp_path)
    with pytest.raises(MissingInputError, match="no model"):
        NeighbourModel.load(spark, path)
    model = NeighbourModel.fit(split.train)
    model.save(path)
    loaded = NeighbourModel.load(spark, path)
    assert collect_sorted_rows(loaded.predict(split.rows)) == collect_sorted_rows(
        model.predict(split.rows)
    )
    with pytest.raises(BadInputError, match="holds a NeighbourModel"):
        RidgeModel.load(spark, path)


def test_models_beat_mean_baseline_on_test_set(spark, samples, tmp_path):
    sample_path = str(samples / "sf0.01")
    ranking = regressors.regressor_comparison(
        spark, sample_path, output=str(tmp_path)
    ).collect()
    rmse_by_model = {row.model_name: row.rmse for row in ranking}
    for name, max_ratio in {
        "forest": 0.55,
        "boosted_trees": 0.5,
        "support_vector": 0.75,
    }.items():
        assert rmse_by_model[name] <= max_ratio * rmse_by_model["mean"]
    (tuned_metrics,) = run_sql(stages_sql.TEST_METRICS, sample_path).to_pylist()
    assert rmse_by_model["knn"] == pytest.approx(tuned_metrics["rmse"])
    sorted_by_rmse = sorted(ranking, key=lambda row: row.rmse)
    assert [row.rmse_rank for row in sorted_by_rmse] == [1, 2, 3, 4, 5, 6]
    predictions_by_model = (
        load_table(spark, f"{tmp_path}/predictions").toPandas().groupby("model_name")
    )
    recomputed = {
        name: brute_force.rmse(pdf.actual_rul, pdf.predicted_rul)
        for name, pdf in predictions_by_model
    }
    assert recomputed == pytest.approx(rmse_by_model)
