"""Feature ablation and backward elimination for the k-NN model.

Each feature is imputed and scaled independently. Dropping one is therefore equivalent to ignoring
its dimension in the distance, so all ablations share one neighbour search.
"""

from pyspark.sql import DataFrame

from fadeline.functions import accuracy
from fadeline.models.knn import STANDARD_PARAMS, NeighbourModel, Hyperparameters
from fadeline.neighbours.block import ABLATED_AXIS
from fadeline.operators.reshape import create_small_df
from fadeline.operators.splitting import Split
from fadeline.schema import FEATURES

# A feature is dropped only if that reduces the error below this fraction of the previous error.
_MAX_ERROR_RATIO = 0.99

_ErrorsByFeature = dict[str | None, float | None]


def ablation(split: Split, params: Hyperparameters = STANDARD_PARAMS) -> DataFrame:
    """Return the test RMSE without each feature, alongside the RMSE with all features."""
    errors = _ablation_errors(NeighbourModel.fit(split.train, params), split.test)
    rows = [(feature, errors[feature], errors[None]) for feature in FEATURES]
    schema = "feature string, rmse_without double, rmse_with_all double"
    return create_small_df(split.rows.sparkSession, rows, schema)


def backward_elimination(
    split: Split, params: Hyperparameters = STANDARD_PARAMS
) -> DataFrame:
    """Greedily drop the feature whose removal lowers RMSE most, until the gain is too small.

    Feature sets are validated on the first fold with a model trained on the other folds. The
    result has one row for the full feature set and one per removal.
    """
    validation = split.train.filter("fold = 1")
    train = split.train.filter("fold != 1")
    model = NeighbourModel.fit(train, params)
    errors = _ablation_errors(model, validation)
    rounds = [(0, None, len(FEATURES), errors[None])]
    while (removed_feature := _select_feature_to_drop(errors)) is not None:
        model = model.without(removed_feature)
        rounds.append(
            (
                len(rounds),
                removed_feature,
                len(model.scaler.features),
                errors[removed_feature],
            )
        )
        if len(model.scaler.features) == 1:
            break
        errors = _ablation_errors(model, validation)
    schema = "round_number bigint, removed_feature string, features_left bigint, validation_rmse double"
    return create_small_df(split.rows.sparkSession, rounds, schema)


def _ablation_errors(model: NeighbourModel, cycles: DataFrame) -> _ErrorsByFeature:
    """Map each ablated feature to its RMSE on ``cycles``, and None to the all-features RMSE."""
    features = model.scaler.features
    predictions = model.evaluate(cycles, ablate=True)
    rmse_by_axis = dict(
        predictions.groupBy(ABLATED_AXIS).agg(accuracy.rmse()).collect()
    )
    return {
        name: rmse_by_axis.get(axis)
        for axis, name in enumerate([None, *features], start=-1)
    }


def _select_feature_to_drop(errors: _ErrorsByFeature) -> str | None:
    if errors[None] is None:
        return None
    ablated_errors = {name: error for name, error in errors.items() if name is not None}
    min_error = min(ablated_errors.values())
    candidate = min(
        name
        for name, error in ablated_errors.items()
        if error <= min_error + accuracy.TOLERANCE
    )
    return (
        candidate
        if ablated_errors[candidate] < _MAX_ERROR_RATIO * errors[None]
        else None
    )
