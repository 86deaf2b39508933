"""Apply models trained on lab data to batteries that are still in service."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    expr,
    isnull,
    posexplode,
    stddev_pop,
)

from fadeline.functions.weighting import vote_columns, weight_share
from fadeline.models.knn import NeighbourModel
from fadeline.models.tuning import fit_fold_models
from fadeline.operators.cycles import build_labelled_cycles
from fadeline.operators.reshape import unpivot_columns
from fadeline.operators.scaling import Scaler
from fadeline.operators.splitting import assign_battery_folds
from fadeline.schema import IN_SERVICE_FEATURES, CYCLE_KEY, LABEL
from fadeline.workspace import materialise


def fit_service_model(labelled_cycles: DataFrame) -> NeighbourModel:
    """Fit the standard model, excluding features that require a battery's complete history.

    Only batteries with ``reached_eol`` are used for training. The others are censored: their
    labels only count down to the last recorded cycle.
    """
    train = materialise(labelled_cycles.filter("reached_eol"))
    return NeighbourModel.fit(train, features=IN_SERVICE_FEATURES)


def score_cycles(readings: DataFrame, model_path: str) -> DataFrame:
    """Return the saved model's prediction and nearest-neighbour distance for each cycle."""
    model = NeighbourModel.load(readings.sparkSession, model_path)
    return model.predict(materialise(build_labelled_cycles(readings)))


def life_estimates(model: NeighbourModel, latest_cycles: DataFrame) -> DataFrame:
    """Predict each battery's RUL at its latest cycle, and the implied end-of-life cycle."""
    return model.predict(
        materialise(latest_cycles), [*CYCLE_KEY, "soh_percent"]
    ).selectExpr(
        "battery_id",
        "cycle_number AS latest_cycle",
        "soh_percent",
        "predicted_rul",
        "cycle_number + predicted_rul AS predicted_eol_cycle",
    )


def estimate_evidence(model: NeighbourModel, latest_cycles: DataFrame) -> DataFrame:
    """Return one row per battery and neighbouring lab cycle, with its weight in the estimate."""
    neighbours = model.neighbours(
        materialise(latest_cycles), ["battery_id"], [*CYCLE_KEY, LABEL]
    )
    return (
        neighbours.withColumns(vote_columns(model.settings.weights))
        .select("*", posexplode("neighbours").alias("index", "neighbour"))
        .select(
            "battery_id",
            expr("index + 1L").alias("neighbour_rank"),
            *[
                col(f"neighbour.{name}").alias(f"neighbour_{name}")
                for name in (*CYCLE_KEY, LABEL)
            ],
            "neighbour.distance",
            weight_share("index").alias("weight_share"),
        )
    )


def backtest(labelled_cycles: DataFrame) -> DataFrame:
    """Backtest the service model on every cycle of the batteries that reached end of life.

    Each battery is predicted only from batteries in other folds, to simulate an unseen battery.
    """
    split = assign_battery_folds(labelled_cycles.filter("reached_eol"))
    return fit_fold_models(
        split.train, split.folds, features=IN_SERVICE_FEATURES
    ).evaluate(split.train)


def feature_drift(scaler: Scaler, cycles: DataFrame) -> DataFrame:
    """Compute each feature's null rate and its standardised mean and standard deviation."""
    # One row per feature, so this is small enough to broadcast.
    statistics = scaler.statistics()
    imputed = coalesce("value", "median_value")
    standardised = (imputed - col("mean_value")) / col("scale_value")
    drift = (
        unpivot_columns(cycles, scaler.features, "feature")
        .join(broadcast(statistics), "feature")
        .groupBy("feature")
        .agg(
            avg(isnull("value").cast("double")).alias("missing_share"),
            avg(standardised).alias("mean_shift"),
            stddev_pop(standardised).alias("spread_ratio"),
        )
    )
    return statistics.select("feature").join(drift, "feature", "left")
