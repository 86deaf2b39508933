"""Tree ensembles from MLlib as alternatives to the nearest-neighbour model."""

from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, ClassVar

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame

from fadeline.models.base import LifeModel
from fadeline.models.training import prepare_training
from fadeline.operators.scaling import Scaler
from fadeline.schema import FEATURES, CYCLE_KEY, LABEL, SEED


@dataclass(frozen=True)
class _TreeModel(LifeModel):
    """Base class for tree ensembles.

    Tree splits only compare values, so features are imputed but not scaled.
    """

    ensemble: Model
    _ensemble_type: ClassVar[type]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        features: Sequence[str] = FEATURES,
        seed: int = SEED,
        **params: Any,
    ) -> "_TreeModel":
        """Fit on ``train_df``; ``params`` override the MLlib estimator's parameters."""
        train_df, scaler = prepare_training(train_df, features)
        estimator = cls._estimator().setParams(labelCol=LABEL, seed=seed, **params)
        return cls(scaler, estimator.fit(_with_feature_vector(scaler, train_df)))

    def predict(
        self, cycles_df: DataFrame, keep: Sequence[str] = CYCLE_KEY
    ) -> DataFrame:
        predictions_df = self.ensemble.transform(
            _with_feature_vector(self.scaler, cycles_df)
        )
        return predictions_df.selectExpr(
            *keep, "greatest(prediction, 0d) AS predicted_rul"
        )

    @staticmethod
    @abstractmethod
    def _estimator() -> Estimator:
        """Return the estimator with this model's default hyperparameters."""

    def _write(self, folder: str) -> dict[str, Any]:
        self.ensemble.save(f"{folder}/ensemble")
        return {}

    @classmethod
    def _read(
        cls, scaler: Scaler, folder: str, parameters: dict[str, Any]
    ) -> "_TreeModel":
        return cls(scaler, cls._ensemble_type.load(f"{folder}/ensemble"))


class ForestModel(_TreeModel):
    """A random forest regressor."""

    _ensemble_type = RandomForestRegressionModel

    @staticmethod
    def _estimator() -> Estimator:
        return RandomForestRegressor(
            numTrees=20, maxDepth=10, featureSubsetStrategy="0.5"
        )


class BoostedTreesModel(_TreeModel):
    """A gradient-boosted trees regressor.

    Each level of each tree needs a pass over the data, so the defaults use few iterations and a
    high learning rate.
    """

    _ensemble_type = GBTRegressionModel

    @staticmethod
    def _estimator() -> Estimator:
        return GBTRegressor(maxIter=12, maxDepth=5, stepSize=0.5)


def _with_feature_vector(scaler: Scaler, cycles_df: DataFrame) -> DataFrame:
    return scaler.filled_vectors(cycles_df).withColumn(
        "features", array_to_vector("vector")
    )
