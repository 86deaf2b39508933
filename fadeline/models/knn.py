"""k-nearest-neighbour (k-NN) regression: predict a cycle's RUL from the most similar cycles."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, posexplode

from fadeline.errors import BadInputError
from fadeline.functions.weighting import WEIGHTS, weighted_mean_vote, vote_columns
from fadeline.models.base import LifeModel
from fadeline.neighbours.cells import CellTree
from fadeline.neighbours.join import METRICS, build_search_index, nearest_neighbours
from fadeline.operators.scaling import Scaler, drop_array_element
from fadeline.schema import FEATURES, CYCLE_KEY, LABEL


@dataclass(frozen=True)
class Hyperparameters:
    """The number of neighbours, weighting scheme and distance metric of a k-NN model."""

    k: int
    weights: str
    metric: str

    def __post_init__(self):
        if self.k < 1 or self.weights not in WEIGHTS or self.metric not in METRICS:
            raise BadInputError(
                f"{self} needs k >= 1, weights in {WEIGHTS}, metric in {METRICS}"
            )


STANDARD_PARAMS = Hyperparameters(k=3, weights="distance", metric="manhattan")
UNTUNED_PARAMS = Hyperparameters(k=5, weights="uniform", metric="euclidean")


@dataclass(frozen=True)
class NeighbourModel(LifeModel):
    """A k-NN regressor whose ``examples`` hold each training row's key, label and scaled vector.

    When fitted with ``by``, it acts as one independent model per group and predicts each row from
    its own group. This lets a single join handle all folds or uploads.
    """

    settings: Hyperparameters
    examples: DataFrame
    arranged: DataFrame | CellTree | None = None
    cv_rmse: float | None = None

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        settings: Hyperparameters = STANDARD_PARAMS,
        features: Sequence[str] = FEATURES,
        by: Sequence[str] = (),
    ) -> "NeighbourModel":
        """Fit on ``train``, which should be materialised because every prediction re-reads it."""
        return cls.scaled_by(Scaler.fit(train, features, by), train, settings)

    @classmethod
    def scaled_by(
        cls, scaler: Scaler, train: DataFrame, settings: Hyperparameters
    ) -> "NeighbourModel":
        """Like ``fit``, but reuse a scaler that is already fitted on ``train``."""
        return cls(
            scaler,
            settings,
            scaler.vectors(train).select(*scaler.by, *CYCLE_KEY, LABEL, "vector"),
        )

    def ready_to_serve(self) -> "NeighbourModel":
        """Return a copy with a prebuilt search index, to avoid repartitioning for each prediction."""
        return replace(
            self,
            arranged=build_search_index(self.examples, self.settings.k, self.scaler.by),
        )

    def without(self, feature: str) -> "NeighbourModel":
        """Return a model equivalent to refitting without ``feature``."""
        reduced_vector = drop_array_element(
            "vector", self.scaler.features.index(feature)
        )
        examples = self.examples.withColumn("vector", reduced_vector)
        return NeighbourModel(self.scaler.without(feature), self.settings, examples)

    def neighbours(
        self,
        cycles: DataFrame,
        keep: Sequence[str],
        carry: Sequence[str],
        **search: Any,
    ) -> DataFrame:
        """Return the group columns, the ``keep`` columns and the ``neighbours`` of each cycle.

        ``search`` options are forwarded to ``nearest_neighbours`` and may override k and metric.
        """
        by = self.scaler.by
        queries = self.scaler.vectors(cycles).select(
            *dict.fromkeys([*by, *keep]), "vector"
        )
        search = {"k": self.settings.k, "metric": self.settings.metric, **search}
        can_use_index = (
            search.keys() <= {"k", "metric", "summary"}
            and search["k"] <= self.settings.k
        )
        examples = (
            self.arranged
            if can_use_index and self.arranged is not None
            else self.examples
        )
        return nearest_neighbours(queries, examples, carry=carry, by=by, **search)

    def neighbour_pairs(self, cycles: DataFrame, **search: Any) -> DataFrame:
        """Return one row per cycle and neighbour, with the neighbour's rank, key and distance."""
        neighbours = self.neighbours(cycles, CYCLE_KEY, CYCLE_KEY, **search)
        pairs = neighbours.select(
            *CYCLE_KEY, posexplode("neighbours").alias("index", "neighbour")
        )
        return pairs.selectExpr(
            *CYCLE_KEY,
            "index + 1L AS neighbour_rank",
            *[f"neighbour.{name} AS neighbour_{name}" for name in CYCLE_KEY],
            "neighbour.distance",
        )

    def predict(
        self, cycles: DataFrame, keep: Sequence[str] = CYCLE_KEY, **search: Any
    ) -> DataFrame:
        """Predict RUL and add ``nearest_distance``, which is large if no training row is similar."""
        neighbours = self.neighbours(cycles, keep, [LABEL], **search)
        return neighbours.withColumns(vote_columns(self.settings.weights)).select(
            *neighbours.columns[:-1],
            weighted_mean_vote().alias("predicted_rul"),
            expr("get(neighbours, 0).distance").alias("nearest_distance"),
        )

    def evaluate(
        self, cycles: DataFrame, keep: Sequence[str] = (), **search: Any
    ) -> DataFrame:
        """Return actual and predicted RUL per cycle, retaining the group and ``keep`` columns."""
        predictions = self.predict(cycles, [*keep, *CYCLE_KEY, LABEL], **search)
        return predictions.withColumnRenamed(LABEL, "actual_rul").drop(
            "nearest_distance"
        )

    def _write(self, folder: str) -> dict[str, Any]:
        self.examples.write.parquet(f"{folder}/examples")
        return asdict(self.settings) | {"cv_rmse": self.cv_rmse}

    @classmethod
    def _read(
        cls, scaler: Scaler, folder: str, parameters: dict[str, Any]
    ) -> "NeighbourModel":
        examples = scaler.packed.sparkSession.read.parquet(f"{folder}/examples")
        cv_rmse = parameters.pop("cv_rmse", None)
        return cls(scaler, Hyperparameters(**parameters), examples, cv_rmse=cv_rmse)
