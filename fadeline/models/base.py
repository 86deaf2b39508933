"""Base class for remaining useful life (RUL) models: feature scaling and persistence."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fadeline.errors import BadInputError
from fadeline.operators.scaling import Scaler
from fadeline.schema import CYCLE_KEY, LABEL
from fadeline.sources.versions import VersionedFolder


@dataclass(frozen=True)
class LifeModel(ABC):
    """A fitted RUL model. Inputs are preprocessed with the statistics of its training set."""

    scaler: Scaler

    @abstractmethod
    def predict(self, cycles: DataFrame, keep: Sequence[str] = CYCLE_KEY) -> DataFrame:
        """Return the ``keep`` columns and ``predicted_rul`` for each cycle."""

    def evaluate(self, cycles: DataFrame) -> DataFrame:
        """Return the key, ``actual_rul`` and ``predicted_rul`` for each labelled cycle."""
        predictions = self.predict(cycles, (*CYCLE_KEY, LABEL))
        return predictions.select(
            *CYCLE_KEY, col(LABEL).alias("actual_rul"), "predicted_rul"
        )

    def save(self, path: str) -> None:
        """Save a new version at ``path``. It is visible to ``load`` only once fully written."""
        folder = VersionedFolder(self.scaler.packed.sparkSession, path)
        inputs = {"features": self.scaler.features, "by": self.scaler.by}
        with folder.publish(kind=type(self).__name__, inputs=inputs) as version:
            self.scaler.statistics().write.parquet(f"{version.path}/scaling")
            version.notes["parameters"] = self._write(version.path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LifeModel":
        """Load the latest model saved at ``path``. Its predictions match the original exactly."""
        version = VersionedFolder(spark, path).require("model")
        if version.notes["kind"] != cls.__name__:
            raise BadInputError(
                f"{path} holds a {version.notes['kind']}, not a {cls.__name__}"
            )
        scaler = Scaler.of(
            spark.read.parquet(f"{version.path}/scaling"), **version.notes["inputs"]
        )
        return cls._read(scaler, version.path, version.notes["parameters"])

    @abstractmethod
    def _write(self, folder: str) -> dict[str, Any]:
        """Write large artifacts under ``folder`` and return the remaining parameters."""

    @classmethod
    @abstractmethod
    def _read(
        cls, scaler: Scaler, folder: str, parameters: dict[str, Any]
    ) -> "LifeModel":
        """Restore a model from the artifacts and parameters produced by ``_write``."""
