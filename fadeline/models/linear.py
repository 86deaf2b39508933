"""Models that are linear in their coefficients: ridge and support vector regression (SVR).

Both are fitted by weighted least squares. Each task reduces its partition to normal equations
whose size depends only on the number of coefficients. Spark sums these, and the driver solves the
resulting small system.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, stddev_pop

from fadeline.errors import ConvergenceError
from fadeline.models import basis as task_code
from fadeline.models.base import LifeModel
from fadeline.models.basis import Basis, Weighting, partial_sums
from fadeline.models.training import prepare_training
from fadeline.operators.reshape import create_small_df
from fadeline.operators.scaling import Scaler
from fadeline.schema import FEATURES, CYCLE_KEY, LABEL, SEED
from fadeline.shipping import register_pickle_by_value

register_pickle_by_value(task_code)

_MAX_PASSES = 500
# The SVR fit stops when a pass reduces the objective by less than this fraction.
_CONVERGENCE_TOLERANCE = 0.01
# Caps the weight of rows on the edge of the epsilon tube. In standard deviations of the label.
_MIN_EDGE_DISTANCE = 1e-3


@dataclass(frozen=True)
class RidgeModel(LifeModel):
    """Ridge regression with an intercept and one coefficient per standardised feature, in cycles."""

    intercept: float
    coefficients: tuple[float, ...]

    @classmethod
    def fit(
        cls, train: DataFrame, features: Sequence[str] = FEATURES, penalty: float = 1.0
    ) -> "RidgeModel":
        """Minimise the sum of squared errors plus ``penalty`` times the squared coefficients."""
        train, scaler = prepare_training(train, features)
        linear_basis = Basis(np.empty((len(features), 0)), np.empty(0))
        examples = _training_rows(scaler, train)
        solution, _ = _solve_weighted_ridge(
            examples, linear_basis, lambda x, y: (np.ones(len(y)), y, 0.0), penalty
        )
        return cls(scaler, float(solution[0]), tuple(solution[1:].tolist()))

    def predict(self, cycles: DataFrame, keep: Sequence[str] = CYCLE_KEY) -> DataFrame:
        terms = [
            f"{weight!r}d * vector[{i}]" for i, weight in enumerate(self.coefficients)
        ]
        linear_expr = " + ".join([f"{self.intercept!r}d", *terms])
        prediction = f"greatest({linear_expr}, 0d) AS predicted_rul"
        return self.scaler.vectors(cycles).selectExpr(*keep, prediction)

    def terms(self) -> DataFrame:
        """Return one row per ``term``: the intercept, then coefficients in cycles per std. dev."""
        rows = [
            ("intercept", self.intercept),
            *zip(self.scaler.features, self.coefficients),
        ]
        return create_small_df(
            self.scaler.packed.sparkSession, rows, "term string, coefficient double"
        )

    def _write(self, folder: str) -> dict[str, Any]:
        return {"intercept": self.intercept, "coefficients": self.coefficients}

    @classmethod
    def _read(
        cls, scaler: Scaler, folder: str, parameters: dict[str, Any]
    ) -> "RidgeModel":
        return cls(scaler, parameters["intercept"], tuple(parameters["coefficients"]))


@dataclass(frozen=True)
class SupportVectorModel(LifeModel):
    """Support vector regression with the sum of a linear and a Gaussian (RBF) kernel.

    The Gaussian kernel is approximated with random Fourier features (Rahimi and Recht, "Random
    Features for Large-Scale Kernel Machines", 2007), so the cost is linear in the number of rows.
    """

    basis: Basis
    coefficients: np.ndarray

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        features: Sequence[str] = FEATURES,
        seed: int = SEED,
        cost: float = 10.0,
        epsilon: float = 0.1,
        num_fourier_features: int = 128,
    ) -> "SupportVectorModel":
        """Minimise ``cost`` times the epsilon-insensitive loss plus half the squared coefficients.

        Errors are measured in standard deviations of the label. The solver is iteratively
        reweighted least squares: each pass minimises a quadratic upper bound that is tight at the
        current solution, so the objective decreases until convergence.
        """
        train, scaler = prepare_training(train, features)
        examples = _training_rows(scaler, train)
        label_scale = examples.agg(stddev_pop("label")).first()[0] or 1.0
        examples = examples.withColumn("label", col("label") / label_scale)

        rng = np.random.default_rng(seed)
        frequencies = rng.normal(
            0, np.sqrt(2 / len(features)), (len(features), num_fourier_features)
        )
        basis = Basis(frequencies, rng.uniform(0, 2 * np.pi, num_fourier_features))
        coefficients = np.zeros(basis.size)
        objective = np.inf
        for _ in range(_MAX_PASSES):
            previous_objective = objective
            squared_norm = coefficients[1:] @ coefficients[1:]
            weighting = _epsilon_insensitive_weighting(coefficients, epsilon)
            coefficients, loss = _solve_weighted_ridge(
                examples, basis, weighting, 1 / cost
            )
            objective = cost * loss + squared_norm / 2
            if objective >= (1 - _CONVERGENCE_TOLERANCE) * previous_objective:
                return cls(scaler, basis, coefficients * label_scale)
        raise ConvergenceError(
            f"the support vector fit did not settle in {_MAX_PASSES} passes"
        )

    def predict(self, cycles: DataFrame, keep: Sequence[str] = CYCLE_KEY) -> DataFrame:
        basis = self.basis
        coefficients = self.coefficients

        @arrow_udf("double")
        def predict_rul(vectors: pa.Array) -> pa.Array:
            # Unlike a matrix product, a row-wise sum gives the same result regardless of batching.
            return pa.array(
                np.maximum((basis.design(vectors) * coefficients).sum(axis=1), 0)
            )

        prediction = predict_rul("vector").alias("predicted_rul")
        return self.scaler.vectors(cycles).select(*keep, prediction)

    def _write(self, folder: str) -> dict[str, Any]:
        return {
            "frequencies": self.basis.frequencies.tolist(),
            "phases": self.basis.phases.tolist(),
            "coefficients": self.coefficients.tolist(),
        }

    @classmethod
    def _read(
        cls, scaler: Scaler, folder: str, parameters: dict[str, Any]
    ) -> "SupportVectorModel":
        basis = Basis(
            np.array(parameters["frequencies"]), np.array(parameters["phases"])
        )
        return cls(scaler, basis, np.array(parameters["coefficients"]))


def _training_rows(scaler: Scaler, train: DataFrame) -> DataFrame:
    return scaler.vectors(train).selectExpr("vector", f"double({LABEL}) AS label")


def _epsilon_insensitive_weighting(
    coefficients: np.ndarray, epsilon: float
) -> Weighting:
    """Build the reweighting function for the epsilon-insensitive loss.

    The loss equals the mean distance to the two edges of the epsilon tube, minus epsilon, so each
    edge contributes its own weight.
    """

    def weighting(
        design: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, float]:
        residuals = labels - design @ coefficients
        upper_weight = 1 / np.maximum(np.abs(residuals - epsilon), _MIN_EDGE_DISTANCE)
        lower_weight = 1 / np.maximum(np.abs(residuals + epsilon), _MIN_EDGE_DISTANCE)
        targets = labels + epsilon * (lower_weight - upper_weight) / (
            lower_weight + upper_weight
        )
        return (
            (upper_weight + lower_weight) / 2,
            targets,
            np.maximum(np.abs(residuals) - epsilon, 0).sum(),
        )

    return weighting


def _solve_weighted_ridge(
    examples: DataFrame, basis: Basis, weighting: Weighting, penalty: float
) -> tuple[np.ndarray, float]:
    """Return the weighted ridge solution (intercept unpenalised) and total loss in one pass."""
    sum_partition = partial(partial_sums, basis=basis, weighting=weighting)
    totals = (
        examples.mapInArrow(sum_partition, "slot bigint, value double")
        .groupBy("slot")
        .sum("value")
    )
    sums = totals.toArrow().sort_by("slot").column(1).to_numpy()

    upper_indices = np.triu_indices(basis.size)
    gram = np.zeros((basis.size, basis.size))
    gram[upper_indices] = gram.T[upper_indices] = sums[: len(upper_indices[0])]
    penalty_matrix = np.diag([0.0] + [penalty] * (basis.size - 1))
    return (
        np.linalg.solve(gram + penalty_matrix, sums[len(upper_indices[0]) : -1]),
        sums[-1],
    )
