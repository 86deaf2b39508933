"""Executor-side code for least-squares fits: per-partition sums of the normal equations."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Maps a batch's design matrix and labels to its row weights, targets and total loss.
Weighting = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, float]]


@dataclass(frozen=True)
class Basis:
    """Design matrix columns: an intercept, the features and optional random Fourier features."""

    frequencies: np.ndarray
    phases: np.ndarray

    @property
    def size(self) -> int:
        return 1 + sum(self.frequencies.shape)

    def design(self, vectors: pa.Array) -> np.ndarray:
        features = (
            vectors.flatten().to_numpy().reshape(len(vectors), len(self.frequencies))
        )
        amplitude = np.sqrt(2 / max(len(self.phases), 1))
        fourier_features = amplitude * np.cos(features @ self.frequencies + self.phases)
        return np.hstack([np.ones((len(features), 1)), features, fourier_features])


def partial_sums(
    batches: Iterator[pa.RecordBatch], basis: Basis, weighting: Weighting
) -> Iterator[pa.RecordBatch]:
    """Yield indexed sums over (vector, label) rows: upper triangle of X'WX, X'Wy, then the loss."""
    upper_indices = np.triu_indices(basis.size)
    sums = np.zeros(len(upper_indices[0]) + basis.size + 1)
    for batch in batches:
        design = basis.design(batch["vector"])
        weights, targets, loss = weighting(design, batch["label"].to_numpy())
        weighted = design.T * weights
        sums += np.concatenate(
            [(weighted @ design)[upper_indices], weighted @ targets, [loss]]
        )
    yield pa.record_batch({"slot": np.arange(len(sums)), "value": sums})
