"""Executor-side predictions at every end-of-life ratio, reusing a single neighbour search.

A battery's ``steps`` encode a step function as a space-separated string of integer pairs: the
exclusive end slot of a step, and the end-of-life cycle for that step. The steps cover all slots.
"""

from collections.abc import Iterable, Iterator, Mapping
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

ERRORS_SCHEMA = "slot long, candidate_id long, fold long, scored long, squares double"
PREDICTIONS_SCHEMA = (
    "slot long, candidate_id long, battery_id string, cycle_number long, "
    "actual_rul long, predicted_rul double"
)
# Labels are expanded in chunks of this many rows and slots.
_ROWS, _SLOTS = 256, 32


class SlotPredictor:
    """Computes per-slot predictions from rows with ``fold``, ``metric``, a key and ``neighbours``.

    ``candidates`` maps each candidate ID to its k, weights and metric. ``steps`` is either a
    broadcast table of battery IDs and their steps, or the name of the field that holds the steps
    on each row and neighbour.
    """

    def __init__(
        self, candidates: Mapping[int, tuple], num_slots: int, steps: Broadcast | str
    ):
        self.candidates = candidates
        self.slots = num_slots
        self.steps = steps
        self.width = max(k for k, _, _ in candidates.values())

    def errors(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield partial counts and sums of squared errors, matching ``ERRORS_SCHEMA``."""
        for rows, slots, candidate_ids, actual, predicted in self._vote(batches):
            squared_errors = np.square(actual - predicted)
            candidate_grid, slot_grid = np.meshgrid(candidate_ids, slots, indexing="ij")
            yield pa.record_batch(
                {
                    "slot": slot_grid.ravel(),
                    "candidate_id": candidate_grid.ravel(),
                    "fold": np.full(slot_grid.size, rows["fold"][0].as_py()),
                    "scored": (~np.isnan(squared_errors)).sum(axis=1).ravel(),
                    "squares": np.nansum(squared_errors, axis=1).ravel(),
                }
            )

    def predictions(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield batches of predictions, matching ``PREDICTIONS_SCHEMA``.

        There is one row per input row, slot and candidate that uses the input row's metric.
        """
        for rows, slots, candidate_ids, actual, predicted in self._vote(batches):
            candidate_idx, row_idx, slot_idx = np.indices(predicted.shape).reshape(
                3, -1
            )
            yield pa.record_batch(
                {
                    "slot": slots[slot_idx],
                    "candidate_id": candidate_ids[candidate_idx],
                    "battery_id": rows["battery_id"].take(row_idx),
                    "cycle_number": rows["cycle_number"].cast(pa.int64()).take(row_idx),
                    "actual_rul": actual[row_idx, slot_idx],
                    "predicted_rul": pa.array(predicted.ravel(), from_pandas=True),
                }
            )

    def _vote(self, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield the rows, slots, candidate IDs, labels and predictions for each chunk.

        Predictions are indexed by candidate, row and slot, and are NaN where there are fewer than
        k neighbours.
        """
        for rows, query_steps, neighbour_steps in self._pieces(batches):
            metric = rows["metric"][0].as_py()
            metric_candidates = {
                cid: params[:2]
                for cid, params in self.candidates.items()
                if params[2] == metric
            }
            neighbours = rows["neighbours"].flatten()
            counts = pc.list_value_length(neighbour_steps).to_numpy()
            valid_mask = np.arange(self.width) < counts[:, None]
            distances = np.full(valid_mask.shape, np.nan)
            distances[valid_mask] = neighbours.field("distance").to_numpy()
            divisors = {
                name: _inverse_weights(name, distances)[:, :, None]
                for _, name in metric_candidates.values()
            }
            weight_sums = {
                name: (1 / divisor).cumsum(axis=1) for name, divisor in divisors.items()
            }
            query_steps = _parse_steps(query_steps)
            neighbour_steps = _parse_steps(neighbour_steps.flatten())
            for start_slot in range(0, self.slots, _SLOTS):
                slots = np.arange(start_slot, min(start_slot + _SLOTS, self.slots))
                labels = np.full((*valid_mask.shape, len(slots)), np.nan)
                labels[valid_mask] = _rul_labels(
                    neighbour_steps, neighbours.field("cycle_number"), slots
                )
                label_sums = {
                    name: (labels / divisor).cumsum(axis=1)
                    for name, divisor in divisors.items()
                }
                means = [
                    label_sums[name][:, k - 1] / weight_sums[name][:, k - 1]
                    for k, name in metric_candidates.values()
                ]
                actual = _rul_labels(query_steps, rows["cycle_number"], slots)
                yield rows, slots, np.array(list(metric_candidates)), actual, np.array(
                    means
                )

    def _pieces(self, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield chunks of rows sharing a fold and metric, with their own and their neighbours' steps."""
        for batch in batches:
            neighbour_lists = batch["neighbours"]
            neighbour_steps = pa.ListArray.from_arrays(
                neighbour_lists.offsets, self._steps_of(neighbour_lists.values)
            )
            query_steps = self._steps_of(batch.to_struct_array())
            for fold, metric in product(
                batch["fold"].unique(), batch["metric"].unique()
            ):
                group_mask = pc.and_(
                    pc.equal(batch["fold"], fold), pc.equal(batch["metric"], metric)
                )
                group_indices = pc.indices_nonzero(group_mask)
                for start in range(0, len(group_indices), _ROWS):
                    chunk_indices = group_indices[start : start + _ROWS]
                    yield batch.take(chunk_indices), query_steps.take(
                        chunk_indices
                    ), neighbour_steps.take(chunk_indices)

    def _steps_of(self, cycles: pa.StructArray) -> pa.Array:
        if isinstance(self.steps, str):
            return cycles.field(self.steps)
        battery_ids, steps = self.steps.value.columns
        return steps.take(
            pc.index_in(cycles.field("battery_id"), battery_ids)
        ).combine_chunks()


def _inverse_weights(weights: str, distances: np.ndarray) -> np.ndarray:
    """Return the inverse of each neighbour's weight.

    With distance weighting, any neighbours at distance 0 share all of the weight equally.
    """
    if weights == "uniform":
        return np.ones_like(distances)
    return np.where(
        distances[:, :1] == 0, np.where(distances == 0, 1, np.inf), distances
    )


def _parse_steps(steps: pa.Array) -> tuple[np.ndarray, ...]:
    """Parse encoded steps into flat arrays of start slots, exclusive end slots and end-of-life cycles."""
    tokens = pc.split_pattern(steps, " ")
    end_slots, eol_cycles = (
        tokens.flatten().cast(pa.int64()).to_numpy().reshape(-1, 2).T
    )
    start_slots = np.roll(end_slots, 1)
    start_slots[tokens.offsets.to_numpy()[:-1] // 2] = 0
    return start_slots, end_slots, eol_cycles


def _rul_labels(
    steps: tuple[np.ndarray, ...], cycle_numbers: pa.Array, slots: np.ndarray
) -> np.ndarray:
    """Return remaining useful life by cycle and slot, or 0 after end of life and on overflow."""
    start_slots, end_slots, eol_cycles = steps
    lengths = end_slots.clip(slots[0], slots[-1] + 1) - start_slots.clip(
        slots[0], slots[-1] + 1
    )
    eol_by_slot = np.repeat(eol_cycles, lengths).reshape(len(cycle_numbers), len(slots))
    current_cycle = cycle_numbers.to_numpy()[:, None]
    return np.maximum(np.maximum(eol_by_slot, current_cycle) - current_cycle, 0)
