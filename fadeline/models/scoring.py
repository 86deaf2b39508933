"""Executor-side code for hyperparameter search: error sums for all candidates, per Arrow batch."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ERROR_SUMS_SCHEMA = (
    "candidate_id bigint, k bigint, weights string, metric string, "
    "_rows bigint, _scored bigint, _squares double"
)


def error_sums(
    batches: Iterable[pa.RecordBatch],
    schema: pa.Schema,
    candidates: Mapping[int, tuple[int, str, str]],
    groups: Sequence[str],
    label: str,
) -> Iterator[pa.RecordBatch]:
    """Aggregate each batch's errors into the ``groups`` and ``ERROR_SUMS_SCHEMA`` columns.

    Batches need ``metric`` and ``neighbours`` columns. Each candidate is a (k, weights, metric)
    tuple. A row is scored only if it has a label and its k nearest neighbours exist and have labels.
    """
    for batch in batches:
        for metric in batch["metric"].unique().to_pylist():
            rows = batch.filter(pc.equal(batch["metric"], metric))
            metric_candidates = {
                n: params for n, params in candidates.items() if params[2] == metric
            }
            squared_errors = dict(
                zip(
                    (f"_{n}" for n in metric_candidates),
                    _squared_residuals(rows, [*metric_candidates.values()], label),
                )
            )
            aggregations = [
                ([], "count_all"),
                *product(squared_errors, ("count", "sum")),
            ]
            table = pa.table(
                {**{name: rows[name] for name in groups}, **squared_errors}
            )
            sums = table.group_by(groups, use_threads=False).aggregate(aggregations)
            candidate_tables = []
            for candidate_id, params in metric_candidates.items():
                constants = [
                    pa.repeat(value, len(sums)) for value in (candidate_id, *params)
                ]
                totals = sums.select(
                    ["count_all", f"_{candidate_id}_count", f"_{candidate_id}_sum"]
                )
                columns = [*sums.select(groups).columns, *constants, *totals.columns]
                candidate_tables.append(pa.table(columns, schema=schema))
            yield from pa.concat_tables(candidate_tables).combine_chunks().to_batches()


def _squared_residuals(
    rows: pa.RecordBatch, candidates: list[tuple[int, str, str]], label: str
) -> list[pa.Array]:
    """Return each candidate's squared residuals, using cumulative sums to cover every k at once."""
    neighbour_counts = pc.list_value_length(rows["neighbours"]).to_numpy()
    neighbours = rows["neighbours"].flatten()
    has_neighbour = (
        np.arange(max(neighbour_counts.max(), *(k for k, _, _ in candidates)))
        < neighbour_counts[:, None]
    )

    def pad_by_rank(values: pa.Array, fill_value: float | bool) -> np.ndarray:
        padded = np.full(has_neighbour.shape, fill_value)
        padded[has_neighbour] = values.to_numpy(zero_copy_only=False)
        return padded

    distance = pad_by_rank(neighbours.field("distance"), 1.0)
    labels = pad_by_rank(neighbours.field(label), 0.0)
    unscored = np.logical_or.accumulate(
        pad_by_rank(neighbours.field(label).is_null(), True), axis=1
    )
    unscored |= rows[label].is_null().to_numpy(zero_copy_only=False)[:, None]
    actual = rows[label].to_numpy(zero_copy_only=False)
    has_exact_match = distance[:, :1] == 0
    # Neighbours at distance 0, if any, share all the weight.
    divisor = np.where(has_exact_match, np.where(distance == 0, 1, np.inf), distance)
    with np.errstate(over="ignore", invalid="ignore"):
        predicted = {
            "uniform": labels.cumsum(axis=1) / np.arange(1, has_neighbour.shape[1] + 1),
            "distance": (labels / divisor).cumsum(axis=1)
            / (1 / divisor).cumsum(axis=1),
        }
        return [
            pa.array(
                (actual - predicted[weights][:, k - 1]) ** 2,
                mask=unscored[:, k - 1].copy(),
            )
            for k, weights, _ in candidates
        ]
