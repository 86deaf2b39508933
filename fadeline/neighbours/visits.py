"""Task-level routing of queries to the cells with a bounding box inside their search radius."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Maps group key -> cell -> (lower corners, upper corners), with one row per bounding box.
CellBoundingBoxes = dict[tuple, dict[str, tuple[np.ndarray, np.ndarray]]]


def collect_bounding_boxes(
    boxes: pa.Table, by: Sequence[str], num_dims: int
) -> CellBoundingBoxes:
    """Index a tree's bounding boxes by group and cell for ``copy_to_cells``."""
    low, high = (
        np.column_stack(
            [boxes[f"{prefix}{axis}"].to_numpy() for axis in range(num_dims)]
        )
        for prefix in ("_low", "_high")
    )
    boxes_by_group = {}
    for (*group, cell), indices in _group_indices_by_key(boxes, [*by, "_parent"]):
        boxes_by_group.setdefault(tuple(group), {})[cell] = low[indices], high[indices]
    return boxes_by_group


def copy_to_cells(
    batches: Iterable[pa.RecordBatch],
    outlines: CellBoundingBoxes,
    by: Sequence[str],
    column: str,
    share: float,
    ablated: bool,
) -> Iterator[pa.RecordBatch]:
    """Replicate each query to every non-home cell within ``share`` times its radius (``_reach``).

    The target cell is written to ``column``. If ``ablated``, a box counts as in range when it is in
    range with any one axis excluded.
    """
    for batch in filter(len, batches):
        vectors = batch["vector"].flatten().to_numpy().reshape(len(batch), -1).T.copy()
        radii = batch["_reach"].to_numpy() * share
        ignored_axes = batch["_ignored"].to_numpy()
        column_index = batch.schema.get_field_index(column)
        for (*group, power), group_indices in _group_indices_by_key(
            pa.table(batch), [*by, "_power"]
        ):
            home_cells = batch["_home"].take(group_indices)
            for cell, corners in outlines.get(tuple(group), {}).items():
                remote_indices = group_indices[
                    pc.indices_nonzero(pc.not_equal(home_cells, cell)).to_numpy()
                ]
                matches = _filter_queries_in_range(
                    *corners,
                    remote_indices,
                    vectors,
                    radii,
                    ignored_axes,
                    power,
                    ablated,
                )
                if len(matches):
                    cell_ids = pa.repeat(
                        pa.scalar(cell, batch[column].type), len(matches)
                    )
                    yield batch.take(matches).set_column(
                        column_index, batch.field(column_index), cell_ids
                    )


def _filter_queries_in_range(
    low: np.ndarray,
    high: np.ndarray,
    query_indices: np.ndarray,
    vectors: np.ndarray,
    radii: np.ndarray,
    ignored_axes: np.ndarray,
    power: int,
    ablated: bool,
) -> np.ndarray:
    """Return the ``query_indices`` that have at least one box within their search radius.

    Consecutive boxes are close together, so ranges of boxes are tested first and then bisected.
    """
    in_range = np.zeros(len(radii), bool)
    stack = [(0, len(low), query_indices)]
    while stack:
        start, stop, active = stack.pop()
        active = active[~in_range[active]]
        if not len(active):
            continue
        probes = vectors.take(active, axis=1)
        deltas = np.maximum(probes, low[start:stop].min(axis=0)[:, None])
        np.minimum(deltas, high[start:stop].max(axis=0)[:, None], out=deltas)
        deltas -= probes
        masked = np.flatnonzero(ignored_axes[active] >= 0)
        deltas[ignored_axes[active[masked]], masked] = 0
        terms = (
            np.abs(deltas, out=deltas) if power == 1 else np.square(deltas, out=deltas)
        )
        if ablated:
            terms[terms.argmax(axis=0), np.arange(len(active))] = 0
        active = active[terms.sum(axis=0) <= radii[active] ** power]
        if stop - start == 1:
            in_range[active] = True
        else:
            middle = (start + stop) // 2
            stack += [(start, middle, active), (middle, stop, active)]
    return np.flatnonzero(in_range)


def _group_indices_by_key(
    rows: pa.Table, keys: list[str]
) -> Iterator[tuple[list, np.ndarray]]:
    """Yield the key values and row indices of each group."""
    indexed = rows.select(keys).append_column("_row", pa.array(np.arange(len(rows))))
    groups = indexed.group_by(keys, use_threads=False).aggregate([("_row", "list")])
    for i, row_indices in enumerate(groups["_row_list"]):
        yield [groups[key][i].as_py() for key in keys], row_indices.values.to_numpy()
