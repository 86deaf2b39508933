"""Task-level k-nearest-neighbour search of streamed queries against bounded blocks of examples."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LEAF_ROWS = 512
# Approximate search prunes whole leaves, so it benefits from smaller ones.
_APPROX_LEAF_ROWS = 128
_BOX_ROWS = 16
# Maximum number of queries per search batch.
_BATCH_QUERIES = 16_384
# Number of queries whose neighbour lists are built and emitted at a time.
_RESULT_QUERIES = 2048
# Pairs per tile of distance estimates, sized to fit in the CPU cache.
_TILE_PAIRS = 131_072
# Pairs per chunk of exact distance computations.
_EXACT_PAIRS = 4096
# Quantisation steps between opposite corners of a bounding box, sized to fit in int16.
_GRID_STEPS = 32_000
# Grid steps between lookup table entries, chosen so that the table fits in the CPU cache.
_MARK_STEPS = 64
# Minimum number of queries for which building the lookup table pays off.
_TABLE_QUERIES = 96
# Number of nearest leaves used as pivots. A query tests the hyperplanes that face them.
_PIVOT_COUNT = 3
# Minimum number of queries per leaf for which building the hyperplanes pays off.
_PLANE_QUERIES = 8
# Prevents rounding errors from pruning a box or an example that lies exactly on the radius.
_ROUNDING_TOLERANCE = 1e-12
_EPSILON = 1e-300
# Distances below this value lose precision when squared.
_DISTANCE_EPSILON = 1e-150

# Queries with this column get one result over all axes (value -1) and one per ablated axis.
ABLATED_AXIS = "_left_out"

# Query index, example index and distance.
_Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]
_EMPTY_PAIRS = (np.empty(0, int), np.empty(0, int), np.empty(0))


def split_cell(sample: pa.Table, schema: pa.Schema) -> pa.Table:
    """Split a cell into regions that each hold at most the fraction ``_share`` of its sample.

    ``schema`` selects from the cell's columns, the region's number and bounds, and the split nodes.
    """
    vectors = _extract_vectors(sample)
    size = max(1, int(len(sample) * sample["_share"][0].as_py()))
    root = _Region.whole(vectors[np.lexsort(vectors.T)])
    leaves = root.divide(size, _compute_axis_separation)
    columns = dict(
        zip(sample.column_names, sample.take(np.zeros(len(leaves), int)).columns)
    )
    columns |= {
        name: [value] * len(leaves)
        for name, value in _build_split_nodes(root, leaves).items()
    }
    columns |= {
        "_number": range(len(leaves)),
        "floor": [leaf.floor for leaf in leaves],
        "ceiling": [leaf.ceiling for leaf in leaves],
    }
    return pa.table([columns[name] for name in schema.names], schema=schema)


def compute_bounding_boxes(
    examples: pa.Table, schema: pa.Schema, boxes: int
) -> pa.Table:
    """Cover a cell's examples with tight bounding boxes, targeting at most 1 / ``boxes`` in each."""
    root = _Region.whole(_placed(examples, np.arange(len(examples))))
    leaves = root.divide(max(_BOX_ROWS, len(examples) // boxes))
    cell_keys = examples.select(schema.names[:-2]).take(np.zeros(len(leaves), int))
    bounds = [leaf.low for leaf in leaves], [leaf.high for leaf in leaves]
    return pa.table([*cell_keys.columns, *bounds], schema=schema)


def search_blocks(
    batches: Iterable[pa.RecordBatch],
    schema: pa.Schema,
    k: int,
    tie_order: Sequence[str],
    apart: str | None,
    stretch: float,
) -> Iterator[pa.RecordBatch]:
    """Yield the queries with their ``k`` nearest examples in the last column of ``schema``.

    Input must be sorted by ``_block`` and ``_power``, which is 0 for examples. Each row has a
    ``vector`` and an ``_example`` or ``_probe`` struct. Only one block and one batch of queries are
    held in memory at a time, regardless of the number of queries.
    """
    block, current_block_id = None, None
    for (block_id, power), key_batches in groupby(
        _split_batches_by_key(batches), _get_batch_key
    ):
        if block_id != current_block_id:
            block, current_block_id = None, block_id
        if power == 0:
            block = _Block(key_batches, k, tie_order, apart, stretch)
            continue
        for rows in _coalesce_batches(key_batches):
            yield from _generate_result_batches(block, rows, power, schema)


def _generate_result_batches(
    block: "_Block | None", rows: pa.Table, power: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    queries = _fields(rows, "_probe")
    if "vector" in schema.names:
        queries = queries.append_column("vector", rows["vector"])
    query_vectors = _extract_vectors(rows)
    is_ablation = ABLATED_AXIS in schema.names
    trial_axes = np.arange(
        -1, query_vectors.shape[1] if is_ablation else 0, dtype=np.int32
    )
    search_cls = _AblationSearch if is_ablation else _BlockSearch
    pairs = (
        search_cls(block, queries, query_vectors, power).run()
        if block
        else _EMPTY_PAIRS
    )
    for offset in range(0, len(queries), _RESULT_QUERIES):
        chunk = queries.slice(offset, _RESULT_QUERIES)
        start = offset * len(trial_axes)
        if is_ablation:
            repeated = chunk.drop_columns(ABLATED_AXIS).take(
                np.arange(len(chunk)).repeat(len(trial_axes))
            )
            chunk = repeated.append_column(
                ABLATED_AXIS, [np.tile(trial_axes, len(chunk))]
            )
        pair_start, pair_stop = np.searchsorted(pairs[0], [start, start + len(chunk)])
        query_ids, example_ids, distance = (
            column[pair_start:pair_stop] for column in pairs
        )
        neighbours = _build_neighbour_lists(
            block,
            (query_ids - start, example_ids, distance),
            len(chunk),
            schema.types[-1],
        )
        query_columns = chunk.select(schema.names[:-1]).columns
        yield from pa.table(
            [*query_columns, neighbours], schema=schema
        ).combine_chunks().to_batches()


def _split_batches_by_key(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        key_changes = np.diff(batch["_block"].to_numpy()) | np.diff(
            batch["_power"].to_numpy()
        )
        for start, stop in pairwise(
            [0, *(np.flatnonzero(key_changes) + 1), len(batch)]
        ):
            yield batch.slice(start, stop - start)


def _get_batch_key(piece: pa.RecordBatch) -> tuple[int, int]:
    return piece["_block"][0].as_py(), piece["_power"][0].as_py()


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, count = [], 0
    for batch in batches:
        buffer.append(batch)
        count += len(batch)
        while count >= _BATCH_QUERIES:
            rows = pa.Table.from_batches(buffer)
            buffer = rows.slice(_BATCH_QUERIES).to_batches()
            count = count - _BATCH_QUERIES
            yield rows.slice(0, _BATCH_QUERIES)
    if count:
        yield pa.Table.from_batches(buffer)


def _build_neighbour_lists(
    block: "_Block | None", pairs: _Pairs, count: int, kind: pa.ListType
) -> pa.ListArray:
    """Group the sorted ``pairs`` into one neighbour list for each of ``count`` queries."""
    query_ids, example_ids, distance = pairs
    entries = pa.array([], kind.value_type)
    if len(query_ids):
        fields = list(kind.value_type)
        payload = [
            block.examples[f.name].take(example_ids).combine_chunks()
            for f in fields[1:]
        ]
        columns = [
            column.cast(f.type)
            for column, f in zip([pa.array(distance), *payload], fields)
        ]
        entries = pa.StructArray.from_arrays(columns, fields=fields)
    offsets = np.searchsorted(query_ids, np.arange(count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, entries, type=kind)


def _build_split_nodes(
    root: "_Region", leaves: list["_Region"]
) -> dict[str, list | int]:
    """Flatten the tree into arrays: leaves in number order, then split nodes with the root last.

    The children of node n are ``_ways[2 * n]`` and, for values above its split threshold,
    ``_ways[2 * n + 1]``. A leaf points to itself.
    """
    splits, level, depth = [], [root], 0
    while level := [region for region in level if region.halves]:
        splits, depth = level + splits, depth + 1
        level = [child for region in level for child in region.halves]
    node_ids = {node: node_id for node_id, node in enumerate(leaves + splits)}
    return {
        "_axes": [0] * len(leaves) + [int(split.axis) for split in splits],
        "_cuts": [0.0] * len(leaves)
        + [split.halves[0].ceiling[split.axis] for split in splits],
        "_ways": [
            node_ids[child]
            for node in node_ids
            for child in node.halves or (node, node)
        ],
        "_depth": depth,
    }


def _compute_axis_deviation(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Return the total absolute deviation of the points from ``centre`` along each axis."""
    tiles = zip(
        *(
            _split_into_chunks(array, _get_rows_per_tile(points.shape[1]))
            for array in (points, centre[:, None])
        )
    )
    return np.concatenate([np.abs(coords - mean).sum(axis=1) for coords, mean in tiles])


def _compute_axis_separation(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Score each axis by how far a split on it separates the two halves across all axes.

    A split also separates features correlated with its axis, so fewer queries cross the boundary.
    """
    centred = (
        chunk - centre
        for chunk in _split_into_chunks(points.T, _get_rows_per_tile(len(points)))
    )
    return np.square(sum(np.sign(chunk.T) @ chunk for chunk in centred)).sum(axis=1)


class _Region:
    """A k-d tree node for the points in (``floor``, ``ceiling``], bounded by ``low`` and ``high``."""

    def __init__(
        self,
        points: np.ndarray,
        rows: np.ndarray,
        floor: np.ndarray,
        ceiling: np.ndarray,
    ):
        self.points, self.rows = points, rows
        self.floor, self.ceiling = floor, ceiling
        self.low = points.min(axis=1)
        self.high = points.max(axis=1)
        self.halves = ()
        self.axis = self.number = None

    @classmethod
    def whole(cls, vectors: np.ndarray) -> "_Region":
        """Create the unbounded root region. ``points`` stores the vectors with one row per axis."""
        unbounded = np.full(vectors.shape[1], np.inf)
        return cls(
            np.ascontiguousarray(vectors.T),
            np.arange(len(vectors)),
            -unbounded,
            unbounded,
        )

    def divide(
        self, size: int, score_axes: Callable = _compute_axis_deviation
    ) -> list["_Region"]:
        """Split until each leaf has at most ``size`` points or only duplicates; return the leaves.

        Each split uses the axis that ``score_axes`` ranks highest. Points and rows are reordered in
        place, so all regions are views of the same arrays.
        """
        leaves, stack = [], [self]
        while stack:
            region = stack.pop()
            if len(region.rows) <= size or (region.low == region.high).all():
                region.number = len(leaves)
                leaves.append(region)
            else:
                stack += region._halve(score_axes)
        return leaves

    def _halve(self, score_axes: Callable) -> tuple["_Region", "_Region"]:
        """Split at the mean to isolate sensor faults, which would otherwise inflate every box."""
        centre = self.points.mean(axis=1)
        scores = score_axes(self.points, centre)
        self.axis = axis = np.where(self.low < self.high, scores, -1).argmax()
        threshold = min(
            max(centre[axis], self.low[axis]), np.nextafter(self.high[axis], -np.inf)
        )
        axis_mask = np.arange(len(centre)) == axis
        is_left = self.points[axis] <= threshold
        order = np.argsort(~is_left, kind="stable")
        left_count = np.count_nonzero(is_left)
        for values in [
            self.rows,
            *_split_into_chunks(self.points, _get_rows_per_tile(len(order))),
        ]:
            values[:] = values.take(order, axis=-1)
        child_specs = (
            (
                slice(left_count),
                self.floor,
                np.where(axis_mask, threshold, self.ceiling),
            ),
            (
                slice(left_count, None),
                np.where(axis_mask, threshold, self.floor),
                self.ceiling,
            ),
        )
        self.halves = tuple(
            _Region(self.points[:, row_slice], self.rows[row_slice], floor, ceiling)
            for row_slice, floor, ceiling in child_specs
        )
        self.points = None
        return self.halves


class _Block:
    """Examples sorted in tie-break order, with their vectors partitioned into ``leaves``."""

    def __init__(
        self,
        batches: Iterable[pa.RecordBatch],
        k: int,
        tie_order: Sequence[str],
        apart: str | None,
        stretch: float,
    ):
        self.k = k
        self.apart = apart
        self.stretch = stretch
        is_approx = 1 < stretch < np.inf
        self.leaf_rows = _APPROX_LEAF_ROWS if is_approx else _LEAF_ROWS
        self.examples, self.root = _sort_by_tie_order(
            pa.Table.from_batches(batches), tie_order
        )
        self.known = self.examples[apart].unique() if apart else None
        self.owners = self.owner_codes(self.examples)
        self.leaves = self.root.divide(
            self.leaf_rows,
            _compute_axis_deviation if is_approx else _compute_axis_separation,
        )
        for leaf in self.leaves:
            self._trim_copies(leaf)
        self._planes = {}

    def planes(self, power: int) -> "_Planes":
        if power not in self._planes:
            self._planes[power] = _Planes(self.leaves, power)
        return self._planes[power]

    def owner_codes(self, rows: pa.Table) -> np.ndarray:
        """Dictionary-encode the ``apart`` column of ``rows`` using the examples' values."""
        if self.apart is None:
            return np.zeros(len(rows), np.int8)
        return pc.index_in(rows[self.apart], self.known).fill_null(-1).to_numpy()

    def _trim_copies(self, leaf: _Region) -> None:
        """Cap an oversized leaf's duplicates at 2k, which suffices whichever owner is excluded."""
        if len(leaf.rows) > self.leaf_rows:
            owner_order = np.argsort(self.owners[leaf.rows], kind="stable")
            owners = self.owners[leaf.rows[owner_order]]
            in_first_k = (
                np.arange(len(owners)) - np.searchsorted(owners, owners) < self.k
            )
            keep_indices = np.sort(owner_order[in_first_k])[: 2 * self.k]
            leaf.points, leaf.rows = (
                leaf.points[:, keep_indices],
                leaf.rows[keep_indices],
            )


class _Planes:
    """Supporting hyperplanes of each leaf, oriented towards the centroids of the other leaves.

    With correlated features, a leaf's bounding box is mostly empty. A hyperplane that roughly faces
    the query gives a much tighter distance bound, and one matrix product tests one for every leaf.
    """

    def __init__(self, leaves: list[_Region], power: int):
        self.power = power
        self.centres = np.array([leaf.points.mean(axis=1) for leaf in leaves])
        self.spreads = np.array([leaf.points.std(axis=1) for leaf in leaves]) + _EPSILON
        self.heights = np.column_stack([self._heights(leaf) for leaf in leaves])
        self.around = [np.unique(leaf_ids) for leaf_ids in self.closest(self.centres)]

    def closest(self, query_vectors: np.ndarray) -> np.ndarray:
        """Return the numbers of each query's nearest leaves, ordered by centroid distance."""
        pivots = np.empty((len(query_vectors), _PIVOT_COUNT), int)
        squared_norms = np.square(self.centres).sum(axis=1)
        chunk_size = _get_rows_per_tile(len(self.centres))
        for chunk, leaf_ids in zip(
            _split_into_chunks(query_vectors, chunk_size),
            _split_into_chunks(pivots, chunk_size),
        ):
            tile = squared_norms - chunk @ (2 * self.centres.T)
            for column in leaf_ids.T:
                column[:] = tile.argmin(axis=1)
                tile[np.arange(len(tile)), column] = np.inf
        return pivots

    def beyond(
        self, query_vectors: np.ndarray, pivots: np.ndarray, radius: np.ndarray
    ) -> np.ndarray:
        """Return a query-by-leaf mask of the leaves that a hyperplane proves outside the radius."""
        limit = (
            radius
            + (radius + np.abs(query_vectors).sum(axis=1)) * _ROUNDING_TOLERANCE
            + _DISTANCE_EPSILON
        )
        pruned = np.zeros((len(query_vectors), len(self.centres)), bool)
        for pivot, flat_indices in _group_indices_by_value(pivots.ravel()):
            normals = self._slopes(self.centres[pivot] - self.centres, self.spreads)
            for query_ids in _split_into_chunks(
                flat_indices // pivots.shape[1], _get_rows_per_tile(len(normals))
            ):
                pruned[query_ids] |= (
                    query_vectors[query_ids] @ normals.T - self.heights[pivot]
                    > limit[query_ids, None]
                )
        return pruned

    def _heights(self, leaf: _Region) -> np.ndarray:
        normals = self._slopes(
            self.centres - self.centres[leaf.number], self.spreads[leaf.number]
        )
        margin = np.maximum(-leaf.low, leaf.high).sum() * _ROUNDING_TOLERANCE
        return (normals @ leaf.points).max(axis=1) + margin

    def _slopes(self, directions: np.ndarray, std_devs: np.ndarray) -> np.ndarray:
        """Return normals for ``directions``, scaled so that projections never exceed the distance."""
        if self.power == 1:
            return np.clip(directions / std_devs, -1, 1)
        return directions / np.maximum(
            np.linalg.norm(directions, axis=1, keepdims=True), _DISTANCE_EPSILON
        )


class _ManhattanPrefilter:
    """Estimates Manhattan distances on an integer grid over the points' bounding box.

    The distance from a query to the box is computed exactly, so only the part inside is estimated.
    If ``tabled``, the clamped query is rounded to a coarser grid on each axis, and its distances to
    all points are read from a lookup table. This is less precise but several times faster.
    """

    never = np.iinfo(np.int16).max

    def __init__(self, points: np.ndarray, tabled: bool):
        self.low = points.min(axis=1)[:, None]
        self.high = points.max(axis=1)[:, None]
        self.step = max((self.high - self.low).sum() / _GRID_STEPS, _EPSILON)
        self.points = self._on_grid(points)
        self.table = None
        if tabled:
            max_coords = self.points.max(axis=1)
            counts = max_coords // _MARK_STEPS + 2
            self.firsts = np.cumsum(counts) - counts
            table_coords = (
                np.arange(counts.sum()) - self.firsts.repeat(counts)
            ) * _MARK_STEPS
            self.marks = np.minimum(table_coords, max_coords.repeat(counts)).astype(
                np.int16
            )
            self.table = np.abs(
                self.points.repeat(counts, axis=0) - self.marks[:, None]
            )

    def estimate(
        self,
        query_vectors: np.ndarray,
        ignored: tuple[np.ndarray, np.ndarray],
        radius: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Return low and high estimates per pair, and radius and error bound per query, in steps."""
        coords, box_distances, error = self._placed(query_vectors, ignored)
        total = np.zeros((len(query_vectors), self.points.shape[1]), np.int16)
        for term in self._terms(coords, ignored):
            total += term
        return total, total, (radius - box_distances.sum(axis=0)) / self.step, error

    def within(self, estimates: np.ndarray, limit: np.ndarray) -> np.ndarray:
        return (
            estimates
            <= np.fmax(np.fmin(limit, _GRID_STEPS), -1).astype(np.int16)[:, None]
        )

    def _placed(
        self, query_vectors: np.ndarray, ignored: tuple[np.ndarray, np.ndarray]
    ) -> tuple[np.ndarray, ...]:
        """Quantise queries into grid or table indices, per-axis box distances and error bounds."""
        query_vectors = query_vectors.T.copy()
        clamped = np.minimum(np.maximum(query_vectors, self.low), self.high)
        box_distances = np.abs(clamped - query_vectors)
        coords = self._on_grid(clamped)
        box_distances.T[ignored] = 0
        error = (
            len(query_vectors)
            + 1
            + box_distances.sum(axis=0) * _ROUNDING_TOLERANCE / self.step
        )
        if self.table is None:
            return coords, box_distances, error
        table_rows = (coords + _MARK_STEPS // 2) // _MARK_STEPS + self.firsts[:, None]
        return (
            table_rows,
            box_distances,
            error + np.abs(coords - self.marks.take(table_rows)).sum(axis=0),
        )

    def _terms(
        self, coords: np.ndarray, ignored: tuple[np.ndarray, np.ndarray]
    ) -> Iterator[np.ndarray]:
        """Yield the query-to-point grid distances for each axis. The output buffer is reused."""
        term = np.empty((coords.shape[1], self.points.shape[1]), np.int16)
        for axis, axis_coords in enumerate(coords):
            if self.table is None:
                np.abs(
                    np.subtract(axis_coords[:, None], self.points[axis], out=term),
                    out=term,
                )
            else:
                self.table.take(axis_coords, axis=0, out=term, mode="clip")
            if len(ignored[0]):
                term[ignored[0][ignored[1] == axis]] = 0
            yield term

    def _on_grid(self, points: np.ndarray) -> np.ndarray:
        return ((points - self.low) / self.step).astype(np.int16)


class _EuclideanPrefilter:
    """Estimates squared distances, minus each query's squared norm, with one matrix product."""

    never = np.inf

    def __init__(self, points: np.ndarray):
        self.centre = points.mean(axis=1)
        centred = points - self.centre[:, None]
        self.squares = centred * centred
        self.terms = np.vstack([-2 * centred, self.squares.sum(axis=0)])

    def estimate(
        self,
        query_vectors: np.ndarray,
        ignored: tuple[np.ndarray, np.ndarray],
        radius: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Return low and high estimates per pair, and a matching radius and error bound per query."""
        centred = query_vectors - self.centre
        centred[ignored] = 0
        squared_norms = np.einsum("ij,ij->i", centred, centred)
        total = np.hstack([centred, np.ones((len(squared_norms), 1))]) @ self.terms
        total[ignored[0]] -= self.squares[ignored[1]]
        error = (squared_norms + self.terms[-1].max()) * _ROUNDING_TOLERANCE + _EPSILON
        return total, total, radius * radius - squared_norms, error

    def within(self, estimates: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Return a mask of the estimates within ``limit``. NaNs from overflow are never pruned."""
        return ~(estimates > limit[:, None])


class _ManhattanAblationPrefilter(_ManhattanPrefilter):
    """Manhattan prefilter whose low estimate is valid for any ablated axis."""

    def estimate(
        self,
        query_vectors: np.ndarray,
        ignored: tuple[np.ndarray, np.ndarray],
        radius: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        coords, box_distances, error = self._placed(query_vectors, ignored)
        total, max_term = np.zeros(
            (2, len(query_vectors), self.points.shape[1]), np.int16
        )
        for term in self._terms(coords, ignored):
            total += term
            np.maximum(max_term, term, out=max_term)
        return (
            total - max_term,
            total,
            (radius - _sum_without_largest(box_distances)) / self.step,
            error,
        )


class _EuclideanAblationPrefilter(_EuclideanPrefilter):
    """Uses squared distances as the high estimate, and a low one valid for any ablated axis."""

    def __init__(self, points: np.ndarray):
        self.points = points

    def estimate(
        self,
        query_vectors: np.ndarray,
        ignored: tuple[np.ndarray, np.ndarray],
        radius: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        terms = np.square(query_vectors.T[:, :, None] - self.points[:, None, :])
        return _sum_without_largest(terms), terms.sum(axis=0), radius * radius, _EPSILON


_Prefilter = _ManhattanPrefilter | _EuclideanPrefilter


class _TopKAccumulator:
    """Tracks the k nearest pairs found so far for each query, up to its ``max_distance``."""

    def __init__(self, block: _Block, max_distance: np.ndarray):
        self.k = block.k
        self.examples = len(block.examples)
        # The k smallest distances so far. The last column holds the largest, the search radius.
        self.best = np.repeat(max_distance[:, None], self.k, axis=1)
        self.radius = max_distance.copy()
        self.pairs, self.held = [_EMPTY_PAIRS], 0

    def admit(
        self, query_ids: np.ndarray, example_ids: np.ndarray, distance: np.ndarray
    ) -> None:
        """Add the pairs within the radius, then shrink it. Pairs must be grouped by query."""
        in_radius = np.flatnonzero(
            (distance <= self.radius[query_ids]) & (distance < np.inf)
        )
        if not len(in_radius):
            return
        query_ids = query_ids[in_radius]
        example_ids = example_ids[in_radius]
        distance = distance[in_radius]
        is_first = np.concatenate([[True], query_ids[1:] != query_ids[:-1]])
        starts = np.flatnonzero(is_first)
        group_ids = np.cumsum(is_first) - 1
        unique_ids = query_ids[starts]
        slots = self.k + np.arange(len(query_ids)) - starts[group_ids]
        merged = np.full((len(unique_ids), slots.max() + 1), np.inf)
        merged[:, : self.k], merged[group_ids, slots] = self.best[unique_ids], distance
        merged.partition(self.k - 1, axis=1)
        self.best[unique_ids], self.radius[unique_ids] = (
            merged[:, : self.k],
            merged[:, self.k - 1],
        )
        self.pairs.append((query_ids, example_ids, distance))
        self.held += len(query_ids)
        if self.held > 3 * self.best.size:
            self.pairs = [self.in_order()]
            self.held = len(self.pairs[0][0])

    def in_order(self) -> _Pairs:
        """Return the k nearest pairs for each query, sorted by query and rank."""
        masks = [
            distance <= self.radius[query_ids] for query_ids, _, distance in self.pairs
        ]
        query_ids, example_ids, distance = (
            np.concatenate([chunk[mask] for chunk, mask in zip(column, masks)])
            for column in zip(*self.pairs)
        )
        order = np.argsort(distance)
        ranks = np.cumsum(np.diff(distance[order], prepend=0) > 0)
        order = order[
            np.argsort(ranks * self.examples + example_ids[order], kind="stable")
        ]
        order = order[
            np.sort(query_ids[order] << 32 | np.arange(len(order))).astype(np.int32)
        ]
        counts = np.bincount(query_ids)
        top_k = order[
            np.arange(len(order)) - np.repeat(np.cumsum(counts) - counts, counts)
            < self.k
        ]
        return query_ids[top_k], example_ids[top_k], distance[top_k]


class _BlockSearch:
    """Searches a block, pruning leaves that are farther from a query than its k-th neighbour.

    Within a leaf, a cheap estimate with bounded error filters out most examples, and exact distances
    are computed for the rest. The search is vectorised: ``query_ids`` is always an array of indices.
    """

    def __init__(
        self, block: _Block, queries: pa.Table, query_vectors: np.ndarray, power: int
    ):
        self.block = block
        self.k = block.k
        self.probes = query_vectors
        self.power = power
        self.ignored = queries["_ignored"].to_numpy()
        self.own = block.owner_codes(queries)
        self.nearest = _TopKAccumulator(block, queries["_reach"].to_numpy())
        self.radius = self.nearest.radius

    def run(self) -> _Pairs:
        """Return the k nearest pairs for each query, sorted by query and rank."""
        has_enough_queries = len(self.probes) >= _PLANE_QUERIES * len(self.block.leaves)
        with np.errstate(over="ignore", invalid="ignore"):
            if (
                has_enough_queries
                and len(self.block.leaves) > _PIVOT_COUNT
                and self._is_plain()
            ):
                self._search_by_planes()
            else:
                self._search_by_boxes()
        return self.nearest.in_order()

    def _is_plain(self) -> bool:
        """Return whether the search is exact and uses all axes."""
        return self.block.stretch == 1 and (self.ignored < 0).all()

    def _search_by_planes(self) -> None:
        leaves = self.block.leaves
        planes = self.block.planes(self.power)
        pivots = planes.closest(self.probes)
        unbounded = np.flatnonzero(np.isinf(self.radius))
        # Seed the radius of each unbounded query from the leaves around its nearest leaf.
        seeds = [
            (planes.around[n], unbounded[indices])
            for n, indices in _group_indices_by_value(pivots[unbounded, 0])
        ]
        for leaf_ids, query_ids in seeds:
            self._scan([leaves[leaf_id] for leaf_id in leaf_ids], query_ids)
        skip_mask = planes.beyond(self.probes, pivots, self.radius)
        for leaf_ids, query_ids in seeds:
            skip_mask[np.ix_(query_ids, leaf_ids)] = True
        for leaf in leaves:
            query_ids = np.flatnonzero(~skip_mask[:, leaf.number])
            self._scan([leaf], query_ids[self._reaches(leaf, query_ids)])

    def _search_by_boxes(self) -> None:
        leaves = self.block.leaves
        seed_leaf_ids = np.full(len(self.probes), -2)

        def is_in_child(
            parent: _Region, child: _Region, query_ids: np.ndarray
        ) -> np.ndarray:
            coords = self.probes[query_ids, parent.axis]
            return (coords > child.floor[parent.axis]) & (
                coords <= child.ceiling[parent.axis]
            )

        # Seed the radius of each unbounded query from its own leaf and the two adjacent leaves.
        for leaf, query_ids in self._walk(
            np.flatnonzero(np.isinf(self.radius)), is_in_child
        ):
            seed_leaf_ids[query_ids] = leaf.number
            self._scan(leaves[max(leaf.number - 1, 0) : leaf.number + 2], query_ids)
        all_query_ids = np.arange(len(seed_leaf_ids))
        for leaf, query_ids in self._walk(
            all_query_ids, lambda _, child, ids: self._reaches(child, ids)
        ):
            self._scan(
                [leaf], query_ids[np.abs(seed_leaf_ids[query_ids] - leaf.number) > 1]
            )

    def _reaches(self, region: _Region, query_ids: np.ndarray) -> np.ndarray:
        in_radius = (
            self._gaps(region, query_ids) * (self.block.stretch - _ROUNDING_TOLERANCE)
            <= self.radius[query_ids]
        )
        if self.block.apart is None:
            return in_radius
        owners = self.block.owners[region.rows]
        all_excluded = (self.own[query_ids] == owners[0]) & (owners == owners[0]).all()
        return in_radius & ~all_excluded

    def _walk(
        self, root_query_ids: np.ndarray, predicate: Callable
    ) -> Iterator[tuple[_Region, np.ndarray]]:
        """Yield each leaf with the queries that satisfy ``predicate`` along the path to it."""
        stack = [(None, self.block.root, root_query_ids)]
        while stack:
            parent, region, query_ids = stack.pop()
            query_ids = (
                query_ids[predicate(parent, region, query_ids)] if parent else query_ids
            )
            if len(query_ids) and region.halves:
                stack += [(region, child, query_ids) for child in region.halves]
            elif len(query_ids):
                yield region, query_ids

    def _skipped(self, query_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions in ``query_ids`` of queries that ignore an axis, and those axes."""
        ignored_axes = self.ignored[query_ids]
        positions = np.flatnonzero(ignored_axes >= 0)
        return positions, ignored_axes[positions]

    def _gaps(self, region: _Region, query_ids: np.ndarray) -> np.ndarray:
        query_vectors = self.probes.take(query_ids, axis=0).T.copy()
        diffs = np.maximum(query_vectors, region.low[:, None])
        np.minimum(diffs, region.high[:, None], out=diffs)
        diffs -= query_vectors
        diffs.T[self._skipped(query_ids)] = 0
        return self._lengths(diffs)

    def _lengths(self, diffs: np.ndarray) -> np.ndarray:
        if self.power == 1:
            return np.abs(diffs, out=diffs).sum(axis=0)
        return np.sqrt(np.einsum("ij,ij->j", diffs, diffs))

    def _screen(self, points: np.ndarray, tabled: bool) -> _Prefilter:
        return (
            _ManhattanPrefilter(points, tabled)
            if self.power == 1
            else _EuclideanPrefilter(points)
        )

    def _scan(self, leaves: list[_Region], query_ids: np.ndarray) -> None:
        if not len(query_ids):
            return
        points = np.hstack([leaf.points for leaf in leaves])
        rows = np.hstack([leaf.rows for leaf in leaves])
        # Lookup table estimates are too coarse to seed a radius: too many examples would pass.
        tabled = (
            len(query_ids) >= _TABLE_QUERIES
            and np.isfinite(self.radius[query_ids]).all()
        )
        prefilter = self._screen(points, tabled)
        vectors = points.T.copy()
        owners = self.block.owners[rows]
        for chunk in _split_into_chunks(query_ids, _get_rows_per_tile(len(rows))):
            pairs = self._candidates(prefilter, owners, chunk)
            for pair_query_ids, point_ids in zip(
                *(_split_into_chunks(ids, _EXACT_PAIRS) for ids in pairs)
            ):
                self._measure(
                    pair_query_ids, rows[point_ids], vectors.take(point_ids, axis=0)
                )

    def _measure(
        self, query_ids: np.ndarray, example_ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        self.nearest.admit(query_ids, example_ids, self._distances(query_ids, vectors))

    def _candidates(
        self, prefilter: _Prefilter, owners: np.ndarray, query_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, point) index pairs that pass the prefilter."""
        query_vectors = self.probes.take(query_ids, axis=0)
        low, high, radius, error = prefilter.estimate(
            query_vectors, self._skipped(query_ids), self.radius[query_ids]
        )
        is_candidate = prefilter.within(low, radius + error)
        if np.count_nonzero(is_candidate) > len(query_ids) * self.k:
            if self.block.apart:
                np.putmask(high, self.own[query_ids, None] == owners, prefilter.never)
            kth_estimate = np.partition(high.astype(float), self.k - 1, axis=1)[
                :, self.k - 1
            ]
            is_candidate &= prefilter.within(low, kth_estimate + 2 * error)
        row, column = np.divmod(np.flatnonzero(is_candidate), len(owners))
        if self.block.apart:
            allowed = self.own[query_ids[row]] != owners[column]
            row, column = row[allowed], column[allowed]
        return query_ids[row], column

    def _distances(self, query_ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Compute exact distances, summing axis by axis so that identical rows give exactly 0."""
        terms = self.probes.take(query_ids, axis=0)
        terms -= vectors
        terms[self._skipped(query_ids)] = 0
        total = np.zeros(len(query_ids))
        for term in (np.abs if self.power == 1 else np.square)(terms, out=terms).T:
            total += term
        return total if self.power == 1 else np.sqrt(total)


class _AblationSearch(_BlockSearch):
    """Runs all of a query's trials in one pass: one over all axes and one per ablated axis.

    The first trial has the largest radius, and ablating the axis with the largest difference gives
    the smallest distance. In the result pairs, a query's trials have consecutive indices.
    """

    def __init__(
        self, block: _Block, queries: pa.Table, query_vectors: np.ndarray, power: int
    ):
        super().__init__(block, queries, query_vectors, power)
        self.trials = query_vectors.shape[1] + 1
        self.nearest = _TopKAccumulator(block, self.radius.repeat(self.trials))
        self.radii = self.nearest.radius.reshape(-1, self.trials)
        self.radius = self.radii[:, 0]

    def _is_plain(self) -> bool:
        return False

    def _screen(self, points: np.ndarray, tabled: bool) -> _Prefilter:
        if self.power == 1:
            return _ManhattanAblationPrefilter(points, tabled)
        return _EuclideanAblationPrefilter(points)

    def _lengths(self, diffs: np.ndarray) -> np.ndarray:
        return _sum_without_largest(np.abs(diffs) ** self.power) ** (1 / self.power)

    def _measure(
        self, query_ids: np.ndarray, example_ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        diffs = (self.probes.take(query_ids, axis=0) - vectors).T.copy()
        in_radius = np.flatnonzero(self._lengths(diffs) <= self.radius[query_ids])
        query_ids = query_ids[in_radius]
        example_ids = example_ids[in_radius]
        totals = np.zeros((self.trials, len(in_radius)))
        for trial, term in enumerate(
            np.abs(diffs[:, in_radius]) ** self.power, start=1
        ):
            totals[trial] = totals[0]
            totals[:trial] += term
        distances = totals if self.power == 1 else np.sqrt(totals)
        trial, pair = np.nonzero(distances <= self.radii[query_ids].T)
        self.nearest.admit(
            query_ids[pair] * self.trials + trial,
            example_ids[pair],
            distances[trial, pair],
        )


def _sum_without_largest(terms: np.ndarray) -> np.ndarray:
    """Return a tight lower bound on each column's sum, excluding its largest term."""
    total = np.minimum(terms.sum(axis=0), 1 / _EPSILON)
    return np.fmax(total * (1 - _ROUNDING_TOLERANCE) - terms.max(axis=0), 0)


def _split_into_chunks(values: np.ndarray, size: int) -> list[np.ndarray]:
    return [values[start : start + size] for start in range(0, len(values), size)]


def _get_rows_per_tile(num_columns: int) -> int:
    return max(_TILE_PAIRS // num_columns, 1)


def _group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct value with the indices at which it occurs."""
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return zip(distinct, np.split(order, starts[1:]))


def _sort_by_tie_order(
    rows: pa.Table, tie_order: Sequence[str]
) -> tuple[pa.Table, _Region]:
    """Return the examples sorted by ``tie_order`` and the root region over their vectors."""
    examples = _fields(rows, "_example")
    order = pc.sort_indices(examples, [(name, "ascending") for name in tie_order])
    return examples.take(order), _Region.whole(
        _placed(rows, np.argsort(order.to_numpy()))
    )


def _placed(rows: pa.Table, positions: np.ndarray) -> np.ndarray:
    """Scatter vectors to ``positions`` in a region's column-major layout, with only one full copy."""
    vectors = np.empty((len(rows), len(rows["vector"][0])), order="F")
    start = 0
    for chunk in filter(len, rows["vector"].chunks):
        stop = start + len(chunk)
        vectors[positions[start:stop]] = (
            chunk.flatten().to_numpy().reshape(len(chunk), -1)
        )
        start = stop
    return vectors


def _fields(rows: pa.Table, struct_col: str) -> pa.Table:
    return pa.table(
        rows[struct_col].flatten(),
        names=[field.name for field in rows[struct_col].type],
    )


def _extract_vectors(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
