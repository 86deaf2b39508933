"""Partition examples into cells of bounded size and route queries to the relevant cells.

Cells form a tree that is built one level at a time: each oversized cell is split into a few dozen
regions, computed from a bounded sample of its rows. Each level is a table, and rows are routed down
the tree by joining on the parent cell. No level has to fit on a single machine.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    expr,
    greatest,
    least,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from fadeline.functions.codegen import split_codegen_methods
from fadeline.neighbours import block, parcels, visits
from fadeline.operators import joins
from fadeline.operators.joins import broadcast_if_small, anti_join_by_keys
from fadeline.workspace import materialise

CELL = "_cell"
_REGION_SCHEMA = (
    "_number int, _axes array<int>, _cuts array<double>, _ways array<int>, _depth int"
)
_BOX_SCHEMA = "low array<double>, high array<double>"
# Each bounding box targets at most 1 / _BOXES_PER_CELL of its cell's examples.
_BOXES_PER_CELL = 64
_SAMPLE_ROWS = 8192
# Stop splitting a region at this fraction of its parent's sample, to limit the fan-out.
_MIN_REGION_FRACTION = 1 / 24
# Target region size as a fraction of a full cell, leaving headroom for sampling error.
_FILL_FACTOR = 0.85
# Prevents rounding errors from pruning a cell that lies exactly on the search radius.
_ROUNDING_TOLERANCE_FACTOR = 1 + 1e-9


@dataclass(frozen=True)
class CellTree:
    """A spatial index of examples labelled with their ``CELL``, plus the levels above those cells.

    A level has one row per cell, with its ``_parent`` and its ``_low`` and ``_high`` bounds on each
    of the ``width`` axes. The level's ``forks`` table has one row per parent, with all its splits.
    A cell that needs no further split is its own only child. There is one tree per value of ``by``,
    and ``sample`` holds a few thousand examples drawn from across each tree with multiple cells.

    In high dimensions a cell's bounding box is mostly empty, so ``boxes`` covers each leaf cell
    with many tight bounding boxes. A ``complete`` tree retains all duplicate vectors.
    ``packed`` holds each cell's examples as a few serialised chunks, or is None after patching.
    """

    examples: DataFrame
    sample: DataFrame
    levels: list[DataFrame]
    forks: list[DataFrame]
    boxes: DataFrame
    packed: DataFrame | None
    by: list[str]
    width: int
    cell_rows: int
    complete: bool = True

    @classmethod
    def grow(
        cls,
        examples: DataFrame,
        by: list[str],
        cell_rows: int,
        deduplicate: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> "CellTree":
        """Split until every cell has at most ``cell_rows`` rows or only duplicates of one vector.

        ``deduplicate`` takes the materialised examples and returns either the same DataFrame or a
        materialised one without redundant duplicates.
        """
        keys = [*by, CELL]
        root_examples = stored_at_root(examples)
        examples = deduplicate(root_examples)
        complete = examples is root_examples
        num_axes = examples.select(size("vector")).first()[0]
        has_distinct_vectors = _build_per_axis_expr(
            "_low{i} < _high{i}", " OR ", num_axes
        )
        needs_split = expr(f"_rows > {cell_rows} AND ({has_distinct_vectors})")
        cells = _compute_cell_bounds(examples, keys, num_axes)
        levels = []
        splits = []
        root_sample = _sample_cells(examples, cells.filter(needs_split), keys).drop(
            CELL, "_rows"
        )
        while not levels or not cells.filter(needs_split).isEmpty():
            split_regions = _split_cells(
                _sample_cells(examples, cells.filter(needs_split), keys),
                keys,
                cell_rows,
            )
            regions = _build_next_level(split_regions, cells.filter(~needs_split), keys)
            parent_splits = regions.filter("zeroifnull(_number) = 0").drop(
                CELL, "_number"
            )
            splits.append(broadcast_if_small(parent_splits))
            examples = materialise(_route_to_children(examples, splits[-1], by))
            cells = _compute_cell_bounds(examples, keys, num_axes)
            level = cells.join(regions.select(*keys, "_parent"), keys)
            levels.append(broadcast_if_small(materialise(level)))
        boxes, packed = _build_boxes_and_chunks(examples, keys, num_axes)
        return cls(
            examples,
            root_sample,
            levels,
            splits,
            boxes,
            packed,
            by,
            num_axes,
            cell_rows,
            complete,
        )

    def at_home(self, queries: DataFrame) -> DataFrame:
        """Materialise queries with their containing cell, or null if their group has no examples."""
        queries = stored_at_root(queries)
        for splits in self.forks:
            queries = _route_to_children(queries, splits, self.by, "left")
        return materialise(queries)

    def within_reach(self, queries: DataFrame, stretch: float) -> DataFrame:
        """Replicate queries from the root to each cell with a box within ``_reach`` / ``stretch``.

        Each query's ``_home`` cell is excluded, and only the final query-cell pairs are
        materialised. If the bounding boxes are small enough to broadcast, they are tested against
        whole batches of queries. Otherwise the levels are joined one at a time.
        """
        is_ablation = block.ABLATED_AXIS in queries.columns
        if joins.estimate_table_bytes(self.boxes) <= joins.BROADCAST_BYTES:
            replicate_queries = partial(
                visits.copy_to_cells,
                outlines=visits.collect_bounding_boxes(
                    self.boxes.toArrow(), self.by, self.width
                ),
                by=self.by,
                column=CELL,
                share=_ROUNDING_TOLERANCE_FACTOR / stretch,
                ablated=is_ablation,
            )
            return materialise(
                queries.mapInArrow(replicate_queries, queries.schema.toNullable())
            )
        axis_distance = (
            "greatest(_low{i} - get(vector, {i}), get(vector, {i}) - _high{i}, 0d)"
        )
        term = f"if(_ignored = {{i}}, 0d, if(_power = 1, {axis_distance}, {axis_distance} * {axis_distance}))"
        total = split_codegen_methods(_build_per_axis_expr(term, " + ", self.width))
        if is_ablation:
            total += f" / {_ROUNDING_TOLERANCE_FACTOR}d - greatest(0d, {_build_per_axis_expr(term, ', ', self.width)})"
        in_radius = (
            f"{total} <= pow(_reach * {_ROUNDING_TOLERANCE_FACTOR / stretch}d, _power)"
        )
        for level in self.levels:
            queries = _descend(queries, level, self.by, in_radius)
        other_cell_queries = queries.filter(f"{CELL} != _home")
        return materialise(
            _join_children(
                other_cell_queries, self.boxes, self.by, in_radius, "left_semi"
            )
        )

    def patched(self, removed_keys: DataFrame, added: DataFrame) -> "CellTree | None":
        """Delete examples matching the materialised ``removed_keys`` and insert ``added``.

        The existing splits are reused, so only ``added`` is routed down the tree. Returns None if a
        rebuild is required, because a cell would gain more than ``cell_rows`` rows or because
        previously dropped duplicates might now be needed.
        """
        if not self.complete:
            return None
        keys = [*self.by, CELL]
        added = stored_at_root(added)
        levels = []
        for level, splits in zip(self.levels, self.forks):
            added = materialise(_route_to_children(added, splits, self.by))
            added_bounds = _compute_cell_bounds(added, keys, self.width)
            levels.append(_expand_bounds(level, added_bounds, keys, self.width))
        if not added_bounds.filter(f"_rows > {self.cell_rows}").isEmpty():
            return None
        boxes, _ = _build_boxes_and_chunks(added, keys, self.width)
        return replace(
            self,
            examples=anti_join_by_keys(
                self.examples, removed_keys, removed_keys.columns
            ).unionByName(added),
            sample=anti_join_by_keys(self.sample, removed_keys, removed_keys.columns),
            levels=levels,
            boxes=broadcast_if_small(self.boxes.union(boxes)),
            packed=None,
        )


def stored_at_root(rows: DataFrame) -> DataFrame:
    """Materialise rows with ``CELL`` set to the root, ready to be routed down the tree."""
    return materialise(rows.withColumn(CELL, lit("0")))


def _route_to_children(
    rows: DataFrame, splits: DataFrame, by: list[str], how: str = "inner"
) -> DataFrame:
    """Route each row to the child cell that contains it, with one comparison per split on its path."""
    next_node = "_ways[2 * node + int(vector[_axes[node]] > _cuts[node])]"
    leaf_id = f"aggregate(array_repeat(0, _depth), size(_axes) - 1, (node, none) -> {next_node})"
    child_cell = expr(
        f"if(_depth IS NULL, _parent, concat(_parent, '.', string({leaf_id})))"
    )
    return (
        _join_children(rows, splits, by, "true", how)
        .withColumn(CELL, child_cell)
        .select(rows.columns)
    )


def _descend(
    rows: DataFrame, level: DataFrame, by: list[str], condition: str
) -> DataFrame:
    """Route each row to every child of its cell that satisfies ``condition``."""
    joined = _join_children(
        rows, level.withColumnRenamed(CELL, "_child"), by, condition, "inner"
    )
    return joined.withColumn(CELL, col("_child")).select(*rows.columns)


def _join_children(
    rows: DataFrame, children: DataFrame, by: list[str], condition: str, how: str
) -> DataFrame:
    children = children.withColumnsRenamed({name: f"_{name}" for name in by})
    key_conditions = [
        col(CELL) == col("_parent"),
        *[col(n) == col(f"_{n}") for n in by],
    ]
    return rows.join(children, [*key_conditions, expr(condition)], how)


def _build_per_axis_expr(template: str, separator: str, num_axes: int) -> str:
    return separator.join(template.format(i=i) for i in range(num_axes))


def _compute_cell_bounds(
    examples: DataFrame, keys: list[str], num_axes: int
) -> DataFrame:
    min_exprs = [expr(f"min(vector[{i}]) AS _low{i}") for i in range(num_axes)]
    max_exprs = [expr(f"max(vector[{i}]) AS _high{i}") for i in range(num_axes)]
    return materialise(
        examples.groupBy(*keys).agg(count("*").alias("_rows"), *min_exprs, *max_exprs)
    )


def _build_boxes_and_chunks(
    examples: DataFrame, keys: list[str], num_axes: int
) -> tuple[DataFrame, DataFrame]:
    """Compute each cell's bounding boxes and serialised examples in a single shuffle."""
    box_schema = StructType(
        [*examples.select(*keys).schema.toNullable(), *StructType.fromDDL(_BOX_SCHEMA)]
    )
    schema = StructType([*box_schema, StructField("_contents", BinaryType())])
    arrow_box_schema = to_arrow_schema(box_schema)
    arrow_schema = to_arrow_schema(schema)
    payload_cols = examples.drop(CELL).columns

    def serialise_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell = pa.Table.from_batches(batches)
        cell_boxes = block.compute_bounding_boxes(
            cell, arrow_box_schema, _BOXES_PER_CELL
        )
        yield from parcels.serialise_cell(cell, cell_boxes, arrow_schema, payload_cols)

    combined = materialise(
        examples.groupBy(*keys).applyInArrow(serialise_group, schema)
    )
    bound_exprs = [
        f"{bound}[{i}] AS _{bound}{i}"
        for bound in ("low", "high")
        for i in range(num_axes)
    ]
    boxes = combined.filter("_contents IS NULL").selectExpr(
        *keys[:-1], f"{CELL} AS _parent", *bound_exprs
    )
    chunks = combined.filter("_contents IS NOT NULL").select(*keys, "_contents")
    return broadcast_if_small(materialise(boxes)), chunks


def _expand_bounds(
    level: DataFrame, added_bounds: DataFrame, keys: list[str], num_axes: int
) -> DataFrame:
    added_bounds = added_bounds.select(*keys, struct("*").alias("_gain"))
    merged_bounds = {
        f"{prefix}{i}": merge_fn(f"{prefix}{i}", f"_gain.{prefix}{i}")
        for prefix, merge_fn in (("_low", least), ("_high", greatest))
        for i in range(num_axes)
    }
    expanded = (
        level.join(added_bounds, keys, "left").withColumns(merged_bounds).drop("_gain")
    )
    return broadcast_if_small(materialise(expanded))


def _sample_cells(examples: DataFrame, cells: DataFrame, keys: list[str]) -> DataFrame:
    """Draw a bounded sample of each cell. Sampling is hash-based, so splits are deterministic."""
    with_counts = examples.join(broadcast_if_small(cells.select(*keys, "_rows")), keys)
    return with_counts.filter(pmod(xxhash64(*examples.columns), "_rows") < _SAMPLE_ROWS)


def _split_cells(sample: DataFrame, keys: list[str], cell_rows: int) -> DataFrame:
    """Split each sampled cell into numbered regions."""
    fraction_expr = f"greatest({_MIN_REGION_FRACTION}d, {_FILL_FACTOR * cell_rows}d / _rows) AS _share"
    schema = StructType(
        [*sample.select(*keys).schema.toNullable(), *StructType.fromDDL(_REGION_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)
    by_cell = sample.selectExpr(*keys, fraction_expr, "vector").groupBy(*keys)
    return by_cell.applyInArrow(
        lambda rows: block.split_cell(rows, arrow_schema), schema
    )


def _build_next_level(
    split_regions: DataFrame, unsplit_cells: DataFrame, keys: list[str]
) -> DataFrame:
    """Build the cells of the next level. An unsplit cell keeps its ID and has no split nodes."""
    children = split_regions.unionByName(
        unsplit_cells.select(*keys), allowMissingColumns=True
    )
    children = children.withColumnRenamed(CELL, "_parent")
    return materialise(children.withColumn(CELL, concat_ws(".", "_parent", "_number")))
