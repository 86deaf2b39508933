"""Distributed k-nearest-neighbour (kNN) join.

Each task holds at most one cell of examples and one slice of queries. Examples that exceed the cell
size are spatially partitioned (see ``cells``). A query first searches its home cell, whose k-th
distance gives an upper bound on the search radius, then searches only the other cells within that
radius. The result is exact even though most pairs are pruned. Based on Lu et al., "Efficient
Processing of k Nearest Neighbor Joins using MapReduce" (VLDB 2012), with bounding boxes as cells.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    inline,
    lit,
    monotonically_increasing_id,
    raise_error,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, StructField, StructType

from fadeline.errors import BadInputError
from fadeline.neighbours import block, parcels
from fadeline.neighbours.block import ABLATED_AXIS
from fadeline.neighbours.cells import CELL, CellTree, stored_at_root
from fadeline.operators.balancing import BLOCK, SLICE, deal
from fadeline.operators.joins import get_max_group_size
from fadeline.schema import CYCLE_KEY
from fadeline.session import defaulting
from fadeline.workspace import materialise

METRICS = ("euclidean", "manhattan")

# Maximum number of examples and queries that one task holds in memory at a time.
CELL_ROWS = 200_000
SLICE_ROWS = 50_000
# Query slices streamed per replica of a cell, so the replica is smaller than the queries it serves.
_STREAMED_SLICES = 10
# Indexing a block of examples takes about as long as running this many queries against it.
BLOCK_COST = 256
# Replicating this many examples to another task takes about as long as running one query.
_EXAMPLES_PER_QUERY = 8
# Serialised chunks are large rows. The default batch size would load several cells at once.
_BATCH_BYTES = ("spark.sql.execution.arrow.maxBytesPerBatch", "4m")

_Batches = Iterable[pa.RecordBatch]


@dataclass(frozen=True)
class ResultReducer:
    """Post-processing applied to queries and their neighbours within the task that produces them.

    ``step`` takes the result batches and ``schema`` as an Arrow schema, and returns batches with
    that schema.
    """

    step: Callable[[_Batches, pa.Schema], _Batches]
    schema: StructType


def nearest_neighbours(
    queries: DataFrame,
    examples: DataFrame | CellTree,
    k: int,
    metric: Column | str,
    *,
    carry: Sequence[str] = (),
    by: Sequence[str] = (),
    tie_order: Sequence[str] = CYCLE_KEY,
    ignore: Column | None = None,
    ablate: bool = False,
    apart: str | None = None,
    stretch: float = 1.0,
    cell_rows: int | None = None,
    summary: ResultReducer | None = None,
) -> DataFrame:
    """Replace the ``vector`` of each query with ``neighbours``, its ``k`` nearest examples.

    ``neighbours`` is an array of structs of ``distance`` and the example columns ``carry``, nearest
    first, and is shorter than ``k`` only if there are too few examples. Both sides are read more
    than once and should be cheap to compute. Vectors must be finite and of equal length.

    Args:
        examples: rows with a ``vector``, or the result of ``build_search_index``.
        metric: one of ``METRICS``, or a column with the metric name for each query.
        by: join keys; a query only matches examples with the same values.
        tie_order: columns that uniquely identify an example and break distance ties.
        ignore: a column with the zero-based axis to exclude from each query's distances.
        ablate: runs each query once with all axes and once without each axis, in a single search.
            The added ``ABLATED_AXIS`` column holds -1 or the excluded axis. Mutually exclusive
            with ``ignore``.
        apart: a column on both sides; a query never matches examples with the same value.
        stretch: approximation factor. Above 1, more of the search is pruned, and each neighbour may
            be up to that many times as far as the true neighbour of the same rank. At infinity, a
            query only searches a bounded number of nearby examples and may find fewer than ``k``.
        cell_rows: maximum examples per cell, ``CELL_ROWS`` by default. It only affects the result
            when ``stretch`` is above 1, by determining where the search is pruned.
        summary: a reducer applied in the task, so long neighbour lists never become Spark rows.
    """
    if ablate and ignore is not None:
        raise BadInputError(
            "a search can leave out a given position or each in turn, not both"
        )
    if ablate:
        queries = queries.withColumn(ABLATED_AXIS, lit(-1))
    kept = [name for name in queries.columns if name != "vector"]
    unknown_metric_error = raise_error(concat(lit("unknown metric: "), lit(metric)))
    power = when(lit(metric) == "manhattan", 1).when(lit(metric) == "euclidean", 2)
    probes = queries.withColumns(
        {
            "_power": power.otherwise(unknown_metric_error),
            "_ignored": lit(-1) if ignore is None else coalesce(ignore, lit(-1)),
            "_reach": lit(float("inf")),
        }
    )
    if isinstance(examples, DataFrame):
        required_cols = dict.fromkeys(
            [*by, *tie_order, *carry, *([apart] if apart else []), "vector"]
        )
        block_rows = get_max_group_size(examples, by)
        examples = build_search_index(
            examples.select(*required_cols),
            k,
            by,
            tie_order,
            apart,
            cell_rows,
            block_rows,
        )
    if isinstance(examples, CellTree):
        block_rows = examples.cell_rows
    search = _KnnSearch(
        k, list(by), list(carry), list(tie_order), apart, stretch, block_rows
    )
    if isinstance(examples, CellTree) and stretch == float("inf"):
        return search.in_cells(examples.at_home(probes), examples, kept, summary)
    if isinstance(examples, CellTree):
        return search.across_cells(probes, examples, kept, summary)
    return search.in_blocks(probes, examples, search.by, kept, summary)


def build_search_index(
    examples: DataFrame,
    k: int,
    by: Sequence[str] = (),
    tie_order: Sequence[str] = CYCLE_KEY,
    apart: str | None = None,
    cell_rows: int | None = None,
    max_group_size: int | None = None,
) -> DataFrame | CellTree:
    """Build a ``CellTree``, or return the examples unchanged if every group fits in one cell.

    The result can be reused for any search with the same arguments, or with a smaller ``k``.
    ``max_group_size`` is the row count of the largest group, if already known.
    """
    cell_rows = cell_rows or CELL_ROWS
    if (max_group_size or get_max_group_size(examples, by)) <= cell_rows:
        return examples
    deduplicate = partial(
        _drop_excess_duplicates, k=k, by=by, tie_order=tie_order, apart=apart
    )
    return CellTree.grow(examples, list(by), cell_rows, deduplicate)


@dataclass(frozen=True)
class _KnnSearch:
    k: int
    by: list[str]
    carry: list[str]
    tie_order: list[str]
    apart: str | None
    stretch: float
    block_rows: int

    def in_blocks(
        self,
        probes: DataFrame,
        examples: DataFrame,
        keys: list[str],
        kept: list[str],
        summary: ResultReducer | None = None,
    ) -> DataFrame:
        """For each probe, search the block of examples with the same ``keys``."""
        task, schema = self._task(probes, examples, kept, summary)
        arrow_schema = to_arrow_schema(schema)

        def search_group(queries: pa.Table, candidates: pa.Table) -> pa.Table:
            batches = [
                *candidates.to_batches(),
                *queries.sort_by("_power").to_batches(),
            ]
            return pa.Table.from_batches(task(batches), arrow_schema)

        *sides, num_slices = self._dealt(probes, examples, keys, kept, SLICE_ROWS)
        left, right = (side.repartitionById(num_slices, SLICE) for side in sides)
        # Both sides often derive from one table; re-alias the columns to avoid an ambiguous cogroup.
        left = left.toDF(*left.columns)
        right = right.toDF(*right.columns)
        cogrouped = left.groupBy(BLOCK, SLICE).cogroup(right.groupBy(BLOCK, SLICE))
        return cogrouped.applyInArrow(search_group, schema)

    def in_cells(
        self,
        probes: DataFrame,
        tree: CellTree,
        kept: list[str],
        summary: ResultReducer | None,
    ) -> DataFrame:
        """Search like ``in_blocks``, but in a tree, which is too large to replicate per slice."""
        task, schema = self._task(probes, tree.examples, kept, summary)
        keys = [*self.by, CELL]
        slice_rows = _STREAMED_SLICES * SLICE_ROWS
        examples, unpack = tree.examples, iter
        if tree.packed is not None:
            examples, unpack = tree.packed, partial(
                parcels.unpack_cells, fields=self._fields()
            )
        left, right, num_slices = self._dealt(probes, examples, keys, kept, slice_rows)
        combined_df = left.unionByName(right, allowMissingColumns=True).repartitionById(
            num_slices, SLICE
        )
        # Sorting on a single numeric key is much faster than sorting on two.
        sorted_df = combined_df.sortWithinPartitions(
            col(BLOCK) * (len(METRICS) + 1) + col("_power")
        )
        return sorted_df.drop(SLICE).mapInArrow(lambda rows: task(unpack(rows)), schema)

    def across_cells(
        self,
        probes: DataFrame,
        tree: CellTree,
        kept: list[str],
        summary: ResultReducer | None,
    ) -> DataFrame:
        """Search the home cell, then the remote cells within the radius, and merge the results."""
        # The merge needs the tie_order columns to break distance ties.
        tie_aware_search = replace(
            self, carry=list(dict.fromkeys([*self.tie_order, *self.carry]))
        )
        with defaulting(probes.sparkSession, *_BATCH_BYTES):
            home_results = tie_aware_search._home_parcels(probes, tree, kept)

        remote_probes = home_results.select(CELL, "_parcel", inline("_travellers"))
        routed_probes = tree.within_reach(
            self._with_reach(remote_probes, tree.sample), self.stretch
        )
        serialiser = ResultReducer(
            parcels.pack_visits, home_results.select("_parcel", "_contents").schema
        )
        query_id_cols = [
            name
            for name in ("_parcel", "_place", ABLATED_AXIS)
            if name in routed_probes.columns
        ]
        with defaulting(probes.sparkSession, *_BATCH_BYTES):
            remote_results = materialise(
                tie_aware_search.in_cells(
                    routed_probes, tree, query_id_cols, serialiser
                )
            )

        all_results = home_results.selectExpr("_parcel", "_contents", "false AS _away")
        all_results = all_results.union(remote_results.withColumn("_away", lit(True)))
        return self._merged(
            all_results, self._output(probes, tree.examples, kept), summary
        )

    def _home_parcels(
        self, probes: DataFrame, tree: CellTree, kept: list[str]
    ) -> DataFrame:
        """Search each query's home cell and store the results in ``parcels.pack_home`` format."""
        probes = tree.at_home(probes).withColumn("_home", col(CELL))
        match_cols = dict.fromkeys([*self.by, *([self.apart] if self.apart else [])])
        probe_cols = [*match_cols, "_home", "vector", "_power", "_ignored"]
        if ABLATED_AXIS in kept:
            probe_cols.append(ABLATED_AXIS)
        remote_probes = probes.selectExpr("*", "0 AS _place").select(
            *probe_cols, "_reach", "_place"
        )
        schema = StructType().add("_contents", BinaryType())
        schema.add("_travellers", ArrayType(remote_probes.schema))
        serialiser = ResultReducer(
            partial(parcels.pack_home, kept=kept, k=self.k), schema
        )
        home_results = self.in_cells(
            probes, tree, list(dict.fromkeys([*kept, *probe_cols])), serialiser
        )
        return stored_at_root(
            home_results.withColumn("_parcel", monotonically_increasing_id())
        )

    def _merged(
        self, results: DataFrame, schema: StructType, summary: ResultReducer | None
    ) -> DataFrame:
        """Merge the partial results for each ``_parcel`` ID into the final neighbour lists."""
        merge_args = (to_arrow_schema(schema), self.k, self.tie_order)
        task, schema = _compose_with_reducer(
            lambda rows: parcels.merge(rows, *merge_args), schema, summary
        )
        arrow_schema = to_arrow_schema(schema)

        def merge_group(rows: pa.Table) -> pa.Table:
            return pa.Table.from_batches(task(rows.to_batches()), arrow_schema)

        return results.groupBy("_parcel").applyInArrow(merge_group, schema)

    def _output(
        self, probes: DataFrame, examples: DataFrame, kept: list[str]
    ) -> StructType:
        """Return the output schema: the ``kept`` query columns plus ``neighbours``."""
        carry_schema = examples.select(*self.carry).schema
        neighbour_type = StructType(
            [StructField("distance", DoubleType()), *carry_schema]
        )
        neighbours_field = StructField("neighbours", ArrayType(neighbour_type))
        return StructType([*probes.select(*kept).schema, neighbours_field]).toNullable()

    def _task(
        self,
        probes: DataFrame,
        examples: DataFrame,
        kept: list[str],
        summary: ResultReducer | None,
    ) -> tuple[Callable[[_Batches], _Batches], StructType]:
        """Return the search function that each task runs on its rows, and its output schema."""
        schema = self._output(probes, examples, kept)
        search_args = (
            to_arrow_schema(schema),
            self.k,
            self.tie_order,
            self.apart,
            self.stretch,
        )
        return _compose_with_reducer(
            lambda rows: block.search_blocks(rows, *search_args), schema, summary
        )

    def _dealt(
        self,
        probes: DataFrame,
        examples: DataFrame,
        keys: list[str],
        kept: list[str],
        rows: int,
    ) -> tuple[DataFrame, DataFrame, int]:
        """Return both sides in ``block.search_blocks`` input format, and the number of slices.

        Examples that are already serialised stay serialised.
        """
        salt = xxhash64(*probes.columns)
        copy_cost = math.ceil(self.block_rows / _EXAMPLES_PER_QUERY)
        left, right, num_slices = deal(
            probes, examples, keys, salt, rows, BLOCK_COST, copy_cost
        )
        # Share one vector column, since a second would be null for all examples. Spark takes
        # quadratic time to transfer consecutive null arrays to Python.
        probe_cols = dict.fromkeys(
            filter(None, [*kept, "_ignored", "_reach", self.apart])
        )
        probe_struct = struct(*(name for name in probe_cols if name != "vector")).alias(
            "_probe"
        )
        left = left.select(SLICE, BLOCK, "_power", "vector", probe_struct)
        example_cols = ["vector", struct(*self._fields()).alias("_example")]
        payload_cols = example_cols if "vector" in examples.columns else ["_contents"]
        return (
            left,
            right.select(SLICE, BLOCK, lit(0).alias("_power"), *payload_cols),
            num_slices,
        )

    def _fields(self) -> list[str]:
        """Return the example columns that the search needs besides ``vector``."""
        return list(
            dict.fromkeys(filter(None, [*self.tie_order, *self.carry, self.apart]))
        )

    def _with_reach(self, probes: DataFrame, sample: DataFrame) -> DataFrame:
        """Give each query a search radius (``_reach``) covering k examples, or infinity if unknown.

        If the home cell had too few matches, which happens when ``apart`` excludes most of a cell,
        the radius comes from a sample of all examples. This avoids searching every cell.
        """
        has_radius = col("_reach") < float("inf")
        unbounded_df = probes.filter(~has_radius)
        if unbounded_df.isEmpty():
            return probes
        columns = probes.drop("_reach", ABLATED_AXIS).columns
        kth_distance = (
            f"coalesce(get(neighbours, {self.k - 1}).distance, double('infinity'))"
        )
        estimated_df = self.in_blocks(unbounded_df, sample, self.by, columns)
        estimated_df = estimated_df.selectExpr(
            *columns, f"{kth_distance} * {self.stretch} AS _reach"
        )
        if ABLATED_AXIS in probes.columns:
            estimated_df = estimated_df.withColumn(ABLATED_AXIS, lit(-1))
        # Materialise so that the next step does not need a second Python worker in the same task.
        return probes.filter(has_radius).unionByName(materialise(estimated_df))


def _compose_with_reducer(
    task: Callable[[_Batches], _Batches],
    schema: StructType,
    summary: ResultReducer | None,
) -> tuple[Callable[[_Batches], _Batches], StructType]:
    """Append ``summary``, if given, to ``task`` and return the function and its output schema."""
    if summary is None:
        return task, schema
    schema = summary.schema.toNullable()
    reduce_fn = summary.step
    arrow_schema = to_arrow_schema(schema)
    return lambda batches: reduce_fn(task(batches), arrow_schema), schema


def _drop_excess_duplicates(
    examples: DataFrame,
    k: int,
    by: Sequence[str],
    tie_order: Sequence[str],
    apart: str | None,
) -> DataFrame:
    """Limit duplicates of each vector if any vector is heavily duplicated.

    Identical vectors cannot be split across cells, but only the first k can ever be neighbours.
    When a query excludes one value of ``apart``, k duplicates per value and 2k in total suffice.
    """
    vector_hash = xxhash64(*by, "vector")
    max_duplicates = get_max_group_size(
        examples.select(vector_hash.alias("digest")), ["digest"]
    )
    if max_duplicates <= max(k, CELL_ROWS // 64):
        return examples
    # Put the hash first so that the sort avoids most full-vector comparisons.
    dedup_keys = [vector_hash, *by, "vector"]
    if apart is None:
        return materialise(_first_rows(examples, dedup_keys, tie_order, k))
    limited_df = _first_rows(examples, [*dedup_keys, apart], tie_order, k)
    return materialise(_first_rows(limited_df, dedup_keys, tie_order, 2 * k))


def _first_rows(
    rows: DataFrame,
    partition_cols: Sequence[Column | str],
    order: Sequence[str],
    count: int,
) -> DataFrame:
    """Return the first ``count`` rows of each group.

    Spark also applies this limit before the shuffle, so skewed groups are trimmed on the map side.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(*order)
    )
    return (
        rows.withColumn("_position", row_number)
        .filter(f"_position <= {count}")
        .drop("_position")
    )
