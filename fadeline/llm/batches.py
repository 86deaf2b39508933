"""Helpers for running NumPy code on Spark's Arrow batches in bounded-size chunks."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fadeline.llm.arrays import lengths_to_offsets, run_start_mask, slice_by_budget

# Small chunks keep NumPy arrays in the CPU cache; large chunks amortise work per distinct word.
CHUNK_BYTES = 2**18
LARGE_CHUNK_BYTES = 2**21
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000

Columns = Mapping[str, Any]
Kernel = Callable[[pa.RecordBatch], Columns]


def map_rows(
    schema: str,
    kernel_factory: Callable[[], Kernel],
    chunk_bytes: int = CHUNK_BYTES,
    **inputs: Column,
) -> Column:
    """Compute a struct column from ``inputs`` with an Arrow UDF. One input must be named ``text``.

    Each task calls ``kernel_factory`` once. The returned kernel maps a chunk of input rows to the
    struct's fields, with one result per row.
    """
    spark_schema, fields = _prepare_arrow_schema(schema)

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for chunk in chunk_by_text_size(
            map(pa.RecordBatch.from_struct_array, batches), chunk_bytes
        ):
            yield _to_record_batch(kernel(chunk), fields).to_struct_array()

    input_struct = struct(*(column.alias(name) for name, column in inputs.items()))
    return arrow_udf(compute, spark_schema)(input_struct)


def map_batches(
    df: DataFrame,
    schema: str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
) -> DataFrame:
    """Apply ``func`` to each partition's batches; it yields any number of rows in columnar form."""
    spark_schema, fields = _prepare_arrow_schema(schema)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_to_record_batch(columns, fields) for columns in func(batches))

    compute.__name__ = func.__name__
    return df.mapInArrow(compute, spark_schema)


def map_groups(
    df: DataFrame, key: str, schema: str, func: Callable[[pa.Table], Columns]
) -> DataFrame:
    """Group by ``key`` and apply ``func`` to each group. Every group must fit in memory."""
    spark_schema, fields = _prepare_arrow_schema(schema)
    return df.groupBy(key).applyInArrow(
        lambda group: pa.table(_to_record_batch(func(group), fields)), spark_schema
    )


def chunk_by_text_size(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of at most ``chunk_bytes`` of text; a longer text gets its own."""
    for batch in batches:
        for row_slice in slice_by_budget(
            pc.binary_length(batch["text"]).to_numpy(), chunk_bytes
        ):
            yield batch[row_slice]


def cluster_by_key(df: DataFrame, key: str) -> DataFrame:
    """Repartition and sort by ``key`` so each group is contiguous, as ``chunk_by_group`` needs."""
    return df.repartition(key).sortWithinPartitions(key)


def chunk_by_group(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield chunks of about ``target_rows`` rows clustered by ``key``, never splitting a group."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= target_rows:
            combined = pa.concat_batches(buffer)
            last_group_start = int(
                np.flatnonzero(run_start_mask(combined[key].to_numpy()))[-1]
            )
            if last_group_start:
                yield combined[:last_group_start]
            buffer = [combined[last_group_start:]]
            num_rows = num_rows - last_group_start
    if num_rows:
        yield pa.concat_batches(buffer)


def take_rows(
    batch: pa.RecordBatch, col_names: Iterable[str], indices: np.ndarray
) -> dict[str, pa.Array]:
    """Return the named columns of ``batch`` at the given row indices."""
    return {name: batch[name].take(indices) for name in col_names}


def to_binary_array(data: bytes | pa.Buffer, sizes: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from consecutive slices of ``data``."""
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(sizes).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def _prepare_arrow_schema(schema: str) -> tuple[StructType, pa.Schema]:
    """Return the Spark and Arrow schemas, and cap the Arrow batch size unless already configured.

    Every task holds a few off-heap copies of a batch, and Spark's default limit is 64 MB.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)
    spark_schema = StructType.fromDDL(schema)
    return spark_schema, to_arrow_schema(spark_schema)


def _to_record_batch(columns: Columns, fields: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [columns[name] for name in fields.names], schema=fields
    )
