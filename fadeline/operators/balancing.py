"""Skew handling for many-to-many joins: distribute the work evenly across tasks.

Each key on the probe side gets a contiguous range of offsets, and the full range is split into
equal slices. A hot key is salted across many slices, while small keys share one. Build-side rows
are replicated to every slice that their key overlaps, so only hot keys incur replication. When
replication is expensive, a large key gets dedicated slices, but only as many as its work justifies.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    zeroifnull,
)

from fadeline.operators import joins
from fadeline.operators.ordering import with_running_total
from fadeline.workspace import materialise

SLICE = "_slice"
BLOCK = "_block"
# Up to this many keys, counts are collected and offsets are computed on the driver.
FEW_KEYS = 10_000
_LOOKUPS_PER_SLICE = 2_000_000
# When this many keys share a slice, replicating the key on its boundary twice costs little.
_KEY_SHARING_THRESHOLD = 16


def balance_join_inputs(
    probe_df: DataFrame,
    build_df: DataFrame,
    keys: Sequence[str],
    salt: Column,
    slice_rows: int,
    key_cost: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Co-partition both sides by the additional join key ``SLICE``.

    Args:
        probe_df: the side whose rows are distributed across slices.
        build_df: the side that is replicated. Rows whose key is not in ``probe_df`` are dropped.
        salt: a hash of each ``probe_df`` row that sets its offset within its key's range.
        slice_rows: maximum ``probe_df`` rows per slice, subject to how uniform the hash is.
            Slices are smaller if cores would otherwise be idle.
        key_cost: the fixed overhead per key, measured in rows.
    """
    *sides, num_slices = deal(probe_df, build_df, keys, salt, slice_rows, key_cost)
    return tuple(side.drop(BLOCK).repartitionById(num_slices, SLICE) for side in sides)


def deal(
    probe_df: DataFrame,
    build_df: DataFrame,
    keys: Sequence[str],
    salt: Column,
    slice_rows: int,
    key_cost: int = 0,
    copy_cost: int = 0,
) -> tuple[DataFrame, DataFrame, int]:
    """Assign slices as in ``balance_join_inputs``; return the unshuffled sides and the slice count.

    Rows also get ``BLOCK``, a numeric surrogate for their key, which is 0 if the key has a null.
    ``copy_cost`` is the cost of replicating a key's ``build_df`` rows, in ``probe_df`` rows.
    """
    cores = probe_df.sparkSession.sparkContext.defaultParallelism
    config = _SliceConfig(cores, slice_rows, key_cost, copy_cost)
    if keys:
        lengths = probe_df.groupBy(*keys).agg((count("*") + key_cost).alias("_length"))
        offsets, total, slice_size = _compute_key_offsets(lengths, keys, config)
        probe_df = probe_df.join(offsets, list(keys), "left")
        build_df = build_df.join(offsets, list(keys))
    else:
        row_count = max(probe_df.count(), 1)
        total, slice_size = config.stretches(np.array([row_count])).item(), config.size(
            row_count
        )
        offsets = {"_length": lit(total), "_end": lit(total)}
        probe_df = probe_df.withColumns(offsets)
        build_df = build_df.withColumns(offsets)
    num_slices = max(math.ceil(total / slice_size), 1)

    def get_slice_id(offset: Column) -> Column:
        return zeroifnull(floor(offset / slice_size)).cast("int")

    start = expr("_end - _length")
    end = col("_end")
    salted_df = probe_df.withColumn(SLICE, get_slice_id(start + pmod(salt, "_length")))
    replicated_df = build_df.withColumn(
        SLICE, explode(sequence(get_slice_id(start), get_slice_id(end - 1)))
    )
    left, right = (
        side.withColumn(BLOCK, zeroifnull(end).cast("bigint")).drop("_length", "_end")
        for side in (salted_df, replicated_df)
    )
    return left, right, num_slices


def join_lookup_table(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt: Column,
    how: str = "inner",
) -> DataFrame:
    """Join a lookup table with few rows per key, using a broadcast if small or else salting."""
    if joins.estimate_table_bytes(lookup_df) <= joins.BROADCAST_BYTES:
        return df.join(broadcast(lookup_df), list(keys), how)
    df, lookup_df = balance_join_inputs(df, lookup_df, keys, salt, _LOOKUPS_PER_SLICE)
    return df.join(lookup_df, [*keys, SLICE], how).drop(SLICE)


@dataclass(frozen=True)
class _SliceConfig:
    """Slice sizing rules, based on the arguments of ``deal``."""

    cores: int
    slice_rows: int
    key_cost: int
    copy_cost: int

    def size(self, total: int) -> int:
        """Return the slice size for keys whose lengths sum to ``total``."""
        waves = max(math.ceil(total / (self.cores * self.slice_rows)), 1)
        even_size = math.ceil(total / (self.cores * waves))
        return min(max(even_size, 2 * self.key_cost, 1), self.slice_rows)

    def stretches(self, lengths: np.ndarray) -> np.ndarray:
        """Return the size of each key's offset range: its length, or whole slices for a large key.

        A large key gets its proportional share of slices, capped by the replication cost, but
        always enough to stay within ``slice_rows``.
        """
        if not self.copy_cost:
            return lengths
        total = int(lengths.sum())
        slice_size = self.size(total)
        proportional_slices = lengths * math.ceil(total / slice_size) // total
        min_slices = np.ceil(lengths / self.slice_rows).astype(int)
        num_slices = np.maximum(
            np.minimum(proportional_slices, lengths // self.copy_cost), min_slices
        )
        is_large = (lengths - self.key_cost) * _KEY_SHARING_THRESHOLD > slice_size
        return np.where(is_large, num_slices * slice_size, lengths)


def _compute_key_offsets(
    lengths: DataFrame, keys: Sequence[str], config: _SliceConfig
) -> tuple[DataFrame, int, int]:
    """Return each key with its ``_end`` offset, the total length and the slice size."""
    collected = lengths.limit(FEW_KEYS + 1).toArrow()
    if len(collected) <= FEW_KEYS:
        key_lengths = collected["_length"].to_numpy()
        range_sizes = config.stretches(key_lengths)
        slice_size = config.size(int(key_lengths.sum()))
        # Put keys that fill whole slices first, so that they align with slice boundaries.
        order = np.argsort(range_sizes % slice_size > 0, stable=True)
        offsets = (
            collected.select(keys)
            .append_column("_length", pa.array(range_sizes))
            .take(order)
        )
        offsets = offsets.append_column("_end", pa.array(np.cumsum(range_sizes[order])))
        return (
            broadcast(lengths.sparkSession.createDataFrame(offsets)),
            int(range_sizes.sum()),
            slice_size,
        )
    offsets = materialise(with_running_total(lengths, keys, "_length", "_end"))
    total = offsets.agg(F.max("_end")).first()[0]
    return joins.broadcast_if_small(offsets), total, config.size(total)
