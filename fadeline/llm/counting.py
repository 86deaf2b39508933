"""Corpus-wide key counts, and per-document sums of values looked up by key."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, struct, xxhash64

from fadeline.llm.arrays import (
    unique_counts,
    lengths_to_offsets,
    run_start_mask,
    segment_sums,
)
from fadeline.llm.batches import (
    Columns,
    Kernel,
    map_batches,
    map_rows,
    chunk_by_text_size,
)
from fadeline.llm.corpus import with_struct_fields
from fadeline.llm.joins import most_frequent
from fadeline.workspace import store

# Number of keys a task buffers for map-side aggregation before the shuffle.
TALLY_KEYS = 2**21
# Maximum number of hot (most frequent) keys to broadcast.
HEAD_KEYS = 2**20
_COUNT_CHUNK_BYTES = 2**21

# Maps texts to a flat array of their 64-bit keys and each text's offset into that array.
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
_KeyCounts = tuple[np.ndarray, np.ndarray]


def count_keys(texts: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
    """Count each ``key`` in all texts (``copies``) and in ``training`` rows (``trained``)."""

    def partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        chunks = chunk_by_text_size(batches, _COUNT_CHUNK_BYTES)
        for keys, counts in _compact_counts(
            partial for chunk in chunks for partial in count_chunk(chunk)
        ):
            yield {"key": keys, "copies": counts[0], "trained": counts[1]}

    def count_chunk(chunk: pa.RecordBatch) -> Iterator[_KeyCounts]:
        training_mask = chunk["training"].to_numpy(zero_copy_only=False)
        for is_training in np.unique(training_mask):
            keys, counts = unique_counts(
                extract_keys(chunk["text"].filter(training_mask == is_training))[0]
            )
            yield keys, np.stack([counts, counts * is_training])

    partial_df = map_batches(
        texts, "key long, copies long, trained long", partial_counts
    )
    return partial_df.groupBy("key").agg(
        *(F.sum(name).alias(name) for name in ("copies", "trained"))
    )


def sum_by_key(
    texts: DataFrame,
    extract_keys: KeyExtractor,
    lookup_df: DataFrame,
    value_cols: Sequence[str],
) -> DataFrame:
    """Replace ``text`` with ``n_keys`` and the sums of ``value_cols`` over the text's keys.

    ``lookup_df`` is a stored table with a row for every key, including its ``copies`` count. It
    can be any size: only the most frequent keys are broadcast, and each text's rare keys are
    resolved with a join. Keeping the hot keys out of that join avoids skew.
    """
    hot_lookup = most_frequent(lookup_df, HEAD_KEYS)
    hot_lookup = hot_lookup.select(
        "key", *(col(name).cast("double") for name in value_cols)
    ).toArrow()
    broadcast_lookup = texts.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in hot_lookup]
    )

    def make_kernel() -> Kernel:
        hot_keys, *columns = broadcast_lookup.value
        index, columns = pd.Index(hot_keys), [
            np.append(column, 0.0) for column in columns
        ]

        def sum_hot_keys(chunk: pa.RecordBatch) -> Columns:
            keys, offsets = extract_keys(chunk["text"])
            positions = index.get_indexer(keys)
            rare_keys = pa.ListArray.from_arrays(
                lengths_to_offsets(segment_sums(positions < 0, offsets)),
                keys[positions < 0],
            )
            totals = {
                name: segment_sums(column[positions], offsets)
                for name, column in zip(value_cols, columns)
            }
            return totals | {"n_keys": np.diff(offsets), "rare": rare_keys}

        return sum_hot_keys

    schema = ", ".join(
        [*(f"{name} double" for name in value_cols), "n_keys long, rare array<long>"]
    )
    partial_df = with_struct_fields(
        texts, map_rows(schema, make_kernel, text=col("text"))
    ).drop("text")
    partial_df = store(partial_df, "partial-sums")
    passthrough_cols = [
        name for name in partial_df.columns if name not in (*value_cols, "rare")
    ]
    partial_df = partial_df.withColumns(
        {"file": xxhash64("_metadata.file_name"), "row": col("_metadata.row_index")}
    )
    rare_df = partial_df.select("file", "row", explode("rare").alias("key")).join(
        lookup_df, "key"
    )
    rare_sums_df = rare_df.groupBy("file", "row").agg(
        struct(*(F.sum(c).alias(c) for c in value_cols)).alias("rest")
    )
    totals = (
        (col(c) + coalesce(col("rest")[c], lit(0.0))).alias(c) for c in value_cols
    )
    return partial_df.join(rare_sums_df, ["file", "row"], "left").select(
        *passthrough_cols, *totals
    )


def _compact_counts(partials: Iterable[_KeyCounts]) -> Iterator[_KeyCounts]:
    """Merge partial counts into fewer, larger batches with the same totals."""
    buffer = []
    for partial in partials:
        buffer.append(partial)
        if sum(len(keys) for keys, _ in buffer) >= TALLY_KEYS:
            buffer = [_merge_counts(buffer)]
            if 2 * len(buffer[0][0]) >= TALLY_KEYS:
                yield buffer.pop()
    if buffer:
        yield _merge_counts(buffer)


def _merge_counts(partials: Sequence[_KeyCounts]) -> _KeyCounts:
    keys, counts = (np.concatenate(parts, axis=-1) for parts in zip(*partials))
    order = np.argsort(keys, kind="stable")
    run_starts = np.flatnonzero(run_start_mask(keys[order]))
    return keys[order[run_starts]], np.stack(
        [np.add.reduceat(row[order], run_starts) for row in counts]
    )
