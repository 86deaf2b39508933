"""Pack line postings into binary blocks for the shuffle.

Shuffling one row per posting would cost more than filtering the postings.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from fadeline.llm.arrays import (
    unique_counts,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    segment_sums,
)
from fadeline.llm.batches import Columns, to_binary_array
from fadeline.llm.set_filters import bitmap_bytes
from fadeline.llm.words import as_bytes, mix64

PACKED_POSTINGS_SCHEMA = "pile long, records binary, bitmaps binary"

_LINE_DTYPES = {"doc": np.int64, "tie": np.int64, "line": np.int32, "size": np.int32}
_POSTING_DTYPE = np.dtype(
    [("cell", np.int64), *_LINE_DTYPES.items(), ("position", np.int32)]
)


def pack_postings(
    batches: Iterator[pa.RecordBatch], salts_by_token: pd.Series, num_buckets: int
) -> Iterator[Columns]:
    """Pack the postings of each batch of lines into one row per hash bucket (``pile``).

    ``salts_by_token`` gives the number of salts for each skewed token. Postings with the same
    salted key (``cell``) always go to the same bucket.
    """
    salt_counts = np.append(salts_by_token.to_numpy(), 1)
    for batch in batches:
        lengths = batch["prefix"].value_lengths().to_numpy()
        tokens = batch["prefix"].flatten().to_numpy()
        rows = segment_ids(lengths)
        salts = (
            batch["set"].to_numpy()[rows]
            % salt_counts[salts_by_token.index.get_indexer(tokens)]
        )
        salted_keys = salts << 32 | tokens.view(np.uint32)
        buckets = (mix64(salted_keys.view(np.uint64)) % num_buckets).astype(
            np.min_scalar_type(num_buckets)
        )
        order = np.argsort(buckets, kind="stable")

        records = np.empty(len(order), _POSTING_DTYPE)
        rows = rows[order]
        records["cell"] = salted_keys[order]
        records["position"] = concat_ranges(np.zeros_like(lengths), lengths)[order]
        for name in _LINE_DTYPES:
            records[name] = batch[name].to_numpy()[rows]
        bucket_ids, bucket_sizes = unique_counts(buckets)
        bitmap_sizes = segment_sums(
            bitmap_bytes(records["size"]), lengths_to_offsets(bucket_sizes)
        )
        yield {
            "pile": bucket_ids,
            "records": to_binary_array(
                records.tobytes(), bucket_sizes * _POSTING_DTYPE.itemsize
            ),
            "bitmaps": to_binary_array(
                batch["bitmap"].take(rows).buffers()[2], bitmap_sizes
            ),
        }


def unpack_postings(bucket: pa.Table) -> pa.RecordBatch:
    """Unpack the postings of one bucket, sorted by salted key (``cell``)."""
    records, bitmaps = (
        b"".join(as_bytes(bucket[name])) for name in ("records", "bitmaps")
    )
    records = np.frombuffer(records, _POSTING_DTYPE)
    order = np.argsort(records["cell"])
    columns = {name: records[name][order] for name in _POSTING_DTYPE.names}
    columns["bitmap"] = to_binary_array(bitmaps, bitmap_bytes(records["size"])).take(
        order
    )
    return pa.record_batch(columns)
