"""Task-level serialisation of examples and neighbour lists, and merging of partial results.

A neighbour list is many times larger than its query, so intermediate lists are stored and shuffled
as one compressed columnar payload (a "parcel") per batch. The examples of a cell are serialised in
chunks too, because Spark's per-row shuffle overhead far exceeds its per-byte cost.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Counts up from -1 over an ablated query's consecutive variants. Only the first is sent to remote
# cells, where it represents all of them.
_ABLATED_AXIS = "_left_out"
_EXAMPLES_PER_CHUNK = 2500


def serialise_cell(
    examples: pa.Table, bounding_boxes: pa.Table, schema: pa.Schema, kept: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield rows with a cell's keys and either two box corners or serialised ``kept`` columns."""
    yield from pa.table(
        [*bounding_boxes.columns, [None] * len(bounding_boxes)], schema=schema
    ).to_batches()
    for chunk in examples.to_batches(_EXAMPLES_PER_CHUNK):
        keys = chunk.select(schema.names[:-3])[:1]
        payload = _serialise_batch(chunk.select(kept), None)
        yield pa.record_batch([*keys.columns, [None], [None], [payload]], schema=schema)


def unpack_cells(
    batches: Iterable[pa.RecordBatch], fields: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Expand each payload into example rows, with ``fields`` in an ``_example`` struct.

    Rows without a payload are passed through in order.
    """
    for batch in batches:
        passthrough = batch.drop_columns("_contents")
        start = 0
        for row_index in pc.indices_nonzero(batch["_contents"].is_valid()).to_pylist():
            yield passthrough[start:row_index]
            examples, start = (
                _deserialise_batch(batch["_contents"][row_index]),
                row_index + 1,
            )
            key_arrays = {
                n: pa.repeat(batch[n][row_index], len(examples))
                for n in ("_block", "_power")
            }
            example_structs = examples.select(fields).to_struct_array()
            yield pa.record_batch(
                {
                    **key_arrays,
                    "vector": examples["vector"],
                    "_example": example_structs,
                }
            )
        yield passthrough[start:]


def pack_home(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema, kept: Sequence[str], k: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per batch: its serialised home-cell results and its probes for remote cells.

    The payload holds the ``kept`` columns and neighbour lists. Each probe has its query's row index
    in the payload as ``_place`` and its k-th distance as ``_reach``.
    """
    for batch in batches:
        neighbours, fields = batch["neighbours"], list(schema.types[1].value_type)
        counts = neighbours.value_lengths().to_numpy()
        has_k = counts == k
        radii = np.full(len(batch), np.inf)
        radii[has_k] = (
            neighbours.flatten()
            .field("distance")
            .to_numpy()[counts.cumsum()[has_k] - 1]
        )
        extra_cols = {"_place": np.arange(len(batch), dtype=np.int32), "_reach": radii}
        columns = [
            pa.array(extra_cols[f.name]) if f.name in extra_cols else batch[f.name]
            for f in fields
        ]
        remote_probes = pa.StructArray.from_arrays(columns, fields=fields)
        if _ABLATED_AXIS in kept:
            remote_probes = remote_probes.filter(pc.equal(batch[_ABLATED_AXIS], -1))
        probe_list = pa.ListArray.from_arrays(
            [0, len(remote_probes)], remote_probes, schema.types[1]
        )
        payload = _serialise_batch(batch.select([*kept, "neighbours"]))
        yield pa.record_batch([[payload], probe_list], schema=schema)


def pack_visits(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Serialise remote-cell matches per batch and ``_parcel``. Most probes have no matches."""
    for batch in batches:
        matches = batch.filter(
            pc.greater(batch["neighbours"].value_lengths(), 0)
        ).sort_by("_parcel")
        parcel_ids, starts = np.unique(matches["_parcel"].to_numpy(), return_index=True)
        groups = [
            matches[start:stop] for start, stop in pairwise([*starts, len(matches)])
        ]
        if groups:
            payloads = [
                _serialise_batch(
                    _explode_neighbours(
                        _get_query_positions(group), group["neighbours"]
                    )
                )
                for group in groups
            ]
            yield pa.record_batch([parcel_ids, payloads], schema=schema)


def merge(
    batches: Iterable[pa.RecordBatch],
    schema: pa.Schema,
    k: int,
    tie_order: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    """Merge one home payload with its remote (``_away``) results, keeping the top k per query."""
    home_payload, *remote_payloads = pa.Table.from_batches(batches).sort_by("_away")[
        "_contents"
    ]
    queries = _deserialise_batch(home_payload)
    candidates = [
        _explode_neighbours(
            pa.array(np.arange(len(queries), dtype=np.int32)), queries["neighbours"]
        )
    ]
    for count, payload in enumerate(remote_payloads, start=1):
        candidates.append(_deserialise_batch(payload))
        if count == len(remote_payloads) or sum(map(len, candidates)) > 3 * k * len(
            queries
        ):
            candidates = [_select_top_k(pa.concat_batches(candidates), k, tie_order)]
    (nearest,), list_type = candidates, schema.types[-1]
    fields = list(list_type.value_type)
    entries = pa.StructArray.from_arrays(
        [nearest[f.name] for f in fields], fields=fields
    )
    offsets = np.searchsorted(nearest["_place"].to_numpy(), np.arange(len(queries) + 1))
    neighbours = pa.ListArray.from_arrays(
        offsets.astype(np.int32), entries, type=list_type
    )
    yield pa.record_batch([*queries.columns[:-1], neighbours], schema=schema)


def _get_query_positions(matches: pa.RecordBatch) -> pa.Array:
    """Return the row index in the home payload of the query behind each remote result."""
    if _ABLATED_AXIS not in matches.schema.names:
        return matches["_place"]
    return pa.array(
        matches["_place"].to_numpy() + matches[_ABLATED_AXIS].to_numpy() + 1
    )


def _explode_neighbours(
    positions: pa.Array, neighbours: pa.ListArray
) -> pa.RecordBatch:
    """Return one row per neighbour, with its query's row index as ``_place``."""
    repeated = np.repeat(positions.to_numpy(), neighbours.value_lengths().to_numpy())
    return pa.RecordBatch.from_struct_array(neighbours.flatten()).append_column(
        "_place", repeated
    )


def _select_top_k(
    candidates: pa.RecordBatch, k: int, tie_order: Sequence[str]
) -> pa.RecordBatch:
    sort_keys = [(name, "ascending") for name in ("_place", "distance", *tie_order)]
    counts = np.bincount(candidates["_place"].to_numpy())
    rank = np.arange(len(candidates)) - np.repeat(counts.cumsum() - counts, counts)
    return candidates.take(pc.sort_indices(candidates, sort_keys).to_numpy()[rank < k])


def _serialise_batch(rows: pa.RecordBatch, compression: str | None = "zstd") -> bytes:
    options = pa.ipc.IpcWriteOptions(compression=compression, use_threads=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_batch(rows)
    return sink.getvalue().to_pybytes()


def _deserialise_batch(payload: pa.BinaryScalar) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(payload.as_py(), options=options).read_next_batch()
