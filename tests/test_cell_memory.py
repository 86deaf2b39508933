"""Tests that task memory is bounded by the size of one cell, not the number of examples."""

import tracemalloc

import numpy as np
import pyarrow as pa

from fadeline.neighbours import block, parcels
from fadeline.neighbours.join import CELL_ROWS
from tests.test_block_search import (
    make_record_batch,
    make_correlated_features,
    run_block_search,
)

CORNER_TYPE = pa.list_(pa.float64())
BOUNDING_BOX_SCHEMA = pa.schema(
    [("_block", pa.int64()), ("low", CORNER_TYPE), ("high", CORNER_TYPE)]
)


def measure_peak_memory(func):
    """Call ``func`` and return its result and peak traced memory in bytes."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_full_cell_search_holds_at_most_one_copy_of_vectors():
    vectors = make_correlated_features(CELL_ROWS)
    batches = [make_record_batch(vectors, 0), make_record_batch(vectors[:9], 1)]
    (result,), peak_bytes = measure_peak_memory(
        lambda: list(run_block_search(batches, 1))
    )
    assert result["neighbours"].to_pylist() == [
        [{"distance": 0, "id": n}] for n in range(9)
    ]
    assert peak_bytes < 1.4 * vectors.nbytes


def test_full_cell_bounding_boxes_need_at_most_one_copy_of_vectors():
    vectors = make_correlated_features(CELL_ROWS)
    cell = pa.table(make_record_batch(vectors, 0))
    boxes, peak_bytes = measure_peak_memory(
        lambda: block.compute_bounding_boxes(cell, BOUNDING_BOX_SCHEMA, 64).to_pylist()
    )
    sample = vectors[::100]
    boxes_per_point = sum(
        ((box["low"] <= sample) & (sample <= box["high"])).all(axis=1) for box in boxes
    )
    assert (boxes_per_point == 1).all() and peak_bytes < 1.4 * vectors.nbytes


def test_packed_cell_search_holds_one_cell_in_memory_at_a_time():
    vectors = make_correlated_features(30_000)
    cell = pa.table(
        {
            "id": np.arange(len(vectors)),
            "vector": make_record_batch(vectors, 0)["vector"],
        }
    )
    payloads = [
        parcels._serialise_batch(batch, None) for batch in cell.to_batches(2500)
    ]
    packed = make_record_batch(vectors[: len(payloads)], 0).append_column(
        "_contents", payloads
    )
    queries = make_record_batch(vectors[:5], 1).append_column(
        "_contents", pa.nulls(5, pa.binary())
    )

    def measure_search_peak(num_cells):
        batches = (
            batch.set_column(0, "_block", np.full(len(batch), block_id))
            for block_id in range(num_cells)
            for batch in (packed, queries)
        )
        results, peak_bytes = measure_peak_memory(
            lambda: list(run_block_search(parcels.unpack_cells(batches, ["id"]), 1))
        )
        self_matches = [[{"distance": 0, "id": n}] for n in range(5)]
        assert [result["neighbours"].to_pylist() for result in results] == [
            self_matches
        ] * num_cells
        return peak_bytes

    assert 1.2 * measure_search_peak(1) > measure_search_peak(6)
