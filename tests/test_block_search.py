"""Test that block search is exact, prunes most distance computations and uses bounded memory."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from fadeline.neighbours import block

NEIGHBOUR_TYPE = pa.struct([("distance", pa.float64()), ("id", pa.int64())])
SCHEMA = pa.schema([("id", pa.int64()), ("neighbours", pa.list_(NEIGHBOUR_TYPE))])


def make_record_batch(
    vectors: np.ndarray, power: int, ignored_axes=-1
) -> pa.RecordBatch:
    """Build a batch of examples if ``power`` is 0, or a batch of queries otherwise."""
    num_rows, num_dims = vectors.shape
    fields = {
        "_ignored": np.full(num_rows, ignored_axes),
        "_reach": np.full(num_rows, np.inf),
    }
    payload = pa.record_batch({"id": np.arange(num_rows), **fields}).to_struct_array()
    return pa.record_batch(
        {
            "_block": np.ones(num_rows, int),
            "_power": np.full(num_rows, power),
            "vector": pa.ListArray.from_arrays(
                np.arange(num_rows + 1) * num_dims, vectors.ravel()
            ),
            "_probe" if power else "_example": payload,
        }
    )


def run_block_search(batches, k):
    return block.search_blocks(batches, SCHEMA, k, ["id"], None, 1.0)


@pytest.mark.parametrize("power", [1, 2])
@pytest.mark.parametrize(
    "shape", ["plain", "lattice", "faults", "offset", "tiny", "copies"]
)
def test_prefiltered_search_matches_brute_force(power, shape):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(3200, 9))
    vectors = {
        "plain": base,
        "lattice": base.round() / 3,
        "faults": base * rng.choice([1, 1e9, 1e40], base.shape, p=[0.98, 0.01, 0.01]),
        "offset": 1e6 + base * 1e-9,
        "tiny": base * 1e-160,
        "copies": base[np.arange(len(base)) % 3],
    }[shape]
    queries = vectors[:200]
    examples = vectors[200:]
    ignored_axes = np.arange(200) % 10 - 1
    (result,) = run_block_search(
        [
            make_record_batch(examples, 0),
            make_record_batch(queries, power, ignored_axes),
        ],
        7,
    )
    for query, ignored_axis, neighbours in zip(
        queries, ignored_axes, result["neighbours"].to_pylist()
    ):
        total = sum(
            np.abs(examples[:, axis] - query[axis]) ** power
            for axis in range(9)
            if axis != ignored_axis
        )
        distances = total if power == 1 else np.sqrt(total)
        nearest = np.argsort(distances, kind="stable")[:7]
        assert neighbours == [{"distance": distances[n], "id": n} for n in nearest]


@pytest.mark.parametrize("power", [1, 2])
def test_few_distances_are_computed_exactly(monkeypatch, power):
    distance_counts = []
    original_distances = block._BlockSearch._distances

    def distances_spy(*args):
        distance_counts.append((result := original_distances(*args)).size)
        return result

    monkeypatch.setattr(block._BlockSearch, "_distances", distances_spy)
    vectors = np.random.default_rng(2).normal(size=(20_200, 12))
    list(
        run_block_search(
            [
                make_record_batch(vectors[200:], 0),
                make_record_batch(vectors[:200], power),
            ],
            5,
        )
    )
    assert 200 * 5 <= sum(distance_counts) < 200 * 50


def test_memory_does_not_grow_with_query_count(monkeypatch):
    monkeypatch.setattr(block, "_BATCH_QUERIES", 1000)
    rng = np.random.default_rng(3)

    def generate_batches(num_batches):
        yield make_record_batch(rng.normal(size=(2000, 4)), 0)
        yield from (
            make_record_batch(rng.normal(size=(700, 4)), 1) for _ in range(num_batches)
        )

    def measure_peak_memory(num_batches):
        tracemalloc.start()
        try:
            assert (
                sum(map(len, run_block_search(generate_batches(num_batches), 31)))
                == 700 * num_batches
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert 1.3 * measure_peak_memory(3) > measure_peak_memory(30)


def test_cell_splits_limit_query_fan_out():
    rng = np.random.default_rng(4)
    correlated = rng.normal(size=(4000, 1)) + rng.normal(0, 0.1, (4000, 6))
    vectors = np.hstack([correlated, rng.normal(0, 1.2, (4000, 3))])
    sample = pa.table(
        {"_cell": ["0"] * 4000, "_share": [0.3] * 4000, "vector": vectors.tolist()}
    )
    bound_fields = [(name, pa.list_(pa.float64())) for name in ("floor", "ceiling")]
    schema = pa.schema([("_cell", pa.string()), ("_number", pa.int32()), *bound_fields])
    cell_distances = np.array(
        [
            np.abs(vectors - vectors.clip(region["floor"], region["ceiling"])).sum(
                axis=1
            )
            for region in block.split_cell(sample, schema).to_pylist()
        ]
    )
    assert ((cell_distances == 0).sum(axis=0) == 1).all()
    cell_ids = cell_distances.argmin(axis=0)
    cells_per_query = [
        len(set(cell_ids[np.abs(vectors - query).sum(axis=1) < 3]))
        for query in vectors[:500]
    ]
    assert np.mean(cells_per_query) < 2.1


def test_indexing_a_block_holds_at_most_two_copies_of_its_vectors():
    vectors = np.random.default_rng(5).normal(size=(40_000, 18))
    examples = make_record_batch(vectors, 0)
    batches = [examples.slice(start, 5000) for start in range(35_000, -1, -5000)]
    batches.append(make_record_batch(vectors[:9], 1))
    tracemalloc.start()
    try:
        (result,) = run_block_search(batches, 1)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert result["neighbours"].to_pylist() == [
        [{"distance": 0, "id": n}] for n in range(9)
    ]
    assert peak_bytes < 2.5 * vectors.nbytes


def make_correlated_features(num_rows: int) -> np.ndarray:
    """Generate twelve features driven by three latent factors, plus six noise features."""
    rng = np.random.default_rng(6)
    correlated = rng.normal(size=(num_rows, 3)).repeat(4, axis=1) + rng.normal(
        0, 0.1, (num_rows, 12)
    )
    return np.hstack([correlated, rng.normal(0, 0.5, (num_rows, 6))])


@pytest.mark.parametrize("power", [1, 2])
@pytest.mark.parametrize(
    "shape", ["plain", "lattice", "faults", "offset", "tiny", "copies"]
)
def test_hyperplane_pruning_matches_brute_force(monkeypatch, power, shape):
    monkeypatch.setattr(block, "_PLANE_QUERIES", 0)
    base = make_correlated_features(4400)
    rng = np.random.default_rng(7)
    vectors = {
        "plain": base,
        "lattice": base.round() / 3,
        "faults": base
        * rng.choice([1, 1e9, 1e40], base.shape, p=[0.998, 0.001, 0.001]),
        "offset": 1e6 + base * 1e-9,
        "tiny": base * 1e-160,
        "copies": base[np.arange(len(base)) % 7],
    }[shape]
    queries, examples = vectors[:400], vectors[400:]
    (result,) = run_block_search(
        [make_record_batch(examples, 0), make_record_batch(queries, power)], 7
    )
    for query, neighbours in zip(
        queries, result["neighbours"].to_pylist(), strict=True
    ):
        total = sum(np.abs(examples - query).T ** power)
        distances = total if power == 1 else np.sqrt(total)
        nearest = np.argsort(distances, kind="stable")[:7]
        assert neighbours == [{"distance": distances[n], "id": n} for n in nearest]


def test_most_pairs_are_pruned_for_correlated_features(monkeypatch):
    pair_counts = []
    original_candidates = block._BlockSearch._candidates

    def candidates_spy(self, prefilter, owners, query_indices):
        pair_counts.append(len(owners) * len(query_indices))
        return original_candidates(self, prefilter, owners, query_indices)

    monkeypatch.setattr(block._BlockSearch, "_candidates", candidates_spy)
    vectors = make_correlated_features(42_000)
    list(
        run_block_search(
            [
                make_record_batch(vectors[2000:], 0),
                make_record_batch(vectors[:2000], 2),
            ],
            5,
        )
    )
    assert sum(pair_counts) / 2000 < 6000


def test_lookup_table_estimates_are_within_error_bounds():
    vectors = make_correlated_features(700)
    examples = vectors[:500]
    queries = vectors[500:] * 2
    prefilter = block._ManhattanPrefilter(examples.T, tabled=True)
    ignored_indices = np.arange(18), np.arange(18)
    estimates, *_, offsets, error_bounds = prefilter.estimate(
        queries, ignored_indices, np.zeros(len(queries))
    )
    abs_diffs = np.abs(queries[:, :, None] - examples.T)
    abs_diffs[ignored_indices] = 0
    errors = np.abs(
        abs_diffs.sum(axis=1) / prefilter.step + offsets[:, None] - estimates
    )
    assert (
        errors <= error_bounds[:, None]
    ).all() and error_bounds.max() < block._GRID_STEPS / 50


@pytest.mark.parametrize("power", [1, 2])
def test_exclusion_keys_are_compared_for_few_estimated_pairs(monkeypatch, power):
    pair_counts = []
    comparison_counts = []
    original_candidates = block._BlockSearch._candidates

    class CountingArray(np.ndarray):
        def __array_ufunc__(self, ufunc, method, *inputs):
            output = ufunc(*map(np.asarray, inputs))
            comparison_counts.append(output.size)
            return output

    def candidates_spy(self, prefilter, owners, query_indices):
        pair_counts.append(len(owners) * len(query_indices))
        return original_candidates(
            self, prefilter, owners.view(CountingArray), query_indices
        )

    monkeypatch.setattr(block._BlockSearch, "_candidates", candidates_spy)
    vectors = np.random.default_rng(9).normal(size=(10_000, 12))
    batches = [make_record_batch(vectors, 0), make_record_batch(vectors[:400], power)]
    (result,) = block.search_blocks(batches, SCHEMA, 3, ["id"], "id", 1.0)
    for query, neighbours in zip(vectors, result["neighbours"].to_pylist()):
        expected_ids = np.argsort((np.abs(vectors - query) ** power).sum(axis=1))[1:4]
        assert [neighbour["id"] for neighbour in neighbours] == expected_ids.tolist()
    assert 0 < sum(comparison_counts) < sum(pair_counts) / 2


def test_memory_does_not_grow_with_blocks_per_task():
    vectors = make_correlated_features(8400)

    def generate_batches(num_blocks):
        for block_id in range(num_blocks):
            for rows, power in (
                (vectors[400:], 0),
                (vectors[:400], 1),
                (vectors[:400], 2),
            ):
                yield make_record_batch(rows, power).set_column(
                    0, "_block", np.full(len(rows), block_id)
                )

    def measure_peak_memory(num_blocks):
        tracemalloc.start()
        try:
            assert (
                sum(map(len, run_block_search(generate_batches(num_blocks), 31)))
                == 800 * num_blocks
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert 1.2 * measure_peak_memory(1) > measure_peak_memory(6)
