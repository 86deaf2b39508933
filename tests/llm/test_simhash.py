from itertools import combinations
from random import Random

import numpy as np
import pytest

from fadeline.errors import BadInputError
from fadeline.llm import golay
from fadeline.llm.components import connected_components
from fadeline.llm.simhash import find_close_pairs, find_near_duplicates


def test_golay_code_is_perfect():
    assert set(np.bincount(golay.decode(np.arange(2**23, dtype=np.int32)))) == {2**11}


@pytest.mark.parametrize("distance", [1, 2, 3, 4])
def test_fingerprints_within_hamming_distance_share_a_key(distance):
    rng = np.random.default_rng(distance)
    masks = golay.correction_masks(distance)
    for fingerprint in rng.integers(-(2**63), 2**63, 300):
        neighbour = (
            fingerprint ^ (np.int64(1) << rng.choice(64, distance, replace=False)).sum()
        )
        keys = set(golay.keys(fingerprint ^ masks))
        assert keys & set(golay.keys(neighbour ^ masks))
        assert distance > 2 or len(keys) <= 16


@pytest.mark.parametrize("distance", [0, 3])
def test_close_pairs_match_brute_force(table, distance):
    rng = Random(3)
    fingerprints = {
        -1 - sum(1 << bit for bit in rng.sample(range(0, 63, 5), 3)) for _ in range(150)
    }
    actual = find_close_pairs(
        table("fingerprint long", [(fp,) for fp in fingerprints]), distance
    ).collect()
    pairs = combinations(sorted(fingerprints), 2)
    assert set(map(tuple, actual)) == {
        (a, b) for a, b in pairs if (a ^ b).bit_count() <= distance
    }


def test_connected_components_of_path_and_star_graphs(table):
    edges = [(n, n + 1) for n in range(200)] + [(500, 500 + n) for n in range(1, 50)]
    labels = dict(connected_components(table("a long, b long", edges)).collect())
    assert len(labels) == 251
    assert (
        len({(node >= 500, label) for node, label in labels.items()})
        == len({*labels.values()})
        == 2
    )


def test_rejects_invalid_max_distance(documents):
    with pytest.raises(BadInputError):
        find_near_duplicates(documents(["a"]), max_distance=20)
