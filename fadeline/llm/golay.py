"""Fuzzy matching keys for 64-bit fingerprints, based on the perfect binary Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one of the 4,096 codewords. A fingerprint
is split into three segments, and its key concatenates the 12-bit codeword index of each segment.

If two fingerprints differ in ``d`` bits, each can flip half of them to reach the same word. Each
fingerprint therefore enumerates every distribution of up to ``ceil(d / 2)`` bit flips across its
segments and decodes the results. By the pigeonhole principle, at most that many segments of a key
decode to a neighbouring codeword instead of the nearest one. For ``d = 2`` a segment has at most
five such alternatives, giving 16 keys in total with no false negatives.
"""

from itertools import combinations, product

import numpy as np

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b110001110101
_WORD_BITS = 23
_INDEX_BITS = 12
_CHECK_BITS = 11
_RADIUS = 3

# The (bit offset, width) of each fingerprint segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def _bit_masks(width: int, weight: int) -> list[int]:
    return [
        sum(1 << bit for bit in set_bits)
        for set_bits in combinations(range(width), weight)
    ]


def _syndromes(words: np.ndarray) -> np.ndarray:
    for bit in reversed(range(_CHECK_BITS, _WORD_BITS)):
        words = words ^ (words >> bit & 1) * (_GENERATOR << bit - _CHECK_BITS)
    return words


def _errors_by_syndrome() -> np.ndarray:
    errors = np.array(
        [
            mask
            for weight in range(_RADIUS + 1)
            for mask in _bit_masks(_WORD_BITS, weight)
        ]
    )
    return errors[np.argsort(_syndromes(errors))]


_PARITY_BITS = _syndromes(np.arange(1 << _INDEX_BITS) << _CHECK_BITS)
_ERROR_PATTERNS = _errors_by_syndrome()


def decode(words: np.ndarray) -> np.ndarray:
    """Return the index of the nearest codeword for each 23-bit word."""
    syndromes = _PARITY_BITS[words >> _CHECK_BITS] ^ words & (1 << _CHECK_BITS) - 1
    return (words ^ _ERROR_PATTERNS[syndromes]) >> _CHECK_BITS


def correction_masks(max_distance: int) -> np.ndarray:
    """Return every mask that flips up to ``ceil(max_distance / 2)`` bits across the segments."""
    max_errors = (max_distance + 1) // 2
    masks = []
    for error_counts in product(range(max_errors + 1), repeat=len(_SEGMENTS)):
        if sum(error_counts) <= max_errors:
            segment_masks = [
                [mask << offset for mask in _bit_masks(width, weight)]
                for (offset, width), weight in zip(_SEGMENTS, error_counts)
            ]
            masks += map(sum, product(*segment_masks))
    return np.array(masks, np.uint64).view(np.int64)


def keys(fingerprints: np.ndarray) -> np.ndarray:
    """Pack the codeword indices of each fingerprint's segments into one 36-bit key."""
    packed = np.zeros_like(fingerprints)
    for offset, width in _SEGMENTS:
        packed = packed << _INDEX_BITS | decode(
            fingerprints >> offset & (1 << width) - 1
        )
    return packed
