"""Candidate filters for an exact Jaccard join. Each prunes only pairs below the threshold.

The prefix, length and positional filters come from PPJoin (Xiao, Wang, Lin and Yu, 2008). The
bitmap filter is from Sandes, Teodoro and Melo (2020): every token flips one bit of a set's bitmap,
so the Hamming distance of two bitmaps is a lower bound on the sets' symmetric difference.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from fadeline.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_start_mask,
    slice_by_budget,
)
from fadeline.llm.batches import to_binary_array

# Bitmap widths in 64-bit words. Each is a multiple of the previous, so wide ones can be XOR-folded.
_BITMAP_WIDTHS = np.array([1, 2, 4, 8, 16, 32])
_PAIRS_PER_CHUNK = 2**18


@dataclass(frozen=True)
class JaccardFilters:
    """Candidate filters for one similarity threshold, using exact integer arithmetic."""

    threshold: Fraction

    def shortest_partners(self, sizes: np.ndarray) -> np.ndarray:
        """Length filter: return the minimum size of a matching set for each set size."""
        return -(-sizes * self.threshold.numerator // self.threshold.denominator)

    def prefix_lengths(self, sizes: np.ndarray) -> np.ndarray:
        """Prefix filter: return the length of the rarest-first prefix where matches must overlap."""
        return sizes - self.shortest_partners(sizes) + 1

    def longest_partners(self, sizes: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Positional filter: return the maximum match size for the first shared token's position."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (sizes - positions) * (numerator + denominator) // numerator - sizes

    def candidates(self, postings: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield row indices and Hamming distances of pairs in a ``cell`` that pass all filters.

        With rows sorted by size, the length and positional filters restrict each row to a
        contiguous range of smaller candidates, so pruned pairs are never generated.
        """
        sizes = postings["size"].to_numpy().astype(np.int64)
        max_sizes = self.longest_partners(sizes, postings["position"].to_numpy())
        cell_keys = np.cumsum(run_start_mask(postings["cell"].to_numpy())) << 32
        order = np.argsort(cell_keys + sizes)
        cell_keys = cell_keys[order]
        sizes = sizes[order]
        max_sizes = max_sizes[order]
        can_be_smaller = max_sizes >= sizes
        smaller_rows = order[can_be_smaller]
        sort_keys = (cell_keys + sizes)[can_be_smaller]
        starts = np.searchsorted(sort_keys, cell_keys + self.shortest_partners(sizes))
        stops = np.searchsorted(sort_keys, cell_keys + max_sizes, "right")
        counts = (
            np.minimum(stops, lengths_to_offsets(can_be_smaller)[:-1]) - starts
        ).clip(0)
        bitmaps = _FoldedBitmaps(postings, self.threshold)
        for chunk in slice_by_budget(counts, _PAIRS_PER_CHUNK):
            larger_rows = np.repeat(order[chunk], counts[chunk])
            yield bitmaps.close(
                larger_rows, smaller_rows[concat_ranges(starts[chunk], counts[chunk])]
            )


def bitmap_bytes(sizes: np.ndarray) -> np.ndarray:
    """Return the bitmap length in bytes for each set size, at about one bit per token."""
    return 8 * _BITMAP_WIDTHS[np.searchsorted(64 * _BITMAP_WIDTHS[:-1], sizes)]


def build_bitmaps(hashes: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build a bitmap for each set of token hashes."""
    widths = 8 * bitmap_bytes(sizes)
    offsets = lengths_to_offsets(widths)
    bit_indices = np.repeat(offsets[:-1], sizes) + (
        hashes & np.repeat(widths - 1, sizes)
    )
    packed_bits = np.packbits(
        np.bincount(bit_indices, minlength=offsets[-1]).astype(np.uint8) & 1
    )
    return to_binary_array(packed_bits.tobytes(), widths // 8)


class _FoldedBitmaps:
    """A batch of bitmaps, XOR-folded to each width so that the cheapest comparisons run first."""

    def __init__(self, postings: pa.RecordBatch, threshold: Fraction):
        self._sizes = postings["size"].to_numpy().astype(np.int64)
        self._allowance = (1 - threshold) / (1 + threshold)
        _, offsets, data = pa.concat_arrays(
            [postings["bitmap"].cast(pa.binary())]
        ).buffers()
        self._starts = np.frombuffer(offsets, np.int32, len(postings) + 1) // 8
        self._widths = np.diff(self._starts)
        self._words = np.frombuffer(data, np.uint64, self._starts[-1])
        self._narrowest = np.bitwise_xor.reduceat(self._words, self._starts[:-1])

    def close(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the pairs that pass the bitmap filter, with their Hamming distances."""
        max_distances = (self._sizes[a] + self._sizes[b]) * self._allowance.numerator
        max_distances //= self._allowance.denominator
        distances = np.bitwise_count(self._narrowest[a] ^ self._narrowest[b]).astype(
            np.int64
        )
        for width in _BITMAP_WIDTHS[1:]:
            a, b, max_distances, distances = (
                v[distances <= max_distances] for v in (a, b, max_distances, distances)
            )
            is_wide = np.minimum(self._widths[a], self._widths[b]) >= width
            rows, inverse = np.unique([a[is_wide], b[is_wide]], return_inverse=True)
            left, right = self._folded(rows, width)[inverse.reshape(2, -1)]
            distances[is_wide] = np.bitwise_count(left ^ right).sum(axis=1)
        return tuple(values[distances <= max_distances] for values in (a, b, distances))

    def _folded(self, rows: np.ndarray, width: int) -> np.ndarray:
        widths = self._widths[rows]
        blocks = self._words[concat_ranges(self._starts[rows], widths)].reshape(
            -1, width
        )
        folded = np.zeros((len(rows), width), np.uint64)
        np.bitwise_xor.at(folded, segment_ids(widths // width), blocks)
        return folded
