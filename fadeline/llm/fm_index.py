"""An FM-index over one size-bounded shard of word sequences, with vectorised multi-pattern search.

The Burrows-Wheeler transform is stored only as a bit-packed wavelet tree. Matching statistics
follow Ohlebusch, Gog and Kügel (2010): run a backward search, and on a mismatch shorten the match to
the parent interval in the longest-common-prefix (LCP) array.
"""

import numpy as np

from fadeline.llm.arrays import lengths_to_offsets, concat_ranges, run_start_mask

_SENTINEL = 0
_LOW_BITS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class WaveletTree:
    """Answers rank queries on a sequence. Each level's nodes are concatenated into one bit vector."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels = []
        for shift in reversed(range((alphabet_size - 1).bit_length())):
            bits = (symbols >> shift & 1).astype(bool)
            padded = np.pad(bits, (0, 64 - len(bits) % 64))
            blocks = np.packbits(padded, bitorder="little").view("<u8")
            block_ranks = lengths_to_offsets(np.bitwise_count(blocks))
            self._levels.append(
                (shift, blocks, block_ranks, len(bits) - block_ranks[-1])
            )
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        self._leaf_starts = self._descend(
            np.arange(alphabet_size), np.zeros(alphabet_size, np.int64)
        )

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before its position, row by row if ``positions`` is 2-D."""
        return self._descend(symbols, positions) - self._leaf_starts[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for shift, blocks, block_ranks, num_zeros in self._levels:
            block_ids = positions >> 6
            rank1 = block_ranks[block_ids] + np.bitwise_count(
                blocks[block_ids] & _LOW_BITS[positions & 63]
            )
            rank0 = positions - rank1
            positions = rank0 + (symbols >> shift & 1) * (num_zeros + rank1 - rank0)
        return positions


class FMIndex:
    """Finds the longest matches of patterns in a set of sequences, up to ``max_depth`` symbols.

    Sequences and patterns are passed as concatenated codes below ``alphabet_size``, along with
    their lengths. Each indexed symbol has a caller-supplied *location*, and a match of
    ``max_depth`` symbols reports the minimum location at which it starts.
    """

    def __init__(
        self,
        codes: np.ndarray,
        lengths: np.ndarray,
        locations: np.ndarray,
        alphabet_size: int,
        max_depth: int,
    ):
        text_indices = concat_ranges(lengths_to_offsets(lengths + 1)[:-1], lengths)
        text = np.full(len(codes) + len(lengths), _SENTINEL, np.int32)
        text[text_indices] = codes + 1
        suffix_array = _build_suffix_array(text, max_depth)
        self._depth, self._size = max_depth, len(text)
        self._first_rows = lengths_to_offsets(
            np.bincount(text, minlength=alphabet_size + 1)
        )
        self._transform = WaveletTree(text[suffix_array - 1], alphabet_size + 1)
        self._shared = _build_lcp_array(text, suffix_array, max_depth)
        self._borders = {}
        text_locations = np.zeros(len(text), np.int64)
        text_locations[text_indices] = locations
        self._lowest = np.minimum.reduceat(
            text_locations[suffix_array], self._borders_at(max_depth)[:-1]
        )

    def matching_statistics(
        self, codes: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and location of the longest match starting at each pattern position.

        The location is -1 unless the match reaches ``max_depth``. All patterns are searched in lockstep.
        """
        match_lengths = np.zeros(len(codes), np.int64)
        rows = np.zeros(len(codes), np.int64)
        ends = lengths_to_offsets(lengths)[1:]
        intervals = np.repeat([[0], [self._size]], len(lengths), axis=1)
        depths = np.zeros(len(lengths), np.int64)
        for step in range(1, lengths.max(initial=0) + 1):
            is_active = lengths >= step
            ends = ends[is_active]
            lengths = lengths[is_active]
            depths = depths[is_active]
            intervals = intervals[:, is_active]
            self._prepend(codes[ends - step] + 1, intervals, depths)
            match_lengths[ends - step], rows[ends - step] = depths, intervals[0]
        row_to_group = np.cumsum(self._shared[:-1] < self._depth) - 1
        return match_lengths, np.where(
            match_lengths == self._depth, self._lowest[row_to_group[rows]], -1
        )

    def _prepend(
        self, symbols: np.ndarray, intervals: np.ndarray, depths: np.ndarray
    ) -> None:
        """Run one backward search step, shortening each match until its symbol can be prepended."""
        is_indexed = self._first_rows[symbols + 1] > self._first_rows[symbols]
        intervals[:, ~is_indexed], depths[~is_indexed] = [[0], [self._size]], 0
        pending = np.flatnonzero(is_indexed)
        while len(pending):
            symbol = symbols[pending]
            narrowed = self._first_rows[symbol] + self._transform.rank(
                symbol, intervals[:, pending]
            )
            found = narrowed[0] < narrowed[1]
            intervals[:, pending[found]] = narrowed[:, found]
            depths[pending[found]] += 1
            pending = pending[~found]
            depths[pending] = self._shared[intervals[:, pending]].max(axis=0)
            self._widen(pending, intervals, depths)
        too_deep = np.flatnonzero(depths > self._depth)
        depths[too_deep] = self._depth
        self._widen(too_deep, intervals, depths)

    def _widen(
        self, indices: np.ndarray, intervals: np.ndarray, depths: np.ndarray
    ) -> None:
        """Expand the given intervals to cover all suffixes that start with their shortened match."""
        for depth in np.flatnonzero(np.bincount(depths[indices])):
            selected = indices[depths[indices] == depth]
            boundaries = self._borders_at(depth)
            upper = np.searchsorted(
                boundaries, intervals[0, selected].astype(np.int32), "right"
            )
            intervals[:, selected] = boundaries[upper - 1], boundaries[upper]

    def _borders_at(self, depth: int) -> np.ndarray:
        if depth not in self._borders:
            boundaries = (
                np.flatnonzero(self._shared < depth) if depth else [0, self._size]
            )
            self._borders[depth] = np.asarray(boundaries, np.int32)
        return self._borders[depth]


def _build_suffix_array(text: np.ndarray, max_depth: int) -> np.ndarray:
    """Sort suffixes by at least their first ``max_depth`` symbols, using prefix doubling."""
    ranks, prefix_length = text.astype(np.int64), 1
    while True:
        rank_pairs = ranks << 32
        rank_pairs[:-prefix_length] |= ranks[prefix_length:]
        suffix_array = np.argsort(rank_pairs)
        prefix_length *= 2
        if prefix_length >= max_depth:
            return suffix_array
        ranks[suffix_array] = np.cumsum(run_start_mask(rank_pairs[suffix_array]))


def _build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, max_depth: int
) -> np.ndarray:
    """Return each suffix's LCP with its predecessor, capped at ``max_depth``, plus a trailing 0."""
    lcp = np.zeros(len(text) + 1, np.min_scalar_type(max_depth))
    prefix_matches = np.ones(len(text) - 1, bool)
    padded = np.pad(text, (0, max_depth))
    for step in range(max_depth):
        symbols = padded[step:][suffix_array]
        prefix_matches &= (symbols[1:] == symbols[:-1]) & (symbols[1:] != _SENTINEL)
        lcp[1:-1] += prefix_matches
    return lcp
