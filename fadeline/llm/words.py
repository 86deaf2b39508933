"""Vectorised whitespace tokenisation and word hashing for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fadeline.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    segment_sums,
)

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"

# 2^64 divided by the golden ratio: an odd multiplier that mixes bits well.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# The multipliers of the SplitMix64 finaliser.
_SPLITMIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


@dataclass(frozen=True)
class Words:
    """A batch of texts split into words.

    Word ``w`` is ``data[starts[w]:ends[w]]``, and text ``t`` begins with word ``offsets[t]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data = b" ".join([b"", *as_bytes(texts), b" " * 7])
        raw = np.frombuffer(data, np.uint8)
        is_space = (raw == ord(" ")) | (raw >= ord("\t")) & (raw <= ord("\r"))
        starts, ends = (
            (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T.copy()
        )
        text_starts = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
        return cls(data, starts, ends, np.searchsorted(starts, text_starts))

    def lengths(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return segment_ids(self.lengths())

    def room(self) -> np.ndarray:
        """Return the number of words remaining in the text at each word, including that word."""
        return np.repeat(self.offsets[1:], self.lengths()) - np.arange(len(self.starts))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed from its 8-byte blocks and its length."""
        sizes = self.ends - self.starts
        hashes = (
            mix64(packed(self.data, self.starts, sizes))
            + sizes.view(np.uint64) * HASH_MULTIPLIER
        )
        long_words = np.flatnonzero(sizes > 8)
        counts = (sizes[long_words] - 1) >> 3
        word_idx = np.repeat(long_words, counts)
        byte_offsets = 8 * concat_ranges(np.ones_like(counts), counts)
        blocks = packed(
            self.data,
            self.starts[word_idx] + byte_offsets,
            sizes[word_idx] - byte_offsets,
        )
        hashes[long_words] += segment_sums(
            mix64(blocks + byte_offsets.view(np.uint64) * HASH_MULTIPLIER),
            lengths_to_offsets(counts),
        )
        return mix64(hashes)

    def encoded(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index in it."""
        boundaries = np.append(
            np.stack([self.starts, self.ends], axis=1), len(self.data)
        )
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_string(), len(boundaries) - 1, buffers
        )
        encoded = words_and_gaps.take(
            np.arange(0, len(words_and_gaps), 2)
        ).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


def packed(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Pack up to the first eight bytes of each slice into a uint64. ``data`` must be padded."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return uint64_view[starts] & _BYTE_MASKS.take(sizes, mode="clip")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each output bit depends on all input bits."""
    for multiplier, shift in zip(_SPLITMIX_MULTIPLIERS, (30, 27)):
        values = (values ^ values >> shift) * multiplier
    return values ^ values >> 31


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram of ``length`` words starting at each word, ignoring text boundaries."""
    ngrams = hashes.copy()
    for step in range(1, min(length, len(hashes))):
        ngrams *= HASH_MULTIPLIER
        ngrams[:-step] += hashes[step:]
    return ngrams


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Convert each text to UTF-8 ``bytes``, whose ``split`` and ``lower`` are ASCII-only."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
