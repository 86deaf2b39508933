"""Batch tokenisation and feature extraction for the secret tagger."""

from collections.abc import Iterator, Sequence
from string import ascii_lowercase, ascii_uppercase, digits, whitespace

import numpy as np

from fadeline.llm.arrays import lengths_to_offsets, segment_sums
from fadeline.llm.crf import FEATURE_BITS
from fadeline.llm.words import HASH_MULTIPLIER, packed

_HEX_LETTER, _LOWER, _UPPER, _DIGIT, _JOINER, _FOREIGN, _MARK = (
    1 << bit for bit in range(7)
)
_CONTEXT_WINDOW = 3


def _build_byte_classes() -> bytes:
    class_chars = {
        _LOWER: ascii_lowercase,
        _HEX_LETTER: "abcdef",
        _UPPER: ascii_uppercase,
    }
    class_chars |= {_DIGIT: digits, _JOINER: "+/_-", 0: whitespace}
    classes = {
        ord(char): byte_class
        for byte_class, chars in class_chars.items()
        for char in chars
    }
    return bytes(
        classes.get(byte, _MARK if byte < 128 else _FOREIGN) for byte in range(256)
    )


_BYTE_CLASSES = _build_byte_classes()
_CASE_CLASSES = _BYTE_CLASSES.replace(bytes([_HEX_LETTER]), bytes([_LOWER]))
_LENGTH_BUCKETS = np.digitize(
    np.arange(65), [2, 4, 6, 8, 12, 16, 20, 24, 32, 36, 37, 48, 64]
)


class Tokens:
    """A tokenised batch of texts, stored as byte offsets into ``data``.

    A token is either a run of letters, digits and ``+/_-``, or a single punctuation character.
    """

    def __init__(self, texts: Sequence[bytes]):
        self.texts = texts
        self.data = b"\n".join([b" " * 7, *texts, b" " * 8])
        self.text_starts = 8 + lengths_to_offsets(
            np.array([len(text) + 1 for text in texts], np.int64)
        )
        self._classes = np.frombuffer(self.data.translate(_BYTE_CLASSES), np.uint8)
        in_token = self._classes > 0
        is_punct = self._classes == _MARK
        is_boundary = (in_token[1:] != in_token[:-1]) | is_punct[1:] | is_punct[:-1]
        self.starts = np.flatnonzero(is_boundary & in_token[1:]) + 1
        self.ends = np.flatnonzero(is_boundary & in_token[:-1]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.lengths = np.diff(self.offsets)

    def features(self) -> Iterator[np.ndarray]:
        """Yield the hashed weight index of every token, one array per feature template."""
        for template_id, values in enumerate(self._templates()):
            salted = values * np.uint64(64) + np.uint64(template_id)
            yield (salted * HASH_MULTIPLIER >> np.uint64(64 - FEATURE_BITS)).view(
                np.int64
            )

    def _templates(self) -> Iterator[np.ndarray]:
        sizes = self.ends - self.starts
        class_mask = np.bitwise_or.reduceat(self._classes, self.starts).astype(np.int64)
        length_bucket = _LENGTH_BUCKETS[sizes.clip(max=64)]
        case_classes = np.frombuffer(self.data.translate(_CASE_CLASSES), np.uint8)
        switch_counts = np.cumsum(case_classes[1:] != case_classes[:-1], dtype=np.int32)
        switch_rate = (
            6 * (switch_counts[self.ends - 2] - switch_counts[self.starts - 1]) // sizes
        )
        adjacency = (self._classes[self.starts - 1] > 0) + 2 * (
            self._classes[self.ends] > 0
        )
        lowercased = self.data.lower()
        prefix = packed(self.data, self.starts, sizes.clip(max=4))
        suffix = packed(lowercased, self.ends - sizes.clip(max=3), sizes.clip(max=3))
        shape = (class_mask << 4 | length_bucket).view(np.uint64)
        class_mask, switch_rate, adjacency = (
            v.view(np.uint64) for v in (class_mask, switch_rate, adjacency)
        )

        yield from (
            class_mask,
            shape,
            switch_rate << 4 | shape & 15,
            class_mask << 3 | switch_rate,
        )
        yield from (prefix, suffix << 2 | adjacency)
        prev_suffixes = [
            self._neighbour(suffix, -step) for step in range(1, _CONTEXT_WINDOW + 1)
        ]
        yield from prev_suffixes
        yield from (
            prev_suffixes[0] << 24 | prev_suffixes[1],
            prev_suffixes[0] << 7 | class_mask,
        )
        yield self._neighbour(suffix, 1) << 2 | adjacency
        yield from (self._neighbour(shape, step) << 2 | adjacency for step in (-1, 1))
        yield np.repeat(self._file_kinds(suffix), self.lengths) << 7 | class_mask

    def _neighbour(self, values: np.ndarray, step: int) -> np.ndarray:
        """Return the value ``step`` tokens ahead of each token, or zero if outside its text."""
        shifted = np.roll(values, -step)
        for distance in range(abs(step)):
            boundary_idx = (
                self.offsets[1:] - 1 - distance
                if step > 0
                else self.offsets[:-1] + distance
            )
            shifted[boundary_idx[self.lengths > distance]] = 0
        return shifted

    def _file_kinds(self, suffixes: np.ndarray) -> np.ndarray:
        """Return bit flags per text: many assignments, short lines, and a private key marker."""
        assignment_counts = segment_sums(
            (suffixes == ord("=")) | (suffixes == ord(":")), self.offsets
        )
        line_counts = np.array([text.count(b"\n") + 1 for text in self.texts], np.int64)
        has_private_key = np.array(
            [b"PRIVATE KEY" in text for text in self.texts], bool
        )
        flags = (
            (20 * assignment_counts > self.lengths)
            + 2 * (8 * line_counts > self.lengths)
            + 4 * has_private_key
        )
        return flags.astype(np.uint64)
