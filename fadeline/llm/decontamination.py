"""Benchmark decontamination: find exact, partial and fuzzy matches of benchmark items in documents.

The search patterns (*passages*) are each whole item, its longer lines and its fixed-length sliding
windows. A passage that allows ``k`` word edits is split into ``k + 1`` disjoint seeds, so by the
pigeonhole principle any match contains at least one seed unchanged. Exact seed hits identify the
candidate regions of a document, which are verified with Myers' bit-parallel edit distance algorithm.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from fadeline.llm.arrays import (
    unique_counts,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)
from fadeline.llm.batches import (
    LARGE_CHUNK_BYTES,
    Columns,
    map_batches,
    take_rows,
    chunk_by_text_size,
)
from fadeline.llm.corpus import (
    DOCUMENT_KEY,
    DOCUMENT_FIELDS,
    Corpus,
    require,
    sanitised_text,
)
from fadeline.llm.words import Words, ngram_hashes
from fadeline.workspace import materialise

# Approximate size of each broadcast block of the benchmark. The corpus is scanned once per block.
BLOCK_BYTES = 16 * 2**20
# A match on WINDOW_WORDS consecutive words, or on a whole line of at least LINE_WORDS words, counts
# as contamination. Shorter excerpts also occur in unrelated text.
WINDOW_WORDS = 13
LINE_WORDS = 8

_UNSPACED_LETTER = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])"
_SEPARATORS = r"[^\pL\pN\pM]+"

# The (start, end) word offsets of a passage within a block of items.
_Passage = tuple[int, int]


def find_contamination(
    docs: DataFrame, items: DataFrame, error_rate: float = 0.2
) -> DataFrame:
    """Annotate each document with the benchmark ``items`` (``item_id``, ``text``) it contains.

    A document contains an item if it matches one of its passages: the whole item, any
    ``WINDOW_WORDS`` consecutive words, or a line of at least ``LINE_WORDS`` words. A passage of
    ``n`` words matches if some span of the document is within ``floor(error_rate * n)`` word
    insertions, deletions or substitutions of it. Words are lowercased runs of letters and digits;
    in scripts without spaces, each character is a word.

    ``item_ids`` is the sorted list of matched items, and ``contaminated`` is true if there are any.
    ``edits`` holds the minimum edit distance for each: to the whole item if it matches, otherwise
    to the closest matching passage. Documents and items that are null or have no words never match.
    Items that share an id, including a null id, are reported once under that id.
    """
    corpus = Corpus.of(docs)
    min_edits = (
        _find_matches(corpus, items, error_rate)
        .groupBy(*DOCUMENT_KEY, "item_id")
        .min("edits")
    )
    matches = sort_array(
        collect_list(struct("item_id", col("min(edits)").alias("edits")))
    )
    annotations = min_edits.groupBy(*DOCUMENT_KEY).agg(
        matches.item_id.alias("ids"), matches.edits.alias("edits")
    )
    return corpus.annotated(
        annotations,
        lambda df, annotation: df.withColumns(
            {
                "contaminated": annotation.isNotNull(),
                "item_ids": coalesce(annotation.ids, array()),
                "edits": coalesce(annotation.edits, array()),
            }
        ),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, error_rate: float = 0.2
) -> DataFrame:
    """Return the rows that ``find_contamination`` does not flag, unchanged."""
    corpus = Corpus.of(docs)
    contaminated_keys = (
        _find_matches(corpus, items, error_rate).select(*DOCUMENT_KEY).distinct()
    )
    return corpus.annotated(
        contaminated_keys, lambda df, annotation: df.filter(annotation.isNull())
    )


def min_substring_edit_distance(pattern: Sequence, text: Sequence) -> int:
    """Return the minimum edit distance from ``pattern`` to any substring of ``text`` (Myers, 1999)."""
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    # Bit vectors of DP matrix deltas: vp/vn are vertical +1/-1, hp/hn horizontal +1/-1, d0 diagonal 0.
    vp, vn = full_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        eq = symbol_masks.get(symbol, 0)
        d0 = ((eq & vp) + vp ^ vp) | eq | vn
        hp, hn = vn | ~(d0 | vp), vp & d0
        distance += (hp >> last_bit & 1) - (hn >> last_bit & 1)
        min_distance = min(min_distance, distance)
        vp = (hn << 1 | ~(d0 | hp << 1)) & full_mask
        vn = hp << 1 & d0 & full_mask
    return min_distance


def _find_matches(corpus: Corpus, items: DataFrame, error_rate: float) -> DataFrame:
    require(0 <= error_rate < 1, "error_rate must be at least 0 and below 1")
    rate = Fraction(error_rate).limit_denominator(10_000)
    items = items.select(
        col("item_id").cast("long"), sanitised_text(items).alias("text")
    ).distinct()
    items = materialise(items)
    total_bytes = items.agg(F.sum(octet_length("text") + 16)).first()[0] or 1
    num_blocks = math.ceil(total_bytes / BLOCK_BYTES)
    block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    block_matches = (
        _scan(corpus, items.filter(block_id == n).toArrow(), rate)
        for n in range(num_blocks)
    )
    return reduce(DataFrame.union, block_matches)


def _scan(corpus: Corpus, items: pa.Table, rate: Fraction) -> DataFrame:
    lines = pc.split_pattern(items["text"].combine_chunks(), "\n")
    hashes, line_offsets = _hash_normalised_words(lines.flatten())
    offsets = line_offsets[lengths_to_offsets(lines.value_lengths().to_numpy())]
    ids = items["item_id"].combine_chunks()
    broadcast_block = corpus.docs.sparkSession.sparkContext.broadcast(
        (ids, hashes, offsets, line_offsets)
    )

    def match_items(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        item_ids, *word_arrays = broadcast_block.value
        passage_index = _PassageIndex(*word_arrays, rate)
        for chunk in chunk_by_text_size(batches, LARGE_CHUNK_BYTES):
            chunk_matches = list(
                passage_index.matches(*_hash_normalised_words(chunk["text"]))
            )
            rows, item_indices, edits = (
                np.array(chunk_matches, np.int64).reshape(-1, 3).T
            )
            yield take_rows(chunk, DOCUMENT_KEY, rows) | {
                "item_id": item_ids.take(item_indices),
                "edits": edits,
            }

    schema = f"{DOCUMENT_FIELDS}, item_id long, edits int"
    matches = materialise(map_batches(corpus.texts(), schema, match_items))
    broadcast_block.unpersist()
    return matches


def _hash_normalised_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of normalised word hashes and the offset of each text within it."""
    raw_words = Words.of(texts)
    vocabulary, codes = raw_words.encoded()
    normalised = pc.utf8_lower(pc.utf8_normalize(vocabulary, "NFKC"))
    normalised = pc.replace_substring_regex(normalised, _SEPARATORS, " ")
    tokens = Words.of(pc.replace_substring_regex(normalised, _UNSPACED_LETTER, r" \1 "))
    counts = tokens.lengths()[codes]
    hashes = tokens.hashes()[concat_ranges(tokens.offsets[codes], counts)]
    return hashes, lengths_to_offsets(counts)[raw_words.offsets]


class _PassageIndex:
    """A seed index over the passages of a block of items.

    Overlapping windows share their seeds: one fixed-length seed starts at every word.
    """

    def __init__(
        self,
        hashes: np.ndarray,
        offsets: np.ndarray,
        line_offsets: np.ndarray,
        rate: Fraction,
    ):
        self._hashes = hashes
        self._offsets = offsets
        self._rate = rate
        spans = np.concatenate(
            [
                _spans_with_min_length(offsets, 1),
                _spans_with_min_length(line_offsets, LINE_WORDS),
            ]
        )
        self._begins, self._ends = np.unique(spans, axis=0).T
        lengths = self._ends - self._begins
        seed_counts = self._budget(lengths) + 1
        self._owners = passage_ids = segment_ids(seed_counts)
        seed_indices = concat_ranges(np.zeros_like(seed_counts), seed_counts)
        self._skips, seed_ends = (
            (seed_indices + edge) * lengths[passage_ids] // seed_counts[passage_ids]
            for edge in (0, 1)
        )
        self._pieces = _NgramIndex(
            hashes, self._begins[passage_ids] + self._skips, seed_ends - self._skips
        )

        seeds_per_window = self._budget(WINDOW_WORDS) + 1
        seed_length = WINDOW_WORDS // seeds_per_window
        self._window_skips = range(0, seeds_per_window * seed_length, seed_length)
        self._window_pieces = _NgramIndex(
            hashes, np.arange(len(hashes)), np.full(len(hashes), seed_length)
        )

    def matches(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, edit distance) for each item with a passage in a text."""
        for (row, item), candidates in self._origins(hashes, offsets).items():
            text = hashes[offsets[row] : offsets[row + 1]]
            item_span = tuple(self._offsets[item : item + 2].tolist())
            edits = self._closest(text, {item_span: candidates.pop(item_span, set())})
            if (
                edits is not None
                or (edits := self._closest(text, candidates)) is not None
            ):
                yield row, item, edits

    def _budget(self, num_words: int | np.ndarray) -> int | np.ndarray:
        return num_words * self._rate.numerator // self._rate.denominator

    def _closest(
        self, text: np.ndarray, candidates: dict[_Passage, set[int]]
    ) -> int | None:
        """Return the minimum edit distance among passages within their edit budget, or None."""
        distances = []
        for (begin, end), candidate_starts in candidates.items():
            max_edits = self._budget(end - begin)
            for start, stop in _merge_candidate_regions(
                candidate_starts, max_edits, end - begin + max_edits
            ):
                region = text[max(start, 0) : stop]
                edits = min_substring_edit_distance(
                    self._hashes[begin:end].tolist(), region.tolist()
                )
                if edits == 0:
                    return 0
                if edits <= max_edits:
                    distances.append(edits)
        return min(distances, default=None)

    def _origins(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple[int, int], dict[_Passage, set[int]]]:
        """Return the passage start positions implied by seed hits, keyed by (text, item)."""
        candidates = defaultdict(lambda: defaultdict(set))
        for positions, seed_offsets, begins, ends in self._hits(hashes):
            rows = np.searchsorted(offsets, positions, "right") - 1
            items = np.searchsorted(self._offsets, begins, "right") - 1
            hits = np.stack(
                [rows, items, begins, ends, positions - seed_offsets - offsets[rows]],
                axis=1,
            )
            within_item = (begins >= 0) & (ends <= self._offsets[items + 1])
            for row, item, begin, end, candidate_start in hits[within_item].tolist():
                candidates[row, item][begin, end].add(candidate_start)
        return candidates

    def _hits(self, hashes: np.ndarray) -> Iterator[tuple]:
        """Yield seed hit positions, the seeds' offsets in their passages, and the passage bounds."""
        for positions, seed_ids in self._pieces.hits(hashes):
            passage_ids = self._owners[seed_ids]
            yield positions, self._skips[seed_ids], self._begins[
                passage_ids
            ], self._ends[passage_ids]
        for positions, starts in self._window_pieces.hits(hashes):
            for seed_offset in self._window_skips:
                yield positions, seed_offset, starts - seed_offset, starts - seed_offset + WINDOW_WORDS


class _NgramIndex:
    """An index from word n-gram hashes to n-gram ids, with one lookup table per n-gram length."""

    def __init__(self, hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self._tables = {}
        for length in np.unique(lengths).tolist():
            ngram_ids = np.flatnonzero(lengths == length)
            keys = ngram_hashes(hashes, length)[starts[ngram_ids]]
            unique_keys, counts = unique_counts(keys)
            self._tables[length] = (
                pd.Index(unique_keys),
                lengths_to_offsets(counts),
                ngram_ids[keys.argsort()],
            )

    def hits(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the word positions where indexed n-grams occur, and the ids of those n-grams."""
        for length, (keys, offsets, ngram_ids) in self._tables.items():
            key_indices = keys.get_indexer(ngram_hashes(hashes, length))
            positions = np.flatnonzero(key_indices >= 0)
            starts = offsets[key_indices[positions]]
            counts = offsets[key_indices[positions] + 1] - starts
            yield np.repeat(positions, counts), ngram_ids[concat_ranges(starts, counts)]


def _spans_with_min_length(offsets: np.ndarray, min_length: int) -> np.ndarray:
    """Return the (start, end) of each sequence with at least ``min_length`` elements."""
    return np.stack([offsets[:-1], offsets[1:]], axis=1)[np.diff(offsets) >= min_length]


def _merge_candidate_regions(
    starts: set[int], before: int, after: int
) -> list[tuple[int, int]]:
    """Return the regions around ``starts``, merging overlaps so that no word is verified twice."""
    merged = []
    for start in sorted(starts):
        overlaps = merged and start - before <= merged[-1][1]
        merged.append((merged.pop()[0] if overlaps else start - before, start + after))
    return merged
