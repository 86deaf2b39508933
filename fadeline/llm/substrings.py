"""Exact substring deduplication across a corpus, using one FM-index per shard.

Querying every shard with every document would be quadratic, so shards are partitioned by content:

1. The *anchor* of a window is its minimiser: the word n-gram with the lowest hash. Equal windows
   have equal anchors. Consecutive windows that share an anchor form a *passage*.
2. Anchors are counted. A passage with a unique anchor has no duplicates and is not shuffled.
3. The other passages are shuffled by anchor and split into shards of bounded size. Each shard
   indexes its earlier passages, queries the index with the later ones, and emits the intervals
   whose matching statistics reach the window length at an earlier position.

A skewed anchor, too frequent for one shard, is instead aggregated to the first occurrence of each
of its windows. Hashes are used only for partitioning; both paths compare the actual words.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    posexplode,
    sort_array,
    split,
    struct,
)

from fadeline.llm.arrays import segment_ids, concat_ranges, run_start_mask
from fadeline.llm.batches import (
    Columns,
    cluster_by_key,
    map_batches,
    map_rows,
    take_rows,
    chunk_by_text_size,
    chunk_by_group,
)
from fadeline.llm.corpus import (
    DOCUMENT_KEY,
    DOCUMENT_FIELDS,
    Corpus,
    require,
    sanitised_text,
    with_struct_fields,
)
from fadeline.llm.fm_index import FMIndex
from fadeline.llm.joins import skew_join
from fadeline.llm.words import SPACE, Words, as_bytes, ngram_hashes
from fadeline.workspace import materialise, store

# Target passages per shard. A shard is extended to include all passages of its last anchor.
SHARD_PASSAGES = 8_000
# Maximum passages of one anchor to index together (about half a million words).
CROWDED_ANCHOR = 20_000

_POSITION_KEY = (*DOCUMENT_KEY, "start")
_INTERVAL_SCHEMA = f"{DOCUMENT_FIELDS}, start int, stop int"
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: int, end: int>>"


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 20, anchor_words: int = 8
) -> DataFrame:
    """Remove every word in a window of ``window_words`` words that duplicates an earlier window.

    The earlier window may start in an earlier document or earlier in the same one; windows are
    compared on the original input. ``text`` is replaced by the remaining text, with its whitespace
    preserved. ``removed`` lists the removed word intervals (zero-based, end exclusive),
    ``n_removed`` counts the removed words and ``n_words`` counts the input words. Null texts become
    empty, texts shorter than a window are unchanged, and rows with the same id and text are not
    deduplicated against each other. ``anchor_words`` affects only performance.
    """
    require(
        window_words >= 2 and anchor_words >= 1,
        "a window needs two words and an anchor one",
    )
    corpus = Corpus.of(docs)
    kernels = _WindowKernels(window_words, min(anchor_words, window_words))

    anchored = store(
        map_batches(
            corpus.texts(), f"{_INTERVAL_SCHEMA}, anchor long", kernels.anchors
        ),
        "anchors",
    )
    anchor_counts = (
        anchored.groupBy("anchor").agg(count("*").alias("copies")).filter("copies > 1")
    )
    candidates = skew_join(anchored, materialise(anchor_counts), "anchor", "inner")
    candidates = candidates.withColumn("crowded", col("copies") > CROWDED_ANCHOR)
    candidates = materialise(
        _deltas_to_boundaries(_intervals_to_deltas(candidates, 1, "crowded"), "crowded")
    )
    regular, skewed = (
        candidates.filter(col("crowded") == is_skewed) for is_skewed in (False, True)
    )

    def extract_passages(boundaries: DataFrame) -> DataFrame:
        schema = f"{DOCUMENT_FIELDS}, start int, anchor long, text string"
        return map_batches(corpus.texts_with(boundaries), schema, kernels.passages)

    matches = map_batches(
        cluster_by_key(extract_passages(regular), "anchor"),
        _INTERVAL_SCHEMA,
        kernels.matches,
    )
    skewed_deltas = skewed.select(*DOCUMENT_KEY, posexplode("edges")).selectExpr(
        *DOCUMENT_KEY, "col AS edge", "1 - pos % 2 * 2 AS step"
    )
    first_seen = _first_occurrences(extract_passages(skewed), window_words)
    duplicates = _deltas_to_boundaries(
        _intervals_to_deltas(matches, 1)
        .union(skewed_deltas)
        .union(_intervals_to_deltas(first_seen, -1))
    )

    def remove_duplicates(rows: DataFrame, annotation: Column) -> DataFrame:
        result = map_rows(
            _RESULT_SCHEMA,
            lambda: kernels.cut,
            text=sanitised_text(docs),
            edges=annotation.edges,
        )
        return with_struct_fields(rows, result)

    return corpus.annotated(duplicates, remove_duplicates)


def _intervals_to_deltas(intervals: DataFrame, sign: int, *by: str) -> DataFrame:
    """Convert each window interval to two deltas: ``sign`` at its start, ``-sign`` at its stop."""
    return intervals.selectExpr(
        *DOCUMENT_KEY, *by, f"stack(2, start, {sign}, stop, {-sign}) AS (edge, step)"
    )


def _deltas_to_boundaries(deltas: DataFrame, *by: str) -> DataFrame:
    """Sum each document's deltas into a sorted array of alternating start and stop positions."""
    net_deltas = (
        deltas.groupBy(*DOCUMENT_KEY, *by, "edge")
        .agg(F.sum("step").alias("step"))
        .filter("step != 0")
    )
    return net_deltas.groupBy(*DOCUMENT_KEY, *by).agg(
        sort_array(collect_list("edge")).alias("edges")
    )


def _first_occurrences(passages: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct window's first occurrence, combining duplicates before each shuffle."""
    first_position = F.min(struct(*_POSITION_KEY)).alias("first")
    distinct = passages.groupBy("text").agg(first_position)
    distinct = distinct.select("first.*", split("text", SPACE).alias("w"))
    exploded = distinct.withColumn(
        "shift", expr(f"explode(sequence(0, size(w) - {window_words}))")
    )
    windows = exploded.selectExpr(
        *DOCUMENT_KEY,
        "start + shift AS start",
        f"concat_ws(' ', slice(w, shift + 1, {window_words})) AS text",
    )
    return (
        windows.groupBy("text")
        .agg(first_position)
        .selectExpr("first.*", "first.start + 1 AS stop")
    )


@dataclass(frozen=True)
class _WindowKernels:
    """Arrow batch functions that run on the executors."""

    length: int
    anchor_length: int

    def anchors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield the anchor and window interval of every passage."""
        for chunk in chunk_by_text_size(batches):
            rows, starts, counts, anchors = self._anchored(Words.of(chunk["text"]))
            intervals = {"start": starts, "stop": starts + counts, "anchor": anchors}
            yield take_rows(chunk, DOCUMENT_KEY, rows) | intervals

    def passages(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield the text of the passages within their document's ``edges`` intervals."""
        for chunk in chunk_by_text_size(batches):
            words = Words.of(chunk["text"])
            edges = chunk["edges"].flatten().to_numpy()
            edges = edges + np.repeat(
                words.offsets[:-1], chunk["edges"].value_lengths()
            )
            anchored = self._anchored(words)
            in_interval = (
                np.searchsorted(
                    edges, words.offsets[anchored[0]] + anchored[1], "right"
                )
                % 2
                == 1
            )
            rows, starts, counts, anchors = (values[in_interval] for values in anchored)
            first_word = words.offsets[rows] + starts
            byte_starts, byte_ends = (
                words.starts[first_word],
                words.ends[first_word + counts + self.length - 2],
            )
            texts = [
                words.data[start:end]
                for start, end in zip(byte_starts.tolist(), byte_ends.tolist())
            ]
            yield take_rows(chunk, DOCUMENT_KEY, rows) | dict(
                start=starts, anchor=anchors, text=texts
            )

    def matches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield the intervals of windows that also occur at an earlier position in the shard."""
        for shard in chunk_by_group(batches, "anchor", SHARD_PASSAGES):
            shard = shard.sort_by([(name, "ascending") for name in _POSITION_KEY])
            shard = shard.filter(
                np.any(
                    [run_start_mask(shard[n].to_numpy()) for n in _POSITION_KEY], axis=0
                )
            )
            anchors = shard["anchor"].to_numpy()
            anchor_order = np.argsort(anchors, kind="stable")
            is_repeat = ~run_start_mask(anchors[anchor_order])
            if is_repeat.any():
                yield self._search(
                    shard, anchor_order[:-1][is_repeat[1:]], anchor_order[is_repeat]
                )

    def cut(self, chunk: pa.RecordBatch) -> Columns:
        """Remove from each text the words covered by the windows in its ``edges`` intervals."""
        words = Words.of(chunk["text"])
        texts = as_bytes(chunk["text"])
        removed = [
            self._covered_words(edges or []) for edges in chunk["edges"].to_pylist()
        ]
        return {
            "text": list(map(_remove_spans, texts, removed)),
            "n_words": words.lengths(),
            "n_removed": [
                sum(end - start for start, end in spans) for spans in removed
            ],
            "removed": removed,
        }

    def _anchored(self, words: Words) -> tuple[np.ndarray, ...]:
        """Return the text index, first window, window count and anchor of each passage."""
        ngrams = ngram_hashes(words.hashes(), self.anchor_length)
        ngrams_per_window = self.length - self.anchor_length + 1
        shift_mask = np.uint64((1 << ngrams_per_window.bit_length()) - 1)
        high_bits = ngrams & ~shift_mask
        min_hashes = high_bits.copy()
        for shift in range(1, ngrams_per_window):
            np.minimum(
                min_hashes[:-shift],
                high_bits[shift:] | np.uint64(shift),
                out=min_hashes[:-shift],
            )
        window_starts = np.flatnonzero(words.room() >= self.length)
        anchor_positions = window_starts + (
            min_hashes[window_starts] & shift_mask
        ).astype(np.int64)
        first_windows = np.flatnonzero(run_start_mask(anchor_positions))
        rows = words.owners()[window_starts[first_windows]]
        counts = np.diff(first_windows, append=len(window_starts))
        anchors = ngrams[anchor_positions[first_windows]].view(np.int64)
        return rows, window_starts[first_windows] - words.offsets[rows], counts, anchors

    def _search(
        self, shard: pa.RecordBatch, index_rows: np.ndarray, query_rows: np.ndarray
    ) -> Columns:
        """Return the intervals of windows in ``query_rows`` that occur earlier in ``index_rows``.

        The shard is sorted by position, so word indices also give the order of equal windows.
        """
        words = Words.of(shard["text"])
        lengths = words.lengths()
        positions = concat_ranges(words.offsets[index_rows], lengths[index_rows])
        vocabulary, codes = words.encoded()
        index = FMIndex(
            codes[positions],
            lengths[index_rows],
            positions,
            len(vocabulary),
            self.length,
        )
        positions = concat_ranges(words.offsets[query_rows], lengths[query_rows])
        match_lengths, match_positions = index.matching_statistics(
            codes[positions], lengths[query_rows]
        )
        is_duplicate = (match_lengths >= self.length) & (match_positions < positions)
        is_boundary = np.diff(is_duplicate, prepend=False, append=False)
        starts, stops = np.flatnonzero(is_boundary).reshape(-1, 2).T
        rows = query_rows[segment_ids(lengths[query_rows])[starts]]
        first_window = (
            shard["start"].to_numpy()[rows] + positions[starts] - words.offsets[rows]
        )
        return take_rows(shard, DOCUMENT_KEY, rows) | {
            "start": first_window,
            "stop": first_window + stops - starts,
        }

    def _covered_words(self, edges: list[int]) -> list[tuple[int, int]]:
        spans = []
        for start, stop in zip(edges[::2], edges[1::2]):
            if spans and start <= spans[-1][1]:
                start = spans.pop()[0]
            spans.append((start, stop + self.length - 1))
        return spans


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """Remove the given word spans from the text, including each word's trailing whitespace."""
    if not spans:
        return text
    data = np.frombuffer(b" " + text, np.uint8)
    is_space = (data == ord(" ")) | (data >= ord("\t")) & (data <= ord("\r"))
    word_starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    boundaries = [0, *word_starts[np.ravel(spans)], len(text)]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
