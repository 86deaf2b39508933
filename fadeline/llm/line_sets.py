"""Per-line token sets of a corpus, summarised for the filters of the set similarity join."""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fadeline.llm.arrays import (
    unique_counts,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_start_mask,
    slice_by_budget,
    segment_sums,
)
from fadeline.llm.batches import (
    CHUNK_BYTES,
    Columns,
    map_batches,
    take_rows,
    chunk_by_text_size,
)
from fadeline.llm.corpus import DOCUMENT_KEY, DOCUMENT_FIELDS, Corpus
from fadeline.llm.set_filters import JaccardFilters, build_bitmaps
from fadeline.llm.words import Words, mix64
from fadeline.workspace import store

# Number of hashed token frequency counters; must be a power of two. Collisions do not affect the
# result: any token order is correct, and ordering by frequency only speeds up the join.
RARITY_COUNTERS = 2**22

_NUM_PAGES = 256
# The sort key packs (line, log count, hash), so a single sort orders the tokens of many lines.
_HASH_BITS, _RARITY_BITS = 39, 6
_SCHEMA = (
    f"{DOCUMENT_FIELDS}, line int, set long, size int, bitmap binary, prefix array<int>"
)


def build_line_sets(corpus: Corpus, filters: JaccardFilters) -> DataFrame:
    """Return the token ``set`` hash, size, bitmap and prefix of each non-blank ``line``."""
    log_counts_bc = corpus.docs.sparkSession.sparkContext.broadcast(
        _token_log_counts(corpus)
    )

    def summarise_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in chunk_by_text_size(batches):
            lines = pc.split_pattern(pc.ascii_lower(chunk["text"]), "\n")
            doc_indices = segment_ids(lines.value_lengths().to_numpy())
            for line_slice in slice_by_budget(
                pc.binary_length(lines.values).to_numpy().clip(1), CHUNK_BYTES
            ):
                non_blank, sizes, tokens = _token_sets(
                    Words.of(lines.values[line_slice]), log_counts_bc.value
                )
                offsets = lengths_to_offsets(sizes)
                prefix_lengths = filters.prefix_lengths(sizes)
                prefixes = tokens[concat_ranges(offsets[:-1], prefix_lengths)].astype(
                    np.int32
                )
                rows = doc_indices[line_slice.start + non_blank]
                yield take_rows(chunk, DOCUMENT_KEY, rows) | {
                    "line": line_slice.start
                    + non_blank
                    - lines.offsets.to_numpy()[rows],
                    "set": segment_sums(mix64(tokens.view(np.uint64)), offsets).view(
                        np.int64
                    ),
                    "size": sizes,
                    "bitmap": build_bitmaps(tokens, sizes),
                    "prefix": pa.ListArray.from_arrays(
                        lengths_to_offsets(prefix_lengths), prefixes
                    ),
                }

    return store(map_batches(corpus.texts(), _SCHEMA, summarise_lines), "lines")


def _token_sets(lines: Words, log_counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the non-blank line indices, their set sizes and their tokens, rarest first."""
    hashes = lines.hashes().view(np.int64)
    token_bits = _HASH_BITS + _RARITY_BITS
    keys = (
        lines.owners() << _RARITY_BITS | log_counts[_counter_indices(hashes)]
    ) << _HASH_BITS
    keys = np.sort(keys | hashes & (1 << _HASH_BITS) - 1)
    keys = keys.compress(run_start_mask(keys))
    return *unique_counts(keys >> token_bits), keys & (1 << token_bits) - 1


def _counter_indices(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) >> _HASH_BITS & RARITY_COUNTERS - 1


def _token_log_counts(corpus: Corpus) -> np.ndarray:
    """Return the log2 of each counter's corpus-wide token count, as one byte per counter.

    Partial counts are grouped into pages, so each task shuffles only a few hundred rows.
    """

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(RARITY_COUNTERS, np.uint32)
        for chunk in chunk_by_text_size(batches):
            hashes = Words.of(pc.ascii_lower(chunk["text"])).hashes()
            np.add.at(counts, _counter_indices(hashes), np.uint32(1))
        nonzero = np.flatnonzero(counts > 0)
        pages, lengths = unique_counts(nonzero // page_size)
        list_arrays = (
            pa.ListArray.from_arrays(lengths_to_offsets(lengths), v)
            for v in (nonzero, counts[nonzero])
        )
        yield dict(zip(("page", "counters", "counts"), (pages, *list_arrays)))

    def merge_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = defaultdict(lambda: np.zeros(page_size))
        for batch in batches:
            for page, counters, counts in zip(*batch.columns):
                totals[page.as_py()][
                    counters.values.to_numpy() % page_size
                ] += counts.values
        encoded_pages = (
            np.log2(total.clip(1)).astype(np.uint8).tobytes()
            for total in totals.values()
        )
        yield {"page": list(totals), "levels": list(encoded_pages)}

    page_size = RARITY_COUNTERS // _NUM_PAGES
    schema = "page int, counters array<int>, counts array<int>"
    partial_counts = map_batches(
        corpus.texts().select("text"), schema, count_tokens
    ).repartition("page")
    log_counts = np.zeros((_NUM_PAGES, page_size), np.uint8)
    for page, page_bytes in map_batches(
        partial_counts, "page int, levels binary", merge_pages
    ).collect():
        log_counts[page] = np.frombuffer(page_bytes, np.uint8)
    return log_counts.ravel()
