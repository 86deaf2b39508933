"""Remove near-duplicate lines using an exact set-similarity self-join.

1. Count token frequencies and sort each line's tokens from rarest to most frequent.
2. Deduplicate lines with identical token sets, keeping the earliest.
3. Build an inverted index on the prefix tokens of the remaining lines, and prune each token's
   postings to candidate pairs with ``set_filters``.
4. Verify the candidates against their actual words.

One earlier match is enough to remove a line, so the first pass verifies only each line's best
candidate. This resolves a large cluster of near-duplicates with one comparison per line. A second
pass verifies all candidates of the few unresolved lines, so no match is missed.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    posexplode,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from fadeline.llm.arrays import segment_ids
from fadeline.llm.batches import (
    Columns,
    cluster_by_key,
    map_batches,
    map_groups,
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
)
from fadeline.llm.joins import lookup_join, broadcast_if_small, most_frequent
from fadeline.llm.line_sets import build_line_sets
from fadeline.llm.parcels import PACKED_POSTINGS_SCHEMA, pack_postings, unpack_postings
from fadeline.llm.set_filters import JaccardFilters
from fadeline.llm.words import as_bytes
from fadeline.workspace import materialise

# Target postings per cell (salted bucket). Tokens with more postings are split across cells.
CELL_POSTINGS = 8192
# Maximum number of tokens to split. Every other token has a single cell, holding at most about
# 1 / _MAX_SPLIT_TOKENS of all postings.
_MAX_SPLIT_TOKENS = 1_000_000

_LINE_KEY = (*DOCUMENT_KEY, "line")
_EARLIER_LINE_KEY = tuple(f"earlier_{name}" for name in _LINE_KEY)
_POSTING_COLUMNS = (*_LINE_KEY, "size", "bitmap", "position")
_LINE_FIELDS = f"{DOCUMENT_FIELDS}, line int"
_PAIR_FIELDS = f"{_LINE_FIELDS}, earlier_doc long, earlier_tie long, earlier_line int"
_POSTINGS_PER_CHUNK = 100_000


def remove_similar_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove each line whose Jaccard similarity to any earlier line is at least ``threshold``.

    Lines are split on ``\\n``, and a line's tokens are its distinct words, with A-Z lowercased. An
    earlier line is one in an earlier document or higher up in the same document, even if that line
    is itself removed. ``text`` is replaced with the remaining lines, ``removed_lines`` lists the
    0-based indices of the removed lines, and ``n_lines`` is the original line count.

    Lines with no words are always kept, null texts become empty, and rows with the same id and text
    are not deduplicated against each other. Exact deduplication and candidate filtering compare
    tokens by hash.
    """
    require(0 < threshold <= 1, "threshold must be above 0 and at most 1")
    corpus = Corpus.of(docs)
    filters = JaccardFilters(Fraction(threshold).limit_denominator(10_000))
    lines = build_line_sets(corpus, filters)
    first_line = F.min(struct(*_LINE_KEY)).alias("first")
    duplicate_sets = (
        lines.groupBy("set")
        .agg(count("*").alias("copies"), first_line)
        .filter("copies > 1")
    )
    duplicate_sets = duplicate_sets.select("set", "copies", "first.*").toDF(
        "set", "copies", *_EARLIER_LINE_KEY
    )
    lines = lookup_join(lines, duplicate_sets, "set")
    is_duplicate = col("copies").isNotNull() & (
        struct(*_LINE_KEY) != struct(*_EARLIER_LINE_KEY)
    )
    near_duplicates = _SimilarityJoin(corpus, filters).later_lines(
        lines.filter(~is_duplicate)
    )
    removed = lines.filter(is_duplicate).select(*_LINE_KEY).union(near_duplicates)
    annotations = removed.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_set("line")).alias("lines")
    )
    return corpus.annotated(
        annotations,
        lambda rows, annotation: _remove_lines(
            rows, coalesce(annotation.lines, array())
        ),
    )


def _remove_lines(rows: DataFrame, removed: Column) -> DataFrame:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(sequence(lit(0), size(lines) - 1), removed)
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    rows = rows.withColumn("text", sanitised_text(rows))
    # Bind the split result to a lambda variable so the text is split once, not once per line.
    remaining_text = transform(array(split("text", "\n")), join_remaining_lines)[0]
    text = when(size(removed) > 0, remaining_text).otherwise(col("text"))
    line_count = 1 + octet_length("text") - octet_length(replace("text", lit("\n")))
    return rows.withColumns(
        {"text": text, "n_lines": line_count, "removed_lines": removed}
    )


@dataclass(frozen=True)
class _SimilarityJoin:
    """A set-similarity self-join over lines with distinct token sets."""

    corpus: Corpus
    filters: JaccardFilters

    def later_lines(self, lines: DataFrame) -> DataFrame:
        """Return the keys of lines that match an earlier line."""
        hot_tokens = self._crowded_tokens(lines)
        best_candidates = materialise(self._best_candidates(lines, hot_tokens))
        first_pass_matches = self._verified(best_candidates)

        multi_candidate_lines = lines.join(
            broadcast_if_small(best_candidates.filter("has_more").select(*_LINE_KEY)),
            list(_LINE_KEY),
        )
        postings = self._postings(lines, hot_tokens)
        probes = self._postings(multi_candidate_lines, hot_tokens).filter("cells = 1")
        probes = probes.union(self._postings(lines, hot_tokens, "inner"))
        probes = materialise(
            probes.join(first_pass_matches, list(_LINE_KEY), "left_anti")
        )
        return first_pass_matches.union(
            self._verified(materialise(self._all_candidates(probes, postings)))
        )

    def _postings(
        self, lines: DataFrame, hot_tokens: DataFrame, how: str = "left"
    ) -> DataFrame:
        exploded = lines.select("*", posexplode("prefix").alias("position", "token"))
        return exploded.join(broadcast(hot_tokens), "token", how).selectExpr(
            *_POSTING_COLUMNS,
            "token",
            "nvl(get(prefix, position - 1), 0) AS previous",
            "nvl(cells, 1) AS cells",
            "pmod(set, nvl(cells, 1)) AS share",
        )

    def _crowded_tokens(self, lines: DataFrame) -> DataFrame:
        """Estimate the number of cells each hot token needs. A sample suffices for load balancing."""
        sample_interval = max(1, CELL_POSTINGS // 32)
        tokens = lines.filter(col("set") % sample_interval == 0).select(
            explode("prefix").alias("token")
        )
        num_cells = ceil(count("*") * sample_interval / CELL_POSTINGS).alias("cells")
        hot_tokens = tokens.groupBy("token").agg(num_cells).filter("cells > 1")
        return most_frequent(materialise(hot_tokens), _MAX_SPLIT_TOKENS, "cells")

    def _best_candidates(self, lines: DataFrame, hot_tokens: DataFrame) -> DataFrame:
        """Return each line's closest candidate within its cells, and whether it has others."""
        prefix_length = 1 + col("size") * float(1 - self.filters.threshold)
        num_groups = math.ceil(
            (lines.agg(F.sum(prefix_length)).first()[0] or 1) / (4 * CELL_POSTINGS)
        )
        cells_by_token = hot_tokens.toArrow().to_pandas().set_index("token")["cells"]
        broadcast_cells = lines.sparkSession.sparkContext.broadcast(cells_by_token)

        def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            return pack_postings(batches, broadcast_cells.value, num_groups)

        lines = lines.select(*_LINE_KEY, "set", "size", "bitmap", "prefix")
        packed_postings = map_batches(lines, PACKED_POSTINGS_SCHEMA, build_postings)
        schema = f"{_PAIR_FIELDS}, distance int, has_more boolean"
        candidates = map_groups(
            packed_postings, "pile", schema, _JoinKernels(self.filters).closest
        )
        earlier_key = struct(*_EARLIER_LINE_KEY)
        best_candidates = candidates.groupBy(*_LINE_KEY).agg(
            F.min(struct("distance", *_EARLIER_LINE_KEY)).alias("best"),
            (bool_or("has_more") | (F.min(earlier_key) != F.max(earlier_key))).alias(
                "has_more"
            ),
        )
        return best_candidates.select(*_LINE_KEY, "best.*", "has_more")

    def _all_candidates(self, probes: DataFrame, postings: DataFrame) -> DataFrame:
        """Return all candidate pairs for the probes, salting the probe side too to bound cell size."""
        salt_counts = probes.groupBy("token").agg(
            ceil(count("*") / CELL_POSTINGS).alias("waves")
        )
        salt_counts = broadcast_if_small(materialise(salt_counts))
        probe_side = probes.join(salt_counts, "token").withColumns(
            {"wave": pmod(xxhash64(*_LINE_KEY), "waves"), "probing": lit(True)}
        )
        probe_side = probe_side.withColumn(
            "share", expr("explode(sequence(0, cells - 1))")
        )
        index_side = postings.join(salt_counts, "token").withColumn(
            "probing", lit(False)
        )
        index_side = index_side.withColumn(
            "wave", expr("explode(sequence(0, waves - 1))")
        )
        cell_key = xxhash64("token", "share", "wave").alias("cell")
        salted_postings = probe_side.unionByName(index_side).select(
            cell_key, *_POSTING_COLUMNS, "previous", "probing"
        )
        return map_batches(
            cluster_by_key(salted_postings, "cell"),
            _PAIR_FIELDS,
            _JoinKernels(self.filters).every,
        ).distinct()

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the later line of each matching pair. Text is fetched only for lines in ``pairs``."""
        line_keys = pairs.select(*_LINE_KEY).union(pairs.select(*_EARLIER_LINE_KEY))
        lines_by_doc = line_keys.groupBy(*DOCUMENT_KEY).agg(
            collect_set("line").alias("lines")
        )
        texts = map_batches(
            self.corpus.texts_with(lines_by_doc), f"{_LINE_FIELDS}, text string", _fetch
        )
        texts = materialise(texts.dropDuplicates(list(_LINE_KEY)))
        text_pairs = pairs.join(texts, list(_LINE_KEY)).join(
            texts.toDF(*_EARLIER_LINE_KEY, "other"), list(_EARLIER_LINE_KEY)
        )
        return materialise(
            map_batches(text_pairs, _LINE_FIELDS, _JoinKernels(self.filters).matching)
        )


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for chunk in chunk_by_text_size(batches):
        doc_lines = pc.split_pattern(pc.ascii_lower(chunk["text"]), "\n")
        rows = segment_ids(chunk["lines"].value_lengths().to_numpy())
        line_numbers = chunk["lines"].flatten().to_numpy()
        texts = doc_lines.values.take(doc_lines.offsets.to_numpy()[rows] + line_numbers)
        yield take_rows(chunk, DOCUMENT_KEY, rows) | {
            "line": line_numbers,
            "text": texts,
        }


@dataclass(frozen=True)
class _JoinKernels:
    """The steps of the similarity join that run on executors."""

    filters: JaccardFilters

    def closest(self, pile: pa.Table) -> Columns:
        """Return the earlier candidate with the smallest bitmap distance for each posting with one."""
        postings = unpack_postings(pile)
        best_packed = np.full(len(postings), np.iinfo(np.int64).max)
        candidate_counts = np.zeros(len(postings), np.int64)
        for later, earlier, distances in self._oriented(postings):
            np.minimum.at(best_packed, later, distances << 32 | earlier)
            np.add.at(candidate_counts, later, 1)
        later = np.flatnonzero(candidate_counts)
        pairs = _pair_columns(postings, later, best_packed[later] & 0xFFFFFFFF)
        return pairs | {
            "distance": best_packed[later] >> 32,
            "has_more": candidate_counts[later] > 1,
        }

    def every(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Pair each ``probing`` posting with all its earlier candidates on the index side.

        Pairs that also share the ``previous`` prefix token are skipped, as that token covers them.
        """
        for postings in chunk_by_group(batches, "cell", _POSTINGS_PER_CHUNK):
            is_probe = postings["probing"].to_numpy(zero_copy_only=False)
            previous = postings["previous"].to_numpy()
            for later, earlier, _ in self._oriented(postings):
                mask = is_probe[later] & ~is_probe[earlier]
                mask &= (previous[later] != previous[earlier]) | (previous[later] == 0)
                yield _pair_columns(postings, later[mask], earlier[mask])

    def matching(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield the keys of lines whose ``text`` and ``other`` meet the Jaccard threshold."""
        for batch in batches:
            is_similar = map(
                self._is_similar, as_bytes(batch["text"]), as_bytes(batch["other"])
            )
            yield take_rows(batch, _LINE_KEY, np.flatnonzero(list(is_similar)))

    def _is_similar(self, line: bytes, other: bytes) -> bool:
        a, b = set(line.split()), set(other.split())
        overlap = len(a & b)
        return overlap >= self.filters.threshold * (len(a) + len(b) - overlap)

    def _oriented(self, postings: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        key_columns = [postings[name].to_numpy() for name in reversed(_LINE_KEY)]
        for a, b, distances in self.filters.candidates(postings):
            a_later, b_later = np.zeros((2, len(a)), bool)
            for column in key_columns:
                is_tied = column[a] == column[b]
                a_later = np.where(is_tied, a_later, column[a] > column[b])
                b_later = np.where(is_tied, b_later, column[a] < column[b])
            yield a[a_later], b[a_later], distances[a_later]
            yield b[b_later], a[b_later], distances[b_later]


def _pair_columns(
    postings: pa.RecordBatch, later: np.ndarray, earlier: np.ndarray
) -> dict:
    return take_rows(postings, _LINE_KEY, later) | dict(
        zip(_EARLIER_LINE_KEY, take_rows(postings, _LINE_KEY, earlier).values())
    )
