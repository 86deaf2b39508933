"""Near-duplicate detection using SimHash fingerprints, bucketed by Golay-code keys."""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, struct, to_json

from fadeline.llm import golay
from fadeline.llm.arrays import slice_by_budget
from fadeline.llm.batches import Columns, map_batches, map_rows
from fadeline.llm.components import connected_components
from fadeline.llm.corpus import DOCUMENT_KEY, Corpus, require, sanitised_text
from fadeline.llm.joins import lookup_join, broadcast_if_small
from fadeline.llm.words import as_bytes
from fadeline.workspace import materialise

# Buckets with more fingerprints than this are treated as skewed and split before the self-join.
CROWDED_BUCKET = 64

_SEED = 42
_MAX_DISTANCE = 6
_PROBES_PER_CHUNK = 2**20


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Cluster documents transitively by a fingerprint Hamming distance of at most ``max_distance``.

    Returns ``doc_id``, ``fingerprint`` (a long) and ``component_id``, the smallest id in the
    cluster; other input columns are ignored. Null, empty and blank texts have fingerprint zero and
    are clustered like any other. A text shorter than ``shingle_words`` is a single shingle. A bit
    set in exactly half of the shingle hashes is 0. Rows with a null id are included, and a cluster
    with only null ids has a null ``component_id``. Duplicate rows are preserved in the result.
    """
    grouped = _group_near_duplicates(Corpus.of(docs), shingle_words, max_distance)
    return grouped.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the earliest document of each ``find_near_duplicates`` cluster, with all its columns.

    Among rows with the same id and text, the one whose JSON sorts first is kept.
    """
    corpus = Corpus.of(docs)
    is_first = (col("doc") == col("first_doc")) & (col("tie") == col("first_tie"))
    duplicate_flags = (
        _group_near_duplicates(corpus, shingle_words, max_distance)
        .groupBy(*DOCUMENT_KEY, is_first.alias("stays"))
        .count()
        .filter("NOT stays OR count > 1")
    )

    def deduplicate(rows: DataFrame, annotation: Column) -> DataFrame:
        tied_rows = rows.filter(annotation.stays).select(
            annotation.alias("key"), struct("*").alias("row")
        )
        deduplicated = tied_rows.groupBy("key").agg(
            min_by("row", to_json("row")).alias("row")
        )
        return rows.filter(annotation.isNull()).union(deduplicated.select("row.*"))

    return corpus.annotated(duplicate_flags, deduplicate)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash, the bitwise majority of all XXH64 shingle hashes, as a signed integer."""
    words = text.lower().split()
    shifted = (words[shift:] for shift in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def find_close_pairs(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return all fingerprint pairs ``a < b`` within ``max_distance``, possibly with duplicates.

    Fingerprints that share a Golay key are compared. Near duplicates skew a few keys, so those
    buckets are split by the probe (fingerprint XOR correction mask) that produced the key. Two
    close fingerprints always share a probe, and the number of masks bounds how many fingerprints
    can produce the same probe.
    """
    masks = golay.correction_masks(max_distance)

    def generate_probes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        for batch in batches:
            for rows in slice_by_budget(
                np.full(len(batch), len(masks)), _PROBES_PER_CHUNK
            ):
                yield batch[rows], batch[rows]["fingerprint"].to_numpy()[
                    :, None
                ] ^ masks

    def compute_golay_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, probes in generate_probes(batches):
            keys = np.sort(golay.keys(probes))
            rows, cols = np.nonzero(np.diff(keys, prepend=-1))
            yield {
                "key": keys[rows, cols],
                "fingerprint": batch["fingerprint"].take(rows),
            }

    def split_skewed_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, probes in generate_probes(batches):
            rows, cols = np.nonzero(
                golay.keys(probes) == batch["key"].to_numpy()[:, None]
            )
            matched = batch.take(rows)
            yield {
                "key": matched["key"],
                "fingerprint": matched["fingerprint"],
                "part": probes[rows, cols],
            }

    keyed = materialise(
        map_batches(fingerprints, "key long, fingerprint long", compute_golay_keys)
    )
    bucket_sizes = (
        keyed.groupBy("key").agg(count("*").alias("copies")).filter("copies > 1")
    )
    candidates = lookup_join(keyed, bucket_sizes, "key", "inner")
    is_skewed = col("copies") > CROWDED_BUCKET
    small_buckets = candidates.filter(~is_skewed).select(
        "key", "fingerprint", lit(0).alias("part")
    )
    split_buckets = map_batches(
        candidates.filter(is_skewed),
        "key long, fingerprint long, part long",
        split_skewed_buckets,
    )
    buckets = materialise(small_buckets.union(split_buckets))
    return (
        buckets.toDF("key", "a", "part")
        .join(buckets.toDF("key", "b", "part"), ["key", "part"])
        .filter(f"a < b AND bit_count(a ^ b) <= {max_distance}")
        .select("a", "b")
    )


def _group_near_duplicates(
    corpus: Corpus, shingle_words: int, max_distance: int
) -> DataFrame:
    require(shingle_words >= 1, "shingle_words must be at least 1")
    require(
        0 <= max_distance <= _MAX_DISTANCE, f"max_distance must be 0 to {_MAX_DISTANCE}"
    )

    def compute_fingerprints(chunk: pa.RecordBatch) -> Columns:
        return {
            "fingerprint": [
                fingerprint(text, shingle_words) for text in as_bytes(chunk["text"])
            ]
        }

    result = map_rows(
        "fingerprint long",
        lambda: compute_fingerprints,
        text=sanitised_text(corpus.docs),
    )
    doc_fingerprints = materialise(
        corpus.select("doc_id", result.fingerprint.alias("fingerprint"))
    )
    distinct = materialise(
        doc_fingerprints.groupBy("fingerprint").agg(
            count("*").alias("rows"),
            F.min(struct(*DOCUMENT_KEY, "doc_id")).alias("first"),
        )
    )
    labels = connected_components(
        find_close_pairs(distinct.select("fingerprint"), max_distance)
    )
    members = materialise(
        distinct.join(
            broadcast_if_small(labels).toDF("fingerprint", "label"),
            "fingerprint",
            "left",
        )
        .filter("label IS NOT NULL OR rows > 1")
        .withColumn("label", coalesce("label", "fingerprint"))
    )
    clusters = (
        members.groupBy("label")
        .agg(count("*").alias("copies"), F.min("first").alias("first"))
        .select("label", "copies", "first.*")
        .toDF("label", "copies", "first_doc", "first_tie", "first_id")
    )
    canonical_docs = lookup_join(members.drop("first"), clusters, "label").select(
        "fingerprint", col("rows").alias("copies"), "first_doc", "first_tie", "first_id"
    )
    return lookup_join(doc_fingerprints, canonical_docs, "fingerprint").withColumns(
        {
            "first_doc": coalesce("first_doc", "doc"),
            "first_tie": coalesce("first_tie", "tie"),
            "component_id": coalesce("first_id", "doc_id"),
        }
    )
