"""Score texts with prediction by partial matching (PPM), using escape method C and exclusion.

An n-gram is a byte plus the ``order`` bytes before it, packed into a long with the most recent byte
least significant. Masking off older bytes gives the same symbol in a shorter context, so the
counted n-grams are the leaves of the context trie. The trie is partitioned by the two most recent
context bytes. Each subtree is evaluated in one task, and only the top two levels are broadcast.

The model is static, so a byte's code length depends only on its n-gram. It is computed once per
distinct n-gram and then summed per document.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, shiftright, xxhash64

from fadeline.llm.arrays import lengths_to_offsets
from fadeline.llm.batches import Columns, cluster_by_key, map_batches, chunk_by_group
from fadeline.llm.corpus import require, sanitised_text
from fadeline.llm.counting import count_keys, sum_by_key
from fadeline.llm.words import as_bytes
from fadeline.workspace import store

# Sentinel bytes that never occur in UTF-8: initial context padding and the end-of-text marker.
BEFORE_TEXT, END_OF_TEXT = b"\xff", b"\xfe"

_ALPHABET_SIZE = 256
_SHARED_ORDERS = 2
_MAX_ORDER = 6
_NGRAMS_PER_CHUNK = 200_000


def ppm_scores(docs: DataFrame, is_training: Column, order: int = 4) -> DataFrame:
    """Score every text with a byte-level model trained on the rows where ``is_training`` is true.

    Each row gives ``doc_id``, ``text_hash``, ``training`` (false if null), ``n_bytes``, ``score``
    (the log10 probability of the UTF-8 text, with A-Z lowercased, plus an end marker) and
    ``bits_per_byte``, which counts the end marker as a byte. A null or empty text consists of just
    the end marker. Other columns are ignored, and duplicate rows all count. Without training rows
    every byte costs eight bits. Training texts score higher than unseen ones.
    """
    require(
        _SHARED_ORDERS <= order <= _MAX_ORDER,
        f"order must be {_SHARED_ORDERS} to {_MAX_ORDER}",
    )
    texts = docs.select(
        "doc_id",
        coalesce(is_training, lit(False)).alias("training"),
        sanitised_text(docs).alias("text"),
    )
    extract_ngrams = partial(_extract_ngrams, order=order)
    model = store(
        _score_ngrams(store(count_keys(texts, extract_ngrams), "gram-counts"), order),
        "ppm",
    )
    texts = texts.withColumn("text_hash", xxhash64("text"))
    return sum_by_key(texts, extract_ngrams, model, ["score"]).select(
        "doc_id",
        "text_hash",
        "training",
        (col("n_keys") - 1).alias("n_bytes"),
        "score",
        (-col("score") / np.log10(2) / col("n_keys")).alias("bits_per_byte"),
    )


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    padded = [BEFORE_TEXT * 7 + text.lower() + END_OF_TEXT for text in as_bytes(texts)]
    data = b"".join(padded)
    sizes = np.array([len(text) for text in padded], np.int64)
    windows = np.ndarray(len(data) - 7, ">i8", data, strides=(1,))
    boundary_indices = np.cumsum(sizes[:-1])[:, None] - np.arange(1, 8)
    return np.delete(
        windows & _byte_mask(order + 1), boundary_indices
    ), lengths_to_offsets(sizes - 7)


def _byte_mask(n_bytes: int) -> int:
    return (1 << 8 * n_bytes) - 1


def _score_ngrams(counts: DataFrame, order: int) -> DataFrame:
    """Add the log10 probability of each n-gram's last byte.

    The broadcast trie levels are built from at most 65,536 bigram counts.
    """
    bigram = col("key").bitwiseAND(_byte_mask(_SHARED_ORDERS))
    bigram_counts = [
        column.to_numpy() for column in counts.groupBy(bigram).sum("trained").toArrow()
    ]
    bigram_counts_bc = counts.sparkSession.sparkContext.broadcast(bigram_counts)

    def score_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        top_levels = [
            _TrieLevel(*bigram_counts_bc.value, depth)
            for depth in reversed(range(_SHARED_ORDERS))
        ]
        for chunk in chunk_by_group(batches, "subtree", _NGRAMS_PER_CHUNK):
            ngrams, train_counts = chunk["key"].to_numpy(), chunk["trained"].to_numpy()
            levels = [
                _TrieLevel(ngrams, train_counts, n)
                for n in range(order, _SHARED_ORDERS - 1, -1)
            ]
            score = np.log10(_ngram_probabilities(ngrams, levels + top_levels))
            yield {"key": ngrams, "copies": chunk["copies"], "score": score}

    subtree = shiftright("key", 8).bitwiseAND(_byte_mask(_SHARED_ORDERS))
    clustered = cluster_by_key(counts.withColumn("subtree", subtree), "subtree")
    return map_batches(clustered, "key long, copies long, score double", score_subtrees)


class _SumsByKey:
    """Vectorised lookup of amounts summed by key. Missing keys return zero."""

    def __init__(self, keys: np.ndarray, amounts: np.ndarray | None = None):
        self.keys, inverse = np.unique(keys, return_inverse=True)
        self.amounts = np.bincount(inverse, amounts, len(self.keys))

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self.keys, keys)
        return np.append(self.amounts, 0)[indices] * (
            np.append(self.keys, -1)[indices] == keys
        )


class _TrieLevel:
    """Trie nodes of one context length: per-symbol, total and distinct-symbol counts."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self.mask = _byte_mask(order + 1)
        self.edges = _SumsByKey(ngrams[counts > 0] & self.mask, counts[counts > 0])
        self.totals = _SumsByKey(self.edges.keys >> 8, self.edges.amounts)
        self.distinct = _SumsByKey(self.edges.keys >> 8)


def _ngram_probabilities(
    ngrams: np.ndarray, levels: Sequence[_TrieLevel]
) -> np.ndarray:
    """Compute each n-gram's probability, escaping to shorter contexts until its symbol is found.

    The escape count of a context is its number of distinct symbols. An escape rules out the symbols
    of the longer context, so their counts are excluded from the shorter one.
    """
    probabilities = np.ones(len(ngrams))
    pending = np.arange(len(ngrams))
    for prev_level, level in zip([None, *levels], levels):
        contexts = (ngrams & level.mask) >> 8
        count = level.edges[ngrams & level.mask]
        escapes = level.distinct[contexts]
        total = level.totals[contexts] + escapes
        if prev_level:
            excluded = _SumsByKey(
                prev_level.edges.keys >> 8,
                level.edges[prev_level.edges.keys & level.mask],
            )
            total = total - excluded[(ngrams & prev_level.mask) >> 8]
        context_seen = escapes > 0
        probabilities[pending[context_seen]] *= (
            np.where(count > 0, count, escapes)[context_seen] / total[context_seen]
        )
        pending = pending[count == 0]
        ngrams = ngrams[count == 0]
    probabilities[pending] /= _ALPHABET_SIZE - len(levels[-1].edges.keys)
    return probabilities
