"""Smoothed word-unigram model, used as a baseline for language models."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, log10, sign, xxhash64

from fadeline.llm.corpus import require, sanitised_text
from fadeline.llm.counting import count_keys, sum_by_key
from fadeline.llm.words import Words
from fadeline.workspace import store

_END_OF_TEXT = 0


def unigram_scores(
    docs: DataFrame, is_training: Column, smoothing: float = 0.1
) -> DataFrame:
    """Score every text using word counts from the ``is_training`` rows, with additive smoothing.

    Tokens are the ASCII-lowercased words plus an end-of-text token, so a null or empty text has one
    token. Returns ``doc_id``, ``text_hash``, ``training`` (false if null), ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens`` and ``score``, a log10 probability.
    Other columns are ignored, and duplicate rows are all counted. Without training rows every token
    maps to the unknown token and scores are 0. Words are identified by a 64-bit hash.
    """
    require(smoothing > 0, "smoothing must be positive")
    texts = docs.select(
        "doc_id",
        coalesce(is_training, lit(False)).alias("training"),
        sanitised_text(docs).alias("text"),
    )
    counts = store(count_keys(texts, _token_keys), "word-counts")
    train_tokens, vocab_size = counts.agg(
        F.sum("trained"), count_if(col("trained") > 0)
    ).first()
    probability = (col("trained") + smoothing) / (
        (train_tokens or 0) + smoothing * (vocab_size + 1)
    )
    token_scores = counts.withColumns(
        {"score": log10(probability), "known": sign("trained")}
    )
    texts = texts.withColumn("text_hash", xxhash64("text"))
    return sum_by_key(texts, _token_keys, token_scores, ["score", "known"]).select(
        "doc_id",
        "text_hash",
        "training",
        col("n_keys").alias("n_tokens"),
        col("known").cast("long").alias("n_known"),
        lit(train_tokens or 0).cast("long").alias("train_tokens"),
        "score",
    )


def _token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(pc.ascii_lower(texts))
    keys = np.insert(words.hashes().view(np.int64), words.offsets[1:], _END_OF_TEXT)
    return keys, words.offsets + np.arange(len(words.offsets))
