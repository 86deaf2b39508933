"""Language identification: a text compresses best with the dictionary of its own language."""

from collections import defaultdict
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from fadeline.llm.batches import Columns, Kernel, map_rows
from fadeline.llm.corpus import require, sanitised_text, with_struct_fields
from fadeline.llm.words import as_bytes
from fadeline.workspace import materialise

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Lower levels do not search thoroughly enough to find a short text's few dictionary matches.
_COMPRESSION_LEVEL = 5
# Compress in blocks; otherwise a long text's back-references to itself outweigh the dictionary.
_BLOCK_BYTES = 4096
_ASCII_NON_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())
_NON_LETTERS_TO_SPACES = bytes.maketrans(
    _ASCII_NON_LETTERS, b" " * len(_ASCII_NON_LETTERS)
)
_RESULT_SCHEMA = "language string, best_language string, margin double"


def fit_dictionaries(
    labelled_df: DataFrame, sample_texts: int = 256, excerpt_chars: int = 512
) -> dict[str, bytes]:
    """Build a raw-content zstd dictionary for each ``lang`` with a text that contains a letter.

    Each dictionary concatenates the middle ``excerpt_chars`` characters of at most ``sample_texts``
    distinct texts, sampled by hash. Rows with a null ``lang`` are ignored, and duplicates count
    once. More than ``MAX_LANGUAGES`` languages is an error, which bounds the data that is collected
    and broadcast.
    """
    require(min(sample_texts, excerpt_chars) >= 1, "the sample must not be empty")
    texts = labelled_df.select(
        col("lang").cast("string"), sanitised_text(labelled_df).alias("text")
    )
    texts = texts.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    texts = texts.withColumn("draw", xxhash64("text"))
    buckets = texts.groupBy("lang", pmod("draw", lit(sample_texts)))
    sample_keys = materialise(
        buckets.agg(F.min("draw").alias("draw")).select("lang", "draw")
    )
    num_languages = sample_keys.select("lang").distinct().count()
    require(
        num_languages <= MAX_LANGUAGES,
        f"{num_languages} languages are more than {MAX_LANGUAGES}",
    )

    excerpt_start = greatest(lit(1), ((length("text") - excerpt_chars) / 2).cast("int"))
    excerpt = F.min(substring("text", excerpt_start, excerpt_chars)).alias("text")
    sample = (
        texts.join(broadcast(sample_keys), ["lang", "draw"])
        .groupBy("lang", "draw")
        .agg(excerpt)
    )
    sample = sample.toArrow().sort_by("draw")
    excerpts = defaultdict(list)
    for lang, normalised in zip(
        sample["lang"].to_pylist(), _normalise_texts(sample["text"].combine_chunks())
    ):
        excerpts[lang].append(normalised)
    return {lang: b" ".join(parts) for lang, parts in excerpts.items()}


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Identify the language of each text by compressing it with every dictionary.

    Case, digits and ASCII punctuation are ignored. ``best_language`` is the language with the
    smallest compressed size, with ties broken alphabetically. ``margin``, from 0 to 1, is its size
    reduction relative to the runner-up; with a single dictionary, the baseline is compression
    without a dictionary. ``language`` is ``best_language``, or ``und`` if the margin is below
    ``min_margin``. If the text is null or has no letters, or there are no dictionaries, both
    columns are ``und`` and the margin is 0.
    """
    labels = np.array([*sorted(dictionaries), UNDETERMINED], object)
    broadcast_dicts = docs.sparkSession.sparkContext.broadcast(
        [dictionaries[label] for label in labels[:-1]]
    )

    def build_classifier() -> Kernel:
        num_languages = len(broadcast_dicts.value)
        compressors = [
            _build_compressor(content)
            for content in broadcast_dicts.value + [b""] * (2 - num_languages)
        ]

        def classify(chunk: pa.RecordBatch) -> Columns:
            texts = _normalise_texts(chunk["text"])
            sizes = np.array(
                [
                    [_size(text, compressor) for text in texts]
                    for compressor in compressors
                ]
            )
            has_letter = pc.match_substring_regex(chunk["text"], r"\pL")
            is_classifiable = has_letter.to_numpy(zero_copy_only=False) & (
                num_languages > 0
            )
            best_index = sizes[: max(num_languages, 1)].argmin(axis=0)
            smallest, runner_up = (
                np.sort(sizes, axis=0)[:2] if num_languages > 1 else sizes
            )
            margin = np.where(
                is_classifiable, (runner_up - smallest).clip(0) / runner_up.clip(1), 0.0
            )
            best_language = labels[np.where(is_classifiable, best_index, num_languages)]
            language = np.where(margin >= min_margin, best_language, UNDETERMINED)
            return {
                "language": language,
                "best_language": best_language,
                "margin": margin,
            }

        return classify

    return with_struct_fields(
        docs, map_rows(_RESULT_SCHEMA, build_classifier, text=sanitised_text(docs))
    )


def _normalise_texts(texts: pa.Array) -> list[bytes]:
    return [
        b" ".join(text.translate(_NON_LETTERS_TO_SPACES).split())
        for text in as_bytes(pc.utf8_lower(texts))
    ]


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    params = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_BLOCK_BYTES,
        dict_size=len(content),
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _size(text: bytes, compressor: zstandard.ZstdCompressor) -> int:
    blocks = (
        text[offset : offset + _BLOCK_BYTES]
        for offset in range(0, len(text), _BLOCK_BYTES)
    )
    return sum(len(compressor.compress(block)) for block in blocks)
