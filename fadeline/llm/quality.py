"""Quality filters based on simple counts and on how well a public tokeniser fits the text.

Prose splits into tokens of a typical length, rarely needs byte fallback, and uses many distinct
tokens. Markup, encoded data and broken encodings fail at least one of these checks. Typical values
depend on the language and especially on the script, so the thresholds do too.
"""

from collections.abc import Mapping
from dataclasses import astuple, dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    lit,
    struct,
    try_element_at,
    when,
)

from fadeline.llm.arrays import (
    unique_counts,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_start_mask,
    segment_sums,
)
from fadeline.llm.batches import LARGE_CHUNK_BYTES, Columns, Kernel, map_rows
from fadeline.llm.corpus import sanitised_text, with_struct_fields
from fadeline.llm.vocabularies import Encoder, Vocabulary, read_vocabulary
from fadeline.llm.words import HASH_MULTIPLIER, Words, as_bytes, ngram_hashes

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
OTHER_SCRIPT = "Other"


@dataclass(frozen=True)
class QualityLimits:
    """Inclusive thresholds that a text must satisfy."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_fallback_share: float
    min_token_entropy: float
    max_symbol_share: float = 0.1


# Per-script limits for the default vocabulary, which splits most other scripts into single letters.
DEFAULT_LIMITS = {
    "Latin": QualityLimits(1.4, 7.0, 0.1, 4.7),
    "Cyrillic": QualityLimits(1.3, 7.0, 0.15, 4.5),
    "Greek": QualityLimits(0.5, 3.0, 0.4, 3.0),
    "Arabic": QualityLimits(0.5, 3.0, 0.4, 2.8),
    "Hebrew": QualityLimits(0.5, 3.0, 0.4, 2.8),
    "Devanagari": QualityLimits(0.4, 3.0, 0.6, 2.8),
    "Han": QualityLimits(0.3, 2.0, 0.9, 3.5),
    OTHER_SCRIPT: QualityLimits(0.25, 7.0, 1.0, 2.0),
}

_SCRIPTS = (
    "Latin",
    "Cyrillic",
    "Greek",
    "Arabic",
    "Hebrew",
    "Devanagari",
    "Han",
    OTHER_SCRIPT,
)
_SYMBOLS = b"#*$%&|<>"
_METRICS_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long,
    n_repeat_words long, script string, n_tokens long, chars_per_token double,
    fallback_share double, token_entropy double"""


def assess_quality(
    docs: DataFrame,
    vocabulary: Vocabulary | None = None,
    bands: Mapping[str, QualityLimits] = DEFAULT_LIMITS,
) -> DataFrame:
    """Add each text's quality metrics, its rejection ``reason`` and a ``kept`` flag.

    Counts: ``n_words``, ``word_chars``, ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines`` (non-blank
    lines that duplicate an earlier one) and ``n_repeat_words`` (words in repeated 8-word windows).
    ``base_failed`` is true if a text has under 20 words or over 30 percent of them are repeated.

    Fertility, with each word tokenised separately: ``n_tokens``, ``chars_per_token``,
    ``fallback_share`` and ``token_entropy``. The last is the collision entropy in bits, estimated
    from token pairs; unlike Shannon entropy it does not grow with the length of the text.

    Limits are looked up in ``bands`` by ``lang``, if that column exists, then by the dominant
    ``script``, then under ``Other``; if none match, only the counts apply. Script ties go to the
    first script listed, so a text without letters is Latin. Null and blank texts have zero metrics
    and are rejected.
    """
    vocabulary_bc = docs.sparkSession.sparkContext.broadcast(
        astuple(vocabulary or read_vocabulary())
    )
    script_table = _build_script_table()

    def make_kernel() -> Kernel:
        encode, is_fallback = Vocabulary(*vocabulary_bc.value).open()

        def compute_metrics(chunk: pa.RecordBatch) -> Columns:
            words = Words.of(chunk["text"])
            metrics = _count_metrics(chunk["text"], words) | {
                "script": _detect_scripts(chunk["text"], script_table)
            }
            return metrics | _fertility_metrics(words, encode, is_fallback)

        return compute_metrics

    metrics_df = with_struct_fields(
        docs,
        map_rows(
            _METRICS_SCHEMA, make_kernel, LARGE_CHUNK_BYTES, text=sanitised_text(docs)
        ),
    )
    too_short = col("n_words") < MIN_WORDS
    repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    limits = _lookup_limits(
        bands, col("lang").cast("string") if "lang" in docs.columns else lit(None)
    )
    reason = (
        when(too_short, "too_short")
        .when(repetitive, "repetitive")
        .when(col("fallback_share") > limits.max_fallback_share, "byte_fallback")
        .when(col("chars_per_token") < limits.min_chars_per_token, "short_tokens")
        .when(col("chars_per_token") > limits.max_chars_per_token, "long_tokens")
        .when(col("token_entropy") < limits.min_token_entropy, "low_entropy")
        .when(col("n_symbols") > limits.max_symbol_share * col("word_chars"), "symbols")
    )
    output_columns = {
        "base_failed": too_short | repetitive,
        "reason": reason,
        "kept": reason.isNull(),
    }
    return metrics_df.withColumns(output_columns)


def _lookup_limits(bands: Mapping[str, QualityLimits], lang: Column) -> Column:
    def to_struct(limits: QualityLimits) -> Column:
        return struct(
            *(lit(float(value)).alias(name) for name, value in vars(limits).items())
        )

    bands = {OTHER_SCRIPT: QualityLimits(0, np.inf, 1, 0, 1), **bands}
    limits_map = create_map(
        *chain(*((lit(name), to_struct(limits)) for name, limits in bands.items()))
    )
    keys = (lang.cast("string"), col("script"), lit(OTHER_SCRIPT))
    return coalesce(*(try_element_at(limits_map, key) for key in keys))


def _count_metrics(texts: pa.Array, words: Words) -> dict:
    raw_texts = as_bytes(texts)
    lines_by_text = (
        [line for line in text.split(b"\n") if line.strip()] for text in raw_texts
    )
    return {
        "n_words": words.lengths(),
        "n_symbols": [
            len(text) - len(text.translate(None, _SYMBOLS)) for text in raw_texts
        ],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_by_text],
        "n_repeat_words": segment_sums(_in_repeated_window(words), words.offsets),
    }


def _in_repeated_window(words: Words) -> np.ndarray:
    starts = np.flatnonzero(words.room() >= REPEAT_WINDOW)
    doc_salts = words.owners().view(np.uint64) * HASH_MULTIPLIER
    window_hashes = (ngram_hashes(words.hashes(), REPEAT_WINDOW) + doc_salts)[starts]
    sorted_hashes = np.sort(window_hashes)
    is_repeated = pc.is_in(
        window_hashes, pa.array(sorted_hashes[~run_start_mask(sorted_hashes)])
    )
    starts = starts[is_repeated.to_numpy(zero_copy_only=False)]
    covered = np.zeros(len(words.starts), bool)
    for shift in range(REPEAT_WINDOW):
        covered[starts + shift] = True
    return covered


def _fertility_metrics(words: Words, encode: Encoder, is_fallback: np.ndarray) -> dict:
    unique_words, codes = words.encoded()
    n_chars = segment_sums(
        pc.utf8_length(unique_words).to_numpy()[codes], words.offsets
    )
    encoded = encode(unique_words.to_numpy(zero_copy_only=False).tolist())
    tokens_per_word = np.fromiter(map(len, encoded), np.int64, len(encoded))
    token_ids = np.fromiter(
        chain.from_iterable(encoded), np.int64, tokens_per_word.sum()
    )
    tokens = token_ids[
        concat_ranges(
            lengths_to_offsets(tokens_per_word)[codes], tokens_per_word[codes]
        )
    ]
    n_tokens = segment_sums(tokens_per_word[codes], words.offsets)

    doc_token_keys, counts = unique_counts(segment_ids(n_tokens) << 32 | tokens)
    equal_pairs = np.bincount(
        doc_token_keys >> 32, counts * (counts - 1.0), len(n_tokens)
    )
    return {
        "word_chars": n_chars,
        "n_tokens": n_tokens,
        "chars_per_token": n_chars / n_tokens.clip(1),
        "fallback_share": segment_sums(
            is_fallback[tokens], lengths_to_offsets(n_tokens)
        )
        / n_tokens.clip(1),
        "token_entropy": np.log2(
            (n_tokens * (n_tokens - 1.0)).clip(1) / equal_pairs.clip(1)
        ),
    }


def _build_script_table() -> np.ndarray:
    """Build a lookup table from each letter of the Basic Multilingual Plane to its script index."""
    characters = "".join(map(chr, range(2**16)))
    table = np.full(len(characters), len(_SCRIPTS), np.uint8)
    for script_id, script in reversed(list(enumerate(_SCRIPTS))):
        pattern = (
            r"\p{L}+" if script == OTHER_SCRIPT else rf"(?V1)[\p{{L}}&&\p{{{script}}}]+"
        )
        for match in regex.finditer(pattern, characters):
            table[match.start() : match.end()] = script_id
    return table


def _detect_scripts(texts: pa.Array, script_table: np.ndarray) -> np.ndarray:
    code_points = np.frombuffer(
        "".join(texts.to_pylist()).encode("utf-32-le"), np.uint32
    )
    script_ids = script_table.take(code_points, mode="clip")
    offsets = lengths_to_offsets(pc.utf8_length(texts))
    letter_counts = np.zeros((len(_SCRIPTS), len(texts)), np.int64)
    for script_id in range(len(_SCRIPTS)):
        if (in_script := script_ids == script_id).any():
            letter_counts[script_id] = segment_sums(in_script, offsets)
    return np.array(_SCRIPTS, object)[letter_counts.argmax(axis=0)]
