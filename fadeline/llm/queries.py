"""Queries that run each operator with production settings on a folder's ``documents`` table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    format_string,
    regexp_replace,
    sha2,
    size,
    trim,
)

from fadeline.concurrency import run_concurrently
from fadeline.llm import personal_data, secret_scan
from fadeline.llm.decontamination import find_contamination
from fadeline.llm.language import fit_dictionaries, identify_language
from fadeline.llm.line_dedup import remove_similar_lines
from fadeline.llm.mixing import lexical_topic, mix, token_count
from fadeline.llm.ppm import ppm_scores
from fadeline.llm.quality import assess_quality
from fadeline.llm.simhash import find_near_duplicates
from fadeline.llm.substrings import remove_repeated_passages
from fadeline.llm.unigram import unigram_scores
from fadeline.workspace import materialise

# These exponents downweight large sources and languages while preserving topic shares.
STANDARD_MIX = {"topic": 1.0, "lang": 0.7, "source": 0.5}

# Matches any run of whitespace other than a single space.
_IRREGULAR_WHITESPACE = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def with_mix_columns(docs: DataFrame) -> DataFrame:
    """Add the ``topic`` and ``n_tokens`` columns required by the standard mix."""
    text = col("text")
    return docs.withColumns(
        {"topic": lexical_topic(text), "n_tokens": token_count(text)}
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id among its near duplicates."""
    groups = find_near_duplicates(
        read_table(spark, folder), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the corpus.

    ``score`` is the margin over the runner-up, and ``accepted`` is true if it is large enough.
    """
    docs = read_table(spark, folder).withColumn("held_out", _in_fold(2, of=4))
    dictionaries = fit_dictionaries(docs.filter("NOT held_out"))
    return identify_language(
        docs.select("doc_id", "held_out", "text"), dictionaries
    ).selectExpr(
        "doc_id",
        "held_out",
        "best_language AS lang_pred",
        "margin AS score",
        "language != 'und' AS accepted",
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the rule-based ones."""
    docs = read_table(spark, folder)
    findings = secret_scan.find_secrets(docs, secret_scan.fit_tagger(docs))
    return _span_digest(findings, secret_scan.RULE_KINDS)


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that repeat an earlier 20-word window, and hash the rest."""
    cleaned = remove_repeated_passages(read_table(spark, folder), window_words=20)
    normalised_text = trim(regexp_replace("text", _IRREGULAR_WHITESPACE, " "))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def personal_data_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the unobfuscated ones."""
    findings = personal_data.find_personal_data(read_table(spark, folder))
    return _span_digest(findings, personal_data.KINDS)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain ``benchmark`` items, with the item ids and edit distances."""
    matches = find_contamination(
        read_table(spark, folder), read_table(spark, folder, "benchmark")
    )
    return matches.select("doc_id", "contaminated", "item_ids", "edits")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each document passes the quality filters, with the underlying metrics."""
    return assess_quality(read_table(spark, folder)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "reason", "script"),
        *("n_tokens", "chars_per_token", "fallback_share", "token_entropy"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under PPM and word unigram models.

    Both models are trained on 90 percent of the corpus.
    """
    docs = read_table(spark, folder)
    is_training = ~_in_fold(0, of=10)
    ppm, unigram = run_concurrently(
        spark,
        lambda: ppm_scores(docs, is_training),
        lambda: unigram_scores(docs, is_training),
    )
    unigram = unigram.dropDuplicates(["doc_id", "text_hash"])
    join_condition = ppm.doc_id.eqNullSafe(unigram.doc_id) & (
        ppm.text_hash == unigram.text_hash
    )
    return ppm.join(unigram, join_condition).select(
        ppm.doc_id,
        (~ppm.training).alias("held_out"),
        *("n_tokens", "n_known", "train_tokens"),
        unigram.score.alias("base_score"),
        ppm.score,
        "bits_per_byte",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability in the standard mix and whether it is sampled."""
    docs = with_mix_columns(read_table(spark, folder))
    return mix(
        materialise(docs.select("doc_id", *STANDARD_MIX, "n_tokens")), STANDARD_MIX
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that have a Jaccard similarity of at least 0.8 with an earlier line."""
    cleaned = remove_similar_lines(read_table(spark, folder), threshold=0.8)
    return cleaned.select(
        "doc_id", "n_lines", size("removed_lines").alias("n_removed"), "text"
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _span_digest(findings: DataFrame, kinds: Sequence[str]) -> DataFrame:
    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    rule_spans = "filter(spans, s -> s.by_rule)"
    return findings.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter({rule_spans}, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({format_spans(rule_spans)}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )
