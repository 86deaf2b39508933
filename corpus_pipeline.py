"""Five-stage pipeline that turns raw documents into a training mix.

Each stage reads the previous stage's output and writes its own as Parquet to the shared folder.
Columns outside the ``documents`` schema are dropped, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from fadeline.llm.decontamination import drop_contaminated
from fadeline.llm.line_dedup import remove_similar_lines
from fadeline.llm.mixing import mix
from fadeline.llm.quality import assess_quality
from fadeline.llm.queries import STANDARD_MIX, read_table, with_mix_columns
from fadeline.llm.simhash import drop_near_duplicates
from fadeline.llm.words import WORD
from fadeline.workspace import store

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return assess_quality(docs.select(COLUMNS)).filter("kept").select(COLUMNS)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents that lose all their words.

    ``n_chars`` is recomputed and null text becomes an empty string. Duplicate rows are kept.
    """
    cleaned_df = remove_similar_lines(docs.select(COLUMNS), threshold=0.8)
    cleaned_df = cleaned_df.filter(
        (size("removed_lines") == 0) | col("text").rlike(WORD)
    )
    return cleaned_df.withColumn("n_chars", length("text").cast("long")).select(COLUMNS)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster: the one with the smallest id, nulls last."""
    return drop_near_duplicates(docs.select(COLUMNS), shingle_words=3, max_distance=2)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item or a passage from one; keep null or empty text."""
    return drop_contaminated(
        docs.select(COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the standard mix, treating a null source or language as its own category.

    The output also includes each document's ``topic``, ``n_tokens`` and ``probability``.
    """
    mixed_df = mix(with_mix_columns(docs.select(COLUMNS)), STANDARD_MIX)
    return mixed_df.filter("sampled").drop("sampled")


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("source_mix", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
