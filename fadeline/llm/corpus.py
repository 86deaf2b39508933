"""Document keys, and helpers for joining per-document results back to the input rows."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from fadeline.errors import BadInputError, MissingColumnsError
from fadeline.llm.joins import fits_broadcast
from fadeline.llm.sieve import split_by_bloom_filter
from fadeline.workspace import materialise

# Composite key that identifies a document and sorts documents from earliest to latest.
DOCUMENT_KEY = ("doc", "tie")
DOCUMENT_FIELDS = "doc long, tie long"

_MAX_ID = 2**63 - 1


def require(condition: bool, message: str) -> None:
    """Raise ``BadInputError`` with ``message`` if ``condition`` is false."""
    if not condition:
        raise BadInputError(message)


def sanitised_text(df: DataFrame) -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    if "text" not in df.columns:
        raise MissingColumnsError("the table of texts", ["text"])
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add or replace a top-level column for each field of ``struct_col``."""
    temp_name = temp_column_name()
    struct_df = df.withColumn(temp_name, struct_col)
    fields = struct_df.schema[temp_name].dataType.names
    return struct_df.withColumns(
        {field: col(temp_name)[field] for field in fields}
    ).drop(temp_name)


@dataclass(frozen=True)
class Corpus:
    """A DataFrame of documents and the expressions that form their key."""

    docs: DataFrame
    doc: Column
    tie: Column

    @classmethod
    def of(cls, docs: DataFrame) -> "Corpus":
        """Build a corpus. With unique ids the tie-breaker is a constant, so it is free to shuffle."""
        if missing_cols := {"doc_id", "text"} - set(docs.columns):
            raise MissingColumnsError("the table of documents", missing_cols)
        has_unique_ids = docs.agg(count("*") == count_distinct("doc_id")).first()[0]
        tie_breaker = (
            lit(0).cast("long")
            if has_unique_ids
            else xxhash64(sanitised_text(docs), "doc_id")
        )
        return cls(
            docs, coalesce(col("doc_id").cast("long"), lit(_MAX_ID)), tie_breaker
        )

    def select(self, *columns: Column | str) -> DataFrame:
        """Select the document key columns, followed by ``columns``."""
        return self.docs.select(self.doc.alias("doc"), self.tie.alias("tie"), *columns)

    def texts(self) -> DataFrame:
        """Select the document key columns and the sanitised text."""
        return self.select(sanitised_text(self.docs).alias("text"))

    def texts_with(self, annotations: DataFrame) -> DataFrame:
        """Inner join the texts with ``annotations`` on the document key."""
        annotations = materialise(annotations)
        if fits_broadcast(annotations):
            return self.texts().join(broadcast(annotations), list(DOCUMENT_KEY))
        candidate_df, _ = self._sifted(annotations)
        return (
            replace(self, docs=candidate_df)
            .texts()
            .join(annotations, list(DOCUMENT_KEY))
        )

    def annotated(
        self, annotations: DataFrame, func: Callable[[DataFrame, Column], DataFrame]
    ) -> DataFrame:
        """Left join ``annotations`` to the input rows and apply ``func`` to the result.

        ``func`` also receives the annotation as a struct column, which is null for unmatched rows.
        """
        temp_name = temp_column_name()
        annotations = materialise(annotations)
        struct_df = annotations.select(struct("*").alias(temp_name))
        annotation = col(temp_name)
        join_cond = (self.doc == annotation.doc) & (self.tie == annotation.tie)
        if fits_broadcast(annotations):
            joined_df = self.docs.join(broadcast(struct_df), join_cond, "left")
        else:
            candidate_df, unmatched_df = self._sifted(annotations)
            joined_df = candidate_df.join(struct_df, join_cond, "left").union(
                unmatched_df.withColumn(temp_name, lit(None))
            )
        return func(joined_df, annotation).drop(temp_name)

    def _sifted(self, annotations: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows by Bloom filter into possible matches, which need a shuffle, and the rest."""
        return split_by_bloom_filter(
            self.docs,
            (self.doc, self.tie),
            annotations.select(*DOCUMENT_KEY),
            temp_column_name(),
        )
