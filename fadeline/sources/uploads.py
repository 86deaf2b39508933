"""Validate and parse uploaded CSV files, stored as one ``content`` string per ``upload_id``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    expr,
    lit,
    posexplode_outer,
    when,
)

from fadeline.functions.csv_text import first_record, split_fields, split_records
from fadeline.schema import CSV_HEADER, READING_COLUMNS
from fadeline.sources.fields import (
    map_fields_to_columns,
    build_layout_columns,
    cast_readings,
)

RECORD_KEY = ("upload_id", "record_number")
_RECORDS_PER_CHUNK = 2000


def validate_upload_headers(uploads: DataFrame) -> DataFrame:
    """Return whether each upload has all required columns, and the sorted names of any missing."""
    return _with_header_validation(uploads).select(
        "upload_id", "accepted", "missing_columns"
    )


def get_accepted_headers(uploads: DataFrame) -> DataFrame:
    """Return each accepted upload's header ``names``, including extra and duplicate columns."""
    return (
        _with_header_validation(uploads).filter("accepted").select("upload_id", "names")
    )


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Parse accepted uploads into rows of record number, raw text, typed fields and ``problem``.

    Records are repartitioned in chunks before parsing, so large files are spread across tasks.
    """
    records = (
        _with_header_validation(uploads)
        .select(
            "upload_id",
            *build_layout_columns(col("names")),
            when(col("accepted"), split_records(col("content"))).alias("records"),
        )
        .select("*", posexplode_outer("records").alias("record_number", "record"))
        .drop("records")
        .filter("record_number > 0")
        .repartition("upload_id", expr(f"record_number div {_RECORDS_PER_CHUNK}"))
        .withColumn("fields", split_fields(col("record")))
    )
    record_number = col("record_number").cast("bigint")
    return cast_readings(
        records.select("upload_id", record_number, "record", *map_fields_to_columns())
    )


def get_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the typed readings from records that passed validation."""
    return parsed_df.filter("problem IS NULL").select(*RECORD_KEY, *READING_COLUMNS)


def get_rejected_records(parsed_df: DataFrame) -> DataFrame:
    """Return records that failed validation, with the rejection reason and raw text."""
    rejected_df = parsed_df.filter("problem IS NOT NULL")
    return rejected_df.select(*RECORD_KEY, col("problem").alias("reason"), "record")


def _with_header_validation(uploads: DataFrame) -> DataFrame:
    header = first_record(coalesce("content", lit("")))
    missing = array_except(lit(sorted(CSV_HEADER)), "names")
    return (
        uploads.withColumn("header", header)
        .withColumn("names", split_fields(col("header")))
        .withColumn("missing_columns", array_join(missing, ","))
        .withColumn("accepted", col("missing_columns") == "")
    )
