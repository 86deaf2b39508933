"""Queries over user-uploaded CSV files, each analysed as a separate dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, zeroifnull

from fadeline.models.many import tune_and_evaluate_each
from fadeline.operators.cycles import build_labelled_cycles
from fadeline.plans.upload_pages import explore_uploads, inspect_uploads
from fadeline.plans.upload_store import UploadStore
from fadeline.queries.common import save_tables
from fadeline.schema import DEFAULT_EOL_RATIO
from fadeline.sources.tables import LabTables
from fadeline.sources.uploads import (
    get_valid_records,
    parse_uploads,
    validate_upload_headers,
)
from fadeline.streaming.uploads import UploadIngest
from fadeline.workspace import materialise, new_scratch_path


def upload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each upload's header and report any missing required columns."""
    return validate_upload_headers(LabTables(spark, data_dir).uploads())


def upload_ingest(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Ingest accepted uploads into a typed table, and quarantine invalid records and files."""
    store = UploadStore(spark, output or new_scratch_path(spark, "uploads"))
    store.load_new(LabTables(spark, data_dir).uploads())
    return store.readings.read()


def stream_upload_ingest(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Ingest the upload stream with exactly-once semantics and return the ingestion ledger."""
    job = UploadIngest(spark, output or new_scratch_path(spark, "upload-stream"))
    return job.catch_up(LabTables(spark, data_dir).stream("uploads"))


def upload_inspection(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Profile every column of every accepted upload, and save its overview and first records."""
    page = inspect_uploads(LabTables(spark, data_dir).uploads())
    save_tables(
        spark, page.tables, output or new_scratch_path(spark, "upload-inspection")
    )
    return page.result


def upload_cycle_labels(
    spark: SparkSession, data_dir: str, *, eol_ratio: float = DEFAULT_EOL_RATIO
) -> DataFrame:
    """Build the labelled cycle table for each upload."""
    readings = get_valid_records(parse_uploads(LabTables(spark, data_dir).uploads()))
    return build_labelled_cycles(readings, eol_ratio, scope=["upload_id"])


def upload_exploration(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    eol_ratio: float = DEFAULT_EOL_RATIO
) -> DataFrame:
    """Return each upload's fleet summary, and save its ranking, curves and correlations."""
    page = explore_uploads(
        upload_cycle_labels(spark, data_dir, eol_ratio=eol_ratio), eol_ratio
    )
    save_tables(
        spark, page.tables, output or new_scratch_path(spark, "upload-exploration")
    )
    return page.result


def upload_model_runs(
    spark: SparkSession, data_dir: str, *, eol_ratio: float = DEFAULT_EOL_RATIO
) -> DataFrame:
    """Tune and evaluate a model for every accepted upload that has enough cycles."""
    cycles = materialise(upload_cycle_labels(spark, data_dir, eol_ratio=eol_ratio))
    cycle_counts = cycles.groupBy("upload_id").agg(count("*").alias("cycle_rows"))
    return (
        upload_validation(spark, data_dir)
        .filter("accepted")
        .join(cycle_counts, "upload_id", "left")
        .select("upload_id", zeroifnull("cycle_rows").alias("cycle_rows"))
        .join(tune_and_evaluate_each(cycles, "upload_id"), "upload_id", "left")
    )
