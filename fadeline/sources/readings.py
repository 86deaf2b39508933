"""Load raw readings from a table or from CSV files."""

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession

from fadeline.errors import BadInputError, MissingColumnsError, MissingInputError
from fadeline.functions.missing import finite_or_null, replace_non_finite_with_null
from fadeline.schema import CSV_HEADER, READING_COLUMNS, get_column_type
from fadeline.sources.csv_folder import SinglePassAttempt, read_csv_readings
from fadeline.sources.files import Location
from fadeline.sources.versions import VersionedFolder, save_table
from fadeline.workspace import store

_PARQUET_MAGIC = b"PAR1"


def scan_readings(
    spark: SparkSession, path: str, attempt: SinglePassAttempt | None = None
) -> DataFrame:
    """Read typed readings from a Parquet or CSV (with header) file, folder or versioned table."""
    path = _resolve_current_path(spark, path)
    if _is_parquet(spark, path):
        return normalize_readings(spark.read.parquet(path), path)
    return read_csv_readings(spark, path, attempt)


def load_readings(spark: SparkSession, path: str) -> DataFrame:
    """Read like ``scan_readings``, but stage CSV input in scratch storage to avoid re-parsing."""
    path = _resolve_current_path(spark, path)
    if _is_parquet(spark, path):
        return normalize_readings(spark.read.parquet(path), path)
    return store(read_csv_readings(spark, path), "readings")


def import_readings(
    spark: SparkSession, source_path: str, table_path: str
) -> DataFrame:
    """Save the readings at ``source_path`` as a typed table and return it.

    CSV files are first read in a single pass. On invalid input or a multiline field, the load is
    retried with a full layout scan, to report the exact error or read multiline files unsplit.
    """
    attempt = SinglePassAttempt()
    try:
        return save_table(
            scan_readings(spark, source_path, attempt), table_path, attempt.confirm
        )
    except (BadInputError, SparkRuntimeException):
        if not attempt.files:
            raise
    return save_table(scan_readings(spark, source_path), table_path)


def normalize_readings(df: DataFrame, source: str = "the table") -> DataFrame:
    """Conform a DataFrame of readings to the schema the operators expect.

    Columns are resolved by their lowercase or CSV header names. Extra columns are dropped, and
    NaN and infinite values are replaced with null.
    """
    source_columns = [
        header if header in df.columns else name
        for name, header in zip(READING_COLUMNS, CSV_HEADER)
    ]
    if missing := set(source_columns) - set(df.columns):
        raise MissingColumnsError(source, missing)
    readings = df.selectExpr(*source_columns).toDF(*READING_COLUMNS)
    if dict(readings.dtypes)["cycle_number"] in ("double", "float"):
        readings = readings.withColumn("cycle_number", finite_or_null("cycle_number"))
    cast_exprs = [
        f"cast({name} AS {get_column_type(name)}) AS {name}" for name in READING_COLUMNS
    ]
    return replace_non_finite_with_null(readings.selectExpr(*cast_exprs))


def _resolve_current_path(spark: SparkSession, path: str) -> str:
    latest_version = VersionedFolder(spark, path).latest()
    return latest_version.path if latest_version else path


def _is_parquet(spark: SparkSession, path: str) -> bool:
    sample_file = Location(spark, path).any_data_file()
    if sample_file is None:
        raise MissingInputError(f"no readings found in {path}")
    return sample_file.read_bytes(len(_PARQUET_MAGIC)) == _PARQUET_MAGIC
