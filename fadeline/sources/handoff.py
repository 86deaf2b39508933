"""Lossless exchange of tables between pipeline stages, as CSV files with headers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fadeline.errors import BadInputError, MissingInputError
from fadeline.sources.files import Location

# RFC 4180: quotes inside a field are escaped by doubling, and whitespace is preserved.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so keep each one small enough for a single task.
_ROWS_PER_FILE = 500_000
_HEADER_BYTES = 65_536
# Spark reads a quoted empty string as null unless nullValue is set to a distinct sentinel.
_SENTINEL_CHAR = chr(0xFFFF)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory of CSV files, each with a header row."""
    writer = df.write.options(
        **CSV_DIALECT, lineSep="\n", maxRecordsPerFile=_ROWS_PER_FILE
    )
    writer.csv(path, header=True)


def read_csv(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """Read ``write_csv`` output, failing if it is missing or does not match ``schema_ddl``."""
    schema = StructType.fromDDL(schema_ddl)
    sample_file = Location(spark, path).any_data_file()
    if sample_file is None:
        raise MissingInputError(f"no CSV table found in {path}")
    header = (
        sample_file.read_bytes(_HEADER_BYTES).splitlines()[0].decode(errors="replace")
    )
    expected = ",".join(schema.names)
    if header != expected:
        raise BadInputError(
            f"the header of {path} is '{header}', but should be '{expected}'"
        )
    return spark.read.options(**CSV_DIALECT).csv(
        path,
        schema=schema,
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
        multiLine=True,
        lineSep="\n",
        nullValue=_SENTINEL_CHAR,
    )
