"""The lab's input tables, stored in a single directory as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fadeline.errors import MissingColumnsError, MissingInputError
from fadeline.functions.missing import replace_non_finite_with_null
from fadeline.schema import READING_COLUMNS
from fadeline.sources.files import Location
from fadeline.sources.readings import load_readings

_REQUIRED_COLUMNS = {
    "field_readings": READING_COLUMNS,
    "reading_feed": ("message_id", "received_at", "measured_at", *READING_COLUMNS),
    "uploads": ("upload_id", "content"),
    "view_requests": ("request_id", "eol_ratio", "battery_ids"),
    "holdout_batteries": ("battery_id",),
}


@dataclass(frozen=True)
class LabTables:
    """Input table readers that validate required columns and replace NaN readings with null."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def readings(self) -> DataFrame:
        """Load the lab's historical readings, one row per sensor sample."""
        return load_readings(self.spark, self.path("readings"))

    def field_readings(self) -> DataFrame:
        """Load sensor samples from in-service batteries."""
        return load_readings(self.spark, self.path("field_readings"))

    def feed(self) -> DataFrame:
        """Load the feed of new and corrected readings, one row per message delivery."""
        return replace_non_finite_with_null(self._checked("reading_feed"))

    def uploads(self) -> DataFrame:
        """Load the table of user-uploaded CSV files."""
        return self._checked("uploads")

    def view_requests(self) -> DataFrame:
        """Load the end-of-life ratios and batteries requested by dashboard users."""
        return self._checked("view_requests")

    def holdout_batteries(self) -> DataFrame:
        """Load the IDs of batteries held out for model testing."""
        return self._checked("holdout_batteries")

    def stream(self, name: str, batch_bytes: int = 64 * 2**30) -> DataFrame:
        """Stream a table's existing and new files in micro-batches of about ``batch_bytes``."""
        schema = self._checked(name).schema
        reader = self.spark.readStream.schema(schema).option(
            "maxBytesPerTrigger", batch_bytes
        )
        # A plain path must be a directory, whereas a glob can also match a single file.
        return replace_non_finite_with_null(
            reader.parquet(f"{self.folder}/{{{name}.parquet}}")
        )

    def _checked(self, name: str) -> DataFrame:
        path = self.path(name)
        if not Location(self.spark, path).exists():
            raise MissingInputError(f"no table found in {path}")
        df = self.spark.read.parquet(path)
        if missing := set(_REQUIRED_COLUMNS[name]) - set(df.columns):
            raise MissingColumnsError(path, missing)
        return df.select(*_REQUIRED_COLUMNS[name])
