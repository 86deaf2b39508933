"""Exactly-once ingestion of uploaded files into persistent tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, isnull

from fadeline.concurrency import run_concurrently
from fadeline.sources import uploads as upload_files
from fadeline.sources.upserts import UpsertTable
from fadeline.workspace import materialise


class UploadStore:
    """Tables of valid records, quarantined records and a ledger of each upload's load status."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.readings = UpsertTable(
            spark, f"{folder}/readings", upload_files.RECORD_KEY
        )
        self.quarantine = UpsertTable(
            spark, f"{folder}/quarantine", upload_files.RECORD_KEY
        )
        self.ledger = UpsertTable(spark, f"{folder}/ledger", ["upload_id"])

    def load_new(self, uploads_df: DataFrame) -> None:
        """Load only the uploads that are not yet in the ledger."""
        if self.ledger.latest():
            uploads_df = uploads_df.join(self.ledger.read(), "upload_id", "left_anti")
        self.load(uploads_df)

    def load(self, uploads_df: DataFrame) -> None:
        """Load uploads idempotently; repeating a full or partial load creates no duplicates.

        The ledger is written last, so it only lists uploads whose records are fully stored.
        """
        parsed_df = materialise(upload_files.parse_uploads(uploads_df))
        run_concurrently(
            self._spark,
            lambda: self.readings.upsert(upload_files.get_valid_records(parsed_df)),
            lambda: self.quarantine.upsert(
                upload_files.get_rejected_records(parsed_df)
            ),
        )
        counts_df = parsed_df.groupBy("upload_id").agg(
            count_if(isnull("problem")).alias("good_records"),
            count("problem").alias("bad_records"),
        )
        status_df = upload_files.validate_upload_headers(uploads_df).join(
            counts_df, "upload_id", "left"
        )
        self.ledger.upsert(status_df.fillna(0, ["good_records", "bad_records"]))

    def rejected(self) -> DataFrame:
        """Return the rejected uploads and their missing columns."""
        return (
            self.ledger.read()
            .filter("NOT accepted")
            .select("upload_id", "missing_columns")
        )
