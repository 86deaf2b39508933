"""Streaming ingestion of uploaded files."""

from pyspark.sql import DataFrame, SparkSession

from fadeline.plans.upload_store import UploadStore
from fadeline.streaming.job import StreamJob


class UploadIngest(StreamJob):
    """Validates and loads each upload once; the result is the ledger of ingestion outcomes."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.store = UploadStore(spark, folder)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.load(batch_df)

    def result(self) -> DataFrame:
        return self.store.ledger.read()
