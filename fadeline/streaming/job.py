"""Base class for streaming jobs.

Jobs never drop late data, so they use no watermark and keep their state on disk in RocksDB.
Every micro-batch ends in upserts by key. Spark replays an uncommitted batch on restart, and the
upserts are idempotent, which gives exactly-once semantics.
"""

from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fadeline.session import defaulting

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamJob(ABC):
    """A job that stores its tables and checkpoint in ``folder`` and resumes from it on restart."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(self, stream_df: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start a query on ``stream_df`` with a trigger such as ``processingTime="1 minute"``."""
        writer = (
            self.changes(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(self.apply)
        )
        # Each shuffle partition gets its own state store, and streaming cannot coalesce them.
        num_partitions = str(self.spark.sparkContext.defaultParallelism)
        with (
            defaulting(self.spark, _STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER),
            defaulting(self.spark, "spark.sql.shuffle.partitions", num_partitions),
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input, stop, and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.result()

    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Transform the stream before it reaches ``apply``; by default, return it unchanged."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""
