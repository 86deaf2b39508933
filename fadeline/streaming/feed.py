"""Streaming jobs that consume the message feed from the test rigs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from fadeline.functions.missing import count_nulls_per_row
from fadeline.operators.cycles import (
    compute_cycle_capacities,
    compute_cycle_statistics,
    filter_valid_cycle_keys,
)
from fadeline.operators.end_of_life import find_eol_crossings
from fadeline.plans.merged_readings import MergedReadings, MessageStore
from fadeline.schema import CYCLE_KEY, READING_COLUMNS
from fadeline.sources.upserts import UpsertTable
from fadeline.streaming.job import StreamJob
from fadeline.streaming.sightings import deduplicate_stream


class LatestReadings(StreamJob):
    """Maintains the latest version of every reading. The stored table is its only state."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.messages = MessageStore(spark, folder)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.messages.take_in(batch_df)

    def result(self) -> DataFrame:
        return self.messages.latest.read()


class CycleFeatures(StreamJob):
    """Maintains per-cycle sensor statistics, deduplicating redelivered messages."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.cycles = UpsertTable(spark, f"{folder}/cycles", CYCLE_KEY)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        messages_df = filter_valid_cycle_keys(stream_df).dropDuplicates(["message_id"])
        return compute_cycle_statistics(
            messages_df, also=[count("*").alias("message_count")]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.cycles.upsert(batch_df)

    def result(self) -> DataFrame:
        return self.cycles.read()


class FeedProfile(StreamJob):
    """Maintains feed volume and data quality metrics per hourly event-time window."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.hours = UpsertTable(spark, f"{folder}/hours", ["window_start"])

    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Aggregate the feed metrics by hour.

        Streaming does not support exact distinct counts, so rows are deduplicated and then counted.
        """
        epoch_sql = "unix_seconds(coalesce(measured_at, received_at))"
        deliveries_df = stream_df.select(
            expr(f"timestamp_seconds({epoch_sql} - pmod({epoch_sql}, 3600))").alias(
                "window_start"
            ),
            "message_id",
            "battery_id",
            count_nulls_per_row(READING_COLUMNS).alias("missing"),
            expr("received_at > measured_at + INTERVAL 3600 SECONDS").alias("late"),
        )
        messages_df = deliveries_df.dropDuplicates(["message_id"])
        with_battery_id_df = deliveries_df.filter("battery_id IS NOT NULL")
        batteries_df = deduplicate_stream(
            with_battery_id_df, "window_start", "battery_id"
        )
        tagged_df = (
            deliveries_df.withColumn("kind", lit("delivery"))
            .union(messages_df.withColumn("kind", lit("message")))
            .union(batteries_df.withColumn("kind", lit("battery")))
        )
        return tagged_df.groupBy("window_start").agg(
            expr("count_if(kind = 'delivery')").alias("delivery_count"),
            expr("count_if(kind = 'message')").alias("message_count"),
            expr("count_if(kind = 'battery')").alias("battery_count"),
            expr("sum(if(kind = 'message', missing, 0))").alias("missing_cells"),
            expr("count_if(kind = 'message' AND late)").alias("late_messages"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.hours.upsert(batch_df)

    def result(self) -> DataFrame:
        return self.hours.read()


class EolAlerts(StreamJob):
    """Maintains an alert for each battery whose end-of-life cycle differs from the archived one."""

    def __init__(self, archive_df: DataFrame, folder: str):
        super().__init__(archive_df.sparkSession, folder)
        self.readings = MergedReadings.starting_from(archive_df, folder)
        self.capacities = UpsertTable(
            self.spark, f"{folder}/capacities", CYCLE_KEY, bucketed=True
        )
        self.alerts = UpsertTable(self.spark, f"{folder}/alerts", ["battery_id"])
        if self.capacities.latest() is None:
            self.capacities.upsert(compute_cycle_capacities(archive_df))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        affected = self.readings.merge(batch_df)
        self.capacities.upsert(compute_cycle_capacities(self.readings.read(affected)))
        old_eol_df = find_eol_crossings(
            self.capacities.read(as_of=1, only=affected.batteries)
        )
        new_eol_df = find_eol_crossings(self.capacities.read(only=affected.batteries))
        comparison_df = new_eol_df.join(old_eol_df, "battery_id", "left").toDF(
            "battery_id", "new", "old"
        )
        alerts_df = comparison_df.selectExpr(
            "battery_id",
            "old AS old_crossing_cycle",
            "new AS new_crossing_cycle",
            "if(old IS NULL, 'reached', if(new IS NULL, 'withdrawn', 'moved')) AS alert",
        )
        self.alerts.upsert(
            alerts_df, delete_where=expr("old_crossing_cycle <=> new_crossing_cycle")
        )

    def result(self) -> DataFrame:
        return self.alerts.read()
