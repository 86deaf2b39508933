"""Streaming jobs that consume readings from in-service batteries.

Spark's state store holds running aggregates per cycle, so raw readings are never stored or reread.
Each micro-batch then recomputes the summary row of each affected battery from its stored cycles.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from fadeline.functions import health
from fadeline.models.in_service import life_estimates
from fadeline.models.knn import NeighbourModel
from fadeline.operators import cycles
from fadeline.operators.selection import Batteries
from fadeline.schema import DEFAULT_EOL_RATIO, CYCLE_KEY
from fadeline.sources.upserts import UpsertTable
from fadeline.streaming.job import StreamJob


class _BatterySummaryJob(StreamJob):
    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.cycles = UpsertTable(spark, f"{folder}/cycles", CYCLE_KEY, bucketed=True)
        self.batteries = UpsertTable(spark, f"{folder}/batteries", ["battery_id"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_batteries = Batteries.of(self.cycles.upsert(batch_df))
        self.batteries.upsert(
            self._summarise(self.cycles.read(only=affected_batteries))
        )

    def result(self) -> DataFrame:
        return self.batteries.read()

    @abstractmethod
    def _summarise(self, history_df: DataFrame) -> DataFrame:
        """Return one summary row per battery, computed from its full cycle history."""


class BatteryHealth(_BatterySummaryJob):
    """Maintains each battery's latest state of health and its end-of-life cycle."""

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return cycles.compute_cycle_capacities(stream_df)

    def _summarise(self, history_df: DataFrame) -> DataFrame:
        initial_ah = F.max("initial_capacity_ah")
        latest_ah = health.last_non_null("capacity_ah")
        return (
            cycles.with_health(history_df)
            .groupBy("battery_id")
            .agg(
                count("*").alias("cycle_rows"),
                F.max("cycle_number").alias("latest_cycle"),
                initial_ah.alias("initial_capacity_ah"),
                latest_ah.alias("latest_capacity_ah"),
                health.percent_of(latest_ah, initial_ah).alias("soh_percent"),
                health.first_eol_cycle(DEFAULT_EOL_RATIO).alias("crossing_cycle"),
            )
        )


class FieldScoring(_BatterySummaryJob):
    """Maintains each battery's remaining life estimate, using the model saved at ``model_path``."""

    def __init__(self, spark: SparkSession, folder: str, model_path: str):
        super().__init__(spark, folder)
        self.model = NeighbourModel.load(spark, model_path).ready_to_serve()

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return cycles.compute_cycle_statistics(stream_df)

    def _summarise(self, history_df: DataFrame) -> DataFrame:
        return life_estimates(self.model, cycles.get_latest_cycles(history_df))
