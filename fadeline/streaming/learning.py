"""Online learning from the feed, with prequential (test-then-train) evaluation."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from fadeline.functions import accuracy
from fadeline.models.evaluation import with_residuals
from fadeline.models.knn import STANDARD_PARAMS, NeighbourModel
from fadeline.neighbours.cells import CellTree
from fadeline.operators.joins import broadcast_if_small
from fadeline.operators.scaling import Scaler, compute_feature_statistics
from fadeline.plans.cycle_store import CycleStore
from fadeline.plans.merged_readings import Touched
from fadeline.schema import IN_SERVICE_FEATURES, CYCLE_KEY, LABEL
from fadeline.sources.upserts import UpsertTable
from fadeline.sources.versions import load_table, save_table
from fadeline.streaming.job import StreamJob
from fadeline.workspace import materialise


class ModelRefresh(StreamJob):
    """Scores each new cycle on arrival, then trains on batteries that have reached end of life.

    A k-NN model is trained by adding rows, so a batch only upserts examples for the affected
    batteries. The scaler is fitted once on the archive, which keeps existing examples valid.
    Predictions are never revised; ``actual_rul`` is backfilled once a battery reaches end of life.
    """

    def __init__(self, archive_df: DataFrame, folder: str):
        super().__init__(archive_df.sparkSession, folder)
        self.store = CycleStore(archive_df, folder)
        self.examples = UpsertTable(self.spark, f"{folder}/examples", CYCLE_KEY)
        self.predictions = UpsertTable(
            self.spark, f"{folder}/predictions", CYCLE_KEY, bucketed=True
        )
        self._tree: CellTree | None = None
        self._tree_version = 0
        scaling_path = f"{folder}/scaling"
        is_first_run = self.examples.latest() is None
        if is_first_run:
            save_table(
                compute_feature_statistics(self.store.archived(), IN_SERVICE_FEATURES),
                scaling_path,
            )
        self.scaler = Scaler.of(
            load_table(self.spark, scaling_path), IN_SERVICE_FEATURES
        )
        if is_first_run:
            self._learn(self.store.archived().filter("reached_eol"))

    def model(self) -> NeighbourModel:
        """Return the current model, updating its tree incrementally while cells have capacity."""
        model = NeighbourModel(
            self.scaler, STANDARD_PARAMS, self.examples.read().drop("reached_eol")
        )
        if self._tree is not None:
            changes_df = materialise(self.examples.changes_since(self._tree_version))
            upserted_df = changes_df.filter("NOT deleted").select(
                model.examples.columns
            )
            if patched_tree := self._tree.patched(
                changes_df.select(*CYCLE_KEY), upserted_df
            ):
                return replace(model, arranged=patched_tree)
        model = model.ready_to_serve()
        self._tree = model.arranged if isinstance(model.arranged, CellTree) else None
        self._tree_version = self.examples.latest().number
        return model

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        affected = self.store.readings.merge(batch_df)
        history_df = self.store.relabel(affected)
        predictions_df = self._predictions_so_far(history_df, affected, batch_id)
        labels_df = history_df.selectExpr(
            *CYCLE_KEY, f"if(reached_eol, {LABEL}, NULL) AS actual_rul"
        )
        self.predictions.upsert(predictions_df.join(labels_df, list(CYCLE_KEY)))
        self._learn(history_df)

    def result(self) -> DataFrame:
        """Return every prediction with its residual, if known, and its batch's ``live_rmse``."""
        rmse_df = self.live_error().selectExpr("batch_id", "rmse AS live_rmse")
        rmse_df = broadcast_if_small(materialise(rmse_df))
        predictions_df = with_residuals(self.predictions.read())
        return predictions_df.join(rmse_df, "batch_id").select(
            *predictions_df.columns, "live_rmse"
        )

    def live_error(self) -> DataFrame:
        """Return the total and labelled prediction counts and the error metrics for each batch."""
        counts = [count("*").alias("predicted"), count("actual_rul").alias("labelled")]
        return (
            self.predictions.read()
            .groupBy("batch_id")
            .agg(*counts, *accuracy.error_metrics())
        )

    def _predictions_so_far(
        self, history_df: DataFrame, affected: Touched, batch_id: int
    ) -> DataFrame:
        """Return the affected batteries' existing predictions plus predictions for new cycles."""
        columns = [*CYCLE_KEY, "batch_id", "predicted_rul"]
        new_cycles_df = history_df.join(
            self.store.archived(affected.batteries), list(CYCLE_KEY), "left_anti"
        )
        if self.predictions.latest() is None:
            return self._predict(new_cycles_df, batch_id).select(*columns)
        existing_df = self.predictions.read(only=affected.batteries).select(*columns)
        unscored_df = new_cycles_df.join(existing_df, list(CYCLE_KEY), "left_anti")
        return existing_df.union(self._predict(unscored_df, batch_id).select(*columns))

    def _predict(self, cycles_df: DataFrame, batch_id: int) -> DataFrame:
        predictions_df = self.model().predict(materialise(cycles_df))
        return predictions_df.withColumn("batch_id", lit(batch_id).cast("bigint"))

    def _learn(self, history_df: DataFrame) -> None:
        """Upsert examples for end-of-life batteries; delete those whose crossing was withdrawn."""
        examples_df = self.scaler.vectors(history_df).select(
            *CYCLE_KEY, LABEL, "vector", "reached_eol"
        )
        self.examples.upsert(examples_df, delete_where=~col("reached_eol"))
