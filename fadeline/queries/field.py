"""Queries for in-service batteries: health, remaining useful life (RUL) and model monitoring."""

from pyspark.sql import DataFrame, SparkSession

from fadeline.models import in_service
from fadeline.models.evaluation import errors_by_life_stage
from fadeline.models.knn import NeighbourModel
from fadeline.operators.cycles import (
    compute_cycle_statistics,
    build_labelled_cycles,
    get_latest_cycles,
    with_labels,
)
from fadeline.operators.scaling import Scaler
from fadeline.queries.common import load_lab_split
from fadeline.sources.tables import LabTables
from fadeline.sources.versions import VersionedFolder, save_table
from fadeline.streaming.field import BatteryHealth, FieldScoring
from fadeline.workspace import new_scratch_path


def score_field_cycles(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Fit, save and reload the standard model, then write a prediction for every field cycle."""
    output = output or new_scratch_path(spark, "field-scores")
    NeighbourModel.fit(load_lab_split(spark, data_dir).train).save(f"{output}/model")
    readings = LabTables(spark, data_dir).field_readings()
    return save_table(
        in_service.score_cycles(readings, f"{output}/model"), f"{output}/predictions"
    )


def field_remaining_life(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the RUL of each in-service battery from its latest cycle."""
    tables = LabTables(spark, data_dir)
    latest_cycles = get_latest_cycles(compute_cycle_statistics(tables.field_readings()))
    return in_service.life_estimates(_train_service_model(tables), latest_cycles)


def field_estimate_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest lab cycles and their weights for each ``field_remaining_life`` estimate."""
    tables = LabTables(spark, data_dir)
    latest_cycles = get_latest_cycles(compute_cycle_statistics(tables.field_readings()))
    return in_service.estimate_evidence(_train_service_model(tables), latest_cycles)


def field_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest ``field_remaining_life`` on held-out batteries and report errors by life stage."""
    labelled_cycles = with_labels(
        compute_cycle_statistics(LabTables(spark, data_dir).readings())
    )
    return errors_by_life_stage(in_service.backtest(labelled_cycles))


def field_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between in-service batteries and the training set."""
    cycles = build_labelled_cycles(LabTables(spark, data_dir).field_readings())
    return in_service.feature_drift(
        Scaler.fit(load_lab_split(spark, data_dir).train), cycles
    )


def stream_battery_health(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Track the health of each in-service battery from the field readings stream."""
    job = BatteryHealth(spark, output or new_scratch_path(spark, "battery-health"))
    return job.catch_up(LabTables(spark, data_dir).stream("field_readings"))


def stream_field_scoring(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Update RUL predictions from the stream, training and saving the model on the first run."""
    tables = LabTables(spark, data_dir)
    output = output or new_scratch_path(spark, "field-scoring")
    model_path = f"{output}/model"
    if VersionedFolder(spark, model_path).latest() is None:
        _train_service_model(tables).save(model_path)
    return FieldScoring(spark, output, model_path).catch_up(
        tables.stream("field_readings")
    )


def _train_service_model(tables: LabTables) -> NeighbourModel:
    return in_service.fit_service_model(
        with_labels(compute_cycle_statistics(tables.readings()))
    )
