"""Queries for the cycle table, its end-of-life (EOL) labels and its features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fadeline.functions import health
from fadeline.operators import end_of_life
from fadeline.operators.cycles import (
    compute_cycle_capacities,
    build_health_cycles,
    build_modelling_table,
)
from fadeline.operators.profile import column_counts
from fadeline.operators.scaling import Scaler, build_scaled_table
from fadeline.queries.common import load_lab_cycles, load_lab_readings
from fadeline.schema import (
    DEFAULT_EOL_RATIO,
    FEATURES,
    CYCLE_KEY,
    LABEL,
    MODELLING_COLUMNS,
    build_schema_ddl,
)
from fadeline.sources.handoff import read_csv, write_csv
from fadeline.sources.versions import VersionedFolder
from fadeline.workspace import materialise, new_scratch_path


def cycle_dataset(
    spark: SparkSession, data_dir: str, *, eol_ratio: float = DEFAULT_EOL_RATIO
) -> DataFrame:
    """Build the cycle table with remaining useful life labels in one pass over the readings."""
    return load_lab_cycles(spark, data_dir, eol_ratio)


def cycles_below_eol(
    spark: SparkSession, data_dir: str, *, eol_ratio: float = DEFAULT_EOL_RATIO
) -> DataFrame:
    """Return the cycles whose capacity is at or below their battery's EOL threshold."""
    eol_cycles = build_health_cycles(load_lab_readings(spark, data_dir)).filter(
        health.is_at_or_below_eol(eol_ratio)
    )
    threshold = health.eol_threshold(eol_ratio).alias("threshold_ah")
    return eol_cycles.select(
        *CYCLE_KEY, "capacity_ah", "initial_capacity_ah", threshold
    )


def eol_ratio_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each battery's EOL cycle at every threshold from 70 to 90 percent."""
    return end_of_life.sweep_eol_ratios(
        compute_cycle_capacities(load_lab_readings(spark, data_dir))
    )


def eol_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify EOL labels by cause: degradation, a transient dip, zero capacity or censoring."""
    return end_of_life.audit_eol_labels(
        compute_cycle_capacities(load_lab_readings(spark, data_dir))
    )


def smoothed_eol_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each battery's EOL cycle before and after rolling-median smoothing of capacity."""
    return end_of_life.compute_smoothing_shifts(
        compute_cycle_capacities(load_lab_readings(spark, data_dir))
    )


def modelling_table_handoff(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    eol_ratio: float = DEFAULT_EOL_RATIO,
) -> DataFrame:
    """Export the features and label to CSV, replacing any previous output, and read them back."""
    with VersionedFolder(
        spark, output or new_scratch_path(spark, "handoff")
    ).publish() as version:
        write_csv(
            build_modelling_table(load_lab_cycles(spark, data_dir, eol_ratio)),
            version.path,
        )
    return read_csv(spark, version.path, build_schema_ddl(*MODELLING_COLUMNS))


def feature_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and non-null values for each feature and the label after aggregating to cycles."""
    counts = column_counts(load_lab_cycles(spark, data_dir).select(*FEATURES, LABEL))
    return counts.select("column_name", "missing_count", "present_count")


def imputed_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls in the modelling table with each feature's median, without scaling."""
    cycles = materialise(build_modelling_table(load_lab_cycles(spark, data_dir)))
    non_key_features = [name for name in FEATURES if name not in CYCLE_KEY]
    imputed_cols = [col(f"{name}_filled").alias(name) for name in non_key_features]
    return (
        Scaler.fit(cycles, non_key_features)
        .fill(cycles)
        .select(*CYCLE_KEY, *imputed_cols, LABEL)
    )


def scaled_feature_table(
    spark: SparkSession, data_dir: str, *, eol_ratio: float = DEFAULT_EOL_RATIO
) -> DataFrame:
    """Impute and standardise all features over the full cycle table, for inspection."""
    return build_scaled_table(
        materialise(build_modelling_table(load_lab_cycles(spark, data_dir, eol_ratio)))
    )
