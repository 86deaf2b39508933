"""Profiling and data quality queries for the raw readings."""

from pyspark.sql import DataFrame, SparkSession

from fadeline.operators import profile
from fadeline.operators.charge import compute_charge_balance
from fadeline.operators.quality import compute_reading_quality
from fadeline.operators.selection import list_batteries
from fadeline.queries.common import load_lab_readings


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, columns, batteries and null values in the readings."""
    return profile.overview(load_lab_readings(spark, data_dir))


def readings_preview(
    spark: SparkSession, data_dir: str, *, rows: int = 20
) -> DataFrame:
    """Return the first ``rows`` readings, ordered by battery, cycle and time."""
    return profile.preview(load_lab_readings(spark, data_dir), rows)


def battery_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted battery IDs available for selection."""
    return list_batteries(load_lab_readings(spark, data_dir))


def approx_reading_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the readings in a single pass, with approximate quartiles and distinct counts."""
    return profile.sketched_profile(load_lab_readings(spark, data_dir))


def reading_quality_by_battery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null values, duplicate rows and conflicting readings per battery."""
    return compute_reading_quality(load_lab_readings(spark, data_dir))


def capacity_against_charge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cycle's reported capacity with the integral of its current."""
    return compute_charge_balance(load_lab_readings(spark, data_dir))
