"""Per-battery data quality metrics for missing, duplicate and conflicting readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from fadeline.functions.missing import count_nulls_per_row
from fadeline.schema import MEASUREMENT_COLUMNS, READING_COLUMNS, READING_KEY


def compute_reading_quality(readings: DataFrame) -> DataFrame:
    """Count the rows and each type of data quality issue per battery.

    Rows are aggregated by distinct row, then by sampling time, and only then by battery. This
    avoids skew: a heavily sampled battery stays distributed until it is one row per task.
    """
    distinct_counts = (
        readings.filter("battery_id IS NOT NULL").groupBy(*READING_COLUMNS).count()
    )
    key_counts = distinct_counts.groupBy(*READING_KEY).agg(
        F.sum("count").alias("copies"),
        count("*").alias("variants"),
        F.sum(count_nulls_per_row(MEASUREMENT_COLUMNS) * col("count")).alias("missing"),
    )
    has_conflict = (
        "variants > 1 AND cycle_number IS NOT NULL AND time_seconds IS NOT NULL"
    )
    return key_counts.groupBy("battery_id").agg(
        F.sum("copies").alias("reading_rows"),
        expr("sum(if(cycle_number IS NULL, copies, 0))").alias("rows_without_cycle"),
        F.sum("missing").alias("missing_cells"),
        expr("sum(copies - variants)").alias("repeated_rows"),
        expr(f"count_if({has_conflict})").alias("conflicting_times"),
    )
