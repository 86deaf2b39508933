"""Metrics and diagnostics for predictions with a key, ``actual_rul`` and ``predicted_rul``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, greatest, least

from fadeline.functions import accuracy
from fadeline.functions.bands import ceil_to_multiple, floor_to_multiple
from fadeline.operators.joins import join_group_summary
from fadeline.operators.ordering import select_top_n
from fadeline.schema import CYCLE_KEY
from fadeline.workspace import materialise


def with_residuals(predictions: DataFrame) -> DataFrame:
    """Add a ``residual`` column (actual minus predicted)."""
    return predictions.withColumn("residual", accuracy.residual())


def metrics(predictions: DataFrame, *by: str) -> DataFrame:
    """Compute ``test_rows``, ``mae``, ``rmse`` and ``r2`` per group, or overall if ungrouped."""
    return predictions.groupBy(*by).agg(_test_row_count(), *accuracy.fit_metrics())


def parity_points(predictions: DataFrame) -> DataFrame:
    """Add residuals and the endpoints of an identity line spanning all values in a parity plot."""
    predictions = materialise(predictions)
    line_bounds = predictions.agg(
        F.min(least("actual_rul", "predicted_rul")).alias("line_low"),
        F.max(greatest("actual_rul", "predicted_rul")).alias("line_high"),
    )
    return join_group_summary(with_residuals(predictions), line_bounds)


def errors_by_life_stage(predictions: DataFrame, band_cycles: int = 25) -> DataFrame:
    """Compute error and bias per band of actual RUL. An RUL of 0 gets its own band."""
    band = ceil_to_multiple(col("actual_rul"), band_cycles).alias("rul_band_end")
    return (
        _filter_scored(predictions)
        .groupBy(band)
        .agg(_test_row_count(), *accuracy.error_metrics())
    )


def largest_errors(predictions: DataFrame, count: int = 20) -> DataFrame:
    """Return the worst predictions with ``error_rank`` and their share of total squared error."""
    residuals = materialise(with_residuals(_filter_scored(predictions)))
    total = residuals.agg(expr("sum(residual * residual)").alias("total"))
    # Round so that equal errors tie despite floating-point noise in the weighted means.
    top_errors = select_top_n(
        residuals,
        [F.round(F.abs("residual"), 10).desc(), *CYCLE_KEY],
        count,
        "error_rank",
    )
    error_share = expr("try_divide(residual * residual, total)")
    return (
        join_group_summary(top_errors, total)
        .withColumn("error_share", error_share)
        .drop("total")
    )


def density_grid(predictions: DataFrame, bin_cycles: int = 10) -> DataFrame:
    """Bin by actual and predicted RUL and return the count and mean residual of each bin."""
    binned = _filter_scored(predictions).groupBy(
        floor_to_multiple(col("actual_rul"), bin_cycles).alias("actual_bin"),
        floor_to_multiple(F.round("predicted_rul"), bin_cycles).alias("predicted_bin"),
    )
    return binned.agg(
        _test_row_count(), avg(accuracy.residual()).alias("mean_residual")
    )


def _filter_scored(predictions: DataFrame) -> DataFrame:
    return predictions.filter("predicted_rul IS NOT NULL")


def _test_row_count() -> Column:
    return F.count("*").alias("test_rows")
