"""Regression metrics over the ``actual_rul`` and ``predicted_rul`` columns.

Rows with a null prediction are excluded from every metric.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, sqrt, try_divide, var_pop, when

# Absolute tolerance, in cycles, for treating errors and scores as equal.
TOLERANCE = 1e-9


def residual() -> Column:
    """Return actual minus predicted RUL; a positive residual is an underestimate."""
    return expr("actual_rul - predicted_rul")


def mae() -> Column:
    """Aggregate: return the mean absolute error."""
    return avg(F.abs(residual()))


def mse() -> Column:
    """Aggregate: return the mean squared error."""
    return avg(residual() * residual())


def rmse() -> Column:
    """Aggregate: return the root mean squared error."""
    return sqrt(mse())


def r2() -> Column:
    """Aggregate: return the coefficient of determination (R-squared).

    Constant labels are common because every cycle after end of life has label 0. In that case the
    result is 1 for a perfect fit and 0 otherwise. Returns null for fewer than two rows.
    """
    actual = expr("if(predicted_rul IS NULL, NULL, actual_rul)")
    return when(
        F.min(actual) < F.max(actual), 1 - try_divide(mse(), var_pop(actual))
    ).when(count(actual) >= 2, (rmse() <= TOLERANCE).cast("double"))


def fit_metrics() -> list[Column]:
    """Return the ``mae``, ``rmse`` and ``r2`` aggregates."""
    return [mae().alias("mae"), rmse().alias("rmse"), r2().alias("r2")]


def error_metrics() -> list[Column]:
    """Return the ``mae``, ``rmse`` and ``mean_residual`` (bias) aggregates."""
    return [
        mae().alias("mae"),
        rmse().alias("rmse"),
        avg(residual()).alias("mean_residual"),
    ]
