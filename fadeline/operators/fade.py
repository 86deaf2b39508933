"""Fit capacity fade models to all batteries at once, using aggregates instead of per-battery loops.

``cycles`` has each cycle's capacity, initial capacity and state of health.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    lit,
    regr_intercept,
    regr_slope,
    sequence,
    sqrt,
    struct,
    when,
)

from fadeline.errors import ConvergenceError
from fadeline.functions.moments import steady_mean, has_multiple_values
from fadeline.operators.histories import Histories
from fadeline.schema import DEFAULT_EOL_RATIO
from fadeline.workspace import materialise

MIN_EXPONENT = 0.25
MAX_EXPONENT = 4.0
_GRID_STEPS = 64
# The fit has converged once an iteration changes no exponent by more than this.
_CONVERGENCE_TOLERANCE = 1e-6
_STEPS_PER_CHECK = 4
_MAX_STEPS = 100


def fit_linear_fade(
    cycles: DataFrame, eol_ratio: float = DEFAULT_EOL_RATIO
) -> DataFrame:
    """Fit a least-squares line of capacity by cycle per battery and project its end of life."""
    point_count = count("capacity_ah")
    capacity_varies = has_multiple_values("capacity_ah")
    slope = when(capacity_varies, regr_slope("capacity_ah", "cycle_number")).when(
        point_count > 1, 0.0
    )
    intercept = when(
        capacity_varies, regr_intercept("capacity_ah", "cycle_number")
    ).when(point_count > 1, steady_mean("capacity_ah"))
    threshold = F.max("initial_capacity_ah") * eol_ratio
    return cycles.groupBy("battery_id").agg(
        point_count.alias("point_count"),
        slope.alias("slope_ah_per_cycle"),
        intercept.alias("intercept_ah"),
        when(slope < 0, (threshold - intercept) / slope).alias("projected_eol_cycle"),
    )


def fit_power_law_fade(cycles: DataFrame, min_points: int = 4) -> DataFrame:
    """Fit ``soh = 100 - loss_percent * age ** exponent`` per battery, with age scaled to [0, 1].

    An exponent below 1 means slowing loss and one above 1 accelerating loss. For a given exponent
    the optimal loss has a closed form, so only the exponent is searched: a grid search picks the
    best of several local minima, and Newton's method then refines it.
    """
    points = _normalise_cycle_ages(cycles, min_points)
    points = _iterate_until_converged(
        points.join(_find_best_grid_exponent(points.rows))
    )

    basis = F.pow("age", "exponent")
    fitted = points.add(
        along=F.sum(col("loss") * basis), square=F.sum(basis * basis)
    ).rows
    loss_percent = col("along") / col("square")
    residual = col("loss") - loss_percent * basis
    return fitted.groupBy("battery_id").agg(
        count("*").alias("point_count"),
        F.max(loss_percent).alias("loss_percent"),
        F.max("exponent").alias("exponent"),
        sqrt(avg(residual * residual)).alias("fit_rmse"),
    )


def _normalise_cycle_ages(cycles: DataFrame, min_points: int) -> Histories:
    non_null_cycles = cycles.select(
        "battery_id", "cycle_number", "soh_percent"
    ).dropna()
    histories = Histories.of(non_null_cycles).add(
        points=count("*"), lowest=F.min("cycle_number"), highest=F.max("cycle_number")
    )
    return histories.map(
        lambda df: df.filter(col("points") >= min_points).selectExpr(
            "battery_id",
            "cycle_number",
            "try_divide(try_subtract(cycle_number, lowest), try_subtract(highest, lowest)) AS age",
            "100 - soh_percent AS loss",
        )
    )


def _find_best_grid_exponent(points: DataFrame) -> DataFrame:
    """Minimise the squared error over the grid by maximising the explained sum of squares."""
    exponent = _grid_exponent(col("step"))
    return (
        points.withColumn("step", explode(sequence(lit(0), lit(_GRID_STEPS))))
        .withColumn("shape", F.pow("age", exponent))
        .groupBy("battery_id", "step")
        .agg(expr("pow(sum(loss * shape), 2) / sum(shape * shape)").alias("explained"))
        .groupBy("battery_id")
        .agg(F.max(struct("explained", "step"))["step"].alias("step"))
        .select(
            "battery_id",
            exponent.alias("exponent"),
            _grid_exponent(expr("greatest(step - 1, 0)")).alias("floor"),
            _grid_exponent(expr(f"least(step + 1, {_GRID_STEPS})")).alias("ceiling"),
        )
    )


def _grid_exponent(step: Column) -> Column:
    log2_range = math.log2(MAX_EXPONENT / MIN_EXPONENT)
    return MIN_EXPONENT * F.pow(2.0, step * (log2_range / _GRID_STEPS))


def _iterate_until_converged(points: Histories) -> Histories:
    for _ in range(_MAX_STEPS // _STEPS_PER_CHECK):
        for _ in range(_STEPS_PER_CHECK):
            points = _apply_newton_step(points)
        points = points.map(materialise)
        if points.rows.filter(
            F.abs(expr("exponent - previous")) > _CONVERGENCE_TOLERANCE
        ).isEmpty():
            return points
    raise ConvergenceError(f"the fade exponents did not settle in {_MAX_STEPS} steps")


def _apply_newton_step(points: Histories) -> Histories:
    """Move each exponent towards the maximum of log(a**2 / b), staying within its bracket.

    Here a = sum(loss * basis) and b = sum(basis**2), where basis = age**exponent. Each derivative
    with respect to the exponent multiplies their terms by log(age), and those of b also by 2. The
    sign of the gradient narrows the bracket towards the maximum. If the Newton step would leave
    the bracket, bisection is used instead.
    """
    basis = "pow(age, exponent)"
    log_age = "coalesce(ln(age), 0)"
    sums = {}
    for order in range(3):
        sums[f"a{order}"] = expr(f"sum(loss * {basis} * pow({log_age}, {order}))")
        sums[f"b{order}"] = expr(
            f"sum({basis} * {basis} * pow(2 * {log_age}, {order}))"
        )
    gradient = "2 * try_divide(a1, a0) - b1 / b0"
    curvature = "2 * (try_divide(a2, a0) - pow(try_divide(a1, a0), 2)) - (b2 / b0 - pow(b1 / b0, 2))"
    updates = {
        "floor": expr(f"if({gradient} < 0, floor, exponent)"),
        "ceiling": expr(f"if({gradient} > 0, ceiling, exponent)"),
        "previous": col("exponent"),
        "exponent": expr(
            f"if({curvature} < 0, exponent - ({gradient}) / ({curvature}), NULL)"
        ),
    }
    bounded_exponent = expr(
        "if(exponent BETWEEN floor AND ceiling, exponent, (floor + ceiling) / 2)"
    )
    return points.add(**sums).map(
        lambda df: df.withColumns(updates)
        .withColumn("exponent", bounded_exponent)
        .drop(*sums)
    )
