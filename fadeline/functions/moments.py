"""Aggregates that keep floating-point error from giving identical groups different results.

Cycles with identical readings must get bit-identical features. Otherwise their distance would be
non-zero, and scaling would amplify the rounding error in a constant feature.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from fadeline.functions.names import quote_identifier


def steady_mean(name: str) -> Column:
    """Return the mean, with no rounding error when all values are equal."""
    x = quote_identifier(name)
    return expr(f"if(min({x}) = max({x}), min({x}), sum({x}) / nullif(count({x}), 0))")


def steady_std(name: str) -> Column:
    """Return the sample standard deviation, or 0 for fewer than two distinct values.

    Sums of quantised sensor values are exact, so the sum-of-squares formula is independent of row
    order. It can suffer catastrophic cancellation, however, so it is used only when it agrees with
    Spark's numerically stable but order-dependent ``stddev_samp``.
    """
    x = quote_identifier(name)
    n = f"double(count({x}))"
    naive_std = f"sqrt(({n} * sum({x} * {x}) - sum({x}) * sum({x})) / nullif({n} * ({n} - 1), 0))"
    stable_std = f"stddev_samp({x})"
    checked_std = f"if(abs({naive_std} - {stable_std}) <= 1e-11 * {stable_std}, {naive_std}, {stable_std})"
    return expr(f"if(min({x}) < max({x}), {checked_std}, 0d)")


def has_multiple_values(name: str) -> Column:
    """Check for at least two distinct values; a non-zero variance may be only rounding error."""
    return F.min(name) < F.max(name)
