"""Column expressions for state of health (SOH) and end of life (EOL) over per-cycle rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    lit,
    max_by,
    min_by,
    try_divide,
    try_subtract,
    when,
)


def percent_of(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as an uncapped percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(part, total) * 100


def eol_threshold(eol_ratio: Column | float) -> Column:
    """Return the capacity at which the battery reaches end of life."""
    return col("initial_capacity_ah") * eol_ratio


def is_at_or_below_eol(eol_ratio: Column | float) -> Column:
    """Check whether capacity is at or below the EOL threshold; null if capacity is null."""
    return col("capacity_ah") <= eol_threshold(eol_ratio)


def remaining_life(eol_cycle: Column | str) -> Column:
    """Return the number of cycles until ``eol_cycle``, clamped at 0."""
    return greatest(try_subtract(eol_cycle, "cycle_number"), lit(0))


def first_non_null(col_name: str) -> Column:
    """Aggregate: return the first non-null value, ordered by cycle number."""
    return min_by(col_name, when(isnotnull(col_name), col("cycle_number")))


def last_non_null(col_name: str) -> Column:
    """Aggregate: return the last non-null value, ordered by cycle number."""
    return max_by(col_name, when(isnotnull(col_name), col("cycle_number")))


def first_eol_cycle(eol_ratio: Column | float) -> Column:
    """Aggregate: return the first cycle at or below the EOL threshold, or null if there is none.

    Any later capacity recovery is ignored.
    """
    return F.min(when(is_at_or_below_eol(eol_ratio), col("cycle_number")))


def eol_cycle(eol_ratio: Column | float) -> Column:
    """Aggregate: return the first EOL cycle, or the last cycle if EOL is never reached."""
    return coalesce(first_eol_cycle(eol_ratio), F.max("cycle_number"))
