"""Equal-width binning of numeric columns."""

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, pmod


def floor_to_multiple(value: Column, width: int) -> Column:
    """Round ``value`` down to a multiple of ``width``, returning an integer."""
    floored = floor(value)
    return floored - pmod(floored, lit(width))


def ceil_to_multiple(value: Column, width: int) -> Column:
    """Round ``value`` up to a multiple of ``width``, returning an integer."""
    return -floor_to_multiple(-value, width)
