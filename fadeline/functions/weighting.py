"""Weighted KNN predictions from the sorted ``neighbours`` array column."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, get, lit, try_divide, when

from fadeline.schema import LABEL

WEIGHTS = ("uniform", "distance")


def vote_columns(weights: Column | str, label: str = LABEL) -> dict[str, Column]:
    """Return a ``withColumns`` mapping with each neighbour's weight and weighted ``label``.

    ``uniform`` weights all neighbours equally. ``distance`` uses inverse distance weighting; if
    any neighbours are at distance 0, they share all the weight.
    """
    has_exact_match = expr("get(neighbours, 0).distance = 0")

    def apply_weights(value_expr: str) -> Column:
        def map_neighbours(sql_expr: str) -> Column:
            return expr(f"transform(neighbours, n -> {sql_expr})")

        return (
            when(lit(weights) == "uniform", map_neighbours(f"double({value_expr})"))
            .when(
                has_exact_match,
                map_neighbours(f"{value_expr} * double(n.distance = 0)"),
            )
            .otherwise(map_neighbours(f"{value_expr} / n.distance"))
        )

    return {"_weights": apply_weights("1d"), "_votes": apply_weights(f"n.{label}")}


def weighted_mean_vote(k: str = "size(_votes)") -> Column:
    """Return the weighted mean label of the first ``k`` neighbours, or null if there are none.

    Uses all neighbours by default. Requires the columns from ``vote_columns``.
    """
    sums = [
        _array_sum(f"slice({col_name}, 1, int({k}))")
        for col_name in ("_votes", "_weights")
    ]
    return try_divide(*sums)


def weight_share(index: str) -> Column:
    """Return the normalised ``vote_columns`` weight of the neighbour at zero-based ``index``."""
    return try_divide(get("_weights", index), _array_sum("_weights"))


def _array_sum(array_expr: str) -> Column:
    return expr(f"aggregate({array_expr}, 0d, (total, term) -> total + term)")
