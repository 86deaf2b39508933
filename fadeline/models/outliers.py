"""Distance-based outlier detection, to find sensor faults or cycles with no close neighbours."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, monotonically_increasing_id

from fadeline.neighbours.join import build_search_index, nearest_neighbours
from fadeline.operators.joins import broadcast_if_small, anti_join_by_keys
from fadeline.operators.ordering import select_top_n
from fadeline.operators.scaling import Scaler
from fadeline.schema import CYCLE_KEY
from fadeline.workspace import materialise

# Number of candidates scored exactly in the first pass, per requested outlier.
_SUSPECTS = 20
# Each cycle also matches itself or an exact duplicate, which adds 0 to the sum.
_OUTLIER_SCORE = "aggregate(neighbours.distance, 0d, (total, d) -> total + d) / (size(neighbours) - 1)"


def find_top_outliers(cycles: DataFrame, count: int = 100, k: int = 5) -> DataFrame:
    """Return the cycles with the largest mean Manhattan distance to their ``k`` nearest neighbours.

    A fixed-cost approximate search gives an upper bound on each score. Only cycles whose bound
    reaches the lowest top score need an exact search, so pruning the rest keeps the result exact.
    """
    cycles = materialise(cycles)
    points = Scaler.fit(cycles).vectors(cycles).select(*CYCLE_KEY, "vector")
    points = materialise(points.withColumn("_row", monotonically_increasing_id()))
    search_index = build_search_index(points.drop("_row"), k + 1)

    def compute_exact_scores(candidates: DataFrame) -> DataFrame:
        queries = materialise(
            points.join(broadcast_if_small(candidates), "_row", "semi")
        )
        neighbours = nearest_neighbours(queries, search_index, k + 1, "manhattan")
        return neighbours.filter("size(neighbours) > 1").selectExpr(
            *CYCLE_KEY, f"{_OUTLIER_SCORE} AS outlier_score"
        )

    def select_top_scores(scores: DataFrame) -> DataFrame:
        return select_top_n(
            scores, [desc("outlier_score"), *CYCLE_KEY], count, "outlier_rank"
        )

    approx_neighbours = nearest_neighbours(
        points.drop(*CYCLE_KEY), search_index, k + 1, "manhattan", stretch=math.inf
    )
    bound_expr = (
        f"if(size(neighbours) > {k}, {_OUTLIER_SCORE}, double('infinity')) AS bound"
    )
    upper_bounds = materialise(approx_neighbours.selectExpr("_row", bound_expr))
    initial_candidates = materialise(
        upper_bounds.orderBy(desc("bound"), "_row").limit(_SUSPECTS * count)
    )
    top_outliers = materialise(
        select_top_scores(compute_exact_scores(initial_candidates))
    )
    num_outliers, min_score = top_outliers.agg(
        F.count("*"), F.min("outlier_score")
    ).first()
    remaining_candidates = upper_bounds.filter(
        col("bound") >= lit(min_score if num_outliers == count else 0)
    )
    remaining_candidates = anti_join_by_keys(
        remaining_candidates, initial_candidates, ["_row"]
    )
    if remaining_candidates.isEmpty():
        return top_outliers
    return select_top_scores(
        top_outliers.drop("outlier_rank").union(
            compute_exact_scores(remaining_candidates)
        )
    )
