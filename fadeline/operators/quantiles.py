"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all values of a group in one task. Here that happens only for groups
known to be small. Otherwise a histogram locates the narrow bucket containing each target position,
and only the values in those buckets are processed again.

The input is in long format: the grouping columns and a finite or null ``value``.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    flatten,
    get,
    posexplode,
    sort_array,
    struct,
    transform,
    var_pop,
)

from fadeline.functions.moments import steady_mean
from fadeline.operators.joins import (
    join_group_summary,
    broadcast_if_small,
    get_max_group_size,
)
from fadeline.workspace import materialise

# Maximum size of a group whose values are sorted in a single task.
SORT_ROWS = 50_000
# ``variance`` is the population variance.
MOMENTS = ("mean_value", "variance", "min_value", "max_value")


class OverlappingGroups(NamedTuple):
    """A grouping where ``into_groups`` replicates a row for each ``column`` group it belongs to."""

    column: str
    into_groups: Callable[[DataFrame], DataFrame]


def quantiles(
    values: DataFrame,
    by: Sequence[str],
    probabilities: dict[str, float],
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute ``present_count``, the ``also`` aggregates and the named quantiles per group.

    Groups with only null values are omitted. The quantile for probability p is interpolated
    linearly at the zero-based position (n - 1) * p of the n sorted values.
    """
    return _interpolate_quantiles(
        select_order_statistics(
            values, by, _build_quantile_positions(probabilities), also
        ),
        probabilities,
    )


def compute_summary_statistics(
    values: DataFrame,
    by: Sequence[str],
    probabilities: dict[str, float],
    max_group_size: float = math.inf,
    overlap: OverlappingGroups | None = None,
) -> DataFrame:
    """Compute ``row_count``, ``present_count``, the ``MOMENTS`` and the named quantiles per group.

    The values are scanned twice, or once if ``max_group_size`` is small. With ``overlap``, output
    groups are unions of the groups in ``values``, each of which is aggregated only once.
    """
    positions = _build_quantile_positions(probabilities)
    if max_group_size <= SORT_ROWS:
        partials = values.groupBy(*by).agg(
            *build_moment_aggregates(), collect_list("value").alias("_values")
        )
        if overlap:
            merged_values = flatten(collect_list("_values")).alias("_values")
            partials = _merged(overlap.into_groups(partials), by, merged_values)
        return _interpolate_quantiles(
            _select_by_sorting(partials, positions), probabilities
        )
    partials = materialise(
        values.groupBy(*by, _log_bucket(10).alias("_coarse")).agg(
            *build_moment_aggregates()
        )
    )
    buckets = partials
    if overlap:
        # Merge the moments before replicating them, so they take one row per group, not per bucket.
        buckets = overlap.into_groups(partials)
        partials = overlap.into_groups(_merged(partials, by))
    histogram = buckets.groupBy(*by, "_coarse").agg(
        F.sum("present_count").alias("count")
    )
    order_stats = _select_by_histogram(
        values, by, positions, histogram.filter("count > 0"), overlap
    )
    group_quantiles = _interpolate_quantiles(order_stats, probabilities).drop(
        "present_count"
    )
    return _merged(partials, by).join(group_quantiles, list(by), "left")


def build_moment_aggregates() -> list[Column]:
    """Build the aggregate expressions for ``row_count``, ``present_count`` and the ``MOMENTS``."""
    moments = [steady_mean("value"), var_pop("value"), F.min("value"), F.max("value")]
    counts = [count("*").alias("row_count"), count("value").alias("present_count")]
    return counts + [moment.alias(name) for moment, name in zip(moments, MOMENTS)]


def select_order_statistics(
    values: DataFrame, by: Sequence[str], positions: Column, also: Sequence[Column] = ()
) -> DataFrame:
    """Compute ``present_count``, the ``also`` aggregates and the array ``picked`` per group.

    ``picked`` holds the sorted values at ``positions``, an array of zero-based indexes that may be
    computed from ``present_count``. Groups with only null values are omitted.
    """
    if get_max_group_size(values, by) > SORT_ROWS:
        bucketed = values.dropna(subset="value").groupBy(
            *by, _log_bucket(10).alias("_coarse")
        )
        order_stats = _select_by_histogram(values, by, positions, bucketed.count())
        return (
            join_group_summary(order_stats, values.groupBy(*by).agg(*also), by)
            if also
            else order_stats
        )
    groups = values.groupBy(*by).agg(
        count("value").alias("present_count"),
        *also,
        collect_list("value").alias("_values"),
    )
    return _select_by_sorting(groups.filter("present_count > 0"), positions)


def _build_fractional_index_exprs(probabilities: dict[str, float]) -> list[str]:
    return [f"(present_count - 1) * {float(p)!r}d" for p in probabilities.values()]


def _build_quantile_positions(probabilities: dict[str, float]) -> Column:
    bounds = [
        f"{round_fn}({position})"
        for position in _build_fractional_index_exprs(probabilities)
        for round_fn in ("floor", "ceil")
    ]
    return expr(f"array({', '.join(bounds)})")


def _interpolate_quantiles(
    groups: DataFrame, probabilities: dict[str, float]
) -> DataFrame:
    columns = {}
    for index, (name, position) in enumerate(
        zip(probabilities, _build_fractional_index_exprs(probabilities))
    ):
        lower = f"picked[{2 * index}]"
        upper = f"picked[{2 * index + 1}]"
        columns[name] = expr(f"{lower} + ({upper} - {lower}) * ({position} % 1)")
    return groups.withColumns(columns).drop("picked")


def _select_by_sorting(groups: DataFrame, positions: Column) -> DataFrame:
    order_stats = transform(
        positions, lambda position: get("_values", position.cast("int"))
    )
    sorted_groups = groups.withColumn("_values", sort_array("_values"))
    return sorted_groups.withColumn("picked", order_stats).drop("_values")


def _merged(partials: DataFrame, by: Sequence[str], *also: Column) -> DataFrame:
    """Merge partial aggregates into the counts and moments of each group."""
    over_group = f"OVER (PARTITION BY {', '.join(by)})"
    mean = f"try_divide(sum(present_count * mean_value) {over_group}, sum(present_count) {over_group})"
    sum_of_squares = "sum(present_count * (variance + pow(mean_value - _mean, 2)))"
    is_constant = "min(min_value) = max(max_value)"
    agg_exprs = [
        "sum(row_count) AS row_count",
        "sum(present_count) AS present_count",
        f"if({is_constant}, min(min_value), min(_mean)) AS mean_value",
        f"if({is_constant}, 0d, try_divide({sum_of_squares}, sum(present_count))) AS variance",
        "min(min_value) AS min_value",
        "max(max_value) AS max_value",
    ]
    return (
        partials.selectExpr("*", f"{mean} AS _mean")
        .groupBy(*by)
        .agg(*map(expr, agg_exprs), *also)
    )


def _select_by_histogram(
    values: DataFrame,
    by: Sequence[str],
    positions: Column,
    histogram: DataFrame,
    overlap: OverlappingGroups | None = None,
) -> DataFrame:
    """Find each position's coarse bucket, then its fine bucket, then its value.

    A double has 64 bits and each pass resolves about a third of them, so no pass sorts more than
    a few million counts for one group, regardless of the number and distribution of the values.
    """
    non_null = values.filter("value IS NOT NULL").withColumn("_coarse", _log_bucket(10))
    targets = materialise(
        _with_bucket_offsets(histogram, by, "_coarse")
        .withColumn("present_count", F.sum("count").over(Window.partitionBy(*by)))
        .select("*", posexplode(positions).alias("_slot", "_position"))
        .transform(_filter_target_buckets)
    )

    coarse_keys = [*by, "_coarse"]
    fine_keys = [*coarse_keys, "_fine"]
    join_keys = [name for name in coarse_keys if not overlap or name != overlap.column]
    target_buckets = broadcast_if_small(targets.select(*join_keys))
    value_counts = (
        non_null.join(target_buckets, join_keys, "left_semi")
        .groupBy(*coarse_keys, "value")
        .count()
    )
    if overlap:
        regrouped = overlap.into_groups(value_counts).groupBy(*coarse_keys, "value")
        value_counts = regrouped.agg(F.sum("count").alias("count"))
    value_counts = materialise(value_counts.withColumn("_fine", _log_bucket(31)))
    fine_histogram = value_counts.groupBy(*fine_keys).agg(F.sum("count").alias("count"))
    targets = _filter_target_buckets(
        _with_bucket_offsets(fine_histogram, coarse_keys, "_fine").join(
            targets, coarse_keys
        )
    )
    targets = _filter_target_buckets(
        _with_bucket_offsets(value_counts, fine_keys, "value").join(targets, fine_keys)
    )
    sorted_by_slot = sort_array(collect_list(struct("_slot", "value")))
    return targets.groupBy(*by, "present_count").agg(
        sorted_by_slot["value"].alias("picked")
    )


def _log_bucket(bits: int) -> Column:
    """Return a bucket number that is non-decreasing in ``value``, with 2**bits per power of two."""
    # The smallest positive double is 2**-1074, so the shifted logarithm is positive.
    magnitude = f"floor((log2(abs(value)) + 1075) * {2**bits})"
    return expr(f"if(value = 0, 0, bigint(signum(value)) * {magnitude})")


def _with_bucket_offsets(
    counts: DataFrame, partition_cols: Sequence[str], bucket_col: str
) -> DataFrame:
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*partition_cols).orderBy(bucket_col)
    )
    return counts.withColumn("_before", cumulative_count - col("count"))


def _filter_target_buckets(candidates: DataFrame) -> DataFrame:
    """Keep the bucket containing each position, and make the position relative to that bucket."""
    return (
        candidates.withColumn("_position", expr("_position - _before"))
        .filter("_position >= 0 AND _position < count")
        .drop("_before", "count")
    )
