"""Cluster cycles into regimes of similar load, temperature and wear using k-means."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, element_at, expr, sqrt, struct

from fadeline.functions.codegen import split_codegen_methods
from fadeline.functions.moments import steady_mean
from fadeline.models.training import repartition_deterministically
from fadeline.operators.reshape import create_small_df
from fadeline.operators.scaling import Scaler
from fadeline.schema import FEATURES, CYCLE_KEY, SEED
from fadeline.workspace import materialise

Centres = list[tuple[float, ...]]

# k-means has converged when at most this fraction of rows would be reassigned to another centre.
_REASSIGNMENT_TOLERANCE = 0.005


@dataclass(frozen=True)
class Regimes:
    """Each cycle's ``regime`` and ``centre_distance``, and each regime's size and centre."""

    assignments: DataFrame
    centres: DataFrame


def find_regimes(cycles: DataFrame, count: int = 8, seed: int = SEED) -> Regimes:
    """Cluster standardised features into ``count`` regimes, capped at the distinct vector count."""
    cycles = repartition_deterministically(materialise(cycles))
    points = materialise(
        Scaler.fit(cycles).vectors(cycles).select(*CYCLE_KEY, "vector")
    )
    centres, means, sizes = [(0.0,) * len(FEATURES)], [], []
    if not cycles.isEmpty():
        features = points.select(array_to_vector("vector").alias("features"))
        # The block solver fails when there are fewer distinct rows than clusters.
        kmeans = KMeans(k=count, seed=seed, maxIter=50, tol=0.01, solver="row")
        initial_centres = kmeans.fit(features).clusterCenters()
        centres, means, sizes = run_kmeans_to_convergence(
            points, [tuple(centre.tolist()) for centre in initial_centres], count
        )

    distance = sqrt(element_at(_squared_distances(means or centres), col("regime")))
    assignments = points.withColumn("regime", _nearest_centre(centres)).select(
        *CYCLE_KEY, col("regime").cast("bigint"), distance.alias("centre_distance")
    )
    rows = [
        (regime_id, size, *mean)
        for regime_id, (size, mean) in enumerate(zip(sizes, means), start=1)
    ]
    schema = ", ".join(
        ["regime bigint, cycle_rows bigint", *[f"{name}_z double" for name in FEATURES]]
    )
    return Regimes(assignments, create_small_df(cycles.sparkSession, rows, schema))


def run_kmeans_to_convergence(
    points: DataFrame, centres: Centres, count: int
) -> tuple[Centres, Centres, list[int]]:
    """Iterate until no cluster is empty and assignments are stable; MLlib guarantees neither.

    Returns the centres used to assign rows to clusters, and the clusters' means and sizes.
    """
    previous = None
    while True:
        centres = sorted(centres)
        means, sizes, num_reassigned = _cluster_means(
            points, centres, previous[0] if previous else centres
        )
        if previous and num_reassigned <= _REASSIGNMENT_TOLERANCE * sum(sizes):
            return previous
        previous = (centres, means, sizes) if len(means) == len(centres) else None
        centres = means
        if len(means) < count:
            nearest_sq_distance = array_min(_squared_distances(means))
            max_sq_distance, farthest_vector = points.agg(
                F.max(struct(nearest_sq_distance, "vector"))
            ).first()[0]
            if max_sq_distance > 0:
                centres = [*means, tuple(farthest_vector)]
                previous = None


def _cluster_means(
    points: DataFrame, centres: Centres, previous_centres: Centres
) -> tuple[Centres, list[int], int]:
    """Compute cluster means, sizes and the reassignments since ``previous_centres`` in one pass."""
    coordinates = {f"x{i}": expr(f"vector[{i}]") for i in range(len(centres[0]))}
    assigned = points.withColumns(
        coordinates
        | {"now": _nearest_centre(centres), "was": _nearest_centre(previous_centres)}
    )
    aggregations = [
        F.count("*"),
        expr("count_if(now != was)"),
        *map(steady_mean, coordinates),
    ]
    rows = sorted(assigned.groupBy("now").agg(*aggregations).collect())
    return (
        [tuple(row[3:]) for row in rows],
        [row[1] for row in rows],
        sum(row[2] for row in rows),
    )


def _nearest_centre(centres: Centres) -> Column:
    """Return the 1-based index of the centre nearest to the row's vector."""
    indexed_distances = (
        f"struct({_squared_distance(c)} AS d, {n} AS n)"
        for n, c in enumerate(centres, 1)
    )
    return expr(f"array_min(array({', '.join(indexed_distances)})).n")


def _squared_distances(centres: Centres) -> Column:
    return expr(f"array({', '.join(map(_squared_distance, centres))})")


def _squared_distance(centre: tuple[float, ...]) -> str:
    diffs = (f"(get(vector, {i}) - {value!r}d)" for i, value in enumerate(centre))
    return split_codegen_methods(" + ".join(f"{diff} * {diff}" for diff in diffs))
