"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    when,
    xxhash64,
)

from fadeline.llm.joins import broadcast_if_small
from fadeline.workspace import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its component ``label`` for edges (``a``, ``b``).

    Self-loops are ignored, and the label is one of the component's nodes. Each iteration contracts
    every node into its lowest-hash neighbour, which shrinks the graph by a constant factor
    regardless of topology. Labels are then propagated back one level at a time, which avoids the
    skew of a whole component sharing one join key.
    """
    levels = []
    edges = _to_undirected(edges)
    labels = edges.select(col("a").alias("node"), col("b").alias("label")).limit(0)
    while not edges.isEmpty():
        parents = materialise(_min_neighbour_labels(edges, seed=len(levels)))
        levels.append(parents)
        parent_lookup = broadcast_if_small(parents)
        edges = _to_undirected(
            _relabel(_relabel(edges, "a", parent_lookup), "b", parent_lookup)
        )
    if levels:
        labels = levels.pop()
    for parents in reversed(levels):
        labels = materialise(_relabel(parents, "label", broadcast_if_small(labels)))
    return labels


def _to_undirected(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialise(canonical_edges.distinct())


def _min_neighbour_labels(edges: DataFrame, seed: int) -> DataFrame:
    a_has_lower_hash = xxhash64(lit(seed), "a") < xxhash64(lit(seed), "b")
    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        when(a_has_lower_hash, col("a")).otherwise(col("b")).alias("offer"),
    )
    min_hash_node = min_by("offer", xxhash64(lit(seed), "offer"))
    return candidates.groupBy("node").agg(min_hash_node.alias("label"))


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined_df = df.join(labels.toDF(column, "new"), column, "left")
    return joined_df.withColumn(column, coalesce("new", column)).select(*df.columns)
