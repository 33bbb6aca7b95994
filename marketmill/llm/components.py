"""Scalable connected components using the alternating large-star/small-star algorithm."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.operators.joins import lookup_join
from marketmill.sources.scratch import materialize, materialize_with_cleanup


def component_roots(edges: DataFrame) -> DataFrame:
    """Return `id` and `root` for every non-root node, where `root` is the smallest id in its component.

    `edges` has two integer columns, in either order; self-loops and duplicates are allowed. Both steps preserve
    connectivity and never increase the edge count. Every component converges to a star in O(log^2 n) rounds.
    """
    return materialize_with_cleanup(lambda: _contract_to_stars(edges))


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    contracted = materialize(_orient_edges(edges).distinct())
    while not _is_star_forest(contracted):
        contracted = materialize(_small_star(_large_star(contracted)).distinct())
    return contracted


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = edges.toDF("a", "b")
    return endpoints.filter("a != b").selectExpr(
        "greatest(a, b) AS id", "least(a, b) AS root"
    )


def _with_min_neighbour(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `least`, the minimum of each `id` and its neighbours."""
    min_neighbours = edges.groupBy("id").agg(F.min("root").alias("least"))
    return lookup_join(df, min_neighbours, "id").withColumn(
        "least", F.coalesce("least", "id")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return _orient_edges(
        _with_min_neighbour(edges.toDF("larger", "id"), edges).select("larger", "least")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    return _with_min_neighbour(edges, edges).selectExpr(
        "if(root = least, id, root) AS id", "least AS root"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, id, 1, root, 0) AS (node, upward)")
    degrees = endpoints.groupBy("node").agg(
        F.max("upward").alias("upward"), F.count("*").alias("degree")
    )
    return degrees.filter("upward = 1 AND degree > 1").count() == 0
