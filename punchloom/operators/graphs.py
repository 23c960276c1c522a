"""Iterative graph algorithms: connected components and shortest paths.

In both, the iteration count is logarithmic in the length of the longest path. Each iteration is
materialized to shared storage, which truncates the lineage and limits recomputation after an
executor failure to one iteration.
"""

from pyspark.sql import DataFrame

from punchloom.functions.columns import named
from punchloom.operators.skew import join_summary
from punchloom.sources.workspace import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to ``root``, the minimum node in its component.

    ``input_edges`` has two columns of the same type. Roots get no row of their own. Implements the
    alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014),
    using aggregates and joins so that a high-degree node's neighbours are never collected.
    """
    oriented_edges = input_edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    edges = materialize(oriented_edges.filter("node != root").distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its smaller endpoint."""
    min_neighbours = edges.groupBy(*named(root="node")).agg(*named(lowest="min(root)"))
    joined = join_summary(edges, min_neighbours, ["root"], "left")
    return joined.selectExpr("node", "coalesce(lowest, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(*named(lowest="min(root)"))
    edge_cols = named(node="if(root = lowest, node, root)", root="lowest")
    return join_summary(edges, min_neighbours, ["node"]).select(edge_cols).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a root has no other edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (member, points)"
    )
    node_status = endpoints.groupBy("member").agg(
        *named(tangled="bool_or(points) AND count(*) > 1")
    )
    return node_status.filter("tangled").isEmpty()


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``distance`` from each ``source`` to every other reachable ``target``.

    ``edges`` has two columns, source and target, and may contain cycles. Each iteration doubles the
    distance covered by extending only the longest paths found so far.
    """
    edges = edges.toDF("source", "target").filter("source != target").distinct()
    paths = materialize(edges.selectExpr("*", "1 AS distance"))
    max_distance = 1
    while not (frontier := paths.filter(f"distance = {max_distance}")).isEmpty():
        extensions = paths.selectExpr(
            "source AS via", "target", f"distance + {max_distance} AS distance"
        )
        extended_paths = (
            frontier.selectExpr("source", "target AS via")
            .join(extensions, "via")
            .drop("via")
        )
        candidates = paths.unionByName(extended_paths.filter("source != target"))
        paths = materialize(
            candidates.groupBy("source", "target").agg(*named(distance="min(distance)"))
        )
        max_distance *= 2
    return paths
