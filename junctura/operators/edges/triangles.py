"""Triangle counts and local clustering coefficients."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_intersect, explode, expr

from junctura.operators.ordering import with_sort_position
from junctura.operators.skew import SkewedKeys
from junctura.sources.scratch import materialize


def clustering_coefficients(edges: DataFrame) -> DataFrame:
    """Compute ``neighbours``, ``triangles`` and the ``clustering`` coefficient per graph and node.

    Edge direction, duplicates and self-loops are ignored. Each edge is oriented towards its
    higher-degree endpoint, which bounds out-degree by sqrt(2e) and leaves hubs with almost no
    outgoing edges. Each triangle is then found exactly once, as a common out-neighbour of an
    edge's endpoints. Internally, a node's position in degree order serves as both its degree rank
    and a surrogate key for its graph and name.
    """
    endpoints = edges.selectExpr(
        "dataset", "least(src, dst) AS one", "greatest(src, dst) AS other"
    )
    undirected_edges = materialize(endpoints.distinct())
    nodes = with_sort_position(
        undirected_edges.selectExpr(
            "dataset", "one != other AS counts", "explode(array(one, other)) AS node"
        )
        .groupBy("dataset", "node")
        .agg(expr("count_if(counts) AS neighbours")),
        "neighbours",
    )
    triangle_counts = _count_triangles_per_node(
        materialize(_build_oriented_adjacency(undirected_edges, nodes))
    )
    return (
        nodes.join(triangle_counts, "position", "left")
        .selectExpr(
            "dataset", "node", "neighbours", "coalesce(triangles, 0) AS triangles"
        )
        .selectExpr(
            "*",
            "2D * triangles / greatest(neighbours * (neighbours - 1D), 1) clustering",
        )
    )


def _build_oriented_adjacency(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build an ascending list of higher-ranked neighbours (``above``) for each ``position``.

    Nodes with a single neighbour cannot be in a triangle and are excluded.
    """
    skewed_keys = SkewedKeys.find(edges, "one", "other")
    pairs = edges.filter("one != other")
    non_leaf_nodes = nodes.filter("neighbours > 1")
    for endpoint in ("one", "other"):
        positions = non_leaf_nodes.selectExpr(
            "dataset", f"node AS {endpoint}", f"position AS at_{endpoint}"
        )
        pairs = skewed_keys.join(pairs, positions, [endpoint, "dataset"])
    by_lower_endpoint = pairs.groupBy(expr("least(at_one, at_other) AS position"))
    return by_lower_endpoint.agg(
        expr("sort_array(collect_list(greatest(at_one, at_other))) AS above")
    )


def _count_triangles_per_node(adjacency: DataFrame) -> DataFrame:
    """Count ``triangles`` per ``position``, omitting nodes that have none.

    A triangle's highest vertex comes after its middle vertex in the lowest vertex's adjacency
    list. Each neighbour therefore needs only the suffix after itself, and the last is skipped.
    """
    candidates = adjacency.selectExpr(
        "*", "posexplode(slice(above, 1, size(above) - 1)) AS (place, middle)"
    ).selectExpr(
        "position AS lowest", "middle", "slice(above, place + 2, size(above)) AS rest"
    )
    middle_adjacency = adjacency.withColumnRenamed("position", "middle")
    return (
        SkewedKeys.find(candidates, "middle")
        .join(candidates, middle_adjacency, "middle")
        .withColumn("highest", explode(array_intersect("rest", "above")))
        .selectExpr("explode(array(lowest, middle, highest)) AS position")
        .groupBy("position")
        .agg(expr("count(*) AS triangles"))
    )
