"""Node degrees and degree distributions for multiple graphs at once.

Every step is a count or a sum with map-side partial aggregation, so even a node with a third of
all edges shuffles only one row per task. A distribution stays small regardless of graph size,
because a graph with *e* edges has fewer than sqrt(2e) distinct degrees.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, count_if, desc, expr, row_number

from junctura.functions.numbers import ratio_or_zero
from junctura.operators.edges.parsing import (
    LAX_EDGE,
    edge_target,
    is_comment,
    parse_edges,
)
from junctura.operators.ordering import top_per_group


def in_degrees(edges: DataFrame) -> DataFrame:
    """Return the ``in_degree`` of every ``node`` that is the target of an edge."""
    by_target = edges.groupBy("dataset", col("dst").alias("node"))
    return by_target.agg(count("*").alias("in_degree"))


def degree_distribution(nodes: DataFrame, graph_col: str = "dataset") -> DataFrame:
    """Return each graph's in-degree distribution as ``degree`` and ``node_count``."""
    by_degree = nodes.groupBy(graph_col, col("in_degree").alias("degree"))
    return by_degree.agg(count("*").alias("node_count"))


def aggregate_lines_by_node(lines: DataFrame) -> DataFrame:
    """Compute ``in_degree`` and ``input_bytes`` per node in a single pass over the text.

    Non-edge lines are grouped under an empty node name with in-degree 0, so a graph without edges
    still appears in the output.
    """
    node_stats = lines.groupBy("dataset", edge_target("line_text").alias("node")).agg(
        expr("count(*) AS lines"),
        expr("sum(octet_length(line_text) + 1) AS input_bytes"),
    )
    return node_stats.selectExpr(
        "dataset", "node", "if(node = '', 0, lines) AS in_degree", "input_bytes"
    )


def aggregate_by_degree(node_stats: DataFrame) -> DataFrame:
    """Roll up ``aggregate_lines_by_node`` by degree, with ``input_bytes``. Degree 0 counts no nodes."""
    return node_stats.groupBy("dataset", expr("in_degree AS degree")).agg(
        expr("count_if(in_degree > 0) AS node_count"),
        expr("sum(input_bytes) AS input_bytes"),
    )


def graph_totals(degree_stats: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per graph with its size, degree summary statistics and ``extra_aggs``."""
    total_edges = expr("sum(degree * node_count)")
    return degree_stats.groupBy("dataset").agg(
        expr("sum(input_bytes) AS input_bytes"),
        expr("sum(node_count) AS total_nodes"),
        total_edges.alias("total_edges"),
        ratio_or_zero(total_edges, F.sum("node_count")).alias("avg_degree"),
        expr("max(degree) AS max_degree"),
        expr("count_if(degree > 0) AS entries"),
        *extra_aggs,
    )


def top_nodes(nodes: DataFrame, limit: int = 5) -> DataFrame:
    """Return each graph's top nodes by in-degree. Ties go to the lexicographically smaller id."""
    ranked = top_per_group(nodes, ["dataset"], [desc("in_degree"), "node"], limit)
    return ranked.selectExpr("dataset", "place", "* EXCEPT (dataset, place)")


def highlights(
    distribution: DataFrame,
    n_lowest: int = 10,
    n_most_common: int = 5,
    n_highest: int = 3,
) -> DataFrame:
    """Return three ranked lists per graph: its lowest, most common and highest degrees."""
    rankings = {
        "lowest": (n_lowest, [asc("degree")]),
        "most_common": (n_most_common, [desc("node_count"), asc("degree")]),
        "highest": (n_highest, [desc("degree")]),
    }
    window = Window.partitionBy("dataset")
    rank_cols = {
        name: row_number().over(window.orderBy(*order))
        for name, (_, order) in rankings.items()
    }
    rank_filter = " OR ".join(
        f"(list_name = '{name}' AND place <= {limit:d})"
        for name, (limit, _) in rankings.items()
    )
    return (
        distribution.withColumns(rank_cols)
        .unpivot(
            ["dataset", "degree", "node_count"], list(rankings), "list_name", "place"
        )
        .filter(rank_filter)
        .select("dataset", "list_name", "place", "degree", "node_count")
    )


def in_out_distribution(edges: DataFrame) -> DataFrame:
    """Count nodes per (in-degree, out-degree) pair, including pure sources and sinks."""
    endpoints = edges.selectExpr(
        "dataset", "posexplode(array(src, dst)) AS (incoming, node)"
    )
    nodes = endpoints.groupBy("dataset", "node").agg(
        expr("sum(incoming) AS in_degree"), expr("sum(1 - incoming) AS out_degree")
    )
    return nodes.groupBy("dataset", "in_degree", "out_degree").agg(
        expr("count(*) AS node_count")
    )


def distributions_by_comment_rule(lines: DataFrame) -> DataFrame:
    """Compute each graph's degree distribution for both ``rule`` values in a single pass.

    The ``strict`` rule skips indented comments; the ``lax`` rule misparses them as edges.
    """
    nodes = (
        parse_edges(lines, LAX_EDGE)
        .groupBy("dataset", "dst")
        .agg(
            count_if(~is_comment(col("line_text"))).alias("strict"),
            count("*").alias("lax"),
        )
    )
    degrees = nodes.unpivot("dataset", ["strict", "lax"], "rule", "degree").filter(
        "degree > 0"
    )
    return degrees.groupBy("rule", "dataset", "degree").agg(
        expr("count(*) AS node_count")
    )


def merge_in_degrees(stored_degrees: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Merge new edges into stored in-degrees, recording ``previous_degree`` and ``merge_action``."""
    existing = stored_degrees.selectExpr(
        "dataset", "node", "in_degree AS previous", "0 AS added"
    )
    increments = new_edges.selectExpr(
        "dataset", "dst AS node", "0L AS previous", "1 AS added"
    )
    merged = (
        existing.unionByName(increments)
        .groupBy("dataset", "node")
        .agg(expr("sum(previous) AS previous_degree"), expr("sum(added) AS added"))
    )
    return merged.selectExpr(
        "dataset",
        "node",
        "previous_degree",
        "previous_degree + added AS in_degree",
        """CASE WHEN previous_degree = 0 THEN 'inserted'
                WHEN added > 0 THEN 'updated'
                ELSE 'unchanged' END AS merge_action""",
    )
