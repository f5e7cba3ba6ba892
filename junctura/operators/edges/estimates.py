"""Low-cost graph statistics for profiling a graph before a full run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    lit,
    xxhash64,
)

from junctura.operators.skew import join_lookup
from junctura.sources.scratch import materialize

# 2^15 registers give a standard error of 0.6 percent.
SKETCH_BITS = 15

# Hash buckets per possible hub, chosen to keep a typical bucket well below the hub threshold.
BUCKETS_PER_HUB = 20


def estimate_graph_size(edges: DataFrame) -> DataFrame:
    """Estimate distinct targets, nodes and edges. Only HyperLogLog sketches are shuffled."""
    sketches = edges.groupBy("dataset").agg(
        count("*").alias("total_edges"),
        hll_sketch_agg(xxhash64("src"), SKETCH_BITS).alias("sources"),
        hll_sketch_agg(xxhash64("dst"), SKETCH_BITS).alias("targets"),
        hll_sketch_agg(xxhash64("src", "dst"), SKETCH_BITS).alias("pairs"),
    )
    return sketches.selectExpr(
        "dataset",
        "total_edges",
        "hll_sketch_estimate(targets) AS approx_targets",
        "hll_sketch_estimate(hll_union(sources, targets)) AS approx_nodes",
        "least(hll_sketch_estimate(pairs), total_edges) AS approx_distinct_edges",
    )


def degree_quantiles(
    distribution: DataFrame, per_mille: Sequence[int] = (500, 900, 990, 999)
) -> DataFrame:
    """Compute in-degree quantiles from the distribution, which is exact and as small as a sketch."""
    cumulative = distribution.selectExpr(
        "dataset",
        "degree",
        "sum(node_count) OVER (PARTITION BY dataset ORDER BY degree) AS nodes_so_far",
        "sum(node_count) OVER (PARTITION BY dataset) AS total_nodes",
    )
    return (
        cumulative.withColumn("per_mille", explode(lit(list(per_mille))))
        .filter("nodes_so_far * 1000 >= total_nodes * per_mille")
        .groupBy("dataset", "per_mille", "total_nodes")
        .agg(F.min("degree").alias("approx_degree"))
    )


def hub_nodes(edges: DataFrame, one_in: int = 100) -> DataFrame:
    """Return the nodes that are the target of at least ``1 / one_in`` of their graph's edges.

    The first pass counts edges per hash bucket of the target. A hub can only be in a bucket that
    itself meets the threshold, so the second pass counts only the nodes in those few buckets.
    Neither pass shuffles the bulk of the nodes, and the result is exact.
    """
    bucketed = edges.withColumn(
        "bucket", expr(f"pmod(hash(dst), {one_in * BUCKETS_PER_HUB})")
    )
    heavy_buckets = (
        bucketed.groupBy("dataset", "bucket")
        .agg(expr("count(*) AS edges"))
        .withColumn("total_edges", expr("sum(edges) OVER (PARTITION BY dataset)"))
        .filter(f"edges * {one_in:d} >= total_edges")
    )
    return (
        join_lookup(bucketed, materialize(heavy_buckets), ["dataset", "bucket"])
        .groupBy("dataset", col("dst").alias("node"), "total_edges")
        .agg(expr("count(*) AS approx_in_degree"))
        .filter(f"approx_in_degree * {one_in:d} >= total_edges")
    )
