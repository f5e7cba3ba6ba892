"""Incrementally update in-degree distributions as edge files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from junctura.operators.edges.degrees import in_degrees
from junctura.operators.edges.parsing import parse_edges
from junctura.sources.outputs import BatchLog
from junctura.streaming.runner import (
    StreamSettings,
    start_stream,
    union_updates_and_arrivals,
)


class LiveDistribution:
    """Writes every graph's in-degree distribution after each batch of edge-list lines.

    The state holds each node's in-degree. When a node gains edges, the count for its old degree
    is decremented and the count for its new degree is incremented. These deltas are applied to
    the previous distribution, so a batch's cost scales with its edge count, not the graph's size.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        schema = "dataset string, degree bigint, node_count bigint"
        self.distributions = BatchLog(spark, output_dir, schema)

    def start(self, source: DataFrame, settings: StreamSettings) -> StreamingQuery:
        edges = parse_edges(source)
        combined = union_updates_and_arrivals(
            in_degrees(edges), edges.selectExpr("dataset", "dst AS node")
        )
        return start_stream(combined, self._write, settings, "update")

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        keys = (
            expr(f"coalesce(updated.{k}, arrived.{k}) AS {k}")
            for k in ("dataset", "node")
        )
        deltas = (
            batch.groupBy(*keys)
            .agg(
                expr("max(updated.in_degree) AS new"), expr("count(arrived) AS gained")
            )
            .selectExpr(
                "dataset",
                "stack(2, new, 1L, new - gained, -1L) AS (degree, node_count)",
            )
        )
        distribution = (
            deltas.union(self.distributions.last_batch(before=batch_id))
            .groupBy("dataset", "degree")
            .agg(expr("sum(node_count) AS node_count"))
            .filter("degree > 0 AND node_count > 0")
        )
        self.distributions.append(distribution, batch_id)

    def current(self) -> DataFrame:
        return self.distributions.last_batch()
