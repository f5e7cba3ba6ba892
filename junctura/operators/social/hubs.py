"""Path aggregation through hubs: users with both high fan-in and high fan-out.

Enumerating paths through a user produces the cross product of incoming paths and outgoing links.
The row count per link is bounded unless both are large, so enumeration stops at hubs. Downstream
results are computed once per distinct hub set, in tiles that aggregate their pairs locally.
This avoids shuffling a row per path, and the results are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    explode,
    expr,
    lit,
    sequence,
    sort_array,
    struct,
)

from junctura.operators.skew import SkewedKeys, join_lookup
from junctura.session import shuffle_partitions, temporary_settings
from junctura.sources.scratch import materialize

# A user is a hub if both their incoming path and outgoing link counts exceed this threshold.
HUB_LINKS_SETTING = "spark.junctura.hubs.minLinks"
DEFAULT_HUB_LINKS = 100

PAIR_KEYS = ["user_id", "other_id"]


@dataclass(frozen=True)
class FollowGraph:
    """Materialized, distinct (``src_id``, ``dst_id``) pairs and the ``hub_id`` of any hubs."""

    pairs: DataFrame
    hubs: DataFrame | None
    hot: SkewedKeys

    @classmethod
    def of(cls, pairs: DataFrame, hot: SkewedKeys, max_hops: int = 2) -> FollowGraph:
        """Build the graph and detect hubs on paths of up to ``max_hops`` links."""
        pairs = materialize(pairs)
        threshold = int(
            pairs.sparkSession.conf.get(HUB_LINKS_SETTING, str(DEFAULT_HUB_LINKS))
        )
        out_degrees = pairs.groupBy("src_id").count()
        candidates = materialize(
            out_degrees.filter(f"count > {threshold}").drop("count")
        )
        if candidates.isEmpty():
            return cls(pairs, None, hot)
        fan_in = pairs.groupBy("dst_id").count().toDF("src_id", "paths")
        for _ in range(max_hops - 2):
            by_target = hot.join(pairs, fan_in, "src_id", "left").groupBy("dst_id")
            fan_in = by_target.agg(expr("sum(1 + coalesce(paths, 0))")).toDF(
                "src_id", "paths"
            )
        hubs = join_lookup(
            fan_in.filter(f"paths > {threshold}"), candidates, ["src_id"], "semi"
        )
        hubs = materialize(hubs.selectExpr("src_id AS hub_id"))
        return cls(pairs, None if hubs.isEmpty() else hubs, hot)

    def at_hubs(self, df: DataFrame, column: str) -> DataFrame:
        """Filter to rows where ``column`` is a hub, and rename that column to ``hub_id``."""
        return join_lookup(
            df.withColumnRenamed(column, "hub_id"), self.hubs, ["hub_id"], "semi"
        )

    def first_steps(self) -> DataFrame:
        return self.pairs.toDF(*PAIR_KEYS)

    def next_steps(self, paths: DataFrame) -> DataFrame:
        """Extend paths from ``user_id`` to ``other_id`` by one hop, unless they end at a hub."""
        next_links = self.pairs.toDF("other_id", "next_id")
        if self.hubs is not None:
            next_links = join_lookup(
                next_links, self.hubs.toDF("other_id"), ["other_id"], "anti"
            )
        extended = self.hot.fan_out(paths.select(*PAIR_KEYS), next_links, "other_id")
        return extended.filter("user_id != next_id").selectExpr(
            "user_id", "next_id AS other_id"
        )


@dataclass(frozen=True)
class HubSets:
    """Mappings from each ``user_id`` to its ``hub_set``, and from each set to its entry hubs.

    ``gates`` holds the entry hubs: a ``hub_id`` plus optional columns such as distance. Pairs of
    a hub set and a downstream user are partitioned into a ``side`` by ``side`` grid of tiles,
    with hub sets hashed to grid rows and downstream users to grid columns (``lane``).
    """

    users: DataFrame
    gates: DataFrame
    gate_columns: tuple[str, ...]
    side: int

    @classmethod
    def of(cls, entry_hubs: DataFrame) -> HubSets:
        """Group users with identical entry hubs, identifying each set by its minimum user ID."""
        columns = tuple(name for name in entry_hubs.columns if name != "user_id")
        sorted_hubs = sort_array(collect_list(struct(*columns))).alias("gates")
        user_hubs = materialize(entry_hubs.groupBy("user_id").agg(sorted_hubs))
        hub_sets = materialize(
            user_hubs.groupBy("gates").agg(expr("min(user_id) AS hub_set"))
        )
        users = materialize(join_lookup(user_hubs, hub_sets, ["gates"]).drop("gates"))
        grid_size = 2 * isqrt(shuffle_partitions(entry_hubs.sparkSession))
        return cls(
            users, hub_sets.selectExpr("hub_set", "inline(gates)"), columns, grid_size
        )

    def lane(self) -> Column:
        return expr(f"pmod(xxhash64(other_id), {self.side})")

    def summarize(
        self,
        downstream: DataFrame,
        agg_expr: str,
        summary_fn: Callable[[DataFrame], DataFrame],
        carried: Sequence[str] = (),
        asked: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``summary_fn`` to reachable (``hub_set``, ``other_id``) pairs and materialize.

        ``downstream`` maps entry hubs to ``other_id``. Each pair has its ``tile``, ``agg_expr``
        aggregated over its entry hubs, the ``carried`` passthrough columns, and a flag for whether
        it appears in ``asked``. Per-tile operations in ``summary_fn`` need no shuffle.
        """
        spark = downstream.sparkSession
        grid_size = self.side
        offset = expr(f"pmod(xxhash64(hub_set), {grid_size}) * {grid_size}")
        left = self.gates.withColumn(
            "tile", explode(sequence(offset, offset + grid_size - 1))
        )
        left = left.withColumn("asked_id", expr("bigint(NULL)"))
        if asked is not None:
            probes = asked.select("hub_set", "other_id").distinct()
            probes = probes.withColumn("tile", offset + self.lane())
            left = left.unionByName(
                probes.withColumnRenamed("other_id", "asked_id"), True
            )
        column_tiles = sequence(
            self.lane(), lit(grid_size * grid_size - 1), lit(grid_size)
        )
        right = downstream.withColumn("tile", explode(column_tiles))
        partitions = shuffle_partitions(spark)
        left = left.repartition(partitions, "tile")
        right = right.repartition(partitions, "tile")
        pairs = (
            left.join(right, ["tile", *self.gate_columns], "left")
            .withColumn("other_id", coalesce("other_id", "asked_id"))
            .groupBy("tile", "hub_set", "other_id", *carried)
            .agg(
                *map(
                    expr,
                    [
                        agg_expr,
                        "count(asked_id) > 0 AS asked",
                        "count(hub_id) AS gates",
                    ],
                )
            )
            .filter("other_id IS NOT NULL AND gates > 0")
        )
        # Preserve the tile partitioning; by default Spark would reshuffle on all join keys.
        with temporary_settings(
            spark, {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
        ):
            return materialize(summary_fn(pairs))
