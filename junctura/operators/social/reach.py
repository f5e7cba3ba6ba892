"""Outbound reach and inbound audience size for each user."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, hll_sketch_agg, lit

from junctura.operators.skew import join_lookup
from junctura.operators.social.graph import FOLLOWS, SocialGraph
from junctura.operators.social.hubs import PAIR_KEYS, FollowGraph, HubSets
from junctura.sources.scratch import materialize

REACH_COLUMNS = {1: "direct_users", 2: "two_hop_users", 3: "three_hop_users"}

# 2^10 HyperLogLog registers give a standard error of about 3%; small sets are counted exactly.
SKETCH_BITS = 10


def reach_by_distance(graph: SocialGraph, rel_type: str = FOLLOWS) -> DataFrame:
    """Return the exact number of other users at one, two and three hops from each user."""
    follows = FollowGraph.of(graph.pairs(rel_type), graph.hot, max_hops=3)
    paths = follows.first_steps().withColumn("hops", lit(1))
    for hops in (2, 3):
        extended = follows.next_steps(paths.filter(f"hops = {hops - 1}")).select(
            "*", lit(hops)
        )
        paths = paths.union(extended).groupBy(*PAIR_KEYS).agg(expr("min(hops) AS hops"))
    if follows.hubs is None:
        counts = paths.selectExpr("user_id", "hops", "1L AS users")
    else:
        counts = _with_reach_beyond_hubs(follows, materialize(paths))
    return (
        counts.union(graph.users.selectExpr("user_id", "0", "0L"))
        .groupBy("user_id")
        .agg(
            *(
                expr(f"sum(if(hops = {n}, users, 0)) AS {c}")
                for n, c in REACH_COLUMNS.items()
            )
        )
    )


def _with_reach_beyond_hubs(follows: FollowGraph, paths: DataFrame) -> DataFrame:
    """Return partial counts (``user_id``, ``hops``, ``users``) that sum to each user's reach.

    A user's entry hubs are those within two hops. Users with the same entry hubs share one
    downstream count, computed from those hubs' paths. That count is then corrected for each of
    the user's enumerated paths that reaches a new user or gives a shorter distance.
    """
    short_paths = paths.filter("hops <= 2")
    hub_sets = HubSets.of(
        follows.at_hubs(short_paths, "other_id").withColumnRenamed("hops", "to_hub")
    )
    hub_paths = follows.at_hubs(short_paths, "user_id")
    hub_links = follows.at_hubs(
        hub_paths.filter("hops = 1").toDF("first", "next", "hops"), "next"
    )
    one_hop_hubs = hub_sets.gates.filter("to_hub = 1").selectExpr(
        "hub_set", "hub_id AS first"
    )
    two_hop_hubs = follows.hot.fan_out(one_hop_hubs, hub_links, "first").selectExpr(
        "hub_set", "hub_id", "2"
    )
    self_pairs = hub_sets.users.selectExpr("user_id", "user_id", "0", "hub_set")
    known_paths = follows.hot.join(paths, hub_sets.users, "user_id", "left").union(
        self_pairs
    )
    shared_reach = replace(
        hub_sets, gates=hub_sets.gates.union(two_hop_hubs).distinct()
    ).summarize(
        hub_paths.selectExpr("*", "explode(sequence(1, 3 - hops)) AS to_hub"),
        "min(to_hub + hops) AS shared_hops",
        lambda pairs: pairs.groupBy(
            "hub_set", expr("if(asked, other_id, NULL) AS other_id"), "shared_hops"
        ).count(),
        asked=known_paths.dropna(),
    )
    corrections = (
        follows.hot.join(
            known_paths, shared_reach.dropna(), ["other_id", "hub_set"], "left"
        )
        .filter("shared_hops IS NULL OR hops < shared_hops")
        .selectExpr("user_id", "stack(2, hops, 1L, shared_hops, -1L) AS (hops, users)")
    )
    set_counts = shared_reach.groupBy("hub_set", "shared_hops").agg(
        expr("sum(count) AS users")
    )
    base_counts = join_lookup(hub_sets.users, materialize(set_counts), ["hub_set"])
    return corrections.union(base_counts.select("user_id", "shared_hops", "users"))


def estimate_audience(
    graph: SocialGraph, rel_type: str = FOLLOWS, max_hops: int = 3
) -> DataFrame:
    """Return each user's exact ``followers`` count and an estimate of how many users reach them.

    As in HyperANF (Boldi, Rosa and Vigna, 2011), each user has a fixed-size HyperLogLog sketch of
    their audience, merged with their followers' sketches once per hop. No paths are enumerated.
    """
    self_loops = graph.users.selectExpr("user_id AS src_id", "user_id AS dst_id")
    pairs = materialize(graph.pairs(rel_type).union(self_loops))
    follower_count = expr("count(*) - 1 AS followers")
    sketch = hll_sketch_agg("src_id", SKETCH_BITS).alias("sketch")
    audience = pairs.groupBy("dst_id").agg(follower_count, sketch)
    for _ in range(max_hops - 1):
        source_sketches = audience.selectExpr("dst_id AS src_id", "sketch")
        by_target = graph.hot.join(pairs, source_sketches, "src_id").groupBy("dst_id")
        audience = by_target.agg(
            follower_count, expr("hll_union_agg(sketch) AS sketch")
        )
    return audience.selectExpr(
        "dst_id AS user_id",
        "followers",
        "greatest(hll_sketch_estimate(sketch) - 1, followers) AS approx_audience",
    )
