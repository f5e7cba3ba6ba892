"""Path queries from a given set of start users.

A *trail* never repeats a link but may revisit a user, matching variable-length patterns in
graph query languages. Two- and three-hop trails can therefore end at a direct connection or
at the start user.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from junctura.operators.skew import SkewedKeys
from junctura.operators.social.graph import ENDPOINT_COLUMNS, FOLLOWS, SocialGraph
from junctura.sources.scratch import materialize, scratch_path, work_folder

# Trails up to this length are counted in closed form rather than enumerated.
COUNTED_HOPS = 3

# Number of breadth-first search hops combined into one query plan between checkpoints.
HOPS_PER_CHECKPOINT = 5

_KEYS = ["start_id", "user_id"]


def walk_counts(
    graph: SocialGraph, starts: DataFrame, rel_type: str, hops: int
) -> list[DataFrame]:
    """Count ``walks`` from each ``start_id`` to each ``user_id``, per length up to ``hops``.

    Each hop reads a materialized table so that Spark knows its size. While that table is small,
    it is broadcast and the links are scanned without a shuffle. Counts are decimals because
    parallel links multiply them, which could overflow a bigint.
    """
    links = graph.raw_links.filter(col("rel_type") == rel_type)
    walks = starts.selectExpr(
        "start_id", "start_id AS user_id", "1::decimal(38,0) AS walks"
    )
    walks_by_length = []
    for hop in range(1, hops + 1):
        extended = (
            graph.hot.join(
                links, walks.withColumnRenamed("user_id", "src_id"), "src_id"
            )
            .groupBy("start_id", expr("dst_id AS user_id"))
            .agg(expr("sum(walks) AS walks"))
        )
        walks = graph.only_users(extended, ["user_id"])
        if hop < hops:
            walks = materialize(walks)
        walks_by_length.append(walks)
    return walks_by_length


def trail_counts(
    graph: SocialGraph, starts: DataFrame, rel_type: str = FOLLOWS
) -> DataFrame:
    """Count one-, two- and three-hop trails from each ``start_id`` to each ``user_id``.

    Trail counts are walk counts minus the walks that repeat a link. At these lengths, a repeat
    requires a self-loop or an A -> B -> A -> B pattern. All such walks end at a direct
    connection, so their count can be derived from the links between the two endpoints.
    Counts that overflow 64 bits are null.
    """
    one_hop, two_hop, three_hop = walk_counts(graph, starts, rel_type, COUNTED_HOPS)
    links = graph.raw_links.filter(col("rel_type") == rel_type)
    loops = links.filter("src_id = dst_id").groupBy("src_id").count()
    incoming = links.selectExpr("rel_id", "dst_id AS start_id", "src_id AS user_id")
    reverse_links = graph.hot.join(incoming, starts, "start_id")
    reverse_counts = reverse_links.groupBy(*_KEYS).agg(expr("count(*) AS back"))
    direct = one_hop.join(reverse_counts, _KEYS, "left").join(
        loops.toDF("user_id", "end_loops"), "user_id", "left"
    )
    direct = graph.hot.join(
        direct, loops.toDF("start_id", "start_loops"), "start_id", "left"
    )
    repeat_factor = "zeroifnull(start_loops) + zeroifnull(end_loops) + zeroifnull(back)"
    corrections = direct.selectExpr(
        *_KEYS,
        "walks AS paths_1",
        "if(start_id = user_id, -walks, 0) AS paths_2",
        f"walks * (if(start_id = user_id, 2, 0) - ({repeat_factor})) AS paths_3",
    )
    return (
        corrections.union(two_hop.selectExpr(*_KEYS, "0", "walks", "0"))
        .union(three_hop.selectExpr(*_KEYS, "0", "0", "walks"))
        .groupBy(*_KEYS)
        .agg(
            *(
                expr(f"try_cast(sum(paths_{n}) AS bigint) AS paths_{n}")
                for n in (1, 2, 3)
            )
        )
    )


def trail_ends(
    graph: SocialGraph,
    starts: DataFrame,
    rel_type: str = FOLLOWS,
    min_hops: int = 2,
    max_hops: int = 3,
) -> DataFrame:
    """Return (``start_id``, ``user_id``) pairs connected by a trail within the hop range."""
    if not 1 <= min_hops <= max_hops:
        raise ValueError(f"not a range of path lengths: {min_hops} to {max_hops}")
    if max_hops <= COUNTED_HOPS:
        in_range = " OR ".join(
            f"NOT paths_{n} <=> 0" for n in range(min_hops, max_hops + 1)
        )
        return (
            trail_counts(graph, starts, rel_type)
            .filter(in_range)
            .select("start_id", "user_id")
        )
    return _long_trail_ends(graph, starts, rel_type, min_hops, max_hops)


def _long_trail_ends(
    graph: SocialGraph, starts: DataFrame, rel_type: str, min_hops: int, max_hops: int
) -> DataFrame:
    """Extend trails hop by hop, tracking only their first ``min_hops - 1`` links.

    If the rest of a walk repeats a link, removing the cycle leaves a long enough trail with the
    same endpoint. Leaving later links untracked lets converging walks be deduplicated.
    """
    with work_folder(starts.sparkSession, "trails") as work_dir:
        links = materialize(
            graph.of_type(rel_type).select("rel_id", *ENDPOINT_COLUMNS), work_dir
        )
        trails = starts.selectExpr(
            "start_id", "start_id AS src_id", "CAST(array() AS array<bigint>) AS used"
        )
        endpoints = []
        for hop in range(1, max_hops + 1):
            used_expr = (
                "sort_array(array_append(used, rel_id))" if hop < min_hops else "used"
            )
            extended = (
                graph.hot.join(links, trails, "src_id")
                .filter("NOT array_contains(used, rel_id)")
                .selectExpr("start_id", "dst_id AS src_id", f"{used_expr} AS used")
            )
            trails = materialize(extended.distinct(), work_dir)
            if hop >= min_hops:
                endpoints.append(trails.selectExpr("start_id", "src_id AS user_id"))
        return materialize(reduce(DataFrame.union, endpoints).distinct())


def bounded_hop_distances(
    graph: SocialGraph, starts: DataFrame, rel_type: str = FOLLOWS, max_hops: int = 3
) -> DataFrame:
    """Return minimum ``hops`` from each ``start_id`` to itself and users within ``max_hops``."""
    endpoints = [starts.selectExpr("start_id", "start_id AS user_id")]
    endpoints += walk_counts(graph, starts, rel_type, max_hops)
    lengths = (
        walks.selectExpr(*_KEYS, f"{hops} AS hops")
        for hops, walks in enumerate(endpoints)
    )
    return (
        reduce(DataFrame.union, lengths).groupBy(*_KEYS).agg(expr("min(hops) AS hops"))
    )


def indirect_connections(
    graph: SocialGraph, starts: DataFrame, rel_type: str = FOLLOWS, max_hops: int = 3
) -> DataFrame:
    """Return users whose shortest path from a start user has between two and ``max_hops`` links."""
    distances = bounded_hop_distances(graph, starts, rel_type, max_hops).filter(
        "hops >= 2"
    )
    return graph.with_names(distances).select(
        "start_id", "user_id", "user_name", "hops"
    )


def hop_distances(
    graph: SocialGraph, starts: DataFrame, rel_type: str = FOLLOWS
) -> DataFrame:
    """Return minimum ``hops`` from each ``start_id`` to itself and every reachable user.

    Uses breadth-first search. Each iteration expands the frontier by several hops and appends
    the newly visited users to a checkpoint table.
    """
    spark = starts.sparkSession
    checkpoint_path = scratch_path(spark, "hops")
    visited = frontier = initial = starts.selectExpr(
        "start_id", "start_id AS user_id", "0 AS hops"
    )
    # Zero-length self-loops keep reached users in the frontier, so each hop reads it only once.
    self_loops = graph.users.selectExpr("user_id", "user_id", "0")
    links = graph.of_type(rel_type).selectExpr(
        "src_id AS user_id", "dst_id", "1 AS length"
    )
    with work_folder(spark, "search") as work_dir:
        edges = materialize(links.distinct().union(self_loops), work_dir)
        with SkewedKeys.find(edges, "user_id").repeated_join(
            edges, "user_id"
        ) as join_edges:
            for depth in count(HOPS_PER_CHECKPOINT, HOPS_PER_CHECKPOINT):
                for _ in range(HOPS_PER_CHECKPOINT):
                    frontier = (
                        join_edges(frontier)
                        .groupBy("start_id", expr("dst_id AS user_id"))
                        .agg(expr("min(hops + length) AS hops"))
                    )
                newly_visited = frontier.join(visited, _KEYS, "left_anti")
                newly_visited.write.parquet(f"{checkpoint_path}/depth={depth}")
                checkpoint = spark.read.schema(initial.schema).parquet(checkpoint_path)
                visited = initial.union(checkpoint.drop("depth"))
                frontier = checkpoint.filter(
                    f"depth = {depth} AND hops = {depth}"
                ).drop("depth")
                if frontier.isEmpty():
                    return visited
