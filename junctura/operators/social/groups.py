"""Connected components and community detection for undirected relationships.

Both use graph contraction: label the nodes, merge nodes that share a label, and repeat until
convergence. The graph shrinks geometrically, so even long chains need few iterations and later
iterations are cheap. Each algorithm supplies its own labelling strategy.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from junctura.operators.skew import NO_SKEWED_KEYS, SkewedKeys
from junctura.operators.social.graph import FRIENDS_WITH, SocialGraph, symmetric_closure
from junctura.sources.scratch import materialize, work_folder

# Takes symmetric edges (``node``, ``neighbour``, ``weight``), their hot keys and the iteration
# number. Returns a group ``label`` for every ``node`` that can still be merged.
LabelStrategy = Callable[[DataFrame, SkewedKeys, int], DataFrame]


def connected_components(graph: SocialGraph, rel_type: str = FRIENDS_WITH) -> DataFrame:
    """Return each user's connected component ID (its minimum user ID) and component size."""
    with work_folder(graph.users.sparkSession, "components") as work_dir:
        edges = materialize(_undirected_edges(graph, rel_type), work_dir)
        labels = _contract_graph(
            edges, _label_by_min_hash, work_dir, keep_inner_edges=False
        )
        return _assign_members(graph, labels).toDF(
            "user_id", "component_id", "component_size"
        )


def detect_communities(
    graph: SocialGraph, rel_type: str = FRIENDS_WITH, refinements: int = 2
) -> DataFrame:
    """Return each user's community ID (its minimum user ID) and community size.

    Groups merge while any two share more links than their degrees predict, i.e. while merging
    increases modularity (Newman, 2004). A giant component therefore stays split. Early merges
    use little information, so each refinement pass lets individual users switch community.
    """
    with work_folder(graph.users.sparkSession, "communities") as work_dir:
        edges = materialize(_undirected_edges(graph, rel_type), work_dir)
        total = edges.count()
        hot = SkewedKeys.find(edges, "node")
        strategy = partial(_label_by_closest_neighbour, total)
        labels = _contract_graph(edges, strategy, work_dir, keep_inner_edges=True)
        nodes = _relabel_nodes(
            _degrees(edges).selectExpr("*", "node AS label"), "label", labels
        )
        for _ in range(refinements):
            nodes = _move_to_best_community(
                edges, materialize(nodes, work_dir), hot, total
            )
        members = _assign_members(graph, nodes.select("node", "label"))
        return members.toDF("user_id", "community_id", "community_size")


def community_summary(
    graph: SocialGraph, members: DataFrame, rel_type: str = FRIENDS_WITH
) -> DataFrame:
    """Return internal/external link counts and modularity contribution per community with links."""
    edges = _undirected_edges(graph, rel_type)
    for endpoint, alias in (("node", "community_id"), ("neighbour", "other_id")):
        labels = members.selectExpr(
            f"user_id AS {endpoint}", f"community_id AS {alias}"
        )
        edges = graph.hot.join(edges, labels, endpoint)
    edge_counts = materialize(
        edges.groupBy("community_id").agg(
            expr("count_if(community_id = other_id) AS inside"),
            expr("count(*) AS ends"),
        )
    )
    return edge_counts.withColumn(
        "all_ends", edge_counts.agg(F.sum("ends")).scalar()
    ).selectExpr(
        "community_id",
        "inside div 2 AS inner_links",
        "ends - inside AS outer_links",
        "inside / all_ends - pow(ends / all_ends, 2) AS modularity",
    )


def _undirected_edges(graph: SocialGraph, rel_type: str) -> DataFrame:
    pairs = symmetric_closure(graph.of_type(rel_type).filter("src_id != dst_id"))
    return pairs.selectExpr("src_id AS node", "dst_id AS neighbour", "1L AS weight")


def _degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(expr("double(sum(weight)) AS degree"))


def _contract_graph(
    edges: DataFrame, strategy: LabelStrategy, work_dir: str, keep_inner_edges: bool
) -> DataFrame:
    """Contract until convergence and return the final ``label`` of each mergeable ``node``."""
    label_history = []
    for iteration in count():
        hot = SkewedKeys.find(edges, "node")
        labels = materialize(strategy(edges, hot, iteration), work_dir)
        if labels.isEmpty():
            break
        label_history.append(labels)
        merged = _relabel_nodes(
            _relabel_nodes(edges, "node", labels, hot), "neighbour", labels, hot
        )
        if not keep_inner_edges:
            merged = merged.filter("node != neighbour")
        weights = merged.groupBy("node", "neighbour").agg(expr("sum(weight) AS weight"))
        edges = materialize(weights, work_dir)
    # Resolve the final labels in reverse order, since later iterations have the smallest tables.
    for prev_labels in reversed(label_history):
        labels = _relabel_nodes(
            prev_labels, "label", labels, SkewedKeys.find(prev_labels, "label")
        )
    return labels


def _assign_members(graph: SocialGraph, labels: DataFrame) -> DataFrame:
    """Return each user with the minimum user ID and size of their group."""
    users = graph.users.selectExpr("user_id", "user_id AS label")
    members = materialize(_relabel_nodes(users, "label", labels))
    group_stats = members.groupBy("label").agg(
        expr("min(user_id) AS first"), expr("count(*) AS size")
    )
    joined = SkewedKeys.find(members, "label").join(members, group_stats, "label")
    return joined.select("user_id", "first", "size")


def _relabel_nodes(
    df: DataFrame, column: str, labels: DataFrame, hot: SkewedKeys = NO_SKEWED_KEYS
) -> DataFrame:
    """Replace node IDs in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    joined = hot.join(df, labels.toDF(column, "_label"), column, "left")
    return joined.withColumn(column, coalesce("_label", column)).select(*df.columns)


def _label_by_min_hash(edges: DataFrame, hot: SkewedKeys, number: int) -> DataFrame:
    """Label each node with the lowest-hash node ID within two hops, reseeding each iteration."""

    def select_min_hash_label(candidates: DataFrame) -> DataFrame:
        min_hash_label = expr(f"min_by(label, xxhash64({number}, label)) AS label")
        return candidates.groupBy("node").agg(min_hash_label)

    one_hop = select_min_hash_label(
        edges.selectExpr("node", "explode(array(node, neighbour)) AS label")
    )
    return select_min_hash_label(
        hot.join(edges, one_hop.toDF("neighbour", "label"), "neighbour")
    )


def _label_by_closest_neighbour(
    total: int, edges: DataFrame, hot: SkewedKeys, number: int
) -> DataFrame:
    """Pair mutual nearest neighbours; nodes that no other node selects join their nearest one.

    Similarity is the z-score of an edge's weight against the weight expected from its endpoint
    degrees. Tie-breaking is symmetric, so the highest-scoring edge always forms a pair.
    """
    degrees = _degrees(edges)
    candidates = hot.join(edges.filter("node != neighbour"), degrees, "node")
    candidates = hot.join(
        candidates, degrees.toDF("neighbour", "other_degree"), "neighbour"
    )
    edge_key = "least(node, neighbour), greatest(node, neighbour)"
    sort_key = f"((weight - expected) / sqrt(expected), xxhash64({number}, {edge_key}), {edge_key})"
    nearest = (
        candidates.withColumn("expected", expr(f"degree * other_degree / {total}"))
        .filter("weight > expected")
        .groupBy("node")
        .agg(expr(f"max_by(neighbour, {sort_key}) AS wish"))
    )
    nearest_chains = hot.join(nearest, nearest.toDF("wish", "answer"), "wish")
    nodes = (
        nearest_chains.selectExpr(
            "stack(2, node, wish, answer = node, false, wish, NULL, false, true)"
            " AS (node, wish, paired, wanted)"
        )
        .groupBy("node")
        .agg(*(expr(f"max({name}) AS {name}") for name in ("wish", "paired", "wanted")))
        .withColumn("own_label", expr("if(paired, least(node, wish), node)"))
    )
    joined = hot.join(
        nodes, nodes.selectExpr("node AS wish", "own_label AS wished_label"), "wish"
    )
    return joined.selectExpr("node", "if(wanted, own_label, wished_label) AS label")


def _move_to_best_community(
    edges: DataFrame, nodes: DataFrame, hot: SkewedKeys, total: int
) -> DataFrame:
    """Assign each node the current or neighbouring ``label`` with the highest modularity gain."""
    candidates = (
        hot.join(edges, nodes.selectExpr("node AS neighbour", "label"), "neighbour")
        .selectExpr("node", "label", "weight", "false AS own")
        .union(nodes.selectExpr("node", "label", "0L", "true"))
        .groupBy("node", "label")
        .agg(expr("sum(weight) AS links"), expr("max(own) AS own"))
    )
    volumes = nodes.groupBy("label").agg(expr("sum(degree) AS volume"))
    candidates = SkewedKeys.find(nodes, "label").join(candidates, volumes, "label")
    gain = f"links - degree * (volume - if(own, degree, 0)) / {total}"
    return (
        hot.join(candidates, nodes.select("node", "degree"), "node")
        .groupBy("node", "degree")
        .agg(expr(f"max_by(label, ({gain}, own, label)) AS label"))
    )
