"""Strongly connected components (SCCs): maximal sets of mutually reachable nodes.

Ids are assigned to high-degree nodes first, with ties broken by hash. Each graph's lowest id is its
pivot, which usually lies in the giant component that holds most of the edges. A forward-backward
search, needing only two bits per node, finds the pivot's component and contracts it into the pivot.

In the remaining graph, label propagation finds the minimum id among each node's ancestors and among
its descendants. If the two labels are equal, they identify its component. Nodes that differ in
either label cannot share a component, so the edges between them are dropped, and the next pass
runs on the resulting subgraphs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from junctura.operators.skew import SkewedKeys, join_lookup
from junctura.sources.scratch import materialize, work_folder

# Trim rounds before each pass. Trimming removes source and sink nodes, which cannot be on a cycle.
_TRIM_ROUNDS = 2

# Maximum BFS depth, at one hop per step. Label propagation, which uses shortcuts, handles the rest.
_SEARCH_STEPS = 32

_LABELS = ("ancestor", "descendant")
_BIDIRECTIONAL_EDGES = (
    "stack(2, src, dst, true, dst, src, false) AS (id, receiver, forward)"
)
_SHORTCUTS = """stack(2, ancestor, id, descendant, true, descendant, id, ancestor, false)
    AS (id, near, far, forward)"""
_PROPAGATED_LABELS = (
    "receiver",
    "if(forward, ancestor, NULL)",
    "if(forward, NULL, descendant)",
    "false",
)


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return each node's ``component_id`` (the smallest node in its SCC) and ``component_size``."""
    with work_folder(edges.sparkSession, "strong-components") as work_dir:
        active_edges = materialize(
            edges.select("dataset", "src", "dst").distinct(), work_dir
        )
        nodes, skewed_keys = materialize(
            _assign_node_ids(active_edges), work_dir
        ), SkewedKeys.find(active_edges, "src", "dst")
        for endpoint in ("src", "dst"):
            node_ids = nodes.withColumnRenamed("node", endpoint)
            active_edges = skewed_keys.join(
                active_edges, node_ids, [endpoint, "dataset"]
            )
            active_edges = active_edges.withColumn(endpoint, col("id")).drop("id")
        active_edges = materialize(active_edges.filter("src != dst"), work_dir)
        reachability = _PivotReachability.find(nodes, active_edges, work_dir)
        active_edges = reachability.merge(active_edges, "src", "dst").filter(
            "src != dst"
        )
        active_edges = materialize(
            active_edges.select("src", "dst").distinct(), work_dir
        )
        resolved = nodes.selectExpr("id", "id AS root").limit(0)
        while not (active_edges := _trim_edges(active_edges, work_dir)).isEmpty():
            labels = _propagate_min_labels(active_edges, work_dir)
            resolved = resolved.union(
                labels.filter("ancestor = descendant").select("id", "ancestor")
            )
            unresolved = labels.filter("ancestor != descendant")
            skewed_keys = SkewedKeys.find(active_edges, "src", "dst")
            active_edges = skewed_keys.join(
                active_edges, unresolved.withColumnRenamed("id", "src"), "src"
            )
            active_edges = skewed_keys.join(
                active_edges, unresolved.toDF("dst", *_LABELS), ["dst", *_LABELS]
            )
            active_edges = materialize(active_edges.select("src", "dst"), work_dir)
        members = nodes.join(resolved, "id", "left").withColumn(
            "root", coalesce("root", "id")
        )
        members = materialize(reachability.merge(members, "root").drop("id"))
    components = members.groupBy("root").agg(
        expr("min(node) AS least"), expr("count(*) AS size")
    )
    labeled_nodes = join_lookup(
        members, materialize(components.filter("size > 1")), ["root"], "left"
    )
    component_exprs = (
        "coalesce(least, node) AS component_id",
        "coalesce(size, 1) AS component_size",
    )
    return labeled_nodes.selectExpr("dataset", "node", *component_exprs)


def _assign_node_ids(edges: DataFrame) -> DataFrame:
    return (
        edges.selectExpr("dataset", "posexplode(array(src, dst)) AS (incoming, node)")
        .groupBy("dataset", "node")
        .agg(
            expr("int(log2(1 + double(sum(incoming)) * sum(1 - incoming))) AS traffic")
        )
        .orderBy(desc("traffic"), xxhash64("dataset", "node"))
        .select("dataset", "node", monotonically_increasing_id().alias("id"))
    )


@dataclass(frozen=True)
class _PivotReachability:
    """Each graph's pivot node (``origins``) and the pivots' reachability bitmap (``marks``).

    Bit ``2 * id`` is set if the pivot reaches the node, and bit ``2 * id + 1`` if the node reaches
    the pivot.
    """

    origins: DataFrame
    marks: DataFrame

    @classmethod
    def find(
        cls, nodes: DataFrame, edges: DataFrame, work_dir: str
    ) -> _PivotReachability:
        pivots = materialize(
            nodes.groupBy("dataset").agg(F.min("id").alias("origin")), work_dir
        )
        seeds = pivots.selectExpr("explode(array(2 * origin, 2 * origin + 1)) AS mark")
        arcs_expr = (
            "stack(2, 2 * src, 2 * dst, 2 * dst + 1, 2 * src + 1) AS (mark, next)"
        )
        return cls(
            pivots, _find_reachable(seeds, edges.selectExpr(arcs_expr), work_dir)
        )

    def merge(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace node ids in ``columns`` with their graph's pivot if they belong to its SCC."""
        df = join_lookup(df, self.origins, ["dataset"], "left")
        for column in columns:
            df = df.withColumn("word", expr(f"shiftright(2 * {column}, 6)"))
            in_pivot_scc = f"shiftright(bits, int(2 * {column} % 64)) & 3 = 3"
            df = join_lookup(df, self.marks, ["word"], "left")
            df = df.withColumn(
                column, expr(f"if({in_pivot_scc}, origin, {column})")
            ).drop("bits")
        return df.drop("origin", "word")


def _find_reachable(seeds: DataFrame, arcs: DataFrame, work_dir: str) -> DataFrame:
    """Run a depth-limited BFS from ``seeds``; return the visited set, 64 ``bits`` per ``word``."""
    arcs = arcs.selectExpr(
        "shiftright(mark, 6) AS word", "tinyint(mark % 64) AS bit", "next"
    )
    bitmap_exprs = (
        "shiftright(mark, 6) AS word",
        "shiftleft(1L, int(mark % 64)) AS bits",
    )
    visited = (
        seeds.selectExpr(*bitmap_exprs)
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
    )
    visited = materialize(visited.withColumn("fresh", col("bits")), work_dir)
    with SkewedKeys.find(arcs, "word").repeated_join(arcs, "word") as join_arcs:
        for _ in range(_SEARCH_STEPS):
            frontier = visited.filter("fresh != 0").select("word", "fresh")
            if frontier.isEmpty():
                break
            successors = (
                join_arcs(frontier)
                .filter("getbit(fresh, bit) = 1")
                .selectExpr("next AS mark")
            )
            words = visited.selectExpr("word", "bits", "bits AS known")
            words = words.union(successors.selectExpr(*bitmap_exprs, "0L")).groupBy(
                "word"
            )
            new_bits = expr("bit_or(bits) ^ bit_or(known) AS fresh")
            visited = materialize(
                words.agg(bit_or("bits").alias("bits"), new_bits), work_dir
            )
    return visited.drop("fresh")


def _trim_edges(edges: DataFrame, work_dir: str) -> DataFrame:
    for _ in range(_TRIM_ROUNDS):
        skewed_keys = SkewedKeys.find(edges, "src", "dst")
        with_predecessor = skewed_keys.join(
            edges, edges.selectExpr("dst AS src").distinct(), "src", "semi"
        )
        trimmed = skewed_keys.join(
            with_predecessor, edges.selectExpr("src AS dst").distinct(), "dst", "semi"
        )
        edges = materialize(trimmed.select("src", "dst"), work_dir)
    return edges


def _propagate_min_labels(edges: DataFrame, work_dir: str) -> DataFrame:
    """Label each ``id`` with its minimum ``ancestor`` and ``descendant``, including itself.

    The current labels act as shortcut edges from a node's ancestor, through the node, to its
    descendant. With them, labels cross a chain of 10,000 nodes in about 20 iterations. The edges
    are shuffled once, and propagate a label only in the iteration after it changes.
    """
    arcs = edges.selectExpr(_BIDIRECTIONAL_EDGES)
    labels = (
        arcs.select("id")
        .distinct()
        .selectExpr("id", "id AS ancestor", "id AS descendant")
    )
    labels = materialize(labels, work_dir)
    changed = labels.selectExpr("*", "true AS new_ancestor", "true AS new_descendant")
    with SkewedKeys.find(edges, "src", "dst").repeated_join(arcs, "id") as join_arcs:
        while not changed.isEmpty():
            messages = join_arcs(changed).filter(
                "if(forward, new_ancestor, new_descendant)"
            )
            change_flags = (
                f"min({label}) < min(if(own, {label}, NULL)) AS new_{label}"
                for label in _LABELS
            )
            updated = materialize(
                labels.withColumn("own", lit(True))
                .union(messages.selectExpr(*_PROPAGATED_LABELS))
                .union(_propagate_via_shortcuts(labels).selectExpr(*_PROPAGATED_LABELS))
                .groupBy("id")
                .agg(
                    *(F.min(label).alias(label) for label in _LABELS),
                    *map(expr, change_flags),
                ),
                work_dir,
            )
            labels = updated.select("id", *_LABELS)
            changed = updated.filter("new_ancestor OR new_descendant")
    return labels


def _propagate_via_shortcuts(labels: DataFrame) -> DataFrame:
    """Send the labels of each node's ancestor to the node and its descendant, and vice versa."""
    shortcuts = labels.selectExpr(_SHORTCUTS)
    messages = SkewedKeys.find(labels, *_LABELS).join(shortcuts, labels, "id")
    # The node already has ``id`` as its label, so only send it a smaller one.
    receivers = (
        "if(if(forward, ancestor, descendant) < id, array(near, far), array(far))"
    )
    return messages.withColumn("receiver", explode(expr(receivers)))
