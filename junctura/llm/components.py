"""Connected components of a document graph.

Each task contracts a bounded partition of the edges to stars. Overlapping stars form a smaller
graph, which is contracted recursively. Edges between duplicates are highly redundant, so few
levels are needed, and a chain shrinks by a constant factor at each level.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from junctura.operators.skew import join_lookup
from junctura.sources.scratch import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame,
    scratch_dir: str,
    edges_per_task: int = EDGES_PER_TASK,
    level: int = 0,
) -> DataFrame:
    """Label each ``doc_id`` in an edge list with its ``component``, the smallest reachable id.

    ``edges`` is read twice. The result is materialized in ``scratch_dir``.
    """
    num_tasks = max(ceil(edges.count() / edges_per_task), 1)
    stars = edges.repartition(num_tasks).mapInArrow(
        _contract_to_stars, "doc_id bigint, component bigint"
    )
    stars = materialize(stars, scratch_dir)
    if num_tasks == 1:
        return stars
    min_hash_star = expr(f"min_by(component, xxhash64(component, {level:d})) AS star")
    assignments = materialize(stars.groupBy("doc_id").agg(min_hash_star), scratch_dir)
    labels = materialize(
        assignments.groupBy("star").agg(expr("min(doc_id) AS component")), scratch_dir
    )
    groups = materialize(
        join_lookup(assignments, labels, ["star"]).drop("star"), scratch_dir
    )
    cross_edges = with_component(
        stars.toDF("member", "centre"), "member", groups, "member"
    )
    cross_edges = with_component(cross_edges, "centre", groups, "centre").filter(
        "member != centre"
    )
    cross_edges = materialize(cross_edges.distinct(), scratch_dir)
    merged = connected_components(cross_edges, scratch_dir, edges_per_task, level + 1)
    return materialize(
        with_component(groups, "component", merged, "component"), scratch_dir
    )


def with_component(
    df: DataFrame, id_column: str, components: DataFrame, output_column: str
) -> DataFrame:
    """Set ``output_column`` to the component of ``id_column``. Isolated ids map to themselves."""
    lookup = components.selectExpr("doc_id AS _id", "component AS _component")
    joined = join_lookup(df.withColumn("_id", col(id_column)), lookup, ["_id"], "left")
    return joined.withColumn(output_column, coalesce("_component", "_id")).drop(
        "_id", "_component"
    )


def local_connected_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory edge list and the smallest node reachable from each."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    parent, (left, right) = np.arange(len(nodes)), np.split(endpoints, 2)
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
    return nodes, nodes[parent]


def _contract_to_stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if buffered := list(batches):
        endpoints = (
            column.to_numpy() for column in pa.Table.from_batches(buffered).columns
        )
        yield pa.record_batch(
            list(local_connected_components(*endpoints)), names=["doc_id", "component"]
        )
