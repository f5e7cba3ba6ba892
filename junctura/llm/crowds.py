"""Exact fallback for oversized roots of the LSH forest, where neighbour search may miss links.

Overlapping oversized roots form a candidate group (the ``crowd`` column). Groups that are already
a single component are skipped. In the others, a document can gain a link only through shingles
shared with another component, which prunes nearly all documents that merely share a passage. The
rest are compared one block pair (tile) at a time, skipping pairs within the largest component.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, least, size

from junctura.llm.batches import encode_texts, map_batches
from junctura.llm.components import (
    connected_components,
    local_connected_components,
    with_component,
)
from junctura.llm.shingles import ShingleSimilarity
from junctura.operators.skew import join_lookup
from junctura.session import shuffle_partitions
from junctura.sources.scratch import materialize

# Block size limits, in shingles. Each document counts as at least _MIN_DOCUMENT_SHINGLES.
MIN_BLOCK_SHINGLES = 1 << 14
MAX_BLOCK_SHINGLES = 1 << 19
_MIN_DOCUMENT_SHINGLES = 1 << 9

_MATRIX_COLUMNS = 1 << 12


def find_remaining_links(
    oversized_roots: DataFrame,
    texts: DataFrame,
    components: DataFrame,
    resemblance: ShingleSimilarity,
    scratch_dir: str,
) -> DataFrame | None:
    """Return id pairs that complete ``components`` in ``oversized_roots``, or None if unneeded."""
    members = with_component(oversized_roots, "doc_id", components, "component")
    roots = members.groupBy("root").agg(
        expr("min(doc_id) AS anchor"),
        expr("min(component) < max(component) AS divided"),
    )
    split_roots = materialize(roots.filter("divided"), scratch_dir)
    if split_roots.isEmpty():
        return None
    anchor_edges = (
        join_lookup(oversized_roots, split_roots, ["root"])
        .select("doc_id", "anchor")
        .distinct()
    )
    groups = connected_components(
        materialize(anchor_edges, scratch_dir), scratch_dir
    ).toDF("doc_id", "crowd")
    shingle_sets = map_batches(
        join_lookup(texts, groups, ["doc_id"]),
        partial(_shingle_sets, resemblance),
        "crowd bigint, doc_id bigint, shingles array<bigint>",
    )
    shingle_sets = materialize(
        with_component(shingle_sets, "doc_id", components, "component"), scratch_dir
    )
    candidates = materialize(
        _filter_linkable_docs(shingle_sets, resemblance, scratch_dir), scratch_dir
    )
    if candidates.isEmpty():
        return None

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _find_links_in_tile(tile, resemblance)

    # Tiles are compute-heavy for their size, so partitions must not be coalesced by size.
    tile_key = ("crowd", "low", "high")
    num_partitions = shuffle_partitions(texts.sparkSession)
    tiles = (
        _assign_tiles(candidates, scratch_dir)
        .repartition(num_partitions, *tile_key)
        .groupBy(*tile_key)
    )
    return materialize(
        tiles.applyInArrow(compare_tile, "doc_id bigint, partner bigint"), scratch_dir
    )


def _shingle_sets(resemblance: ShingleSimilarity, batch: pa.RecordBatch) -> list:
    shingle_sets = [
        resemblance.shingles(text).view(np.int64)
        for text in encode_texts(batch["text"])
    ]
    return [batch["crowd"], batch["doc_id"], shingle_sets]


def _filter_linkable_docs(
    shingle_sets: DataFrame, resemblance: ShingleSimilarity, scratch_dir: str
) -> DataFrame:
    """Keep only ``shingles`` shared across components, and documents with enough to match."""
    exploded = shingle_sets.selectExpr(
        "*", "bigint(size(shingles)) AS size"
    ).selectExpr("crowd", "component", "doc_id", "size", "explode(shingles) AS shingle")
    shingle_stats = exploded.groupBy("crowd", "shingle").agg(
        expr("min(component) < max(component) AS wide")
    )
    shared_shingles = materialize(
        shingle_stats.filter("wide").drop("wide"), scratch_dir
    )
    return (
        join_lookup(exploded, shared_shingles, ["crowd", "shingle"], "semi")
        .groupBy("crowd", "component", "doc_id", "size")
        .agg(expr("collect_list(shingle) AS shingles"))
        .filter(resemblance.is_reached(size("shingles").cast("long"), col("size")))
    )


def _assign_tiles(candidates: DataFrame, scratch_dir: str) -> DataFrame:
    """Replicate each document to every block pair (``low``, ``high``) it is compared in.

    Blocks of the largest component are numbered last. Smaller blocks increase replication, so
    they are only as small as needed to give every partition a tile.
    """
    weight = expr(f"sum(greatest(size(shingles), {_MIN_DOCUMENT_SHINGLES})) AS weight")
    weights = candidates.groupBy("crowd", "component").agg(weight).groupBy("crowd")
    group_stats = weights.agg(
        expr("max_by(component, weight) AS largest"),
        expr("max(weight) AS in_largest"),
        expr("sum(weight) - max(weight) AS in_others"),
    )
    group_stats = materialize(group_stats.filter("in_others > 0"), scratch_dir)
    total_cost = group_stats.selectExpr(
        "nvl(sum(in_others * (in_others / 2 + in_largest)), 0)"
    ).first()[0]
    target_size = int((total_cost / shuffle_partitions(candidates.sparkSession)) ** 0.5)
    block_size = min(max(target_size, MIN_BLOCK_SHINGLES), MAX_BLOCK_SHINGLES)
    block_counts = group_stats.selectExpr(
        "crowd",
        "largest",
        f"ceil(in_others / {block_size}) AS other_blocks",
        f"ceil(in_largest / {block_size}) AS largest_blocks",
    )
    return (
        join_lookup(candidates, block_counts, ["crowd"])
        .selectExpr(
            *candidates.columns,
            """if(component = largest, other_blocks + pmod(xxhash64(doc_id), largest_blocks),
                  pmod(xxhash64(doc_id), other_blocks)) AS block""",
            """explode(sequence(0, other_blocks + if(component = largest, 0, largest_blocks) - 1))
               AS against""",
        )
        .withColumns(
            {"low": least("block", "against"), "high": greatest("block", "against")}
        )
    )


def _find_links_in_tile(tile: pa.Table, resemblance: ShingleSimilarity) -> pa.Table:
    """Return one row per component linked in this tile, regardless of how many pairs match."""
    left, right = (
        tile.filter(pc.equal(tile["block"], tile[side])) for side in ("low", "high")
    )
    intersection_sizes = _intersection_sizes(left["shingles"], right["shingles"])
    union_sizes = (
        np.add.outer(left["size"].to_numpy(), right["size"].to_numpy())
        - intersection_sizes
    )
    left_idx, right_idx = np.nonzero(
        resemblance.is_reached(intersection_sizes, union_sizes)
    )
    endpoints = (
        left["component"].to_numpy()[left_idx],
        right["component"].to_numpy()[right_idx],
    )
    return pa.table(
        list(local_connected_components(*endpoints)), names=["doc_id", "partner"]
    )


def _intersection_sizes(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices in column chunks."""
    sides = []
    for shingle_sets in (left, right):
        shingles, rows = (
            pc.list_flatten(shingle_sets).to_numpy(),
            pc.list_parent_indices(shingle_sets).to_numpy(),
        )
        order = np.argsort(shingles)
        sides.append((len(shingle_sets), shingles[order], rows[order]))
    common = np.intersect1d(*(shingles for _, shingles, _ in sides))
    sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common), _MATRIX_COLUMNS):
        left_matrix, right_matrix = (
            _incidence_matrix(*side, common[start : start + _MATRIX_COLUMNS])
            for side in sides
        )
        sizes += (left_matrix @ right_matrix.T).astype(np.int64)
    return sizes


def _incidence_matrix(
    num_sets: int, shingles: np.ndarray, rows: np.ndarray, vocab: np.ndarray
) -> np.ndarray:
    in_range = slice(
        shingles.searchsorted(vocab[0]), shingles.searchsorted(vocab[-1], "right")
    )
    columns = vocab.searchsorted(shingles[in_range])
    in_vocab = vocab[columns] == shingles[in_range]
    matrix = np.zeros((num_sets, len(vocab)), np.float32)
    matrix[rows[in_range][in_vocab], columns[in_vocab]] = 1
    return matrix
