"""PageRank over multiple graphs at once.

In each iteration a node receives the flow from its incoming edges, plus a uniform share that
covers teleportation and the scores of its graph's dangling nodes. Computing that share inside
the loop would add a per-graph aggregation and a join to every iteration.

The flow is linear, so the two terms can be computed separately. Initialize every node to 1 and
let ``flow_k`` be its incoming flow after *k* damped steps. The score after *t* iterations is::

    share[t] * flow_0 + share[t-1] * flow_1 + ... + share[0] * flow_t

Each share can be derived from the earlier ones, because a graph's scores always sum to 1. An
iteration is therefore one join and one aggregation, and the shares are computed once at the end.

The join and aggregation operate on blocks of nodes, with flows stored as arrays: shuffling,
sorting and hashing a row per edge would cost far more than the arithmetic. The edges are
partitioned into their blocks only once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from junctura.operators.skew import SkewedKeys, join_lookup
from junctura.session import cached, choose_partition_count
from junctura.sources.scratch import materialize, work_folder

# Target size of the chunks a block's outgoing edges are split into. A task loads a whole chunk.
CHUNK_EDGES_SETTING = "spark.junctura.pagerank.pieceEdges"
DEFAULT_CHUNK_EDGES = 1 << 20

# The low bits of a node id are its slot within a block; the high bits are the block id.
_SLOT_BITS = 15
_SLOTS = 1 << _SLOT_BITS
_BLOCK_SLOT_EXPRS = (
    f"shiftright(id, {_SLOT_BITS}) AS block",
    f"smallint(id % {_SLOTS}) AS slot",
)

# Arrays are stored as binary, which Spark copies without per-element processing.
_CHUNK_SCHEMA = (
    "piece bigint, slots binary, weights binary, starts binary, targets binary"
)
_MESSAGE_SCHEMA = "block bigint, slots binary, flows binary"
_FLOW_SCHEMA = "block bigint, flows binary"


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each node's ``in_degree`` and PageRank ``score``. Duplicate edges add weight."""
    if iterations < 1:
        raise ValueError("PageRank needs at least one iteration")
    steps = range(1, iterations + 1)
    with work_folder(edges.sparkSession, "pagerank") as work_dir:
        edge_counts = materialize(
            edges.groupBy("dataset", "src", "dst").count(), work_dir
        )
        nodes = materialize(_assign_node_ids(edge_counts), work_dir)
        transitions = materialize(
            _build_transitions(edge_counts, nodes, damping), work_dir
        )
        nodes = materialize(
            _with_flows(
                nodes, _propagate_flows(nodes, transitions, steps, work_dir), steps
            )
        )
    shares = materialize(_uniform_shares(nodes, iterations))
    score_expr = " + ".join(
        f"newest_first[{k}] * flow_{k}" for k in range(iterations + 1)
    )
    nodes_with_shares = join_lookup(nodes, shares, ["dataset"])
    return nodes_with_shares.selectExpr(
        "dataset", "node", "in_degree", f"{score_expr} AS score"
    )


def _assign_node_ids(edge_counts: DataFrame) -> DataFrame:
    """Return nodes with their degrees and a numeric ``id`` that is cheaper to shuffle.

    The ids are stable only after the result is materialized.
    """
    endpoints = edge_counts.selectExpr(
        "dataset", "count", "posexplode(array(src, dst)) AS (incoming, node)"
    )
    nodes = endpoints.groupBy("dataset", "node").agg(
        expr("sum(count * incoming) AS in_degree"),
        expr("sum(count * (1 - incoming)) AS out_degree"),
    )
    return nodes.selectExpr("*", "monotonically_increasing_id() AS id", "1D AS flow_0")


def _build_transitions(
    edge_counts: DataFrame, nodes: DataFrame, damping: float
) -> DataFrame:
    """Compute the damped transition ``weight`` from each node ``id`` to each ``target``."""
    skewed_keys = SkewedKeys.find(edge_counts, "src", "dst")
    nodes = nodes.hint("shuffle_hash")
    sources = nodes.selectExpr("node AS src", "dataset", "id", "out_degree")
    targets = nodes.selectExpr("node AS dst", "dataset", "id AS target")
    indexed_edges = skewed_keys.join(
        skewed_keys.join(edge_counts, sources, ["src", "dataset"]),
        targets,
        ["dst", "dataset"],
    )
    weight = col("count") * damping / col("out_degree")
    return indexed_edges.select("id", "target", weight.alias("weight"))


def _propagate_flows(
    nodes: DataFrame, transitions: DataFrame, steps: range, work_dir: str
) -> DataFrame:
    """Compute the ``flows`` array for each ``block`` and ``step``, without trailing zeros."""
    spark = nodes.sparkSession
    num_partitions = choose_partition_count(transitions)
    blocks = materialize(_build_blocks(nodes), work_dir)
    chunks = (
        _build_edge_chunks(transitions, blocks)
        .repartition(num_partitions, "piece")
        .sortWithinPartitions("piece")
    )
    ones_expr = f"unhex(repeat('{np.float64(1).tobytes().hex()}', size))"
    source_blocks = blocks.withColumn("flows", expr(ones_expr))
    with cached(chunks) as cached_chunks:
        for step in steps:
            path = f"{work_dir}/flows/step={step}"
            _aggregate_messages(
                _send_messages(cached_chunks, source_blocks)
            ).write.parquet(path)
            source_blocks = join_lookup(
                spark.read.schema(_FLOW_SCHEMA).parquet(path), blocks, ["block"]
            )
    return spark.read.schema(f"{_FLOW_SCHEMA}, step int").parquet(f"{work_dir}/flows")


def _build_blocks(nodes: DataFrame) -> DataFrame:
    """Return each block's ``size``, chunk count (``pieces``) and first chunk id (``base``)."""
    edges_per_chunk = int(
        nodes.sparkSession.conf.get(CHUNK_EDGES_SETTING, str(DEFAULT_CHUNK_EDGES))
    )
    by_block = nodes.selectExpr(*_BLOCK_SLOT_EXPRS, "out_degree").groupBy("block")
    return by_block.agg(
        expr("max(slot) + 1 AS size"),
        expr(f"least(sum(out_degree) div {edges_per_chunk} + 1, {_SLOTS}) AS pieces"),
        expr(f"block * {_SLOTS} AS base"),
    )


def _build_edge_chunks(transitions: DataFrame, blocks: DataFrame) -> DataFrame:
    """Pack each chunk's edges into arrays of source ``slots`` and ``weights``, sorted by target."""

    def pack_chunk(edges: pa.Table) -> pa.Table:
        edges = edges.sort_by("target")
        targets, offsets = np.unique(edges["target"].to_numpy(), return_index=True)
        arrays = {
            "slots": edges["slot"].to_numpy(),
            "weights": edges["weight"].to_numpy(),
            "starts": offsets.astype(np.int32),
            "targets": targets,
        }
        packed = {name: [values.tobytes()] for name, values in arrays.items()}
        return pa.table({"piece": edges["piece"][:1], **packed})

    edges = join_lookup(
        transitions.selectExpr("*", *_BLOCK_SLOT_EXPRS), blocks, ["block"]
    ).selectExpr(
        "base + pmod(xxhash64(target), pieces) AS piece", "slot", "target", "weight"
    )
    return edges.groupBy("piece").applyInArrow(pack_chunk, _CHUNK_SCHEMA)


def _send_messages(chunks: DataFrame, source_blocks: DataFrame) -> DataFrame:
    """Emit one message per chunk and target ``block``, with the ``flows`` for its ``slots``."""
    schema = pa.schema(
        {"block": pa.int64(), "slots": pa.binary(), "flows": pa.binary()}
    )

    def build_messages(chunk: pa.Table, source_block: pa.Table) -> pa.Table:
        if not chunk.num_rows or not source_block.num_rows:
            return schema.empty_table()
        (edges,), source_flows = chunk.to_pylist(), np.frombuffer(
            source_block["flows"][0].as_py()
        )
        source_flows = np.pad(source_flows, (0, _SLOTS - len(source_flows)))
        contributions = source_flows[
            np.frombuffer(edges["slots"], np.int16)
        ] * np.frombuffer(edges["weights"])
        target_flows = np.add.reduceat(
            contributions, np.frombuffer(edges["starts"], np.int32)
        )
        targets = np.frombuffer(edges["targets"], np.int64)
        target_blocks, offsets = np.unique(targets >> _SLOT_BITS, return_index=True)
        payloads = (
            [part.tobytes() for part in np.split(values, offsets[1:])]
            for values in ((targets % _SLOTS).astype(np.int16), target_flows)
        )
        return pa.table([target_blocks, *payloads], schema=schema)

    replicated_flows = source_blocks.selectExpr(
        "explode(sequence(base, base + pieces - 1)) AS piece", "flows"
    )
    return (
        chunks.groupBy("piece")
        .cogroup(replicated_flows.groupBy("piece"))
        .applyInArrow(build_messages, _MESSAGE_SCHEMA)
    )


def _aggregate_messages(messages: DataFrame) -> DataFrame:
    """Sum the incoming messages of each ``block`` into its ``flows`` array."""

    def sum_messages(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_SLOTS)
        for batch in batches:
            slots, flows = (
                b"".join(batch[name].to_pylist()) for name in ("slots", "flows")
            )
            total += np.bincount(
                np.frombuffer(slots, np.int16), np.frombuffer(flows), _SLOTS
            )
        row = {"block": key[0].as_py(), "flows": np.trim_zeros(total, "b").tobytes()}
        yield pa.RecordBatch.from_pylist([row])

    return messages.groupBy("block").applyInArrow(sum_messages, _FLOW_SCHEMA)


def _with_flows(nodes: DataFrame, flow_history: DataFrame, steps: range) -> DataFrame:
    """Add ``flow_1``, ``flow_2``, etc. to each node from its block's ``flow_history``."""

    def unpack_flows(block_nodes: pa.Table, block_flows: pa.Table) -> pa.Table:
        flows_by_step = np.zeros((steps.stop, _SLOTS))
        slots = block_nodes["slot"].to_numpy()
        for row in block_flows.to_pylist():
            flows = np.frombuffer(row["flows"])
            flows_by_step[row["step"], : len(flows)] = flows
        for step in steps:
            block_nodes = block_nodes.append_column(
                f"flow_{step}", pa.array(flows_by_step[step, slots])
            )
        return block_nodes

    nodes_with_slots = nodes.selectExpr(
        *_BLOCK_SLOT_EXPRS, "dataset", "node", "in_degree", "flow_0"
    )
    schema = nodes_with_slots.selectExpr(
        "*", *(f"double(NULL) AS flow_{step}" for step in steps)
    ).schema
    by_block = nodes_with_slots.groupBy("block").cogroup(flow_history.groupBy("block"))
    return by_block.applyInArrow(unpack_flows, schema).drop("block", "slot")


def _uniform_shares(nodes: DataFrame, iterations: int) -> DataFrame:
    """Compute each graph's uniform share per iteration, as the array ``newest_first``.

    ``mass[k]`` is the sum of ``flow_k`` over the graph, so ``mass[0]`` is its node count.
    """
    mass_exprs = ", ".join(f"sum(flow_{k})" for k in range(iterations + 1))
    terms_expr = "transform(earlier, (share, k) -> share * mass[k + 1])"
    propagated_mass = f"aggregate({terms_expr}, 0D, (a, b) -> a + b)"
    shares_expr = f"""aggregate(
        mass,
        CAST(array() AS array<double>),
        (earlier, unused) -> array_prepend(earlier, (1 - {propagated_mass}) / mass[0]))"""
    graph_masses = nodes.groupBy("dataset").agg(expr(f"array({mass_exprs}) AS mass"))
    return graph_masses.selectExpr("dataset", f"{shares_expr} AS newest_first")
