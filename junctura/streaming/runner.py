"""Shared settings and helpers for streaming jobs."""

from __future__ import annotations

import signal
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from threading import Event, Lock
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from junctura.session import shuffle_partitions, temporary_settings

# State never expires, so store it on disk in RocksDB and checkpoint only the changelog.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_start_lock = Lock()


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint location, trigger and state partitioning for a streaming job.

    ``trigger`` holds the arguments to ``DataStreamWriter.trigger``; without it, micro-batches run
    back to back. ``state_partitions`` is fixed when the checkpoint is first used and defaults to
    the session's shuffle partition count.
    """

    checkpoint: str
    trigger: Mapping[str, object] | None = None
    state_partitions: int | None = None


class StreamJob(Protocol):
    def start(self, source: DataFrame, settings: StreamSettings) -> StreamingQuery:
        """Start the streaming query, resuming from the checkpoint if it has progress."""

    def current(self) -> DataFrame:
        """Return the job's result as of its last completed batch."""


def start_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    settings: StreamSettings,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query. ``write_batch`` must tolerate a retry of the last batch."""
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(write_batch)
    if settings.trigger:
        writer = writer.trigger(**settings.trigger)
    num_partitions = settings.state_partitions or shuffle_partitions(
        stream_df.sparkSession
    )
    query_conf = {
        **ROCKSDB_STATE_SETTINGS,
        "spark.sql.shuffle.partitions": str(num_partitions),
    }
    # A query copies the session config on startup, so the overrides can be reverted afterwards.
    with _start_lock, temporary_settings(stream_df.sparkSession, query_conf):
        return writer.option("checkpointLocation", settings.checkpoint).start()


def run_until_stopped(query: StreamingQuery) -> None:
    """Block until the query terminates or SIGINT or SIGTERM stops it. Call from the main thread.

    Overrides PySpark's signal handler, which calls into the JVM during the wait, breaking the
    Py4J connection and preventing a graceful shutdown of the run.
    """
    stop_requested = Event()
    stop_signals = (signal.SIGINT, signal.SIGTERM)
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_requested.set())
        for signum in stop_signals
    }
    try:
        while not query.awaitTermination(1) and not stop_requested.is_set():
            continue
    finally:
        query.stop()
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def union_updates_and_arrivals(updates: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Union an aggregation's updated rows with the input rows that caused the updates.

    This exposes each batch's new rows while the state remains a native aggregation, with map-side
    combining and no Python UDFs. Use ``split_updates_and_arrivals`` to separate them again.
    """
    return updates.selectExpr("struct(*) AS updated").unionByName(
        arrivals.selectExpr("struct(*) AS arrived"), allowMissingColumns=True
    )


def split_updates_and_arrivals(batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a batch into updates and arrivals. Cache it first to avoid updating state twice."""
    updates, arrivals = (
        batch_df.filter(f"{struct_col} IS NOT NULL").select(f"{struct_col}.*")
        for struct_col in ("updated", "arrived")
    )
    return updates, arrivals
