"""Spark session setup and session utilities for operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even if doing so introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterations and micro-batches repeat the same stages, so reuse the compiled code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording the Python call site of every column costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MIN_PARTITION_BYTES = 1 << 20


def build_session(
    app_name: str = "junctura",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Start a session. Set cluster size, memory and shuffle partitions via ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings for queries planned or started inside the block."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def current_stream_id(spark: SparkSession) -> str:
    """Return the current streaming query ID, or an empty string outside a micro-batch.

    The ID is stable across restarts from the same checkpoint.
    """
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or ""


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate (close for a file scan, far too high after a join)."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def choose_partition_count(rows: DataFrame) -> int:
    """Choose a partition count by input size, capped at ``spark.sql.shuffle.partitions``.

    Intended for cached tables and streaming state, which adaptive execution cannot repartition.
    """
    target_partitions = estimated_bytes(rows) // MIN_PARTITION_BYTES + 2
    return min(target_partitions, shuffle_partitions(rows.sparkSession))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently; wait for all before raising the first error."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
