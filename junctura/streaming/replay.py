"""Backfill a streaming job by replaying a stored table in order."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from junctura.operators.ordering import range_bounds, range_slice
from junctura.session import choose_partition_count
from junctura.sources import files
from junctura.sources.outputs import list_folder_numbers
from junctura.sources.scratch import scratch_path
from junctura.streaming.runner import StreamJob, StreamSettings

BATCHES = 3
MAX_BATCH_ROWS = 100_000_000


class Replay:
    """Replay a table as a stream, range-partitioned by the integer SQL expression ``order_expr``.

    Uses at least ``min_batches`` ranges, or more if needed to limit each to about
    ``max_batch_rows``. Each range is a directory of files. Moving it into the source directory
    releases it as one micro-batch, so batches arrive in order and each is still read in parallel.
    """

    def __init__(
        self,
        rows: DataFrame,
        order_expr: str,
        min_batches: int = BATCHES,
        max_batch_rows: int = MAX_BATCH_ROWS,
    ):
        self._spark = spark = rows.sparkSession
        root = scratch_path(spark, "replay")
        self._waiting = f"{root}/waiting"
        self._released = f"{root}/released"
        keyed_df = rows.withColumn("_order", expr(order_expr))
        required_batches = ceil(rows.count() / max_batch_rows)
        bounds = range_bounds(keyed_df, "_order", max(min_batches, required_batches))
        partitioned_df = keyed_df.withColumn(
            "range", range_slice("_order", bounds)
        ).drop("_order")
        partitioned_df.write.partitionBy("range").parquet(self._waiting)
        self._ranges = list_folder_numbers(spark, self._waiting, "range")
        files.make_folder(spark, self._released)
        self.stream = spark.readStream.schema(rows.schema).parquet(
            f"{self._released}/*"
        )
        self.settings = StreamSettings(
            f"{root}/checkpoint", state_partitions=choose_partition_count(rows)
        )

    @property
    def remaining(self) -> int:
        return len(self._ranges)

    def release(self) -> None:
        """Move the next range, if any, into the stream's source directory."""
        if self._ranges:
            range_id = self._ranges.pop(0)
            files.move(
                self._spark,
                f"{self._waiting}/range={range_id}",
                f"{self._released}/{range_id}",
            )

    def run(self, job: StreamJob, leave: int = 0) -> None:
        """Start or resume the job, process all but the last ``leave`` batches, and stop it."""
        query = job.start(self.stream, self.settings)
        try:
            query.processAllAvailable()
            while self.remaining > leave:
                self.release()
                query.processAllAvailable()
        finally:
            query.stop()


def backfill(
    job: StreamJob, rows: DataFrame, order_expr: str, min_batches: int = BATCHES
) -> DataFrame:
    """Replay an entire table through a streaming job and return the job's result."""
    Replay(rows, order_expr, min_batches).run(job)
    return job.current()
