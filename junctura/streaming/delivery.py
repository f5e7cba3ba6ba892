"""Streaming jobs that handle duplicate and late-arriving readings."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from junctura.functions.dates import hour_start
from junctura.operators.skew import join_lookup
from junctura.operators.traffic.readings import HAS_RECORD_ID, usable_readings
from junctura.operators.traffic.volumes import SENSOR_HOUR_KEYS
from junctura.session import cached, run_concurrently
from junctura.sources.keyed_table import KeyedTable, TableSpec
from junctura.sources.outputs import BatchLog
from junctura.sources.scratch import materialize, work_folder
from junctura.sources.tables import SCHEMAS
from junctura.streaming.runner import (
    StreamSettings,
    split_updates_and_arrivals,
    start_stream,
    union_updates_and_arrivals,
)

log = logging.getLogger(__name__)


class ReadingDeduplicator:
    """Keeps only the first reading for each record ID, however late a duplicate arrives.

    ``dropDuplicates`` would keep an arbitrary duplicate within a batch. Instead, the state holds
    the minimum ``seq`` per ID, and a reading is kept if its ``seq`` matches. Only duplicated IDs
    need a lookup. Readings without a record ID are always kept.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.passed = BatchLog(spark, output_dir, SCHEMAS["sensor_readings"])

    def start(self, source: DataFrame, settings: StreamSettings) -> StreamingQuery:
        by_record_id = source.filter(HAS_RECORD_ID).groupBy("record_id")
        id_stats = by_record_id.agg(
            F.expr("min(seq) AS first_seq"), F.expr("count(*) AS copies")
        )
        combined = union_updates_and_arrivals(
            id_stats.filter("copies > 1").drop("copies"), source
        )
        return start_stream(combined, self._write, settings, "update")

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch), work_folder(batch.sparkSession, "resent") as work_dir:
            duplicate_ids, readings = split_updates_and_arrivals(batch)
            # Materializing the IDs populates the cache. Otherwise both sides of the join would
            # compute the batch concurrently.
            joined = join_lookup(
                readings, materialize(duplicate_ids, work_dir), ["record_id"], "left"
            )
            deduplicated = joined.filter(
                f"seq = coalesce(first_seq, seq) OR NOT {HAS_RECORD_ID}"
            )
            self.passed.append(deduplicated.select(*readings.columns), batch_id)

    def current(self) -> DataFrame:
        return self.passed.read()


class HourlyWindowFinalizer:
    """Finalizes each hourly window ``allowed_delay_hours`` after it ends.

    Later readings are routed to a separate output. Lateness is determined by each reading's
    ``sent_at``. A watermark would make it depend on batch boundaries, and would drop late readings
    instead of counting them.
    """

    _COUNTERS = {
        "on_time_records": "if(late, 0L, 1L)",
        "on_time_volume": "if(late, 0L, volume)",
        "late_records": "if(late, 1L, 0L)",
        "late_volume": "if(late, volume, 0L)",
    }

    def __init__(
        self, spark: SparkSession, output_dir: str, allowed_delay_hours: int = 24
    ):
        counter_fields = ", ".join(f"{name} bigint" for name in self._COUNTERS)
        schema = (
            f"metric_date date, metric_hour int, device_id bigint, {counter_fields}"
        )
        spec = TableSpec(schema, SENSOR_HOUR_KEYS)
        self.totals = KeyedTable(
            spark, f"{output_dir}/totals", spec
        ).create_if_missing()
        self.late_readings = BatchLog(
            spark, f"{output_dir}/late", SCHEMAS["sensor_readings"]
        )
        self.allowed_delay_hours = allowed_delay_hours

    def start(self, source: DataFrame, settings: StreamSettings) -> StreamingQuery:
        cutoff_hour = col("metric_hour") + 1 + self.allowed_delay_hours
        cutoff_time = hour_start(col("metric_date"), cutoff_hour)
        flagged = usable_readings(source).withColumn(
            "late", col("sent_at") > cutoff_time
        )
        increments = flagged.selectExpr(
            *SENSOR_HOUR_KEYS,
            *(f"{expr} AS {name}" for name, expr in self._COUNTERS.items()),
            f"if(late, struct({', '.join(source.columns)}), NULL) AS late_reading",
        )
        return start_stream(increments, self._write, settings)

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            late_readings = batch.filter("late_records > 0").select("late_reading.*")
            log.info("batch %d has %d late readings", batch_id, late_readings.count())
            sum_exprs = [F.expr(f"sum({name}) AS {name}") for name in self._COUNTERS]
            run_concurrently(
                batch.sparkSession,
                [
                    lambda: self.late_readings.append(late_readings, batch_id),
                    lambda: self.totals.accumulate(batch, sum_exprs, batch_id),
                ],
            )

    def late_per_batch(self) -> DataFrame:
        """Return the ``late_readings`` count per batch, omitting batches with none."""
        by_batch = self.late_readings.history().groupBy("batch_id")
        return by_batch.agg(F.expr("count(*) AS late_readings"))

    def current(self) -> DataFrame:
        return self.totals.read()
