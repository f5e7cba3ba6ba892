"""Streaming consumer that computes all three metrics from the traffic topic in one query."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from junctura.operators.traffic import availability, messages, volumes
from junctura.operators.traffic.events import EVENT_SPECS, to_events
from junctura.operators.traffic.stored import as_stored
from junctura.session import cached, run_concurrently
from junctura.sources.metric_store import (
    AVAILABILITY,
    DAILY_PEAKS,
    HOURLY,
    METRIC_TABLES,
    MetricStore,
)
from junctura.sources.outputs import BatchLog
from junctura.sources.scratch import work_folder
from junctura.sources.topics import Topics
from junctura.streaming.progress import ProgressReports
from junctura.streaming.run_state import BatchChanges, RunState
from junctura.streaming.runner import StreamSettings, start_stream

log = logging.getLogger(__name__)

# Maximum number of CRITICAL alerts logged individually per batch. All alerts are persisted.
LOGGED_ALERTS = 20

_ALERT_SCHEMA = """
    metric_date date, device_id bigint, availability_percentage decimal(5,2), actual_hours int,
    expected_hours int"""


@dataclass(frozen=True)
class ConsumerReport:
    """Cumulative counts across restarts, and batch throughput since the most recent start."""

    messages_processed: int
    messages_rejected: int
    messages_per_second: float
    hourly_groups: int
    active_sensors: int


class MetricsConsumer:
    """Maintains hourly, daily-peak and availability metrics in tables and topics.

    A streaming query can update only one aggregate, and three separate queries would get out of
    sync. Instead, each batch is merged exactly once into the run state in ``run_dir``, yielding
    the changed rows for all ``metrics``. These are written to ``store`` and ``topics``, if given.
    Writes are idempotent, so a failed batch can safely be retried.

    Sensor-days that report a new hour and are CRITICAL are written to ``alerts`` and logged. If
    ``report_every`` is set (requires a store), a report is added to ``progress`` at that message
    interval. ``run_dir`` is tied to one checkpoint; a new checkpoint needs a new ``run_dir``.
    """

    def __init__(
        self,
        spark: SparkSession,
        run_dir: str,
        store: MetricStore | None = None,
        topics: Topics | None = None,
        metrics: Collection[str] = tuple(METRIC_TABLES),
        report_every: int | None = None,
    ):
        if report_every and not (store and AVAILABILITY in metrics):
            raise ValueError(
                "progress reports need a store that receives the availability"
            )
        self.store = store
        self.topics = topics
        self.metrics = metrics
        self.state = RunState(spark, run_dir)
        self.alerts = BatchLog(spark, f"{run_dir}/alerts", _ALERT_SCHEMA)
        self.progress = None
        if report_every:
            table = store.table(AVAILABILITY)
            self.progress = ProgressReports(
                spark, f"{run_dir}/progress", table, report_every
            )
        self.quarantine = BatchLog(
            spark, f"{run_dir}/quarantine", messages.REJECTED_MESSAGE_SCHEMA
        )
        self._messages, self._seconds = 0, 0.0
        self._drain: Callable[[], None] = lambda: None

    def start(self, source: DataFrame, settings: StreamSettings) -> StreamingQuery:
        """Verify the target tables, then consume a stream of topic messages."""
        if self.store:
            self.store.verify()
        self._messages, self._seconds = 0, 0.0
        decoded = messages.decode_messages(source)
        query = start_stream(decoded, self._consume, settings)

        def drain() -> None:
            query.stop()
            drain_settings = replace(settings, trigger={"availableNow": True})
            start_stream(decoded, self._consume, drain_settings).awaitTermination()

        self._drain = drain
        return query

    def _consume(self, batch: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        with cached(batch), work_folder(batch.sparkSession, "batch") as work_dir:
            if not (message_count := batch.count()):
                return
            changes, _ = run_concurrently(
                batch.sparkSession,
                [
                    partial(
                        self.state.fold, messages.accepted(batch), batch_id, work_dir
                    ),
                    partial(self.quarantine.append, messages.rejected(batch), batch_id),
                ],
            )
            if self.progress:
                log.info(
                    "%s",
                    self.progress.append(batch, changes, batch_id, work_dir).asDict(),
                )
            self._deliver(changes, batch_id)
        elapsed = time.monotonic() - start_time
        self._messages, self._seconds = (
            self._messages + message_count,
            self._seconds + elapsed,
        )
        log.info(
            "batch %d: %d messages, %.0f per second",
            batch_id,
            message_count,
            message_count / elapsed,
        )

    def _deliver(self, changes: BatchChanges, batch_id: int) -> None:
        metric_builders = {
            HOURLY: lambda: volumes.hourly_metrics(changes.totals),
            DAILY_PEAKS: lambda: volumes.daily_peaks_from_totals(changes.hour_sums),
            AVAILABILITY: lambda: availability.compute_daily_availability(
                changes.days.drop("hours_before", "new_sensor")
            ),
        }
        now = datetime.now()
        write_tasks = [partial(self._alert, changes.days, batch_id)]
        for metric in self.metrics:
            metric_df = metric_builders[metric]()
            if self.store:
                table = self.store.table(metric)
                write_tasks.append(
                    partial(table.upsert, as_stored(metric, metric_df), now)
                )
            if self.topics:
                topic = EVENT_SPECS[metric].topic
                events = to_events(metric, metric_df, now)
                write_tasks.append(
                    partial(self.topics.publish, topic, events, batch_id=batch_id)
                )
        run_concurrently(changes.days.sparkSession, write_tasks)

    def _alert(self, sensor_days: DataFrame, batch_id: int) -> None:
        availability_df = availability.compute_daily_availability(
            sensor_days.filter("hours != hours_before")
        )
        critical_days = availability_df.filter("status = 'CRITICAL'").to(
            StructType.fromDDL(_ALERT_SCHEMA)
        )
        self.alerts.append(critical_days, batch_id)
        alerts_to_log = critical_days.orderBy(
            "availability_percentage", *critical_days.columns
        ).take(LOGGED_ALERTS)
        for alert in alerts_to_log:
            log.warning("CRITICAL on %s: sensor %d at %s%%, %d of %d hours", *alert)
        if len(alerts_to_log) == LOGGED_ALERTS:
            log.warning(
                "batch %d: %d alerts in %s",
                batch_id,
                critical_days.count(),
                self.alerts.path,
            )

    def close(self) -> int:
        """Finalize the run and return the number of availability rows flushed.

        Stops the stream and processes any interrupted batch and pending messages. Since no more
        data will arrive, availability for this run's sensor-days is recomputed over all 24 hours.
        """
        self._drain()
        if not self.store:
            return 0
        final_availability = availability.compute_daily_availability(
            self.state.sensor_days(), full_day=True
        )
        counts_by_date = self.store.table(AVAILABILITY).upsert(final_availability)
        flushed_count = sum(counts_by_date.values())
        log.info("closed the run and flushed %d availability rows", flushed_count)
        return flushed_count

    def report(self) -> ConsumerReport:
        """Log and return the progress counters. Requires a full scan of the run's totals."""
        accepted_count, group_count, sensor_count = (
            self.state.totals.read()
            .selectExpr(
                "coalesce(sum(record_count), 0)",
                "count(*)",
                "count(DISTINCT device_id)",
            )
            .first()
        )
        rejected_count = self.quarantine.read().count()
        throughput = self._messages / self._seconds if self._seconds else 0.0
        report = ConsumerReport(
            accepted_count + rejected_count,
            rejected_count,
            throughput,
            group_count,
            sensor_count,
        )
        log.info("%s", report)
        return report

    def current(self) -> DataFrame:
        """Return this run's hourly metrics, regardless of the configured sinks."""
        return volumes.hourly_metrics(self.state.totals.read())
