"""Streaming jobs that each maintain a single traffic metric.

No watermark is used, because a reading must update its hour and day however late it arrives.
State size grows with the number of sensors and dates, not with the number of readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from junctura.functions.hours import HOURS_PER_DAY, STATUS_THRESHOLDS
from junctura.operators.traffic import availability, volumes
from junctura.operators.traffic.readings import usable_readings
from junctura.operators.traffic.stored import as_stored
from junctura.operators.traffic.volumes import SENSOR_DAY_KEYS
from junctura.session import cached
from junctura.sources.metric_store import HOURLY, MetricStore
from junctura.sources.outputs import BatchLog
from junctura.streaming.runner import (
    StreamSettings,
    split_updates_and_arrivals,
    start_stream,
    union_updates_and_arrivals,
)


def _hourly_metrics(readings: DataFrame) -> DataFrame:
    return volumes.hourly_metrics(
        volumes.sensor_hourly_totals(usable_readings(readings))
    )


def _hourly_array_expr(agg_expr: str) -> str:
    """Build a SQL array of ``agg_expr`` per hour of the day, null for hours without readings."""
    hourly_exprs = (
        f"{agg_expr} FILTER (WHERE metric_hour = {hour})"
        for hour in range(HOURS_PER_DAY)
    )
    return f"array({', '.join(hourly_exprs)})"


class HourlySnapshots:
    """Publishes a numbered snapshot of all hourly groups after every batch.

    Each snapshot writes the entire state. ``HourlyUpserts`` writes only the changed rows.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.snapshots = BatchLog(
            spark,
            output_dir,
            """metric_date date, metric_hour int, device_id bigint, intersection_name string,
               total_hourly_volume bigint, record_count bigint, average_per_record double""",
        )

    def start(self, source: DataFrame, settings: StreamSettings) -> StreamingQuery:
        return start_stream(
            _hourly_metrics(source), self.snapshots.append, settings, "complete"
        )

    def current(self) -> DataFrame:
        return self.snapshots.last_batch()


class HourlyUpserts:
    """Upserts the changed hourly groups into the metric store after every batch.

    Totals are checkpointed and overwrite the stored values rather than incrementing them. A
    restart therefore cannot lose counts, and a replayed batch cannot double-count.
    """

    def __init__(self, store: MetricStore):
        self.table = store.table(HOURLY)

    def start(self, source: DataFrame, settings: StreamSettings) -> StreamingQuery:
        hourly_df = as_stored(HOURLY, _hourly_metrics(source))
        return start_stream(
            hourly_df, lambda batch, _: self.table.upsert(batch), settings, "update"
        )

    def current(self) -> DataFrame:
        return self.table.read()


class LiveDailyPeaks:
    """Publishes the peak hour of each date a batch updates. State holds 24 sums per date."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.changes = BatchLog(
            spark,
            output_dir,
            """metric_date date, peak_hour int, peak_hour_volume bigint,
               total_daily_volume bigint, hours_with_data int""",
        )

    def start(self, source: DataFrame, settings: StreamSettings) -> StreamingQuery:
        by_date = usable_readings(source).groupBy("metric_date")
        peaks = by_date.agg(
            expr(f"{_hourly_array_expr('sum(volume)')} AS sums")
        ).selectExpr(
            "metric_date",
            "int(array_position(sums, array_max(sums))) - 1 AS peak_hour",
            "array_max(sums) AS peak_hour_volume",
            "aggregate(array_compact(sums), 0L, (a, b) -> a + b) AS total_daily_volume",
            "size(array_compact(sums)) AS hours_with_data",
        )
        return start_stream(peaks, self.changes.append, settings, "update")

    def current(self) -> DataFrame:
        return self.changes.latest_by(["metric_date"])


class LiveAvailability:
    """Publishes the running availability of each sensor-day a batch updates."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.changes = BatchLog(
            spark,
            output_dir,
            """metric_date date, device_id bigint, expected_hours int, actual_hours int,
               availability_percentage decimal(5,2), status string, first_seen_hour int,
               last_seen_hour int, gaps_detected int""",
        )

    def start(self, source: DataFrame, settings: StreamSettings) -> StreamingQuery:
        availability_df = availability.compute_daily_availability(
            availability.reporting_hours(usable_readings(source))
        )
        return start_stream(availability_df, self.changes.append, settings, "update")

    def current(self) -> DataFrame:
        return self.changes.latest_by(SENSOR_DAY_KEYS)


class CriticalAlerts:
    """Alerts once, at the reading that first makes a sensor-day critical, and tracks recovery.

    Only the first reading of an hour can change a day's status. The state therefore holds the
    first ``seq`` of each hour, which is enough to reconstruct the day's status history regardless
    of batch boundaries.
    """

    _ALERT = """metric_date date, device_id bigint, alert_seq bigint, actual_hours int,
        expected_hours int"""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.alerts = BatchLog(spark, f"{output_dir}/alerts", self._ALERT)
        self.recovery = BatchLog(
            spark,
            f"{output_dir}/recovery",
            "metric_date date, device_id bigint, recovered boolean",
        )

    def start(self, source: DataFrame, settings: StreamSettings) -> StreamingQuery:
        readings = usable_readings(source)
        first_reports_expr = """sort_array(filter(
            transform(first_seqs, (seq, hour) -> named_struct('seq', seq, 'hour', hour)),
            report -> report.seq IS NOT NULL))"""
        history_expr = """transform(reports, (report, earlier) -> named_struct(
            'alert_seq', report.seq,
            'actual_hours', earlier + 1,
            'expected_hours', array_max(slice(reports.hour, 1, earlier + 1)) + 1))"""
        critical_expr = f"""filter(course, moment ->
            100 * moment.actual_hours < {STATUS_THRESHOLDS["POOR"]} * moment.expected_hours)"""
        alert_updates = (
            readings.groupBy(*SENSOR_DAY_KEYS)
            .agg(expr(f"{_hourly_array_expr('min(seq)')} AS first_seqs"))
            .withColumn("reports", expr(first_reports_expr))
            .withColumn("course", expr(history_expr))
            .withColumn("critical", expr(critical_expr))
            .selectExpr(
                *SENSOR_DAY_KEYS,
                "inline(slice(critical, 1, 1))",
                "array_max(critical.actual_hours) < size(course) AS recovered",
            )
        )
        combined = union_updates_and_arrivals(
            alert_updates, readings.selectExpr("seq AS alert_seq")
        )
        return start_stream(combined, self._write, settings, "update")

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            alert_updates, arrivals = split_updates_and_arrivals(batch)
            self.recovery.append(
                alert_updates.select(*SENSOR_DAY_KEYS, "recovered"), batch_id
            )
            new_alerts = alert_updates.join(arrivals, "alert_seq", "left_semi")
            self.alerts.append(new_alerts.drop("recovered"), batch_id)

    def current(self) -> DataFrame:
        return self.alerts.read().join(
            self.recovery.latest_by(SENSOR_DAY_KEYS), list(SENSOR_DAY_KEYS)
        )
