"""Streaming jobs, backfilled from stored tables. Results do not depend on ``batches``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from junctura.operators.traffic.exports import with_export_order
from junctura.operators.traffic.messages import with_payload_fields
from junctura.operators.traffic.stored import hours_in_context
from junctura.plans.camera_feeds import RUN_TIME, WITH_DECODED
from junctura.plans.edge_graphs import IN_DEGREE_DISTRIBUTION_SQL
from junctura.plans.metric_tables import UPSERT_HOURLY_METRICS_SQL
from junctura.plans.traffic_metrics import (
    HOURLY_METRICS_SQL,
    METRICS_OF_USABLE,
    WITH_READINGS,
)
from junctura.sources.metric_store import (
    AVAILABILITY,
    DAILY_PEAKS,
    HOURLY,
    MetricStore,
    working_copy,
)
from junctura.sources.scratch import scratch_path
from junctura.sources.tables import read_table
from junctura.sources.topics import FolderTopics
from junctura.streaming import delivery, feeds, live_metrics
from junctura.streaming.consumer import MetricsConsumer
from junctura.streaming.corrections import HourlyCorrectionJob
from junctura.streaming.live_degrees import LiveDistribution
from junctura.streaming.replay import BATCHES, Replay, backfill

_WITH_MESSAGE_METRICS = f"""{WITH_DECODED},
usable AS (SELECT * FROM decoded WHERE reason IS NULL), {METRICS_OF_USABLE}"""


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_readings")


def _load_metric_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the readings, dropping columns that no metric uses to avoid replaying them."""
    unused_cols = (
        "sent_at",
        "record_id",
        "read_date",
        "direction",
        "movement",
        "heavy_vehicle",
    )
    return _load_readings(spark, data_dir).drop(*unused_cols)


def traffic_metrics_stream_job(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Consume camera messages into three empty tables and three topics, and join the tables."""
    root = scratch_path(spark, "consumer")
    store = MetricStore(spark, f"{root}/store").create_missing()
    consumer = MetricsConsumer(
        spark, f"{root}/run", store, FolderTopics(spark, f"{root}/topics")
    )
    Replay(read_table(spark, data_dir, "traffic_messages"), "seq", batches).run(
        consumer
    )
    consumer.report()
    return hours_in_context(
        *(store.table(t).read() for t in (HOURLY, DAILY_PEAKS, AVAILABILITY))
    )


TRAFFIC_METRICS_STREAM_JOB_SQL = f"""{_WITH_MESSAGE_METRICS}
SELECT hourly.* EXCLUDE (average_per_record), total_daily_volume, peak_hour, peak_hour_volume,
       actual_hours, expected_hours, status
FROM hourly JOIN peaks USING (metric_date) JOIN elapsed USING (metric_date, device_id)"""


def traffic_final_flush_job(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Close a consumer with one batch pending and recompute daily availability over 24 hours."""
    store = working_copy(spark, data_dir, AVAILABILITY).create_missing()
    consumer = MetricsConsumer(
        spark, scratch_path(spark, "run"), store, metrics=[AVAILABILITY]
    )
    replay = Replay(read_table(spark, data_dir, "traffic_messages"), "seq", batches)
    replay.run(consumer, leave=1)
    replay.release()
    consumer.close()
    return store.table(AVAILABILITY).read().drop("created_at")


TRAFFIC_FINAL_FLUSH_JOB_SQL = f"""{_WITH_MESSAGE_METRICS}
SELECT * FROM whole_days
UNION ALL
SELECT * EXCLUDE (created_at)
FROM stored_availability ANTI JOIN whole_days USING (metric_date, device_id)"""


def traffic_monitor_job(
    spark: SparkSession, data_dir: str, every: int = 50, batches: int = BATCHES
) -> DataFrame:
    """Report consumer progress and critical sensor counts, by default every 50 messages."""
    store = working_copy(spark, data_dir, AVAILABILITY).create_missing()
    run_dir = scratch_path(spark, "run")
    consumer = MetricsConsumer(
        spark, run_dir, store, metrics=[AVAILABILITY], report_every=every
    )
    Replay(read_table(spark, data_dir, "traffic_messages"), "seq", batches).run(
        consumer
    )
    return consumer.progress.read()


TRAFFIC_MONITOR_JOB_SQL = f"""{WITH_DECODED}, reports AS (
    SELECT seq AS last_seq, sent_at::DATE AS report_date,
           row_number() OVER (ORDER BY seq) AS records_processed
    FROM traffic_messages
    QUALIFY records_processed % 50 = 0 OR records_processed = count(*) OVER ()
), days AS (
    SELECT last_seq, metric_date, device_id, count(DISTINCT metric_hour) AS hours,
           2 * hours < max(metric_hour) + 1 AS critical
    FROM reports JOIN decoded ON seq <= last_seq AND reason IS NULL GROUP BY 1, 2, 3
), stored AS (
    SELECT last_seq, metric_date, device_id, status = 'CRITICAL' AS was_critical
    FROM reports JOIN stored_availability ON metric_date = report_date
)
SELECT reports.*, coalesce(sum(hours), 0)::BIGINT AS hourly_groups,
       count(DISTINCT device_id) FILTER (hours > 0) AS active_sensors,
       count(*) FILTER (critical) AS critical_sensor_days,
       count(*) FILTER (metric_date = report_date AND coalesce(critical, was_critical))
           AS critical_today
FROM reports
LEFT JOIN (FROM days FULL JOIN stored USING (last_seq, metric_date, device_id)) USING (last_seq)
GROUP BY ALL"""


def traffic_correction_job(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Maintain hourly totals, counting only the latest version of resent or corrected records."""
    root = scratch_path(spark, "corrections")
    job = HourlyCorrectionJob(spark, f"{root}/run", f"{root}/hourly")
    return backfill(job, _load_readings(spark, data_dir), "seq", batches)


TRAFFIC_CORRECTION_JOB_SQL = f"""{WITH_READINGS}
SELECT metric_date, metric_hour, device_id, sum(volume)::BIGINT AS total_hourly_volume,
       count(*) AS record_count
FROM (FROM usable QUALIFY coalesce(record_id, 'UNKNOWN') = 'UNKNOWN'
                       OR seq = max(seq) OVER (PARTITION BY record_id))
GROUP BY ALL"""


def stream_export_publish(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Publish each export record once to the traffic topic, in bounded batches."""
    root = scratch_path(spark, "publisher")
    topics = FolderTopics(spark, f"{root}/topics")
    job = feeds.ExportPublisher(topics, f"{root}/quarantine", RUN_TIME)
    lines = with_export_order(read_table(spark, data_dir, "export_lines"))
    published = backfill(job, lines, "export_order", batches)
    parsed = with_payload_fields(published, record_id="string")
    return parsed.select("file_name", "line_no", "msg_key", "record_id", "payload")


def stream_message_ingest(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Ingest JSON messages exactly once into a typed archive partitioned by date."""
    job = feeds.MessageArchive(spark, scratch_path(spark, "archive"))
    archive = backfill(
        job, read_table(spark, data_dir, "traffic_messages"), "seq", batches
    )
    return archive.select(
        "seq", "sent_at", "msg_key", "metric_date", "metric_hour", "device_id", "volume"
    )


STREAM_MESSAGE_INGEST_SQL = f"""{WITH_DECODED}
SELECT seq, sent_at, msg_key, metric_date, metric_hour,
       coalesce(device_id::VARCHAR, 'unknown') AS device_id, volume
FROM decoded WHERE reason IS NULL OR reason = 'bad_device'"""


def stream_hourly_metrics(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Maintain hourly totals and means, writing a snapshot of all groups after every batch."""
    job = live_metrics.HourlySnapshots(spark, scratch_path(spark, "hourly"))
    return backfill(job, _load_metric_readings(spark, data_dir), "seq", batches)


STREAM_HOURLY_METRICS_SQL = HOURLY_METRICS_SQL


def stream_daily_peak(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Update each day's peak hour across all sensors as readings arrive."""
    job = live_metrics.LiveDailyPeaks(spark, scratch_path(spark, "peaks"))
    return backfill(job, _load_metric_readings(spark, data_dir), "seq", batches)


STREAM_DAILY_PEAK_SQL = (
    f"{WITH_READINGS} SELECT * EXCLUDE (active_sensors_count) FROM peaks"
)


def stream_availability(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Update each sensor's running daily availability as readings arrive."""
    job = live_metrics.LiveAvailability(spark, scratch_path(spark, "availability"))
    return backfill(job, _load_metric_readings(spark, data_dir), "seq", batches)


STREAM_AVAILABILITY_SQL = f"""{WITH_READINGS}
SELECT * EXCLUDE (intersection_name), expected_hours - actual_hours AS gaps_detected FROM elapsed"""


def stream_critical_alerts(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Alert once per sensor-day when availability first drops below 50%, and track recovery."""
    job = live_metrics.CriticalAlerts(spark, scratch_path(spark, "alerts"))
    return backfill(job, _load_metric_readings(spark, data_dir), "seq", batches)


STREAM_CRITICAL_ALERTS_SQL = f"""{WITH_READINGS}
SELECT metric_date, device_id, min(seq) AS alert_seq, arg_min(seen, seq)::INT AS actual_hours,
       arg_min(due, seq) AS expected_hours, any_value(status) <> 'CRITICAL' AS recovered
FROM (SELECT *, count(DISTINCT metric_hour) OVER so_far AS seen,
             max(metric_hour) OVER so_far + 1 AS due
      FROM usable WINDOW so_far AS (PARTITION BY metric_date, device_id ORDER BY seq))
JOIN elapsed USING (metric_date, device_id)
WHERE 2 * seen < due GROUP BY metric_date, device_id"""


def stream_upsert_restart(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Upsert streamed hourly metrics into the hourly table, restarting the stream midway."""
    store = working_copy(spark, data_dir, HOURLY)
    replay = Replay(_load_metric_readings(spark, data_dir), "seq", batches)
    replay.run(live_metrics.HourlyUpserts(store), leave=replay.remaining // 2)
    replay.run(live_metrics.HourlyUpserts(store))
    return store.table(HOURLY).read().drop("created_at")


STREAM_UPSERT_RESTART_SQL = (
    f"SELECT * EXCLUDE (created_at) FROM ({UPSERT_HOURLY_METRICS_SQL})"
)


def stream_late_readings(
    spark: SparkSession,
    data_dir: str,
    allowed_delay_hours: int = 24,
    batches: int = BATCHES,
) -> DataFrame:
    """Finalize hourly windows after the allowed delay, diverting and counting late readings."""
    job = delivery.HourlyWindowFinalizer(
        spark, scratch_path(spark, "closing"), allowed_delay_hours
    )
    return backfill(job, _load_readings(spark, data_dir), "seq", batches)


STREAM_LATE_READINGS_SQL = f"""{WITH_READINGS}
SELECT metric_date, metric_hour, device_id, count(*) FILTER (NOT late) AS on_time_records,
       coalesce(sum(volume) FILTER (NOT late), 0)::BIGINT AS on_time_volume,
       count(*) FILTER (late) AS late_records,
       coalesce(sum(volume) FILTER (late), 0)::BIGINT AS late_volume
FROM (SELECT *, sent_at > metric_date + to_hours(metric_hour + 25) AS late FROM usable)
GROUP BY ALL"""


def stream_dedup_readings(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Deduplicate readings from a stream with at-least-once delivery."""
    job = delivery.ReadingDeduplicator(spark, scratch_path(spark, "first-deliveries"))
    event_time_cols = ("read_year", "read_month", "read_day", "read_hour")
    deduped = backfill(job, _load_readings(spark, data_dir), "seq", batches)
    return deduped.select(
        "seq", "sent_at", "record_id", "device_id", "volume", *event_time_cols
    )


STREAM_DEDUP_READINGS_SQL = """
SELECT seq, sent_at, record_id, device_id, volume, read_year, read_month, read_day, read_hour
FROM sensor_readings
QUALIFY coalesce(record_id, 'UNKNOWN') = 'UNKNOWN'
     OR seq = min(seq) OVER (PARTITION BY record_id)"""


def stream_in_degree_distribution(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Update each graph's in-degree distribution as new edge files arrive."""
    job = LiveDistribution(spark, scratch_path(spark, "distribution"))
    return backfill(
        job, read_table(spark, data_dir, "edge_lines"), "unix_date(file_date)", batches
    )


STREAM_IN_DEGREE_DISTRIBUTION_SQL = IN_DEGREE_DISTRIBUTION_SQL
