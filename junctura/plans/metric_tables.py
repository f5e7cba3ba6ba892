"""Queries that read, validate and update the stored metric tables. Updates run on copies."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from junctura.jobs import metric_tables
from junctura.operators.traffic import stored
from junctura.operators.traffic.readings import usable_readings
from junctura.plans.camera_feeds import RUN_TIME
from junctura.plans.traffic_metrics import WITH_READINGS
from junctura.sources import files
from junctura.sources.metric_store import (
    AVAILABILITY,
    DAILY_PEAKS,
    HOURLY,
    METRIC_TABLES,
    working_copy,
)
from junctura.sources.scratch import scratch_path
from junctura.sources.tables import SCHEMAS, read_table, table_path
from junctura.sources.topics import FolderTopics

# Tables checked at start-up. The last one exists only in legacy stores.
EXPECTED_TABLES = (HOURLY, DAILY_PEAKS, AVAILABILITY, "stored_vehicle_metrics")


def _read_usable_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return usable_readings(read_table(spark, data_dir, "sensor_readings"))


def _upsert_sql(table: str, source_sql: str) -> str:
    keys = ", ".join(METRIC_TABLES[table].keys)
    return f"""{WITH_READINGS}, fresh AS ({source_sql})
    SELECT fresh.*, CASE WHEN old.metric_date IS NULL THEN TIMESTAMP '{RUN_TIME}'
                         ELSE old.created_at END AS created_at
    FROM fresh LEFT JOIN {table} old USING ({keys})
    UNION ALL SELECT * FROM {table} ANTI JOIN fresh USING ({keys})"""


def dashboard_hourly_volume(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2025, 1, 10, 6),
    end: datetime = datetime(2025, 2, 4, 18),
) -> DataFrame:
    """Return the hourly volume series per sensor for a time range."""
    return stored.hourly_series(read_table(spark, data_dir, HOURLY), start, end)


DASHBOARD_HOURLY_VOLUME_SQL = """
SELECT metric_date + to_hours(metric_hour) AS "time", 'Sensor ' || device_id AS metric,
       total_hourly_volume AS "value"
FROM stored_hourly
WHERE "time" BETWEEN TIMESTAMP '2025-01-10 06:00:00' AND TIMESTAMP '2025-02-04 18:00:00'
ORDER BY "time", device_id"""


def dashboard_peak_vs_average(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Compare peak and average hourly volume, looking back ``days`` from the latest stored date."""
    return stored.peak_vs_average(read_table(spark, data_dir, DAILY_PEAKS), days)


DASHBOARD_PEAK_VS_AVERAGE_SQL = """
SELECT metric_date AS "time", peak_hour_volume AS daily_peak_volume,
       ((100 * total_daily_volume::HUGEINT + 12 * sign(total_daily_volume)) // 24 * 0.01)
           ::DECIMAL(20,2) AS daily_average_volume
FROM stored_daily_peaks QUALIFY metric_date >= max(metric_date) OVER () - 30
ORDER BY metric_date"""


def metric_store_inventory(
    spark: SparkSession, data_dir: str, names: Sequence[str] = EXPECTED_TABLES
) -> DataFrame:
    """Verify that the metric tables exist, count their rows and check their value constraints."""

    def read_if_exists(name: str) -> DataFrame | None:
        path = table_path(data_dir, name)
        if not files.exists(spark, path):
            return None
        return (
            read_table(spark, data_dir, name)
            if name in SCHEMAS
            else spark.read.parquet(path)
        )

    return stored.inventory(spark, {name: read_if_exists(name) for name in names})


METRIC_STORE_INVENTORY_SQL = """
SELECT 'stored_hourly' AS table_name, true AS table_exists, count(*) AS row_count,
       count(*) FILTER (metric_hour NOT BETWEEN 0 AND 23) AS violating_rows
FROM stored_hourly
UNION ALL
SELECT 'stored_daily_peaks', true, count(*), count(*) FILTER (peak_hour NOT BETWEEN 0 AND 23)
FROM stored_daily_peaks
UNION ALL
SELECT 'stored_availability', true, count(*), count(*) FILTER (
           first_seen_hour NOT BETWEEN 0 AND 23 OR last_seen_hour NOT BETWEEN 0 AND 23
           OR status NOT IN ('EXCELLENT', 'GOOD', 'POOR', 'CRITICAL', 'UNKNOWN'))
FROM stored_availability
UNION ALL SELECT 'stored_vehicle_metrics', false, NULL, NULL"""


def metric_store_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensor-day mismatches between the separately written hourly and availability tables."""
    return stored.reconcile(
        read_table(spark, data_dir, HOURLY), read_table(spark, data_dir, AVAILABILITY)
    )


METRIC_STORE_RECONCILE_SQL = """
SELECT metric_date, device_id, coalesce(n, 0)::INT AS hourly_rows, actual_hours,
       CASE WHEN a.device_id IS NULL THEN 'missing_availability'
            WHEN n IS NULL THEN 'missing_hourly'
            WHEN actual_hours IS DISTINCT FROM n THEN 'hours_differ'
            WHEN first_seen_hour IS DISTINCT FROM low OR last_seen_hour IS DISTINCT FROM high
                THEN 'span_differs' END AS problem
FROM (SELECT metric_date, device_id, count(*) AS n, min(metric_hour) AS low,
             max(metric_hour) AS high FROM stored_hourly GROUP BY ALL)
FULL JOIN stored_availability a USING (metric_date, device_id)
WHERE problem IS NOT NULL"""


def metric_store_reset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate copies of the three metric tables for full reprocessing, and verify the result."""
    return metric_tables.reset_store(
        spark, working_copy(spark, data_dir, *METRIC_TABLES).path
    )


METRIC_STORE_RESET_JOB_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS rows_before, 0::BIGINT AS rows_after,
               (SELECT string_agg(column_name, ',' ORDER BY column_name) FROM (DESCRIBE {table}))
                   AS column_names
        FROM {table}"""
    for table in METRIC_TABLES
)


def upsert_hourly_metrics(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Upsert new metrics into the hourly table by key (last write wins)."""
    store = working_copy(spark, data_dir, HOURLY)
    metric_tables.upsert_hourly(store, _read_usable_readings(spark, data_dir), now)
    return store.table(HOURLY).read()


UPSERT_HOURLY_METRICS_SQL = _upsert_sql(
    HOURLY,
    """SELECT * REPLACE (TRY_CAST(
           (200 * total_hourly_volume + sign(total_hourly_volume) * record_count)
           // (2 * record_count) * 0.01 AS DECIMAL(10,2)) AS average_per_record)
       FROM hourly""",
)


def upsert_daily_peaks(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Upsert new peaks into the daily peaks table by date (last write wins)."""
    store = working_copy(spark, data_dir, DAILY_PEAKS)
    metric_tables.upsert_daily_peaks(store, _read_usable_readings(spark, data_dir), now)
    return store.table(DAILY_PEAKS).read()


UPSERT_DAILY_PEAKS_SQL = _upsert_sql(
    DAILY_PEAKS,
    """SELECT metric_date, peak_hour, peak_hour_volume, NULL::BIGINT AS peak_sensor_id,
              NULL::BIGINT AS peak_sensor_volume, total_daily_volume, active_sensors_count
       FROM peaks""",
)


def upsert_availability(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Upsert new metrics into the availability table by date and sensor (last write wins)."""
    store = working_copy(spark, data_dir, AVAILABILITY)
    metric_tables.upsert_availability(
        store, _read_usable_readings(spark, data_dir), now
    )
    return store.table(AVAILABILITY).read()


UPSERT_AVAILABILITY_SQL = _upsert_sql(AVAILABILITY, "SELECT * FROM elapsed")


def metric_events_publish(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Publish a full snapshot of the three metrics as tagged JSON events, and read it back."""
    topics = FolderTopics(spark, scratch_path(spark, "topics"))
    metric_tables.publish_metrics(_read_usable_readings(spark, data_dir), topics, now)
    return metric_tables.published_events(topics)
