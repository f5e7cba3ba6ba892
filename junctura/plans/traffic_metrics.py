"""Queries over ``sensor_readings``: volumes, availability and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from junctura.operators.traffic import availability, history, models, readings, volumes
from junctura.sources.tables import read_table

# CTEs for the hourly, peak and availability metrics. The enclosing query must define ``usable``.
METRICS_OF_USABLE = """
hourly AS (
    SELECT metric_date, metric_hour, device_id,
           arg_max(intersection_name, seq) AS intersection_name,
           sum(volume)::BIGINT AS total_hourly_volume, count(*) AS record_count,
           avg(volume) AS average_per_record
    FROM usable GROUP BY metric_date, metric_hour, device_id
), hours AS (
    SELECT metric_date, metric_hour, sum(volume)::BIGINT AS total_volume,
           count(DISTINCT device_id) AS reporting_sensors
    FROM usable GROUP BY ALL
), peaks AS (
    SELECT metric_date, first(metric_hour ORDER BY total_volume DESC, metric_hour) AS peak_hour,
           max(total_volume) AS peak_hour_volume, sum(total_volume)::BIGINT AS total_daily_volume,
           count(*)::INT AS hours_with_data, any_value(sensors) AS active_sensors_count
    FROM hours JOIN (SELECT metric_date, count(DISTINCT device_id) AS sensors
                     FROM usable GROUP BY ALL) USING (metric_date)
    GROUP BY metric_date
), sensor_names AS (
    SELECT device_id, arg_max(intersection_name, seq) AS intersection_name, max(seq) AS last_seq
    FROM usable GROUP BY device_id
), sensor_days AS (
    SELECT metric_date, device_id, count(DISTINCT metric_hour)::INT AS actual_hours,
           min(metric_hour) AS first_seen_hour, max(metric_hour) AS last_seen_hour
    FROM usable GROUP BY ALL
), rated AS (
    SELECT full_day, metric_date, device_id, intersection_name,
           CASE WHEN full_day THEN 24 ELSE last_seen_hour + 1 END AS expected_hours, actual_hours,
           round(100 * actual_hours / expected_hours, 2)::DECIMAL(5,2) AS availability_percentage,
           CASE WHEN 10 * actual_hours >= 9 * expected_hours THEN 'EXCELLENT'
                WHEN 4 * actual_hours >= 3 * expected_hours THEN 'GOOD'
                WHEN 2 * actual_hours >= expected_hours THEN 'POOR'
                ELSE 'CRITICAL' END AS status,
           first_seen_hour, last_seen_hour
    FROM (SELECT *, unnest([false, true]) AS full_day FROM sensor_days)
         JOIN sensor_names USING (device_id)
), elapsed AS (
    SELECT * EXCLUDE (full_day) FROM rated WHERE NOT full_day
), whole_days AS (
    SELECT * EXCLUDE (full_day) FROM rated WHERE full_day
)"""

WITH_READINGS = f"""
WITH dated AS (
    SELECT *, read_hour AS metric_hour,
           CASE WHEN read_year BETWEEN 1 AND 9999
                THEN try(make_date(read_year, read_month, read_day)) END AS metric_date
    FROM sensor_readings
), usable AS (
    SELECT * REPLACE (coalesce(intersection_name, 'UNKNOWN') AS intersection_name) FROM dated
    WHERE device_id IS NOT NULL AND volume IS NOT NULL AND metric_hour BETWEEN 0 AND 23
      AND metric_date IS NOT NULL
), {METRICS_OF_USABLE}"""


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_readings")


def _read_usable_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.usable_readings(_load_readings(spark, data_dir))


def _sensor_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return availability.reporting_hours(_read_usable_readings(spark, data_dir))


def reading_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check readings for metric table constraint violations and duplicate record IDs."""
    return readings.constraint_violations(_load_readings(spark, data_dir))


READING_CONSTRAINT_VIOLATIONS_SQL = f"""{WITH_READINGS}
SELECT seq, 'bad_date' AS rule_name FROM dated WHERE metric_date IS NULL
UNION ALL SELECT seq, 'bad_hour' FROM dated WHERE coalesce(read_hour, -1) NOT BETWEEN 0 AND 23
UNION ALL SELECT seq, 'no_device' FROM dated WHERE device_id IS NULL
UNION ALL SELECT seq, 'no_volume' FROM dated WHERE volume IS NULL
UNION ALL SELECT seq, 'name_too_long' FROM dated WHERE length(intersection_name) > 500
UNION ALL SELECT seq, 'repeated_record' FROM dated WHERE record_id <> 'UNKNOWN'
          QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY seq) > 1"""


def hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total volume, record count and mean volume per sensor and hour."""
    return volumes.hourly_metrics(
        volumes.sensor_hourly_totals(_read_usable_readings(spark, data_dir))
    )


HOURLY_METRICS_SQL = f"{WITH_READINGS} SELECT * FROM hourly"


def hour_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum traffic volume per hour across all sensors."""
    return volumes.hour_totals(_read_usable_readings(spark, data_dir))


HOUR_TOTALS_SQL = f"{WITH_READINGS} SELECT * FROM hours"


def device_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total volume and record count per active sensor and day."""
    return volumes.device_day_totals(_read_usable_readings(spark, data_dir))


DEVICE_DAY_TOTALS_SQL = f"""{WITH_READINGS}
SELECT metric_date, device_id, sum(volume)::BIGINT AS total_volume, count(*) AS record_count
FROM usable GROUP BY ALL"""


def daily_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's peak hour across all sensors and compare it with the hourly average."""
    return volumes.daily_peaks(_read_usable_readings(spark, data_dir))


DAILY_PEAK_HOUR_SQL = f"""{WITH_READINGS}
SELECT metric_date, peak_hour, peak_hour_volume,
       peak_hour || ':00-' || (peak_hour + 1) || ':00' AS peak_hour_description,
       total_daily_volume, hours_with_data, active_sensors_count,
       round_even(100 * total_daily_volume / hours_with_data, 0) / 100 AS average_hourly_volume,
       CASE WHEN total_daily_volume > 0
            THEN round_even(100 * peak_hour_volume * hours_with_data / total_daily_volume, 0) / 100
            ELSE 0 END AS peak_vs_average_ratio
FROM peaks"""


def daily_peak_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sensor that counted the most vehicles on each day."""
    return volumes.daily_peak_sensors(_read_usable_readings(spark, data_dir))


DAILY_PEAK_SENSOR_SQL = f"""{WITH_READINGS}
SELECT metric_date, device_id AS peak_sensor_id, sum(volume)::BIGINT AS peak_sensor_volume
FROM usable GROUP BY metric_date, device_id
QUALIFY row_number() OVER (PARTITION BY metric_date ORDER BY sum(volume) DESC, device_id) = 1"""


def availability_elapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's daily availability over the hours elapsed up to its last reading."""
    return availability.compute_daily_availability(
        availability.reporting_hours_with_names(_read_usable_readings(spark, data_dir))
    )


AVAILABILITY_ELAPSED_SQL = f"""{WITH_READINGS}
SELECT *, expected_hours - actual_hours AS gaps_detected FROM elapsed"""


def availability_full_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's daily availability over all 24 hours."""
    sensor_days = availability.reporting_hours_with_names(
        _read_usable_readings(spark, data_dir)
    )
    return availability.compute_daily_availability(sensor_days, full_day=True)


AVAILABILITY_FULL_DAY_SQL = f"{WITH_READINGS} SELECT * FROM whole_days"


def availability_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sensors by elapsed and full-day status to show overstated live availability."""
    return availability.status_counts(_sensor_days(spark, data_dir))


AVAILABILITY_STATUS_COUNTS_SQL = f"""{WITH_READINGS}
SELECT metric_date, e.status AS elapsed_status, w.status AS full_day_status, count(*) AS sensors
FROM elapsed e JOIN whole_days w USING (metric_date, device_id) GROUP BY ALL"""


def critical_sensor_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each sensor-day below 50% availability, with daily alert counts."""
    return availability.critical_alerts(_sensor_days(spark, data_dir))


CRITICAL_SENSOR_ALERTS_SQL = f"""{WITH_READINGS}
SELECT metric_date, device_id, actual_hours, expected_hours, availability_percentage,
       count(*) OVER (PARTITION BY metric_date) AS critical_sensors
FROM elapsed WHERE 2 * actual_hours < expected_hours"""


def device_latest_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table of each sensor's latest intersection name."""
    return volumes.latest_names(_read_usable_readings(spark, data_dir))


DEVICE_LATEST_NAME_SQL = f"{WITH_READINGS} SELECT * FROM sensor_names"


def rolling_hourly_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running total and mean per sensor and hour, in arrival order."""
    return history.rolling_hourly(_load_readings(spark, data_dir))


ROLLING_HOURLY_AVERAGE_SQL = f"""{WITH_READINGS}
SELECT seq, metric_date, metric_hour, device_id, (sum(volume) OVER so_far)::BIGINT AS running_total,
       count(*) OVER so_far AS running_count, avg(volume) OVER so_far AS running_average
FROM usable WINDOW so_far AS (PARTITION BY metric_date, metric_hour, device_id ORDER BY seq)"""


def hourly_snapshot_changes(
    spark: SparkSession, data_dir: str, every: int = 50
) -> DataFrame:
    """Reconstruct the hourly metric rows that changed in each published snapshot."""
    return history.snapshot_changes(_load_readings(spark, data_dir), every)


HOURLY_SNAPSHOT_CHANGES_SQL = f"""
SELECT snapshot_no, running.* EXCLUDE (seq)
FROM ({ROLLING_HOURLY_AVERAGE_SQL}) running
JOIN (SELECT seq, (row_number() OVER (ORDER BY seq) + 49) // 50 AS snapshot_no
      FROM sensor_readings) USING (seq)
QUALIFY seq = max(seq) OVER (PARTITION BY snapshot_no, metric_date, metric_hour, device_id)"""


def processing_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a consumer's cumulative progress counters and state size by day."""
    return readings.processing_stats(_load_readings(spark, data_dir))


PROCESSING_STATS_SQL = f"""{WITH_READINGS}
SELECT sent_date,
       (SELECT count(*) FROM dated WHERE sent_at::DATE <= sent_date) AS records_processed,
       (SELECT count(*) FROM usable WHERE sent_at::DATE <= sent_date) AS usable_records,
       (SELECT count(DISTINCT (metric_date, metric_hour, device_id)) FROM usable
        WHERE sent_at::DATE <= sent_date) AS hourly_groups,
       (SELECT count(DISTINCT device_id) FROM usable WHERE sent_at::DATE <= sent_date)
           AS active_sensors
FROM (SELECT DISTINCT sent_at::DATE AS sent_date FROM sensor_readings)"""


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each sensor's outages: runs of consecutive hours without a reading."""
    return availability.find_outages(_sensor_days(spark, data_dir))


SENSOR_OUTAGES_SQL = f"""{WITH_READINGS}
SELECT *, date_diff('hour', outage_start, resumed_at) AS missing_hours FROM (
    SELECT device_id,
           lag(resumed_at) OVER (PARTITION BY device_id ORDER BY resumed_at) + INTERVAL 1 HOUR
               AS outage_start,
           resumed_at
    FROM (SELECT device_id, metric_date + to_hours(metric_hour) AS resumed_at FROM hourly))
WHERE outage_start < resumed_at"""


def silent_sensor_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with no readings from a known sensor, which the availability metric omits."""
    return availability.find_missing_days(_sensor_days(spark, data_dir))


SILENT_SENSOR_DAYS_SQL = f"""{WITH_READINGS}
SELECT s.device_id, a.metric_date, max(s.metric_date) AS last_report_date,
       (a.metric_date - max(s.metric_date))::INT AS days_silent,
       any_value(s.final_date) > a.metric_date AS came_back
FROM (SELECT *, max(metric_date) OVER (PARTITION BY device_id) AS final_date FROM sensor_days) s
JOIN (SELECT DISTINCT metric_date FROM usable) a ON s.metric_date <= a.metric_date
GROUP BY s.device_id, a.metric_date HAVING max(s.metric_date) < a.metric_date"""


def turning_movement_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum daily total and heavy-vehicle volume by intersection, direction and movement."""
    return volumes.turning_movements(_read_usable_readings(spark, data_dir))


TURNING_MOVEMENT_VOLUMES_SQL = f"""{WITH_READINGS}
SELECT *, CASE WHEN sum(total_volume) OVER whole > 0
               THEN total_volume / sum(total_volume) OVER whole ELSE 0 END AS volume_share
FROM (SELECT intersection_name, metric_date, coalesce(direction, 'UNKNOWN') AS direction,
             coalesce(movement, 'UNKNOWN') AS movement, sum(volume)::BIGINT AS total_volume,
             coalesce(sum(volume) FILTER (heavy_vehicle), 0)::BIGINT AS heavy_volume
      FROM usable GROUP BY 1, 2, 3, 4)
WINDOW whole AS (PARTITION BY intersection_name, metric_date)"""


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's baseline volume by weekday and hour."""
    return volumes.weekday_hour_profile(_read_usable_readings(spark, data_dir))


WEEKDAY_HOUR_PROFILE_SQL = f"""{WITH_READINGS}
SELECT device_id, isodow(metric_date)::INT AS weekday_no, metric_hour, count(*) AS days_observed,
       avg(total_hourly_volume) AS mean_volume, median(total_hourly_volume) AS median_volume,
       max(total_hourly_volume) AS max_volume
FROM hourly GROUP BY ALL"""


def redelivery_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicates inflate daily totals and whether they shift the peak hour."""
    return readings.redelivery_inflation(_read_usable_readings(spark, data_dir))


REDELIVERY_INFLATION_SQL = f"""{WITH_READINGS}, marked AS (
    SELECT *, coalesce(record_id, 'UNKNOWN') <> 'UNKNOWN'
              AND seq > min(seq) OVER (PARTITION BY record_id) AS resent
    FROM usable
), clean_peaks AS (
    SELECT metric_date, metric_hour AS clean_peak_hour FROM marked WHERE NOT resent
    GROUP BY metric_date, metric_hour
    QUALIFY row_number() OVER (PARTITION BY metric_date ORDER BY sum(volume) DESC, metric_hour) = 1
)
SELECT metric_date, count(*) AS record_count, sum(volume)::BIGINT AS total_volume,
       count(*) FILTER (resent) AS resent_records,
       coalesce(sum(volume) FILTER (resent), 0)::BIGINT AS resent_volume, peak_hour, clean_peak_hour
FROM marked JOIN peaks USING (metric_date) LEFT JOIN clean_peaks USING (metric_date) GROUP BY ALL"""


def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each sensor's volume per record, for alert thresholds."""
    return volumes.volume_quantiles(_read_usable_readings(spark, data_dir))


def hourly_volume_forecast(
    spark: SparkSession, data_dir: str, test_days: int = 7
) -> DataFrame:
    """Model each sensor's traffic pattern and forecast its hourly volumes for held-out days."""
    return models.forecast_hourly(_read_usable_readings(spark, data_dir), test_days)


def sensor_outage_risk(
    spark: SparkSession, data_dir: str, test_days: int = 7
) -> DataFrame:
    """Predict which reporting sensors will have critical availability on the next day."""
    return models.outage_risk(_read_usable_readings(spark, data_dir), test_days)


def sensor_profile_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster sensors by their daily traffic profile."""
    return models.cluster_profiles(
        models.daily_profiles(_read_usable_readings(spark, data_dir)), clusters
    )


def hourly_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hourly volume outliers relative to each sensor's trailing median for that hour."""
    return volumes.hourly_anomalies(_read_usable_readings(spark, data_dir))


HOURLY_VOLUME_ANOMALIES_SQL = f"""{WITH_READINGS}
SELECT now.metric_date, metric_hour, device_id, now.total_hourly_volume,
       median(past.total_hourly_volume) AS usual_volume,
       greatest(mad(past.total_hourly_volume::DOUBLE), 1) AS usual_deviation,
       if(now.total_hourly_volume > usual_volume, 'spike', 'drop') AS anomaly
FROM hourly now JOIN hourly past USING (metric_hour, device_id)
WHERE now.metric_date - past.metric_date BETWEEN 1 AND 30
GROUP BY 1, 2, 3, 4
HAVING count(*) >= 7 AND abs(now.total_hourly_volume - usual_volume) > 5 * usual_deviation"""
