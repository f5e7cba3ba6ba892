"""Daily sensor availability metrics and outage detection.

``reporting_hours`` aggregates readings to one row per sensor and date, which the other
operators take as input. A window partitioned by sensor therefore holds one row per calendar
day, regardless of how many readings that sensor sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    coalesce,
    col,
    expr,
    lag,
    lit,
    when,
)

from junctura.functions.dates import hour_start
from junctura.functions.hours import (
    HOURS_PER_DAY,
    availability_status,
    first_hour,
    hour_bit,
    hour_bitmask,
    last_hour,
)
from junctura.operators.traffic.volumes import SENSOR_DAY_KEYS


def reporting_hours(readings: DataFrame) -> DataFrame:
    """Return a bitmask of ``hours`` with usable readings per sensor and date. Supports streaming."""
    return readings.groupBy(*SENSOR_DAY_KEYS).agg(
        hour_bitmask("metric_hour").alias("hours")
    )


def reporting_hours_with_names(readings: DataFrame) -> DataFrame:
    """Return ``reporting_hours`` with each sensor's latest intersection name across all dates.

    The name is a grouping key in the first aggregation, because a string in the aggregation
    buffer would force a sort of all readings.
    """
    sensor_days = (
        readings.groupBy(*SENSOR_DAY_KEYS, "intersection_name")
        .agg(hour_bitmask("metric_hour").alias("hours"), expr("max(seq) AS seq"))
        .repartition("device_id")
        .groupBy("device_id", "metric_date")
        .agg(
            expr("bit_or(hours) AS hours"),
            expr("max_by(intersection_name, seq) AS name"),
            expr("max(seq) AS seq"),
        )
    )
    latest_name_expr = (
        "max_by(name, seq) OVER (PARTITION BY device_id) AS intersection_name"
    )
    return sensor_days.selectExpr(*SENSOR_DAY_KEYS, latest_name_expr, "hours")


def compute_daily_availability(
    sensor_days: DataFrame, full_day: bool = False
) -> DataFrame:
    """Replace the ``hours`` bitmask with daily availability metrics and status.

    By default, a day is treated as in progress: it is measured against the hours up to its last
    report, and ``gaps_detected`` counts the missing ones. With ``full_day``, all 24 are expected.
    """
    hours_mask = col("hours")
    actual_hours = col("actual_hours")
    expected_hours = col("expected_hours")
    last_seen_hour = last_hour(hours_mask)
    hour_counts = sensor_days.withColumns(
        {
            "expected_hours": lit(HOURS_PER_DAY) if full_day else last_seen_hour + 1,
            "actual_hours": bit_count(hours_mask),
        }
    )
    metric_cols = {
        "availability_percentage": (actual_hours * 100 / expected_hours).cast(
            "decimal(5,2)"
        ),
        "status": availability_status(actual_hours, expected_hours),
        "first_seen_hour": first_hour(hours_mask),
        "last_seen_hour": last_seen_hour,
    }
    if not full_day:
        metric_cols["gaps_detected"] = expected_hours - actual_hours
    return hour_counts.withColumns(metric_cols).drop("hours")


def status_counts(sensor_days: DataFrame) -> DataFrame:
    """Count sensors per date by live and end-of-day status."""
    hours_mask = col("hours")
    actual_hours = bit_count(hours_mask)
    return sensor_days.groupBy(
        "metric_date",
        availability_status(actual_hours, last_hour(hours_mask) + 1).alias(
            "elapsed_status"
        ),
        availability_status(actual_hours, lit(HOURS_PER_DAY)).alias("full_day_status"),
    ).agg(expr("count(*) AS sensors"))


def critical_alerts(sensor_days: DataFrame) -> DataFrame:
    """Return sensor-days whose live status is CRITICAL, with each date's critical sensor count."""
    alerts = (
        compute_daily_availability(sensor_days)
        .filter("status = 'CRITICAL'")
        .select(
            *SENSOR_DAY_KEYS,
            "actual_hours",
            "expected_hours",
            "availability_percentage",
        )
    )
    daily_counts = alerts.groupBy("metric_date").agg(
        expr("count(*) AS critical_sensors")
    )
    return alerts.join(broadcast(daily_counts), "metric_date")


def find_outages(sensor_days: DataFrame) -> DataFrame:
    """Return each run of consecutive missing hours between two reports from a sensor."""
    hours_mask = col("hours")
    day_start_hour = expr(f"unix_date(metric_date) * {HOURS_PER_DAY}")
    earlier_hours_mask = hours_mask.bitwiseAND(hour_bit("hour") - 1)
    previous_report_hour = when(
        earlier_hours_mask != 0, day_start_hour + last_hour(earlier_hours_mask)
    )
    sensor_window = Window.partitionBy("device_id").orderBy("metric_date")
    gaps = (
        sensor_days.withColumn(
            "before_today",
            lag(day_start_hour + last_hour(hours_mask)).over(sensor_window),
        )
        .withColumn("hour", expr(f"explode(sequence(0, {HOURS_PER_DAY - 1}))"))
        .filter("bit_get(hours & ~shiftleft(hours, 1), hour) = 1")
        .select(
            "device_id",
            (coalesce(previous_report_hour, "before_today") + 1).alias("silent_from"),
            (day_start_hour + col("hour")).alias("resumed"),
        )
    )
    epoch = expr("date_from_unix_date(0)")
    return gaps.filter("silent_from < resumed").select(
        "device_id",
        hour_start(epoch, "silent_from").alias("outage_start"),
        hour_start(epoch, "resumed").alias("resumed_at"),
        expr("bigint(resumed - silent_from) AS missing_hours"),
    )


def find_missing_days(sensor_days: DataFrame) -> DataFrame:
    """Return the dates on which a previously seen sensor did not report but other sensors did.

    Dates with data are indexed, and each report is exploded into the indices up to the sensor's
    next report, so only missing days are generated. The broadcast is limited to one row per date.
    """
    calendar = broadcast(
        sensor_days.select("metric_date")
        .distinct()
        .selectExpr(
            "metric_date",
            "row_number() OVER (ORDER BY metric_date) AS day_no",
            "int(count(*) OVER ()) AS last_day_no",
        )
    )
    reports = sensor_days.join(calendar, "metric_date").selectExpr(
        "*",
        "lead(day_no) OVER (PARTITION BY device_id ORDER BY day_no) - 1 AS back_after",
    )
    missing_days = reports.filter(
        "day_no < coalesce(back_after, last_day_no)"
    ).selectExpr(
        "device_id",
        "metric_date AS last_report_date",
        "back_after IS NOT NULL AS came_back",
        "explode(sequence(day_no + 1, coalesce(back_after, last_day_no))) AS day_no",
    )
    return missing_days.join(calendar, "day_no").selectExpr(
        "device_id",
        "metric_date",
        "last_report_date",
        "datediff(metric_date, last_report_date) AS days_silent",
        "came_back",
    )
