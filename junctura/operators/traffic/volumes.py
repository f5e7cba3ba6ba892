"""Traffic volume aggregations by sensor, hour and day. All operators expect usable readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bround, col, count, expr, lit, percentile_approx, when

from junctura.functions.hours import hour_label
from junctura.functions.numbers import decimal_quotient, ratio_or_zero
from junctura.functions.text import fill_unknown

SENSOR_DAY_KEYS = ("metric_date", "device_id")
SENSOR_HOUR_KEYS = ("metric_date", "metric_hour", "device_id")

# Expressions that aggregate readings, or merge partial aggregates, into one row per key.
READING_AGG_EXPRS = (
    "max(seq) AS seq",
    "max_by(intersection_name, seq) AS intersection_name",
    "sum(volume) AS volume",
    "sum(record_count) AS record_count",
)


def sensor_hourly_totals(readings: DataFrame) -> DataFrame:
    """Aggregate readings to one row per sensor-hour with a ``record_count``. Supports streaming.

    Peaks and availability are the same whether computed from these totals or from the readings,
    so one pass over the readings can feed all three metrics.
    """
    readings_with_count = readings.withColumn("record_count", lit(1))
    return readings_with_count.groupBy(*SENSOR_HOUR_KEYS).agg(
        *map(expr, READING_AGG_EXPRS)
    )


def hourly_metrics(hourly_totals: DataFrame) -> DataFrame:
    """Return the total, count, mean and latest intersection name from ``sensor_hourly_totals``."""
    return hourly_totals.selectExpr(
        *SENSOR_HOUR_KEYS,
        "intersection_name",
        "volume AS total_hourly_volume",
        "record_count",
        "volume / record_count AS average_per_record",
    )


def hour_totals(readings: DataFrame) -> DataFrame:
    """Compute the network-wide volume and number of reporting sensors per hour."""
    return readings.groupBy("metric_date", "metric_hour").agg(
        expr("sum(volume) AS total_volume"),
        expr("count(DISTINCT device_id) AS reporting_sensors"),
    )


def device_day_totals(readings: DataFrame) -> DataFrame:
    """Compute the total volume and reading count per active sensor and date."""
    return readings.groupBy(*SENSOR_DAY_KEYS).agg(
        expr("sum(volume) AS total_volume"), expr("count(*) AS record_count")
    )


def daily_peaks(readings: DataFrame) -> DataFrame:
    """Find each day's network-wide peak hour and compare it with the mean of hours with data.

    Ties go to the earliest hour. Grouping sets aggregate by hour and by sensor in a single pass.
    """
    grouped = readings.groupingSets(
        [["metric_date", "metric_hour"], list(SENSOR_DAY_KEYS)], *SENSOR_HOUR_KEYS
    )
    is_sensor_row = expr("int(grouping(metric_hour)) AS sensors")
    return daily_peaks_from_totals(
        grouped.agg(expr("sum(volume) AS total"), is_sensor_row)
    )


def daily_peaks_from_totals(totals: DataFrame) -> DataFrame:
    """Compute ``daily_peaks`` from each hour's pre-aggregated ``total``.

    ``sensors`` is summed over each date's rows to give the active sensor count.
    """
    hourly_filter = "FILTER (WHERE metric_hour IS NOT NULL)"
    daily_stats = totals.groupBy("metric_date").agg(
        expr(
            f"max_by(metric_hour, (total, -metric_hour)) {hourly_filter} AS peak_hour"
        ),
        expr(f"max(total) {hourly_filter} AS peak_hour_volume"),
        expr(f"sum(total) {hourly_filter} AS total_daily_volume"),
        expr("int(count(metric_hour)) AS hours_with_data"),
        expr("sum(sensors) AS active_sensors_count"),
    )
    daily_volume = col("total_daily_volume")
    hour_count = col("hours_with_data")
    peak_ratio = when(
        daily_volume > 0,
        decimal_quotient(col("peak_hour_volume") * hour_count, daily_volume),
    )
    return daily_stats.select(
        "metric_date",
        "peak_hour",
        "peak_hour_volume",
        hour_label(col("peak_hour")).alias("peak_hour_description"),
        daily_volume,
        hour_count,
        "active_sensors_count",
        bround(decimal_quotient(daily_volume, hour_count), 2)
        .cast("double")
        .alias("average_hourly_volume"),
        bround(peak_ratio.otherwise(0), 2)
        .cast("double")
        .alias("peak_vs_average_ratio"),
    )


def daily_peak_sensors(readings: DataFrame) -> DataFrame:
    """Return the sensor with the highest volume on each day. Ties go to the smallest id."""
    return (
        device_day_totals(readings)
        .groupBy("metric_date")
        .agg(
            expr("min_by(device_id, (-total_volume, device_id)) AS peak_sensor_id"),
            expr("max(total_volume) AS peak_sensor_volume"),
        )
    )


def latest_names(readings: DataFrame) -> DataFrame:
    """Return each sensor's latest intersection name by arrival order.

    The name is a grouping key in the first aggregation, because a string in the aggregation
    buffer would force a sort of all readings.
    """
    sensor_names = readings.groupBy("device_id", "intersection_name").agg(
        expr("max(seq) AS seq")
    )
    return sensor_names.groupBy("device_id").agg(
        expr("max_by(intersection_name, seq) AS intersection_name"),
        expr("max(seq) AS last_seq"),
    )


def turning_movements(readings: DataFrame) -> DataFrame:
    """Compute daily total and heavy-vehicle volumes by intersection, direction and movement."""
    movements = (
        readings.withColumns(
            {column: fill_unknown(column) for column in ("direction", "movement")}
        )
        .groupBy("intersection_name", "metric_date", "direction", "movement")
        .agg(
            expr("sum(volume) AS total_volume"),
            expr("sum(if(heavy_vehicle, volume, 0)) AS heavy_volume"),
        )
    )
    intersection_total = expr(
        "sum(total_volume) OVER (PARTITION BY intersection_name, metric_date)"
    )
    return movements.withColumn(
        "volume_share", ratio_or_zero(col("total_volume"), intersection_total)
    )


def weekday_hour_profile(readings: DataFrame) -> DataFrame:
    """Compute each sensor's hourly volume statistics by weekday (Monday is 1) and hour.

    The exact median is safe here because each group holds only one total per week.
    """
    hourly_totals = readings.groupBy(*SENSOR_HOUR_KEYS).agg(
        expr("sum(volume) AS total")
    )
    weekday = expr("weekday(metric_date) + 1 AS weekday_no")
    return hourly_totals.groupBy("device_id", weekday, "metric_hour").agg(
        expr("count(*) AS days_observed"),
        expr("avg(total) AS mean_volume"),
        expr("median(total) AS median_volume"),
        expr("max(total) AS max_volume"),
    )


def volume_quantiles(
    readings: DataFrame, percentiles: Sequence[int] = (50, 95, 99), accuracy: int = 1000
) -> DataFrame:
    """Estimate percentiles of each sensor's volume per reading, with rank error ``1 / accuracy``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    sensor_quantiles = readings.groupBy("device_id").agg(
        lit(list(percentiles)).alias("percentile_no"),
        count("*").alias("record_count"),
        percentile_approx("volume", probabilities, accuracy).alias("approx_volume"),
    )
    return sensor_quantiles.selectExpr(
        "device_id", "record_count", "inline(arrays_zip(percentile_no, approx_volume))"
    ).select(*sensor_quantiles.columns)


def hourly_anomalies(
    readings: DataFrame,
    history_days: int = 30,
    min_history: int = 7,
    mad_threshold: float = 5,
) -> DataFrame:
    """Return the sensor-hours with anomalous volume, labelled ``spike`` or ``drop``.

    The baseline is the median of the same hour over the preceding ``history_days``. An anomaly
    differs from it by more than ``mad_threshold`` times the median absolute deviation (MAD),
    which has a lower bound of 1. Hours without readings are excluded from the history. Each
    window holds only one total per day, so the exact medians are safe.
    """

    def build_median_expr(sorted_array: str) -> str:
        middle_values = (
            f"double(get({sorted_array}, (size({sorted_array}) - {n}) >> 1))"
            for n in (0, 1)
        )
        return f"({' + '.join(middle_values)}) / 2"

    history_expr = f"""sort_array(collect_list(total_hourly_volume) OVER (
        PARTITION BY device_id, metric_hour ORDER BY unix_date(metric_date)
        RANGE BETWEEN {history_days:d} PRECEDING AND 1 PRECEDING))"""
    return (
        readings.groupBy(*SENSOR_HOUR_KEYS)
        .agg(expr("sum(volume) AS total_hourly_volume"))
        .withColumn("history", expr(history_expr))
        .filter(f"size(history) >= {min_history:d}")
        .withColumn("usual_volume", expr(build_median_expr("history")))
        .withColumn(
            "gaps", expr("sort_array(transform(history, v -> abs(v - usual_volume)))")
        )
        .withColumn(
            "usual_deviation", expr(f"greatest({build_median_expr('gaps')}, 1)")
        )
        .filter(
            f"abs(total_hourly_volume - usual_volume) > {mad_threshold} * usual_deviation"
        )
        .withColumn(
            "anomaly", expr("if(total_hourly_volume > usual_volume, 'spike', 'drop')")
        )
        .drop("history", "gaps")
    )
