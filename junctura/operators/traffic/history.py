"""Point-in-time history of the hourly metrics, in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from junctura.operators.ordering import (
    range_bounds,
    range_slice,
    with_position,
    with_running_sums,
)
from junctura.operators.skew import SkewedKeys
from junctura.operators.traffic.readings import usable_readings
from junctura.operators.traffic.volumes import SENSOR_HOUR_KEYS

# Maximum number of snapshots of one sensor-hour summed by a single task.
SNAPSHOTS_PER_PIECE = 10_000

_RUNNING = (
    "running_total",
    "running_count",
    "running_total / running_count AS running_average",
)


def _has_skewed_hour(readings: DataFrame) -> bool:
    """Return whether any sensor-hour is too large for one task, e.g. due to a stuck clock."""
    keyed_readings = usable_readings(readings).withColumn(
        "_group", xxhash64(*SENSOR_HOUR_KEYS)
    )
    return bool(SkewedKeys.find(keyed_readings, "_group").values)


def rolling_hourly(readings: DataFrame) -> DataFrame:
    """Compute the running total, count and mean per sensor-hour after each usable reading."""
    is_skewed = _has_skewed_hour(readings)
    bucket = range_slice("seq", range_bounds(readings, "seq")) if is_skewed else None
    valid_readings = usable_readings(readings).select(
        "seq", *SENSOR_HOUR_KEYS, "volume"
    )
    sum_exprs = {"running_total": "volume", "running_count": "1"}
    running_totals = with_running_sums(
        valid_readings, SENSOR_HOUR_KEYS, "seq", bucket, sum_exprs
    )
    return running_totals.selectExpr("seq", *SENSOR_HOUR_KEYS, *_RUNNING)


def snapshot_changes(readings: DataFrame, every: int = 50) -> DataFrame:
    """Return the sensor-hours that change in each snapshot, taken once per ``every`` readings.

    Unusable readings count towards the snapshot interval. The running metrics are cumulative
    across snapshots.
    """
    changes = (
        usable_readings(with_position(readings, "seq"))
        .groupBy(
            expr(f"(position - 1) div {every:d} + 1 AS snapshot_no"), *SENSOR_HOUR_KEYS
        )
        .agg(expr("sum(volume) AS volume"), expr("count(*) AS records"))
    )
    is_skewed = _has_skewed_hour(readings)
    bucket = expr(f"snapshot_no div {SNAPSHOTS_PER_PIECE}") if is_skewed else None
    sum_exprs = {"running_total": "volume", "running_count": "records"}
    running_totals = with_running_sums(
        changes, SENSOR_HOUR_KEYS, "snapshot_no", bucket, sum_exprs
    )
    return running_totals.selectExpr("snapshot_no", *SENSOR_HOUR_KEYS, *_RUNNING)
