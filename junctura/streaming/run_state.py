"""Per-run state that lets the metrics consumer update every metric incrementally from a batch."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, expr, lit

from junctura.functions.hours import first_hour, hour_bitmask
from junctura.operators.traffic.volumes import (
    READING_AGG_EXPRS,
    SENSOR_DAY_KEYS,
    SENSOR_HOUR_KEYS,
)
from junctura.session import run_concurrently
from junctura.sources.keyed_table import KeyedTable, TableSpec
from junctura.sources.scratch import materialize

_TOTALS_SPEC = TableSpec(
    """metric_date date, metric_hour int, device_id bigint, seq bigint, intersection_name string,
       volume bigint, record_count bigint, changed_in bigint""",
    SENSOR_HOUR_KEYS,
)

# ``days`` maps each of a sensor's dates to an hour bitmask, so a rename can update all its days.
_SENSORS_SPEC = TableSpec(
    """bucket int, device_id bigint, seq bigint, intersection_name string, days map<date, int>,
       before struct<intersection_name: string, days: map<date, int>>, changed_in bigint""",
    ("bucket", "device_id"),
)
_SENSOR_BUCKETS = 16

# Each sensor is counted once per date, in just one of its active hours.
_HOURS_SPEC = TableSpec(
    "metric_date date, metric_hour int, total bigint, sensors bigint",
    ("metric_date", "metric_hour"),
)

_LATEST_NAME_EXPRS = READING_AGG_EXPRS[:2]
_LAST_CHANGE_EXPR = "max(changed_in) AS changed_in"


@dataclass(frozen=True)
class BatchChanges:
    """State changes produced by one micro-batch.

    ``arrivals`` holds the batch's hourly aggregates, each with its ``first_seq``, and ``totals``
    holds the running totals for the same keys. ``days`` holds the sensor-days whose ``hours`` or
    name changed, along with ``hours_before`` and a ``new_sensor`` flag. ``hour_sums`` holds the
    hourly sums for the affected ``dates``.
    """

    arrivals: DataFrame
    totals: DataFrame
    days: DataFrame
    hour_sums: DataFrame
    dates: list[str]


class RunState:
    """Three keyed state tables. Updates are idempotent: a retried batch gives the same changes."""

    def __init__(self, spark: SparkSession, run_dir: str):
        specs = {"totals": _TOTALS_SPEC, "sensors": _SENSORS_SPEC, "hours": _HOURS_SPEC}
        tables = (
            KeyedTable(spark, f"{run_dir}/{name}", spec) for name, spec in specs.items()
        )
        created_tables = run_concurrently(
            spark, (table.create_if_missing for table in tables)
        )
        self.totals, self._sensors, self._hours = created_tables

    def fold(
        self, readings: DataFrame, batch_id: int, scratch_dir: str
    ) -> BatchChanges:
        """Merge valid readings into the state. The result is usable while ``scratch_dir`` exists."""
        batch_id_col = lit(batch_id).cast("bigint")
        hourly_groups = readings.withColumn("record_count", lit(1)).groupBy(
            *SENSOR_HOUR_KEYS
        )
        arrivals = hourly_groups.agg(
            *map(expr, [*READING_AGG_EXPRS, "min(seq) AS first_seq"])
        )
        arrivals = materialize(
            arrivals.withColumn("changed_in", batch_id_col), scratch_dir
        )
        merge_exprs = list(map(expr, [*READING_AGG_EXPRS, _LAST_CHANGE_EXPR]))
        dates, changed_days = run_concurrently(
            readings.sparkSession,
            [
                partial(self.totals.accumulate, arrivals, merge_exprs, batch_id),
                partial(self._fold_days, arrivals, batch_id, scratch_dir),
            ],
        )
        totals = self.totals.last_written().filter(col("changed_in") == batch_id_col)
        return BatchChanges(
            arrivals, totals, changed_days, self._hours.read(dates), dates
        )

    def sensor_days(self) -> DataFrame:
        """Return every sensor-day in the run with its ``hours`` and the sensor's latest name."""
        explode_expr = "explode(days) AS (metric_date, hours)"
        return self._sensors.read().selectExpr(
            "device_id", "intersection_name", explode_expr
        )

    def _fold_days(
        self, arrivals: DataFrame, batch_id: int, scratch_dir: str
    ) -> DataFrame:
        sensor_updates = (
            arrivals.groupBy(*SENSOR_DAY_KEYS, "changed_in")
            .agg(
                hour_bitmask("metric_hour").alias("hours"),
                *map(expr, _LATEST_NAME_EXPRS),
            )
            .withColumn("days", create_map("metric_date", "hours"))
            .withColumn("bucket", expr(f"pmod(hash(device_id), {_SENSOR_BUCKETS})"))
        )
        days_expr = """aggregate(collect_list(days), CAST(map() AS map<date, int>), (known, more) ->
            map_zip_with(known, more, (day, old, new) -> nvl(old, 0) | nvl(new, 0))) AS days"""
        is_stored = f"changed_in < {batch_id}"
        before_expr = (
            f"first((intersection_name, days)) FILTER (WHERE {is_stored}) AS before"
        )
        merge_exprs = list(
            map(expr, [*_LATEST_NAME_EXPRS, days_expr, before_expr, _LAST_CHANGE_EXPR])
        )
        self._sensors.accumulate(sensor_updates, merge_exprs, batch_id)
        changed_days = materialize(
            self._sensors.last_written()
            .filter(f"changed_in = {batch_id}")
            .selectExpr(
                "device_id",
                "intersection_name",
                "before IS NULL AS new_sensor",
                "before.intersection_name != intersection_name AS renamed",
                """explode(map_zip_with(days, nvl(before.days, map()), (day, now, was) ->
                       struct(now AS hours, nvl(was, 0) AS hours_before))) AS (metric_date, day)""",
            )
            .filter("renamed OR day.hours != day.hours_before")
            .select(*SENSOR_DAY_KEYS, "intersection_name", "day.*", "new_sensor"),
            scratch_dir,
        )
        volumes = arrivals.selectExpr(
            *_HOURS_SPEC.keys, "volume AS total", "0L AS sensors"
        )
        new_days = changed_days.filter("hours_before = 0")
        sensor_counts = new_days.select(
            "metric_date", first_hour(col("hours")), lit(0), lit(1)
        )
        sum_exprs = [F.sum(name).alias(name) for name in ("total", "sensors")]
        self._hours.accumulate(volumes.union(sensor_counts), sum_exprs, batch_id)
        return changed_days
