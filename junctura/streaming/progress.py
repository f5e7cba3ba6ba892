"""Report consumer progress at fixed message intervals, independent of batch boundaries.

Apart from the message count, counters change only on the first message of a sensor-hour. A
batch's reports are therefore the previous report plus running sums over those first messages.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, desc, expr, lit

from junctura.functions.hours import (
    availability_status,
    hour_bit,
    hour_bitmask,
    last_hour,
)
from junctura.operators.ordering import with_position, with_running_sums
from junctura.operators.traffic.volumes import SENSOR_DAY_KEYS
from junctura.sources.keyed_table import KeyedTable
from junctura.sources.outputs import BatchLog
from junctura.sources.scratch import materialize
from junctura.streaming.run_state import BatchChanges

_CUMULATIVE_COLUMNS = ("hourly_groups", "active_sensors", "critical_sensor_days")
_SCHEMA = """
    last_seq bigint, report_date date, records_processed bigint, hourly_groups bigint,
    active_sensors bigint, critical_sensor_days bigint, critical_today bigint"""

# Number of reports per task when computing running sums.
_REPORTS_PER_BUCKET = 1 << 16


class ProgressReports:
    """Emits a report every N messages (including rejected ones) and after the last message.

    A report's date is the date on which its last message was sent. ``critical_today`` counts the
    CRITICAL rows for that date in the availability table, whether or not this run wrote them.
    """

    def __init__(
        self, spark: SparkSession, path: str, availability_table: KeyedTable, every: int
    ):
        self._log = BatchLog(spark, path, _SCHEMA)
        self._availability = availability_table
        self._every = every

    def append(
        self, batch: DataFrame, changes: BatchChanges, batch_id: int, work_dir: str
    ) -> Row:
        """Append a batch's reports and return the last one.

        Must be called before the batch is written to the availability table.
        """
        previous_report = self._last_report(before=batch_id) or defaultdict(int)
        numbered_messages = materialize(
            with_position(batch.select("seq", "sent_at"), "seq").selectExpr(
                "seq",
                "date(sent_at) AS report_date",
                f"position + {previous_report['records_processed']} AS records_processed",
                f"(records_processed - 1) div {self._every:d} AS report_no",
                f"records_processed % {self._every:d} = 0 OR position = total_rows AS is_last",
            ),
            work_dir,
        )
        report_expr = (
            "struct(seq AS last_seq, report_date, records_processed) AS report"
        )
        report_boundaries = numbered_messages.filter("is_last").selectExpr(
            "report_date metric_date", "report_no", report_expr
        )
        stored_availability = self._availability.read(
            self._availability.parts_of(report_boundaries)
        )
        stored_critical = stored_availability.filter("status = 'CRITICAL'")
        events = self._steps(changes).join(
            numbered_messages.select("seq", "report_no"), "seq"
        )
        for extra_events in (
            report_boundaries,
            stored_critical.selectExpr(
                "metric_date", "-1L report_no", "1L critical_today"
            ),
        ):
            events = events.unionByName(extra_events, allowMissingColumns=True)
        cumulative_exprs = {
            name: col(name) + previous_report[name] for name in _CUMULATIVE_COLUMNS
        }
        self._log.append(
            _running_totals_by_report(events, work_dir).withColumns(cumulative_exprs),
            batch_id,
        )
        return self._last_report(before=batch_id + 1)

    def read(self) -> DataFrame:
        """Return all interval reports plus the latest end-of-batch report."""
        last_report = self._last_report()
        processed_count = last_report.records_processed if last_report else 0
        condition = f"records_processed % {self._every:d} = 0 OR records_processed = {processed_count}"
        return self._log.read().filter(condition)

    def _last_report(self, before: int | None = None) -> Row | None:
        return self._log.last_batch(before).orderBy(desc("records_processed")).first()

    def _steps(self, changes: BatchChanges) -> DataFrame:
        """Compute the counter deltas for the first message of each new hourly group."""
        stored_availability = self._availability.read(
            changes.dates, matching=changes.days.select(*SENSOR_DAY_KEYS)
        )
        running_window = Window.partitionBy(*SENSOR_DAY_KEYS).orderBy("first_seq")
        mask_after = col("after")
        mask_before = col("after") - hour_bit("metric_hour")
        was_stored_critical = col("status").eqNullSafe("CRITICAL") & (mask_before == 0)
        critical_delta = _is_critical(mask_after).cast("long") - _is_critical(
            mask_before
        ).cast("long")
        sensor_first_seq = F.min("first_seq").over(Window.partitionBy("device_id"))
        is_first_sensor_message = col("new_sensor") & (
            col("first_seq") == sensor_first_seq
        )
        return (
            changes.arrivals.select(*SENSOR_DAY_KEYS, "metric_hour", "first_seq")
            .join(changes.days, list(SENSOR_DAY_KEYS))
            .filter("bit_get(hours_before, metric_hour) = 0")
            .join(
                stored_availability.select(*SENSOR_DAY_KEYS, "status"),
                list(SENSOR_DAY_KEYS),
                "left",
            )
            .withColumn(
                "after",
                col("hours_before") + hour_bitmask("metric_hour").over(running_window),
            )
            .select(
                col("first_seq").alias("seq"),
                "metric_date",
                lit(1).alias("hourly_groups"),
                is_first_sensor_message.cast("long").alias("active_sensors"),
                critical_delta.alias("critical_sensor_days"),
                (critical_delta - was_stored_critical.cast("long")).alias(
                    "critical_today"
                ),
            )
        )


def _running_totals_by_report(events: DataFrame, work_dir: str) -> DataFrame:
    """Compute running totals of the events up to each ``report``.

    ``critical_today`` covers only the report's date; the other counters cover all dates.
    """
    counters = [*_CUMULATIVE_COLUMNS, "critical_today"]
    report_deltas = (
        events.withColumn("scope", expr("explode(array('all', string(metric_date)))"))
        .groupBy("scope", "report_no")
        .agg(
            F.max("report").alias("report"),
            *(expr(f"nvl(sum({n}), 0) _{n}") for n in counters),
        )
    )
    bucket = expr(f"report_no div {_REPORTS_PER_BUCKET}")
    sum_columns = {n: f"_{n}" for n in counters}
    running_totals = with_running_sums(
        materialize(report_deltas, work_dir),
        ["scope"],
        "report_no",
        bucket,
        sum_columns,
    )
    agg_exprs = (
        f"max({n}) FILTER (WHERE (scope = 'all') = {n in _CUMULATIVE_COLUMNS}) AS {n}"
        for n in counters
    )
    return (
        running_totals.dropna()
        .groupBy("report")
        .agg(*map(expr, agg_exprs))
        .select("report.*", *counters)
    )


def _is_critical(hour_mask: Column) -> Column:
    status = availability_status(bit_count(hour_mask), last_hour(hour_mask) + 1)
    return (hour_mask != 0) & (status == "CRITICAL")
