"""Maintain hourly totals over a stream with duplicate and corrected records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, expr, lit, struct
from pyspark.sql.streaming import StreamingQuery

from junctura.functions.dates import hour_start
from junctura.operators.traffic.readings import HAS_RECORD_ID, usable_readings
from junctura.operators.traffic.volumes import SENSOR_HOUR_KEYS
from junctura.session import cached
from junctura.sources.keyed_table import KeyedTable, TableSpec
from junctura.streaming.runner import (
    StreamSettings,
    split_updates_and_arrivals,
    start_stream,
    union_updates_and_arrivals,
)

_SENSOR_HOUR_SCHEMA = "metric_date date, metric_hour int, device_id bigint"
_CONTRIBUTION_EXPR = f"struct({', '.join(SENSOR_HOUR_KEYS)}, volume)"

CORRECTED_HOURLY = TableSpec(
    f"{_SENSOR_HOUR_SCHEMA}, total_hourly_volume bigint, record_count bigint",
    SENSOR_HOUR_KEYS,
    exists="record_count > 0",
)

# Current and previous contributions to the totals for each record with multiple versions.
_RECORDS_SPEC = TableSpec(
    f"""first_date date, record_id string, counted struct<{_SENSOR_HOUR_SCHEMA}, volume int>,
        replaced struct<{_SENSOR_HOUR_SCHEMA}, volume int>, changed_in bigint""",
    ("first_date", "record_id"),
)


def _version_contribution(version: str) -> str:
    """Build SQL that converts a version in streaming state to the ``_CONTRIBUTION_EXPR`` schema."""
    hour_fields = (
        f"date({version}.hour) AS metric_date, hour({version}.hour) AS metric_hour"
    )
    return f"struct({hour_fields}, {version}.device_id, {version}.volume)"


def _changed_records(readings: DataFrame) -> DataFrame:
    """Return a stream of new and updated records, with the current contribution in ``counted``.

    ``repeated`` is true once a record has multiple versions. When it first becomes true,
    ``replaced`` holds the version counted by an earlier batch, if any. In a streaming query,
    ``current_timestamp()`` is constant within a batch. It is used only to distinguish batches;
    versions are ordered by ``seq``.
    """
    hour = hour_start(col("metric_date"), col("metric_hour")).alias("hour")
    version = struct(
        "seq", current_timestamp().alias("batch"), hour, "device_id", "volume"
    )
    return (
        readings.select("record_id", version.alias("version"))
        .groupBy("record_id")
        .agg(expr("min(version) AS oldest"), expr("max(version) AS newest"))
        .selectExpr(
            "record_id",
            "date(oldest.hour) AS first_date",
            "oldest != newest AS repeated",
            f"{_version_contribution('newest')} AS counted",
            f"""CASE WHEN newest.batch != current_timestamp() THEN {_version_contribution("newest")}
                     WHEN oldest.batch != current_timestamp() THEN {_version_contribution("oldest")}
                END AS replaced""",
        )
    )


class HourlyCorrectionJob:
    """Counts the latest version of each record exactly once, however late it arrives.

    A new version may belong to another sensor or hour, so the previous version must be retracted
    from its original group. Streaming state holds each record's first version, so only records
    with multiple versions are persisted, partitioned by the first version's date. A batch
    therefore reads only those records for the affected dates. Readings without a record ID are
    always counted. Batches must arrive in ``seq`` order. ``run_dir`` and the table are tied to one
    checkpoint.
    """

    def __init__(self, spark: SparkSession, run_dir: str, table_dir: str):
        self.table = KeyedTable(spark, table_dir, CORRECTED_HOURLY).create_if_missing()
        self._records = KeyedTable(
            spark, f"{run_dir}/records", _RECORDS_SPEC
        ).create_if_missing()

    def start(self, source: DataFrame, settings: StreamSettings) -> StreamingQuery:
        readings = usable_readings(source).withColumn(
            "counted", expr(_CONTRIBUTION_EXPR)
        )
        updates = _changed_records(readings.filter(HAS_RECORD_ID))
        readings_without_id = readings.filter(f"NOT {HAS_RECORD_ID}").select("counted")
        return start_stream(
            union_updates_and_arrivals(updates, readings_without_id),
            self._write,
            settings,
            "update",
        )

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        stored_contribution = f"first(counted) FILTER (WHERE changed_in < {batch_id})"
        merge_exprs = [
            expr("max_by(counted, changed_in) AS counted"),
            expr(f"coalesce({stored_contribution}, first(replaced)) AS replaced"),
            expr("max(changed_in) AS changed_in"),
        ]
        with cached(batch):
            updates, _ = split_updates_and_arrivals(batch)
            repeated_records = updates.filter("repeated").withColumn(
                "changed_in", lit(batch_id)
            )
            self._records.accumulate(repeated_records, merge_exprs, batch_id)
            # New records and readings without an ID need no retraction; handle both in one pass.
            insert_expr = "if(NOT updated.repeated, updated.counted, arrived.counted)"
            deltas = (
                self._records.last_written()
                .filter(f"changed_in = {batch_id} AND NOT counted <=> replaced")
                .selectExpr(
                    "stack(2, counted, 1L, replaced, -1L) AS (reading, record_count)"
                )
                .union(batch.selectExpr(insert_expr, "1L"))
                .filter("reading IS NOT NULL")
                .selectExpr("reading.*", "record_count")
                .withColumn("total_hourly_volume", expr("volume * record_count"))
            )
            sum_exprs = [
                F.sum(name).alias(name)
                for name in ("total_hourly_volume", "record_count")
            ]
            self.table.accumulate(deltas, sum_exprs, batch_id)

    def current(self) -> DataFrame:
        return self.table.read()
