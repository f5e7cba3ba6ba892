"""Serialization of metrics as tagged JSON events for downstream consumers."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, from_json, lit

from junctura.operators.traffic.messages import json_object
from junctura.sources.metric_store import (
    AVAILABILITY,
    DAILY_PEAKS,
    HOURLY,
    METRIC_TABLES,
)


@dataclass(frozen=True)
class EventSpec:
    """A metric's topic, event tags, primary value field (``headline``) and field renames."""

    topic: str
    metric_type: str
    update_frequency: str
    headline: str
    renamed: Mapping[str, str] = field(default_factory=dict)


# The topic names, tags and field names that subscribers rely on, keyed by metric table.
EVENT_SPECS = {
    HOURLY: EventSpec(
        topic="hourly-rolling-metrics",
        metric_type="batch_hourly_rolling_average",
        update_frequency="every_batch",
        headline="current_total_volume",
        renamed={
            "metric_hour": "hour",
            "total_hourly_volume": "current_total_volume",
            "record_count": "current_record_count",
            "average_per_record": "current_average_per_record",
        },
    ),
    DAILY_PEAKS: EventSpec(
        topic="daily-peak-metrics",
        metric_type="daily_peak_hour_all_sensors",
        update_frequency="every_10_seconds",
        headline="peak_hour_volume",
    ),
    AVAILABILITY: EventSpec(
        topic="sensor-availability-metrics",
        metric_type="batch_sensor_availability",
        update_frequency="every_10_seconds",
        headline="actual_hours_active",
        renamed={
            "expected_hours": "hours_elapsed_today",
            "actual_hours": "actual_hours_active",
        },
    ),
}


def to_events(metric: str, df: DataFrame, published_at: datetime) -> DataFrame:
    """Serialize each metric row as a JSON message with a key like ``2025-02-03|7|10007``."""
    spec = EVENT_SPECS[metric]
    column_mapping = {"metric_date": "date", **spec.renamed}
    renamed = df.withColumnsRenamed(column_mapping)
    key_sql = ", ".join(
        f"string({column_mapping.get(key, key)})" for key in METRIC_TABLES[metric].keys
    )
    payload = json_object(
        lit(published_at.isoformat()).alias("timestamp"),
        *renamed.columns,
        lit(spec.metric_type).alias("metric_type"),
        lit(spec.update_frequency).alias("update_frequency"),
    )
    return renamed.select(
        expr(f"concat_ws('|', {key_sql}) AS msg_key"), payload.alias("payload")
    )


def parse_events(metric: str, messages: DataFrame) -> DataFrame:
    """Parse the tags and ``headline`` value from each published event's JSON payload."""
    spec = EVENT_SPECS[metric]
    schema = f"metric_type string, update_frequency string, {spec.headline} bigint"
    return messages.withColumn("event", from_json("payload", schema)).selectExpr(
        f"'{spec.topic}' AS topic",
        "msg_key AS event_key",
        "event.metric_type",
        "event.update_frequency",
        f"event.{spec.headline} AS headline",
        "payload",
    )
