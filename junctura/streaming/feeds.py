"""Streaming jobs that publish export files to the traffic topic and archive its messages."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from junctura.jobs.camera_export import publish_lines
from junctura.operators.traffic import exports, messages
from junctura.session import cached, run_concurrently, shuffle_partitions
from junctura.sources.camera_csv import number_lines
from junctura.sources.outputs import BatchLog
from junctura.sources.topics import TRAFFIC_TOPIC, Topics
from junctura.streaming.runner import StreamSettings, start_stream


class ExportPublisher:
    """Cleans incoming export lines and publishes each record to the traffic topic.

    The source is a stream of numbered lines or the output of ``camera_csv.stream_export_files``,
    which also limits the input per batch. Records without a parseable timestamp default to
    ``ingest_time`` if given, or to the batch's processing time.
    """

    def __init__(
        self,
        topics: Topics,
        quarantine_dir: str,
        ingest_time: datetime | None = None,
        time_formats: Sequence[str] = (),
    ):
        self.topics = topics
        self.quarantine = BatchLog(
            topics.spark, quarantine_dir, exports.REJECTED_LINE_SCHEMA
        )
        self.ingest_time = ingest_time
        self.time_formats = time_formats

    def start(self, source: DataFrame, settings: StreamSettings) -> StreamingQuery:
        return start_stream(source, self._write, settings)

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        lines = batch if "line_no" in batch.columns else number_lines(batch)
        write_rejected = partial(self.quarantine.append, batch_id=batch_id)
        ingest_time = self.ingest_time or datetime.now()
        publish_lines(
            lines,
            self.topics,
            write_rejected,
            ingest_time,
            batch_id,
            time_formats=self.time_formats,
        )

    def current(self) -> DataFrame:
        return self.topics.read(TRAFFIC_TOPIC, "file_name string, line_no bigint")


class MessageArchive:
    """Writes each message exactly once to a typed, date-partitioned archive or to quarantine."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.archive = BatchLog(
            spark,
            f"{output_dir}/archive",
            """seq bigint, sent_at timestamp_ntz, msg_key string, metric_hour int,
               device_id string, intersection_name string, volume int, metric_date date""",
            partition_by=["metric_date"],
        )
        self.quarantine = BatchLog(
            spark, f"{output_dir}/quarantine", messages.REJECTED_MESSAGE_SCHEMA
        )
        self._writers = shuffle_partitions(spark)

    def start(self, source: DataFrame, settings: StreamSettings) -> StreamingQuery:
        decoded = messages.allow_unknown_devices(messages.decode_messages(source))
        return start_stream(decoded, self._write, settings)

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            readings = messages.accepted(batch)
            # Range partitioning writes one file for a low-volume date and splits a high-volume
            # date across tasks.
            by_date = readings.repartitionByRange(self._writers, "metric_date", "seq")
            run_concurrently(
                batch.sparkSession,
                [
                    lambda: self.archive.append(by_date, batch_id),
                    lambda: self.quarantine.append(messages.rejected(batch), batch_id),
                ],
            )

    def current(self) -> DataFrame:
        return self.archive.read()
