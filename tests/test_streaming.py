from __future__ import annotations

import json
import signal
from dataclasses import replace
from datetime import date, datetime, timedelta
from threading import Timer

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter
from junctura.plans import streams
from junctura.plans.catalog import QUERIES, get_reference_sql
from junctura.session import temporary_settings
from junctura.sources.tables import SCHEMAS
from junctura.streaming import delivery, feeds, live_metrics
from junctura.streaming.corrections import HourlyCorrectionJob
from junctura.streaming.replay import Replay, backfill
from junctura.streaming.runner import run_until_stopped
from tests.build import make_df, reading
from tests.compare import explain_plan, collect_sorted_rows

DAY = date(2025, 2, 3)
STREAM_QUERIES_WITH_SQL = [
    name
    for name in QUERIES
    if QUERIES[name].__module__ == streams.__name__ and get_reference_sql(name)
]


@pytest.fixture
def crashes(monkeypatch) -> list[int]:
    """Make a replayed job crash once, after writing its first batch but before committing it."""
    failed_batch_ids = []
    original_foreach_batch = DataStreamWriter.foreachBatch
    original_run = Replay.run

    def foreach_batch_with_crash(writer, write_batch):
        def write_then_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if not failed_batch_ids:
                failed_batch_ids.append(batch_id)
                raise RuntimeError("crash")

        return original_foreach_batch(writer, write_then_crash)

    def run_and_restart(replay, job, leave=0):
        if not failed_batch_ids:
            with pytest.raises(StreamingQueryException, match="crash"):
                original_run(replay, job, leave)
        original_run(replay, job, leave)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_crash)
    monkeypatch.setattr(Replay, "run", run_and_restart)
    return failed_batch_ids


def test_alert_is_written_in_triggering_batch(spark, tmp_path):
    device_hours = [(1, 0), (2, 9), (1, 5), (2, 10), (1, 1), (1, 1)]
    readings_df = make_df(
        spark,
        "sensor_readings",
        [reading(n, *device_hour) for n, device_hour in enumerate(device_hours)],
    )
    job = live_metrics.CriticalAlerts(spark, str(tmp_path))
    replay = Replay(readings_df, "seq", 3)
    for remaining_batches in (2, 1, 0):
        replay.run(job, remaining_batches)
    assert collect_sorted_rows(job.alerts.history()) == [
        (DAY, 1, 2, 2, 6, 1),
        (DAY, 2, 1, 1, 10, 0),
    ]
    assert collect_sorted_rows(job.current().select("device_id", "recovered")) == [
        (1, True),
        (2, False),
    ]


def test_snapshots_contain_all_groups_and_change_logs_only_updated_groups(
    spark, tmp_path
):
    readings_df = make_df(
        spark, "sensor_readings", [reading(1, device=1), reading(2, device=2)]
    )
    snapshot_job = live_metrics.HourlySnapshots(spark, str(tmp_path / "snapshots"))
    change_log_job = live_metrics.LiveAvailability(spark, str(tmp_path / "changes"))
    for job in (snapshot_job, change_log_job):
        backfill(job, readings_df, "seq", 2)
    columns = ("batch_id", "device_id")
    assert collect_sorted_rows(snapshot_job.snapshots.history().select(*columns)) == [
        (0, 1),
        (1, 1),
        (1, 2),
    ]
    assert collect_sorted_rows(change_log_job.changes.history().select(*columns)) == [
        (0, 1),
        (1, 2),
    ]


def test_late_readings_are_routed_to_side_output(spark, tmp_path):
    lateness_cutoff = datetime(2025, 2, 4, 1)
    rows = [
        reading(1, volume=3, sent_at=lateness_cutoff),
        reading(2, sent_at=lateness_cutoff + timedelta.resolution),
    ]
    job = delivery.HourlyWindowFinalizer(spark, str(tmp_path))
    totals_df = backfill(job, make_df(spark, "sensor_readings", rows), "seq", 2)
    assert collect_sorted_rows(totals_df) == [(DAY, 0, 1, 1, 3, 1, 1)]
    assert collect_sorted_rows(job.late_readings.read()) == rows[1:]
    assert collect_sorted_rows(job.late_per_batch()) == [(1, 1)]


def make_replay(spark, batches) -> Replay:
    """Build a replay that delivers each list of readings as one micro-batch."""
    rows = [(*row, batch_id) for batch_id, batch in enumerate(batches) for row in batch]
    batched_df = make_df(spark, f"{SCHEMAS['sensor_readings']}, delivery int", rows)
    replay = Replay(batched_df, "delivery", len(rows))
    assert replay.remaining == len(batches)
    return replay


def test_records_table_stores_only_redelivered_records(spark, tmp_path):
    job = HourlyCorrectionJob(spark, f"{tmp_path}/run", f"{tmp_path}/hourly")
    second_batch = [
        *map(reading, range(50, 100)),
        reading(100, volume=5, record_id="r7"),
    ]
    make_replay(spark, [list(map(reading, range(50))), second_batch]).run(job)
    assert collect_sorted_rows(job.current()) == [(DAY, 0, 1, 104, 100)]
    assert pq.read_table(tmp_path / "run/records")["record_id"].to_pylist() == ["r7"]


def test_duplicates_and_corrections_are_counted_exactly_once(spark, tmp_path, crashes):
    def make_version(record_id, seq, device, volume, **kwargs):
        return reading(seq, device, volume=volume, record_id=record_id, **kwargs)

    first_batch = [
        make_version("moved", 1, 1, 10, day=(1, 1, 1)),
        make_version("thrice", 2, 2, 1),
        *(make_version("at once", seq, 3, seq) for seq in (3, 4)),
        *[make_version("copied", 5, 4, -7)] * 2,
        make_version("overtook", 7, 5, 20),
        make_version("", 8, 6, 1, day=(9999, 12, 31), hour=23),
        make_version(None, 9, 7, 1),
        make_version("UNKNOWN", 10, 7, 2),
    ]
    second_batch = [
        make_version("moved", 11, 2**63 - 1, 11, day=(2025, 3, 9), hour=2),
        make_version("thrice", 12, 2, 2, hour=1),
        make_version("copied", 5, 4, -7),
        make_version("overtook", 6, 5, 30),
        make_version("", 13, 6, None),
        make_version(None, 14, 7, 4),
        make_version("UNKNOWN", 15, 7, 8),
    ]
    invalid_batch = [make_version("thrice", 16, None, 9)]
    last_batch = [
        make_version("thrice", 17, 2, 3, hour=2),
        make_version("at once", 18, 3, 50),
    ]
    job = HourlyCorrectionJob(spark, f"{tmp_path}/run", f"{tmp_path}/hourly")
    replay = make_replay(spark, [first_batch, second_batch, invalid_batch, last_batch])
    replay.run(job, leave=3)
    crashes.clear()
    replay.run(job)
    assert crashes == [1]
    assert collect_sorted_rows(job.current()) == [
        (DAY, 0, 3, 50, 1),
        (DAY, 0, 4, -7, 1),
        (DAY, 0, 5, 20, 1),
        (DAY, 0, 7, 15, 4),
        (DAY, 2, 2, 3, 1),
        (date(2025, 3, 9), 2, 2**63 - 1, 11, 1),
        (date.max, 23, 6, 1, 1),
    ]


def test_removes_rare_duplicates_without_shuffling_readings(
    spark, tmp_path, monkeypatch
):
    job = delivery.ReadingDeduplicator(spark, str(tmp_path))
    plans = []
    original_append = job.passed.append

    def explain_and_append(batch_df, batch_id):
        plans.append(explain_plan(batch_df))
        original_append(batch_df, batch_id)

    monkeypatch.setattr(job.passed, "append", explain_and_append)
    rows = [*map(reading, range(20)), reading(20, record_id="r3")]
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated_df = backfill(
            job, make_df(spark, "sensor_readings", rows), "seq", 1
        )
    assert collect_sorted_rows(deduplicated_df) == rows[:-1]
    (plan,) = plans
    assert plan.count("InMemoryTableScan") == 1 and "SortMergeJoin" not in plan


@pytest.mark.parametrize("large", [False, True])
def test_deduplication_preserves_first_deliveries_and_readings_without_id(
    spark, tmp_path, request, large
):
    if large:
        request.getfixturevalue("as_if_large")
    record_ids = [
        "a",
        None,
        "UNKNOWN",
        "",
        "a",
        None,
        "UNKNOWN",
        "A",
        "a ",
        "",
        *"a" * 10,
    ]
    rows = [
        reading(seq, None, volume=seq, record_id=record_id)
        for seq, record_id in enumerate(record_ids)
    ]
    identical_rows = [reading(20)] * 2
    job = delivery.ReadingDeduplicator(spark, str(tmp_path))
    make_replay(
        spark, [[*rows[:5], reading(None)], rows[5:7], [*rows[7:], *identical_rows]]
    ).run(job)
    assert collect_sorted_rows(job.current()) == [
        *rows[:4],
        *rows[5:9],
        *identical_rows,
    ]


@pytest.fixture
def messages(spark):
    payloads = [
        {"ATD Device ID": 1, "Hour": 0},
        {"Hour": 1},
        {"ATD Device ID": 1, "Hour": 1},
        [],
    ]
    rows = [
        (n, datetime(2025, 2, 3), None, json.dumps(payload))
        for n, payload in enumerate(payloads)
    ]
    return make_df(spark, "traffic_messages", rows)


def test_every_message_is_archived_or_quarantined(spark, tmp_path, messages):
    job = feeds.MessageArchive(spark, str(tmp_path))
    archived_df = backfill(job, messages, "seq", 1)
    assert collect_sorted_rows(archived_df.select("seq", "device_id")) == [
        (0, "1"),
        (1, "unknown"),
        (2, "1"),
    ]
    assert collect_sorted_rows(job.quarantine.read()) == [(3, "bad_json", "[]")]
    assert (tmp_path / "archive/batch_id=0/metric_date=2024-01-01").is_dir()


def test_sigterm_stops_stream_gracefully(spark, tmp_path, messages):
    replay = Replay(messages, "seq", 1)
    original_handler = signal.getsignal(signal.SIGTERM)
    query = feeds.MessageArchive(spark, str(tmp_path)).start(
        replay.stream, replay.settings
    )
    Timer(0.5, signal.raise_signal, [signal.SIGTERM]).start()
    run_until_stopped(query)
    assert not query.isActive and query.exception() is None
    assert signal.getsignal(signal.SIGTERM) == original_handler


def camera_messages(spark, records):
    """Build one message per ``(device, name, day, hour)`` tuple, each with a volume of 1."""
    keys = ("ATD Device ID", "Intersection Name", "Day", "Hour")
    common_fields = {"Year": 2025, "Month": 2, "Volume": 1}
    payloads = (
        json.dumps(common_fields | dict(zip(keys, record))) for record in records
    )
    rows = [
        (n, datetime(2025, 2, 3), None, payload) for n, payload in enumerate(payloads)
    ]
    return make_df(spark, "traffic_messages", rows)


def test_state_store_uses_rocksdb_and_batch_size_is_bounded(spark, tmp_path):
    readings_df = make_df(spark, "sensor_readings", map(reading, range(6)))
    replay = Replay(readings_df, "seq", 1, max_batch_rows=3)
    job = delivery.ReadingDeduplicator(spark, str(tmp_path))
    assert replay.remaining == 2
    replay.release()
    query = job.start(
        replay.stream, replace(replay.settings, trigger={"availableNow": True})
    )
    query.awaitTermination()
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    assert job.current().count() == 3
