from __future__ import annotations

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from junctura.sources import scratch
from junctura.sources.outputs import BatchLog, VersionedFolder
from tests.build import make_df
from tests.compare import collect_sorted_rows

MONDAY = date(2025, 2, 3)
TUESDAY = date(2025, 2, 4)
THEN = datetime(2025, 3, 9, 2, 30)
NOW = datetime(2025, 4, 1)
TABLE_SCHEMA = "metric_date date, k int, v int"


def test_failed_write_preserves_previous_version_and_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    output = VersionedFolder(spark, str(tmp_path))
    with output.replace() as path:
        spark.range(3).write.parquet(path)
    with pytest.raises(PySparkException), output.replace() as path:
        spark.range(9).write.parquet(f"{path}/first")
        spark.range(9).selectExpr("1 div (id - 8)").write.parquet(f"{path}/second")
    assert spark.read.parquet(output.current()).count() == 3
    assert sorted(child.name for child in tmp_path.iterdir()) == [
        "notes.txt",
        "version=1",
    ]


def test_batch_log_append_is_idempotent(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log"), "k int, v int")
    assert (
        collect_sorted_rows(log.read()) == collect_sorted_rows(log.last_batch()) == []
    )
    for batch_id, rows in [(9, [(1, 1), (2, 1)]), (10, [(1, 2)]), (10, [(1, 2)])]:
        log.append(make_df(spark, "k int, v int", rows), batch_id)
    assert collect_sorted_rows(log.read()) == [(1, 1), (1, 2), (2, 1)]
    assert collect_sorted_rows(log.latest_by(["k"])) == [(1, 2), (2, 1)]
    assert collect_sorted_rows(log.last_batch()) == [(1, 2)]


def test_work_folder_uses_scratch_root_and_is_cleaned_up(spark):
    with scratch.work_folder(spark, "test") as folder:
        assert folder.startswith(scratch.get_scratch_root(spark))
        assert scratch.materialize(spark.range(5), folder).count() == 5
    assert not Path(folder.removeprefix("file:")).exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))


def test_local_scratch_root_falls_back_to_warehouse_dir(monkeypatch):
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "/warehouse"}, sparkContext=context
    )
    monkeypatch.delenv(scratch.LOCAL_SCRATCH_ENV_VAR, raising=False)
    assert scratch.get_scratch_root(session) == "/warehouse"
    monkeypatch.setenv(scratch.LOCAL_SCRATCH_ENV_VAR, "/elsewhere")
    assert scratch.get_scratch_root(session) == "/elsewhere"
