"""Output directories with atomic commits. Each assumes a single writer at a time."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct

from junctura.session import current_stream_id
from junctura.sources import files

# A stream adds thousands of directories a day, so periodically save the latest number as a hint.
_HINT_FILE = "_recent.json"
_HINT_INTERVAL = 16


def list_folder_numbers(spark: SparkSession, path: str, label: str) -> list[int]:
    """Return *n* for each ``path/label=n`` directory, in ascending order."""
    prefix = f"{label}="
    names = (name for name in files.list_folder(spark, path) if name.startswith(prefix))
    return sorted(int(name.removeprefix(prefix)) for name in names)


def latest_folder_number(spark: SparkSession, path: str, label: str) -> int:
    """Return the highest directory number committed by ``next_folder``, or 0 if none exists."""
    try:
        number = files.read_json(spark, f"{path}/{_HINT_FILE}")[label]
    except (Py4JJavaError, ValueError):
        # The hint file does not exist yet or is being written concurrently.
        number = 0
    if not (number and files.exists(spark, f"{path}/{label}={number}")):
        return max(list_folder_numbers(spark, path, label), default=0)
    while files.exists(spark, f"{path}/{label}={number + 1}"):
        number += 1
    return number


@contextmanager
def next_folder(spark: SparkSession, path: str, label: str) -> Iterator[str]:
    """Yield a staging path and commit it as the next ``path/label=n`` if the block succeeds."""
    number = latest_folder_number(spark, path, label) + 1
    with files.staged(spark, f"{path}/{label}={number}") as staging_path:
        yield staging_path
    if number % _HINT_INTERVAL == 0:
        files.write_json(spark, f"{path}/{_HINT_FILE}", {label: number}, overwrite=True)


def claim_for_stream(spark: SparkSession, path: str) -> None:
    """Record the first streaming query that writes to ``path`` as its owner and reject others.

    Another query's batch IDs would restart at 0, so its batches would be mistaken for retries.
    """
    marker_path = f"{path}/_stream.json"
    owner = {"stream": current_stream_id(spark)}
    if not files.exists(spark, marker_path):
        with files.staged(spark, marker_path) as staging_path:
            files.write_json(spark, staging_path, owner)
    elif files.read_json(spark, marker_path) != owner:
        raise ValueError(f"{path} was written by a stream with another checkpoint")


class VersionedFolder:
    """A versioned output that is fully replaced on each run.

    Each run writes ``path/version=n``, and the highest version is current. A failed run leaves
    the previous version current, and files in use by readers are not removed. Old versions
    are left to the storage retention policy, which must delete the oldest first.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def old_versions(self) -> list[int]:
        """Return the versions that are no longer needed to resolve the latest version."""
        return list_folder_numbers(self.spark, self.path, "version")[
            : -2 * _HINT_INTERVAL
        ]

    def latest_version(self) -> int:
        """Return the current version number, or 0 if nothing has been written."""
        return latest_folder_number(self.spark, self.path, "version")

    def version_path(self, version: int) -> str:
        return f"{self.path}/version={version}"

    def current(self) -> str:
        """Return the path of the current version."""
        version = self.latest_version()
        if not version:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return self.version_path(version)

    def replace(self) -> AbstractContextManager[str]:
        """Yield a staging path and commit it as the current version if the block succeeds."""
        return next_folder(self.spark, self.path, "version")


class BatchLog:
    """An append-only Parquet table with one ``path/batch_id=n`` partition per micro-batch.

    Appends are idempotent: a retried batch adds nothing if its partition already exists.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = list(partition_by)

    def append(self, df: DataFrame, batch_id: int) -> None:
        claim_for_stream(self.spark, self.path)
        # A retried batch must still be fully computed so that Spark commits the streaming state.
        batch_path = f"{self.path}/batch_id={batch_id}"
        with suppress(FileExistsError), files.staged(
            self.spark, batch_path
        ) as staging_path:
            df.write.parquet(staging_path, partitionBy=self.partition_by)

    def batch_ids(self) -> list[int]:
        return list_folder_numbers(self.spark, self.path, "batch_id")

    def history(self) -> DataFrame:
        """Return all rows with their ``batch_id``."""
        reader = self.spark.read.schema(f"{self.schema}, batch_id bigint")
        return reader.parquet(self.path) if self.batch_ids() else reader.parquet()

    def read(self) -> DataFrame:
        return self.history().drop("batch_id")

    def last_batch(self, before: int | None = None) -> DataFrame:
        """Return the latest batch, for logs where each batch is a full snapshot."""
        if before and files.exists(self.spark, f"{self.path}/batch_id={before - 1}"):
            batch_ids = [before - 1]
        else:
            batch_ids = [n for n in self.batch_ids() if before is None or n < before]
        latest_paths = [f"{self.path}/batch_id={n}" for n in batch_ids[-1:]]
        return self.spark.read.schema(self.schema).parquet(*latest_paths)

    def latest_by(self, keys: Sequence[str]) -> DataFrame:
        """Return the latest row per key, for logs where each batch contains only changed rows."""
        history = self.history()
        value_cols = [
            name for name in history.columns if name not in (*keys, "batch_id")
        ]
        latest_values = max_by(struct(*value_cols), "batch_id").alias("newest")
        return history.groupBy(*keys).agg(latest_values).select(*keys, "newest.*")
