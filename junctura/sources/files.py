"""Utilities for any Spark-supported file system, limited to paths and small metadata files."""

from __future__ import annotations

import json
import posixpath
from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of components in the fully qualified path."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def require_input(spark: SparkSession, path: str, description: str) -> None:
    """Raise ``FileNotFoundError`` if the file, directory or glob pattern has no matches."""
    fs, pattern = _resolve_path(spark, path)
    if not fs.globStatus(pattern):
        raise FileNotFoundError(f"{description} not found: {path}")


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate in the JVM: streaming output can have too many entries to fetch one by one.
    statuses = fs.listStatus(hadoop_path)
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined = getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    return [posixpath.basename(child) for child in joined.split("\0") if child]


def input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of every input file, including empty ones, without opening any."""
    spark = df.sparkSession
    uris = (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(df._jdf.inputFiles())
        .toSeq()
    )
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, encoder).toDF(), spark
    ).toDF("uri")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, raising ``FileExistsError`` if ``target`` exists."""
    fs, source_path = _resolve_path(spark, source)
    _, target_path = _resolve_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def write_json(
    spark: SparkSession, path: str, data: dict, overwrite: bool = False
) -> None:
    """Write a small JSON document."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path, overwrite)) as stream:
        stream.write(json.dumps(data, sort_keys=True).encode())


def read_json(spark: SparkSession, path: str) -> dict:
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


def unique_path(parent: str, label: str) -> str:
    return f"{parent}/{label}-{uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Create a uniquely named directory and delete it on exit.

    This is the only place where the library deletes anything.
    """
    path = unique_path(parent, label)
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def staged(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path and rename it to ``path`` if the block succeeds.

    Readers never see partial output, provided that the file system renames atomically.
    Raises ``FileExistsError`` on exit if ``path`` already exists.
    """
    with temporary_folder(spark, posixpath.dirname(path), "_staging") as staging_dir:
        staging_path = f"{staging_dir}/content"
        yield staging_path
        move(spark, staging_path, path)
