"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a table truncates the lineage of an iterative job and protects against executor
loss. It also gives Spark accurate size statistics, so a later join broadcasts the table only if
it is small.
"""

from __future__ import annotations

import os
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from junctura.sources import files

# Sets the scratch directory for local sessions that have no checkpoint directory.
LOCAL_SCRATCH_ENV_VAR = "JUNCTURA_LOCAL_SCRATCH"


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset. It then works in its warehouse, unless the
    environment names another folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return os.environ.get(LOCAL_SCRATCH_ENV_VAR) or spark.conf.get(
        "spark.sql.warehouse.dir"
    )


def _application_folder(spark: SparkSession) -> str:
    return f"{get_scratch_root(spark)}/junctura-{spark.sparkContext.applicationId}"


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path for data that must remain available to a returned DataFrame."""
    return files.unique_path(_application_folder(spark), label)


def work_folder(spark: SparkSession, label: str) -> AbstractContextManager[str]:
    """Provide a temporary directory for intermediate tables, deleted when the context exits."""
    return files.temporary_folder(spark, _application_folder(spark), label)


def materialize(df: DataFrame, parent_dir: str | None = None) -> DataFrame:
    """Write ``df`` to a new Parquet table, under ``parent_dir`` if given, and read it back."""
    spark = df.sparkSession
    path = files.unique_path(parent_dir or _application_folder(spark), "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
