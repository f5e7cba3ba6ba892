"""Jobs that compare saved distributions across implementations and reruns."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from junctura.operators.edges import runs
from junctura.sources.outputs import VersionedFolder
from junctura.sources.saved_runs import MAX_LOGGED_NAMES, SavedRuns

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Comparison:
    table: DataFrame
    without_results: DataFrame


@dataclass(frozen=True)
class History:
    """Per-run totals and changes, all degree/count pairs, and skipped folders with no timestamp."""

    runs: DataFrame
    pairs: DataFrame
    skipped: DataFrame


def compare_saved_runs(
    spark: SparkSession,
    results_dir: str,
    output_dir: str,
    datasets: Collection[str] | None = None,
    baseline: str = runs.BASELINE,
    candidate: str = runs.CANDIDATE,
) -> Comparison:
    """Compare the latest runs of two implementations for the given datasets (default: all).

    The comparison overwrites the table in ``output_dir``. Datasets with no readable result from
    either implementation are reported, and the rest are still compared.
    """
    saved_runs = SavedRuns(spark, results_dir, [baseline, candidate])
    if datasets is None:
        expected_df = saved_runs.datasets()
    else:
        dataset_names = pa.array(set(datasets), pa.string())
        expected_df = spark.createDataFrame(pa.table({"dataset": dataset_names}))
    pairs_df = runs.parse_pairs(saved_runs.newest_lines(expected_df))
    comparison_df = runs.compare_pairs(pairs_df, baseline, candidate)
    output = VersionedFolder(spark, output_dir)
    with output.replace() as path:
        comparison_df.write.parquet(path)
    saved_df = spark.read.schema(comparison_df.schema).parquet(output.current())
    missing_df = expected_df.join(saved_df, "dataset", "anti")
    for row in missing_df.take(MAX_LOGGED_NAMES):
        log.warning("no results for %s in %s", row.dataset, results_dir)
    return Comparison(saved_df, missing_df)


def gather_history(
    spark: SparkSession,
    results_dir: str,
    history_dir: str,
    engines: Collection[str] = (runs.BASELINE, runs.CANDIDATE),
) -> History:
    """Rebuild the ``runs`` and ``pairs`` tables in ``history_dir`` from all runs of ``engines``."""
    saved_runs = SavedRuns(spark, results_dir, engines)
    output = VersionedFolder(spark, history_dir)
    pairs_df = runs.parse_pairs(saved_runs.all_lines())
    with output.replace() as path:
        pairs_df.write.parquet(f"{path}/pairs")
        saved_pairs_df = spark.read.schema(pairs_df.schema).parquet(f"{path}/pairs")
        runs.run_history(saved_runs.runs, saved_pairs_df).write.parquet(f"{path}/runs")
    tables = (
        spark.read.parquet(f"{output.current()}/{name}") for name in ("runs", "pairs")
    )
    return History(*tables, saved_runs.skipped)
