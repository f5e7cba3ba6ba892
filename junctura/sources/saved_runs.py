"""Discover and read saved degree runs in a results directory.

A run consists of the ``part-*`` files in ``DATASET/ENGINE/RUN`` or ``ENGINE/DATASET/RUN``. Its
timestamp is the ``YYYYMMDD_HHMMSS`` suffix of ``RUN``. The ``version=N`` directories written by
this library's jobs use their modification time instead. Files directly in ``DATASET/ENGINE`` form
a run with an empty timestamp, which sorts before all others. Directory names may also use Spark's
``column=value`` partition format.
"""

from __future__ import annotations

import logging
from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    date_format,
    get,
    lit,
    lpad,
    parse_url,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    replace,
    split,
    substring_index,
    try_url_decode,
    when,
)

from junctura.operators.skew import join_lookup
from junctura.sources import files
from junctura.sources.scratch import materialize

log = logging.getLogger(__name__)

# Maximum number of directories or graphs to list in warnings.
MAX_LOGGED_NAMES = 20

_PARTITION_PREFIX_PATTERN = "^(dataset|engine_name|run_stamp)="


class SavedRuns:
    """Index of the given engines' ``runs``, built from file paths without opening any files.

    ``skipped`` holds the run directories without a timestamp. Both DataFrames have the columns
    ``folder``, ``dataset``, ``engine_name`` and ``run_stamp``.
    """

    def __init__(self, spark: SparkSession, results_dir: str, engines: Collection[str]):
        files.require_input(spark, results_dir, "results folder")
        self._spark = spark
        self._root = results_dir
        self._engines = list(engines)
        self._depth = files.depth(spark, results_dir)
        self._lines = self._part_files("text")
        discovered_runs = materialize(self._find())
        self.runs = discovered_runs.dropna()
        self.skipped = discovered_runs.filter("run_stamp IS NULL")
        for run in self.skipped.take(MAX_LOGGED_NAMES):
            log.warning("skipped %s, which has no stamp", run.folder)

    def datasets(self) -> DataFrame:
        """Return every ``dataset`` that has a directory, even if it contains no results."""
        names = pa.array(files.list_folder(self._spark, self._root), pa.string())
        root_entries = self._spark.createDataFrame(pa.table({"name": names})).filter(
            "name RLIKE '^[^_.]'"
        )
        decoded_names = root_entries.select(
            _decode_partition_value(col("name")).alias("dataset")
        )
        dataset_names = decoded_names.filter(~col("dataset").isin(self._engines))
        return dataset_names.union(
            self.runs.union(self.skipped).select("dataset")
        ).distinct()

    def all_lines(self) -> DataFrame:
        """Return the ``line_text`` of all runs."""
        return self._lines_of(self.runs, "true")

    def newest_lines(self, datasets: DataFrame) -> DataFrame:
        """Read each engine's latest run for the given datasets, without opening other files."""
        is_latest_expr = "run_stamp = max(run_stamp) OVER (PARTITION BY dataset, engine_name) AS newest"
        latest_runs = self.runs.join(datasets, "dataset", "semi").selectExpr(
            "*", is_latest_expr
        )
        latest_runs = materialize(latest_runs.filter("newest").drop("newest"))
        # File pruning requires literals. Paths are URL-encoded, so they contain no double quotes.
        (folder_list,) = latest_runs.selectExpr(
            """array_join(collect_list(folder), '", "')"""
        ).first()
        return self._lines_of(latest_runs, f'folder IN ("{folder_list}")')

    def _lines_of(self, runs: DataFrame, condition: str) -> DataFrame:
        lines = self._lines.select(self._folder("_metadata.file_path"), "value")
        lines = lines.withColumnRenamed("value", "line_text")
        return join_lookup(lines.filter(condition), runs, ["folder"]).drop("folder")

    def _part_files(self, file_format: str) -> DataFrame:
        options = {
            "lineSep": "\n",
            "pathGlobFilter": "part-*",
            "recursiveFileLookup": True,
        }
        return self._spark.read.load(self._root, file_format, **options)

    def _folder(self, uri_column: str) -> Column:
        folder_pattern = f"^((?:/[^/]*){{{self._depth + 2},{self._depth + 3}}})/"
        return regexp_extract(
            parse_url(uri_column, lit("PATH")), folder_pattern, 1
        ).alias("folder")

    def _find(self) -> DataFrame:
        folders = files.input_files(self._lines).select(self._folder("uri")).distinct()
        outer_dir, inner_dir, run_dir = (
            get(split("folder", "/"), self._depth + n) for n in (1, 2, 3)
        )
        engine_is_inner = _decode_partition_value(inner_dir).isin(self._engines)
        runs = folders.select(
            "folder",
            _decode_partition_value(
                when(engine_is_inner, outer_dir).otherwise(inner_dir)
            ).alias("dataset"),
            _decode_partition_value(
                when(engine_is_inner, inner_dir).otherwise(outer_dir)
            ).alias("engine_name"),
        ).filter(col("engine_name").isin(self._engines))
        run_stamp = (
            when(run_dir.isNull(), "")
            .when(
                run_dir.rlike(_PARTITION_PREFIX_PATTERN),
                regexp_replace(
                    _decode_partition_value(run_dir), "^(final-)?output-", ""
                ),
            )
            .otherwise(regexp_substr(run_dir, lit(r"\d{8}_\d{6}$")))
        )
        is_version = run_dir.rlike(r"^version=\d+$")
        if not runs.filter(is_version).isEmpty():
            runs = runs.join(self._write_times(), "folder", "left")
            padded_version = lpad(substring_index(run_dir, "=", -1), 12, "0")
            version_stamp = concat_ws(".", "written", padded_version)
            run_stamp = when(is_version, version_stamp).otherwise(run_stamp)
        return runs.withColumn("run_stamp", run_stamp).drop("written")

    def _write_times(self) -> DataFrame:
        part_files = self._part_files("binaryFile")
        modification_times = part_files.select(
            self._folder("_metadata.file_path"), "modificationTime"
        )
        last_modified = date_format(F.max("modificationTime"), "yyyyMMdd_HHmmss").alias(
            "written"
        )
        return modification_times.groupBy("folder").agg(last_modified)


def _decode_partition_value(encoded_name: Column) -> Column:
    """URL-decode a directory name and extract its partition value, if it has one.

    Spark also escapes partition values in directory names, so these are decoded twice.
    """

    def url_decode(text: Column) -> Column:
        return try_url_decode(replace(text, lit("+"), lit("%2B")))

    name = url_decode(encoded_name)
    value = regexp_replace(
        name, f"{_PARTITION_PREFIX_PATTERN}(__HIVE_DEFAULT_PARTITION__$)?", ""
    )
    return when(
        name.rlike(_PARTITION_PREFIX_PATTERN), coalesce(url_decode(value), value)
    ).otherwise(name)
