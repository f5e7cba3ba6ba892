"""Graph text I/O: read edge lists, write in-degrees and degree distributions.

Multiple graphs are stored in one directory as ``dataset=<name>`` partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit

from junctura.sources import files

# Output line formats for a degree distribution.
TSV_LINE_FORMAT = "%d\t%d"
TUPLE_LINE_FORMAT = "(%d, %d)"

# Spark reads an empty partition value back as null.
DATASET_FROM_FOLDER = "coalesce(dataset, '') AS dataset"


def read_graph_lines(
    spark: SparkSession, path: str, dataset: str | None = None
) -> DataFrame:
    """Read plain or compressed text into ``dataset`` and ``line_text`` columns.

    If ``dataset`` is given, ``path`` is that graph's file, directory or glob pattern.
    Otherwise, ``path`` must contain one ``dataset=<name>`` partition per graph.
    """
    files.require_input(spark, path, "graph input")
    if dataset is None and not files.exists(spark, path):
        raise ValueError(f"{path} is a pattern; give the graph's name")
    reader = spark.read.option("lineSep", "\n")
    if dataset is not None:
        lines = reader.text(path, recursiveFileLookup=True)
        return lines.select(
            lit(dataset).alias("dataset"), col("value").alias("line_text")
        )
    names = [
        name
        for name in files.list_folder(spark, path)
        if not name.startswith(("_", "."))
    ]
    if not all(name.startswith("dataset=") for name in names):
        raise ValueError(
            f"{path} holds more than dataset=<name> folders; give the graph's name"
        )
    if not names:
        return spark.read.schema("dataset string, line_text string").parquet()
    lines = reader.schema("value string, dataset string").text(path)
    return lines.selectExpr(DATASET_FROM_FOLDER, "value AS line_text")


def write_in_degrees(in_degrees: DataFrame, path: str) -> None:
    """Write ``node<TAB>in-degree`` lines partitioned by dataset, one file per graph and task."""
    lines = in_degrees.selectExpr(
        "dataset", r"concat(node, '\t', string(in_degree)) AS value"
    )
    lines.write.partitionBy("dataset").text(path)


def write_distribution(
    distribution: DataFrame, path: str, line_format: str = TSV_LINE_FORMAT
) -> None:
    """Write one file per graph, sorted by ascending degree.

    One file is enough at any scale: *e* edges allow fewer than sqrt(2e) distinct degrees.
    """
    sorted_df = distribution.repartition("dataset").sortWithinPartitions(
        "dataset", "degree"
    )
    line = format_string(line_format, "degree", "node_count").alias("value")
    sorted_df.select("dataset", line).write.partitionBy("dataset").text(path)
