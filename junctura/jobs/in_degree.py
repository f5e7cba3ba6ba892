"""Jobs that compute and save in-degrees and degree distributions from edge-list text."""

from __future__ import annotations

import logging
import time
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from junctura.functions.dates import timestamp_ntz_literal
from junctura.operators.edges import degrees
from junctura.operators.edges.parsing import parse_edges
from junctura.operators.edges.runs import parse_pairs
from junctura.operators.skew import join_lookup
from junctura.session import cached, run_concurrently
from junctura.sources import edge_lists, files
from junctura.sources.outputs import VersionedFolder
from junctura.sources.scratch import materialize, work_folder

log = logging.getLogger(__name__)

LOWEST_DEGREES_REPORTED = 10
TOP_NODES_REPORTED = 5

_NODE_SCHEMA = """
    dataset string, node string, previous_degree bigint, in_degree bigint, merge_action string"""
_DELIVERY_SCHEMA = "dataset string, file_date date"
_DELIVERY = ["dataset", "file_date"]


def read_distribution(
    spark: SparkSession, path: str, dataset: str | None = None
) -> DataFrame:
    """Read distributions saved as TSV or tuples into ``dataset``, ``degree``, ``node_count``.

    If ``path`` is a versioned job output, only the latest version is read.
    """
    output = VersionedFolder(spark, path)
    if output.latest_version():
        distribution_path = f"{output.current()}/distribution"
        path = (
            distribution_path
            if files.exists(spark, distribution_path)
            else output.current()
        )
    return parse_pairs(edge_lists.read_graph_lines(spark, path, dataset))


def save_distributions(
    spark: SparkSession,
    input_path: str,
    nodes_output: str,
    distribution_output: str,
    dataset: str | None = None,
) -> DataFrame:
    """Save every graph's in-degrees and their distribution as tab-separated text.

    A rerun overwrites both outputs. Returns the distributions read back from the saved files.
    """
    nodes_df = degrees.in_degrees(
        parse_edges(edge_lists.read_graph_lines(spark, input_path, dataset))
    )
    output = VersionedFolder(spark, distribution_output)
    with (
        cached(nodes_df),
        output.replace() as distribution_path,
        VersionedFolder(spark, nodes_output).replace() as nodes_path,
    ):
        edge_lists.write_in_degrees(nodes_df, nodes_path)
        edge_lists.write_distribution(
            degrees.degree_distribution(nodes_df), distribution_path
        )
    log.info("saved the distributions in %s", output.current())
    return read_distribution(spark, output.current())


def summarize_graphs(
    spark: SparkSession, input_path: str, output_dir: str, dataset: str | None = None
) -> DataFrame:
    """Save every graph's ``distribution`` as tuples, along with a JSON ``summary`` of the run.

    Returns the summary read back from storage, with one row per graph: its size, lowest degrees
    and top nodes by in-degree, plus the run's paths and timing. The input is scanned once.
    A rerun overwrites the output.
    """
    started_at = datetime.now()
    timer_start = time.monotonic()
    node_stats_df = degrees.aggregate_lines_by_node(
        edge_lists.read_graph_lines(spark, input_path, dataset)
    )
    # Both branches need the same columns of node_stats_df, so Spark reuses its scan and shuffle.
    top_df = degrees.top_nodes(node_stats_df, TOP_NODES_REPORTED).withColumnRenamed(
        "input_bytes", "own_bytes"
    )
    degree_stats_df = degrees.aggregate_by_degree(node_stats_df)
    if dataset is not None:
        # Add a placeholder row so that a graph with an empty file still gets a summary.
        degree_stats_df = degree_stats_df.union(
            spark.sql("SELECT :name, 0L, 0L, 0L", {"name": dataset})
        )
    combined_df = degree_stats_df.unionByName(top_df, allowMissingColumns=True)
    output = VersionedFolder(spark, output_dir)
    with cached(combined_df), output.replace() as path:
        distribution_df = combined_df.filter("degree > 0")
        edge_lists.write_distribution(
            distribution_df, f"{path}/distribution", edge_lists.TUPLE_LINE_FORMAT
        )
        run_metadata = {
            "input_path": lit(input_path),
            "output_dir": lit(output_dir),
            "application_id": lit(spark.sparkContext.applicationId),
            "started_at": timestamp_ntz_literal(started_at),
            "elapsed_seconds": lit(time.monotonic() - timer_start),
        }
        summary_df = _build_summary(combined_df).withColumns(run_metadata)
        summary_df.write.json(f"{path}/summary")
    log.info("saved the distributions and the summary in %s", output.current())
    return spark.read.schema(summary_df.schema).json(f"{output.current()}/summary")


def _build_summary(degrees_and_top_nodes_df: DataFrame) -> DataFrame:
    def collect_sorted(fields: str, condition: str) -> Column:
        return expr(
            f"sort_array(collect_list(struct({fields})) FILTER (WHERE {condition}))"
        )

    rank = expr("count_if(degree > 0) OVER (PARTITION BY dataset ORDER BY degree)")
    lowest = collect_sorted(
        "degree, node_count", f"rank BETWEEN 1 AND {LOWEST_DEGREES_REPORTED}"
    )
    totals_df = degrees.graph_totals(
        degrees_and_top_nodes_df.withColumn("rank", rank),
        lowest.alias("lowest_degrees"),
        collect_sorted("place, node, in_degree", "in_degree > 0").alias("top_nodes"),
    )
    column_mapping = {"total_nodes": "unique_nodes", "entries": "distribution_entries"}
    return totals_df.withColumnsRenamed(column_mapping)


def save_edge_table(lines_df: DataFrame, table_dir: str) -> DataFrame:
    """Parse lines into a Parquet table of ``src`` and ``dst``, partitioned by ``dataset``."""
    spark = lines_df.sparkSession
    edges_df = parse_edges(lines_df).select("dataset", "src", "dst")
    output = VersionedFolder(spark, table_dir)
    with output.replace() as path:
        edges_df.write.partitionBy("dataset").parquet(path)
    saved_df = spark.read.schema(edges_df.schema).parquet(output.current())
    return saved_df.selectExpr(edge_lists.DATASET_FROM_FOLDER, "src", "dst")


def cross_check_comment_rules(lines_df: DataFrame, output_dir: str) -> DataFrame:
    """Save the distributions under the strict and lax comment rules and compare the outputs.

    A non-zero ``difference`` marks exactly where two tools that handle indented comments
    differently would disagree. The strict result is saved as TSV and the lax result as tuples.
    """
    spark = lines_df.sparkSession
    formats = {
        "strict": edge_lists.TSV_LINE_FORMAT,
        "lax": edge_lists.TUPLE_LINE_FORMAT,
    }
    output = VersionedFolder(spark, output_dir)
    with work_folder(spark, "comment-rules") as work_dir, output.replace() as path:
        distributions_df = materialize(
            degrees.distributions_by_comment_rule(lines_df), work_dir
        )

        def make_writer(rule: str):
            rule_df = distributions_df.filter(col("rule") == rule)
            return lambda: edge_lists.write_distribution(
                rule_df, f"{path}/{rule}", formats[rule]
            )

        run_concurrently(spark, map(make_writer, formats))
    strict_df, lax_df = (
        read_distribution(spark, f"{output.current()}/{rule}").withColumnRenamed(
            "node_count", f"{rule}_count"
        )
        for rule in formats
    )
    comparison_df = strict_df.join(lax_df, ["dataset", "degree"], "full").fillna(0)
    return comparison_df.selectExpr("*", "strict_count - lax_count AS difference")


def merge_deliveries(
    lines_df: DataFrame, table_dir: str, deliveries_df: DataFrame | None = None
) -> DataFrame:
    """Incrementally merge new edges into the stored per-node in-degrees and return the table.

    A delivery is the batch of lines for one ``dataset`` and ``file_date``; ``deliveries_df``
    optionally selects which to process. Processed deliveries are committed together with the
    counts, so the merge is idempotent: replaying a delivery is a no-op.
    """
    spark = lines_df.sparkSession
    table = VersionedFolder(spark, table_dir)

    def read_current(subdir: str, schema: str) -> DataFrame:
        paths = [f"{table.current()}/{subdir}"] if table.latest_version() else []
        return spark.read.schema(schema).parquet(*paths)

    processed_df = read_current("deliveries", _DELIVERY_SCHEMA)
    incoming_df = (
        (lines_df if deliveries_df is None else deliveries_df)
        .select(*_DELIVERY)
        .distinct()
    )
    with work_folder(spark, "deliveries") as work_dir:
        pending_df = materialize(
            incoming_df.join(processed_df, _DELIVERY, "left_anti"), work_dir
        )
        if not pending_df.isEmpty():
            new_edges_df = parse_edges(
                join_lookup(lines_df, pending_df, _DELIVERY, "left_semi")
            )
            merged_df = degrees.merge_in_degrees(
                read_current("nodes", _NODE_SCHEMA), new_edges_df
            )
            with table.replace() as path:
                run_concurrently(
                    spark,
                    [
                        lambda: merged_df.write.parquet(f"{path}/nodes"),
                        lambda: processed_df.union(pending_df).write.parquet(
                            f"{path}/deliveries"
                        ),
                    ],
                )
    return read_current("nodes", _NODE_SCHEMA)
