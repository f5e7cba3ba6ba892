"""The command line: ``python -m junctura COMMAND ...``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from junctura.jobs import (
    camera_export,
    in_degree,
    metric_tables,
    run_comparison,
    social_graph,
)
from junctura.operators.social import paths
from junctura.operators.social.graph import FOLLOWS
from junctura.operators.traffic import stored
from junctura.plans.catalog import QUERIES
from junctura.session import build_session
from junctura.sources.camera_csv import stream_export_files
from junctura.sources.metric_store import (
    DAILY_PEAKS,
    HOURLY,
    METRIC_TABLES,
    MetricStore,
)
from junctura.sources.topics import TRAFFIC_TOPIC, open_topics
from junctura.streaming.consumer import MetricsConsumer
from junctura.streaming.feeds import ExportPublisher, MessageArchive
from junctura.streaming.runner import StreamSettings, run_until_stopped

Args = argparse.Namespace

_TOPICS_HELP = "a folder, or kafka://host:port"
_TIME_FORMAT_HELP = "a further form of read dates, such as 'M/d/yyyy h:mm:ss a'"
_DATASET_HELP = (
    "the graph's name; without it, INPUT holds a dataset=NAME folder per graph"
)


def _in_degree(spark: SparkSession, args: Args) -> DataFrame:
    """Save the in-degrees of edge lists and their distribution."""
    saved = in_degree.save_distributions(
        spark, args.input, args.nodes, args.output, args.dataset
    )
    return saved.orderBy("dataset", "degree")


def _summarize(spark: SparkSession, args: Args) -> DataFrame:
    """Save distributions as tuples, with a summary of the run."""
    return in_degree.summarize_graphs(spark, args.input, args.output, args.dataset)


def _compare_runs(spark: SparkSession, args: Args) -> DataFrame:
    """Verify that two implementations' newest saved distributions agree."""
    comparison = run_comparison.compare_saved_runs(
        spark, args.results, args.output, args.datasets, args.baseline, args.candidate
    )
    return comparison.table.orderBy("dataset", "metric")


def _run_history(spark: SparkSession, args: Args) -> DataFrame:
    """Gather all saved distributions, and show which reruns changed the answer."""
    history = run_comparison.gather_history(
        spark, args.results, args.output, args.engines
    )
    return history.runs.orderBy("dataset", "engine_name", "run_stamp")


def _publish(spark: SparkSession, args: Args) -> object:
    """Clean a CSV export and publish it to the traffic topic."""
    topics = open_topics(spark, args.topics)
    now = args.ingest_time or datetime.now()
    return camera_export.publish_export(
        spark,
        args.csv,
        topics,
        args.quarantine,
        now,
        args.max_records,
        args.time_format,
    )


def _stream_settings(args: Args) -> StreamSettings:
    trigger = (
        {"processingTime": f"{args.every} seconds"}
        if args.every
        else {"availableNow": True}
    )
    return StreamSettings(f"{args.run_dir}/checkpoint", trigger)


def _watch_exports(spark: SparkSession, args: Args) -> None:
    """Publish CSV exports to the traffic topic as they land in a folder."""
    topics = open_topics(spark, args.topics)
    quarantine = f"{args.run_dir}/quarantine"
    job = ExportPublisher(topics, quarantine, time_formats=args.time_format)
    source = stream_export_files(spark, args.csv, args.max_per_batch or 100)
    run_until_stopped(job.start(source, _stream_settings(args)))


def _archive(spark: SparkSession, args: Args) -> None:
    """Stream the traffic topic into a typed archive by date."""
    source = open_topics(spark, args.source).stream(TRAFFIC_TOPIC, args.max_per_batch)
    run_until_stopped(
        MessageArchive(spark, args.run_dir).start(source, _stream_settings(args))
    )


def _consume(spark: SparkSession, args: Args) -> object:
    """Keep the three traffic metrics current from the traffic topic, with alerts and reports."""
    store = MetricStore(spark, args.store) if args.store else None
    topics = open_topics(spark, args.topics) if args.topics else None
    every = args.report_every if store else None
    consumer = MetricsConsumer(spark, args.run_dir, store, topics, report_every=every)
    source = open_topics(spark, args.source).stream(TRAFFIC_TOPIC, args.max_per_batch)
    run_until_stopped(consumer.start(source, _stream_settings(args)))
    if args.close:
        consumer.close()
    return consumer.report()


def _load_exports(spark: SparkSession, args: Args) -> DataFrame:
    """Carry CSV exports all the way to the dashboard's hourly series."""
    now = args.ingest_time or datetime.now()
    return camera_export.export_to_dashboard(spark, args.csv, args.output, now)


def _reset_store(spark: SparkSession, args: Args) -> DataFrame:
    """Create or empty the three metric tables."""
    return metric_tables.reset_store(spark, args.store)


def _check_store(spark: SparkSession, args: Args) -> DataFrame:
    """Count the rows and constraint violations of the metric tables."""
    tables = {
        name: MetricStore(spark, args.store).table(name) for name in METRIC_TABLES
    }
    return stored.inventory(
        spark, {n: t.read() if t.exists() else None for n, t in tables.items()}
    )


def _hourly_series(spark: SparkSession, args: Args) -> DataFrame:
    """Serve the hourly volume per sensor from the metric store."""
    hourly = MetricStore(spark, args.store).table(HOURLY).read()
    return stored.hourly_series(hourly, args.start, args.end)


def _daily_series(spark: SparkSession, args: Args) -> DataFrame:
    """Serve peak against average hourly volume from the metric store."""
    peaks = MetricStore(spark, args.store).table(DAILY_PEAKS).read()
    return stored.peak_vs_average(peaks, args.days)


def _load_graph(spark: SparkSession, args: Args) -> DataFrame:
    """Replace the stored social graph, and count its links by outcome."""
    links = social_graph.load_graph(spark, args.users, args.links, args.graph)
    return links.groupBy("outcome").count().orderBy("outcome")


def _paths(spark: SparkSession, args: Args) -> DataFrame:
    """List the users at the end of a named user's paths in the stored graph."""
    graph = social_graph.open_graph(spark, args.graph)
    return graph.with_names(
        paths.trail_ends(graph, graph.named(args.name), args.type, *args.hops)
    )


def _query(spark: SparkSession, args: Args) -> DataFrame:
    """Run a named query over a folder of Parquet tables."""
    return QUERIES[args.name](spark, args.data_dir)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="junctura")
    parser.add_argument(
        "--rows", type=int, default=20, help="how many result rows to show"
    )
    parser.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet folder"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("list", help="List the named queries.").set_defaults(run=None)

    def command(run: Callable, *positional: str) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        sub = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        for argument in positional:
            is_address = argument in ("source", "topics")
            sub.add_argument(argument, help=_TOPICS_HELP if is_address else None)
        sub.set_defaults(run=run)
        return sub

    def stream_command(run: Callable, *positional: str) -> argparse.ArgumentParser:
        sub = command(run, *positional)
        sub.add_argument(
            "run_dir", help="holds progress, state and quarantine; reuse it to resume"
        )
        sub.add_argument(
            "--every", type=int, metavar="SECONDS", help="keep running at this pace"
        )
        sub.add_argument(
            "--max-per-batch", type=int, help="files, or messages from Kafka"
        )
        return sub

    time = {"type": datetime.fromisoformat, "metavar": "TIME"}
    command(_in_degree, "input", "nodes", "output").add_argument(
        "--dataset", help=_DATASET_HELP
    )
    command(_summarize, "input", "output").add_argument("--dataset", help=_DATASET_HELP)
    compare = command(_compare_runs, "results", "output")
    compare.add_argument("--datasets", nargs="+", help="default: all that are found")
    compare.add_argument("--baseline", default="baseline")
    compare.add_argument("--candidate", default="candidate")
    history = command(_run_history, "results", "output")
    history.add_argument("--engines", nargs="+", default=["baseline", "candidate"])
    publish = command(_publish, "csv", "topics", "quarantine")
    publish.add_argument("--ingest-time", **time)
    publish.add_argument("--max-records", type=int)
    for sub in (publish, stream_command(_watch_exports, "csv", "topics")):
        sub.add_argument(
            "--time-format", action="append", default=[], help=_TIME_FORMAT_HELP
        )
    stream_command(_archive, "source")
    consume = stream_command(_consume, "source")
    consume.add_argument("--store", help="the metric store to upsert into")
    consume.add_argument(
        "--topics", help=f"where to publish metric events: {_TOPICS_HELP}"
    )
    consume.add_argument(
        "--report-every", type=int, default=50, help="messages; 0 for no reports"
    )
    consume.add_argument(
        "--close", action="store_true", help="end the run on full 24-hour days"
    )
    command(_load_exports, "csv", "output").add_argument("--ingest-time", **time)
    command(_reset_store, "store")
    command(_check_store, "store")
    hourly = command(_hourly_series, "store")
    hourly.add_argument("--start", **time)
    hourly.add_argument("--end", **time)
    command(_daily_series, "store").add_argument("--days", type=int, default=30)
    command(_load_graph, "users", "links", "graph")
    walk = command(_paths, "graph", "name")
    walk.add_argument("--type", default=FOLLOWS)
    walk.add_argument(
        "--hops", type=int, nargs=2, default=(2, 3), metavar=("MIN", "MAX")
    )
    query = command(_query)
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    query.add_argument("data_dir")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _parser()
    args = parser.parse_args(argv)
    if args.run is None:
        for name, query in QUERIES.items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("junctura").setLevel(logging.INFO)
    try:
        result = args.run(SparkSession.getActiveSession() or build_session(), args)
    except (FileNotFoundError, ValueError) as problem:
        parser.exit(1, f"junctura: {problem}\n")
    if not isinstance(result, DataFrame):
        print(result or "done")
    elif args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=False, vertical=len(result.columns) > 12)
