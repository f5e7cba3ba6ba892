"""Parse saved degree distributions and compare the output of two engines.

A *pair* is the ``degree`` and ``node_count`` parsed from one line of a run's output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, regexp_extract, when

from junctura.functions.numbers import ratio_or_zero
from junctura.operators.columns import with_pushdown_barrier
from junctura.operators.ordering import top_per_group
from junctura.operators.skew import SkewedKeys, join_lookup
from junctura.sources.scratch import materialize

BASELINE = "baseline"
CANDIDATE = "candidate"

# Absolute tolerance for comparing mean degrees.
MEAN_TOLERANCE = 0.01

_INTEGER = r"([+-]?[0-9]++)"
_PLAIN_PAIR = rf"^\s*+{_INTEGER}[ \t]++{_INTEGER}(?:[ \t]|\s*+\z)"
_TUPLE_PAIR = rf"(?s)^\s*+\( *+{_INTEGER} *+, *+{_INTEGER} *+(?:,.*)?\)\s*+\z"

_RUN = ["dataset", "engine_name", "run_stamp"]
_IS_OUTPUT_FILE = "startswith(file_name, 'part-')"
_IS_PAIR = "degree IS NOT NULL AND node_count IS NOT NULL"


def _with_pair(lines: DataFrame) -> DataFrame:
    is_tuple = col("line_text").rlike(r"^\s*+\(")
    fields = {
        name: when(is_tuple, regexp_extract("line_text", _TUPLE_PAIR, group)).otherwise(
            regexp_extract("line_text", _PLAIN_PAIR, group)
        )
        for group, name in enumerate(["degree", "node_count"], start=1)
    }
    typed = lines.withColumns(
        {name: text.try_cast("bigint") for name, text in fields.items()}
    )
    return with_pushdown_barrier(typed, *fields)


def parse_pairs(lines: DataFrame) -> DataFrame:
    """Parse ``degree count`` and ``(degree, count)`` lines of 64-bit integers; skip other lines."""
    return _with_pair(lines).filter(_IS_PAIR).drop("line_text")


def run_catalog(run_lines: DataFrame) -> DataFrame:
    """Return file and line counts and an ``is_latest`` flag for each run with output files."""
    runs = (
        _with_pair(run_lines.filter(_IS_OUTPUT_FILE))
        .groupBy(*_RUN)
        .agg(
            expr("count(DISTINCT file_name) AS output_files"),
            expr(f"count_if({_IS_PAIR}) AS pair_lines"),
            expr(f"count(line_text) - count_if({_IS_PAIR}) AS skipped_lines"),
        )
    )
    latest_stamp = "max(run_stamp) OVER (PARTITION BY dataset, engine_name)"
    return runs.selectExpr("*", f"run_stamp = {latest_stamp} AS is_latest")


def latest_pairs(run_lines: DataFrame) -> DataFrame:
    """Return the pairs from the latest run per graph and engine. Older runs are not parsed."""
    output_lines = run_lines.filter(_IS_OUTPUT_FILE).drop("file_name")
    runs = output_lines.select(*_RUN).distinct()
    latest_runs = runs.groupBy("dataset", "engine_name").agg(
        F.max("run_stamp").alias("run_stamp")
    )
    return parse_pairs(join_lookup(output_lines, materialize(latest_runs), _RUN))


def _align_latest_runs(
    run_lines: DataFrame, baseline: str, candidate: str
) -> DataFrame:
    engine_lines = run_lines.filter(col("engine_name").isin(baseline, candidate))
    return _count_pairs_by_side(latest_pairs(engine_lines), baseline, candidate)


def _count_pairs_by_side(pairs: DataFrame, baseline: str, candidate: str) -> DataFrame:
    """Count the occurrences of each pair in the baseline and candidate outputs.

    This aligns the two sides without a join and collapses duplicate lines into one row.
    """
    engine = col("engine_name")
    return pairs.groupBy("dataset", "degree", "node_count").agg(
        count_if(engine == baseline).alias("baseline_lines"),
        count_if(engine == candidate).alias("candidate_lines"),
    )


def select_preferred_engine(
    per_engine: DataFrame, preferred: str = BASELINE, fallback: str = CANDIDATE
) -> DataFrame:
    """Select each graph's row from the ``preferred`` engine, or from ``fallback`` if missing."""
    engine = col("engine_name")
    eligible = per_engine.filter(engine.isin(preferred, fallback))
    return top_per_group(eligible, ["dataset"], [engine != preferred], 1).drop("place")


def pair_mismatches(
    run_lines: DataFrame, baseline: str = BASELINE, candidate: str = CANDIDATE
) -> DataFrame:
    """Return pairs whose occurrence counts differ, for graphs with results from both engines."""
    pair_counts = _align_latest_runs(run_lines, baseline, candidate)
    has_both = expr("max(baseline_lines) > 0 AND max(candidate_lines) > 0 AS has_both")
    common_datasets = (
        pair_counts.groupBy("dataset").agg(has_both).filter("has_both").drop("has_both")
    )
    mismatches = pair_counts.filter("baseline_lines != candidate_lines")
    return SkewedKeys.find(run_lines, "dataset").join(
        mismatches, common_datasets, "dataset"
    )


def common_degree_differences(
    run_lines: DataFrame, baseline: str = BASELINE, candidate: str = CANDIDATE
) -> DataFrame:
    """Compute baseline count minus candidate count for each degree that both engines report.

    If an engine reports a degree more than once, its smallest count is used. Each row also
    includes its graph's maximum and mean absolute difference.
    """
    difference_expr = """try_subtract(min(node_count) FILTER (WHERE baseline_lines > 0),
                                 min(node_count) FILTER (WHERE candidate_lines > 0))"""
    differences = (
        _align_latest_runs(run_lines, baseline, candidate)
        .groupBy("dataset", "degree")
        .agg(
            expr(f"{difference_expr} AS difference"),
            expr(
                "max(baseline_lines) > 0 AND max(candidate_lines) > 0 AS on_both_sides"
            ),
        )
        .filter("on_both_sides")
        .drop("on_both_sides")
    )
    difference_stats = differences.groupBy("dataset").agg(
        expr("max(abs(difference)) AS max_abs_difference"),
        expr("avg(abs(difference)) AS mean_abs_difference"),
    )
    return SkewedKeys.find(run_lines, "dataset").join(
        differences, difference_stats, "dataset"
    )


def compare_pairs(
    pairs: DataFrame, baseline: str = BASELINE, candidate: str = CANDIDATE
) -> DataFrame:
    """Compare five metrics per graph between engines, each with a ``verdict`` of YES, NO or N/A.

    ``identical`` is true if both sides have the same pairs with the same occurrence counts. Totals
    are compared as exact decimals, since sums of 64-bit values fit neither a bigint nor a double.
    """

    def build_metrics_expr(side: str) -> str:
        line_count = f"nullif({side}_lines, 0)"
        node_count = f"CAST(node_count AS decimal(19,0)) * {line_count}"
        return f"""struct(
            sum({node_count}) AS total_nodes,
            try_sum(try_multiply({node_count}, degree)) AS total_edges,
            max(degree) FILTER (WHERE {side}_lines > 0) AS max_degree,
            sum({line_count}) AS entries) AS {side}"""

    def mean_degree(side: str) -> Column:
        mean = ratio_or_zero(col(f"{side}.total_edges"), col(f"{side}.total_nodes"))
        return when(col(f"{side}.entries").isNotNull(), mean)

    exact_metrics = [
        f"'{name}', double(baseline.{name}), double(candidate.{name}), "
        f"baseline.{name} = candidate.{name}"
        for name in ("total_nodes", "total_edges", "max_degree", "entries")
    ]
    mean_metric = f"'avg_degree', left_mean, right_mean, abs(left_mean - right_mean) < {MEAN_TOLERANCE}D"
    return (
        _count_pairs_by_side(pairs, baseline, candidate)
        .groupBy("dataset")
        .agg(
            expr(build_metrics_expr("baseline")),
            expr(build_metrics_expr("candidate")),
            expr("every(baseline_lines = candidate_lines) AS identical"),
        )
        .withColumns(
            {
                "left_mean": mean_degree("baseline"),
                "right_mean": mean_degree("candidate"),
            }
        )
        .selectExpr(
            "dataset",
            "identical",
            f"stack(5, {', '.join(exact_metrics)}, {mean_metric})"
            " AS (metric, baseline_value, candidate_value, same)",
        )
        .selectExpr(
            "dataset",
            "metric",
            "baseline_value",
            "candidate_value",
            "CASE WHEN same THEN 'YES' WHEN NOT same THEN 'NO' ELSE 'N/A' END AS verdict",
            "identical",
        )
    )


def run_history(runs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return each run's totals, ``previous_stamp`` and ``changed_degrees`` since the previous run.

    A degree has changed if it appears in only one of the two runs, or if its summed counts differ.
    Totals that overflow 64 bits are null.
    """
    run_window = "OVER (PARTITION BY dataset, engine_name ORDER BY run_stamp)"
    runs = materialize(
        runs.select(*_RUN)
        .distinct()
        .withColumn("previous_stamp", expr(f"lag(run_stamp) {run_window}"))
        .withColumn("next", expr(f"lead(run_stamp) {run_window}"))
    )
    decimal_pairs = pairs.withColumn("nodes", expr("CAST(node_count AS decimal(19))"))
    totals = decimal_pairs.groupBy(*_RUN).agg(
        expr("sum(nodes) AS nodes"), expr("try_sum(nodes * degree) AS edges")
    )
    changes = (
        join_lookup(decimal_pairs, runs, _RUN)
        .selectExpr(
            "dataset",
            "engine_name",
            "degree",
            "stack(2, run_stamp, nodes, NULL, next, NULL, nodes) AS (run_stamp, now, before)",
        )
        .groupBy(*_RUN, "degree")
        .agg(expr("sum(now) <=> sum(before) AS same"))
        .groupBy(*_RUN)
        .agg(expr("count_if(NOT same) AS changed"))
    )
    return (
        runs.join(totals, _RUN, "left")
        .join(changes, _RUN, "left")
        .selectExpr(
            *_RUN,
            "if(nodes IS NULL, 0, try_cast(nodes AS bigint)) AS total_nodes",
            "if(nodes IS NULL, 0, try_cast(edges AS bigint)) AS total_edges",
            "previous_stamp",
            "if(previous_stamp IS NULL, NULL, coalesce(changed, 0)) AS changed_degrees",
        )
    )
