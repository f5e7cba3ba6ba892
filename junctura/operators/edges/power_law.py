"""Power-law fitting for degree distributions (``dataset``, ``degree``, ``node_count``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from junctura.operators.ordering import top_per_group
from junctura.session import shuffle_partitions


def plot_points(distribution: DataFrame) -> DataFrame:
    """Keep rows with positive degree and count; add base-10 ``log_degree`` and ``log_count``."""
    return distribution.filter("degree > 0 AND node_count > 0").selectExpr(
        "*", "log10(degree) AS log_degree", "log10(node_count) AS log_count"
    )


def fit_lines(distribution: DataFrame, *group_cols: str) -> DataFrame:
    """Fit a least-squares line in log-log space, grouped by graph and ``group_cols``.

    Rows with a non-positive degree or count are ignored. ``slope`` and ``intercept`` are null
    unless at least two distinct degrees remain.
    """
    positive_filter = "FILTER (WHERE degree > 0 AND node_count > 0)"
    return distribution.groupBy("dataset", *group_cols).agg(
        expr(f"count(*) {positive_filter} AS points"),
        expr("regr_slope(log10(node_count), log10(degree)) AS slope"),
        expr("regr_intercept(log10(node_count), log10(degree)) AS intercept"),
        expr(f"min(degree) {positive_filter} AS min_degree"),
        expr(f"max(degree) {positive_filter} AS max_degree"),
    )


def trend_curve(fits: DataFrame, points: int = 50) -> DataFrame:
    """Generate ``x``, ``y`` points on each fitted line at log-spaced degrees."""
    if points < 2:
        raise ValueError("a curve needs at least two points")
    fraction = col("point_no") / (points - 1)
    x = F.pow("min_degree", 1 - fraction) * F.pow("max_degree", fraction)
    return (
        fits.filter("min_degree < max_degree")
        .withColumn("point_no", expr(f"explode(sequence(0, {points - 1}))"))
        .withColumn("x", x)
        .selectExpr(
            "dataset", "point_no", "x", "pow(10, intercept + slope * log10(x)) AS y"
        )
    )


def fit_tail(
    distribution: DataFrame, min_tail_nodes: int = 10, block_size: int = 1024
) -> DataFrame:
    """Estimate the lower cutoff and exponent of each graph's power-law tail.

    Follows Clauset, Shalizi and Newman (2009): every degree is a candidate cutoff, ``alpha`` is
    estimated by maximum likelihood, and the cutoff with the smallest Kolmogorov-Smirnov
    ``distance`` is selected. Each candidate is evaluated against its tail in blocks of
    ``block_size`` degrees, which keeps the row count low and the row size bounded. The total
    number of comparisons is less than the graph's edge count.
    """
    tail_window = "OVER (PARTITION BY dataset ORDER BY degree DESC)"
    tail_stats = distribution.selectExpr(
        "dataset",
        "degree",
        f"row_number() {tail_window} - 1 AS degrees_above",
        f"sum(node_count) {tail_window} AS tail_nodes",
        f"sum(node_count * ln(degree)) {tail_window} AS log_sum",
    ).withColumn("block", expr(f"degrees_above div {block_size:d}"))
    blocks = tail_stats.groupBy("dataset", "block").agg(
        expr("collect_list(struct(degree, tail_nodes AS reaching)) AS points")
    )
    candidates = tail_stats.filter(
        f"degrees_above > 0 AND tail_nodes >= {min_tail_nodes:d}"
    ).selectExpr(
        "dataset",
        "degree AS min_degree",
        "tail_nodes",
        "1 + tail_nodes / (log_sum - tail_nodes * ln(degree - 0.5D)) AS alpha",
        "explode(sequence(0, block)) AS block",
    )
    tail_points = "filter(points, point -> point.degree >= min_degree)"
    fitted_ccdf = "pow((point.degree - 0.5D) / (min_degree - 0.5D), 1 - alpha)"
    deviations = f"transform({tail_points}, point -> abs(point.reaching / tail_nodes - {fitted_ccdf}))"
    ks_distances = (
        candidates.repartition(
            shuffle_partitions(distribution.sparkSession), "dataset", "block"
        )
        .join(blocks, ["dataset", "block"])
        .groupBy("dataset", "min_degree", "tail_nodes", "alpha")
        .agg(expr(f"max(array_max({deviations})) AS distance"))
    )
    return top_per_group(ks_distances, ["dataset"], ["distance", "min_degree"], 1).drop(
        "place"
    )
