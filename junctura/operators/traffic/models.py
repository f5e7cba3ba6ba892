"""Sensor models: volume forecasting, outage risk prediction and daily profile clustering."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, broadcast, col, datediff, expr, lit

from junctura.functions.hours import HOURS_PER_DAY, availability_status, last_hour
from junctura.operators.learning import fit_logistic
from junctura.operators.traffic.availability import reporting_hours
from junctura.operators.traffic.volumes import SENSOR_HOUR_KEYS
from junctura.session import run_concurrently
from junctura.sources.scratch import materialize

# Grouping levels for a sensor's history, from coarse to fine. Each maps to the prior weight,
# in observations, given to the estimate from the preceding coarser level.
FORECAST_LEVELS = {"metric_hour": 0.5, "metric_hour, weekend": 1.0}

RISK_FEATURES = ("active_hours", "critical_today", "last_hour", "past_log_odds")


def _with_days_before_end(df: DataFrame) -> DataFrame:
    max_date = df.agg(F.max("metric_date")).scalar()
    return df.withColumn("days_before_end", datediff(max_date, "metric_date"))


def forecast_hourly(readings: DataFrame, test_days: int = 7) -> DataFrame:
    """Forecast each sensor's hourly volumes for the last ``test_days`` from earlier days.

    The forecast is the sensor's mean number of readings per hour times its median volume per
    reading for that hour and day type (weekday or weekend). Medians are robust to stuck counters;
    where history is sparse they are shrunk towards coarser estimates. ``baseline_volume`` is the
    sensor's mean hourly volume, used as a benchmark. Each window partition holds one row per
    hour of one sensor's history.
    """
    hourly_totals = readings.groupBy(*SENSOR_HOUR_KEYS).agg(
        expr("sum(volume) AS actual_volume"), expr("count(*) AS records")
    )
    is_training = f"days_before_end >= {test_days:d}"
    sensor_window = "OVER (PARTITION BY device_id)"
    history = _with_days_before_end(hourly_totals).selectExpr(
        "*",
        "weekday(metric_date) >= 5 AS weekend",
        f"if({is_training}, actual_volume / records, NULL) AS known",
    )
    history = history.selectExpr(
        "*",
        f"avg(if({is_training}, actual_volume, NULL)) {sensor_window} AS baseline_volume",
        f"avg(if({is_training}, records, NULL)) {sensor_window} AS usual_records",
        f"percentile(known, 0.5) {sensor_window} AS estimate",
    )
    for level, prior_weight in FORECAST_LEVELS.items():
        level_window = f"OVER (PARTITION BY device_id, {level})"
        observed_term = f"coalesce(count(known) {level_window} * percentile(known, 0.5) {level_window}, 0)"
        smoothed_expr = f"({observed_term} + {prior_weight}D * estimate) / (count(known) {level_window} + {prior_weight}D)"
        history = history.withColumn("estimate", expr(smoothed_expr))
    return history.filter("known IS NULL AND baseline_volume IS NOT NULL").selectExpr(
        *SENSOR_HOUR_KEYS,
        "actual_volume",
        "baseline_volume",
        "greatest(usual_records * estimate, 0) AS predicted_volume",
    )


def _outage_examples(readings: DataFrame) -> DataFrame:
    """Build one example per reporting sensor-day, with end-of-day features and a next-day label."""

    def is_critical(hours_expr: str):
        return availability_status(expr(hours_expr), lit(HOURS_PER_DAY)) == "CRITICAL"

    window_spec = "PARTITION BY device_id ORDER BY metric_date"
    history_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    odds_expr = f"""(count_if(went_critical) {history_window} + 0.5D)
        / (count_if(NOT went_critical) {history_window} + 0.5D)"""
    sensor_days = _with_days_before_end(reporting_hours(readings)).selectExpr(
        "*",
        "metric_date + 1 AS target_date",
        "bit_count(hours) AS active_hours",
        f"lead(metric_date) OVER ({window_spec}) AS next_date",
        f"lead(bit_count(hours)) OVER ({window_spec}) AS next_hours",
    )
    derived_cols = {
        "last_hour": last_hour(col("hours")),
        "critical_today": is_critical("active_hours"),
        "went_critical": is_critical("if(next_date = target_date, next_hours, 0)"),
    }
    return (
        sensor_days.withColumns(derived_cols)
        .withColumn("past_log_odds", expr(f"round(ln({odds_expr}), 1)"))
        .filter("days_before_end > 0")
    )


def outage_risk(readings: DataFrame, test_days: int = 7) -> DataFrame:
    """Predict the probability (``risk``) that a reporting sensor's next full day is CRITICAL.

    The model scores the last ``test_days`` and is trained on earlier days only. ``base_rate``
    is the fraction of training examples that went critical, used as a benchmark.
    """
    examples = materialize(_outage_examples(readings))
    training = examples.filter(f"days_before_end > {test_days:d}")
    model = fit_logistic(training, RISK_FEATURES, "went_critical")
    base_rate = training.selectExpr("coalesce(avg(int(went_critical)), 0D)").scalar()
    return examples.filter(f"days_before_end <= {test_days:d}").select(
        "device_id",
        "target_date",
        "went_critical",
        base_rate.alias("base_rate"),
        model.probability().alias("risk"),
    )


def daily_profiles(readings: DataFrame) -> DataFrame:
    """Compute each sensor's mean volume per reading by hour of day, normalized to sum to 1.

    Negative means are clipped to 0. Sensors with a missing hour or only zeros are excluded.
    """
    return (
        readings.groupBy("device_id", "metric_hour")
        .agg(expr("greatest(sum(volume) / count(*), 0D) AS mean"))
        .groupBy("device_id")
        .agg(expr("sort_array(collect_list(struct(metric_hour, mean))).mean AS means"))
        .selectExpr("*", "aggregate(means, 0D, (a, b) -> a + b) AS whole")
        .filter(f"size(means) = {HOURS_PER_DAY} AND whole > 0")
        .selectExpr(
            "device_id",
            "int(array_position(means, array_max(means))) - 1 AS busiest_hour",
            "transform(means, mean -> mean / whole) AS profile",
        )
    )


def _fit_best_k_means(
    points: DataFrame, num_clusters: int, num_runs: int
) -> KMeansModel:
    """Return the lowest-cost model of several runs, since one can converge to a poor local optimum."""
    # One initialization step per cluster finds that many distinct centroids even with few sensors.
    estimators = [
        KMeans(k=num_clusters, initSteps=num_clusters, maxIter=100, tol=1e-7, seed=seed)
        for seed in range(num_runs)
    ]
    models = run_concurrently(
        points.sparkSession,
        (partial(estimator.fit, points) for estimator in estimators),
    )
    return min(models, key=lambda model: model.summary.trainingCost)


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, num_runs: int = 3
) -> DataFrame:
    """Cluster profiles with k-means and compute each one's ``squared_distance`` to its centroid.

    If there are at most ``num_clusters`` distinct profiles, each forms its own cluster.
    """
    points = materialize(profiles)
    distinct_profiles = [
        row.profile
        for row in points.select("profile").distinct().take(num_clusters + 1)
    ]
    if len(distinct_profiles) <= num_clusters:
        sorted_profiles = lit(sorted(distinct_profiles)).cast("array<array<double>>")
        cluster_no = array_position(sorted_profiles, col("profile")).cast("int") - 1
        assignments = points.withColumn("cluster_no", cluster_no)
    else:
        points = points.withColumn("features", array_to_vector(col("profile")))
        model = _fit_best_k_means(points, num_clusters, num_runs)
        assignments = model.setPredictionCol("cluster_no").transform(points)
    hourly_means = ", ".join(f"avg(profile[{hour}])" for hour in range(HOURS_PER_DAY))
    centroid_expr = expr(f"array({hourly_means}) AS centre")
    centroids = assignments.groupBy("cluster_no").agg(centroid_expr)
    squared_diffs = "zip_with(profile, centre, (own, mean) -> pow(own - mean, 2))"
    return assignments.join(broadcast(centroids), "cluster_no").selectExpr(
        "device_id",
        "busiest_hour",
        "cluster_no",
        f"aggregate({squared_diffs}, 0D, (a, b) -> a + b) AS squared_distance",
    )
