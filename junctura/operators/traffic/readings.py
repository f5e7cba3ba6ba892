"""Validation and data quality checks for sensor readings.

``seq`` is a reading's unique sequence number in arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from junctura.functions.dates import make_valid_date
from junctura.functions.text import UNKNOWN, fill_unknown

MAX_NAME_LENGTH = 500

IS_USABLE = """device_id IS NOT NULL AND volume IS NOT NULL
    AND metric_hour BETWEEN 0 AND 23 AND metric_date IS NOT NULL"""

# Redelivered duplicates can only be detected for readings with a known record id.
HAS_RECORD_ID = f"(record_id IS NOT NULL AND record_id != '{UNKNOWN}')"

_ROW_RULES = {
    "bad_date": "metric_date IS NULL",
    "bad_hour": "metric_hour IS NULL OR metric_hour NOT BETWEEN 0 AND 23",
    "no_device": "device_id IS NULL",
    "no_volume": "volume IS NULL",
    "name_too_long": f"length(intersection_name) > {MAX_NAME_LENGTH}",
}


def with_event_time(readings: DataFrame) -> DataFrame:
    """Add ``metric_date`` (null if the date is invalid) and ``metric_hour``."""
    metric_date = make_valid_date("read_year", "read_month", "read_day")
    return readings.withColumns(
        {"metric_date": metric_date, "metric_hour": col("read_hour")}
    )


def usable_readings(readings: DataFrame) -> DataFrame:
    """Filter to readings with a device id, a volume, and a valid date and hour.

    Duplicates, late rows and negative volumes are kept. Missing intersection names are filled
    with UNKNOWN.
    """
    valid_readings = with_event_time(readings).filter(IS_USABLE)
    return valid_readings.withColumn(
        "intersection_name", fill_unknown("intersection_name")
    )


def constraint_violations(readings: DataFrame) -> DataFrame:
    """Return one row per reading (``seq``) and violated rule (``rule_name``).

    Duplicates are found with an anti join against each record's first ``seq``. Using ``seq`` as
    the join key rather than the record id avoids skew when a record has many duplicates.
    """
    rule_checks_sql = ", ".join(
        f"if({condition}, '{rule}', NULL)" for rule, condition in _ROW_RULES.items()
    )
    violations = (
        with_event_time(readings)
        .selectExpr("seq", f"explode(array({rule_checks_sql})) AS rule_name")
        .filter("rule_name IS NOT NULL")
    )
    readings_with_id = readings.filter(HAS_RECORD_ID)
    first_occurrences = readings_with_id.groupBy("record_id").agg(
        F.min("seq").alias("seq")
    )
    duplicates = readings_with_id.join(first_occurrences, "seq", "left_anti")
    return violations.union(
        duplicates.selectExpr("seq", "'repeated_record' AS rule_name")
    )


def redelivery_inflation(valid_readings: DataFrame) -> DataFrame:
    """Measure how redelivered records inflate daily totals and whether they shift the peak hour."""
    columns = ("metric_date", "metric_hour", "volume")
    first_occurrences = (
        valid_readings.filter(HAS_RECORD_ID)
        .groupBy("record_id")
        .agg(*(expr(f"min_by({column}, seq) AS {column}") for column in columns))
    )
    arrivals = valid_readings.selectExpr(
        *columns, "true AS arrived", f"NOT {HAS_RECORD_ID} AS original"
    )
    hourly_totals = (
        arrivals.union(first_occurrences.selectExpr(*columns, "false", "true"))
        .groupBy("metric_date", "metric_hour")
        .agg(
            expr("count_if(arrived) AS records"),
            expr("sum(volume) FILTER (WHERE arrived) AS total"),
            expr("count_if(original) AS clean_records"),
            expr("sum(volume) FILTER (WHERE original) AS clean_total"),
        )
    )
    return hourly_totals.groupBy("metric_date").agg(
        expr("sum(records) AS record_count"),
        expr("sum(total) AS total_volume"),
        expr("sum(records - clean_records) AS resent_records"),
        expr("sum(total - coalesce(clean_total, 0)) AS resent_volume"),
        expr("max_by(metric_hour, (total, -metric_hour)) AS peak_hour"),
        expr("""max_by(metric_hour, (clean_total, -metric_hour))
               FILTER (WHERE clean_records > 0) AS clean_peak_hour"""),
    )


def processing_stats(readings: DataFrame) -> DataFrame:
    """Compute a consumer's cumulative counters as of the end of each ``sent_date``.

    Each distinct key is counted on the date it first arrives, so all counters are running sums
    over one row per calendar date.
    """
    arrivals = with_event_time(readings).selectExpr(
        "date(sent_at) AS sent_date",
        f"if({IS_USABLE}, device_id, NULL) AS sensor",
        "metric_date",
        "metric_hour",
    )
    new_key_counts = (
        arrivals.filter("sensor IS NOT NULL")
        .groupBy("sensor", "metric_date", "metric_hour")
        .agg(expr("min(sent_date) AS sent_date"))
        .groupBy("sensor", "sent_date")
        .agg(expr("count(*) AS hourly_groups"))
        .selectExpr(
            "sent_date",
            "hourly_groups",
            "int(sent_date = min(sent_date) OVER (PARTITION BY sensor)) AS active_sensors",
        )
    )
    record_counts = arrivals.groupBy("sent_date").agg(
        expr("count(*) AS records_processed"), expr("count(sensor) AS usable_records")
    )
    counter_cols = (
        "records_processed",
        "usable_records",
        "hourly_groups",
        "active_sensors",
    )
    daily_counts = (
        record_counts.unionByName(new_key_counts, allowMissingColumns=True)
        .groupBy("sent_date")
        .agg(*(expr(f"coalesce(sum({name}), 0) AS {name}") for name in counter_cols))
    )
    return daily_counts.selectExpr(
        "sent_date",
        *(f"sum({name}) OVER (ORDER BY sent_date) AS {name}" for name in counter_cols),
    )
