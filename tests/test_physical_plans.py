"""Test the physical plan properties that queries rely on for performance at scale."""

from __future__ import annotations

import re

import pytest

from junctura.plans.catalog import QUERIES
from junctura.session import temporary_settings
from tests.compare import explain_plan


@pytest.fixture
def plan(spark, generated_dir, as_if_large):
    def explain_query(name: str, **options) -> str:
        explain_settings = {"spark.sql.maxMetadataStringLength": "10000"}
        with temporary_settings(spark, explain_settings):
            return explain_plan(QUERIES[name](spark, generated_dir, **options))

    return explain_query


def test_degree_distribution_parses_once_and_preaggregates_before_each_shuffle(plan):
    plan_text = plan("degree_plot_points")
    assert plan_text.count("FileScan") == plan_text.count("regexp_extract") == 1
    assert plan_text.count("Exchange") == plan_text.count("partial_count") == 2
    assert "ReadSchema: struct<dataset:string,line_text:string>" in plan_text


@pytest.mark.parametrize(
    ("name", "parser"),
    [("message_decode", "from_json"), ("camera_csv_scan", "regexp_extract_all")],
)
def test_text_is_parsed_once_and_not_shuffled(plan, name, parser):
    plan_text = plan(name)
    assert plan_text.count(parser) == 1 and "Exchange" not in plan_text


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("camera_records_clean", 0),
        ("hourly_metrics", 1),
        ("daily_peak_hour", 2),
        ("availability_elapsed", 2),
        ("sensor_outages", 2),
    ],
)
def test_metrics_use_one_scan_and_expected_shuffle_count(plan, name, shuffles):
    plan_text = plan(name)
    assert (plan_text.count("FileScan"), plan_text.count("Exchange")) == (1, shuffles)


def test_scans_use_predicate_pushdown_and_column_pruning(plan):
    assert "GreaterThanOrEqual(metric_date,2025-01-10)" in plan(
        "dashboard_hourly_volume"
    )
    assert "EqualTo(rel_type,FRIENDS_WITH)" in plan("friendship_symmetric_closure")
    assert "LessThanOrEqual(row_no" in plan("camera_first_records", limit=10)
    assert "intersection_name" not in plan("hour_totals")


@pytest.mark.parametrize("name", ["top_in_degree_nodes", "follow_suggestions"])
def test_top_n_limit_is_applied_before_shuffle(plan, name):
    assert re.search("WindowGroupLimit.*Partial", plan(name))


@pytest.mark.parametrize(
    "name",
    ["camera_first_records", "camera_publish_batches", "hourly_snapshot_changes"],
)
def test_row_numbering_avoids_single_partition(plan, name):
    assert "SinglePartition" not in plan(name)


@pytest.mark.parametrize(
    "name", ["power_law_tail_fit", "silent_sensor_days", "processing_stats"]
)
def test_plans_avoid_cross_joins_and_python_udfs(plan, name):
    assert not re.search("CartesianProduct|NestedLoop|Python", plan(name))
