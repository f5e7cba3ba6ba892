from __future__ import annotations

import json
import math
from datetime import date, timedelta
from decimal import Decimal
from random import Random
from statistics import fmean

import numpy as np
import pytest
from junctura.operators.traffic import availability, history, models, volumes
from junctura.operators.traffic.readings import usable_readings
from junctura.plans import metric_tables as table_queries
from junctura.plans import traffic_metrics as queries
from junctura.plans.catalog import QUERIES, get_reference_sql
from tests.build import make_df, reading, write_tables
from tests.compare import (
    assert_matches_sql,
    explain_plan,
    collect_sorted_rows,
    sql_rows,
)

DAY = date(2025, 2, 3)


def make_usable_readings(spark, rows):
    return usable_readings(make_df(spark, "sensor_readings", rows))


def date_parts(offset: int) -> tuple[int, int, int]:
    return (DAY + timedelta(offset)).timetuple()[:3]


def test_partial_day_availability_exceeds_full_day_availability(spark):
    readings_df = make_usable_readings(
        spark, [reading(n, hour=hour) for n, hour in enumerate([0, 1, 1, 4])]
    )
    reporting_hours_df = availability.reporting_hours(readings_df)
    assert collect_sorted_rows(
        availability.compute_daily_availability(reporting_hours_df)
    ) == [(DAY, 1, 5, 3, Decimal(60), "POOR", 0, 4, 2)]
    full_day_df = availability.compute_daily_availability(
        reporting_hours_df, full_day=True
    )
    assert collect_sorted_rows(full_day_df) == [
        (DAY, 1, 24, 3, Decimal("12.5"), "CRITICAL", 0, 4)
    ]


@pytest.mark.parametrize("name", ["rolling_hourly_average", "hourly_snapshot_changes"])
def test_skewed_hour_is_aggregated_in_buckets(
    spark, tmp_path, as_if_large, monkeypatch, name
):
    monkeypatch.setattr(history, "SNAPSHOTS_PER_PIECE", 2)
    rows = [reading(n * n, hour=n % 2 and n % 25, volume=n % 7 - 1) for n in range(600)]
    data_dir = write_tables(tmp_path, {"sensor_readings": rows})
    result_df = QUERIES[name](spark, data_dir)
    assert "_piece" in explain_plan(result_df)
    assert_matches_sql(result_df, get_reference_sql(name), data_dir)


def test_dashboard_series_are_sorted(spark, generated_dir):
    hourly_rows = table_queries.dashboard_hourly_volume(spark, generated_dir).collect()
    sort_keys = [
        (row.time, int(row.metric.removeprefix("Sensor "))) for row in hourly_rows
    ]
    assert sort_keys == sorted(sort_keys)
    daily_rows = table_queries.dashboard_peak_vs_average(spark, generated_dir).collect()
    days = [row.time for row in daily_rows]
    assert days == sorted(days)


def test_volume_quantiles_are_within_rank_tolerance(spark):
    rng = Random(1)
    volumes_by_device = {
        1: [int(rng.expovariate(0.001)) - 1 for _ in range(20_000)],
        2: [5],
        0: [3, -1],
    }
    rows = [
        reading(0, device, volume=volume)
        for device, values in volumes_by_device.items()
        for volume in values
    ]
    result = collect_sorted_rows(
        volumes.volume_quantiles(
            make_usable_readings(spark, [*rows, reading(0, volume=None)])
        )
    )
    assert len(result) == 9
    for device, percentile, count, volume in result:
        target_rank, tolerance = percentile / 100 * count, 0.001 * count + 1
        acceptable_volumes = [
            v
            for rank, v in enumerate(sorted(volumes_by_device[device]), 1)
            if abs(rank - target_rank) <= tolerance
        ]
        assert count == len(volumes_by_device[device]) and volume in acceptable_volumes


def test_forecast_beats_mean_baseline_on_held_out_week(spark, data_root):
    rows = queries.hourly_volume_forecast(spark, f"{data_root}/sf0.01").collect()
    assert len(rows) >= 500 and all(row.predicted_volume >= 0 for row in rows)
    mae = fmean(abs(row.predicted_volume - row.actual_volume) for row in rows)
    assert mae <= 0.75 * fmean(
        abs(row.baseline_volume - row.actual_volume) for row in rows
    )


def test_forecast_has_no_leakage_from_held_out_volumes(spark):
    train_rows = [
        reading(0, hour=8, volume=-10 * n, day=date_parts(n)) for n in range(3)
    ]
    train_rows += [reading(0, 2, hour=8, volume=6), reading(0, 2, hour=8, volume=None)]
    for volume in (1, 5000):
        test_rows = [
            reading(0, device, hour=9, volume=volume, day=date_parts(9))
            for device in (1, 2, 3)
        ]
        assert collect_sorted_rows(
            models.forecast_hourly(make_usable_readings(spark, train_rows + test_rows))
        ) == [
            (DAY + timedelta(9), 9, 1, volume, -10, 0),
            (DAY + timedelta(9), 9, 2, volume, 6, 6),
        ]


def test_outage_risk_beats_base_rate_on_held_out_week(spark, data_root):
    rows = queries.sensor_outage_risk(spark, f"{data_root}/sf0.1").collect()
    assert len(rows) >= 200 and all(0 <= row.risk <= 1 for row in rows)
    brier_score = fmean((row.risk - row.went_critical) ** 2 for row in rows)
    assert brier_score < fmean((row.base_rate - row.went_critical) ** 2 for row in rows)


def test_outage_risk_has_no_leakage_from_target_day(spark):
    def predict_risk(last_day_hours: int):
        hours_by_day = {0: 24, 1: 12, 2: 11, 4: 24, 5: 20, 6: last_day_hours}
        rows = [
            reading(0, hour=h, day=date_parts(n))
            for n, count in hours_by_day.items()
            for h in range(count)
        ]
        return collect_sorted_rows(
            models.outage_risk(make_usable_readings(spark, rows), test_days=1)
        )

    (critical_row,), (non_critical_row,) = predict_risk(11), predict_risk(12)
    assert critical_row[:4] == (1, DAY + timedelta(6), True, 0.5)
    assert non_critical_row == (
        1,
        DAY + timedelta(6),
        False,
        0.5,
        pytest.approx(critical_row[4]),
    )


def test_clusters_are_compact_and_converged(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    hourly_means_sql = f"""{queries.WITH_READINGS}
        SELECT list(mean ORDER BY metric_hour) AS means
        FROM (SELECT device_id, metric_hour, greatest(avg(volume), 0) AS mean
              FROM usable GROUP BY ALL)
        GROUP BY device_id HAVING count(*) = 24 AND sum(mean) > 0 ORDER BY device_id"""
    profiles = np.array([row["means"] for row in sql_rows(hourly_means_sql, data_dir)])
    profiles /= profiles.sum(axis=1, keepdims=True)
    result = collect_sorted_rows(queries.sensor_profile_clusters(spark, data_dir))
    _, peak_hours, labels, squared_distances = map(np.array, zip(*result))
    centroids = np.array([profiles[labels == n].mean(axis=0) for n in range(4)])
    squared_distance_matrix = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (peak_hours == profiles.argmax(axis=1)).all()
    assert (labels == squared_distance_matrix.argmin(axis=1)).all()
    assert squared_distances == pytest.approx(squared_distance_matrix.min(axis=1))
    assert (
        squared_distances.sum() <= 0.5 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("shapes", [1, 3, 4])
def test_cluster_count_matches_distinct_profile_count(spark, shapes):
    peak_hours = {device: min(device, shapes - 1) for device in range(20)}
    rows = [
        reading(0, d, h, 1 + (h == peak))
        for d, peak in peak_hours.items()
        for h in range(24)
    ]
    rows += [reading(0, 50, hour, volume=-1) for hour in range(24)] + [reading(0, 51)]
    result = models.cluster_profiles(
        models.daily_profiles(make_usable_readings(spark, rows))
    ).collect()
    assert {row.device_id: row.busiest_hour for row in result} == peak_hours
    assert len({row.cluster_no for row in result}) == shapes
    assert all(math.isclose(row.squared_distance, 0, abs_tol=1e-20) for row in result)
