from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import (
    asc_nulls_last,
    expr,
    input_file_name,
    spark_partition_id,
)

from junctura.operators import ordering, skew
from junctura.operators.skew import SkewedKeys
from junctura.session import temporary_settings
from junctura.sources.scratch import materialize
from tests.build import make_df
from tests.compare import explain_plan, collect_sorted_rows


@pytest.mark.parametrize("limit", [None, 0, 1, 137, 10_000])
def test_with_position_numbers_sparse_keys_in_order(spark, limit):
    keys = [
        -(2**63),
        *Random(1).sample(range(-(10**9), 10**9), 500),
        *range(2**63 - 40, 2**63),
    ]
    df = make_df(spark, "k bigint", [(key,) for key in keys]).repartition(3)
    expected = [(key, n, len(keys)) for n, key in enumerate(sorted(keys), start=1)]
    assert (
        collect_sorted_rows(ordering.with_position(df, "k", limit)) == expected[:limit]
    )


def test_range_slices_are_balanced_for_nonuniform_keys(spark):
    df = spark.range(4000).selectExpr("if(id < 3000, id, id * id * id) AS k")
    slice_counts_df = df.groupBy(
        ordering.range_slice("k", ordering.range_bounds(df, "k", 10))
    ).count()
    sizes = [size for _, size in slice_counts_df.collect()]
    assert len(sizes) == 10 and max(sizes) < 500


def test_sort_positions_are_contiguous_and_split_ties_across_partitions(
    spark, as_if_wide
):
    names = [*(f"{n:03d}" for n in range(200)), *["same"] * 300, "é", *[None] * 99]
    df = make_df(
        spark, "name string", [(name,) for name in Random(3).sample(names, len(names))]
    )
    numbered_df = ordering.with_sort_position(df, asc_nulls_last("name"))
    assert collect_sorted_rows(numbered_df["position", "name"]) == list(
        enumerate(names)
    )
    rows_per_partition = Counter(
        collect_sorted_rows(numbered_df.select(input_file_name()))
    )
    assert max(rows_per_partition.values()) < 60
    assert collect_sorted_rows(ordering.with_sort_position(df.limit(0), "name")) == []


def test_running_sums_carry_over_between_buckets(spark):
    rng, running_totals = Random(2), Counter()
    rows = [(n, rng.choice("aaab"), rng.randint(-5, 9)) for n in range(300)]
    expected = []
    for n, group, value in rows:
        running_totals[group] += value
        expected.append((n, group, value, running_totals[group]))
    df = make_df(spark, "n int, g string, v int", rng.sample(rows, len(rows)))
    result_df = ordering.with_running_sums(
        df, ["g"], "n", expr("n div 7"), {"total": "v"}
    )
    assert collect_sorted_rows(result_df) == expected


@pytest.fixture
def lopsided(spark):
    skewed_key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS k"
    return spark.range(900).selectExpr(skewed_key_expr, "id")


def test_skew_detection_skips_small_tables(lopsided):
    assert SkewedKeys.find(lopsided, "k").values == ()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, lopsided, as_if_large, how):
    skewed_keys = SkewedKeys.find(lopsided, "k")
    assert set(skewed_keys.values) == {7, None}
    lookup_df = spark.range(100).selectExpr("id div 2 AS k", "id AS other")
    assert collect_sorted_rows(
        skewed_keys.join(lopsided, lookup_df, "k", how)
    ) == collect_sorted_rows(lopsided.join(lookup_df, "k", how))


def test_salted_join_spreads_skewed_keys_across_partitions(
    spark, lopsided, as_if_large
):
    shuffle_settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with temporary_settings(spark, shuffle_settings):
        joined_df = SkewedKeys.find(lopsided, "k").join(
            lopsided, spark.range(9).toDF("k"), "k", "left"
        )
        rows_per_partition = Counter(
            partition_id
            for (partition_id,) in joined_df.select(spark_partition_id()).collect()
        )
    assert max(rows_per_partition.values()) < 150


def test_lookup_is_broadcast_only_below_threshold(spark, lopsided, as_if_large):
    lookup_df = materialize(spark.range(9).selectExpr("id AS k", "-id AS other"))
    with temporary_settings(
        spark, {skew.MAX_BROADCAST_SETTING: str(skew.DEFAULT_MAX_BROADCAST)}
    ):
        broadcast_join_df = skew.join_lookup(lopsided, lookup_df, ["k"])
    with temporary_settings(spark, {skew.MAX_BROADCAST_SETTING: "10"}):
        shuffle_join_df = skew.join_lookup(lopsided, lookup_df, ["k"])
    assert "Broadcast" in explain_plan(
        broadcast_join_df
    ) and "Broadcast" not in explain_plan(shuffle_join_df)
    assert (
        collect_sorted_rows(broadcast_join_df)
        == collect_sorted_rows(shuffle_join_df)
        == collect_sorted_rows(lopsided.join(lookup_df, "k"))
    )
