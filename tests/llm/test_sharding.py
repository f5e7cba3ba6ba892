from __future__ import annotations

from collections import Counter
from random import Random
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, spark_partition_id

from junctura.llm import queries
from junctura.llm.sharding import assign_shards, write_shards
from junctura.session import temporary_settings
from tests.build import make_df
from tests.compare import explain_plan, collect_sorted_rows
from tests.llm.corpus import (
    run_duckdb_sql,
    make_texts_df,
    with_clashing_columns,
    without_clashing_columns,
)


def test_shard_assignment_matches_global_running_sum(spark, generated_dir):
    docs_df = queries.read_corpus_table(spark, generated_dir, "documents")
    sharded_df = queries.balanced_shards(spark, generated_dir)
    expected = run_duckdb_sql("documents", docs_df, queries.SHARD_PLACES_SQL)
    assert (
        collect_sorted_rows(sharded_df.select("doc_id", "size", "shard", "slot"))
        == expected
    )
    checksums = [
        (doc_id, crc32(text.encode()))
        for doc_id, text in collect_sorted_rows(docs_df["doc_id", "text"])
    ]
    assert collect_sorted_rows(sharded_df.select("doc_id", "text_crc32")) == checksums
    assert not any(
        node in explain_plan(sharded_df)
        for node in ("SinglePartition", "Python", "Arrow")
    )


def test_shards_are_contiguous_and_balanced_within_max_row_size(spark):
    rng = Random(4)
    rows = [
        (rng.randrange(-(2**63), 2**63), rng.randint(1, 10**15)) for _ in range(500)
    ]
    sharded_rows = collect_sorted_rows(
        assign_shards(make_df(spark, "doc_id bigint, n bigint", rows), 37, col("n"))
    )
    shard_sizes = Counter()
    for _, size, _, shard, _ in sharded_rows:
        shard_sizes[shard] += size
    assert [row[3:] for row in sharded_rows] == sorted(row[3:] for row in sharded_rows)
    assert all(
        abs(shard_sizes[shard] - shard_sizes.total() / 37) <= 10**15
        for shard in range(37)
    )


def test_assigns_unique_slots_to_edge_case_rows(spark):
    rows = [
        (2, "é"),
        (2, "é"),
        (2, ""),
        (None, "a"),
        (1, None),
        (3, "x" * 1_000_000),
        (4, "z"),
    ]
    docs_df = with_clashing_columns(make_df(spark, "doc_id bigint, text string", rows))
    sharded_rows = without_clashing_columns(
        assign_shards(docs_df.selectExpr("*", "'old' AS Shard"), 5)
    )
    assert sorted(
        (row["shard"], row["slot"], row["doc_id"], row["size"]) for row in sharded_rows
    ) == [
        (0, 0, None, 9),
        (0, 1, 1, 8),
        (0, 2, 2, 8),
        (0, 3, 2, 10),
        (0, 4, 2, 10),
        (2, 0, 3, 1_000_008),
        (4, 0, 4, 9),
    ]


def test_hot_keys_and_duplicates_do_not_skew_partitions_or_change_result(
    spark, as_if_wide
):
    null_id_rows = [(None, f"{n} " * (n % 5)) for n in range(2000)]
    rows = [
        *null_id_rows,
        *[(700, "copy")] * 2000,
        *((n, "x" * (n % 9)) for n in range(2000)),
    ]
    docs_df = make_df(spark, "doc_id bigint, text string", rows)
    sharded_df = assign_shards(docs_df, 7)
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        single_partition_rows = collect_sorted_rows(assign_shards(docs_df, 7))
    multi_partition_rows = collect_sorted_rows(
        sharded_df.withColumn("task", spark_partition_id())
    )
    assert [row[:-1] for row in multi_partition_rows] == single_partition_rows
    assert (
        max(Counter(row[-1] for row in multi_partition_rows).values()) < len(rows) / 6
    )


def test_shards_all_duplicate_input_and_preserves_columns(spark):
    docs_df = with_clashing_columns(
        make_df(spark, "doc_id bigint, text string", [(None, None)] * 60)
    )
    sharded_rows = without_clashing_columns(assign_shards(docs_df, 3))
    expected_slots = [(shard, slot) for shard in range(3) for slot in range(20)]
    assert sorted((row["shard"], row["slot"]) for row in sharded_rows) == expected_slots


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert collect_sorted_rows(assign_shards(make_texts_df(spark, []), 3)) == []
    with pytest.raises(ValueError, match="shards"):
        assign_shards(make_texts_df(spark, []), 0)


def test_write_shards_round_trip_preserves_order(spark, tmp_path):
    texts = [f"text {n}" * (n % 7) for n in range(100)]
    write_shards(assign_shards(make_texts_df(spark, texts), 3), str(tmp_path / "out"))
    shards = [
        pq.read_table(tmp_path / "out" / f"shard={n}").sort_by("slot") for n in range(3)
    ]
    assert [text for shard in shards for text in shard["text"].to_pylist()] == texts
