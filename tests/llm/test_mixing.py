from __future__ import annotations

from collections import Counter, defaultdict
from math import log
from random import Random

import pytest
from pyspark.sql.functions import col

from junctura.llm import queries
from junctura.llm.mixing import Mix, cyclic_weights
from junctura.session import temporary_settings
from tests.build import make_df
from tests.compare import explain_plan, collect_sorted_rows
from tests.llm.corpus import (
    run_duckdb_sql,
    with_clashing_columns,
    without_clashing_columns,
)

DOCS_SCHEMA = "doc_id bigint, source string, text string"
WEIGHTS_SCHEMA = "source string, weight double"


def assert_balanced(rows, max_copies: int) -> None:
    """Assert that each source uses one exponential tilt and its rates and rounded copy counts meet the target."""
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    for docs in rows_by_source.values():
        target = docs[0].target
        assert sum(d.rate * d.size for d in docs) == pytest.approx(
            target, rel=2e-6, abs=0.02
        )
        tilts = [log(d.rate) / d.size for d in docs if 1e-200 < d.rate < max_copies]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
        assert all(abs(d.copies - d.rate) <= 1 and d.copies <= max_copies for d in docs)
        assert (
            abs(sum(d.copies * d.size for d in docs) - target)
            <= max(d.size for d in docs) / 2
        )


def test_training_mix_meets_capped_targets(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    mixed_df = queries.source_mix(spark, data_dir)
    docs_df = queries.read_corpus_table(spark, data_dir, "documents")
    expected = run_duckdb_sql("documents", docs_df, queries.SOURCE_MIX_TARGETS_SQL)
    rows = sorted(mixed_df.collect())
    assert [row[:4] for row in rows] == [pytest.approx(row) for row in expected]
    assert all(row.taken == row.copies * row.size for row in rows)
    assert_balanced(rows, max_copies=2)
    assert not any(node in explain_plan(mixed_df) for node in ("Python", "Arrow"))


def test_mix_converges_on_heavy_tailed_sizes_regardless_of_partitioning(
    spark, as_if_large
):
    rng = Random(5)
    rows = [(n, rng.choice("aaabc"), int(rng.paretovariate(0.7))) for n in range(2000)]
    docs_df = make_df(spark, "doc_id bigint, source string, tokens bigint", rows)
    weights_df = make_df(spark, WEIGHTS_SCHEMA, [("a", 0.001), ("b", 1.0), ("c", 0.05)])

    def collect_assignments(df) -> list:
        return sorted(
            Mix.fit(df, weights_df, 0.5, 4, col("tokens")).assign(df).collect()
        )

    baseline = collect_assignments(docs_df)
    assert_balanced(baseline, max_copies=4)
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "9"}):
        assert collect_assignments(docs_df.repartition(3)) == baseline


def test_cyclic_weights_cover_many_sources_without_single_partition_shuffle(
    spark, as_if_wide
):
    sources = ["", "Z", *(f"site {n:03d}" for n in range(300)), "é", None]
    docs_df = make_df(
        spark, DOCS_SCHEMA, [(0, source, "") for source in reversed(sources * 2)]
    )
    weights_df = cyclic_weights(docs_df, (5, 2, 1))
    assert dict(weights_df.collect()) == {
        source: (5, 2, 1)[n % 3] for n, source in enumerate(sources)
    }
    assert "SinglePartition" not in explain_plan(weights_df)


def test_assigns_copy_counts_to_edge_case_rows(spark):
    long_text = "w " * 200_000
    rows = [
        (1, None, "a\tb c"),
        (1, None, "a\tb c"),
        (None, "full", long_text),
        (3, "full", None),
        (4, "blank", " \n"),
        (5, "unweighted", "a b"),
        (6, "negative", "a b"),
    ]
    docs_df = with_clashing_columns(make_df(spark, DOCS_SCHEMA, rows)).selectExpr(
        "*", "'mine' AS copies"
    )
    weight_rows = [
        (None, 1.0),
        ("full", 1.0),
        ("full", None),
        ("blank", 1.0),
        ("negative", -1.0),
    ]
    mix = Mix.fit(docs_df, make_df(spark, WEIGHTS_SCHEMA, weight_rows), budget=5.0)
    sampled_rows = without_clashing_columns(mix.apply(docs_df))
    assert Counter(row["doc_id"] for row in sampled_rows) == {1: 4, None: 2}
    assert {row["copies"] for row in sampled_rows} == {"mine"}
    assert collect_sorted_rows(
        mix.assign(docs_df).select("doc_id", "size", "target", "copies")
    ) == [
        (None, 200_000, 400_000, 2),
        (1, 2, 8, 2),
        (1, 2, 8, 2),
        (3, 0, 400_000, 0),
        (4, 0, 0, 0),
        (5, 2, 0, 0),
        (6, 2, 0, 0),
    ]


def test_downsamples_equal_sized_documents_to_target(spark):
    docs_df = make_df(
        spark, DOCS_SCHEMA, [(n, "a", "same size") for n in range(20_000)]
    )
    mix = Mix.fit(docs_df, make_df(spark, WEIGHTS_SCHEMA, [("a", 1.0)]), budget=0.37)
    assert mix.apply(docs_df).count() == 7400


def test_handles_empty_input_and_rejects_invalid_max_copies(spark):
    docs_df = make_df(spark, DOCS_SCHEMA, [])
    assert collect_sorted_rows(queries.training_mix(docs_df).assign(docs_df)) == []
    with pytest.raises(ValueError, match="max_copies"):
        Mix.fit(docs_df, make_df(spark, WEIGHTS_SCHEMA, []), max_copies=0)
