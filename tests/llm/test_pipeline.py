from __future__ import annotations

from collections import Counter
from random import Random

import corpus_pipeline
from junctura.llm.queries import SHARDS, read_corpus_table
from junctura.sources.scratch import materialize
from tests.build import make_df
from tests.llm.corpus import (
    random_text,
    with_clashing_columns,
    without_clashing_columns,
)

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_each_stage_transforms_rows_and_preserves_input_columns(spark, tmp_path):
    rng = Random(22)
    # A synthetic benchmark item that contaminates one document.
    benchmark_text = random_text(rng, 30)
    original_text = random_text(rng, 300)
    benchmark_df = make_df(spark, "item_id bigint, text string", [(1, benchmark_text)])
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    languages = enumerate(["en", "de"] * 10)
    clean_rows = [
        (n, random_text(rng, 80, lang), lang, "a", None) for n, lang in languages
    ]
    edge_cases = [
        (None, random_text(rng, 80), None, None, None),
        (20, None, "en", "a", None),
        (21, "", "en", "a", 0),
        (22, original_text, "en", "b", None),
        (22, original_text, "en", "b", None),
        (23, f"{original_text} ending", "en", "b", None),
        (24, f"{random_text(rng, 200_000)} {benchmark_text}", "en", "b", None),
    ]
    docs_df = with_clashing_columns(
        make_df(spark, DOCS_SCHEMA, clean_rows + edge_cases)
    )
    input_dtypes = docs_df.dtypes
    id_counts = [Counter(row[0] for row in clean_rows + edge_cases)]
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        id_counts.append(
            Counter(row["doc_id"] for row in without_clashing_columns(docs_df))
        )
    dropped_ids = [
        sorted(before - after) for before, after in zip(id_counts, id_counts[1:4])
    ]
    assert dropped_ids == [[20, 21], [22, 23], [24]]
    assert (
        max(id_counts[4].values()) == 2
        and id_counts[4].keys() <= id_counts[3].keys()
        and id_counts[5] == id_counts[4]
    )


def test_all_stages_handle_empty_input(spark, generated_dir):
    docs_df = make_df(spark, DOCS_SCHEMA, [])
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, generated_dir))
    assert docs_df.isEmpty() and docs_df.columns[-3:] == ["size", "shard", "slot"]


def test_pipeline_output_is_deduplicated_decontaminated_and_sharded(
    spark, generated_dir
):
    rows = corpus_pipeline.run(spark, generated_dir).collect()
    benchmark_texts = [
        item.text
        for item in read_corpus_table(spark, generated_dir, "benchmark").collect()
    ]
    assert len({row.text for row in rows}) == len({row.doc_id for row in rows})
    assert not any(item in row.text for row in rows for item in benchmark_texts)
    rows_per_shard = Counter(row.shard for row in rows)
    expected_slots = [
        (shard, slot)
        for shard in range(SHARDS)
        for slot in range(rows_per_shard[shard])
    ]
    assert sorted(row[-2:] for row in rows) == expected_slots
    assert len(rows_per_shard) == SHARDS
