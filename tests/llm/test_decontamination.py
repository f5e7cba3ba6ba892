"""Tests for decontamination. All benchmark items and their corrupted copies are synthetic."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from junctura.llm import decontamination, queries
from junctura.llm.cgk import WindowIndex
from junctura.llm.decontamination import LeakConfig, closest_match, find_leaks
from junctura.llm.words import Words
from tests.build import make_df
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    random_text,
    make_texts_df,
    with_clashing_columns,
    without_clashing_columns,
    words,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def prefix_edit_distances(pattern, text) -> list[int]:
    row = list(range(len(text) + 1))
    for i, pattern_word in enumerate(pattern, start=1):
        prev_row, row = row, [i]
        for j, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_word != text_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row


def apply_random_edits(rng: Random, original: list[str], num_edits: int) -> list[str]:
    edited = list(original)
    for _ in range(num_edits):
        position = rng.randrange(len(edited))
        num_deleted, num_inserted = rng.choice([(1, 1), (0, 1), (1, 0)])
        edited[position : position + num_deleted] = words(rng, num_inserted)
    return edited


@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=9),
    st.lists(st.integers(0, 3), max_size=14),
)
def test_closest_match_agrees_with_reference_levenshtein(pattern, text):
    edits, start, end = closest_match(pattern, text)
    assert edits == min(
        min(prefix_edit_distances(pattern, text[n:])) for n in range(len(text) + 1)
    )
    assert edits == prefix_edit_distances(pattern, text[start:end])[-1]


def test_window_prefilter_has_no_false_negatives():
    rng = Random(10)
    item = rng.choices("abcdefgh", k=15)
    texts = [
        words(rng, n % 4) + apply_random_edits(rng, item, n % 6) + words(rng, n % 3)
        for n in range(300)
    ]
    index = WindowIndex.build([Words.of([" ".join(item)]).hashes], [3], recall=0.5)
    tokenized = Words.of(list(map(" ".join, texts)))
    match_starts = [
        doc_offset + start
        for doc_offset, text in zip(tokenized.bounds, texts)
        for start in range(len(text))
        if min(prefix_edit_distances(item, text[start:])) <= 3
    ]
    assert (
        len(match_starts) > 300
        and np.isin(match_starts, index.screen.possible_windows(tokenized)[0]).all()
    )


def test_finds_edited_copies_at_target_recall_without_false_positives(spark):
    rng, config = Random(11), LeakConfig()
    items = [words(rng, rng.randint(8, 90)) for _ in range(60)]
    edited_items = [
        apply_random_edits(rng, items[n % 60], config.edits(len(items[n % 60])))
        for n in range(600)
    ]
    truncated_items = [item[: len(item) // 2] for item in items]
    texts = [
        " ".join(words(rng, 40) + snippet + words(rng, 40))
        for snippet in edited_items + truncated_items
    ]
    benchmark = make_df(spark, ITEMS_SCHEMA, enumerate(map(" ".join, items)))
    leaks = find_leaks(make_texts_df(spark, texts), benchmark).collect()
    assert len(leaks) >= config.recall * len(edited_items)
    for leak in leaks:
        assert leak.doc_id < len(edited_items) and leak.item_id == leak.doc_id % 60
        matched_words = texts[leak.doc_id][leak.start : leak.end].split()
        assert (
            leak.edits == prefix_edit_distances(items[leak.item_id], matched_words)[-1]
        )


def test_flags_all_documents_containing_verbatim_items(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    docs = queries.read_corpus_table(spark, data_dir, "documents")
    items = queries.read_corpus_table(spark, data_dir, "benchmark")
    texts = [item.text for item in items.collect()]
    expected = sorted(
        (doc.doc_id, any(t in doc.text for t in texts)) for doc in docs.collect()
    )
    report = queries.benchmark_contamination(spark, data_dir)
    assert collect_sorted_rows(report.select("doc_id", "contaminated")) == expected


def test_handles_edge_case_rows_and_multi_block_benchmark(spark):
    rng = Random(12)
    question = "What is six times seven?"
    long_item = words(rng, 300)
    filler = random_text(rng, 200_000, "de")
    items = [(1, question), (1, question), (None, question), (2, None), (3, "Yes")]
    items.append((4, " ".join(long_item)))
    rows = [
        (1, "😀 WHAT is, six\ntimes seven; what is six times seven"),
        (2, f"{filler} {question}"),
        (2, f"{filler} {question}"),
        (None, " ".join(long_item[90:210])),
        (5, "Yes. What is"),
        (6, "six times seven"),
        (7, None),
        (8, ""),
    ]
    docs = with_clashing_columns(
        make_df(spark, "doc_id bigint, text string", rows)
    ).coalesce(1)
    benchmark = with_clashing_columns(make_df(spark, ITEMS_SCHEMA, items))
    leaks = find_leaks(docs, benchmark, LeakConfig(block_bytes=1000))
    trailing_match = (len(filler) + 1, len(filler) + len(question), 0)
    assert collect_sorted_rows(leaks.filter("item_id = 1")) == [
        (1, 1, 2, 26, 0),
        *[(2, 1, *trailing_match)] * 2,
    ]
    report = collect_sorted_rows(decontamination.contamination_report(docs, benchmark))
    assert [row[2] for row in report] == [1, 2, 2, 2, 0, 0, 0, 0]
    clean_rows = without_clashing_columns(
        decontamination.decontaminate(docs, benchmark)
    )
    assert sorted(row["doc_id"] for row in clean_rows) == [5, 6, 7, 8]


def test_handles_empty_input_and_rejects_invalid_config(spark):
    text = "one two three four five six"
    assert (
        collect_sorted_rows(
            find_leaks(make_texts_df(spark, [text]), make_df(spark, ITEMS_SCHEMA, []))
        )
        == []
    )
    assert (
        collect_sorted_rows(
            find_leaks(
                make_texts_df(spark, []), make_df(spark, ITEMS_SCHEMA, [(1, text)])
            )
        )
        == []
    )
    assert (
        collect_sorted_rows(
            find_leaks(
                make_texts_df(spark, [None]), make_df(spark, ITEMS_SCHEMA, [(1, text)])
            )
        )
        == []
    )
    with pytest.raises(ValueError, match="max_edit_share"):
        LeakConfig(max_edit_share=0.5)
