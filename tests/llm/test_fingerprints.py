from __future__ import annotations

from random import Random

import pytest

from junctura.llm.fingerprints import (
    fingerprint,
    fingerprint_similarity,
    lz78_phrases,
    with_fingerprints,
)
from tests.build import make_df
from tests.llm.corpus import (
    random_text,
    make_texts_df,
    with_clashing_columns,
    without_clashing_columns,
)


def compute_similarities(spark, pairs, slots=128) -> list[float]:
    pairs_df = make_df(spark, "one string, other string", pairs)
    fingerprints = pairs_df.select(
        *(fingerprint(name, slots).alias(name) for name in pairs_df.columns)
    )
    return [
        row[0]
        for row in fingerprints.select(
            fingerprint_similarity(fingerprints.one, fingerprints.other)
        ).collect()
    ]


def test_lz78_extracts_shortest_unseen_phrases():
    assert lz78_phrases("abababa😀😀") == {"a", "b", "ab", "aba", "😀"}
    assert lz78_phrases("") == set()


def test_similarity_approximates_jaccard_of_phrase_sets(spark):
    rng = Random(2)
    text = random_text(rng, 600)
    variants = [
        text[:prefix_len] + random_text(rng, 300, "de")
        for prefix_len in (0, 500, 2000, len(text))
    ]
    expected = [
        len(lz78_phrases(text) & lz78_phrases(t))
        / len(lz78_phrases(text) | lz78_phrases(t))
        for t in variants
    ]
    actual = compute_similarities(
        spark, [(text, variant) for variant in variants], slots=1024
    )
    assert actual == pytest.approx(expected, abs=0.06)


def test_empty_texts_match_and_long_texts_are_not_truncated(spark):
    long_text = "a" * 1_000_000
    suffix = random_text(Random(3), 2000)
    actual = compute_similarities(
        spark, [(None, ""), ("", "a"), ("x", "x"), (long_text, long_text + suffix)]
    )
    assert actual[:3] == [1, 0, 1] and 0 < actual[3] < 0.6


def test_with_fingerprints_preserves_rows_and_columns(spark):
    docs = make_df(
        spark, "doc_id bigint, text string", [(1, "same"), (1, "same"), (None, None)]
    )
    docs = with_clashing_columns(docs).selectExpr("*", "0 AS fingerprint")
    first_row, duplicate_row, null_row = without_clashing_columns(
        with_fingerprints(docs)
    )
    assert (
        first_row == duplicate_row
        and len(null_row["fingerprint"]) == len(first_row["fingerprint"]) == 256
    )
    assert with_fingerprints(make_texts_df(spark, [])).collect() == []
