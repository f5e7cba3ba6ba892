from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pytest

from junctura.llm import crowds, queries
from junctura.llm.components import connected_components
from junctura.llm.forest import REGION_SIZE, LSHForest
from junctura.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from junctura.llm.shingles import ShingleSimilarity
from junctura.session import temporary_settings
from tests.build import make_df
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    random_text,
    make_texts_df,
    with_clashing_columns,
    without_clashing_columns,
    words,
)


def brute_force_near_duplicates(
    texts: dict[int, str], threshold_percent: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        tokens = text.encode().lower().split()
        shingles[doc_id] = {
            tuple(tokens[n : n + 5]) for n in range(max(len(tokens) - 4, bool(tokens)))
        }
    groups = {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(filter(shingles.get, shingles), 2):
        overlap = len(shingles[a] & shingles[b])
        if (
            100 * overlap
            >= threshold_percent * (len(shingles[a]) + len(shingles[b]) - overlap)
            and b not in groups[a]
        ):
            groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
    return [
        (n, len(shingles[n]), min(groups[n]), n == min(groups[n]))
        for n in sorted(texts)
    ]


def make_near_duplicate(rng: Random, original_words: list[str], num_edits: int) -> str:
    """Build a synthetic near-duplicate by replacing `num_edits` randomly chosen words."""
    edit_positions = set(rng.sample(range(len(original_words)), num_edits))
    return " ".join(
        str(rng.random()) if n in edit_positions else w
        for n, w in enumerate(original_words)
    )


def test_near_duplicate_groups_match_brute_force(spark, generated_dir):
    docs_df = queries.read_corpus_table(spark, generated_dir, "documents").select(
        "doc_id", "text"
    )
    actual = collect_sorted_rows(queries.near_duplicate_documents(spark, generated_dir))
    assert actual == brute_force_near_duplicates(dict(collect_sorted_rows(docs_df)), 85)


def test_dense_clusters_chains_and_shared_passages_match_brute_force(
    spark, as_if_large, monkeypatch
):
    rng = Random(7)
    centre, omitted_centre, chain, passage = (words(rng, 200) for _ in range(4))
    # These variants match only the cluster centre, which the LSH forest rarely returns as their neighbour.
    texts = [make_near_duplicate(rng, centre, 3) for _ in range(250)] + [
        " ".join(centre)
    ]
    texts += [
        make_near_duplicate(rng, omitted_centre, rng.choice([1, 2, 2, 3, 6]))
        for _ in range(200)
    ]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 100, 4)]
    texts += [" ".join(passage + words(rng, rng.randint(10, 150))) for _ in range(150)]
    texts += texts[:40]
    monkeypatch.setattr(crowds, "MAX_BLOCK_SHINGLES", 20_000)
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}
    ):
        actual = collect_sorted_rows(
            near_duplicate_groups(make_texts_df(spark, texts), ShingleSimilarity(0.85))
        )
    assert actual == brute_force_near_duplicates(dict(enumerate(texts)), 85)


def test_candidate_pair_count_is_linear_in_cluster_size(spark):
    rng = Random(8)
    forest = LSHForest(ShingleSimilarity())
    original = words(rng, 150)
    signatures_df = forest.sign(
        make_texts_df(
            spark, [make_near_duplicate(rng, original, 1) for _ in range(2000)]
        )
    )
    assert forest.neighbours(signatures_df).count() <= 2000 * forest.trees * REGION_SIZE


def test_deduplicates_edge_cases_and_pair_at_exact_threshold(spark):
    long_text = random_text(Random(9), 200_000)
    numbers = [str(n) for n in range(24)]
    rows = [
        (1, " ".join(numbers)),
        (2, " ".join(numbers[:20])),
        (3, " ".join(numbers[5:])),
        (4, "Two  WORDS"),
        (4, "Two  WORDS"),
        (-5, "two\twords\n"),
        (6, "É"),
        (7, "é"),
        (8, None),
        (9, " "),
        (10, " "),
        (None, "two words"),
        (11, long_text),
        (12, f"{long_text} and more"),
        (13, "a"),
        (13, "é"),
    ]
    docs_df = with_clashing_columns(make_df(spark, "doc_id bigint, text string", rows))
    groups = collect_sorted_rows(near_duplicate_groups(docs_df))
    duplicate_to_canonical = {
        doc_id: component
        for doc_id, _, component, is_canonical in groups
        if not is_canonical
    }
    assert duplicate_to_canonical == {2: 1, 4: -5, 12: 11, 13: 7}
    assert [row[1] for row in groups[:12]] == [
        1,
        1,
        20,
        16,
        15,
        1,
        1,
        1,
        0,
        0,
        0,
        groups[11][1],
    ]
    deduplicated_rows = without_clashing_columns(
        drop_near_duplicates(docs_df.union(docs_df))
    )
    retained_ids = [row["doc_id"] for row in deduplicated_rows]
    assert retained_ids.count(None) == 2 and sorted(filter(None, retained_ids)) == [
        -5,
        1,
        3,
        6,
        7,
        8,
        9,
        10,
        11,
    ]


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert collect_sorted_rows(near_duplicate_groups(make_texts_df(spark, []))) == []
    with pytest.raises(ValueError, match="threshold"):
        ShingleSimilarity(threshold=0)


def test_connected_components_merge_across_tasks(spark, tmp_path):
    ids = np.random.default_rng(1).permutation(1200).tolist()
    chain, star = ids[:700], ids[700:]
    edges = [*zip(chain, chain[1:]), *((max(star), leaf) for leaf in star)]
    result_df = connected_components(
        make_df(spark, "a bigint, b bigint", edges), str(tmp_path), 300
    )
    assert collect_sorted_rows(result_df) == sorted(
        (n, min(component)) for component in (chain, star) for n in component
    )
