from __future__ import annotations

from random import Random

import numpy as np
import pytest

from junctura.llm import queries
from junctura.llm.logistic import LogisticClassifier, sigmoid
from junctura.llm.quality import score_quality
from tests.build import make_df
from tests.compare import collect_sorted_rows
from tests.llm.corpus import random_text, make_texts_df, with_clashing_columns

DOCS_SCHEMA = "doc_id bigint, source string, text string"
LABELS_SCHEMA = "doc_id bigint, label int"


def test_logistic_regression_recovers_known_weights():
    features = np.random.default_rng(0).normal(size=(500, 2))
    model = LogisticClassifier.fit(
        features, sigmoid(features @ [2.0, -1.0] + 0.5), penalty=1e-6
    )
    assert [*model.weights, model.intercept] == pytest.approx([2, -1, 0.5], abs=0.01)


def test_held_out_accuracy_and_brier_score_meet_thresholds(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    labels_df = queries.read_corpus_table(spark, data_dir, "labels")
    scored_df = queries.document_quality(spark, data_dir)
    assert (
        scored_df.count()
        == queries.read_corpus_table(spark, data_dir, "documents").count()
    )
    held_out_rows = scored_df.filter("held_out").join(labels_df, "doc_id").collect()
    assert np.mean([row.predicted == row.quality for row in held_out_rows]) >= 0.95
    assert np.mean([(row.score - row.quality) ** 2 for row in held_out_rows]) <= 0.04


def test_co_training_extends_content_view_to_unlabelled_vocabulary(spark):
    rng = Random(17)
    # Each class has two synthetic vocabularies; only the first appears in labelled documents.
    vocabularies = [
        [f"{topic}{n}" for n in range(10)] for topic in ("spam", "fact", "junk", "idea")
    ]
    rows = [
        (n, ("farm", "press")[n % 2], " ".join(rng.choices(vocabularies[n % 4], k=40)))
        for n in range(800)
    ]
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(n, n % 2) for n in range(160) if n % 4 < 2]
    )

    def compute_content_mae(rounds: int) -> float:
        scored_df = score_quality(
            make_df(spark, DOCS_SCHEMA, rows), labels_df, ["source"], rounds=rounds
        )
        unlabelled_df = scored_df.filter("doc_id % 4 >= 2")
        return unlabelled_df.selectExpr("avg(abs(content_score - doc_id % 2))").first()[
            0
        ]

    assert compute_content_mae(rounds=1) < 0.1 < 0.3 < compute_content_mae(rounds=0)


def test_scores_edge_case_rows(spark):
    rng = Random(18)
    rows = [
        (n, "a", random_text(rng, 50) if n % 2 else "BUY!! " * n) for n in range(10, 50)
    ]
    edge_cases = [
        (None, None, "x"),
        (1, None, None),
        (2, None, ""),
        (3, "a", random_text(rng, 200_000)),
    ]
    docs_df = with_clashing_columns(
        make_df(spark, DOCS_SCHEMA, [*edge_cases, rows[0], *rows])
    )
    label_rows = [(n, n % 2) for n in range(10, 50)] + [
        (None, 1),
        (1, None),
        (2, 0),
        (2, 1),
        (99, 1),
    ]
    actual = collect_sorted_rows(
        score_quality(
            docs_df, make_df(spark, LABELS_SCHEMA, label_rows), ["source"], rounds=1
        )
    )
    assert len(actual) == 45 and all(
        0 < score < 1 for row in actual for score in row[1:]
    )
    assert (
        actual[1][1:] == actual[2][1:] and actual[4] == actual[5] and actual[3][1] > 0.5
    )


def test_handles_empty_labels_and_empty_input(spark):
    empty_labels_df = make_df(spark, LABELS_SCHEMA, [])
    assert collect_sorted_rows(
        score_quality(make_texts_df(spark, ["a"]), empty_labels_df, rounds=1)
    ) == [(0, 0.5, 0.5, 0.5)]
    assert (
        collect_sorted_rows(
            score_quality(make_texts_df(spark, []), empty_labels_df, rounds=1)
        )
        == []
    )
