from __future__ import annotations

from random import Random

import numpy as np
import pytest

from junctura.llm import gru, queries
from junctura.llm.logistic import sigmoid
from junctura.llm.toxicity import WINDOW_WORDS, ToxicityModel, score_toxicity
from tests.build import make_df
from tests.compare import explain_plan, collect_sorted_rows
from tests.llm.corpus import random_text, make_texts_df, with_clashing_columns, words

# Synthetic insults that share a stem.
INSULTS = ("grubnik", "grubbax", "grubzo", "grubvy")


@pytest.fixture(scope="module")
def model() -> ToxicityModel:
    rng, toxic_texts = Random(19), []
    for _ in range(80):
        tokens = words(rng, rng.randint(5, 300))
        tokens.insert(rng.randrange(len(tokens)), rng.choice(INSULTS))
        toxic_texts.append(" ".join(tokens))
    clean_texts = [random_text(rng, rng.randint(5, 300)) for _ in range(240)]
    return ToxicityModel.train(clean_texts, toxic_texts, odds=1 / 3)


def test_gradients_match_finite_differences():
    rng, label_noise = np.random.default_rng(0), 0.05
    initial_weights = gru.init_weights(3, 2, rng)
    weights = {
        name: w + rng.normal(0, 0.3, w.shape) for name, w in initial_weights.items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    labels = np.array([0.0, 1, 1, 0])
    mask = np.arange(5)[:, None] < [5, 1, 3, 4]

    def compute_loss() -> float:
        probabilities = label_noise + (1 - label_noise) * sigmoid(
            gru.logits(weights, inputs, mask)
        )
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    weight_gradients, input_gradients = gru.compute_gradients(
        weights, inputs, mask, labels, label_noise
    )
    for values, gradient in [
        (inputs, input_gradients),
        *zip(weights.values(), weight_gradients.values()),
    ]:
        for index in np.ndindex(values.shape):
            base_loss = compute_loss()
            values[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            values[index] -= 1e-7


def test_detects_unseen_insult_at_every_position(model):
    clean_words = words(Random(20), 3 * WINDOW_WORDS + 7)
    texts = [
        " ".join([*clean_words[:n], "Grubbit!", *clean_words[n:]])
        for n in range(len(clean_words) + 1)
    ]
    scores, starts, ends = model.worst_windows([*texts, " ".join(clean_words)])
    assert scores[:-1].min() > queries.TOXICITY_THRESHOLD > scores[-1]
    assert all(
        "Grubbit" in text[start:end] for text, start, end in zip(texts, starts, ends)
    )


def test_scores_edge_case_rows_without_shuffle(spark, model):
    long_text = f"{random_text(Random(21), 200_000)} {INSULTS[0]}"
    rows = [
        (None, "😀"),
        (1, None),
        (2, ""),
        (3, "?!"),
        *[(4, INSULTS[1])] * 2,
        (5, long_text),
    ]
    docs_df = with_clashing_columns(make_df(spark, "doc_id bigint, text string", rows))
    scored_df = score_toxicity(docs_df, model)
    actual = collect_sorted_rows(scored_df)
    assert actual[1:4] == [(n, 0, 0, 0) for n in (1, 2, 3)] and actual[
        4
    ] == pytest.approx(actual[5])
    assert actual[0][1] < 0.3 < actual[6][1] and actual[6][3] == len(long_text)
    assert "Exchange" not in explain_plan(scored_df)
    assert collect_sorted_rows(score_toxicity(make_texts_df(spark, []), model)) == []


def test_scores_are_zero_without_training_examples_for_both_classes(spark):
    docs_df = make_texts_df(spark, ["some words", None, "more words"])
    labels_df = make_df(
        spark, "doc_id bigint, label int", [(0, 0), (1, 1), (2, None), (None, 1)]
    )
    scored_df = score_toxicity(docs_df, ToxicityModel.fit(docs_df, labels_df))
    assert {row.score for row in scored_df.collect()} == {0}
    assert ToxicityModel.train([], [], odds=1).worst_windows(["words"])[0] == 0


def test_held_out_precision_and_recall_meet_thresholds(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    labels_df = queries.read_corpus_table(spark, data_dir, "labels")
    held_out_df = (
        queries.document_toxicity(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    counts_df = held_out_df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    )
    true_positives, predicted_positives, actual_positives = counts_df.first()
    assert (
        true_positives >= 0.85 * predicted_positives
        and true_positives >= 0.85 * actual_positives
    )
