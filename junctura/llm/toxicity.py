"""Toxicity scoring with a bidirectional GRU over word and character features.

The network scores overlapping windows, and a document gets its maximum window score, so one
abusive passage is not diluted by a long text around it. Labels are document-level, so training
alternates between finding each document's highest-scoring window and fitting on those windows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, length

from junctura.llm import gru
from junctura.llm.batches import decoded_texts, map_batches, chunk_bounds
from junctura.llm.embeddings import EMBEDDING_DIM, Embeddings, SubwordVocabulary
from junctura.llm.logistic import sigmoid
from junctura.llm.samples import binary_labels
from junctura.llm.words import Words, concat_ranges
from junctura.sources.scratch import materialize, work_folder

WINDOW_WORDS = 64
STRIDE_WORDS = 48
HIDDEN_SIZE = 12

_EPOCHS = 2
_STEPS_PER_EPOCH = 60
_WINDOWS_PER_LABEL = 32
_NETWORK_LEARNING_RATE = 0.01
_EMBEDDING_LEARNING_RATE = 0.1
_WINDOW_BATCH_SIZE = 1024

# A toxic document's top window may still be clean: the window selection or the label can be wrong.
_LABEL_NOISE = 0.05


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` in [0, 1], and most toxic window (``start``, ``end``).

    Offsets are zero-based code points with an exclusive end; ties go to the first window. Texts
    are never truncated. A null text or one without words scores 0 with an empty span. Rows are
    scored independently without a shuffle, so null ids and duplicate rows are preserved. Other
    columns are ignored, and empty input returns an empty result.
    """

    def score_batch(batch: pa.RecordBatch) -> list:
        return [batch["doc_id"], *model.worst_windows(decoded_texts(batch["text"]))]

    texts = docs.select(col("doc_id").cast("long"), "text")
    return map_batches(
        texts, score_batch, "doc_id bigint, score double, start bigint, end bigint"
    )


@dataclass(frozen=True)
class ToxicityModel:
    embeddings: Embeddings
    weights: gru.Weights

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        docs_per_label: int = 2500,
        chars_per_label: int = 6_000_000,
        seed: int = 0,
    ) -> ToxicityModel:
        """Fit a model on ``labels`` (``doc_id``, ``label``; 1 is toxic) and the texts of ``docs``.

        For each label, whole documents are sampled by id hash until ``docs_per_label`` or
        ``chars_per_label`` is reached. Null or conflicting labels are ignored. Documents are
        deduplicated by id, keeping the maximum text.
        """
        with work_folder(docs.sparkSession, "toxicity") as work_dir:
            labelled = materialize(binary_labels(labels, docs), work_dir)
            odds = labelled.selectExpr(
                "(count_if(label = 1) + 1) / (count_if(label = 0) + 1)"
            ).first()
            clean, toxic = (
                labelled.filter(f"label = {label}").orderBy("draw") for label in (0, 1)
            )
            sampled_labels = clean.limit(docs_per_label).union(
                toxic.limit(docs_per_label)
            )
            cumulative_chars = F.sum(length("text")).over(
                Window.partitionBy("label").orderBy("draw")
            )
            sample = (
                docs.select("doc_id", "text")
                .join(broadcast(sampled_labels), "doc_id")
                .groupBy("label", "draw")
                .agg(expr("max(text) AS text"))
                .withColumn("before", cumulative_chars - length("text"))
                .filter(col("before") < chars_per_label)
                .toArrow()
                .sort_by("draw")
            )
        texts = (
            sample["text"].filter(pc.equal(sample["label"], label)) for label in (0, 1)
        )
        return cls.train(*map(decoded_texts, texts), odds[0], seed)

    @classmethod
    def train(
        cls, clean: Sequence[str], toxic: Sequence[str], odds: float, seed: int = 0
    ) -> ToxicityModel:
        """Train on in-memory texts, given the prior ``odds`` that a text in the corpus is toxic.

        If either class has no words, training is skipped and every score is 0.
        """
        rng = np.random.default_rng(seed)
        model = cls(Embeddings.of([clean or [""], toxic], rng), _init_weights(rng))
        optimizer, negatives = gru.Adam(model.weights, _NETWORK_LEARNING_RATE), []
        labels = np.repeat(np.float32([0, 1]), _WINDOWS_PER_LABEL)
        for _ in range(_EPOCHS):
            # Every window of a clean text is clean, so hard negatives from earlier epochs stay valid.
            negatives += model._worst_passages(clean)
            positives = model._worst_passages(toxic)
            for _ in range(_STEPS_PER_EPOCH if negatives and positives else 0):
                minibatch = [
                    passages[idx]
                    for passages in (negatives, positives)
                    for idx in rng.integers(len(passages), size=_WINDOWS_PER_LABEL)
                ]
                model._learn(minibatch, labels, optimizer)
        # Training batches are class-balanced, so correct the bias for the corpus prior.
        model.weights["bias"] += np.log(odds) if negatives and positives else -np.inf
        return model

    def worst_windows(
        self, texts: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the score, start and end of each text's most toxic window."""
        words = Words.of(texts)
        vocab, (text_ids, starts, ends) = SubwordVocabulary.of(words), _sliding_windows(
            words
        )
        vectors = self.embeddings.vectors(vocab)
        logits = np.empty(len(starts))
        for offset in range(0, len(starts), _WINDOW_BATCH_SIZE):
            batch_slice = slice(offset, offset + _WINDOW_BATCH_SIZE)
            _, inputs, mask = _build_inputs(
                vocab, vectors, starts[batch_slice], ends[batch_slice]
            )
            logits[batch_slice] = gru.logits(self.weights, inputs, mask)
        top_windows = np.lexsort((-logits, text_ids))[
            np.flatnonzero(np.diff(text_ids, prepend=-1))
        ]
        scored_ids = text_ids[top_windows]
        scores = np.zeros(len(texts))
        spans = np.zeros((2, len(texts)), int)
        scores[scored_ids] = sigmoid(logits[top_windows])
        spans[:, scored_ids] = (
            words.starts[starts[top_windows]],
            words.ends[ends[top_windows] - 1],
        )
        spans[:, scored_ids] -= words.characters.bounds[scored_ids] + 1
        return scores, *spans

    def _worst_passages(self, texts: Sequence[str]) -> list[str]:
        passages = []
        for low, high in chunk_bounds([len(text) for text in texts]):
            _, starts, ends = self.worst_windows(texts[low:high])
            passages += [
                text[a:b] for text, a, b in zip(texts[low:high], starts, ends) if a < b
            ]
        return passages

    def _learn(
        self, passages: Sequence[str], labels: np.ndarray, optimizer: gru.Adam
    ) -> None:
        words = Words.of(passages)
        vocab, (_, starts, ends) = SubwordVocabulary.of(words), _sliding_windows(words)
        vectors = self.embeddings.vectors(vocab)
        token_ids, inputs, mask = _build_inputs(vocab, vectors, starts, ends)
        weight_grads, input_grads = gru.compute_gradients(
            self.weights, inputs, mask, labels, _LABEL_NOISE
        )
        optimizer.step(weight_grads)
        vector_grads = np.zeros_like(vectors)
        np.add.at(vector_grads, token_ids[mask], input_grads.transpose(0, 2, 1)[mask])
        self.embeddings.descend(vocab, _EMBEDDING_LEARNING_RATE * vector_grads)


def _init_weights(rng: np.random.Generator) -> gru.Weights:
    """Initialize weights randomly, presetting one unit per direction to the embeddings' class signal."""
    weights = gru.init_weights(2 * EMBEDDING_DIM, HIDDEN_SIZE, rng)
    weights["gate_bias"][:, 0] = 2.0
    weights["from_input"][:, 2 * HIDDEN_SIZE, [0, EMBEDDING_DIM]] = 0.5, 1.0
    weights["heads"][:, :, 0] = 8.0, 4.0
    weights["bias"][:] = -3.0
    return weights


def _sliding_windows(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's text index and word offsets. The last window aligns with the text's end."""
    word_counts = np.diff(words.bounds)
    window_counts = np.where(
        word_counts > 0,
        1 - np.minimum(WINDOW_WORDS - word_counts, 0) // STRIDE_WORDS,
        0,
    )
    text_ids = np.repeat(np.arange(len(word_counts)), window_counts)
    text_starts = words.bounds[text_ids]
    text_ends = words.bounds[text_ids + 1]
    window_idx = concat_ranges(np.zeros_like(window_counts), window_counts)
    ends = np.minimum(text_starts + window_idx * STRIDE_WORDS + WINDOW_WORDS, text_ends)
    return text_ids, np.maximum(ends - WINDOW_WORDS, text_starts), ends


def _build_inputs(
    vocab: SubwordVocabulary, vectors: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple:
    """Return token ids, embeddings and a mask (False for padding) for each time step and window."""
    positions = starts + np.arange(WINDOW_WORDS)[:, None]
    token_ids = vocab.entry.take(positions, mode="clip")
    mask = positions < ends
    inputs = vectors.take(token_ids, axis=0)
    inputs[~mask] = 0
    return token_ids, inputs.transpose(0, 2, 1), mask
