"""Semi-supervised document quality scoring with co-training (Blum and Mitchell, 1998).

Two classifiers are trained on separate feature views. The content view uses the words and
character trigrams of the text. The metadata view uses categorical fields such as source and
language, plus size and layout features. In each round both classifiers score every document, and
a sample of each one's confident predictions is added to the other's training set. Finally, each
classifier is calibrated on held-out labels, and a logistic regression blends the two.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, greatest, lit, xxhash64

from junctura.llm.batches import decoded_texts, map_batches
from junctura.llm.hashing import top_bits
from junctura.llm.logistic import LogisticClassifier, sigmoid
from junctura.llm.samples import binary_labels, sample_per_group
from junctura.llm.words import Words, segment_ids, trigram_buckets
from junctura.sources.scratch import materialize, work_folder

VIEWS = ("content", "metadata")

# Words and trigrams each get 2**9 hash buckets, and the metadata fields share 2**6.
_CONTENT_BITS = 9
_FIELD_BITS = 6

# Ramp functions per layout feature. Piecewise-linear encoding lets a linear model favour mid-range values.
_RAMPS = 8

# Every Nth labelled document is held out for calibration.
_CALIBRATION_EVERY = 4

_VIEW_PENALTY = 0.03


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    fields: Sequence[str] = (),
    max_labelled: int = 4000,
    rounds: int = 3,
    labels_per_round: int = 500,
    min_confidence: float = 0.9,
) -> DataFrame:
    """Return each row's ``doc_id`` with ``score``, ``content_score`` and ``metadata_score`` in [0, 1].

    ``labels`` has ``doc_id`` and ``label``, where 1 means good quality. ``fields`` names the metadata
    columns of ``docs``. Each view trains on at most ``max_labelled`` labelled documents plus
    ``labels_per_round`` pseudo-labels per round. Pseudo-labels are sampled, in the class ratio of the
    true labels, from all documents that the other view classifies with at least ``min_confidence``.

    Texts are never truncated, and null text is scored as empty. A null field is its own category.
    Rows with a null id are scored but excluded from training. Duplicate rows get equal scores and
    count once in training. Null or conflicting labels are ignored, and with no labels every score
    is 0.5. Other columns are ignored, and empty input returns an empty result.
    """
    field_hashes = [xxhash64(lit(name), col(name)) for name in fields]
    inputs = docs.select(
        col("doc_id").cast("long"),
        "text",
        array(*field_hashes).cast("array<bigint>").alias("fields"),
    )
    with work_folder(docs.sparkSession, "quality") as work_dir:
        views = map_batches(
            inputs, _extract_views, "doc_id bigint, content binary, metadata binary"
        )
        views = materialize(views, work_dir)
        sampled_labels = (
            binary_labels(labels, views).orderBy("draw").limit(max_labelled)
        )
        labelled = materialize(sampled_labels, work_dir)
        sample = _collect_with_views(labelled, views)
        is_held_out = np.arange(1, len(sample) + 1) % _CALIBRATION_EVERY == 0
        train_sets = {
            view: sample.filter(~is_held_out).select(["label", view]) for view in VIEWS
        }
        n_positive = round(
            labels_per_round
            * (sample["label"].to_numpy().sum() + 1)
            / (len(sample) + 2)
        )
        unlabelled = views.dropna().join(broadcast(labelled), "doc_id", "anti")
        for round_idx in range(rounds):
            confident = materialize(
                _confident_pseudo_labels(
                    unlabelled, _fit_views(train_sets), min_confidence
                ),
                work_dir,
            )
            confident = confident.withColumn("draw", xxhash64(lit(round_idx), "doc_id"))
            candidates = sample_per_group(
                confident, ["teacher", "label"], labels_per_round, work_dir
            )
            stratified = candidates.filter(
                f"place <= if(label = 1, {n_positive}, {labels_per_round - n_positive})"
            )
            pseudo_labelled = _collect_with_views(stratified, views)
            for teacher, student in zip(VIEWS, reversed(VIEWS)):
                new_examples = pseudo_labelled.filter(
                    pc.field("teacher") == teacher
                ).select(["label", student])
                train_sets[student] = pa.concat_tables(
                    [train_sets[student], new_examples]
                )
        model = _CalibratedEnsemble.fit(
            _fit_views(train_sets), sample.filter(is_held_out)
        )
        output_schema = (
            "doc_id bigint, score double, content_score double, metadata_score double"
        )
        return materialize(map_batches(views, model.score, output_schema))


def _fit_views(train_sets: Mapping[str, pa.Table]) -> dict[str, LogisticClassifier]:
    return {
        view: LogisticClassifier.fit(
            _decode_features(table, view), table["label"].to_numpy(), _VIEW_PENALTY
        )
        for view, table in train_sets.items()
    }


def _confident_pseudo_labels(
    views: DataFrame, models: Mapping[str, LogisticClassifier], min_confidence: float
) -> DataFrame:
    """Return each predicted ``label`` that meets ``min_confidence``, with its source view as ``teacher``."""

    def predict_batch(batch: pa.RecordBatch) -> list:
        logits = (models[view].logits(_decode_features(batch, view)) for view in VIEWS)
        return [batch["doc_id"], *map(sigmoid, logits)]

    return (
        map_batches(
            views, predict_batch, "doc_id bigint, content double, metadata double"
        )
        .unpivot("doc_id", list(VIEWS), "teacher", "chance")
        .filter(greatest("chance", 1 - col("chance")) >= min_confidence)
        .selectExpr("doc_id", "teacher", "int(chance > 0.5) AS label")
    )


def _collect_with_views(sample: DataFrame, views: DataFrame) -> pa.Table:
    """Join a bounded sample to both feature views and collect it, sorted by ``draw``."""
    grouped = views.join(broadcast(sample), "doc_id").groupBy(*sample.columns)
    return (
        grouped.agg(*(F.max(view).alias(view) for view in VIEWS))
        .toArrow()
        .sort_by("draw")
    )


@dataclass(frozen=True)
class _CalibratedEnsemble:
    """Per-view classifiers with Platt scaling, blended by a regression on their calibrated logits."""

    views: Mapping[str, LogisticClassifier]
    scalings: Mapping[str, LogisticClassifier]
    blend: LogisticClassifier

    @classmethod
    def fit(
        cls, views: Mapping[str, LogisticClassifier], held_out: pa.Table
    ) -> _CalibratedEnsemble:
        labels = held_out["label"].to_numpy()
        n_positive = labels.sum()
        n_negative = len(labels) - labels.sum()
        # Platt's smoothed targets avoid 0 and 1 to prevent overconfidence on a finite sample.
        targets = np.where(
            labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        raw_logits = {
            view: views[view].logits(_decode_features(held_out, view))[:, None]
            for view in VIEWS
        }
        scalings = {
            view: LogisticClassifier.fit(raw_logits[view], targets, 1.0, prior=1.0)
            for view in VIEWS
        }
        calibrated = np.column_stack(
            [scalings[view].logits(raw_logits[view]) for view in VIEWS]
        )
        return cls(
            views, scalings, LogisticClassifier.fit(calibrated, targets, 1.0, prior=0.5)
        )

    def score(self, batch: pa.RecordBatch) -> list:
        calibrated = [
            self.scalings[view].logits(
                self.views[view].logits(_decode_features(batch, view))[:, None]
            )
            for view in VIEWS
        ]
        blended = self.blend.logits(np.column_stack(calibrated))
        return [batch["doc_id"], *map(sigmoid, [blended, *calibrated])]


def _extract_views(batch: pa.RecordBatch) -> list:
    """Extract both feature views for each document, quantized to one byte per feature."""
    words = Words.of(decoded_texts(batch["text"]))
    field_features = np.zeros((len(batch), 1 << _FIELD_BITS))
    buckets = top_bits(
        batch["fields"].flatten().to_numpy().view(np.uint64), _FIELD_BITS
    )
    np.put_along_axis(field_features, buckets.reshape(len(batch), -1), 1, axis=1)
    ramps = np.clip(
        _layout_features(words)[:, :, None] * _RAMPS - np.arange(_RAMPS), 0, 1
    )
    metadata = np.hstack([field_features, ramps.reshape(len(batch), -1)])
    quantized = (
        (view * 255).round().astype(np.uint8)
        for view in (_content_features(words), metadata)
    )
    return [batch["doc_id"], *([row.tobytes() for row in view] for view in quantized)]


def _decode_features(table: pa.Table | pa.RecordBatch, view: str) -> np.ndarray:
    widths = {
        "content": 2 << _CONTENT_BITS,
        "metadata": (1 << _FIELD_BITS) + 8 * _RAMPS,
    }
    quantized = np.frombuffer(b"".join(table[view].to_pylist()), np.uint8)
    return quantized.reshape(len(table), widths[view]) / np.float32(255)


def _content_features(words: Words) -> np.ndarray:
    """Return square-rooted relative frequencies of hashed words and case-sensitive trigrams.

    Words that repeat the previous word all map to one token, which makes repetition a feature.
    """
    characters = words.characters
    n_texts = len(words.bounds) - 1
    word_text_ids = segment_ids(words.bounds)
    tokens = words.hashes.copy()
    tokens[1:][(np.diff(words.hashes) == 0) & (np.diff(word_text_ids) == 0)] = 0
    not_newline = characters.points != ord("\n")
    trigrams = trigram_buckets(characters.points, _CONTENT_BITS)
    feature_blocks = []
    for text_ids, buckets in (
        (word_text_ids, top_bits(tokens, _CONTENT_BITS)),
        (segment_ids(characters.bounds)[not_newline], trigrams[not_newline]),
    ):
        counts = np.bincount(
            text_ids << _CONTENT_BITS | buckets, minlength=n_texts << _CONTENT_BITS
        )
        counts = counts.reshape(n_texts, -1).astype(np.float32)
        feature_blocks.append(
            np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
        )
    return np.hstack(feature_blocks)


def _layout_features(words: Words) -> np.ndarray:
    """Return eight vocabulary-independent size and layout features, scaled to roughly [0, 1]."""
    characters = words.characters
    points = characters.points
    symbols = characters.symbols
    bounds = characters.bounds

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, bounds[:-1], dtype=np.int64)

    n_chars = np.maximum(np.diff(bounds) - 2, 1)
    n_words = np.maximum(np.diff(words.bounds), 1)
    in_word = symbols != 0
    n_lines = count_per_text(points == ord("\n")) - 1
    n_distinct = [
        len(set(hashes.tolist()))
        for hashes in np.split(words.hashes, words.bounds[1:-1])
    ]
    return np.column_stack(
        [
            np.log2(n_chars) / 20,
            np.log2(n_lines) / 12,
            np.log2(1 + n_chars / n_lines) / 12,
            count_per_text(in_word) / n_words / 12,
            n_distinct / n_words,
            np.sqrt(count_per_text(in_word & (symbols != points)) / n_chars),
            np.sqrt(count_per_text(in_word & (symbols <= ord("9"))) / n_chars),
            np.sqrt(count_per_text(~in_word & (points > ord(" "))) / n_chars),
        ]
    )
