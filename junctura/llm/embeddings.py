"""Word and character n-gram embeddings used as input to the toxicity network."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from junctura.llm.batches import chunk_bounds
from junctura.llm.hashing import ngram_hashes, span_hashes, top_bits
from junctura.llm.words import Words, concat_ranges

EMBEDDING_DIM = 8

_SLOT_BITS = 16
_NGRAM_SIZE = 4
_CONTEXT_BITS = 24

# Pseudocount added to each feature's count in clean texts to downweight rare features.
_EVIDENCE_SMOOTHING = 4.0

# Baseline evidence for a feature that is equally common in clean and toxic texts.
_NEUTRAL = 0.1


@dataclass(frozen=True)
class SubwordVocabulary:
    """The distinct words in a batch of texts. ``entry`` maps each token to its vocabulary index.

    Each character contributes two ``grams``: the word prefix and the last four characters up to it.
    """

    entry: np.ndarray
    words: np.ndarray
    grams: np.ndarray
    gram_counts: np.ndarray

    @classmethod
    def of(cls, words: Words) -> SubwordVocabulary:
        unique_hashes, word_ids = np.unique(words.hashes, return_inverse=True)
        occurrences = np.empty(len(unique_hashes), np.intp)
        occurrences[word_ids] = np.arange(len(word_ids))
        lengths = words.ends[occurrences] - words.starts[occurrences]
        symbols = words.characters.symbols[
            concat_ranges(words.starts[occurrences], lengths)
        ]
        ends = np.arange(1, len(symbols) + 1)
        starts = np.repeat(np.cumsum(lengths) - lengths, lengths)
        span_starts = np.column_stack([starts, np.maximum(starts, ends - _NGRAM_SIZE)])
        ngrams = span_hashes(symbols, span_starts, ends[:, None])
        ngrams[:, 0] = ~ngrams[:, 0]
        return cls(word_ids, unique_hashes, ngrams.ravel(), 2 * lengths)


@dataclass(frozen=True)
class _EmbeddingTable:
    """Trainable embeddings, with one column per known hash and a final out-of-vocabulary column."""

    keys: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(
        cls, hashes: np.ndarray, counts: np.ndarray, rng: np.random.Generator
    ) -> _EmbeddingTable:
        """Build a table of features seen at least twice, resolving collisions by highest evidence.

        The first dimension is initialized to the feature's naive Bayes evidence of toxicity (after
        Wang and Manning, 2012), so a few dozen toxic documents are enough for training.
        """
        clean, toxic = counts
        weight = (1 / _NEUTRAL - 1) * max(toxic.sum(), 1) / max(clean.sum(), 1)
        evidence = toxic / (toxic + weight * (clean + _EVIDENCE_SMOOTHING)) - _NEUTRAL
        order = np.argsort(-evidence, kind="stable")
        order = order[(clean + toxic)[order] >= 2]
        slots, first_idx = np.unique(
            top_bits(hashes[order], _SLOT_BITS), return_index=True
        )
        keys = np.zeros(1 << _SLOT_BITS, np.uint64)
        vectors = rng.normal(0, 0.01, (EMBEDDING_DIM, len(keys) + 1)).astype(np.float32)
        keys[slots], vectors[0, slots] = hashes[order[first_idx]], np.maximum(
            evidence[order[first_idx]], 0
        )
        return cls(keys, vectors)

    def columns(self, hashes: np.ndarray) -> np.ndarray:
        slots = top_bits(hashes, _SLOT_BITS)
        return np.where(self.keys[slots] == hashes, slots, len(self.keys))


@dataclass(frozen=True)
class Embeddings:
    """Word embeddings concatenated with max-pooled character n-gram embeddings."""

    words: _EmbeddingTable
    grams: _EmbeddingTable

    @classmethod
    def of(
        cls, texts_by_label: Sequence[Sequence[str]], rng: np.random.Generator
    ) -> Embeddings:
        """Build the vocabulary and initial embeddings from clean and toxic texts."""
        words, ngrams = [], []
        for label, texts in enumerate(texts_by_label):
            seen = np.zeros(1 << _CONTEXT_BITS, bool)
            for start, end in chunk_bounds([len(text) for text in texts]):
                chunk = Words.of(texts[start:end])
                vocab = SubwordVocabulary.of(chunk)
                counts = np.zeros((2, len(vocab.words)), np.float32)
                np.add.at(
                    counts[label], vocab.entry[_find_new_context_words(chunk, seen)], 1
                )
                words.append((vocab.words, counts))
                ngrams.append(
                    _merge_hash_counts(
                        [(vocab.grams, counts.repeat(vocab.gram_counts, 1))]
                    )
                )
        return cls(
            _EmbeddingTable.of(*_merge_hash_counts(words), rng),
            _EmbeddingTable.of(*_merge_hash_counts(ngrams), rng),
        )

    def vectors(self, vocab: SubwordVocabulary) -> np.ndarray:
        """Return an embedding matrix with one row per distinct word."""
        word_vectors = self.words.vectors[:, self.words.columns(vocab.words)]
        return np.vstack([word_vectors, self._pooled(vocab)[2]]).T.copy()

    def descend(self, vocab: SubwordVocabulary, updates: np.ndarray) -> None:
        """Subtract each word's row of ``updates`` from its vector and its max-pooled n-grams."""
        self.words.vectors[:, self.words.columns(vocab.words)] -= updates.T[
            :EMBEDDING_DIM
        ]
        columns, vectors, pooled = self._pooled(vocab)
        word_ids = np.arange(len(vocab.words)).repeat(vocab.gram_counts)
        dim_idx, ngram_idx = np.nonzero(vectors == pooled[:, word_ids])
        ngram_updates = updates[word_ids[ngram_idx], EMBEDDING_DIM + dim_idx]
        np.subtract.at(self.grams.vectors, (dim_idx, columns[ngram_idx]), ngram_updates)

    def _pooled(
        self, vocab: SubwordVocabulary
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        columns = self.grams.columns(vocab.grams)
        vectors = self.grams.vectors.take(columns, axis=1)
        starts = np.cumsum(vocab.gram_counts) - vocab.gram_counts
        return columns, vectors, np.maximum.reduceat(vectors, starts, axis=1)


def _find_new_context_words(words: Words, seen: np.ndarray) -> np.ndarray:
    """Return the positions of words in unseen trigram contexts, so duplicates add no evidence."""
    contexts = top_bits(ngram_hashes(np.pad(words.hashes, 1), 3), _CONTEXT_BITS)
    contexts, first_idx = np.unique(contexts, return_index=True)
    is_new = ~seen[contexts]
    seen[contexts] = True
    return first_idx[is_new]


def _merge_hash_counts(
    parts: Sequence[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashes across all parts with their summed clean and toxic counts."""
    hashes, inverse = np.unique(
        np.concatenate([part for part, _ in parts]), return_inverse=True
    )
    counts = np.hstack([counts for _, counts in parts])
    return hashes, np.array(
        [np.bincount(inverse, row, len(hashes)) for row in counts], np.float32
    )
