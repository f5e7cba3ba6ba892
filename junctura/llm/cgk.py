"""Approximate edit-distance search over word windows using the CGK embedding.

The embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a window. Each
step emits the current word, then stays or advances based on a random bit for that step and word.
Walks misaligned by an edit tend to realign, so a small edit distance maps to a small Hamming
distance. Each hash key is built from a few sampled coordinates of one walk.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from junctura.llm.hashing import ngram_hashes, top_bits
from junctura.llm.words import Words, concat_ranges

SAMPLED_COORDINATES = 3
MAX_REPETITIONS = 2048

_REPETITIONS_PER_ROUND = 16
_TRIAL_COPIES = 1000
_WINDOW_BATCH_SIZE = 512
_PADDING = np.uint64(0)


@dataclass(frozen=True)
class RandomWalks:
    """Independent CGK embeddings, with a coin and a sampling weight per step and repetition."""

    coins: np.ndarray
    samples: np.ndarray

    @classmethod
    def random(
        cls, width: int, repetitions: int, rng: np.random.Generator
    ) -> RandomWalks:
        shape = (2 * width, repetitions, 1)
        coins, weights = rng.integers(
            2**64, size=(2, *shape), dtype=np.uint64
        ) | np.uint64(1)
        is_sampled = rng.random(shape).argsort(axis=0) < SAMPLED_COORDINATES
        return cls(coins, weights * is_sampled)

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return a hash key per repetition and window. Walks stop advancing at padding."""
        padded = np.pad(windows, ((0, 0), (0, 1)))
        positions = np.tile(
            np.arange(0, padded.size, padded.shape[1]), (self.coins.shape[1], 1)
        )
        keys = np.zeros(positions.shape, np.uint64)
        for coins, samples in zip(self.coins, self.samples):
            words = padded.take(positions)
            sampled = np.flatnonzero(samples)
            keys[sampled] += words[sampled] * samples[sampled]
            words *= coins
            positions += top_bits(words, 1)
        return keys


@dataclass(frozen=True)
class WindowIndex:
    """LSH index over passages of similar length, queried with windows of ``width`` words."""

    width: int
    walks: RandomWalks
    keys: np.ndarray
    passages: np.ndarray
    screen: _NgramPrefilter

    @classmethod
    def build(
        cls, passages: Sequence[np.ndarray], max_edits: Sequence[int], recall: float
    ):
        """Index passages of word hashes to find matches within ``max_edits`` at ``recall``."""
        width = min(map(len, passages))
        prefixes = np.array([passage[:width] for passage in passages])
        walks = _calibrate_walks(prefixes, passages, max_edits, recall)
        keys = walks.keys(prefixes).ravel()
        order = np.argsort(keys)
        order = order[keys[order] != _PADDING]
        return cls(
            width,
            walks,
            keys[order],
            order % len(passages),
            _NgramPrefilter.of(passages, max_edits),
        )

    def candidates(self, words: Words) -> Iterator[tuple[int, int]]:
        """Yield (window start, passage index) pairs that share a hash key, in text order."""
        starts, ends = self.screen.possible_windows(words)
        for offset in range(0, len(starts), _WINDOW_BATCH_SIZE):
            start, end = (
                bounds[offset : offset + _WINDOW_BATCH_SIZE, None]
                for bounds in (starts, ends)
            )
            positions = start + np.arange(self.width)
            windows = np.where(
                positions < end, words.hashes.take(positions, mode="clip"), _PADDING
            )
            keys = self.walks.keys(windows).T
            low = self.keys.searchsorted(keys)
            hits = self.keys.take(low, mode="clip") == keys
            for window in np.flatnonzero(hits.any(axis=1)):
                bucket_starts = low[window, hits[window]]
                counts = (
                    self.keys.searchsorted(keys[window, hits[window]], "right")
                    - bucket_starts
                )
                for passage in set(
                    self.passages[concat_ranges(bucket_starts, counts)].tolist()
                ):
                    yield int(start[window, 0]), passage


@dataclass(frozen=True)
class _NgramPrefilter:
    """N-gram count filter that prunes windows that cannot match before they are embedded.

    With n = ``run``, one edit changes at most n of a passage's n-grams. The ``reach`` words from
    the start of a match must therefore contain at least ``needed`` n-grams from indexed passages.
    """

    run: int
    reach: int
    needed: int
    bits: int
    known: np.ndarray

    @classmethod
    def of(
        cls, passages: Sequence[np.ndarray], max_edits: Sequence[int]
    ) -> _NgramPrefilter:
        lengths, max_edits = np.array([len(passage) for passage in passages]), np.array(
            max_edits
        )
        min_intact = {
            n: int((lengths - n + 1 - n * max_edits).min()) for n in (1, 2, 3)
        }
        n = max((n for n, count in min_intact.items() if count >= 2), default=1)
        bits = int(lengths.sum()).bit_length() + 6
        bitmap = np.zeros(1 << bits, bool)
        for passage in passages:
            bitmap[top_bits(ngram_hashes(passage, n), bits)] = True
        return cls(n, int((lengths + max_edits).max()), min_intact[n], bits, bitmap)

    def possible_windows(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate start positions and the end position of the text containing each."""
        hits = np.flatnonzero(
            self.known[top_bits(ngram_hashes(words.hashes, self.run), self.bits)]
        )
        last = hits[self.needed - 1 :] + self.run - 1
        first = hits[: len(last)]
        text_idx = words.text_of(last)
        earliest = np.maximum(last - self.reach + 1, words.bounds[text_idx])
        earliest[1:] = np.maximum(earliest[1:], first[:-1] + 1)
        counts = np.maximum(first - earliest + 1, 0)
        return concat_ranges(earliest, counts), np.repeat(
            words.bounds[text_idx + 1], counts
        )


def _calibrate_walks(
    prefixes: np.ndarray,
    passages: Sequence[np.ndarray],
    max_edits: Sequence[int],
    recall: float,
) -> RandomWalks:
    """Add repetitions until ``recall`` is reached on trial copies with the maximum edits."""
    width = prefixes.shape[1]
    rng = np.random.default_rng(prefixes.shape[1])
    sampled = rng.integers(len(passages), size=_TRIAL_COPIES)
    copies = np.array(
        [_apply_random_edits(passages[i], max_edits[i], rng)[:width] for i in sampled],
        np.uint64,
    )
    found, rounds = np.zeros(_TRIAL_COPIES, bool), []
    while found.mean() < recall:
        if len(rounds) * _REPETITIONS_PER_ROUND >= MAX_REPETITIONS:
            raise ValueError(f"a recall of {recall} is out of reach with so many edits")
        rounds.append(walks := RandomWalks.random(width, _REPETITIONS_PER_ROUND, rng))
        keys = walks.keys(copies[~found])
        found[~found] = (
            (keys == walks.keys(prefixes[sampled[~found]])) & (keys != 0)
        ).any(axis=0)
    return RandomWalks(
        np.hstack([w.coins for w in rounds]), np.hstack([w.samples for w in rounds])
    )


def _apply_random_edits(
    passage: np.ndarray, num_edits: int, rng: np.random.Generator
) -> list[int]:
    """Apply random word substitutions, insertions and deletions, then pad with random words."""
    words = passage.tolist()
    random_words = rng.integers(1, 2**63, size=2 * num_edits).tolist()
    for position in sorted(rng.permutation(len(words))[:num_edits], reverse=True):
        removed, added = ((1, 1), (0, 1), (1, 0))[rng.integers(3)]
        words[position : position + removed] = [random_words.pop()] * added
    return words + random_words
