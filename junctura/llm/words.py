"""Vectorized tokenization of text batches into flat character and word arrays for model input."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from junctura.llm.hashing import odd_multipliers, span_hashes

# Scripts from the CJK radicals block onward mostly omit spaces, so each character counts as a word.
_FIRST_UNSPACED = 0x2E80

# Maps Basic Multilingual Plane letters, marks and digits to lowercase, and everything else to 0.
_CASE_FOLD_TABLE = np.array(
    [
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LMN" else 0
        for character in map(chr, range(0x10000))
    ],
    np.uint16,
)


@dataclass(frozen=True)
class Characters:
    """Code points of concatenated texts, each padded with a newline on both sides.

    ``points[bounds[i]:bounds[i + 1]]`` holds text ``i`` and its padding. ``symbols`` is a lowercased
    copy of ``points`` with non-word characters set to 0.
    """

    points: np.ndarray
    symbols: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> Characters:
        joined = "".join(f"\n{text}\n" for text in texts)
        points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        symbols = np.where(
            points < len(_CASE_FOLD_TABLE),
            _CASE_FOLD_TABLE.take(points, mode="clip"),
            points,
        )
        return cls(points, symbols, np.cumsum([0, *(len(text) + 2 for text in texts)]))


@dataclass(frozen=True)
class Words:
    """Case-insensitive word tokens, defined as runs of letters and digits.

    The words of text ``i`` span ``bounds[i]`` to ``bounds[i + 1]``. ``starts`` and ``ends`` are
    offsets into ``characters``.
    """

    characters: Characters
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> Words:
        characters = Characters.of(texts)
        in_word = characters.symbols != 0
        in_spaced_word = in_word & (characters.symbols < _FIRST_UNSPACED)
        is_boundary = ~(in_spaced_word[:-1] & in_spaced_word[1:])
        starts = np.flatnonzero(is_boundary & in_word[1:]) + 1
        ends = np.flatnonzero(is_boundary & in_word[:-1]) + 1
        hashes = span_hashes(characters.symbols, starts, ends)
        return cls(
            characters, starts, ends, hashes, np.searchsorted(starts, characters.bounds)
        )

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1


def trigram_buckets(code_points: np.ndarray, bits: int) -> np.ndarray:
    """Hash the trigram centred on each character into one of ``2**bits`` buckets."""
    prev_multiplier, current_multiplier, next_multiplier = odd_multipliers(3).astype(
        np.uint32
    )
    hashes = code_points * current_multiplier
    hashes[1:] += code_points[:-1] * prev_multiplier
    hashes[:-1] += code_points[1:] * next_multiplier
    return hashes >> (32 - bits)


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the bounds of consecutive segments."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )
