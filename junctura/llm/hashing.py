"""Hash functions over numpy arrays, deterministic across machines and runs."""

from __future__ import annotations

from collections.abc import Collection

import numpy as np
import xxhash

# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 finalizer.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_MINHASH_ROWS = 512


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_MULTIPLIERS[0])
    values = (values ^ (values >> 27)) * np.uint64(_MIX_MULTIPLIERS[1])
    return values ^ (values >> 31)


def odd_multipliers(count: int, seed: int = 0) -> np.ndarray:
    """Generate odd 64-bit multipliers, each defining a permutation of well-mixed hashes."""
    counters = np.arange(1, count + 1, dtype=np.uint64) + np.uint64(
        (seed << 32) % 2**64
    )
    return mix64(counters * np.uint64(_GOLDEN_GAMMA)) | np.uint64(1)


def string_hashes(strings: Collection[str | bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, strings), np.uint64, len(strings))


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each n-gram of ``length`` consecutive hashes."""
    count = max(len(hashes) - length + 1, 0)
    ngrams = hashes[:count].copy()
    for offset in range(1, length):
        ngrams *= np.uint64(_GOLDEN_GAMMA)
        ngrams += hashes[offset : offset + count]
    return ngrams


def span_hashes(
    symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a position-independent hash of each ``symbols[start:end]``."""
    size = len(symbols)
    powers = np.full(size + 1, _GOLDEN_GAMMA, np.uint64)
    np.cumprod(powers, out=powers)
    prefix_sums = np.zeros(size + 1, np.uint64)
    np.cumsum(symbols * powers[:-1], out=prefix_sums[1:])
    inverse_power = np.uint64(pow(_GOLDEN_GAMMA, -size, 2**64))
    return mix64(
        (prefix_sums[ends] - prefix_sums[starts])
        * powers[size - starts]
        * inverse_power
    )


def minhash(hashes: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return one 32-bit MinHash value per multiplier; all bits are set for an empty input."""
    hashes32 = (hashes >> 32).astype(np.uint32)
    multipliers32 = multipliers.astype(np.uint32)
    signature = np.full(len(multipliers32), 2**32 - 1, np.uint32)
    for start in range(0, len(hashes32), _MINHASH_ROWS):
        permuted = hashes32[start : start + _MINHASH_ROWS, None] * multipliers32
        np.minimum(signature, permuted.min(axis=0), out=signature)
    return signature


def top_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map each 64-bit hash to an index in a table of ``2**bits`` entries."""
    return (hashes >> (64 - bits)).view(np.int64)
