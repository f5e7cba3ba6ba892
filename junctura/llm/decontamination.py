"""Detect benchmark items in a corpus, including reformatted or lightly reworded copies.

The benchmark is indexed and sent to the tasks, which slide item-sized windows over every text.
Windows that collide with an item under the CGK embedding are verified by exact edit distance.
Texts are compared word by word, ignoring case and punctuation. The corpus is never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, octet_length

from junctura.llm.batches import decoded_texts, map_batches
from junctura.llm.cgk import WindowIndex
from junctura.llm.rows import null_safe_key, exclude_ids
from junctura.llm.words import Words
from junctura.operators.skew import join_lookup
from junctura.sources.scratch import materialize

# Passages are bucketed by length in powers of this factor. Each bucket has one window size.
_SIZE_GROWTH_FACTOR = 1.25

_LEAK_COLUMNS = "doc_id bigint, item_id bigint, start bigint, end bigint, edits int"


@dataclass(frozen=True)
class LeakConfig:
    """Match thresholds and search settings for leak detection.

    A leak is a match with at most ``max_edit_share`` word edits per word of an item. Exact copies
    are always found, and ``recall`` is the target for copies with the maximum edits. Items shorter
    than ``min_words`` are indistinguishable from ordinary text and are ignored. Items longer than
    ``max_words`` are split into passages that are matched independently. The benchmark is indexed
    in blocks of about ``block_bytes``, and each block requires one pass over the corpus.
    """

    max_edit_share: float = 0.2
    recall: float = 0.99
    min_words: int = 5
    max_words: int = 100
    block_bytes: int = 1 << 21

    def __post_init__(self) -> None:
        if not (0 <= self.max_edit_share < 0.5 and 0 < self.recall <= 1):
            raise ValueError("max_edit_share must be in [0, 0.5), and recall in (0, 1]")
        if not 1 <= self.min_words <= self.max_words // 2:
            raise ValueError("min_words must be from 1 to half of max_words")

    def edits(self, num_words: int) -> int:
        return int(num_words * self.max_edit_share + 1e-9)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakConfig = LeakConfig()
) -> DataFrame:
    """Find the closest match, if any, of each item (``item_id``, ``text``) in each document.

    Returns ``doc_id``, ``item_id``, the number of word ``edits``, and zero-based code point
    offsets ``start`` and ``end`` (exclusive). Ties resolve to the first match. Texts of any length
    are searched in full. Null or empty texts on either side match nothing. Null ids are preserved.
    Duplicate documents produce duplicate rows, duplicate items count once, and distinct items with
    the same text are each reported. Other columns are ignored. Empty input produces empty output.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    items = (
        benchmark.select(col("item_id").cast("long"), "text")
        .filter("text != ''")
        .distinct()
    )
    total_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 1
    num_blocks = ceil(total_bytes / config.block_bytes)
    block_leaks = []
    for block in range(num_blocks):
        block_items = items.filter(
            f"pmod(xxhash64(item_id, text), {num_blocks}) = {block}"
        ).toArrow()
        index = _BenchmarkIndex.of(block_items, config)
        block_leaks.append(materialize(map_batches(texts, index.search, _LEAK_COLUMNS)))
    return reduce(DataFrame.union, block_leaks)


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, config: LeakConfig = LeakConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and ``fewest_edits`` per row of ``docs``.

    Rows with the same id, including null, get the same result. See ``find_leaks`` for details.
    """
    by_document = find_leaks(docs, benchmark, config).groupBy(
        null_safe_key("doc_id").alias("id")
    )
    leak_stats = by_document.agg(
        expr("count(DISTINCT struct(item_id)) AS n_items"),
        expr("min(edits) AS fewest_edits"),
    )
    ids = docs.select(null_safe_key(col("doc_id").cast("long")).alias("id"))
    return join_lookup(ids, materialize(leak_stats), ["id"], "left").selectExpr(
        "id.value AS doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "fewest_edits",
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, config: LeakConfig = LeakConfig()
) -> DataFrame:
    """Drop the rows that ``contamination_report`` flags as contaminated, keeping all columns."""
    return exclude_ids(docs, find_leaks(docs, benchmark, config))


@dataclass(frozen=True)
class _BenchmarkIndex:
    """One index per window size, along with the word hashes and item ids of its passages."""

    sizes: list[tuple[WindowIndex, list[tuple[tuple[int, ...], set[int | None]]]]]
    rule: LeakConfig

    @classmethod
    def of(cls, items: pa.Table, config: LeakConfig) -> _BenchmarkIndex:
        words = Words.of(decoded_texts(items["text"]))
        buckets = defaultdict(lambda: defaultdict(set))
        for item_id, (start, end) in zip(
            items["item_id"].to_pylist(), pairwise(words.bounds)
        ):
            if end - start >= config.min_words:
                num_passages = ceil((end - start) / config.max_words)
                for passage in np.array_split(words.hashes[start:end], num_passages):
                    bucket_id = int(log(len(passage), _SIZE_GROWTH_FACTOR))
                    buckets[bucket_id][tuple(passage.tolist())].add(item_id)
        indexes = []
        for passages in (sorted(bucket.items()) for bucket in buckets.values()):
            hashes = [np.array(passage, np.uint64) for passage, _ in passages]
            max_edits = [config.edits(len(passage)) for passage in hashes]
            indexes.append(
                (WindowIndex.build(hashes, max_edits, config.recall), passages)
            )
        return cls(indexes, config)

    def search(self, batch: pa.RecordBatch) -> list:
        words = Words.of(decoded_texts(batch["text"]))
        best_matches = {}
        for index, passages in self.sizes:
            for text_idx, passage_idx, low, high in self._stretches(
                index, passages, words
            ):
                passage, item_ids = passages[passage_idx]
                edits, start, end = closest_match(
                    passage, words.hashes[low:high].tolist()
                )
                if edits <= self.rule.edits(len(passage)):
                    offset = words.characters.bounds[text_idx] + 1
                    span = (
                        words.starts[low + start] - offset,
                        words.ends[low + end - 1] - offset,
                    )
                    for key in ((text_idx, item_id) for item_id in item_ids):
                        best_matches[key] = min(
                            best_matches.get(key, (edits, *span)), (edits, *span)
                        )
        doc_ids = batch["doc_id"].take(
            pa.array([text_idx for text_idx, _ in best_matches], pa.int64())
        )
        edits, starts, ends = (
            np.array(list(best_matches.values()), np.int64).reshape(-1, 3).T
        )
        return [doc_ids, [item_id for _, item_id in best_matches], starts, ends, edits]

    def _stretches(
        self, index: WindowIndex, passages: list, words: Words
    ) -> Iterator[tuple]:
        """Return (text index, passage index, start, end) word ranges to verify, merging overlaps."""
        ranges = defaultdict(list)
        for start, passage_idx in index.candidates(words):
            text_idx = int(words.text_of(start))
            length = len(passages[passage_idx][0])
            margin = 2 * self.rule.edits(length)
            low = max(start - margin, words.bounds[text_idx])
            high = min(start + length + margin, words.bounds[text_idx + 1])
            merged = ranges[text_idx, passage_idx]
            merged.append(
                (merged.pop()[0] if merged and merged[-1][1] >= low else low, high)
            )
        return ((*key, *span) for key, spans in ranges.items() for span in spans)


def closest_match(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int, int]:
    """Return (edit distance, start, end) for the ``text[start:end]`` closest to ``pattern``."""
    edits, end = _find_best_match_end(pattern, text)
    _, length = _find_best_match_end(
        pattern[::-1], text[max(end - 2 * len(pattern), 0) : end][::-1]
    )
    return edits, end - length, end


def _find_best_match_end(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int]:
    """Return the best match's (edit distance, end) using bit-parallel search (Myers, 1999).

    The bit vectors hold the positive and negative deltas of the distance matrix, vertical
    (``v_pos``, ``v_neg``) and horizontal (``h_pos``, ``h_neg``).
    """
    match_masks = defaultdict(int)
    for position, word in enumerate(pattern):
        match_masks[word] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = 1 << len(pattern) - 1
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, word in enumerate(text, start=1):
        match_mask = match_masks.get(word, 0)
        diag_zero = ((match_mask & v_pos) + v_pos ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & last_bit) - bool(h_neg & last_bit)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = (distance, end)
    return best
