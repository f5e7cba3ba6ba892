"""Near-duplicate candidate generation with an LSH forest (Bawa, Condie and Ganesan, 2005).

In each tree a document's label is a sequence of MinHash values, and the tree is simply the
documents sorted by label. Documents sharing a prefix form a bucket. Buckets are split on longer
prefixes until they are small, so depth adapts: shallow for sparse data, deep for dense data.

The first ``ROOT_DEPTH`` hashes of a label are combined into one number, its ``root``. The next
``PATH_DEPTH`` contribute one byte each to its ``path``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from junctura.llm.batches import to_list_array, encode_texts, map_batches
from junctura.llm.hashing import minhash, odd_multipliers
from junctura.llm.shingles import ShingleSimilarity

ROOT_DEPTH = 5
PATH_DEPTH = 8

# Buckets up to this size are not split further. Every pair within one is a candidate.
REGION_SIZE = 8

# Maximum probability that a pair at the threshold shares no root. Determines the number of trees.
MISS_PROBABILITY = 1e-6

_SIGNATURE_COLUMNS = """
    doc_id bigint, n_shingles bigint, digest binary, roots array<bigint>, paths array<bigint>"""


@dataclass(frozen=True)
class LSHForest:
    resemblance: ShingleSimilarity

    @property
    def trees(self) -> int:
        tree_miss_prob = 1 - self.resemblance.threshold**ROOT_DEPTH
        return (
            ceil(log(MISS_PROBABILITY) / log(tree_miss_prob)) if tree_miss_prob else 1
        )

    def sign(self, texts: DataFrame) -> DataFrame:
        """Compute each text's shingle count, MinHash labels and shingle set ``digest``.

        The digest is null for documents that cannot match: those with no shingles or a null id.
        """
        return map_batches(texts, self._sign, _SIGNATURE_COLUMNS)

    def neighbours(self, signatures: DataFrame) -> DataFrame:
        """Return candidate pairs and the members of oversized root buckets.

        Pair rows have ``doc_id`` and a smaller ``partner``; member rows have ``doc_id`` and
        ``root``. Two documents that share a root and pass the size filter are either a candidate
        pair or both listed under that root. All trees are sorted together using range
        partitioning, which spreads a very large bucket across partitions.
        """
        labels = signatures.selectExpr(
            "inline(arrays_zip(roots, paths)) AS (root, path)", "doc_id", "n_shingles"
        )
        sort_keys = ("root", "path", "doc_id")
        trees = labels.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
        return map_batches(
            trees, self._neighbours, "doc_id bigint, partner bigint, root bigint"
        )

    def _sign(self, batch: pa.RecordBatch) -> list:
        depth = ROOT_DEPTH + PATH_DEPTH
        multipliers = odd_multipliers(self.trees * depth)
        shingle_sets = [
            self.resemblance.shingles(text) for text in encode_texts(batch["text"])
        ]
        labels = np.array([minhash(shingles, multipliers) for shingles in shingle_sets])
        labels = labels.reshape(len(shingle_sets), self.trees, depth)
        root_multipliers = odd_multipliers(self.trees * ROOT_DEPTH, seed=1).reshape(
            self.trees, ROOT_DEPTH
        )
        roots = (labels[..., :ROOT_DEPTH] * root_multipliers).sum(axis=2).view(np.int64)
        paths = (
            labels[..., ROOT_DEPTH:]
            .astype(np.uint8)
            .view(">i8")[..., 0]
            .astype(np.int64)
        )
        digests = [
            (
                xxhash.xxh3_128_digest(shingles)
                if len(shingles) and doc_id.is_valid
                else None
            )
            for shingles, doc_id in zip(shingle_sets, batch["doc_id"])
        ]
        return [
            batch["doc_id"],
            list(map(len, shingle_sets)),
            digests,
            to_list_array(roots),
            to_list_array(paths),
        ]

    def _neighbours(self, batch: pa.RecordBatch) -> list:
        roots, paths, ids, sizes = (column.to_numpy() for column in batch.columns)
        prefix_lengths = _common_prefix_lengths(roots, paths)
        bucket_ids = np.cumsum(prefix_lengths == 0) - 1
        is_oversized = np.bincount(bucket_ids)[bucket_ids] > REGION_SIZE
        left, right = np.hstack(
            [
                *_candidate_pairs(prefix_lengths),
                _anchor_pairs(bucket_ids, ids, is_oversized),
            ]
        )
        min_sizes, max_sizes = np.sort([sizes[left], sizes[right]], axis=0)
        is_candidate = self.resemblance.is_reached(min_sizes, max_sizes) & (
            left != right
        )
        min_ids, max_ids = np.sort(
            [ids[left[is_candidate]], ids[right[is_candidate]]], axis=0
        )
        # The first and last buckets may span batch boundaries, so treat them as oversized.
        needs_check = is_oversized | (bucket_ids == 0) | (bucket_ids == bucket_ids[-1])
        is_pair = np.arange(len(max_ids) + needs_check.sum()) < len(max_ids)
        values = np.concatenate([min_ids, roots[needs_check]])
        doc_ids = np.concatenate([max_ids, ids[needs_check]])
        return [
            doc_ids,
            pa.array(values, mask=~is_pair),
            pa.array(values, mask=is_pair),
        ]


def _common_prefix_lengths(roots: np.ndarray, paths: np.ndarray) -> np.ndarray:
    """Return each label's common prefix length with the previous label; the root counts as 1."""
    diff_bits = (paths[1:] ^ paths[:-1]).view(np.uint64)
    equal_bytes = sum(
        (diff_bits >> shift) == 0 for shift in range(0, 8 * PATH_DEPTH, 8)
    )
    return np.append(0, np.where(roots[1:] == roots[:-1], 1 + equal_bytes, 0))


def _candidate_pairs(prefix_lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield index pairs that are adjacent under the same root or share a leaf bucket."""
    depth = np.ones(len(prefix_lengths), int)
    for level in range(1, PATH_DEPTH + 2):
        bucket_ids = np.cumsum(prefix_lengths < level)
        depth += np.bincount(bucket_ids)[bucket_ids] > REGION_SIZE
    root_ids = np.cumsum(prefix_lengths == 0)
    leaf_ids = np.cumsum(prefix_lengths < depth)
    for distance in range(1, REGION_SIZE):
        bucket_ids = root_ids if distance == 1 else leaf_ids
        left = np.flatnonzero(bucket_ids[:-distance] == bucket_ids[distance:])
        yield np.array([left, left + distance])


def _anchor_pairs(
    bucket_ids: np.ndarray, ids: np.ndarray, is_oversized: np.ndarray
) -> np.ndarray:
    """Pair each index in an oversized bucket with the index of the bucket's smallest id.

    This lets duplicates merge into one component in a single step.
    """
    anchors = np.lexsort((ids, bucket_ids))[
        np.flatnonzero(np.diff(bucket_ids, prepend=-1))
    ]
    return np.array([anchors[bucket_ids[is_oversized]], np.flatnonzero(is_oversized)])
