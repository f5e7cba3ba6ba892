"""Split a corpus into contiguous shards of nearly equal size in bytes.

Rows are range-partitioned by key. Per-range totals give each range's starting offset, and a
running sum within the range gives each row's global byte offset. Shard boundaries fall at equal
fractions of the total. Windows cover a single range, so no task has to process a whole shard.
A range skewed by a hot key is split further, even if all of its rows are identical.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    lit,
    octet_length,
    row_number,
)

from junctura.llm.rows import pack_rows, unpack_rows
from junctura.operators.columns import content_hash
from junctura.operators.ordering import (
    SLICES_PER_PARTITION,
    bigint_array,
    range_bounds,
    range_slice,
    with_sort_position,
)
from junctura.session import shuffle_partitions
from junctura.sources.scratch import materialize, work_folder

# Per-record overhead in a shard: a length prefix.
HEADER_BYTES = 8


def record_bytes(text: Column | str = "text") -> Column:
    """Return the UTF-8 byte length of a text plus its header. Null text counts as the header only."""
    return coalesce(octet_length(text).cast("long"), lit(0)) + HEADER_BYTES


def assign_shards(
    df: DataFrame, n_shards: int, size: Column | None = None, key: str = "doc_id"
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot``, a consecutive zero-based index within the shard.

    Shards are ordered by the integer column ``key``; use a hash of the id to randomize the corpus
    order. A row is assigned to the shard containing its middle byte, so shard sizes differ from the
    mean by at most the largest row size. ``size`` defaults to ``record_bytes`` of ``text``.

    Null keys sort first. Rows with equal keys, including duplicates, are ordered by size and
    content, and each gets its own slot. Sizes that are null or below 1 count as 1. Shards can be
    empty if there are too few rows or a row is larger than a shard. Empty input returns an empty
    result. Output columns replace input columns of the same name.
    """
    if n_shards < 1:
        raise ValueError("shards must be at least 1")
    size = greatest((record_bytes() if size is None else size).cast("long"), lit(1))
    packed = pack_rows(df, key=col(key).cast("long"), size=size)
    with work_folder(df.sparkSession, "shards") as work_dir:
        sizes = materialize(packed.drop("row"), work_dir)
        range_id = range_slice("key", range_bounds(sizes, "key"))
        packed, sizes = packed.withColumn("part", range_id), sizes.withColumn(
            "part", range_id
        )
        offsets = _RangeOffsets.of(sizes)
        if split_skewed := _build_skew_splitter(packed, offsets):
            packed, sizes = split_skewed(packed), split_skewed(sizes)
            offsets = _RangeOffsets.of(sizes)
        shard_starts = dict(
            offsets.place(sizes, n_shards).groupBy("shard").min("position").collect()
        )
    shard_starts_sql = bigint_array(
        shard_starts.get(shard, 0) for shard in range(n_shards)
    )
    slot = expr(f"position - {shard_starts_sql}[shard]")
    return unpack_rows(
        offsets.place(packed, n_shards).withColumn("slot", slot),
        "size",
        "shard",
        "slot",
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` to a new directory as Parquet, partitioned by ``shard``.

    Multiple tasks write to a shard concurrently. Each file is sorted by ``slot``.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


@dataclass(frozen=True)
class _RangeOffsets:
    """Starting byte and row offsets of each range, indexed by the range id in ``part``."""

    bytes_before: list[int]
    rows_before: list[int]

    @classmethod
    def of(cls, sizes: DataFrame) -> _RangeOffsets:
        totals = sizes.groupBy("part").agg(F.sum("size"), F.count("*"))
        by_range = {
            range_id: (size, count) for range_id, size, count in totals.collect()
        }
        metrics = zip(
            *(
                by_range.get(range_id, (0, 0))
                for range_id in range(max(by_range, default=0) + 1)
            )
        )
        return cls(*(list(accumulate(metric, initial=0)) for metric in metrics))

    def place(self, df: DataFrame, n_shards: int) -> DataFrame:
        """Add each row's ``shard`` and its global ``position`` in the corpus."""
        range_window = Window.partitionBy("part").orderBy(*_sort_keys(df))
        running_window = range_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        end_offset = expr(f"{bigint_array(self.bytes_before)}[part]") + F.sum(
            "size"
        ).over(running_window)
        position = expr(f"{bigint_array(self.rows_before)}[part]") + row_number().over(
            running_window
        )
        total_bytes = max(self.bytes_before[-1], 1)
        shard = expr(
            f"int(CAST(2 * end - size AS decimal(20)) * {n_shards:d} div {2 * total_bytes}L)"
        )
        return df.withColumns({"end": end_offset, "position": position}).withColumn(
            "shard", shard
        )


def _sort_keys(df: DataFrame) -> list[Column]:
    return [col("key"), col("size"), content_hash(df.drop("part"))]


def _build_skew_splitter(
    packed: DataFrame, offsets: _RangeOffsets
) -> Callable[[DataFrame], DataFrame] | None:
    """Return a function that splits skewed ranges by renumbering ``part``, or None if there is no skew.

    A range is skewed if it exceeds one shuffle partition's share of rows. Only those are presorted.
    """
    counts = [end - start for start, end in pairwise(offsets.rows_before)]
    target_rows = (
        sum(counts) // (SLICES_PER_PARTITION * shuffle_partitions(packed.sparkSession))
        + 1
    )
    skewed_counts = [
        count if count > SLICES_PER_PARTITION * target_rows else 0 for count in counts
    ]
    if not any(skewed_counts):
        return None
    is_skewed = expr(f"{bigint_array(skewed_counts)}[part] > 0")
    skewed = with_sort_position(packed.filter(is_skewed), *_sort_keys(packed))
    skewed_rows_before = expr(f"{bigint_array(accumulate(skewed_counts))}[part]")

    def split_skewed(df: DataFrame) -> DataFrame:
        non_skewed = df.filter(~is_skewed).withColumn("position", skewed_rows_before)
        combined = non_skewed.union(skewed.select(*non_skewed.columns))
        return combined.withColumn(
            "part", expr(f"part + position div {target_rows}")
        ).drop("position")

    return split_skewed
