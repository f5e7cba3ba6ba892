"""Ranking, row numbering and running sums that avoid shuffling a large group to a single task."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, monotonically_increasing_id

from junctura.session import shuffle_partitions
from junctura.sources.scratch import materialize

# Using several slices per shuffle partition reduces skew when the slices are hash-partitioned.
SLICES_PER_PARTITION = 4

_MAX_BIGINT = 2**63 - 1

# monotonically_increasing_id() stores the row index in this many low bits, below the partition id.
_ROW_BITS = 33


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``place``.

    Spark pushes a constant row-number limit of up to 1000 below the shuffle, so each task
    shuffles only its local top rows for each group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {limit:d}")


def range_bounds(df: DataFrame, key: str, num_slices: int | None = None) -> list[int]:
    """Return ascending bounds that split an integer column into slices of similar row counts."""
    num_slices = num_slices or SLICES_PER_PARTITION * shuffle_partitions(
        df.sparkSession
    )
    probabilities = [i / num_slices for i in range(1, num_slices)]
    quantiles = (
        df.approxQuantile(key, probabilities, 0.1 / num_slices) if probabilities else []
    )
    return sorted({min(int(value), _MAX_BIGINT) for value in quantiles})


def bigint_array(values: Iterable[int]) -> str:
    """Format the values as a SQL bigint array literal."""
    return f"array({', '.join(f'{value}L' for value in values)})"


def range_slice(key: str, bounds: Sequence[int]) -> Column:
    """Return the key's slice index (the number of ``bounds`` below it) using binary search."""
    if not bounds:
        return lit(0)
    strides = ", ".join(
        str(1 << bit) for bit in reversed(range(len(bounds).bit_length()))
    )
    exceeds_bound = f"{key} > get({bigint_array(bounds)}, below + stride - 1)"
    return expr(
        f"aggregate(array({strides}), 0, (below, stride) -> if({exceeds_bound}, below + stride, below))"
    )


def with_position(df: DataFrame, key: str, limit: int | None = None) -> DataFrame:
    """Add ``position``, the 1-based rank by a unique integer key, and ``total_rows``.

    Rows are numbered within key ranges, then offset by the row count of the preceding ranges.
    Only the range sizes are collected to the driver. A ``limit`` keeps the first positions and
    is converted to a filter on the key, which is pushed down to the scan.
    """
    bounds = range_bounds(df, key)
    sliced = df.withColumn("_slice", range_slice(key, bounds))
    sizes = dict(sliced.groupBy("_slice").count().collect())
    offsets = list(
        accumulate((sizes.get(i, 0) for i in range(len(bounds) + 1)), initial=0)
    )
    if limit is not None and 0 < (slices_needed := bisect_left(offsets, limit)) <= len(
        bounds
    ):
        sliced = sliced.filter(f"{key} <= {bounds[slices_needed - 1]}L")
    local_rank = f"row_number() OVER (PARTITION BY _slice ORDER BY {key})"
    ranked = sliced.selectExpr(
        "* EXCEPT (_slice)",
        f"{bigint_array(offsets)}[_slice] + {local_rank} AS position",
        f"{offsets[-1]}L AS total_rows",
    )
    return ranked if limit is None else ranked.filter(f"position <= {limit:d}")


def with_sort_position(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add ``position``, the 0-based row index in any sort order. Ties get distinct positions.

    This costs more than ``with_position`` because it materializes the rows twice. First, each row
    gets an id that is stable across retries, so even identical rows can be split across
    partitions. The rows are then sorted and numbered within each range partition. Only the
    partition sizes are collected to the driver.
    """
    with_ids = materialize(df.withColumn("_number", monotonically_increasing_id()))
    sorted_rows = with_ids.sort(*order_by, "_number").drop("_number")
    ranked = materialize(
        sorted_rows.withColumn("position", monotonically_increasing_id())
    )
    partition_id = f"shiftright(position, {_ROW_BITS})"
    sizes = dict(ranked.groupBy(expr(partition_id)).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    position = f"{bigint_array(offsets)}[{partition_id}] + position % {1 << _ROW_BITS}L"
    return ranked.withColumn("position", expr(position))


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    bucket: Column | None,
    sums: Mapping[str, str],
) -> DataFrame:
    """Add running sums per group. ``sums`` maps each output column to the SQL expression to sum.

    ``bucket`` is only needed for large groups and must be non-decreasing in ``order_by``. It splits
    groups into buckets that are summed separately, then offset by the preceding buckets' total.
    """
    partition_cols = ", ".join(keys)
    running_frame = f"ORDER BY {order_by} ROWS UNBOUNDED PRECEDING"
    if bucket is None:
        group_window = f"PARTITION BY {partition_cols} {running_frame}"
        return df.withColumns(
            {
                name: expr(f"sum({value}) OVER ({group_window})")
                for name, value in sums.items()
            }
        )
    bucketed = df.withColumn("_piece", bucket)
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    offset_window = f"PARTITION BY {partition_cols} ORDER BY _piece {preceding_frame}"
    bucket_window = f"PARTITION BY {partition_cols}, _piece {running_frame}"
    offsets = (
        bucketed.groupBy(*keys, "_piece")
        .agg(*(expr(f"sum({value}) AS {name}") for name, value in sums.items()))
        .selectExpr(
            *keys,
            "_piece",
            *(f"sum({name}) OVER ({offset_window}) AS {name}" for name in sums),
        )
        .dropna(how="all", subset=list(sums))
    )
    return bucketed.join(offsets, [*keys, "_piece"], "left").selectExpr(
        *df.columns,
        *(
            f"coalesce({name}, 0) + sum({value}) OVER ({bucket_window}) AS {name}"
            for name, value in sums.items()
        ),
    )
