"""Helpers for processing Arrow batches with numpy in size-bounded chunks of text."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays are tens of times larger than the input text.
MAX_CHUNK_BYTES = 1 << 19

# Takes a record batch and returns the output columns.
BatchFunction = Callable[[pa.RecordBatch], Sequence]


def map_batches(df: DataFrame, func: BatchFunction, schema: str) -> DataFrame:
    """Apply ``func`` to every batch. Batches with a ``text`` column are split into chunks first."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    has_text = "text" in df.columns

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for chunk in _split_batch(batch) if has_text else [batch]:
                yield pa.record_batch(list(func(chunk)), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_records(
    df: DataFrame, func: Callable[[Iterable[dict]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's records through ``func`` in order. Requires a ``text`` column."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks_read = 0

        def iter_records() -> Iterator[dict]:
            nonlocal chunks_read
            for chunk in chain.from_iterable(map(_split_batch, batches)):
                chunks_read += 1
                yield from chunk.to_pylist()

        for _, results in groupby(func(iter_records()), lambda _: chunks_read):
            yield pa.record_batch(
                [list(column) for column in zip(*results)], schema=arrow_schema
            )

    return df.mapInArrow(process_partition, schema)


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for start, end in chunk_bounds(
        pc.binary_length(batch["text"]).fill_null(0).to_numpy()
    ):
        yield batch.slice(start, end - start)


def chunk_bounds(sizes: Sequence[int]) -> Iterator[tuple[int, int]]:
    """Return row ranges of at most ``MAX_CHUNK_BYTES``, not counting each range's first row."""
    chunk_ids = np.cumsum(sizes, dtype=np.int64) // MAX_CHUNK_BYTES
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    )


def encode_texts(column: pa.Array) -> list[bytes]:
    """Return each value as UTF-8 bytes, treating null as empty."""
    return [text or b"" for text in column.cast(pa.large_binary()).to_pylist()]


def decoded_texts(column: pa.Array) -> list[str]:
    """Decode each value, treating null as empty and replacing invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in encode_texts(column)]


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
