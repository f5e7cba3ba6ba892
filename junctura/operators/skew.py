"""Skew-aware joins that salt hot keys to keep partitions balanced."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from junctura.operators.columns import content_hash
from junctura.session import (
    cached,
    estimated_bytes,
    choose_partition_count,
    shuffle_partitions,
)

# Skip skew detection for tables up to this size, since they fit in a single task.
MIN_BYTES_SETTING = "spark.junctura.skew.minBytes"
DEFAULT_MIN_BYTES = 8 << 20

# Target sample size for hot key detection, and the minimum fraction for very large tables.
SAMPLE_BYTES = 1 << 20
MIN_SAMPLE_SHARE = 0.001

# Broadcast threshold for materialized tables, in compressed bytes.
MAX_BROADCAST_SETTING = "spark.junctura.skew.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST = 8 << 20


@dataclass(frozen=True)
class SkewedKeys:
    """Hot join key values whose rows are distributed over ``slices`` salt buckets.

    On the skewed side, each row with a hot key is salted by its content hash. On the lookup
    side, rows with hot keys are replicated to every bucket. Salting does not drop or duplicate
    result rows, and is deterministic across task retries.
    """

    values: tuple = ()
    slices: int = 1

    @classmethod
    def find(cls, df: DataFrame, *columns: str) -> SkewedKeys:
        """Detect values in ``columns`` whose frequency exceeds one shuffle partition's share.

        There is at most one such value per partition and column, which bounds the rows collected
        to the driver. Sampling is safe because it affects only partitioning, not the join result.
        """
        spark, size = df.sparkSession, estimated_bytes(df)
        if size <= int(spark.conf.get(MIN_BYTES_SETTING, str(DEFAULT_MIN_BYTES))):
            return cls()
        num_partitions = shuffle_partitions(spark)
        max_keys = num_partitions * len(columns)
        top_keys = (
            df.select(*columns)
            .sample(min(max(SAMPLE_BYTES / size, MIN_SAMPLE_SHARE), 1.0), seed=1)
            .selectExpr(f"explode(array({', '.join(columns)})) AS key")
            .rollup("key")
            .agg(expr("count(*) AS rows"), expr("grouping(key) = 1 AS is_total"))
            .orderBy(desc("rows"))
            .take(max_keys + 1)
        )
        total = max((row.rows for row in top_keys), default=0)
        hot_keys = (
            row.key
            for row in top_keys
            if not row.is_total and row.rows * max_keys > total
        )
        return cls(tuple(hot_keys), num_partitions)

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        on: str | Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Run an inner, left, semi or anti join, salting hot keys in the first column of ``on``."""
        df, keys = self._spread(df, on)
        return df.join(self._copied(lookup, keys[0]), keys, how).drop("_salt")

    def fan_out(self, df: DataFrame, lookup: DataFrame, on: str) -> DataFrame:
        """Run a fan-out inner join at full shuffle parallelism, even if the input is small."""
        df, keys = self._spread(df, on)
        repartitioned = df.repartition(shuffle_partitions(df.sparkSession), *keys)
        return repartitioned.join(self._copied(lookup, on), keys).drop("_salt")

    @contextmanager
    def repeated_join(
        self, df: DataFrame, on: str
    ) -> Iterator[Callable[[DataFrame], DataFrame]]:
        """Shuffle, sort and cache ``df`` once, and yield a function that joins against it."""
        num_partitions = choose_partition_count(df)
        df, keys = self._spread(df, on)
        with cached(
            df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
        ) as left:
            yield lambda right: left.join(
                self._copied(right, on).hint("merge"), keys
            ).drop("_salt")

    def _is_hot(self, key: str) -> Column:
        is_match = col(key).isin([value for value in self.values if value is not None])
        return is_match | col(key).isNull() if None in self.values else is_match

    def _spread(
        self, df: DataFrame, on: str | Sequence[str]
    ) -> tuple[DataFrame, list[str]]:
        keys = [on] if isinstance(on, str) else list(on)
        if not self.values:
            return df, keys
        bucket = pmod(content_hash(df), lit(self.slices)).cast("int")
        salt = when(self._is_hot(keys[0]), bucket).otherwise(0)
        return df.withColumn("_salt", salt), [*keys, "_salt"]

    def _copied(self, lookup: DataFrame, key: str) -> DataFrame:
        if not self.values:
            return lookup
        max_salt = when(self._is_hot(key), self.slices - 1).otherwise(0)
        return lookup.withColumn("_salt", explode(sequence(lit(0), max_salt)))


NO_SKEWED_KEYS = SkewedKeys()


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a materialized, usually small ``lookup`` table on low-cardinality, skewed keys.

    Broadcast the table if its files are small enough; otherwise fall back to a salted join.
    """
    threshold = lookup.sparkSession.conf.get(
        MAX_BROADCAST_SETTING, str(DEFAULT_MAX_BROADCAST)
    )
    if estimated_bytes(lookup) <= int(threshold):
        return df.join(broadcast(lookup), list(on), how)
    df, lookup = (side.withColumn("_key", xxhash64(*on)) for side in (df, lookup))
    return SkewedKeys.find(df, "_key").join(df, lookup, ["_key", *on], how).drop("_key")
