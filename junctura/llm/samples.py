"""Bounded, deterministic sampling for classifier training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from junctura.operators.ordering import top_per_group
from junctura.operators.skew import join_lookup
from junctura.sources.scratch import materialize


def binary_labels(labels: DataFrame, docs: DataFrame) -> DataFrame:
    """Return one 0/1 ``label`` per labelled ``doc_id`` in ``docs``, with a sampling hash ``draw``.

    Other label values, including null, are ignored, as are documents with conflicting labels.
    """
    valid = labels.selectExpr("doc_id", "int(label) AS label").filter("label IN (0, 1)")
    label_ranges = valid.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("top")
    )
    matched = label_ranges.filter("label = top").join(
        docs.select("doc_id").distinct(), "doc_id", "semi"
    )
    return matched.selectExpr("doc_id", "label", "xxhash64(doc_id) AS draw")


def sample_per_group(
    df: DataFrame, keys: Sequence[str], limit: int, work_dir: str
) -> DataFrame:
    """Sample about ``limit`` distinct rows per group, never more, by the 64-bit hash ``draw``.

    Each group is first downsampled according to its size, so only its sample goes to a single task.
    Duplicates share a hash and count once, so a group of identical rows still yields one row.
    """
    group_sizes = materialize(
        df.groupBy(*keys).agg(expr("approx_count_distinct(draw) count")), work_dir
    )
    downsampled = join_lookup(df, group_sizes, keys).filter(
        f"draw / {2**64}D + 0.5 <= {limit:d} / count"
    )
    return top_per_group(
        downsampled.select(*df.columns).distinct(), keys, ["draw"], limit
    )
