"""Helpers for passing input rows through an operator without column name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, named_struct, struct

from junctura.operators.columns import content_hash
from junctura.operators.skew import join_lookup
from junctura.sources.scratch import materialize


def pack_rows(df: DataFrame, **helper_cols: Column) -> DataFrame:
    """Pack all columns into a ``row`` struct and add helper columns, avoiding name collisions."""
    aliased = (column.alias(name) for name, column in helper_cols.items())
    return df.select(struct("*").alias("row"), *aliased)


def unpack_rows(df: DataFrame, *result_cols: str) -> DataFrame:
    """Expand the ``row`` struct and append ``result_cols``, replacing columns of the same name."""
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in passthrough_cols), *result_cols
    )


def null_safe_key(key: Column | str) -> Column:
    """Wrap a join key in a struct so that nulls compare equal."""
    return named_struct(lit("value"), key)


def exclude_ids(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return rows of ``docs`` whose ``doc_id`` is not in ``excluded``, using a null-safe anti join."""
    ids = materialize(excluded.select(null_safe_key("doc_id").alias("id")).distinct())
    return unpack_rows(
        join_lookup(pack_rows(docs, id=null_safe_key("doc_id")), ids, ["id"], "anti")
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the maximum ``text`` per ``doc_id``. Only duplicates are shuffled in full."""
    counts = docs.select(col("doc_id").alias("id")).dropna().groupBy("id").count()
    duplicate_ids = materialize(counts.filter("count > 1").drop("count"))
    if duplicate_ids.isEmpty():
        return docs
    packed = pack_rows(docs, id=col("doc_id"), text=col("text"))
    max_row = max_by("row", struct("text", content_hash(packed))).alias("row")
    deduplicated = (
        join_lookup(packed, duplicate_ids, ["id"], "semi").groupBy("id").agg(max_row)
    )
    return unpack_rows(join_lookup(packed, duplicate_ids, ["id"], "anti")).union(
        unpack_rows(deduplicated)
    )
