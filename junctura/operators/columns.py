"""Schema-agnostic column helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import to_json, xxhash64


def with_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown on the given parsed columns, moving them to the end of the schema.

    Spark pushes a filter below a projection by inlining the projected expressions, which repeats
    the parsing for every reference. The filter cannot be pushed below a single-row generator.
    """
    packed = df.selectExpr("*", f"struct({', '.join(columns)}) AS _row").drop(*columns)
    return packed.selectExpr("* EXCEPT (_row)", "inline(array(_row))")


def content_hash(df: DataFrame) -> Column:
    """Hash the whole row. Maps and variants are serialized to JSON because Spark cannot hash them."""
    unhashable_cols = {
        name for name, dtype in df.dtypes if "map<" in dtype or "variant" in dtype
    }
    return xxhash64(
        *(to_json(name) if name in unhashable_cols else name for name in df.columns)
    )
