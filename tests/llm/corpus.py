"""Small synthetic corpora for tests."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.build import make_df

# Syllables for synthetic languages that only loosely resemble the real ones.
SYLLABLES = {
    "en": ["th", "er", "ing", "and", "ou", "wh", "ly", "ed", "sh", "on"],
    "de": ["sch", "ung", "ei", "ver", "ü", "tz", "keit", "ge", "pf", "on"],
    "es": ["ción", "ñ", "ado", "ll", "os", "que", "ía", "rr", "ja", "on"],
}

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    "row",
    "id",
    "key",
    "part",
    "lines",
    "count",
    "component",
    "label",
    "_salt",
    "a.b `c`",
)


def words(rng: Random, num_words: int, language: str = "en") -> list[str]:
    syllables = SYLLABLES[language]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def random_text(rng: Random, num_words: int, language: str = "en") -> str:
    return " ".join(words(rng, num_words, language))


def make_texts_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, "doc_id bigint, text string", enumerate(texts))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add ``CLASHING_COLUMNS`` as map columns, which Spark can neither hash nor compare."""
    return df.select(
        "*", *(create_map(lit(name), lit(1)).alias(name) for name in CLASHING_COLUMNS)
    )


def without_clashing_columns(df: DataFrame) -> list[dict]:
    """Assert that ``CLASHING_COLUMNS`` are unchanged and return the collected rows without them."""
    rows = df.toArrow().to_pylist()
    assert all(
        row.pop(name) == [(name, 1)] for row in rows for name in CLASHING_COLUMNS
    )
    return rows


def run_duckdb_sql(table_name: str, df: DataFrame, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.register(table_name, df.toArrow())
        return sorted(
            tuple(row.values()) for row in pa.table(connection.sql(sql)).to_pylist()
        )
