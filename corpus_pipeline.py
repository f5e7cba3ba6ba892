"""Build training shards from raw documents: ``spark-submit corpus_pipeline.py TABLES OUTPUT``.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of Parquet tables,
and processes the full output of the previous stage. All but the last preserve the input columns.
Edge cases are handled as documented by each stage's operator, and every stage accepts empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from junctura.llm.decontamination import decontaminate
from junctura.llm.language import TextModel, drop_unidentified
from junctura.llm.near_duplicates import drop_near_duplicates
from junctura.llm.queries import SHARDS, read_corpus_table, training_mix
from junctura.llm.sharding import assign_shards, write_shards
from junctura.llm.shingles import ShingleSimilarity
from junctura.session import build_session
from junctura.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match no corpus language, including those with null or empty text.

    ``lang`` provides the model's training labels and the declared language tag; ``source`` is used
    as the host. Either may be null, but if no row has a ``lang``, the model has no languages and
    all rows are dropped. If a row is rejected, all rows with the same id are dropped.
    """
    return drop_unidentified(docs, TextModel.fit(docs), host="source", declared="lang")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% five-word shingle similarity).

    Exact duplicate rows are deduplicated. Rows with a null id or no words are kept.
    """
    return drop_near_duplicates(docs, ShingleSimilarity(threshold=0.8, shingle_words=5))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item anywhere in their text.

    Null and empty texts are kept. Rows with the same id, including null, are dropped together.
    """
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times so that every source meets its target.

    Null is treated as a separate source, documents with no words are dropped, and duplicate rows
    are sampled identically.
    """
    return training_mix(docs).apply(docs)


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a ``size``, ``shard`` and ``slot`` to every row, including duplicates.

    Null ids sort first, and a null text counts as a header only. Existing columns with these names
    are overwritten.
    """
    return assign_shards(docs, SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session("corpus-pipeline"), args.tables), args.output)


if __name__ == "__main__":
    main()
