"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url, html),
``benchmark`` (item_id, text), ``labels`` (doc_id, quality, toxic) and ``conversations``. Where a
result can be expressed in SQL, the constant next to the query holds the DuckDB reference SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from junctura.llm import markup
from junctura.llm.boilerplate import remove_boilerplate
from junctura.llm.decontamination import contamination_report
from junctura.llm.language import TextModel, identify_languages
from junctura.llm.mixing import Mix, cyclic_weights, word_count
from junctura.llm.near_duplicates import near_duplicate_groups
from junctura.llm.quality import score_quality
from junctura.llm.sharding import assign_shards, record_bytes
from junctura.llm.shingles import ShingleSimilarity
from junctura.llm.toxicity import ToxicityModel, score_toxicity
from junctura.sources.scratch import materialize
from junctura.sources.tables import table_path

SHARDS = 24
TOXICITY_THRESHOLD = 0.3

# Hold out a quarter of the documents for evaluation. Their labels are never used in training.
HELD_OUT = "crc32(binary(string(doc_id))) % 4 = 2"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def training_mix(docs: DataFrame, size: Column | None = None) -> Mix:
    """Fit a mix with cyclic source weights 5, 2, 1, a 150% word budget and at most two copies."""
    return Mix.fit(
        docs, cyclic_weights(docs, (5, 2, 1)), budget=1.5, max_copies=2, size=size
    )


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's text and remove lines repeated across its site."""
    pages = read_corpus_table(spark, data_dir, "pages").select(
        "page_id",
        markup.extract_host("url").alias("host"),
        markup.extract_visible_text("html").alias("text"),
    )
    return remove_boilerplate(materialize(pages))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each web page's language using a text model trained on the documents."""
    model = TextModel.fit(read_corpus_table(spark, data_dir, "documents"))
    pages = read_corpus_table(spark, data_dir, "pages")
    return identify_languages(
        pages.withColumn("text", markup.extract_visible_text("html")),
        model,
        key="page_id",
        host=markup.extract_host("url"),
        declared=markup.extract_declared_language("html"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.85 on five-word shingles."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), ShingleSimilarity(0.85)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return contamination_report(docs, items)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good quality, along with the per-view scores."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = score_quality(
        docs, _training_labels(spark, data_dir, "quality"), ("source", "lang")
    )
    return scored.selectExpr(
        "doc_id",
        f"{HELD_OUT} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
        "content_score",
        "metadata_score",
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag those at or above ``TOXICITY_THRESHOLD``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = ToxicityModel.fit(docs, _training_labels(spark, data_dir, "toxic"))
    return score_toxicity(docs, model).selectExpr(
        "doc_id",
        f"{HELD_OUT} AS held_out",
        "score",
        f"int(score >= {TOXICITY_THRESHOLD}D) AS predicted",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sizes = materialize(docs.select("doc_id", "source", word_count().alias("size")))
    assigned = training_mix(sizes, col("size")).assign(sizes)
    return assigned.withColumn("taken", expr("size * copies")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies"
    )


SOURCE_MIX_TARGETS_SQL = r"""
    WITH sized AS (
        SELECT doc_id, source,
               coalesce(len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')), 0) AS size
        FROM documents),
    sources AS (
        SELECT source, sum(size)::BIGINT AS source_size,
               [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
        FROM sized GROUP BY source),
    levels AS (
        SELECT (1.5::DOUBLE * sum(source_size) OVER ()
                - 2 * (sum(source_size) OVER filling - source_size))
               / (sum(weight) OVER () - sum(weight) OVER filling + weight) AS per_weight
        FROM sources
        WINDOW filling AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING))
    SELECT doc_id, size, source_size,
           least(2 * source_size, weight * (SELECT max(per_weight) FROM levels)) AS target
    FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source"""


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with a checksum of its text.

    The ``law`` column records that shards are balanced by bytes. ``grown_shard`` is null because
    increasing the shard count would redistribute rows across all shards.
    """
    manifest = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        record_bytes().alias("size"),
        expr("crc32(binary(coalesce(text, ''))) AS text_crc32"),
    )
    return assign_shards(materialize(manifest), SHARDS, col("size")).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


SHARD_PLACES_SQL = f"""
    WITH sized AS (SELECT doc_id, coalesce(strlen(text), 0) + 8 AS size FROM documents),
    placed AS (
        SELECT *, ((2 * sum(size) OVER (ORDER BY doc_id) - size) * {SHARDS}
                   // (2 * sum(size) OVER ()))::INTEGER AS shard
        FROM sized)
    SELECT *, row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot FROM placed"""


def _training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels").filter(f"NOT ({HELD_OUT})")
    return labels.select("doc_id", col(label_col).alias("label"))
