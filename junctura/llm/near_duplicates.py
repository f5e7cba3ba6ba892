"""Near-duplicate document clustering with a MinHash LSH forest.

1. Documents with identical shingle sets are represented by the one with the smallest id.
2. The forest generates candidate pairs among the representatives.
3. Candidates are verified against their full shingle sets, most likely first. Pairs already in
   the same component are skipped, so a group costs about one comparison per member.
4. Unresolved pairs in the forest's oversized buckets are checked exactly.

Every step writes a table to the shared checkpoint directory, so losing an executor only requires
recomputing one step.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from junctura.llm.batches import encode_texts, map_batches
from junctura.llm.components import connected_components, with_component
from junctura.llm.crowds import find_remaining_links
from junctura.llm.forest import LSHForest
from junctura.llm.rows import deduplicate_by_id, exclude_ids
from junctura.llm.shingles import ShingleSimilarity
from junctura.operators.skew import SkewedKeys, join_lookup
from junctura.sources.scratch import materialize, work_folder

# Each round verifies the best pending candidate per group of these keys; the last verifies all.
_ROUND_KEYS = (["doc_id"], ["own", "other"], ["doc_id", "partner"])


def near_duplicate_groups(
    docs: DataFrame, resemblance: ShingleSimilarity = ShingleSimilarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each document.

    Documents at or above the similarity threshold are linked. Each component is identified by its
    smallest id, which is the document kept. There are no false positive links. A pair exactly at
    the threshold is missed once in a million, and more similar pairs far less often. Texts are
    never truncated.

    A text that is null or has no words has no shingles and no links. Rows with a null id are never
    linked either: they are kept, with a null component. Rows that share an id are deduplicated to
    the one with the greatest text. Other columns are ignored, and empty input produces empty output.
    """
    return _build_groups(deduplicate_by_id(docs.select("doc_id", "text")), resemblance)


def drop_near_duplicates(
    docs: DataFrame, resemblance: ShingleSimilarity = ShingleSimilarity()
) -> DataFrame:
    """Keep one row per group, as chosen by ``near_duplicate_groups``, with all columns."""
    docs = deduplicate_by_id(docs)
    return exclude_ids(docs, _build_groups(docs, resemblance).filter("NOT kept"))


def _build_groups(docs: DataFrame, resemblance: ShingleSimilarity) -> DataFrame:
    texts = docs.select(col("doc_id").cast("long"), "text")
    forest = LSHForest(resemblance)
    with work_folder(docs.sparkSession, "near-duplicates") as work_dir:
        signatures = materialize(forest.sign(texts), work_dir)
        by_digest = signatures.filter("digest IS NOT NULL").groupBy("digest")
        representatives = by_digest.agg(
            expr("min(doc_id) AS first"), expr("count(*) AS copies")
        )
        representatives = materialize(
            representatives.filter("copies > 1").drop("copies"), work_dir
        )
        signatures = join_lookup(signatures, representatives, ["digest"], "left")
        signatures = signatures.withColumn("first", coalesce("first", "doc_id"))
        candidates = forest.neighbours(
            signatures.filter("digest IS NOT NULL AND doc_id = first")
        )
        components = _cluster_candidates(
            materialize(candidates, work_dir), texts, resemblance, work_dir
        )
        clustered = with_component(signatures, "first", components, "component_id")
        kept_sql = "doc_id <=> component_id AS kept"
        return materialize(
            clustered.selectExpr("doc_id", "n_shingles", "component_id", kept_sql)
        )


def _cluster_candidates(
    candidates: DataFrame,
    texts: DataFrame,
    resemblance: ShingleSimilarity,
    work_dir: str,
) -> DataFrame:
    """Return the ``component`` of every representative with at least one verified link."""
    candidate_ids = (
        candidates.selectExpr("explode(array(doc_id, partner)) AS doc_id")
        .dropna()
        .distinct()
    )
    texts = materialize(
        join_lookup(texts, materialize(candidate_ids, work_dir), ["doc_id"], "semi"),
        work_dir,
    )
    pairs = candidates.filter("partner IS NOT NULL").groupBy("doc_id", "partner")
    pending_pairs = materialize(pairs.agg(expr("count(*) AS votes")), work_dir)
    components = pending_pairs.selectExpr("doc_id", "partner AS component").limit(0)
    for keys in _ROUND_KEYS:
        best_pairs = pending_pairs.groupBy(*keys).agg(
            expr("min((-votes, doc_id, partner)) AS best")
        )
        selected_pairs = materialize(
            best_pairs.select("best.doc_id", "best.partner"), work_dir
        )
        links = materialize(_verify_pairs(selected_pairs, texts, resemblance), work_dir)
        components = _merge_components(components, links, work_dir)
        pending_pairs = materialize(
            _pending_candidates(pending_pairs, selected_pairs, components), work_dir
        )
        if pending_pairs.isEmpty():
            break
    oversized_buckets = candidates.filter("root IS NOT NULL").select("doc_id", "root")
    links = find_remaining_links(
        oversized_buckets, texts, components, resemblance, work_dir
    )
    return _merge_components(components, links, work_dir)


def _merge_components(
    components: DataFrame, links: DataFrame | None, work_dir: str
) -> DataFrame:
    if links is None or links.isEmpty():
        return components
    return connected_components(components.union(links), work_dir)


def _pending_candidates(
    candidates: DataFrame, checked_pairs: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the unchecked candidates that span two different components, ``own`` and ``other``."""
    candidates = join_lookup(candidates, checked_pairs, ["doc_id", "partner"], "anti")
    for id_col, component_col in (("doc_id", "own"), ("partner", "other")):
        candidates = with_component(candidates, id_col, components, component_col)
    return candidates.filter("own != other")


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, resemblance: ShingleSimilarity
) -> DataFrame:
    with_texts = pairs
    for join_key, text_col in (("partner", "partner_text"), ("doc_id", "text")):
        text_lookup = texts.selectExpr(f"doc_id AS {join_key}", f"text AS {text_col}")
        with_texts = SkewedKeys.find(pairs, join_key).join(
            with_texts, text_lookup, join_key
        )
    return map_batches(
        with_texts,
        partial(_filter_similar_pairs, resemblance),
        "doc_id bigint, partner bigint",
    )


def _filter_similar_pairs(
    resemblance: ShingleSimilarity, batch: pa.RecordBatch
) -> list:
    shingle_sets = (
        map(resemblance.shingles, encode_texts(batch[c]))
        for c in ("text", "partner_text")
    )
    return (
        batch.select(["doc_id", "partner"])
        .filter(list(map(resemblance.links, *shingle_sets)))
        .columns
    )
