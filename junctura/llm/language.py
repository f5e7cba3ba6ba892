"""Language identification by Bayesian fusion of a page's text, declared tag and host.

    posterior ∝ P(text | language) · P(declared tag | language) · P(language | host)

The text likelihood is naive Bayes over character trigrams. Normalised, it is also the page's
soft vote, and the other two factors are estimated by aggregating the votes of all pages.
The host prior is smoothed hierarchically: host towards domain, domain towards top-level domain
(TLD), and TLD towards the corpus. Each level excludes the votes of the level below it, and each
page excludes its own. The text therefore dominates for long pages, while short pages rely more
on the declared tag and the host prior.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    create_map,
    expr,
    lit,
    lower,
    regexp_extract,
    when,
    xxhash64,
)

from junctura.llm.batches import to_list_array, decoded_texts, map_batches
from junctura.llm.rows import exclude_ids
from junctura.llm.samples import sample_per_group
from junctura.llm.words import Characters, segment_ids, trigram_buckets
from junctura.operators.skew import join_lookup
from junctura.sources.scratch import materialize, work_folder

# The standard tag for "undetermined": the text has no letters or matches no known language.
UNDETERMINED = "und"

MAX_LANGUAGES = 256

# Country-code TLDs of countries with one main language, where the TLD and language code differ.
COUNTRY_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cl": "es",
    "cn": "zh",
    "cz": "cs",
    "dk": "da",
    "gr": "el",
    "ie": "en",
    "il": "he",
    "ir": "fa",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nz": "en",
    "se": "sv",
    "tw": "zh",
    "ua": "uk",
    "uk": "en",
    "us": "en",
    "vn": "vi",
}

# Two-level public suffixes, as in example.co.uk.
_TWO_LEVEL_SUFFIX = r"\.(ac|co|com|edu|gov|net|org)\.[a-z]{2}$"

# Smoothing pseudocount: a prior counts as this many pages at the next level down.
PRIOR_PAGES = 8.0

# Prior probability that a declared tag or country-code TLD indicates the correct language.
INITIAL_TAG_RELIABILITY = 0.9

_BUCKET_BITS = 16

# Expected fraction of a text's trigrams that are noise, such as names and codes.
_NOISE = 0.1

# Every letter appears in three trigrams, so divide by this to avoid overcounting evidence.
_OVERLAP = 3


def primary_tag(tag: Column | str) -> Column:
    """Extract the primary language subtag, e.g. ``de`` from ``de``, ``DE-at`` or ``de_CH``.

    Returns null if the tag does not specify a language.
    """
    code = lower(regexp_extract(tag, r"^\s*([A-Za-z]{2,3})(?![A-Za-z])", 1))
    return when(~code.isin("", UNDETERMINED), code)


@dataclass(frozen=True)
class TextModel:
    """Naive Bayes model: log-likelihood ratios against noise, per language and trigram bucket."""

    languages: tuple[str, ...]
    log_ratios: np.ndarray

    @classmethod
    def fit(cls, examples: DataFrame, per_language: int = 500) -> TextModel:
        """Train on at most ``per_language`` full texts per ``lang``, sampled by text hash.

        Rows without a text or a language are ignored. If none remain, the model has no languages.
        """
        labelled = examples.select(primary_tag("lang").alias("lang"), "text")
        labelled = labelled.filter("lang IS NOT NULL").withColumn(
            "draw", xxhash64("text")
        )
        if labelled.select("lang").distinct().count() > MAX_LANGUAGES:
            raise ValueError(f"the examples name more than {MAX_LANGUAGES} languages")
        with work_folder(examples.sparkSession, "languages") as work_dir:
            sample = sample_per_group(labelled, ["lang"], per_language, work_dir)
            batch_counts = map_batches(
                sample, _trigram_counts, "lang string, bucket int, count bigint"
            )
            totals = (
                batch_counts.groupBy("lang", "bucket")
                .agg(expr("sum(count) AS count"))
                .toArrow()
            )
        languages, lang_indices = np.unique(
            totals["lang"].to_numpy().astype(str), return_inverse=True
        )
        counts = np.zeros((len(languages), 1 << _BUCKET_BITS))
        counts[lang_indices, totals["bucket"].to_numpy()] = totals["count"].to_numpy()
        ratios = _NOISE + (1 - _NOISE) * counts / counts.mean(axis=1, keepdims=True)
        return cls(
            tuple(languages.tolist()), (np.log(ratios) / _OVERLAP).astype(np.float32)
        )

    @property
    def classes(self) -> tuple[str, ...]:
        return (*self.languages, UNDETERMINED)

    def votes(self, texts: list[str]) -> np.ndarray:
        """Return each text's likelihoods over ``classes``, normalised to sum to 1."""
        text_indices, buckets = _trigrams(texts)
        scores = np.zeros((len(texts), len(self.classes)))
        for lang_index, log_ratios in enumerate(self.log_ratios):
            scores[:, lang_index] = np.bincount(
                text_indices, log_ratios[buckets], len(texts)
            )
        scores[np.bincount(text_indices, minlength=len(texts)) == 0, :-1] = -np.inf
        likelihoods = np.exp(scores - scores.max(axis=1, keepdims=True))
        return likelihoods / likelihoods.sum(axis=1, keepdims=True)


def identify_languages(
    pages: DataFrame,
    model: TextModel,
    key: str = "doc_id",
    host: Column | str = "host",
    declared: Column | str = "declared",
    min_confidence: float = 0.65,
) -> DataFrame:
    """Return each row's ``key``, ``language``, ``confidence``, ``text_language`` and ``accepted``.

    ``confidence`` is the language's posterior, and ``text_language`` is predicted from the full
    ``text`` alone. A row is accepted if it is in a known language with at least ``min_confidence``.
    Ties are broken alphabetically by language code.

    A text that is null, empty, has no letters or matches no known language is undetermined and
    rejected. Null or unknown tags are ignored, and rows without a host are grouped as one host.
    Null keys are preserved, and duplicate rows each contribute a vote. Other columns are ignored,
    and empty input produces empty output.
    """
    tag = primary_tag(declared)
    df = pages.select(
        col(key).alias("id"),
        coalesce(lower(host), lit("")).alias("host"),
        when(tag.isin(*model.classes), tag).alias("declared"),
        "text",
    )

    def score_batch(batch: pa.RecordBatch) -> list:
        return [
            *batch.columns[:3],
            to_list_array(model.votes(decoded_texts(batch["text"]))),
        ]

    schema = (
        f"id {dict(df.dtypes)['id']}, host string, declared string, votes array<double>"
    )
    page_votes = materialize(map_batches(df, score_batch, schema))
    with work_folder(pages.sparkSession, "languages") as work_dir:
        host_tag_votes = materialize(
            _sum_votes(page_votes, model, "host", "declared"), work_dir
        )
        host_priors = materialize(_host_priors(host_tag_votes, model, work_dir))
        tag_counts = materialize(_tag_counts(host_tag_votes, model))
    joined = join_lookup(page_votes, host_priors, ["host"]).join(
        broadcast(tag_counts), "declared", "left"
    )
    joint_scores = joined.selectExpr(
        "id",
        "votes",
        """transform(votes, (vote, n) -> vote * greatest(of_host[n] - vote, 1e-9)
               * coalesce((with_tag[n] - vote) / (with_any_tag[n] - vote), 1)) AS joint""",
    )
    confidence = expr(
        "array_max(joint) / aggregate(joint, 0D, (total, part) -> total + part)"
    )
    language = _most_likely_language("joint", model)
    return joint_scores.select(
        col("id").alias(key),
        language.alias("language"),
        confidence.alias("confidence"),
        _most_likely_language("votes", model).alias("text_language"),
        ((language != UNDETERMINED) & (confidence >= min_confidence)).alias("accepted"),
    )


def drop_unidentified(docs: DataFrame, model: TextModel, **kwargs) -> DataFrame:
    """Keep the rows whose ``doc_id`` is accepted by ``identify_languages``, with all columns."""
    return exclude_ids(
        docs, identify_languages(docs, model, **kwargs).filter("NOT accepted")
    )


def _trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every trigram whose middle character is a letter."""
    characters = Characters.of(texts)
    is_letter = characters.symbols > ord("9")
    buckets = trigram_buckets(characters.symbols, _BUCKET_BITS)
    return segment_ids(characters.bounds)[is_letter], buckets[is_letter].astype(np.intp)


def _trigram_counts(batch: pa.RecordBatch) -> list:
    languages = batch["lang"].dictionary_encode()
    text_indices, buckets = _trigrams(decoded_texts(batch["text"]))
    keys = languages.indices.to_numpy()[text_indices] << _BUCKET_BITS | buckets
    keys, counts = np.unique(keys, return_counts=True)
    return [
        languages.dictionary.take(keys >> _BUCKET_BITS),
        keys % (1 << _BUCKET_BITS),
        counts,
    ]


def _most_likely_language(column: str, model: TextModel) -> Column:
    return lit(list(model.classes))[array_position(column, array_max(column)) - 1]


def _sum_votes(df: DataFrame, model: TextModel, *keys: str) -> DataFrame:
    """Sum ``votes`` by ``keys``, using decimals so the result is independent of row order."""
    sum_exprs = (
        f"double(sum(CAST(votes[{n}] AS decimal(28, 12))))"
        for n in range(len(model.classes))
    )
    return df.groupBy(*keys).agg(expr(f"array({', '.join(sum_exprs)}) AS votes"))


def _host_priors(
    host_tag_votes: DataFrame, model: TextModel, work_dir: str
) -> DataFrame:
    """Compute ``of_host``: a host's votes plus ``PRIOR_PAGES`` pseudocounts from parent levels."""
    hosts = _sum_votes(host_tag_votes, model, "host").selectExpr(
        "*",
        f"substring_index(host, '.', if(host RLIKE r'{_TWO_LEVEL_SUFFIX}', -3, -2)) AS domain",
        "substring_index(host, '.', -1) AS suffix",
        "true AS corpus",
    )
    hosts = hierarchy = materialize(hosts, work_dir)
    for level in ("domain", "suffix", "corpus"):
        totals = materialize(
            _sum_votes(hosts, model, level).toDF(level, f"in_{level}"), work_dir
        )
        hierarchy = join_lookup(hierarchy, totals, [level])
    language_by_tld = create_map(
        *(lit(code) for pair in COUNTRY_LANGUAGES.items() for code in pair)
    )
    tld_language = coalesce(language_by_tld[col("suffix")], col("suffix"))
    hierarchy = hierarchy.withColumn(
        "native", array_position(lit(list(model.classes)), tld_language) - 1
    )
    prior = _smoothed_share_sql("in_corpus", "in_suffix", f"1 / {len(model.classes)}")
    tld_prior = f"{1 - INITIAL_TAG_RELIABILITY}D * {prior} + {INITIAL_TAG_RELIABILITY}D * int(n = native)"
    prior = f"if(native < 0, {prior}, {tld_prior})"
    prior = _smoothed_share_sql(
        "in_domain", "votes", _smoothed_share_sql("in_suffix", "in_domain", prior)
    )
    return hierarchy.selectExpr(
        "host",
        f"transform(votes, (own, n) -> own + {PRIOR_PAGES}D * {prior}) AS of_host",
    )


def _smoothed_share_sql(parent_col: str, child_col: str, prior: str) -> str:
    """Build SQL for class ``n``'s share of parent minus child votes, smoothed towards ``prior``."""
    parent_total, child_total = (
        f"aggregate({votes}, 0D, (sum, vote) -> sum + vote)"
        for votes in (parent_col, child_col)
    )
    return (
        f"(({parent_col}[n] - {child_col}[n] + {PRIOR_PAGES}D * {prior})"
        f" / ({parent_total} - {child_total} + {PRIOR_PAGES}D))"
    )


def _tag_counts(host_tag_votes: DataFrame, model: TextModel) -> DataFrame:
    """Return smoothed vote totals per declared language, alongside those of all tagged pages."""
    tag_votes = _sum_votes(
        host_tag_votes.filter("declared IS NOT NULL"), model, "declared"
    )
    mislabel_prob = (1 - INITIAL_TAG_RELIABILITY) / max(len(model.languages) - 1, 1)
    return tag_votes.withColumns(
        {
            "all_votes": _sum_votes(tag_votes, model).scalar(),
            "named": array_position(lit(list(model.classes)), col("declared")) - 1,
        }
    ).selectExpr(
        "declared",
        f"""transform(votes, (vote, n) ->
                vote + {PRIOR_PAGES}D * if(n = named, {INITIAL_TAG_RELIABILITY}D, {mislabel_prob}D)) AS with_tag""",
        f"transform(all_votes, vote -> vote + {PRIOR_PAGES}D) AS with_any_tag",
    )
