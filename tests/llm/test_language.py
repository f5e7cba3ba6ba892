from __future__ import annotations

from random import Random

import pytest

from junctura.llm import markup, queries
from junctura.llm.language import TextModel, drop_unidentified, identify_languages
from tests.build import make_df
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    SYLLABLES,
    random_text,
    with_clashing_columns,
    without_clashing_columns,
)

PAGES_SCHEMA = "doc_id bigint, host string, declared string, text string"

# The only syllable shared by all the synthetic languages.
AMBIGUOUS = "on"


@pytest.fixture(scope="module")
def model(spark) -> TextModel:
    rng = Random(13)
    examples = [
        (lang.upper(), random_text(rng, 100, lang))
        for lang in SYLLABLES
        for _ in range(40)
    ]
    edge_cases = [(None, "abc"), ("fr", None), ("it", ""), ("pt", "123")]
    return TextModel.fit(
        make_df(spark, "lang string, text string", examples + edge_cases),
        per_language=30,
    )


def test_model_identifies_held_out_samples_from_text_alone(model):
    rng = Random(14)
    assert model.languages == ("de", "en", "es")
    for index, language in enumerate(model.languages):
        votes = model.votes([random_text(rng, 4, language) for _ in range(200)])
        assert (votes.argmax(axis=1) == index).mean() >= 0.99


def test_fit_learns_language_with_only_duplicate_examples(spark):
    duplicates_df = make_df(
        spark, "lang string, text string", [("de", "schung verei")] * 1000
    )
    assert TextModel.fit(duplicates_df, per_language=1).languages == ("de",)


def test_each_metadata_signal_resolves_ambiguous_text(spark, model, as_if_large):
    rng = Random(15)
    # Fictional hostnames.
    sites = {
        "a.one.com": "en",
        "b.two.com": "de",
        "c.three.com": "es",
        "d.four.cat": "es",
    }
    sites |= {
        "e.five.net": "en",
        "f.six.net": "de",
        "g.seven.co.uk": "de",
        "h.eight.co.uk": "en",
    }
    crawled_pages = [
        (0, host, lang, random_text(rng, 30, lang))
        for host, lang in sites.items()
        for _ in range(40)
    ]
    cases = [
        (1, "b.two.com", None, AMBIGUOUS),
        (2, "new.one.com", None, AMBIGUOUS),
        (3, "new.site.cat", None, AMBIGUOUS),
        (4, "only.site.at", None, AMBIGUOUS),
        (5, "lone.site.com", "ES-mx", AMBIGUOUS),
        (6, "b.two.com", "de", random_text(rng, 30, "en")),
        (7, "new.seven.co.uk", None, AMBIGUOUS),
    ]
    result_df = identify_languages(
        make_df(spark, PAGES_SCHEMA, crawled_pages + cases), model
    ).filter("doc_id > 0")
    expected = ["de", "en", "es", "de", "es", "en", "de"]
    assert collect_sorted_rows(result_df["doc_id", "language", "accepted"]) == [
        (doc_id, language, True) for doc_id, language in enumerate(expected, start=1)
    ]


def test_classifies_edge_cases_and_drops_unidentified_rows(spark, model):
    rng = Random(16)
    german_text = random_text(rng, 20, "de")
    rows = [
        (1, None, None, german_text),
        (1, None, None, german_text),
        (None, "a.com", "x-unknown", german_text),
        (2, "a.com", "en", random_text(rng, 500) + random_text(rng, 200_000, "es")),
        (3, "a.com", "en", None),
        (4, "a.com", "en", ""),
        (5, "a.com", "en", "12 + 30 = 42"),
        (6, "a.com", "en", "совсем другой язык без знакомых слов"),
    ]
    docs_df = with_clashing_columns(make_df(spark, PAGES_SCHEMA, rows))
    predictions = collect_sorted_rows(identify_languages(docs_df, model))
    assert [row[1] for row in predictions] == [
        "de",
        "de",
        "de",
        "es",
        "und",
        "und",
        "und",
        "und",
    ]
    assert all(0.9 < row[2] <= 1 for row in predictions)
    identified_rows = without_clashing_columns(drop_unidentified(docs_df, model))
    assert sorted(str(row["doc_id"]) for row in identified_rows) == [
        "1",
        "1",
        "2",
        "None",
    ]


def test_tie_resolves_to_first_language_and_is_not_accepted(spark, model):
    tied_model = TextModel(("aa", "bb"), model.log_ratios[[0, 0]])
    [row] = identify_languages(
        make_df(spark, PAGES_SCHEMA, [(1, None, None, "schung")]), tied_model
    ).collect()
    assert (row.language, row.accepted) == (
        "aa",
        False,
    ) and 0.45 < row.confidence <= 0.5


def test_detected_page_language_matches_declared_language(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    pages_df = queries.read_corpus_table(spark, data_dir, "pages")
    declared = dict(
        pages_df.select("page_id", markup.extract_declared_language("html")).collect()
    )
    predictions = queries.page_languages(spark, data_dir).collect()
    assert len(predictions) == len(declared)
    assert sum(
        row.language == declared[row.page_id] for row in predictions
    ) >= 0.97 * len(predictions)
