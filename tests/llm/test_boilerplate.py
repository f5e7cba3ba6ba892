from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from junctura.llm import markup, queries
from junctura.llm.boilerplate import remove_boilerplate
from tests.build import make_df
from tests.compare import explain_plan, collect_sorted_rows
from tests.llm.corpus import with_clashing_columns, without_clashing_columns

PAGES_SCHEMA = "page_id bigint, host string, text string"


def test_removes_lines_by_per_host_document_frequency(spark, as_if_large):
    rng = Random(1)
    pages = [
        (
            n,
            host,
            "\n".join(f"{int(rng.paretovariate(0.5))}".rjust(n % 4) for _ in range(9)),
        )
        for n, host in enumerate(
            ["big"] * 90 + ["mid"] * 45 + ["tiny"] * 3 + [None] * 12
        )
    ]
    pages_per_host = Counter(host for _, host, _ in pages)
    pages_per_line = Counter(
        (host, line) for _, host, text in pages for line in set(text.split())
    )

    def should_keep(host, line) -> bool:
        count = pages_per_line[host, line.strip()]
        return host is None or count < 3 or count / pages_per_host[host] <= 0.2

    retained_lines = [
        [line for line in text.split("\n") if should_keep(host, line)]
        for _, host, text in pages
    ]
    expected = [
        (*p[:2], "\n".join(lines), 9, 9 - len(lines))
        for p, lines in zip(pages, retained_lines)
    ]
    assert (
        collect_sorted_rows(
            remove_boilerplate(make_df(spark, PAGES_SCHEMA, pages), 0.2)
        )
        == expected
    )


def test_handles_null_empty_duplicate_and_long_pages(spark):
    long_text = "\n".join(map(str, range(100_000)))
    pages = [
        (1, "a", "menu\ntie\n\nmenu\r\nown"),
        (1, "a", "menu\ntie\n\nmenu\r\nown"),
        (None, "a", "\nmenu"),
        (4, "a", None),
        (5, "a", ""),
        (6, None, "menu"),
        (7, "b", long_text),
        (8, "b", f"{long_text}\nlast"),
    ]
    pages_df = with_clashing_columns(make_df(spark, PAGES_SCHEMA, pages)).selectExpr(
        "*", "'old' AS N_Lines"
    )
    actual = without_clashing_columns(
        remove_boilerplate(pages_df, max_share=0.4, min_pages=2)
    )
    assert Counter(tuple(row.values()) for row in actual) == {
        (1, "a", "tie\n\nown", 5, 2): 2,
        (None, "a", "", 2, 1): 1,
        (4, "a", None, 0, 0): 1,
        (5, "a", "", 0, 0): 1,
        (6, None, "menu", 1, 0): 1,
        (7, "b", "", 100_000, 100_000): 1,
        (8, "b", "last", 100_001, 100_000): 1,
    }


def test_handles_empty_input_and_rejects_invalid_max_share(spark):
    assert (
        collect_sorted_rows(remove_boilerplate(make_df(spark, PAGES_SCHEMA, []))) == []
    )
    with pytest.raises(ValueError, match="max_share"):
        remove_boilerplate(make_df(spark, PAGES_SCHEMA, []), max_share=0)


def test_extracts_host_language_and_visible_text(spark):
    # Synthetic URLs and HTML pages.
    cases = [
        (
            "HTTP://me:pw@WWW.Example.com.:80/a@b",
            "<html class=x LANG='de-AT'><p>a<b>b</b><br/>c",
        ),
        (
            "//example.org?x",
            '<script>"</p>"</SCRIPT>1 < 2<!-- <p>x --> &amp;lt; &copy;<li> </li>',
        ),
        ("http://[::1]:8/", "<pre>a</pre><param>b<style>never closed<p>c"),
        ("no address", ""),
        (None, None),
    ]
    extracted_df = make_df(spark, "url string, html string", cases).select(
        markup.extract_host("url"),
        markup.extract_declared_language("html"),
        markup.extract_visible_text("html"),
    )
    assert [tuple(row) for row in extracted_df.collect()] == [
        ("www.example.com", "de-AT", "ab\nc"),
        ("example.org", None, "1 < 2 &lt; ©"),
        ("[::1]", None, "a\nb"),
        (None, None, ""),
        (None, None, None),
    ]


def test_cleans_crawled_pages_without_python_udfs(spark, data_root):
    cleaned_df = queries.pages_without_boilerplate(spark, f"{data_root}/sf0.01")
    assert "Python" not in explain_plan(cleaned_df) and "Arrow" not in explain_plan(
        cleaned_df
    )
    num_pages, num_removed, num_lines = cleaned_df.selectExpr(
        "count(*)", "sum(n_removed)", "sum(n_lines)"
    ).first()
    assert (
        num_pages
        == queries.read_corpus_table(spark, f"{data_root}/sf0.01", "pages").count()
    )
    assert 0 < num_removed < num_lines / 2
