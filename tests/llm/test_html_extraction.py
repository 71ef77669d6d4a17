"""Test article extraction on synthetic sites and the sample pages."""

import re
from functools import cache
from html import unescape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lowtide.llm import queries
from lowtide.llm.alignment import lcs_positions
from lowtide.llm.html_extraction import extract_main_text
from lowtide.llm.html_lines import parse_lines
from tests.llm.corpus import collect_by_id, generate_text, load_sample_rows, table
from tests.support import rows

PAGE_SCHEMA = "page_id bigint, url string, html string"


def make_non_semantic_page(section: str, *paragraphs: str) -> str:
    """Build a page whose markup does not distinguish the template from the content."""
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return f"<body><div>Welcome to {section}</div><div>Today</div><div>{body}</div><div>Printed in {section}</div>"


def test_sample_matches_article_text(spark, sample_dir):
    expected = {}
    for page_id, url, html in load_sample_rows(
        sample_dir, "pages", ("page_id", "url", "html")
    ):
        article = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        expected[page_id] = (url, text, len(text))
    assert (
        collect_by_id(
            queries.html_extraction(spark, sample_dir), "url", "text", "n_chars"
        )
        == expected
    )


def test_page_diff_detects_template_per_section(spark, many_tasks):
    sections = [f"section{i // 2}" for i in range(120)]
    pages = [
        (
            i,
            f"https://Site.example/{section}/{i}?ref=x",
            make_non_semantic_page(section, generate_text(i, 30)),
        )
        for i, section in enumerate(sections)
    ]
    actual = collect_by_id(
        extract_main_text(table(spark, pages, PAGE_SCHEMA)),
        "text",
        "n_template_lines",
        "n_marked_lines",
    )
    assert actual == {i: (generate_text(i, 30), 3, 0) for i in range(120)}


def test_preserves_duplicate_articles_and_shared_sentences(spark):
    quote = "A sentence that all articles quote."
    articles = [
        [generate_text(seed, 40), quote, generate_text(seed + 0.5, 20)]
        for seed in (1, 2, 2, 3)
    ]
    pages = [
        (i, f"http://a.example/{i}", make_non_semantic_page("news", *article))
        for i, article in enumerate(articles)
    ]
    actual = collect_by_id(extract_main_text(table(spark, pages, PAGE_SCHEMA)), "text")
    assert actual == {i: " ".join(article) for i, article in enumerate(articles)}


def test_markup_rules_remove_page_specific_boilerplate(spark):
    # The menu, ad and comment are synthetic test data.
    html = """<!DOCTYPE html><html><head><title>Title</title><style>p{}</style><script>x = "</p><p>no"</script>
    <body class="has-sidebar"><header>Site</header><ul><li><a href="/">Home</a> | <a href="/b">Blog</a></ul>
    <div id="cookieNotice">We use cookies</div><div class="wrap with-sidebar"><h1>Fish &amp; chips</h1>
    <p title="a > b">One <b>bo</b>ld\n\tword,<!-- not <p>this --> 1 < 2 &#x41;&#66;<br>next<p class="ad">Buy now
    <p>See <a href=x>this</a><span hidden>secret</span>.<form><label>Mail</label><input></form></div>
    <section class="comments"><article><p>First!</p></article></section><aside>More</aside><footer>End"""
    (row,) = extract_main_text(
        table(spark, [(1, "http://a.example/", html)], PAGE_SCHEMA)
    ).collect()
    assert row.text == "Fish & chips One bold word, 1 < 2 AB next See this."


def test_edge_case_rows(spark):
    long_page_lines = [f"line {i}" for i in range(30_000)]
    pages = [
        (1, None, "<p>no address"),
        (2, "http://a.example/2", None),
        (3, "http://a.example/3", ""),
        (4, "::not an address", "🙂 plain"),
        (5, "http://b.example/5", "<p>".join(long_page_lines)),
        (6, "http://b.example/6", "<nav>only a menu</nav>"),
        (7, "http://c.example/", "twice"),
        (7, "http://c.example/", "twice"),
        (None, "http://c.example/x", "no id"),
    ]
    texts = [
        "no address",
        "",
        "",
        "🙂 plain",
        " ".join(long_page_lines),
        "",
        "twice",
        "twice",
        "no id",
    ]
    actual = extract_main_text(
        table(spark, pages, PAGE_SCHEMA).selectExpr("*", "'extra' AS text")
    )
    expected = [(*page[:2], text, len(text)) for page, text in zip(pages, texts)]
    assert rows(actual.select("page_id", "url", "text", "n_chars")) == expected
    assert extract_main_text(table(spark, [], PAGE_SCHEMA)).collect() == []


@pytest.mark.parametrize(
    "piece",
    ["<", "<a", '<a b="', "<!--", "<div>", "<b>", "</i>", "<script", "&#1", "1"],
)
def test_parses_malformed_html_in_linear_time(piece):
    assert parse_lines("start<br>&#1" + piece * 100_000)[0].text == "start"


@given(*[st.lists(st.integers(0, 4), max_size=12)] * 2)
def test_alignment_is_a_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i: int, j: int) -> int:
        if i == len(left) or j == len(right):
            return 0
        return (
            1 + lcs_length(i + 1, j + 1)
            if left[i] == right[j]
            else max(lcs_length(i + 1, j), lcs_length(i, j + 1))
        )

    positions = lcs_positions(left, right)
    remaining = iter(right)
    assert len(positions) == lcs_length(0, 0) and positions == sorted(set(positions))
    assert all(left[position] in remaining for position in positions)
