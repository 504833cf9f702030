"""Tests for main text extraction from synthetic pages, with and without semantic markup."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from revloom.llm import queries
from revloom.llm.extraction import extract_main_text, extract_page_text, find_text_spans
from tests.comparison import assert_rows_equal
from tests.llm.corpora import make_pages

LONG_TEXT = " ".join(["A sentence of the story."] * 12)
STORY = f"<h1>Title</h1><p>{LONG_TEXT}<p>Short.</p><p>{LONG_TEXT}</p>"
TEXT = f"Title {LONG_TEXT} Short. {LONG_TEXT}"
MENU_HTML = "<ul>" + '<li><a href="/a?b>c">A section of the site</a>' * 20 + "</ul>"
LAYOUTS = [
    f"<header>{LONG_TEXT}</header><nav>{MENU_HTML}</nav><article>{STORY}</article><aside>{LONG_TEXT}</aside>",
    f"<div>{MENU_HTML}</div><div>Buy now</div><div>{STORY}</div><div>All rights reserved</div>",
    f"<table><tr><td>{MENU_HTML}<td>{STORY}</table><div>We use cookies.</div>",
    f'<div class="has-sidebar">{STORY}<div id="comments"><article>{LONG_TEXT * 9}</article></div></div>',
    f'<article>{STORY}<p class="ad-slot">{LONG_TEXT}<form>{LONG_TEXT}</form><footer>By me</footer></article>',
    f"<form><main>{STORY}</main>{LONG_TEXT}</form>",
    f'<script>"</p><p>{LONG_TEXT}"</script><style>p{{}}</style><!-- <p>{LONG_TEXT} -->{STORY}<p class="cut',
    f'<DIV hidden>{LONG_TEXT}</DIV><div style="display: none">{LONG_TEXT}</div><svg/>{STORY}<script>{LONG_TEXT}',
    "".join(
        f'<div class="line">{line}</div>'
        for line in ("Title", LONG_TEXT, "Short.", LONG_TEXT)
    ),
    f"<article>{STORY}</article><div>{LONG_TEXT * 2}</div><article>Read next: a teaser</article>",
]


@pytest.mark.parametrize("page", LAYOUTS, ids=range(len(LAYOUTS)))
def test_removes_boilerplate(page):
    assert (
        extract_page_text(
            f"<!DOCTYPE html><html><head><title>Site</title></head><body>{page}"
        )
        == TEXT
    )


def test_text_spans_cover_dense_regions():
    lengths = [9, 0, 0, 0, 5, 200, 0, 0, 80, 3, 0, 0, 0, 30]
    assert find_text_spans(lengths, window=3, surge=100, share=0.25) == [range(4, 10)]
    assert find_text_spans([7, 0, 0, 0, 7], 3, 100, 0.25) == [range(0, 1), range(4, 5)]
    assert find_text_spans([], 3, 100, 0.25) == []


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a&amp;b &lt;i&gt; &#233;&#x1F600;&nbsp;&amp;lt; 1 < 2",
            "a&b <i> é😀 &lt; 1 < 2",
        ),
        ("<p> un<b>bro</b>ken\n\t<a>link</a><br>next</i></p>", "unbroken link next"),
        (
            "<article><header><h1><a>Top</a></h1></header>x</article><div>A notice</div>",
            "Top x",
        ),
        ("<p>&#" + "9" * 5000 + ";", "\ufffd"),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, "deep"),
        (f"<nav>{LONG_TEXT}</nav><article></article>", ""),
    ],
    ids=range(6),
)
def test_handles_entities_whitespace_and_malformed_html(page, text):
    assert extract_page_text(page) == text


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from('<p> </p> <div> </div> <a> <nav> < > <!-- & = " x <li>'.split())
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = extract_page_text(" ".join(fragments))
    assert text == " ".join(text.split())


def test_handles_null_empty_large_and_duplicate_pages(spark):
    rows = [(1, None, None), (2, "u", ""), (None, "u", STORY), (None, "u", STORY)]
    result = extract_main_text(make_pages(spark, [*rows, (3, "u", STORY * 4000)]))
    expected = [(1, None, ""), (2, "u", ""), (None, "u", TEXT), (None, "u", TEXT)]
    assert_rows_equal(result, [*expected, (3, "u", " ".join([TEXT] * 4000))])
    assert extract_main_text(make_pages(spark, [])).isEmpty()


def test_extracts_articles_from_sample_pages(spark, sample_data):
    expected = []
    for page in queries.read_table(spark, sample_data, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page.page_id, page.url, text, len(text)))
    assert_rows_equal(queries.main_texts(spark, sample_data), expected)
