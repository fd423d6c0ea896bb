"""Tests for main text extraction, using synthetic HTML pages."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetgauge.llm.main_text import extract_main_text, main_text
from tests.llm.corpora import collect_multiset, frame

COLUMNS = {"page_id": "int64", "url": "string", "html": "string"}
LONG_PARAGRAPH = " ".join(["A sentence that goes on for a while."] * 8)
NAV_LINKS_HTML = "<ul>" + '<li><a href="/">Section</a>' * 6 + "</ul>"


@pytest.mark.parametrize(
    "furniture",
    [
        f"<nav>{NAV_LINKS_HTML}</nav>",
        f"<header><h1>Site</h1><p>{LONG_PARAGRAPH}</p></header>",
        f"<footer>{LONG_PARAGRAPH * 5}</footer>",
        f"<aside><article><p>{LONG_PARAGRAPH}</p></article></aside>",
        f'<div id="cookieNotice">{LONG_PARAGRAPH}</div>',
        f'<div class="box ad-slot">{LONG_PARAGRAPH}</div>',
        f"<form><p>{LONG_PARAGRAPH}</p><input><button>Send</button></form>",
        f'<script>var p = "</p>{LONG_PARAGRAPH}";</script><style>p {{ margin: 0 }}</style><!-- {LONG_PARAGRAPH} -->',
        f'<section class="comments"><div><p>{LONG_PARAGRAPH * 9}</p></div></section>',
        f'<div style="display: none">{LONG_PARAGRAPH}</div>',
    ],
)
@pytest.mark.parametrize("container", ["article", 'div class="has-sidebar"'])
def test_removes_boilerplate_regardless_of_length(furniture, container):
    article = f"<{container}><h1>Title</h1><p>{LONG_PARAGRAPH}<p>Yes.</{container.split()[0]}>"
    page = f"<html><head><title>Site</title></head><body>{furniture}{article}{furniture}</body>"
    assert main_text(page) == f"Title\n{LONG_PARAGRAPH}\nYes."


def test_extracts_article_from_page_wrapped_in_form():
    comments = (
        f'<div class="comments"><article><p>{LONG_PARAGRAPH * 2}</p></article></div>'
    )
    article = f"<article><h1>Title</h1><p>{LONG_PARAGRAPH}</p></article>"
    page = f"<body><form><nav>{NAV_LINKS_HTML}</nav><p>Sign in.</p>{article}{comments}</form></body>"
    assert main_text(page) == f"Title\n{LONG_PARAGRAPH}"


def test_density_ratios_find_content_without_semantic_markup():
    sidebar = "<div>" + "<p><span><i>Weather</i></span> <b>fine</b></p>" * 4 + "</div>"
    content = f"<div><h2>Title</h2><p>{LONG_PARAGRAPH}</p><p>Short.</p><p>{LONG_PARAGRAPH}</p><p>End.</p></div>"
    page = f"<body>{sidebar}<div>{NAV_LINKS_HTML}</div>{content}<div>{NAV_LINKS_HTML}</div><div>© Someone</div></body>"
    assert main_text(page) == f"Title\n{LONG_PARAGRAPH}\nShort.\n{LONG_PARAGRAPH}\nEnd."


def test_decodes_entities_collapses_whitespace_and_joins_blocks():
    page = (
        "<article><header><h1> Fish &amp;\n chips </h1></header><p>Un<b>believ</b>able &#x263A; "
        '<a href="/">link</a> &amp;lt;<br>next<p class="share">Share this</p><ul><li>a<li>b</ul>'
    )
    assert main_text(page) == "Fish & chips\nUnbelievable ☺ link &lt;\nnext\na\nb"


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*'<>/&#;![]-" a1', "<p>", "</p>", "<div ", "<![", "<a href>"])
    )
)
def test_handles_malformed_html(parts):
    assert "\n\n" not in main_text("".join(parts))


def test_handles_edge_case_rows(spark):
    nested_html = "<div>" * 20_000 + "<p>word</p>" * 20_000
    rows = [
        (1, "u", None),
        (None, None, ""),
        (2, "u", "😀 é"),
        (2, "u", "😀 é"),
        (3, "u", NAV_LINKS_HTML),
    ]
    pages_df = frame(
        spark, COLUMNS, [*rows, (4, "u", nested_html)], ["text", "n_chars"]
    )
    texts = ["", "", "😀 é", "😀 é", ""]
    expected = Counter((*row[:2], text, len(text)) for row, text in zip(rows, texts))
    expected[4, "u", "\n".join(["word"] * 20_000), 99_999] = 1
    assert collect_multiset(extract_main_text(pages_df)) == expected
    assert extract_main_text(frame(spark, COLUMNS, [])).count() == 0
