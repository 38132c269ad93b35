"""Tests for main text extraction. All pages are synthetic, and some have deliberately malformed markup."""

import html
import re
import time

import pytest
from hypothesis import given

from roadtally.llm import queries
from roadtally.llm.main_text import extract_main_text, extract_page_text
from roadtally.llm.tables import load
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    assert_columns_preserved,
    text_strategy,
    with_conflicting_columns,
)

NEAR_GOOD_TEXT = "The council met in the hall on the day of the fair, and it was as full as it has been."
GOOD_TEXT = " ".join([NEAR_GOOD_TEXT] * 3)
KEYWORD_SPAM = "cheap flights hotels rentals cruises insurance tickets offers deals vouchers coupons"
NAV_LINKS_HTML = '<div><a href="/">Home</a> <a href="/news">News</a></div>'


def paragraphs(*texts: str) -> str:
    return "".join(f"<p>{text}</p>" for text in texts)


@pytest.mark.parametrize(
    "page, kept",
    [
        (
            NAV_LINKS_HTML + paragraphs(GOOD_TEXT, KEYWORD_SPAM, f"© {GOOD_TEXT}"),
            [GOOD_TEXT],
        ),
        (
            f"{paragraphs(GOOD_TEXT)}<div>Short</div>{paragraphs(GOOD_TEXT)}",
            [GOOD_TEXT, "Short", GOOD_TEXT],
        ),
        (
            f"{paragraphs(GOOD_TEXT)}{NAV_LINKS_HTML}<div>Short</div>{paragraphs(NEAR_GOOD_TEXT)}{NAV_LINKS_HTML}",
            [GOOD_TEXT],
        ),
        (f"{paragraphs(GOOD_TEXT)}<div>Short</div>{NAV_LINKS_HTML}", [GOOD_TEXT]),
        (
            f"{paragraphs(GOOD_TEXT)}<div>Short</div><div>{NEAR_GOOD_TEXT}</div>{NAV_LINKS_HTML}",
            [GOOD_TEXT, "Short", NEAR_GOOD_TEXT],
        ),
        (
            f"{NAV_LINKS_HTML}<h2>Title</h2>{paragraphs(GOOD_TEXT, 'The end.')}{NAV_LINKS_HTML}",
            ["Title", GOOD_TEXT, "The end."],
        ),
        (
            NAV_LINKS_HTML + paragraphs(NEAR_GOOD_TEXT) + NAV_LINKS_HTML,
            [NEAR_GOOD_TEXT],
        ),
        (NAV_LINKS_HTML, []),
    ],
)
def test_classifies_blocks_by_content_then_context_without_semantic_tags(page, kept):
    assert extract_page_text(page) == "\n\n".join(kept)


@pytest.mark.parametrize("container", ["main", "div"])
@pytest.mark.parametrize("story", [[GOOD_TEXT] * 2, [NEAR_GOOD_TEXT] * 6])
@pytest.mark.parametrize("heading, n_cards", [("h1", 1), ("h3", 3)])
def test_keeps_main_content_next_to_article_cards(container, story, heading, n_cards):
    teaser = (
        "A bridge is to be built over the river, and it will be open in the spring."
    )
    cards = (
        f"<article><{heading}>Card</{heading}>{paragraphs(teaser)}</article>" * n_cards
    )
    page = f"{NAV_LINKS_HTML}<{container}><h2>Title</h2>{paragraphs(*story)}</{container}>{NAV_LINKS_HTML}{cards}{paragraphs(KEYWORD_SPAM)}"
    content_blocks = [
        block
        for block in extract_page_text(page).split("\n\n")
        if block not in ("Card", teaser)
    ]
    assert content_blocks == ["Title", *story]


def test_removes_boilerplate_regardless_of_text_quality():
    boilerplate = "".join(
        f"<{tag} {attributes}>{paragraphs(GOOD_TEXT)}</{tag}>"
        for tag, attributes in [
            *((tag, "") for tag in ("nav", "aside", "footer", "form", "noscript")),
            *(
                ("div", attribute)
                for attribute in (
                    "class='top ad'",
                    'id="cookie-notice"',
                    "class=comments",
                    "hidden",
                )
            ),
        ]
    )
    article = f"<header><h1>Title</h1>By Nobody</header>{paragraphs('One.')}{boilerplate}{paragraphs(KEYWORD_SPAM)}{NAV_LINKS_HTML}"
    page = f"<body class='nav-open'><header>{GOOD_TEXT}</header><div class=has-sidebar><article>{article}</article>"
    assert extract_page_text(page + boilerplate) == f"Title\n\nOne.\n\n{KEYWORD_SPAM}"


@pytest.mark.parametrize(
    "wrapper", ["<form id=page>", "<div class=content-sidebar-wrap>", "<nav>"]
)
@pytest.mark.parametrize("content", ["article", "div"])
def test_keeps_article_when_boilerplate_element_wraps_page(wrapper, content):
    article = f"<{content}><h1>Title</h1>{paragraphs(GOOD_TEXT, GOOD_TEXT)}</{content}>"
    page = f"{wrapper}{NAV_LINKS_HTML}{article}<div class=comments>{paragraphs(GOOD_TEXT)}</div><footer>{GOOD_TEXT}</footer>"
    assert extract_page_text(page) == f"Title\n\n{GOOD_TEXT}\n\n{GOOD_TEXT}"


def test_large_sibling_boilerplate_is_not_treated_as_page_wrapper():
    assert (
        extract_page_text(
            f"<header><h1>Site</h1>{paragraphs(GOOD_TEXT)}</header><article>Brief.</article>"
        )
        == "Brief."
    )
    assert (
        extract_page_text(
            f"<h1>Title</h1><div class=comments>{paragraphs(GOOD_TEXT, GOOD_TEXT)}</div>"
        )
        == ""
    )


def test_strips_markup_and_decodes_character_references():
    page = """<TITLE>no</TITLE><article><script>var end = "</p></article>";</script><!-- <p>no</p> -->
        <p title="a > b"><b>Fish &amp;\n ch<i>i</i>ps&nbsp;&#x1F600;<br>1 < 2 &lt;p&gt;
        <p>Next<br> <br>Last</i></span>"""
    assert extract_page_text(page) == "Fish & chips 😀 1 < 2 <p>\n\nNext\n\nLast"


@pytest.mark.parametrize(
    "piece",
    ["<a ", "<!--", '<a b="', "<div>", "</p>", "<b><p>", "<script>", "9", "<p>x"],
)
def test_parses_long_malformed_pages_in_linear_time(piece):
    start_time = time.process_time()
    extract_page_text("<![odd]>&#" + piece * 50_000)
    assert time.process_time() - start_time < 10


@given(
    text_strategy(
        *"<>/\"'=& x", "<p", "<article>", "</", "<!--", "a", "br", "nav", "&#", "li"
    )
)
def test_normalizes_block_whitespace_for_arbitrary_markup(page):
    text = extract_page_text(page)
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n\n")
    )


def test_query_extracts_article_from_every_sample_page(spark, corpus_dir):
    expected = []
    for page_id, url, page in load(spark, corpus_dir, "pages").collect():
        blocks = re.split(
            "<p>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        block_texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, block_texts))
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, corpus_dir), expected)


def test_handles_edge_case_rows(spark):
    edge_cases = [
        (None, ""),
        ("", ""),
        (GOOD_TEXT, GOOD_TEXT),
        (GOOD_TEXT, GOOD_TEXT),
        (paragraphs(GOOD_TEXT) * 5000, "\n\n".join([GOOD_TEXT] * 5000)),
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame([row[:1] for row in edge_cases], "html string"),
        "text",
        "block",
    )
    result = extract_main_text(pages)
    assert result.select("html", "text").collect() == edge_cases
    assert_columns_preserved(result, "block")
    assert extract_main_text(pages.limit(0)).collect() == []
