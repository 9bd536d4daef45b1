"""Test main-text extraction from HTML. The pages are synthetic, and some are deliberately malformed."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import table
from tests.support import read_rows, values
from ticketmart.llm import queries
from ticketmart.llm.html_text import extract_main_text, extract_page_text

ARTICLE_TEXT = "The council met on Monday, and after a long debate, it voted to repair the bridge. Work starts in May."
COMMENT_TEXT = "Nice, really! I agree, of course. " * 20
MENU_HTML = "<ul>" + "<li><a href='/x'>Section name</a>" * 12 + "</ul>"
PAGES = {
    "semantic": (
        f"<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><main><article><header><h1>Title</h1>By me</header>"
        f"<div><p>{ARTICLE_TEXT}</div><aside>{COMMENT_TEXT}</aside><h2>Next</h2><ul><li>One<li>Two</ul><footer>Tags</footer>"
        f"</article><section id=comments><article><p>{COMMENT_TEXT}</article></section></main><footer>Legal</footer>",
        f"Title {ARTICLE_TEXT} Next One Two",
    ),
    "named divisions": (
        f"<div class='page has-sidebar'><div id=cookieNotice>We use cookies, sorry.</div><div class=post><h1>Title"
        f"</h1><p>{ARTICLE_TEXT}<div class=ad-slot>Buy now!</div><p>End</div><div class=sidebar><p>{COMMENT_TEXT}</div></div>",
        f"Title {ARTICLE_TEXT} End",
    ),
    "meaningless names": (
        f"<div class=a>{MENU_HTML}</div><div class=b><h1>Title</h1><p>{ARTICLE_TEXT}<p>{ARTICLE_TEXT}<p>Yes.</div>"
        "<div class=c><p>Weather today<p>Lottery numbers<p>Most read</div><div class=d>All rights reserved.</div>",
        f"Title {ARTICLE_TEXT} {ARTICLE_TEXT} Yes.",
    ),
    "table layout": (
        f"<table><tr><td class=l>{MENU_HTML}<td class=m>{ARTICLE_TEXT}<br>{ARTICLE_TEXT}<tr><td>Contact us</table>",
        f"{ARTICLE_TEXT} {ARTICLE_TEXT}",
    ),
    "form around everything": (
        f"<form><div><h1>Title</h1><p>{ARTICLE_TEXT}</p><button>Send</button></div></form><form><p>{COMMENT_TEXT}</form>",
        f"Title {ARTICLE_TEXT}",
    ),
    "wrapper named like furniture": (
        f"<div class='layout sidebar-right'><article><h1>Title</h1><p>{ARTICLE_TEXT}</article>"
        f"<div class=comments><article><p>{COMMENT_TEXT}</article></div></div>",
        f"Title {ARTICLE_TEXT}",
    ),
    "inline markup": (
        "<article><p>Un<b>broken</b> <a href=/x>link</a>,&#32;&lt;p&gt; &amp;amp;\n\t caf&eacute;<!-- <p>no -->"
        "<script>s = '</p>'</script><span style='display: none'>x<span>y</span>z</span>s.<p>Next</article>",
        "Unbroken link, <p> &amp; cafés. Next",
    ),
    "tiny article": (
        f"<div class=ad>{ARTICLE_TEXT}</div><article><p>Hi</article><footer>{ARTICLE_TEXT}",
        "Hi",
    ),
    "no article": (
        f"<title>Title</title><nav>{MENU_HTML}</nav><div class=ad>{ARTICLE_TEXT}</div><article></article>",
        "",
    ),
    "bare text": ("just text & <![odd]> more", "just text & more"),
    "deep nesting": (
        "<div>" * 20_000 + ARTICLE_TEXT + "</span>" * 20_000,
        ARTICLE_TEXT,
    ),
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text_from_each_layout(name):
    page, expected = PAGES[name]
    assert extract_page_text(page) == expected


@settings(database=None, deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/!-[]&#;='\" 9x?",
                "<p>",
                "</p>",
                "<a href",
                "<h1>",
                "<header>",
                "<script",
            ]
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = extract_page_text("".join(fragments))
    assert text == " ".join(text.split())


def test_sample_matches_article_element_text(spark, sample_dir):
    expected = []
    for page in read_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL).group(1)
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert values(
        queries.page_texts(spark, sample_dir), "page_id", "url", "text", "n_chars"
    ) == sorted(expected)


def test_edge_case_rows(spark):
    pages = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", "<p>😀"),
        (3, "u", "<p>😀"),
        (None, "u", "<p>word" * 100_000),
    ]
    assert values(
        extract_main_text(table(spark, "pages", pages)), "page_id", "text", "n_chars"
    ) == [
        (1, "", 0),
        (2, "", 0),
        (3, "😀", 1),
        (3, "😀", 1),
        (None, " ".join(["word"] * 100_000), 499_999),
    ]
    assert extract_main_text(table(spark, "pages", [])).count() == 0
