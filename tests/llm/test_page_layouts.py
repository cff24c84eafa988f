"""Main text of page layouts that mislead by their markup.  All pages are made up for the tests."""

from __future__ import annotations

import pytest

from armature.llm.extraction import main_text

TEXT = " ".join(f"Sentence number {i} of the article tells what happened next." for i in range(12))
MENU = '<nav><a href="/a">Home</a> <a href="/b">News</a></nav>'
FOOT = "<footer>Imprint and terms of use</footer>"
REMARK = "I do not agree with this at all, and so do many others here."


def page(body: str) -> str:
    return f"<html><head><title>t</title></head><body>{MENU}{body}{FOOT}</body></html>"


@pytest.mark.parametrize("body", [
    f"<form action='/x'><p>{TEXT}</p></form>",
    f"<form><div class='alert'><p>{TEXT}</p></div></form>",
    f"<article><h1></h1><div class='social-science-body'><p>{TEXT}</p></div></article>",
    f"<div class='article-alert'><p>{TEXT}</p></div>",
    f"<div class='ad-free-content'><p>{TEXT}</p></div>",
    f"<div class='post search-result'><p>{TEXT}</p></div>",
    f"<!--><p>{TEXT}</p><!-- end -->",
    f"<!---><p>{TEXT}</p>",
    f"<button><p>{TEXT}</p>",
    f"<div><button>Menu</div><div><p>{TEXT}</p></div>",
    f"<p>{TEXT}</p><div class='user-feedback'><p>{REMARK}</p></div>",
    f"<p>{TEXT}</p><div class='replybox'><p>{REMARK}</p></div>",
    f"<p>{TEXT}</p><section id='comments'>{f'<p>{REMARK}</p>' * 40}</section>",
    f"<div class='cookie-notice'><p>{REMARK * 6}</p></div><article><p>{TEXT}</p></article>",
    f"<form class='search'><select><option>All</option></select><button>Go</button></form><p>{TEXT}</p>",
    f"<div class='content-sidebar-wrap'><div><p>{TEXT}</p></div><div class='sidebar'><p>{REMARK}</p></div></div>",
])
def test_the_article_is_found(body):
    assert main_text(page(body)) == TEXT


@pytest.mark.parametrize("odd", [None, "", "<", "<!--", "<button>", "<form>" * 3000, "<div class='ad'>" * 3000 + "x"])
def test_odd_pages_do_not_fail(odd):
    assert isinstance(main_text(odd), str)
