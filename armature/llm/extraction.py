"""Main text of web pages from flat text blocks and a decision tree.

A page is cut at its block-level tags into a flat list of text blocks.  Each is
described by its words and link density, those of its neighbours, and what the
markup says about the place it stands in.  A small decision tree, trained on
the labelled blocks below, tells article text from the rest.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))"
    r"|<(script|style|noscript|template|textarea|iframe|svg|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/a-z][^>]*(?:>|\Z)",
    re.I | re.S,
)
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var wbr img".split())
_VOID = frozenset("br hr img input link meta wbr area base col embed source track".split())
_ARTICLE = frozenset(["article", "main"])
_ASIDE = frozenset("nav footer aside header menu dialog".split())
#: Elements that hold controls, or, where a page puts everything into one or never closes it, the article.
_CONTROLS = frozenset("form button select".split())
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
#: Words in a class, id or role that name reader comments.
_COMMENTS = re.compile(r"comments?(?:list|box|area|form|section|thread|wrap)?|repl(?:y|ies)(?:box|list|form|area)?|feedback|disqus|discussion")
#: Words that name another place beside the article, and at times a part of it.
_ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent notice alert newsletter subscribe signup "
    "sidebar menu nav navbar navigation breadcrumb breadcrumbs footer share sharing social related "
    "recommended popup modal overlay search login contentinfo complementary masthead".split()
)

#: Places beside the article that are told apart within each other.
DEEPEST = 30

FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "in_article", "beside")
#: Of equally good questions the tree asks the first: about the block's place, then about itself, then about its neighbours.
PREFERRED = (7, 6, 1, 0, 3, 5, 2, 4)
#: Labelled blocks: the features in this order, then 1 for article text.  in_article is 1 inside an article or main
#: element; beside is 1 in a menu, header, footer, sidebar, advert, notice, form or comment section, and outside the
#: article element of a page that has one.
LABELLED = (
    (60, 0.0, 45, 0.0, 52, 0.0, 1, 0, 1), (8, 0.0, 0, 0.0, 60, 0.0, 1, 0, 1), (3, 0.0, 40, 0.0, 35, 0.0, 1, 0, 1),
    (1, 0.0, 9, 0.0, 0, 0.0, 1, 0, 1), (25, 0.2, 30, 0.0, 12, 0.1, 1, 0, 1), (140, 0.0, 1, 1.0, 6, 0.0, 1, 0, 1),
    (4, 1.0, 50, 0.0, 48, 0.0, 1, 0, 1), (2, 0.0, 1, 1.0, 3, 0.0, 1, 0, 1), (12, 0.0, 14, 0.0, 9, 0.0, 1, 0, 1),
    (9, 0.0, 48, 0.0, 6, 1.0, 1, 0, 1), (2, 0.0, 55, 0.0, 1, 1.0, 1, 0, 1), (5, 0.0, 2, 1.0, 9, 0.9, 1, 0, 1),
    (13, 0.1, 30, 0.0, 2, 1.0, 1, 0, 1), (3, 0.0, 0, 0.0, 12, 0.8, 1, 0, 1), (7, 0.0, 6, 0.0, 3, 1.0, 1, 0, 1),
    (18, 0.0, 60, 0.0, 22, 0.0, 1, 1, 0), (5, 0.0, 80, 0.0, 0, 0.0, 1, 1, 0), (35, 0.1, 90, 0.0, 33, 0.0, 1, 1, 0),
    (1, 1.0, 1, 1.0, 1, 1.0, 0, 1, 0), (14, 0.0, 1, 1.0, 8, 0.0, 0, 1, 0), (9, 0.0, 70, 0.0, 0, 0.0, 0, 1, 0),
    (40, 0.0, 2, 1.0, 60, 0.0, 0, 1, 0), (6, 0.0, 0, 0.0, 50, 0.0, 0, 1, 0), (30, 0.0, 60, 0.0, 0, 0.0, 0, 1, 0),
    (2, 1.0, 2, 1.0, 2, 1.0, 0, 1, 0), (75, 0.0, 1, 1.0, 9, 0.0, 0, 1, 0),
    (55, 0.0, 48, 0.0, 61, 0.0, 0, 0, 1), (33, 0.05, 7, 0.0, 40, 0.0, 0, 0, 1), (7, 0.0, 4, 0.9, 58, 0.0, 0, 0, 1),
    (90, 0.0, 2, 1.0, 3, 1.0, 0, 0, 1), (22, 0.0, 64, 0.0, 5, 1.0, 0, 0, 1), (9, 0.0, 38, 0.0, 44, 0.0, 0, 0, 1),
    (3, 0.0, 2, 1.0, 60, 0.0, 0, 0, 1), (2, 0.0, 44, 0.0, 52, 0.0, 0, 0, 1), (4, 0.0, 35, 0.0, 28, 0.1, 0, 0, 1),
    (2, 1.0, 2, 1.0, 2, 1.0, 0, 0, 0), (3, 1.0, 50, 0.0, 2, 1.0, 0, 0, 0), (12, 0.8, 3, 1.0, 6, 0.7, 0, 0, 0),
    (2, 1.0, 2, 1.0, 40, 0.0, 0, 0, 0), (2, 1.0, 45, 0.0, 2, 1.0, 0, 0, 0), (6, 1.0, 3, 1.0, 30, 0.0, 0, 0, 0),
    (4, 0.0, 2, 1.0, 3, 1.0, 0, 0, 0), (20, 0.6, 4, 1.0, 5, 1.0, 0, 0, 0), (3, 0.0, 0, 0.0, 2, 1.0, 0, 0, 0),
    (28, 0.0, 40, 0.0, 31, 0.0, 0, 1, 0), (66, 0.0, 55, 0.0, 12, 0.0, 0, 1, 0), (2, 1.0, 1, 1.0, 1, 1.0, 0, 1, 0),
)


@dataclass
class Node:
    """A question (feature at most ``cut``?) with its two branches, or an answer."""

    answer: bool
    feature: int = -1
    cut: float = 0.0
    low: Node | None = None
    high: Node | None = None

    def __call__(self, row: tuple) -> bool:
        node = self
        while node.feature >= 0:
            node = node.low if row[node.feature] <= node.cut else node.high
        return node.answer


def grow_tree(x: np.ndarray, y: np.ndarray) -> Node:
    """Split by the question with the least Gini impurity until every leaf has one label."""
    answer = bool(2 * y.sum() >= len(y))
    if y.all() or not y.any():
        return Node(answer)
    best = (np.inf, -1, 0.0)
    for feature in PREFERRED:
        values = np.unique(x[:, feature])
        for cut in (values[1:] + values[:-1]) / 2:
            low = x[:, feature] <= cut
            impurity = sum(len(part) * part.mean() * (1 - part.mean()) for part in (y[low], y[~low]))
            if impurity < best[0] - 1e-9:
                best = (impurity, feature, float(cut))
    if best[1] < 0:
        return Node(answer)
    low = x[:, best[1]] <= best[2]
    return Node(answer, best[1], best[2], grow_tree(x[low], y[low]), grow_tree(x[~low], y[~low]))


@cache
def article_tree() -> Node:
    """The tree trained on ``LABELLED``."""
    table = np.array(LABELLED, float)
    return grow_tree(table[:, :-1], table[:, -1])


def _mark(tag: str, attributes: str, in_article: bool) -> str:
    """``sure`` or ``likely`` if an element stands beside the article, else empty."""
    if tag in _ASIDE and not (tag == "header" and in_article):
        return "sure"
    if tag in ("body", "html", "article", "main"):
        return ""
    names = re.split(r"[^a-z]+", " ".join(m.strip("\"'") for m in _NAMED.findall(attributes)).lower())
    if any(map(_COMMENTS.fullmatch, names)):
        return "sure"
    return "likely" if tag in _CONTROLS or not _ASIDE_NAMES.isdisjoint(names) else ""


@dataclass(frozen=True)
class Place:
    """Where a block stands: its innermost article element (0: none), and the menus, sidebars and the like around the block and around that element.

    Each of those has a number, which is negative if only a name or a control speaks for it.
    """

    article: int = 0
    marks: tuple[int, ...] = ()
    outer_marks: tuple[int, ...] = ()


def text_blocks(page: str) -> list[tuple[str, int, int, Place]]:
    """Text, words, linked words and place of each text block, in page order."""
    blocks, parts, linked = [], [], [0]
    open_tags: list[tuple[str, Place]] = []
    links = at = articles = marks = 0

    def close() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append((text, text.count(" ") + 1, min(linked[0], text.count(" ") + 1), open_tags[-1][1] if open_tags else Place()))
        parts.clear()
        linked[0] = 0

    def add(text: str) -> None:
        parts.append(text)
        if links:
            linked[0] += len(text.split())

    for token in _TOKEN.finditer(page):
        add(page[at : token.start()])
        at = token.end()
        ending, tag, attributes = token[2], (token[3] or "").lower(), token[4]
        if not tag:
            if token[1]:
                close()
            continue
        if tag == "a":
            links = 0 if ending else 1
        if tag in _INLINE:
            continue
        close()
        if ending:
            depth = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == tag), None)
            if depth is not None:
                del open_tags[depth:]
                links = 0
        elif tag not in _VOID and tag != "p":
            place = open_tags[-1][1] if open_tags else Place()
            if tag in _ARTICLE:
                articles += 1
                place = Place(articles, place.marks, place.marks)
            elif len(place.marks) < DEEPEST and (mark := _mark(tag, attributes, place.article > 0)):
                marks += 1
                place = Place(place.article, (*place.marks, marks if mark == "sure" else -marks), place.outer_marks)
            open_tags.append((tag, place))
    add(page[at:])
    close()
    return blocks


def _mistaken_marks(blocks: list[tuple[str, int, int, Place]]) -> set[int]:
    """Likely marks that hold nearly all text of the page, which so must be its article."""
    mistaken: set[int] = set()
    while True:
        free, held = 0, {}
        for _, words, linked, place in blocks:
            marks = [m for m in place.marks if m not in mistaken]
            if not marks:
                free += words - linked
            elif max(marks) < 0:
                held[marks[0]] = held.get(marks[0], 0) + words - linked
        widest = max(held, key=held.get, default=0)
        if not widest or held[widest] <= 4 * free:
            return mistaken
        mistaken.add(widest)


def _in_article_and_beside(blocks: list[tuple[str, int, int, Place]]) -> list[tuple[bool, bool]]:
    """Whether each block is in the page's article, and whether it is beside it.

    Article elements also hold comments and teasers, and a wrapper named after
    a sidebar may hold the whole page.  So the article elements count that stand
    in the fewest such places, among those of some length, and only if one of
    them has as many unlinked words as the text outside article elements.
    """
    mistaken = _mistaken_marks(blocks)
    places = [(p.article, *(sum(m not in mistaken for m in own) for own in (p.marks, p.outer_marks))) for *_, p in blocks]
    free_words = [words - linked for _, words, linked, _ in blocks]
    sizes: dict[tuple[int, int], int] = {}
    for size, (article, inner, outer) in zip(free_words, places, strict=True):
        if article and inner == outer:
            sizes[article, outer] = sizes.get((article, outer), 0) + size
    longest = max(sizes.values(), default=0)
    marks = min((m for (_, m), size in sizes.items() if 5 * size >= longest), default=0)
    outside = sum(size for size, (article, inner, _) in zip(free_words, places, strict=True) if not article and inner <= marks)
    if not sizes or max(size for (_, m), size in sizes.items() if m <= marks) < outside:
        return [(False, inner > 0) for _, inner, _ in places]
    return [(article > 0, not article or inner > outer or outer > marks) for article, inner, outer in places]


def main_text(page: str | None) -> str:
    """The article's blocks, joined by single spaces; empty if the page has none."""
    blocks = text_blocks(page or "")
    shape = [(0, 0.0), *((words, linked / words) for _, words, linked, _ in blocks), (0, 0.0)]
    tree, kept = article_tree(), []
    for i, ((text, *_), (inside, beside)) in enumerate(zip(blocks, _in_article_and_beside(blocks), strict=True), 1):
        if tree((*shape[i], *shape[i - 1], *shape[i + 1], int(inside), int(beside))):
            kept.append(text)
    return " ".join(kept)


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page; a null page has the empty text."""

    @F.pandas_udf("string")
    def extracted(documents: pd.Series) -> pd.Series:
        return pd.Series([main_text(d) for d in documents], dtype=object)

    found = pages.select("page_id", "url", extracted(F.col("html").cast("string")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
