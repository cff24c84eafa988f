"""Phrase mining against a count of every phrase by hand."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from armature.llm import collocations
from tests.llm.rows import odd_documents, prose

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def by_hand(rows, longest, at_least, share, top):
    """Plain counts over all phrases; one dictionary for each language."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", (text or "").translate(LOWER)):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for n in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    result = set()
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= at_least}
        rows_ = []
        for p, a in candidates.items():
            inside = (c for q, c in candidates.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1)))
            if any(100 * c >= share * a for c in inside):
                continue
            score, _, left, right = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            rows_.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows_)[:top], 1):
            result.add((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return result


ROWS = [
    *[("aa" if i % 3 else None, t) for i, t in enumerate([t for _, t in odd_documents()] + [prose(50 + i, 400) for i in range(12)])],
    *[("bb", "New York City, new york\tcity! NEW  york. É É é É É")] * 7,
    ("bb", "ha " * 60),
    ("bb", " \t.,;"),
    ("und", "ran tov ran tov ran tov ran tov ran tov ran tov"),
]


@pytest.mark.parametrize(("longest", "at_least", "share", "top"), [(3, 3, 50, 2000), (4, 2, 60, 25), (2, 10, 50, 5)])
def test_phrases_equal_a_count_by_hand(spark, longest, at_least, share, top):
    docs = spark.createDataFrame([(lang, text, 1, "x", 2) for lang, text in ROWS], "lang string, text string, piece int, word string, id int")
    found = collocations.collocations(docs, longest, at_least, share, top)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    expected = by_hand(ROWS, longest, at_least, share, top)
    assert len(expected) >= 5
    assert {tuple(r) for r in found.collect()} == expected


def test_no_phrases_without_rows_or_repeats(spark):
    docs = spark.createDataFrame([("aa", "one two three"), (None, None)], "lang string, text string")
    assert collocations.collocations(docs).count() == 0
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_scores_of_frequent_phrases_are_exact(spark):
    """Counts whose products pass 64 bits."""
    a, left, right = 9_007_199_254_740_993, 9_007_199_254_740_995, 9_007_199_254_741_001
    phrases = spark.createDataFrame([("aa", "u", 1, left), ("aa", "v", 1, right), ("aa", "u v", 2, a)], "lang string, phrase string, words int, f long")
    row = collocations.lowest_cuts(phrases, 2).first()
    assert (row["a"], row["l"], row["r"], row["score"]) == (a, left, right, 1_000_000 * a * a // (left * right))
