"""Token alignment against tokens of whole texts, compared byte by byte."""

from __future__ import annotations

import hashlib
import itertools
import os
from collections import Counter

import numpy as np
import pytest

from armature.llm import alignment
from tests.llm.rows import odd_documents, prose

#: Texts made up to hold odd spaces, characters and strings that look like special tokens.
ODD_TEXTS = [
    "a\tb  c", "  x", "x ", "\n\nfoo\n bar", " \n a", "it's 's\n's we'll", "é b c\x00 d", "<|endoftext|> <s> </s><unk>", "a▁b", "日本語 テスト " * 5, "x" * 70_000,
    "\n", "a\n", "<0x41>", "👩‍👩‍👧 ok", "\x1c a \x1cb", " ", "ﬁ ½ é", prose(3, 2500), "1234567 89,10",
]


@pytest.fixture(scope="module")
def files():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def tokens(files, text):
    """Ids and byte ranges of the whole text under both tokenizers, or none if bytes differ."""
    with open(files[0], encoding="utf-8") as a, open(files[1], "rb") as b:
        pair = alignment.paired_tokenizers(a.read(), b.read())
    if not text:
        return None
    out = []
    for ids, table in ((pair.a.encode(" " + text, add_special_tokens=False).ids, pair.a_bytes), (pair.b.encode(text), pair.b_bytes)):
        if b"".join(table[i] for i in ids) != (" " + text).encode():
            return None
        ends = list(itertools.accumulate(len(table[i]) for i in ids))
        out.append([(i, start, end) for i, start, end in zip(ids, [0, *ends], ends, strict=False)])
    return out


def by_hand(a, b):
    """Groups as text, and how often each pair of ids overlaps."""
    both = sorted({end for *_, end in a} & {end for *_, end in b})
    groups = []
    for start, end in zip([0, *both], both, strict=False):
        groups.append("|".join(",".join(str(i) for i, s, e in own if start <= s and e <= end) for own in (a, b)))
    links = Counter()
    j = 0
    for i, s, e in a:
        while b[j][2] <= s:
            j += 1
        k = j
        while k < len(b) and b[k][1] < e:
            links[i, b[k][0]] += 1
            k += 1
    return groups, links


@pytest.mark.parametrize("few_pairs", [10**6, 0])
def test_alignment_equals_whole_texts(spark, files, few_pairs):
    rows = [*odd_documents(), *((100 + i, t) for i, t in enumerate(ODD_TEXTS))]
    docs = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], "doc_id long, text string, links string, row int, pair int")
    cut = [tokens(files, t) for _, t in rows]
    hands = [by_hand(*c) if c else ([], Counter()) for c in cut]
    texts_with = Counter(pair for _, links in hands for pair in links)
    highest = {}
    for (a, _), n in texts_with.items():
        highest[a] = max(highest.get(a, 0), n)
    expected = Counter()
    for (doc_id, _), c, (groups, links) in zip(rows, cut, hands, strict=True):
        best = sum(n for pair, n in links.items() if texts_with[pair] == highest[pair[0]])
        total = sum(n * texts_with[pair] for pair, n in links.items())
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if c else ""
        n_a, n_b = map(len, c) if c else (0, 0)
        expected[doc_id, n_a, n_b, len(groups), links.total(), best, total, digest] += 1
    assert sum(1 for c in cut if not c) >= 4
    found = alignment.align_tokenizers(docs, *files, few_pairs=few_pairs)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert Counter(map(tuple, found.collect())) == expected


def test_empty_table_gives_no_rows(spark, files):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_tokenizers(docs, *files).count() == 0


def test_forgotten_words_give_the_same_result(files, monkeypatch):
    tokens(files, "a")
    with open(files[0], encoding="utf-8") as a, open(files[1], "rb") as b:
        pair = alignment.PairedTokenizers(a.read(), b.read())
    texts = [prose(i, 60) for i in range(5)]
    whole = pair.align(texts)
    monkeypatch.setattr(alignment, "REMEMBERED", 100)
    for text, (sizes, digest, links) in zip(texts, whole, strict=True):
        again = pair.align([text])[0]
        assert again[:2] == (sizes, digest) and np.array_equal(again[2], links)
