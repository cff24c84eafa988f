"""Operators that learn or judge, on held-out or planted rows made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from armature.llm import decontamination, extraction, language, quality
from tests.llm.rows import documents, odd_documents, prose

SYLLABLES = {"aa": ["tion", "the", "ing", "and", "ness"], "bb": ["ungen", "sch", "keit", "der", "ver"]}


def speech(lang: str, seed: int, words: int = 40) -> str:
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


def test_held_out_languages_are_recognised(spark):
    rows = [(i, speech(lang, i), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    odd = [(900, None, "aa"), (901, "123 !?", "bb"), (902, "", None), (None, speech("aa", 5), None)]
    table = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    model = language.fit(table)
    found = table.select("doc_id", "lang", language.held_out(F.col("doc_id")).alias("held"), language.prediction(model, table).alias("p")).collect()
    held = [r for r in found if r["held"] and r["doc_id"] < 900]
    assert len(held) > 10
    assert all(r["p"]["lang_pred"] == r["lang"] and not r["p"]["rejected"] for r in held)
    unknown = {r["doc_id"]: r["p"]["lang_pred"] for r in found if r["p"]["rejected"]}
    assert unknown == {900: "und", 901: "und", 902: "und"}
    assert language.fit(table.limit(0)) is None


def test_long_texts_are_learned_whole(monkeypatch):
    seen, subwords = set(), language.subwords
    monkeypatch.setattr(language, "subwords", lambda text: seen.add(text) or subwords(text))
    texts = [speech(lang, i, 12_000) for i, lang in enumerate(["aa", "bb"] * 4)]
    assert min(map(len, texts)) > 1 << 16
    language.train(texts, ["aa", "bb"] * 4)
    assert seen.issuperset(texts)


def test_languages_of_any_size_give_training_rows(spark):
    table = spark.range(40_000_000).select(F.col("id").alias("doc_id"), F.lit("aa").alias("lang"))
    assert 10 < language.training_rows(table, 30).count() < 60
    assert language.training_rows(table.limit(20), 30).count() == 20


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [(1, prose(100, 30)), (2, prose(101, 45)), (3, None), (4, "..."), (2, prose(101, 45))]
    return spark.createDataFrame(items, "item_id long, text string")


def test_benchmark_passages_are_found_and_clean_documents_are_not(spark, benchmark):
    reworded = prose(101, 45).split()
    reworded[3:24:4] = ["other"] * len(reworded[3:24:4])
    rows = [(50, prose(30, 200) + " " + prose(100, 30) + "\n" + prose(31, 90)), (51, prose(32, 70) + " " + " ".join(reworded)), (52, prose(100, 30).upper())]
    table = documents(spark, odd_documents() + rows)
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.contaminated(table, benchmark).collect()}
    assert found == {(50, 1), (51, 2), (52, 1)}
    kept = decontamination.without_benchmark(table, benchmark)
    assert kept.columns == table.columns
    assert kept.count() == table.count() - 3
    assert decontamination.contaminated(table, benchmark.limit(0)).count() == 0
    assert decontamination.contaminated(table.limit(0), benchmark).count() == 0


def test_long_passages_are_found_whole_and_reworded(spark):
    passages = {1: prose(110, 90), 2: prose(111, 400), 3: prose(112, 2500)}
    rows = []
    for i, text in passages.items():
        reworded = text.split()
        for at in range(0, len(reworded) - 6):
            if at % 5 in (1, 3):
                reworded[at] = "other"
        rows += [(i, f"{prose(40 + i, 130)} {text} {prose(50 + i, 70)}"), (10 + i, f"{prose(60 + i, 35)} {' '.join(reworded)}")]
        rows += [(20 + i, " ".join(text.split()[: len(text.split()) // 2]))]
    benchmark = spark.createDataFrame(list(passages.items()), "item_id long, text string")
    found = decontamination.contaminated(documents(spark, rows), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i + k, i) for i in passages for k in (0, 10)}


def test_copies_without_the_rare_words_of_a_passage_are_found(spark):
    common, often_copied = prose(120, 40).split(), prose(121, 40).split()
    common[5:30:8] = ["rareone", "raretwo", "rarethree", "rarefour"]
    often_copied[4:34:6] = ["seldomone", "seldomtwo", "seldomthree", "seldomfour", "seldomfive"]
    benchmark = spark.createDataFrame([(1, " ".join(common)), (2, " ".join(often_copied))], "item_id long, text string")
    edited = [" ".join("other" if w.startswith(("rare", "seldom")) else w for w in words) for words in (common, often_copied)]
    rows = [(i, " ".join(random.Random(i).sample(common[:5] + common[30:] + edited[0].split(), 50))) for i in range(60)]
    rows += [(100, f"{prose(70, 60)} {edited[0]} {prose(71, 20)}")]
    rows += [(200 + i, f"{prose(80 + i, 60)} {edited[1]}") for i in range(30)]
    found = decontamination.contaminated(documents(spark, rows), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(100, 1), *((200 + i, 2) for i in range(30))}


def test_common_share_is_the_longest_common_subsequence():
    rng = random.Random(3)
    for _ in range(50):
        a, b = ([rng.choice([b"x", b"y", b"z"]) for _ in range(rng.randint(1, 12))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        assert decontamination.common_share(a, b) == best[-1][-1] / len(a)


def test_toxic_and_garbled_documents_are_told_from_clean_ones(spark):
    rows, labels = [], []
    for i in range(240):
        text, kind = prose(200 + i, 60), i % 4
        if kind == 0:
            text += " vilewordone vilewordtwo"  # stands for abuse
        if kind == 1:
            text = text.replace(" ", "### ")
        rows.append((i, text, f"host{i % 3}", None if i % 5 else "aa"))
        if i < 160:
            labels.append((i, int(kind != 1), int(kind == 0)))
    odd = [(900, None, None, None), (901, "", "rare", "aa")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, source string, lang string")
    marks = spark.createDataFrame([*labels, (None, 1, None)], "doc_id long, quality int, toxic int")
    found = {r["doc_id"]: r for r in quality.site_posteriors(docs, quality.fit(docs, marks), "source", "lang").collect()}
    assert len(found) == 242
    assert all(found[i]["keep"] == (i % 4 > 1) for i in range(160, 240))
    assert quality.site_posteriors(docs.limit(0), quality.fit(docs.limit(0), marks.limit(0)), "source", "lang").count() == 0


def test_copies_of_a_toxic_text_do_not_push_out_other_toxic_words(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    own = " ".join(f"own{a}{b}" for a in letters for b in letters)
    shared = " ".join(f"vile{a}{b}" for a in letters for b in letters)  # stands for abuse
    rows = [(own, 1)] * 60 + [(f"{prose(i, 20)} {shared}", 1) for i in range(30)] + [(prose(100 + i, 60), 0) for i in range(100)]
    assert set(quality.toxic_words(spark.createDataFrame(rows, "text string, toxic int"))) == set(shared.split())


PAGE = """<!doctype html><html><head><title>T</title><style>p{}</style></head><body class="post">
<header><a href="/">Home</a> The site</header><nav><ul><li><a href="/a">One</a><li><a href="/b">Two</a></ul></nav>
<div class="cookie-notice">We use cookies to make this page better for you and for us all.</div>
<article><h1>A &amp; B</h1><p>First <b>bold</b>
 words&nbsp;here.<p>Second<br>line.</p><div class="ad">Buy now</div><script>var x = "<p>no</p>";</script>
<section id="comments"><p>I liked this article very much, thank you for writing it.</p></section></article>
<aside>Related <a href="/c">story</a></aside><form>Your mail <input></form><footer>&copy; us</footer></body></html>"""


def test_main_text_is_the_article_alone():
    assert extraction.main_text(PAGE) == "A & B First bold words here. Second line."


LONG = "Long enough to be read as the text of the page, with a good number of plain words and no links at all in any of it."


@pytest.mark.parametrize("page", [
    f'<div><p>{LONG}</p><p>{LONG}</p></div><div id="comments"><article><p>I liked this a lot.</p></article><article><p>So did I.</p></article></div>',
    f'<div><p>{LONG}</p><p>{LONG}</p></div><article><a href="/n">The next story</a></article><article><a href="/m">One more</a></article>',
    f'<div class="content-sidebar-wrap"><article><p>{LONG}</p><p>{LONG}</p></article><div class="sidebar"><p>{LONG}</p></div></div>',
    f'<main><div class="with-sidebar"><article><p>{LONG}</p><p>{LONG}</p></article><section id="comments"><article><p>{LONG}</p></article></section></div></main>',
])
def test_main_text_is_found_beside_other_articles_and_in_named_wrappers(page):
    assert extraction.main_text(page) == f"{LONG} {LONG}"


def test_short_article_blocks_before_links_are_kept():
    menu = '<ul><li><a href="/a">Share this</a></li><li><a href="/b">Print</a></li></ul>'
    page = f'<article><h2>Further reading</h2><p><a href="/c">A linked paragraph of some length</a></p><p>{LONG}</p><p>That was all.</p></article><nav>{menu}</nav>'
    assert extraction.main_text(page) == f"Further reading A linked paragraph of some length {LONG} That was all."


def test_pages_without_an_article_element_and_odd_pages(spark):
    text = "Long enough to be read as an article paragraph, with a good number of plain words and no links at all in it."
    menu = "".join(f'<li><a href="/{i}">Link {i}</a></li>' for i in range(5))
    pages = [(1, "u", f"<div><ul>{menu}</ul></div><div><p>{text}</p><p>{text}</p></div><div>{menu}</div>"), (2, "u", None), (3, None, ""), (4, "u", "<article><p>cut off &am"), (4, "u", "<article><p>cut off <b cl")]
    rows = extraction.extract(spark.createDataFrame([(*p, "x") for p in pages], "page_id int, url string, html string, text string")).collect()
    assert [(r["page_id"], r["text"], r["n_chars"]) for r in rows] == [(1, f"{text} {text}", 2 * len(text) + 1), (2, "", 0), (3, "", 0), (4, "cut off &am", 11), (4, "cut off", 7)]
