"""Operators that work on each document, against plain versions and held-out rows."""

from __future__ import annotations

import os
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from presswire.llm import bpe, language, pages, secrets, toxicity

#: Made-up texts for the tests: null, empty, blank, accents, repeats, long, special-token text.
ODD_TEXTS = [None, "", "  \n\t ", "a", "Été über naïve 日本語 🙂", "same same same", "same same same",
             "word " * 30_000, "x" * 5000, "<|endoftext|> don't  stop\x1c\xa0now"]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, text, "kept", 7) for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, n_tokens int")


def test_tokens_match_the_tokenizers_library(odd):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(bpe.default_vocabulary())
    for row in bpe.encode_texts(odd, bpe.default_vocabulary()).collect():
        want = reference.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == want
        assert (row.n_tokens, row.decoded, row.score) == (len(want), row.text or "", "kept")


def test_secrets_match_plain_search(spark):
    # Made-up credentials for the test.
    texts = ["password = hunter22 and TOKEN:'abc'", "é api_key=abcdef token=token: abcdefg", "AKIA" + "B7" * 8 + " AKIAX",
             "0123456789abcdef01234567", "f" * 23, None, "", "secret=" + "a" * 24, "ſecret=abcdefgh"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    for row in secrets.find_secrets(docs, secrets.BASE_RULES).collect():
        text = row.text or ""
        want = [("assign", *m.span()) for m in assign.finditer(text) if len(m[2]) >= 6]
        want += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        want += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert sorted(tuple(s) for s in row.secrets) == sorted(want)
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(docs, secrets.BASE_RULES).collect()}
    assert masked[7] == "[secret]" and masked[5] is None and masked[4] == "f" * 23


def test_trigram_query_holds_alternatives():
    assert secrets.trigram_query("(abcd|xyz)=") == [{frozenset({b"abc", b"bcd", b"cd="}), frozenset({b"xyz", b"yz="})}]
    assert secrets.trigram_query("[0-9a-f]+") == []


def test_toxicity_separates_held_out_documents(spark, data_root):
    result = toxicity.document_toxicity(spark, os.path.join(data_root, "sf0.1"))
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    right = result.filter("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int")))
    assert right.first()[0] > 0.95


def test_toxicity_of_odd_texts(odd):
    rows = toxicity.score_toxicity(odd, np.zeros(toxicity.BUCKETS, np.float32)).orderBy("doc_id").collect()
    assert [r.score for r in rows] == [0.0] * len(ODD_TEXTS) and rows[0].n_tokens == 7


def test_language_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    right = language.document_languages(spark, sf001).filter("held_out").join(docs, "doc_id").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97


def test_language_of_odd_texts(spark, odd):
    model = language.fit_languages(spark.createDataFrame([("the cat", "en"), ("le chat", "fr")], "text string, lang string"))
    found = {r.doc_id: r.lang_pred for r in language.predict_languages(odd, model).collect()}
    assert found[0] == found[1] == found[2] == "und" and found[5] == found[6] in ("en", "fr")
    untrained = language.fit_languages(odd.limit(0).withColumn("lang", F.lit("en")))
    assert {r.lang_pred for r in language.predict_languages(odd, untrained).collect()} == {"und"}


def test_too_many_languages_are_refused(spark, monkeypatch):
    table = spark.createDataFrame([("a", "x"), ("b", "y"), ("c", None)], "text string, lang string")
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    assert language.fit_languages(table)[0] == ["x", "y"]
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1 languages"):
        language.fit_languages(table.filter("lang IS NOT NULL").union(table.selectExpr("text", "'z'")))


def test_page_text_leaves_out_furniture():
    page = """<html><body><header>Site</header><nav><ul><li>Home</ul></nav><div class="ad">Buy now.</div>
      <article><h1>Title &amp; more</h1><p>First <b>bold</b>
      line, with words.<p>Is.<script>var x = "</p>";</script></article>
      <div id="comments"><p>Nice post, thank you.</p></div><footer>Contact</footer></body></html>"""
    assert pages.main_text(page) == "Title & more\nFirst bold line, with words.\nIs."
    assert pages.main_text("") == "" == pages.main_text("<p></p>")


LONG = "<p>" + "</p><p>".join(["A sentence, with some words, of the main text. " * 5] * 40) + "</p>"


def test_page_text_keeps_short_parts_of_long_articles():
    parts = "<ul><li>One item</li></ul><blockquote><p>A quote</p></blockquote><table><tr><td>A cell</td></tr></table>"
    menu = "<div><ul><li><a href='/'>Start</a></li></ul></div>"
    for page in (f"{menu}<article>{LONG}{parts}</article>", f"{menu}<div class='text'>{LONG}{parts}</div>"):
        lines = pages.main_text(f"<html><body>{page}</body></html>").split("\n")
        assert len(lines) == 43 and lines[-3:] == ["One item", "A quote", "A cell"]


def test_page_text_keeps_marked_parts_with_most_of_the_text():
    for name in ("content has-sidebar", "sidebar-layout", "comments-open"):
        page = f"<body><nav>Menu</nav><div class='{name}'>{LONG}<div class='sidebar'>Aside</div></div></body>"
        assert len(pages.main_text(page).split("\n")) == 40
    titled = f"<body><div class='article-header'><h1>Title</h1></div><div>{LONG}</div></body>"
    assert pages.main_text(titled).startswith("Title\n")
    teaser = f"<body><div>{LONG}</div><article><p>Read this too.</p></article></body>"
    assert pages.main_text(teaser).count("main text") == 200
    discussed = f"<body><article><p>Short, but the article.</p></article><div id='comments'>{LONG}</div></body>"
    assert "Short, but the article." in pages.main_text(discussed)


def test_path_scores_choose_the_text():
    """Made-up article with comments, adverts and parts whose names only look like furniture."""
    comments = f"<div class='commentlist'>{LONG.replace('main', 'readers')}</div>"
    parts = ("<p>Some <span class='ad'>Buy now.</span>thing.</p><div class='adsbox'>An advert, with marks.</div>"
             "<div class='search-and-rescue'><p>Rescued.</p></div><div class='social-policy'>Agreed.</div>")
    page = f"<body><nav><a href='/'>Menu</a></nav><article><h1>Title</h1>{LONG}{parts}{comments}</article><div>Other, site text.</div></body>"
    lines = pages.main_text(page).split("\n")
    assert lines[0] == "Title" and lines[-3:] == ["Some thing.", "Rescued.", "Agreed."] and len(lines) == 44
    everything, little = pages.main_text(page, 0).split("\n"), pages.main_text(page, 0.99).split("\n")
    assert "Menu" in everything and "Other, site text." in everything and "Title" not in little and len(little) == 41


def test_page_text_takes_linear_time_in_depth():
    for part in ("<div>", "<center>", "<span class='ad'>", "<b>", "<li>", "</section><div>"):
        start = time.perf_counter()
        assert pages.main_text(f"<body>{part * 10_000}Text.") == "Text."
        assert time.perf_counter() - start < 1


def test_page_columns_may_have_the_names_of_results(spark):
    table = spark.createDataFrame([("<p>A.</p>", 5, "kept"), (None, 6, None)], "text string, n_chars int, url string")
    assert [tuple(r) for r in pages.extract_pages(table, "text").select("url", "text", "n_chars").collect()] == [("kept", "A.", 2), (None, "", 0)]
