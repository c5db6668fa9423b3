"""Trained operators: held-out accuracy on the test tables, and odd texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from channelwise.llm import language, pages, quality, tables, toxicity


def labelled(spark, base, label, found):
    rows = found.join(tables.read(spark, base, "labels"), "doc_id").filter(f"held_out and {label} is not null").select("predicted", label)
    return np.array(rows.collect())


def test_toxicity_of_held_out_documents(spark, test_data_dir):
    base = f"{test_data_dir}/sf0.1"
    got = labelled(spark, base, "toxic", toxicity.document_toxicity(spark, base))
    assert (got[:, 0] == got[:, 1]).mean() > 0.96
    assert got[got[:, 1] == 1, 0].mean() > 0.85


def test_quality_of_held_out_documents(spark, test_data_dir):
    base = f"{test_data_dir}/sf0.1"
    got = labelled(spark, base, "quality", quality.document_quality(spark, base))
    assert (got[:, 0] == got[:, 1]).mean() > 0.97


def test_language_of_held_out_documents(spark, test_data_dir):
    base = f"{test_data_dir}/sf0.1"
    rows = language.document_languages(spark, base).join(tables.read(spark, base, "documents").select("doc_id", "lang"), "doc_id")
    right, n = rows.filter("held_out and lang is not null").selectExpr("count_if(lang = lang_pred)", "count(*)").first()
    assert right / n > 0.98


def test_every_labelled_text_takes_part_in_training(spark):
    # Texts made up for this test: each word of label 1 stands in four texts.
    rows = spark.range(7000).selectExpr("id doc_id", "if(id < 6500, concat('bad', id div 4, 'x'), 'good day') text", "'en' lang", "int(id < 6500) label")
    model = toxicity.learn(rows, rows_per_part=2000)
    words = pa.array([f"bad{i}x" for i in range(1625)])
    known = [model.embeddings[toxicity.encode(t, model.buckets).rows[0][0]].any() for t in toxicity.slices(words, max_bytes=1)]
    assert np.mean(known) > 0.9
    assert model.scores(pa.array(["bad7x", "good day"])).round().tolist() == [1, 0]


def test_few_labelled_texts_give_a_model(spark):
    rows = spark.createDataFrame([(None, "bad", None, 1), (1, "good", "en", 0), (1, None, "en", 0), (2, "x", "en", None)], "doc_id long, text string, lang string, label int")
    assert len(toxicity.learn(rows).scores(pa.array(["bad", None]))) == 2
    assert toxicity.learn(rows.filter("label = 0")).scores(pa.array(["bad", None])).max() < 0.5


def test_odd_texts_have_scores():
    texts = pa.array([None, "", "\n", "123 !!", "word", "é" * 5000])
    one_class = toxicity.train(pa.array(["a b", "c"]), np.array([0, 0]))
    assert one_class.scores(texts).max() < 0.5 and toxicity.train(pa.array([], pa.string()), np.array([])).scores(texts).max() < 0.5
    assert len(quality.train(pa.array(["a b", "c !!"]), np.array([1, 0])).scores(texts)) == 6
    assert quality.train(pa.array([], pa.string()), np.array([])).scores(texts).tolist() == [0.0] * 6
    model = language.LanguageModel({"aa": b"the cat sat on the mat " * 9, "bb": "der hund lag auf dem bett ".encode() * 9})
    assert [model.classify(t, h)[0] for t, h in ((None, False), ("12", False), ("the cat sat", True))] == ["und", "und", "aa"]


@pytest.mark.parametrize(("html", "text"), [
    (None, ""), ("", ""), ("plain", "plain"), ("<p>a &amp; b<p>c\n d", "a & b\n\nc d"),
    ("<nav><a href=x>Menu</a></nav><article><h1>Title</h1><p>One <b>bold</b> word.<br>More.<p>Two</article><div class='comments'><p>Nice post, thanks a lot!</div>"
     "<script>var t = '</p>'</script><footer>About us and many other words here</footer>", "Title\n\nOne bold word. More.\n\nTwo"),
])
def test_main_text(html, text):
    assert pages.main_text(html) == text


PARAGRAPHS = [f"{word} " * 99 + word for word in ("one", "two", "three", "four", "five", "six")]


def marked(texts, tag="p"):
    return "".join(f"<{tag}>{t}</{tag}>" for t in texts)


@pytest.mark.parametrize("part", ["section", "div"])
def test_main_text_in_several_parts_is_whole(part):
    halves = marked([marked(PARAGRAPHS[:3]), marked(PARAGRAPHS[3:])], part)
    html = f"<body><div><ul><li><a href=x>Home</a><li><a href=y>News</a></ul></div><div><h1>Title</h1>{halves}</div></body>"
    assert pages.main_text(html) == "\n\n".join(["Title", *PARAGRAPHS])
    quoted = f"<body><div>Before <b>it</b><div>{marked(PARAGRAPHS)}</div>after</div></body>"
    assert pages.main_text(quoted) == "\n\n".join(["Before it", *PARAGRAPHS, "after"])


@pytest.mark.parametrize("before", [
    "<head><title>Name</title><body>", "<head><title>Name</title>", "<title>Name</title>", "<p class=notice>We moved.", "<ul><li class=share>Send<li><a href=x>Home</a></ul>",
    "<table><tr><td class=ad>Buy<tr><td><a href=x>Home</a></table>", "<div><span class=share>Send <span>it</span> on</div>", "<div><svg><path></div>",
    "<ul><li><div class=share>Send</li><li><a href=x>Home</a></li></ul>", "<a class=share href=x>Send<a href=y>Home</a>", "<dl><dt class=promo>New<dd><a href=x>Home</a></dl>",
])
def test_skipped_elements_end_where_html_ends_them(before):
    assert pages.main_text(f"{before}<div>{marked(PARAGRAPHS)}</div>").split("\n\n")[-6:] == PARAGRAPHS
    assert not {"Name", "Send", "Buy", "moved", "New"} & set(pages.main_text(f"{before}<div>{marked(PARAGRAPHS)}</div>").replace(".", "").split())


@pytest.mark.parametrize("wrapper", [
    '<div class="content has-sidebar">{}</div>', '<article class="post category-social">{}</article>', "<form action=x><input name=q><button>Go</button>{}</form>",
    '<div class="related-layout"><article>{}</article></div>', '<article><div class="has-sidebar">{}</div></article>', '<span class="share-page"><div>{}</div></span>',
])
def test_wrappers_marked_like_furniture_keep_the_article(wrapper):
    furniture = "<div class=share>Send this on</div>"
    html = f"<div class=ad>Buy now</div>{wrapper.format(marked(PARAGRAPHS[:3]) + furniture + marked(PARAGRAPHS[3:]))}<div class=related><article>Teaser</article></div>"
    assert pages.main_text(html) == "\n\n".join(PARAGRAPHS)


def test_furniture_longer_than_the_article_is_dropped():
    long = marked(PARAGRAPHS * 2)
    assert pages.main_text(f"<article><p>Short.</article><div class=sidebar>{long}</div>") == "Short."
    assert pages.main_text(f"<div><p>Short.<p>Text.</div><div id=comments>{long}</div>") == "Short.\n\nText."
