"""Language, toxicity and main text: held-out accuracy and odd rows."""

from __future__ import annotations

import math
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from datedim.llm.frames import crc_part
from datedim.llm.html_extract import extract_main_text, learn_tag_costs, main_text
from datedim.llm.language_id import LanguageFilters, gram_codes, identify_languages, learn_languages
from datedim.llm.toxicity import SUSPICIOUS, document_scores, learn_toxicity, score_toxicity


@pytest.fixture(scope="module")
def larger(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")


def test_languages_of_held_out_documents(larger, odd_documents, no_documents):
    model = learn_languages(larger.where(crc_part("doc_id", 3) != 1), per_language=800)
    held_out = larger.where((crc_part("doc_id", 3) == 1) & F.col("lang").isNotNull())
    found = identify_languages(held_out, model).join(held_out.select("doc_id", "lang"), "doc_id")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    odd = {r.doc_id: r for r in identify_languages(odd_documents, model).collect()}
    assert all(odd[i].lang_pred == "und" and odd[i].score == 0 for i in (0, 1, 2, 12))
    assert all(0 <= r.score <= 1 for r in odd.values())
    assert identify_languages(no_documents, model).collect() == []


def test_languages_without_labelled_rows(no_documents, odd_documents):
    model = learn_languages(no_documents.withColumn("lang", F.lit("en")))
    assert {r.lang_pred for r in identify_languages(odd_documents, model).collect()} == {"und"}


def test_more_languages_than_a_mask_has_bits(spark):
    # Seventy made-up languages, each with its own words.
    rng = random.Random(70)
    words = [["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(30)] for _ in range(70)]
    rows = [(i, " ".join(rng.choices(words[i % 70], k=40)), f"l{i % 70:02}") for i in range(70 * 6)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = identify_languages(frame.where("doc_id >= 350"), learn_languages(frame.where("doc_id < 350"))).collect()
    assert len(found) == 70 and all(r.lang_pred == f"l{r.doc_id % 70:02}" and not r.in_none for r in found)


def test_filters_agree_with_plain_sets():
    # Invented texts; two languages share some words.
    texts = {"a": "river stone garden window", "b": "fluss stein garten window", "c": "река камень сад окно"}
    counts = {}
    for language, text in texts.items():
        codes, _, _ = gram_codes([text])
        counts[language] = np.unique(codes, return_counts=True)
    grams = {language: set(codes.tolist()) for language, (codes, _) in counts.items()}
    queries = ["garden window stone", "garten fluss", "окно сад", "window", "stein im garten", "123 !?", ""]
    found, scores, none = LanguageFilters.learn(counts).predict(queries)
    for query, language, score, unknown in zip(queries, found, scores, none, strict=True):
        codes = gram_codes([query])[0].tolist()
        hits = {name: sum(c in own for c in codes) for name, own in grams.items()}
        assert language == (max(sorted(hits), key=hits.get) if codes else "und")
        assert unknown == (not codes) and score == pytest.approx(hits.get(language, 0) / max(1, sum(hits.values())), abs=0.01)


@pytest.fixture(scope="module")
def insults() -> list[tuple[int, str, int]]:
    """Invented documents: half of them hold one sentence with a made-up insult."""
    rng = random.Random(2)
    words = ["river", "stone", "garden", "window", "paper", "cloud", "letter", "bridge"]
    sentence = lambda: " ".join(rng.choices(words, k=6)).capitalize() + "."
    rows = []
    for i in range(600):
        parts = [sentence() for _ in range(rng.randint(1, 12))]
        if i % 2:
            parts.insert(rng.randrange(len(parts) + 1), f"You {rng.choice(['grumbok', 'grumbokish'])} {rng.choice(words)}!")
        rows.append((i, " ".join(parts), i % 2))
    return rows


def test_toxic_sentences_are_found(spark, insults):
    frame = spark.createDataFrame(insults, "doc_id long, text string, toxic int")
    model = learn_toxicity(frame.drop("toxic").where("doc_id < 400"), frame.select("doc_id", "toxic"))
    for r in score_toxicity(frame.where("doc_id >= 400"), model).collect():
        assert r.predicted == r.doc_id % 2
        assert len(r.offending) == r.predicted
        for s in r.offending:
            assert "grumbok" in insults[r.doc_id][1][s.begin:s.end]


def test_very_long_harmless_texts_are_not_toxic(spark, insults):
    frame = spark.createDataFrame(insults, "doc_id long, text string, toxic int")
    harmless = " ".join(text for _, text, toxic in insults if not toxic) * 100
    long = spark.createDataFrame([(1, harmless), (2, "Something else entirely. " * 100_000), (3, harmless + insults[1][1])],
                                 "doc_id long, text string")
    model = learn_toxicity(frame, frame)
    assert [r.predicted for r in score_toxicity(long, model).orderBy("doc_id").collect()] == [0, 0, 1]
    for labels in (frame.limit(0), frame.withColumn("toxic", F.lit(None).cast("int"))):
        assert {r.score for r in score_toxicity(long, learn_toxicity(frame, labels)).collect()} == {0.0}


def test_toxicity_learned_from_few_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    documents, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    model = learn_toxicity(documents, labels.where(crc_part("doc_id", 4) != 2))
    held_out = labels.where((crc_part("doc_id", 4) == 2) & F.col("toxic").isNotNull())
    found = score_toxicity(documents, model).join(held_out, "doc_id").groupBy("toxic").agg(F.avg("predicted"))
    share = dict(found.collect())
    assert share[1] > 0.75 and share[0] < 0.05


def test_document_scores_agree_with_plain_products():
    rng = np.random.default_rng(3)
    text, scores = np.sort(rng.integers(0, 40, 300)), rng.random(300) ** 4
    found = document_scores(scores, text, 41)
    for i in range(41):
        own = scores[text == i].tolist()
        harmless = math.prod(1 - s for s in own if s >= SUSPICIOUS)
        assert found[i] == pytest.approx(max([1 - harmless, *own]))


def test_toxicity_of_held_out_documents(spark, data_dir, larger, odd_documents, no_documents):
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    model = learn_toxicity(larger, labels.where(crc_part("doc_id", 4) != 2))
    held_out = labels.where((crc_part("doc_id", 4) == 2) & F.col("toxic").isNotNull())
    found = score_toxicity(larger, model).join(held_out, "doc_id")
    recall, alarms = found.select(F.avg(F.when(F.col("toxic") == 1, F.col("predicted"))),
                                  F.avg(F.when(F.col("toxic") == 0, F.col("predicted")))).first()
    assert recall > 0.85 and alarms < 0.03
    odd = {r.doc_id: r for r in score_toxicity(odd_documents, model).collect()}
    assert all(odd[i].score == 0 for i in (0, 1, 2)) and all(0 <= r.score <= 1 for r in odd.values())
    assert score_toxicity(no_documents, model).collect() == []


#: An invented page with everything that is not part of its article.
PAGE = """<!DOCTYPE html><html><head><title>Site</title><style>p{a:b}</style></head><body>
<header><h2>The Daily</h2></header><nav><ul><li><a href="/">Home</a></li></ul></nav>
<div class="cookie-notice">We use cookies to make this page better for all of you.</div>
<article><h1>A  title</h1><p>First &amp; <b>bold</b>
 words go here.<br>Same block.</p><script>var t = "</p>";</script><div class="ad">Buy now and save a lot.</div>
<p>Second block.</p><form><input name="q"><button>Go</button></form>
<section id="comments"><p>I disagree with all of this.</p></section></article>
<aside>More to read on other pages of ours.</aside><footer>&copy; 2020 by The Daily</footer></body></html>"""


def test_main_text(spark):
    plain = "<html><body><div>Menu</div>" + "<div><p>" + "Body words. " * 9 + "</p></div></body></html>"
    rows = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "no markup at all"), (5, "u", "<p>open <b"), (6, "u", plain),
            (7, "u", "<script>only()</script>"), (8, "u", "<article>" + "long " * 50_000 + "</article>")]
    pages = spark.createDataFrame([(*r, 0) for r in rows], "page_id long, url string, html string, text int")
    found = {r.page_id: r.text for r in extract_main_text(pages, learn_tag_costs(pages)).collect()}
    assert found[1] == "A title\nFirst & bold words go here. Same block.\nSecond block."
    assert (found[2], found[3], found[4], found[7]) == ("", "", "no markup at all", "")
    assert found[6].endswith(" ".join(["Body words."] * 9))
    assert found[8] == " ".join(["long"] * 50_000)
    none = pages.limit(0)
    assert extract_main_text(none, learn_tag_costs(none)).collect() == []


def test_main_text_is_what_the_article_element_holds(spark, small):
    pages = spark.read.parquet(f"{small}/pages.parquet")
    found = extract_main_text(pages, learn_tag_costs(pages)).join(pages.select("page_id", "html"), "page_id")
    words = lambda c: F.regexp_replace(F.regexp_replace(c, "<[^>]*>|&[a-z]+;?|[&<>\"©·]", ""), r"\s+", "")
    article = F.regexp_extract("html", r"(?s)<article>(.*)</article>", 1)
    assert found.where(words(F.col("text")) != words(article)).count() == 0


#: Invented article text, and a menu without telling names.
BODY = "".join(f"<p>Paragraph {i} has some words about rivers and stones.</p>" for i in range(9))
LINKS = "<ul>" + "".join(f'<li><a href="/{i}">Page {i}</a></li>' for i in range(9)) + "</ul>"


@pytest.mark.parametrize(("before", "after"), [
    ('<div class="content-sidebar-wrap"><main>', "</main></div>"), ('<div class="sidebar"><main>', "</main></div>"),
    ('<div class="has-sidebar">', "</div>"), ("<form><div>", "</div></form>"), ('<div class="search">', "</div>"),
    ("<article>", "</article><div class='comments'>" + "<p>I disagree with it.</p>" * 99 + "</div>")])
def test_names_do_not_hide_the_article(before, after):
    text = main_text(f"<html><head><title>T</title><body>{before}{BODY}{after}</body></html>", {}, 1.5)
    assert text.splitlines() == [f"Paragraph {i} has some words about rivers and stones." for i in range(9)]


@pytest.mark.parametrize("page", [
    # A short article above hundreds of comments without telling names, and a menu that is most of the page.
    f"<article>{BODY}</article><div>{'<p>I disagree with it all.</p>' * 2_000}</div>",
    f"<main><article>{BODY}</article></main><div>{'<p>I disagree with it all.</p>' * 2_000}</div>",
    f"<nav>{LINKS * 40}</nav><div>{BODY}</div>", f"<div class='site-menu'>{LINKS * 40}</div><div>{BODY}</div>"])
def test_larger_comments_and_menus_are_left_out(page):
    assert main_text(f"<body>{page}</body>", {}, 1.5).splitlines() == \
        [f"Paragraph {i} has some words about rivers and stones." for i in range(9)]


@pytest.mark.parametrize("broken", ["<a ", "<a href=\"", "<a b='", "<!", "<!--", "</p", "<a =", "<a b=\"'>"])
def test_broken_pages_take_one_pass(broken):
    begin = time.monotonic()
    text = main_text(f"<article>{BODY}</article>" + broken * (1_000_000 // len(broken)), {}, 1.5)
    assert len(text.splitlines()) == 9
    assert time.monotonic() - begin < 20


def test_parts_of_articles_with_telling_names_stay():
    page = f"""<article>{BODY}<section id="related-work"><p>Others wrote too.</p></section>
        <pre><span class="hljs-comment"># first</span> <span class="token comment"># second</span></pre>
        <div class="related-posts">{LINKS}</div>One<div class="ad">Buy</div>two</article>"""
    assert main_text(page, {}, 1.5).splitlines()[9:] == ["Others wrote too.", "# first # second", "One", "two"]


def test_main_text_of_mixed_layouts(spark):
    # Invented pages; one has a very long text outside its article.
    divs = "".join(f'<div>Part {i} tells <a href="/x">more of it</a> in <span>quite a few</span> words.</div>' for i in range(9))
    steps = "<ul>" + "<li>Take a stone and put it on the next one.</li>" * 3 + "</ul>"
    table = "<table><tr><td>The height of the wall in metres</td><td>two and a half or a little more</td></tr></table>"
    contents = [BODY, divs, steps + BODY + table, steps + divs + steps]
    outside = "<div><span>Some</span> <a href='/'>link</a></div>"
    rows = [(i, "u", f"<body>{outside}<article>{contents[i % 2]}</article>{outside}</body>") for i in range(40)]
    rows.append((40, "u", f"<body><div>{'outside ' * 1_000}</div><article>{BODY}</article></body>"))
    rows += [(50 + i, "u", f"<body>{LINKS}<div>{c}</div>{LINKS}</body>") for i, c in enumerate(contents)]
    rows += [(60 + i, "u", f"<body>{LINKS}<article>{c}</article>{LINKS}</body>") for i, c in enumerate(contents)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text.split() for r in extract_main_text(pages, learn_tag_costs(pages)).collect()}
    words = [re.sub("<(?!/?(a|span))[^>]*>", " ", c) for c in contents]
    words = [re.sub("<[^>]*>", "", c).split() for c in words]
    assert found[40] == words[0]
    for i, expected in enumerate(words):
        assert found[50 + i] == found[60 + i] == expected
