"""Licences, languages, quality, benchmark passages, personal data and web pages on small rows."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from logroll.llm import contamination, licences, personal_data, quality, web_pages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LONG = "lorem ipsum " * 40_000


def frame(spark, texts):
    """Rows with a column whose name an operator could want to use itself."""
    return spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, label string")


def base(spark, tmp_path, **tables):
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_phrases_match_a_plain_search(spark, tmp_path):
    rng = random.Random(1)
    words = "under the mit license apache version 2 cc by nc MIT é".split()
    texts = [None, "", LONG, *(" ".join(rng.choices(words, k=60)) for _ in range(300)), "under the MIT-License under the mit license"]
    got = {r.doc_id: r for r in licences.licence_report(spark, base(spark, tmp_path, documents=frame(spark, texts))).collect()}
    for i, text in enumerate(texts):
        own = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [k for p in map(str.split, licences.PHRASES) for k in range(len(own)) if own[k : k + len(p)] == p]
        assert (got[i].n_words, got[i].n_base) == (len(own), len(places))
        assert (got[i].first_word, got[i].last_word) == ((min(places), max(places)) if places else (None, None))


def test_wordings_are_found_with_changes(spark):
    mit = licences.WORDINGS["mit"].replace("without limitation", "with no limit").replace("merge, ", "")
    rows = frame(spark, [f"intro {mit} outro", "free of charge, to any person", mit + " x " + licences.WORDINGS["isc"]])
    spans = [[s.label for s in r.licences.spans] for r in licences.scan_licences(rows).orderBy("doc_id").collect()]
    assert spans == [["mit"], [], ["mit", "isc"]]


def test_wordings_that_share_words_are_told_apart(spark):
    cases = {
        "This work is licensed under the terms of our contract": [],
        "This work is licensed under the terms of the GNU General Public License": [],
        "This work is licensed under a Creative Commons Attribution 3.0 International License": ["cc-by"],
        "This work is licensed under a Creative Commons Attribution-NonCommercial 3.0 licence": ["cc-by-nc"],
        **{text: [label] for label, text in licences.WORDINGS.items()},
    }
    found = licences.scan_licences(frame(spark, list(cases))).orderBy("doc_id").collect()
    assert [[s.label for s in r.licences.spans] for r in found] == list(cases.values())


def test_quality_of_held_out_documents(spark, sf001):
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet")).select("doc_id", "quality")
    rows = quality.quality_report(spark, sf001).where("held_out").join(labels, "doc_id").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert np.mean([[g > b for b in bad] for g in good]) > 0.95


def test_quality_of_odd_texts(spark):
    docs = frame(spark, [None, "", LONG, "ok"])
    labels = spark.createDataFrame([(3, 1), (2, 0), (None, 1), (1, None)], "doc_id long, quality int")
    for model in (quality.learn_quality(docs, labels), quality.learn_quality(docs, labels.limit(0))):
        assert all(0 <= r.quality_score <= 1 for r in quality.score_quality(docs, model).collect())


def test_edit_distance_matches_the_plain_table():
    rng = random.Random(2)
    for _ in range(400):
        pattern, text = ("".join(rng.choices("abc", k=rng.randint(a, b))) for a, b in ((1, 12), (0, 25)))
        row = list(range(len(pattern) + 1))
        best = row[-1]
        for char in text:
            new = [0]
            for i, other in enumerate(pattern):
                new.append(min(row[i] + (other != char), row[i + 1] + 1, new[i] + 1))
            row, best = new, min(best, new[-1])
        masks = {c: sum(1 << i for i, x in enumerate(pattern) if x == c) for c in pattern}
        assert contamination.least_edits(pattern, masks, text) == best


def test_passages_with_edits(spark, monkeypatch):
    item = "Which of these seven planets lies nearest to the bright star that warms it each day"
    texts = [f"a b {item.upper()} c", item.replace("seven", "sevn").replace("bright", "brihgt"), item[:40], None, "", LONG + item]
    items = spark.createDataFrame([(1, item), (1, "something else that no text has in it"), (2, None), (3, "!!"), (None, item)], "item_id long, text string")
    for most in (4_000_000, 50):
        monkeypatch.setattr(contamination, "AUTOMATON_CHARS", most)
        found = contamination.find_passages(frame(spark, texts), items).orderBy("doc_id").collect()
        assert [[(p.item_id, p.edits) for p in r.passages] for r in found] == [[(1, 0)], [(1, 3)], [], [], [], [(1, 0)]]
    assert contamination.find_passages(frame(spark, texts), items.limit(0)).where(F.size("passages") > 0).count() == 0


def test_short_items_are_whole_words(spark):
    texts = ["yesterday", "Yes, it is", "to concatenate", "the cat", "cat", "oh yes"]
    items = spark.createDataFrame([(1, "yes"), (2, "cat")], "item_id long, text string")
    found = contamination.find_passages(frame(spark, texts), items).orderBy("doc_id").collect()
    assert [[p.item_id for p in r.passages] for r in found] == [[], [1], [], [2], [2], [1]]


def test_passages_match_a_plain_search(spark):
    """Every item is compared with every stretch of every text by the plain table of edits."""
    rng = random.Random(12)
    words = "red blue green seven eight sun moon".split()
    items = [" ".join(rng.choices(words, k=rng.randint(1, 9))) for _ in range(12)]
    texts = []
    for _ in range(60):
        inner = list(rng.choice(items))
        for _ in range(rng.choice([0, 0, 1, 2, 4])):
            inner[rng.randrange(len(inner))] = rng.choice("xyz")
        texts.append(" ".join([*rng.choices(words, k=3), "".join(inner), *rng.choices(words, k=2)]))
    rows = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {r.doc_id: {p.item_id: p.edits for p in r.passages} for r in contamination.find_passages(frame(spark, texts), rows).collect()}

    def edits(pattern, text):
        row = list(range(len(pattern) + 1))
        best = row[-1]
        for char in text:
            new = [0]
            for i, other in enumerate(pattern):
                new.append(min(row[i] + (other != char), row[i + 1] + 1, new[i] + 1))
            row, best = new, min(best, new[-1])
        return best

    for i, text in enumerate(texts):
        near = {k: edits(f" {item} ", f" {text} ") for k, item in enumerate(items)}
        assert got[i] == {k: n for k, n in near.items() if n <= int(len(items[k]) * contamination.EDIT_SHARE)}


def plain_spans(text):
    """The rules as plain patterns."""
    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(digits(s)) <= 19 and personal_data.luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15),
    }
    found = [(kind, *m.span()) for kind, (rule, holds) in rules.items() for m in re.finditer(rule, text) if holds(m[0])]
    return sorted(found, key=lambda s: (s[1], personal_data.KINDS.index(s[0])))


@pytest.mark.parametrize("letters", ["a1@.+- 2()", "0123456789 -.+"])
def test_patterns_match_the_plain_rules(letters):
    rng = random.Random(3)
    for _ in range(20_000):
        text = "".join(rng.choices(letters, k=rng.randint(0, 45)))
        assert personal_data.pattern_spans(text) == plain_spans(text)


def test_masking(spark):
    # Made-up personal data, in the forms that occur in documents.
    secret = "9f14a7029c8514dfe98aba92898d323168e199da"
    lines = [f"call +1 (509) 555-{i:04d} now, token = \"{secret[i % 9:]}{i}\" or 10.0.0.{i % 99} and version 2.0 of {i}" for i in range(400)]
    field = personal_data.learn_spans(frame(spark, lines))
    texts = ["me@example.com!", f'token = "{secret}"', "call (509) 555-6973", "in 2024", None, "", LONG]
    masked = [r.text for r in personal_data.mask_personal_data(frame(spark, texts), field).orderBy("doc_id").collect()]
    assert masked == ["[email]!", 'token = "[secret]"', "call [phone]", "in 2024", None, "", LONG]


def test_blocks_of_broken_pages():
    text = lambda page: [b.text for b in web_pages.blocks(page)]
    assert text("<p>a <b>b</b>\n&amp; c<br>d<p>e<script>var x='<p>no</p>'</script><!-- no -->f<li>g") == ["a b & c d", "ef", "g"]
    assert text("<p>a</p><!-- open") == ["a"] and text("<p>a</p><scr") == ["a"] and text(None) == text("") == []
    assert len(text("<div>" * 5000 + "x")) == 1
    # Each step deeper costs the same, and elements far out still close.
    deep = web_pages.blocks("<article><dl>" + "<div class='a b c d e f g h i j'>x" * 100_000 + "</article>y")
    assert len(deep) == 100_001 and web_pages.describe(deep[-2:]).shape == (2, web_pages.WIDTH)
    assert [deep[i].inside.purpose for i in (0, -2, -1)] == [1, 1, None]


def test_pages_with_omitted_tags_keep_their_text():
    text = lambda page: [b.text for b in web_pages.blocks(page)]
    assert text('<p>a</p><svg class="x > y" width="1"/><p>b</p><svg><text>no</text></svg><p>c') == ["a", "b", "c"]
    assert text("<p>a</p><svg/><p>b") == ["a", "b"] and text("<p>a</p><svg width=5/>no</svg><p>b") == ["a", "b"]
    head = "<html><head><meta charset=utf-8>\n<title>no <b>no</title><style>no</style></script>\n"
    assert text(head + "<article><p>a</p></article>") == text(head + "a") == text(head + "</head><body>a") == text(head + "<b>a</b>") == ["a"]


def test_main_text_of_pages(spark, tmp_path):
    # Made-up pages; the article's sentences occur in the other parts as well.
    page = lambda i: f"<nav><a href=x>Home {i}</a></nav><article><h1>Title {i}</h1><p>A good sentence, number {i}.</p></article><footer>&copy; {i}</footer>"
    rows = [(i, "u", page(i)) for i in range(80)] + [(100, "u", None), (101, "u", ""), (102, "u", "<nav><a>Home</a></nav>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in web_pages.main_text_report(spark, base(spark, tmp_path, pages=pages)).collect()}
    assert all(got[i] == f"Title {i}\n\nA good sentence, number {i}." for i in range(80)) and got[100] == got[101] == got[102] == ""


def test_parts_inside_the_article(spark, sf001):
    """Lists, tables and quotes of an article stay; a form and comments inside it go."""
    labeller = web_pages.learn_pages(spark.read.parquet(os.path.join(sf001, "pages.parquet")))
    # A made-up page.
    page = """<html><body><nav><ul><li><a href=a>Home</a></li><li><a href=b>News</a></li></ul></nav><%s><h1>Bread at home</h1>
        <p>Good bread needs time, and little else.</p><ul><li>500 g of flour</li><li>a spoon of salt</li></ul><p>Mix all of it in the evening.</p>
        <table><tr><td>Oven</td><td>230 degrees</td></tr></table><blockquote><p>The crust is the best part of it.</p></blockquote>
        <form><label>Your mail address, please</label><p>We write to you every week.</p></form>
        <p>Let it cool before you cut it.</p><div class="comments"><p>I made this yesterday, and it was very good.</p></div></%s>
        <footer><p>All rights reserved</p></footer></body></html>"""
    kept = ["Bread at home", "Good bread needs time, and little else.", "500 g of flour", "a spoon of salt", "Mix all of it in the evening.", "Oven", "230 degrees",
            "The crust is the best part of it.", "Let it cool before you cut it."]
    pages = spark.createDataFrame([(page % (tag, tag),) for tag in ("article", "main")], "html string")
    assert [r.main_text.split("\n\n") for r in web_pages.extract_main_text(pages, labeller).collect()] == [kept, kept]
    assert web_pages.extract_main_text(pages.limit(0), labeller).count() == 0
