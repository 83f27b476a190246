"""Chat formatting, fingerprints, language, HTML and URL operators on small rows made up for the tests."""

from __future__ import annotations

import random
import time

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from subsight.llm import chat
from subsight.llm.fingerprints import compare, fingerprint, fingerprint_likeness, sketch
from subsight.llm.html import article_text, extract_articles
from subsight.llm.language import fit_language_model, language_of
from subsight.llm.urls import GlobAutomaton, UrlRule, judge_urls

CONTROL = st.lists(st.sampled_from([*"<|\\>ab\nimé", "<|im_end|>", "<|im_start|>"]), max_size=30).map("".join)


@settings(deadline=None)
@given(st.lists(st.tuples(CONTROL, CONTROL), min_size=1, max_size=6))
def test_formatted_turns_read_back_exactly(turns):
    roles, texts = zip(*turns, strict=True)
    out, _, content = chat.assemble(pa.array(roles, pa.string()), pa.array(texts, pa.string()))
    assert list(chat.read_turns(out.tobytes().decode())) == list(turns)
    assert [chat.unescape(out[a:b].tobytes().decode()) for a, b in content] == list(texts)


def test_conversations_keep_order_nulls_and_repeats(spark):
    rows = [(1, 2, "assistant", "é" * 2_000_000), (1, 1, "user", None), (1, 1, "user", None), (None, 1, None, "x"), (2, None, "assistant", "")]
    df = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn long, role string, text string, part string")
    parts = chat.format_conversations(df).orderBy("part").collect()
    found = {}
    for p in parts:
        found.setdefault(p["conv_id"], []).extend(chat.read_turns(p["formatted"]))
        learned = b"".join(p["formatted"].encode()[a:b] for a, b in zip(p["loss_starts"], p["loss_ends"], strict=True))
        assert learned.decode() == "".join(t for r, t in chat.read_turns(p["formatted"]) if r == "assistant")
    assert found == {1: [("user", ""), ("user", ""), ("assistant", "é" * 2_000_000)], None: [("", "x")], 2: [("assistant", "")]}
    assert chat.format_conversations(df.limit(0)).count() == 0


def test_fingerprints_estimate_likeness_and_containment():
    rng = random.Random(1)
    text = "".join(rng.choice("abcdefgh ") for _ in range(200_000)).encode()
    as_hex = lambda data: np.concatenate(([np.uint64(sketch(data)[0])], sketch(data)[1])).astype(">u8").tobytes().hex()
    whole, part, other = (as_hex(np.frombuffer(x, dtype=np.uint8)) for x in (text, text[:20_000], text[::-1]))
    likeness, contained, _ = compare(part, whole)
    assert contained > 0.95 and likeness == pytest.approx(0.1, abs=0.03)
    assert compare(whole, other)[0] < 0.02 and compare(whole, whole) == (1, 1, 1)
    # Sketches of parts merge by union.
    limit, first = sketch(np.frombuffer(text[:100_000], dtype=np.uint8))
    _, second = sketch(np.frombuffer(text[100_000 - 15 :], dtype=np.uint8))
    assert np.array_equal(np.union1d(first, second), sketch(np.frombuffer(text, dtype=np.uint8))[1])


def test_fingerprints_of_odd_texts(spark):
    df = spark.createDataFrame([(None,), ("",), ("a",), ("a",), ("b" * 50_000,)], "text string")
    found = [r[0] for r in df.select(fingerprint(F.col("text"))).collect()]
    assert found[0] == found[1] and found[2] == found[3] and len({*found}) == 3
    pairs = spark.createDataFrame([(found[0], found[1]), (found[0], found[2]), (None, found[2])], "a string, b string")
    likeness = [r[0] for r in pairs.select(fingerprint_likeness(F.col("a"), F.col("b"))["likeness"]).collect()]
    assert likeness == [1.0, 0.0, None]


def made_up_text(rng, syllables, words=40):
    return " ".join("".join(rng.choice(syllables) for _ in range(rng.randint(1, 4))) for _ in range(words))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(5)
    tongues = {"aa": ["ka", "to", "ri", "mu"], "bb": ["sch", "ein", "ung", "er"], "cc": ["ção", "que", "os", "ñi"]}
    rows = [(made_up_text(rng, s), name) for name, s in tongues.items() for _ in range(60)]
    model = fit_language_model(spark.createDataFrame([*rows, (None, "aa"), ("x", None)], "text string, lang string"))
    held_out = [(made_up_text(rng, s, n), name) for name, s in tongues.items() for n in (3, 30, 50_000)]
    df = spark.createDataFrame([*held_out, (None, "und"), ("12 %%", "und"), ("Это другой язык", None)], "text string, lang string")
    found = df.select("lang", language_of(F.col("text"), model).alias("f")).select("lang", "f.*").toPandas()
    known = found[found.iloc[:, 0].notna()]
    assert (known.iloc[:, 0] == known.iloc[:, 1]).all() and known.accepted.tolist() == [True] * 9 + [False] * 2
    assert not found.accepted.iloc[-1] and found.score.between(0, 1).all()


def test_labelled_texts_without_trigrams_do_not_switch_rejection_off(spark):
    # Made-up words, and labelled texts that say nothing about their language.
    rng = random.Random(6)
    tongues = {"aa": ["ka", "to", "ri", "mu"], "bb": ["sch", "ein", "ung", "er"]}
    rows = [(made_up_text(rng, s), name) for name, s in tongues.items() for _ in range(60)]
    rows += [(text, name) for text in ("", "A.", "12 345", "B..") for name in tongues]
    model = fit_language_model(spark.createDataFrame(rows, "text string, lang string"))
    df = spark.createDataFrame([("Это другой язык",), ("ζωή και φως",), ("katori muka",), ("einung",)], "text string")
    assert [r[0] for r in df.select(language_of(F.col("text"), model)["accepted"]).collect()] == [False, False, True, True]


def test_languages_without_anything_to_learn_from(spark):
    df = spark.createDataFrame([("some words", None), ("12", None), (None, "aa")], "text string, lang string")
    found = df.select(language_of(F.col("text"), fit_language_model(df)).alias("f")).select("f.*").collect()
    assert list(map(tuple, found)) == [("und", 0.0, True), ("und", 0.0, False), ("und", 0.0, False)]
    nothing = df.limit(0)
    assert nothing.select(language_of(F.col("text"), fit_language_model(nothing))).count() == 0


def test_copies_and_long_texts_leave_other_training_texts_in(spark):
    # Made-up words: one text fills nearly all rows, the others are few.
    rows = [("zebra zoom " * 5, "zz")] * 3000 + [("alpha apple axe " * 200_000, "aa"), ("azure zone " * 3, "zz"), ("", "aa")]
    model = fit_language_model(spark.createDataFrame(rows, "text string, lang string"), training_texts=8)
    assert set(model.languages) == {"aa", "zz"}
    found = spark.createDataFrame([("azure zone",), ("apple alpha",)], "text string").select(language_of(F.col("text"), model)["lang"])
    assert [r[0] for r in found.collect()] == ["zz", "aa"]


PAGE = """<html><head><title>t</title><style>p{{}}</style></head><body><header>Site</header><nav><a href=/>Home</a></nav>
<div class="cookie-notice">We use cookies</div><div class="post post-{n}"><h1>Head &amp; line</h1><p>First <b>bo</b>ld
 text {n}, long enough to be an article.<p>Second<br>line<script>x("</p>")</script></div>
<div class="comments"><p>Nice!</p></div><aside>More</aside><form>Mail</form><footer>(c)</footer></body></html>"""


def test_articles_by_consensus_of_the_host(spark):
    odd = '<body><div class="post post-9"><p>Tiny</p></div><div class="teaser"><p>{}</p></div></body>'.format("Long teaser. " * 40)
    rows = [(i, "https://a.example/x", PAGE.format(n=i)) for i in range(5)]
    rows += [(8, "https://a.example/y", odd), (9, "https://b.example/", odd), (10, None, None), (11, "no url", "bare &lt;text"), (12, None, "<p")]
    df = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, text string")
    found = {r["page_id"]: r["text"] for r in extract_articles(df).collect()}
    assert found[3] == "Head & line First bold text 3, long enough to be an article. Second line"
    assert found[8] == "Tiny" and found[9].startswith("Long teaser.")
    assert (found[10], found[11], found[12]) == ("", "bare <text", "")


def test_inline_elements_inside_an_advert_do_not_end_it():
    page = '<p>Before <span class="ad">buy <span>this</span> now <b>or</b> never</span> after</p>'
    assert article_text(page, None) == "Before after"


def test_articles_keep_title_lead_and_all_their_containers(spark):
    body = "<p>" + "Plain words of the story. " * 20 + "</p>"
    story = " ".join(("Plain words of the story. " * 20).split())
    nested = f'<body><article><h1>Title</h1><p>Lead</p><div class="body">{body}</div></article><div class="teaser">Next</div></body>'
    bare = f'<body><div class="page"><div class="post"><h1>Title</h1><p>Lead</p><div class="body">{body}</div></div><div class="teaser">Next</div></div></body>'
    assert article_text(nested, None) == article_text(bare, None) == f"Title Lead {story}"
    usual = f'<body><div class="text">{body}</div></body>'
    spread = f'<body><div class="text">{body}</div><div class="more">{body}</div></body>'
    links = f'<body><div class="text"><p>Short story</p></div><div class="latest"><a href="/x">{"Other story " * 50}</a></div></body>'
    rows = [(i, "https://a.example/", page) for i, page in enumerate([usual, usual, usual, spread, links])]
    found = dict(extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string"), ("page_id",)).select("page_id", "text").collect())
    assert found == {0: story, 1: story, 2: story, 3: f"{story} {story}", 4: "Short story"}


@pytest.mark.parametrize("name", ["content no-sidebar", "elementor-widget", "share-page", "has-related", "with-header", "ad-free"])
def test_a_word_in_the_name_of_a_wrapper_does_not_hide_the_article(name):
    paragraph = "<p>" + "Plain words of the story. " * 5 + "</p>"
    inner = f'<div class="sidebar">Other</div>{paragraph * 3}<div class="widget">Buy</div>'
    story = " ".join(("Plain words of the story. " * 15).split())
    assert article_text(f'<body><div class="{name}">{inner}</div><p>(c)</p></body>', None) == story
    # Of several elements with such a name, each may hold a part of the article.
    parts = f'<div class="{name}">{paragraph}</div>' * 3
    assert article_text(f"<body>{parts}</body>", None) == story


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ('<article><p class="ad">Buy<p>Real text</article>', "Real text"),
        ('<article><p class="ad">Buy <b>now<h2>Real</h2>text</article>', "Real text"),
        ('<article><ul><li class="ad">Buy<ul><li>this</ul><li>Real<li>text</ul></article>', "Real text"),
        ('<table><tr><td class="ad">Buy<table><tr><td>this</table><td>Real<tr><td>text</table>', "Real text"),
        ('<dl><dt class="ad">Buy<dd>Real text</dl>', "Real text"),
    ],
)
def test_elements_without_end_tags_end_at_the_next_one(page, text):
    assert article_text(page, None) == text


def test_long_comments_do_not_replace_a_short_article():
    comments = f'<div class="comments">{"<p>I think so too.</p>" * 100}</div>'
    assert article_text(f'<body><div class="post"><h1>Title</h1><p>Short.</p></div>{comments}</body>', None) == "Title Short."


def test_globs_match_like_their_definition():
    globs = ["a*c", "a**c", "?b", "**", "x" * 70 + "*", "\\*a", ""]
    texts = ["abc", "a/c", "éb", "x" * 75, "*a", "", "/b", "ac"]
    data = "".join(texts).encode()
    offsets = np.concatenate(([0], np.cumsum([len(t.encode()) for t in texts])))
    fits = GlobAutomaton(globs).match(np.frombuffer(data, dtype=np.uint8), offsets)
    want = [{0, 1, 3}, {1, 3}, {2, 3}, {3, 4}, {3, 5}, {3, 6}, {3}, {0, 1, 3}]
    assert [set(np.flatnonzero(row)) for row in fits] == want


def test_url_verdicts(spark):
    rules = (UrlRule("allow", "org", "/"), UrlRule("block", "a.org", "/es/"))
    urls = ["http://x.A.org/es/1?q", "http://ba.org/es/", "http://a.org", None, "a.org/es/", "ftp://b.com/a.org/es/#x", "http://a.org/" + "e" * 100_000]
    df = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    found = {r["page_id"]: (r["host"], r["rule"], r["verdict"]) for r in judge_urls(df, rules, default="review").collect()}
    assert found == {
        0: ("x.a.org", "a.org/es/", "block"), 1: ("ba.org", "org/", "allow"), 2: ("a.org", None, "review"), 3: ("", None, "review"),
        4: ("", None, "review"), 5: ("b.com", None, "review"), 6: ("a.org", "org/", "allow"),
    }
    assert judge_urls(df.limit(0), rules).count() == 0


@pytest.mark.parametrize("name", ["sidebar", "menu", "related", "social", "widget"])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_long_side_parts_never_replace_a_short_article(name, tag):
    side = f'<div class="{name}">{"<p>Other made-up stories, long and many.</p>" * 40}</div>'
    page = f"<body><{tag}><h1>Title</h1><p>Short news.</p></{tag}>{side}</body>"
    assert article_text(page, None) == "Title Short news."
    assert article_text(page.replace("<h1>Title</h1>", ""), None) == "Short news."


def test_deeply_nested_pages_take_little_time():
    begin = time.monotonic()
    for element in ("<div>", '<div class="a b"><p>', '<div class="ad">', "<ul><li>"):
        article_text(f"{element}word " * 50_000, None)
    assert time.monotonic() - begin < 60


def test_pages_of_an_empty_table_and_repeated_rows(spark):
    pages = spark.createDataFrame([(1, None, "<p>a&amp;b</p>")] * 2, "page_id long, url string, html string")
    assert [r["text"] for r in extract_articles(pages).collect()] == ["a&b", "a&b"]
    assert extract_articles(pages.limit(0)).isEmpty()
