"""Ranked search and spelling variants against brute force, toxicity on held-out rows; all texts are made up."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from subsight.llm import search, spelling, words
from subsight.llm.search import TERM, rank_documents
from subsight.llm.spelling import LETTERS, group_spelling_variants
from subsight.llm.toxicity import fit_toxicity_model, score_toxicity

ODD_TEXTS = [None, "", " \n", "!?.", "É", "ab" * 40_000, "word " * 30_000, "same text", "same text", "Ünï×÷ cödé 12ab_34"]


def random_texts(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    known = ["".join(rng.choices("abcdeé", k=rng.randint(2, 9))) for _ in range(300)]
    return [" ".join(rng.choices(known, [1 / (i + 1) for i in range(300)], k=rng.choice([3, 20, 90, 400]))) for _ in range(count)]


def brute_force_ranking(docs, items, top):
    counted = [(i, Counter(TERM.findall(words.lower_ascii(text or "")))) for i, text in docs]
    counted = [(i, c, c.total()) for i, c in counted if c]
    documents, total = len(counted), sum(n for *_, n in counted)
    holding = Counter(t for _, c, _ in counted for t in c)
    rows = []
    for item, text in set(items):
        scored = []
        for doc_id, counts, n in counted:
            m, score = 50 + 50 * n * documents // total, 0
            for term in set(TERM.findall(words.lower_ascii(text or ""))) & counts.keys():
                weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[term] + 1)))
                score += weight * (10**9 * counts[term] // (1000 * counts[term] + 20 * m))
            scored += [(-score, doc_id)] if score > 0 else []
        rows += [(item, k + 1, doc_id, -score) for k, (score, doc_id) in enumerate(sorted(scored)[:top])]
    return sorted(rows)


@pytest.mark.parametrize("pass_items", [1000, 3])
def test_ranking_equals_brute_force(spark, monkeypatch, pass_items):
    monkeypatch.setattr(search, "_PASS_ITEMS", pass_items)
    texts = random_texts(1, 150)
    docs = list(enumerate(texts + texts[:20] + ODD_TEXTS))  # copies have equal scores
    items = list(enumerate([*random_texts(2, 5), *ODD_TEXTS[:5], texts[3], "nowhere unseen"])) + [(0, "another text of the same id")]
    found = rank_documents(
        spark.createDataFrame([(i, t, "clash") for i, t in docs], "doc_id long, text string, score string").repartition(5),
        spark.createDataFrame([(i, t, 1) for i, t in [*items, items[1]]], "item_id long, text string, rank int"),
        top=7,
    )
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == brute_force_ranking(docs, items, 7)


def test_repeated_documents_are_ranked_each(spark):
    docs = spark.createDataFrame([(1, "red apple"), (1, "red apple"), (2, "red"), (3, "green pear"), (4, "pear")], "doc_id long, text string")
    found = rank_documents(docs, spark.createDataFrame([(9, "apple")], "item_id long, text string")).collect()
    assert [(r["rank"], r["doc_id"]) for r in found] == [(1, 1), (2, 1)]


def test_ranking_of_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rank_documents(docs.limit(0), items).isEmpty()
    assert rank_documents(docs, items.limit(0)).isEmpty()


def brute_force_forms(texts, min_length, min_count, ratio):
    counts = Counter(w for t in texts for w in LETTERS.findall(words.lower_ascii(t or "")))
    counts = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}

    def near(a, b):
        if len(a) > len(b):
            a, b = b, a
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))

    close = {a: [b for b in counts if near(a, b)] for a in counts}
    best = {a: min(own, key=lambda b: (-counts[b], b)) for a, own in close.items() if own}
    forms = {a: b for a, b in best.items() if counts[b] >= ratio * counts[a]}

    def root(word):
        while word in forms:
            word = forms[word]
        return word

    return sorted(((w, forms.get(w), root(w), n, len(close[w]), counts.get(forms.get(w))) for w, n in counts.items()), key=str)


@pytest.mark.parametrize("block", [4096, 7])
def test_spelling_variants_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "_BLOCK_WORDS", block)
    monkeypatch.setattr(words, "PIECE_CHARS", 50)  # texts of many pieces
    rng = random.Random(4)
    known = ["".join(rng.choices("abé", k=rng.randint(3, 7))) for _ in range(250)]
    texts = [" ".join(rng.choices(known, [3.0 ** -(i % 7) for i in range(250)], k=60)) for _ in range(120)] + ODD_TEXTS
    docs = spark.createDataFrame([(t, "clash") for t in texts], "text string, word string").repartition(4)
    found = group_spelling_variants(docs, min_length=4, min_count=2, ratio=3)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, found.collect()), key=str) == brute_force_forms(texts, 4, 2, 3)
    assert group_spelling_variants(docs.limit(0)).isEmpty()


def labelled_texts(seed: int, count: int):
    rng = random.Random(seed)
    plain = ["".join(rng.choices("aeinrst", k=rng.randint(2, 8))) for _ in range(400)]
    for _ in range(count):
        text, toxic = rng.choices(plain, k=rng.choice([8, 40, 200])), int(rng.random() < 0.2)
        for _ in range(toxic * max(2, len(text) // 20)):
            # An insult of the general list, or an invented one that only labels can teach.
            text.insert(rng.randrange(len(text)), rng.choice(["idiot", "you trottel", "zorgblat" + rng.choice(["s", "ed", "ing"])]))
        yield " ".join(text), toxic


def test_toxic_texts_are_found_in_unseen_rows(spark):
    schema = "text string, toxic int, score string, probability string"
    training = [*labelled_texts(5, 900), (None, 1), ("", 0), ("no label", None)]
    model = fit_toxicity_model(spark.createDataFrame([(t, y, "clash", "clash") for t, y in training], schema))
    assert any(stem.startswith("zorg") for stem in model.stems)
    unseen = list(labelled_texts(6, 300)) + [(t, 0) for t in ODD_TEXTS] + [("zorgblats " * 20, 1)]
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, (t, _) in enumerate(unseen)], "doc_id long, text string, score string, features string")
    scores = dict(map(tuple, score_toxicity(docs, model).collect()))
    assert len(scores) == len(unseen)
    assert all(0 <= s <= 1 for s in scores.values())
    right = sum((scores[i] >= 0.7) == bool(y) for i, (_, y) in enumerate(unseen))
    assert right >= 0.98 * len(unseen)


def test_toxicity_without_both_labels(spark):
    rows = spark.createDataFrame([("some text", 0), ("other text", 0)], "text string, toxic int")
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    assert [r["score"] for r in score_toxicity(docs, fit_toxicity_model(rows)).collect()] == [0, 0]
    assert [r["score"] for r in score_toxicity(docs, fit_toxicity_model(rows.limit(0))).collect()] == [0, 0]
