"""Ranked search against scores computed item by item."""

import math
import random
import re
from collections import Counter

from tallyfold.llm import ranked_search
from tallyfold.llm.ranked_search import search, terms_of

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
SMALL = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(SMALL))


def plain_search(docs: list[tuple], items: set[tuple], top: int) -> set[tuple]:
    bags = [(i, doc_id, Counter(plain_terms(text))) for i, (doc_id, text) in enumerate(docs) if plain_terms(text)]
    total, length = len(bags), sum(b.total() for *_, b in bags)
    df = Counter(t for *_, b in bags for t in b)
    out = []
    for item_id, text in items:
        scores = []
        for i, doc_id, bag in bags:
            score = 0
            for term in plain_terms(text):
                if bag[term]:
                    weight = math.floor(1000 * math.log((2 * total + 2) / (2 * df[term] + 1)))
                    score += weight * (10**9 * bag[term] // (1000 * bag[term] + 8 * (25 + 75 * bag.total() * total // length)))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0, i, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, *_, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return Counter(out)


def test_terms():
    text = "Été_2x—naïve\x7fA\nİß 'don't' 漢字,漢 \x00b"
    assert [t.decode() for t in terms_of(text)] == plain_terms(text)


def test_equals_scores_of_each_item(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK", 60)
    monkeypatch.setattr(ranked_search, "BUNDLE", 4)
    rng = random.Random(9)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(3000)]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([1, 5, 40, 300])))) for i in range(500)]
    docs += [(1000 + i, docs[7][1]) for i in range(40)] + [docs[3], (None, docs[3][1]), (2000, None), (2001, ""), (2002, "...")]
    items = [(f"q{i}", " ".join(rng.choices(words, k=25))) for i in range(20)]
    items += [("copy", docs[7][1]), ("copy", docs[7][1]), ("none", None), (None, docs[3][1]), ("unknown", "zzz")]
    got = search(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, row int"), spark.createDataFrame(items, "item_id string, text string"), top=7)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, got.collect())) == plain_search(docs, set(items), 7)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([("q", "a")], "item_id string, text string")
    assert search(docs, items).count() == 1
    assert search(docs.where("false"), items).count() == 0
    assert search(docs, items.where("false")).count() == 0
