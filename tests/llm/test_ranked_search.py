"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from linkrank.llm import ranked_search as rs

TERM = "[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+"


def terms(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, k=10):
    bags = [(doc_id, Counter(terms(text))) for doc_id, text, *_ in docs]
    n_docs, total = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    df = Counter(t for _, b in bags for t in b)
    out = []
    for item_id, text in dict.fromkeys(items):
        scored = []
        for doc_id, bag in bags:
            m = 100 - 90 + 90 * bag.total() * n_docs // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m)) for t in set(terms(text)) if bag[t])
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0))
        out += [(item_id, i + 1, None if null else doc_id, -score) for i, (score, null, doc_id) in enumerate(sorted(scored)[:k])]
    return sorted(out, key=str)


def ranked(docs, items, **options):
    found = rs.rank_documents(docs, items, **options)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    return sorted(map(tuple, found.collect()), key=str)


def made_up(seed, n_docs=400, n_items=30):
    """Texts over few words, some frequent, with null, empty and repeated rows."""
    rng = random.Random(seed)
    words = [f"{w}{i}" for i in range(60) for w in ("Ab", "é", "日")] + ["the", "OF", "x"] * 30

    def text(n):
        return "".join(rng.choice(words) + rng.choice(" .-\n@") for _ in range(n))

    docs = [(i, text(rng.randrange(80))) for i in range(n_docs)]
    docs += [(5_000, None), (5_001, ""), (5_002, "..."), (5_003, text(3_000)), (None, docs[3][1]), (None, text(20))]
    docs += [(6_000 + i, docs[7][1]) for i in range(30)] + docs[:5]
    items = [(i, text(rng.randrange(1, 30))) for i in range(n_items)]
    return docs, items + [(900, None), (901, ""), (902, "unseen"), (903, docs[7][1]), (903, docs[8][1]), (None, "the é1"), items[0]]


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_scoring_everything(spark, monkeypatch, seed):
    monkeypatch.setattr(rs, "BUCKET", 16)
    monkeypatch.setattr(rs, "PIECE_BYTES", 100)
    monkeypatch.setattr(rs, "PASS_TERMS", 200)
    docs, items = made_up(seed)
    rows = spark.createDataFrame([(a, b, 0, None) for a, b in docs], "doc_id long, text string, score int, item_id string")
    assert ranked(rows, spark.createDataFrame(items, "item_id long, text string")) == expected(docs, items)


def test_pruned_buckets_change_nothing(spark):
    docs, items = made_up(3, n_items=8)
    bucket_sizes = []
    for k in (1, 3):
        got = ranked(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1), spark.createDataFrame(items, "item_id long, text string"), k=k)
        assert got == expected(docs, items, k)
        bucket_sizes.append(len(got))
    assert bucket_sizes[0] < bucket_sizes[1]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([("q", "a b")], "item_id string, text string")
    assert ranked(docs, items.filter("false")) == []
    assert ranked(docs.filter("false"), items) == []
    assert [r[:3] for r in ranked(docs, items)] == [("q", 1, 1)]
