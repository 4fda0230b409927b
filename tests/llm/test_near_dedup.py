"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

from linkrank.llm import near_dedup as nd
from linkrank.llm.components import components
from linkrank.llm.runs import Run
from tests.llm.corpus import documents, made_up_texts


def lower(t):
    return re.sub("[A-Z]", lambda m: m[0].lower(), t or "")


def shingle_set(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()


def expected(texts):
    sets = [shingle_set(t) for t in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return [(i, len(s), r, r == i) for i, (s, r) in enumerate(zip(sets, root))]


def edited(rng, text, edits):
    w = text.split()
    for _ in range(edits):
        w[rng.randrange(len(w))] = f"new{rng.randrange(10_000)}"
    return " ".join(w)


def test_matches_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK", 16)
    rng = random.Random(5)
    texts = made_up_texts(6)
    base = " ".join(f"B{rng.randrange(10_000)}" for _ in range(200))
    texts += [edited(rng, base, rng.randrange(0, 12)) for _ in range(60)] + [base] * 3 + ["One", "one two", "ONE TWO"]
    rng.shuffle(texts)
    got = nd.near_duplicates(documents(spark, texts)).select("row.doc_id", "n_shingles", "component_id", "kept").collect()
    assert sorted(map(tuple, got)) == expected(texts)


def test_null_and_repeated_ids(spark):
    rows = [(None, "a b c d e f", "x"), (4, "a b c d e f", "x"), (4, "a b c d e f", "x"), (9, "A b c d e f", "y"), (None, None, "z"), (None, "other words", "v")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = nd.near_duplicates(docs).selectExpr("row.component_id AS mine", "component_id", "kept").collect()
    assert sorted(map(tuple, got), key=str) == sorted([("x", 4, False), ("x", 4, True), ("x", 4, True), ("y", 4, False), ("z", None, True), ("v", None, True)], key=str)


def test_empty_table(spark):
    assert nd.near_duplicates(documents(spark, [])).collect() == []


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(1, 60)]
    star = [(1000, 1000 + i) for i in range(1, 50)] + [(1001, 1000), (7000, 7000)]
    links = spark.createDataFrame(chain + star, "a long, b long")
    got = dict(map(tuple, components(Run(spark, "test"), links).collect()))
    assert got == {i: 1 for i in range(2, 61)} | {1000 + i: 1000 for i in range(1, 50)}
