"""Counts against a plain version; the model on held-out texts and as a distribution."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter

import numpy as np

from linkrank.llm import language_model as lm


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower) + [None]


def test_stored_documents(spark, data_root, monkeypatch):
    monkeypatch.setattr(lm, "COMMON", 300)
    data = os.path.join(data_root, "sf0.01")
    docs = {r["doc_id"]: tokens(r["text"]) for r in spark.read.parquet(f"{data}/documents.parquet").collect()}
    out = {d: zlib.crc32(str(d).encode()) % 7 == 2 for d in docs}
    seen = Counter(t for d, ts in docs.items() if not out[d] for t in ts)
    total = sum(seen.values())
    rows = lm.text_log_probabilities(spark, data).collect()
    assert len(rows) == len(docs)
    for r in rows:
        ts = docs[r["doc_id"]]
        base = sum(math.log10((seen[t] + 1) / (total + len(seen) + 1)) for t in ts)
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (out[r["doc_id"]], len(ts), sum(t in seen for t in ts), total)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9)
    kept = [r for r in rows if r["held_out"]]
    assert sum(r["score"] for r in kept) > 0.94 * sum(r["base_score"] for r in kept)


def test_probabilities_sum_to_one(spark):
    rows = [(i, "the cat sat on the mat") for i in range(40)] + [(50, None), (50, None), (None, ""), (51, "a dog")]
    words = ["the", "cat", "sat", "on", "mat", "a", "dog"]
    asked = [(1000 + i, f"the {w}") for i, w in enumerate(words)] + [(2000, "the"), (3000, "the unseen")]
    docs = spark.createDataFrame(rows + asked, "doc_id long, text string")
    got = lm.score_texts(docs, lm.F.coalesce(lm.F.col("doc_id"), lm.F.lit(0)) < 1000).collect()
    score = {r["id"]: r["score"] for r in got}
    assert len(got) == len(rows) + len(asked) and all(s <= 0 for s in score.values())
    assert score[1001] > max(score[1002], score[1006], score[3000])
    single = [(i, words[i % len(words)]) for i in range(280)] + [(1000, "")] + [(1001, w) for w in words]
    got = lm.score_texts(spark.createDataFrame(single, docs.schema), lm.F.col("doc_id") < 1000).collect()
    assert 0.5 < sum(10 ** r["score"] for r in got if r["id"] >= 1000) <= 1


def test_symbols_grow_and_match_a_plain_version():
    rng = np.random.default_rng(5)
    sizes = []
    for distinct in (0, 1, 400, 40_000):
        frequent = rng.integers(1, 1 << 60, lm.WORDS * int(distinct**0.5)).astype(np.uint64)
        counts = np.arange(len(frequent), 0, -1)
        symbols = lm.choose_symbols(frequent, counts, np.array([97, 98]), np.array([5.0, 7.0]), distinct, 3)
        sizes.append(len(symbols.mass))
        assert symbols.mass.sum() == 4 + (counts + 1).sum() + symbols.endings + 12
        model = lm.Model(symbols)
        n = 1 + len(frequent) + symbols.endings
        last, second = 0, n - 1
        vector = [float(a + b) for a, b in zip(model.table[second], model.table[symbols.side**2 + last])][:-1] + [1.0]

        def shares(first):
            powers = [math.exp(sum(a * float(b) for a, b in zip(vector, model.table[r]))) for r in range(first, first + symbols.side)]
            return [p / sum(powers) for p in powers]

        groups = shares(3 * symbols.side**2)
        plain = [g * p for i, g in enumerate(groups) for p in shares((2 * symbols.side + i) * symbols.side)][:n]
        assert np.allclose(np.exp(model.log_probs(np.arange(n)[::-1], np.full(n, last), np.full(n, second))), plain[::-1], rtol=1e-3)
        assert 0.999 < sum(plain) < 1.001
    assert sizes == sorted(sizes) and sizes[-1] > 8 * sizes[-2]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    got = {r["id"]: r for r in lm.score_texts(docs, lm.F.lit(False)).collect()}
    assert got[1]["n_known"] == 0 and got[1]["base_score"] == 0 and got[2]["n_tokens"] == 1
    assert lm.score_texts(docs.filter("false"), lm.F.lit(True)).collect() == []
