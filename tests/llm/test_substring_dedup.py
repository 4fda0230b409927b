"""Repeated passages against a plain search over all windows."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from linkrank.llm import substring_dedup as sd
from tests.llm.corpus import documents, made_up_texts


def expected(texts, window):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = set()
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i : i + window])] > 1:
                gone.update(range(i, i + window))
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def test_covers_hold_every_difference():
    for period, cover in sd.COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("window,seed", [(35, 1), (35, 2), (5, 3), (1, 4)])
def test_matches_plain_search(spark, window, seed):
    texts = made_up_texts(seed)
    got = sd.remove_repeated_passages(documents(spark, texts), window).select("row.doc_id", "n_words", "n_removed", "kept").collect()
    assert [tuple(r)[1:] for r in sorted(got)] == expected(texts, window)


def test_null_and_repeated_ids_and_clashing_columns(spark):
    passage = " ".join(f"w{i}" for i in range(40))
    rows = [(None, passage, 1), (7, passage, 2), (7, passage, 2), (7, "short", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_removed int")
    got = sd.remove_repeated_passages(docs).selectExpr("row.n_removed AS mine", "n_removed", "kept").collect()
    assert sorted(map(tuple, got)) == [(1, 40, ""), (2, 40, ""), (2, 40, ""), (3, 0, "short")]


def test_empty_table(spark):
    assert sd.remove_repeated_passages(documents(spark, [])).collect() == []
