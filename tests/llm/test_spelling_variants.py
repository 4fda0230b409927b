"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from linkrank.llm import spelling_variants as sv
from tests.llm.corpus import documents


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts, min_letters=5, min_count=3):
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    n = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", lower(t)))
    n = {w: k for w, k in n.items() if len(w) >= min_letters and k >= min_count}
    near = {w: [v for v in n if one_edit_apart(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n)


def sorted_rows(df):
    assert df.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    return sorted(map(tuple, df.collect()))


def misspelt(rng, word):
    at = rng.randrange(len(word))
    return word[:at] + rng.choice(["", "a", "b", "é", word[at] * 2]) + word[at + 1 :]


def made_up_words(seed):
    """Texts of made-up words, most of them few edits from another."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abBéÉ") for _ in range(rng.randrange(3, 8))) for _ in range(60)]
    for _ in range(300):
        words.append(misspelt(rng, rng.choice(words)) or "a")
    return [rng.choice(" .-7中×").join(rng.choice(words) for _ in range(rng.randrange(200))) for _ in range(40)]


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_all_pairs(spark, monkeypatch, seed):
    monkeypatch.setattr(sv, "PIECE_BYTES", 50)
    monkeypatch.setattr(sv, "COUNTED_WORDS", 100)
    monkeypatch.setattr(sv, "CHUNK_LETTERS", 300)
    texts = made_up_words(seed) + [None, "", " ", "aabbaabb " * 9, "aabbaab " * 4, "aabba " * 2]
    assert sorted_rows(sv.spelling_variants(documents(spark, texts))) == expected(texts)


def test_chain_of_forms_and_very_long_words(spark):
    long = "ab" * 20_000
    texts = ["colour " * 40, "color " * 16, "colr " * 3, "colors " * 8, "colorsx " * 4, f"{long} " * 6, f"{long[:-1]} " * 3, "hello-hallo hello/hallo HELLO hallo"]
    rows = {r[0]: r[1:] for r in sorted_rows(sv.spelling_variants(documents(spark, texts)))}
    assert rows["colorsx"] == ("colors", "colour", 4, 1, 8)
    assert rows["color"] == ("colour", "colour", 16, 2, 40)
    assert rows[long[:-1]] == (long, long, 3, 1, 6)
    assert rows["hello"] == (None, "hello", 3, 1, None)


def test_repeated_rows_clashing_columns_and_empty_table(spark):
    rows = [("words", "n", None), ("words", "n", None), ("words wordé", "x", 1), (None, None, None)]
    docs = spark.createDataFrame(rows, "text string, word string, id long")
    assert sorted_rows(sv.spelling_variants(docs)) == [("words", None, "words", 3, 0, None)]
    assert sorted_rows(sv.spelling_variants(docs.filter("false"))) == []
