"""Small made-up corpora with the odd rows every text operator must take."""

from __future__ import annotations

import random

WORDS = ["Ab", "cd", "ef", "é", "gh x", "z", "Über", "q7", "...", "日本"]
GAPS = [" ", "  ", "\n", "\t", "\r\n", "\x0b "]


def made_up_texts(seed: int, n: int = 40) -> list[str | None]:
    """Random texts that share passages; null, empty, blank, repeated and long ones among them."""
    rng = random.Random(seed)

    def words(k):
        return [rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(k)]

    passages = [words(rng.randrange(30, 90)) for _ in range(4)]
    out: list[str | None] = [None, "", " \n\t ", "one", "x" * 500]
    for _ in range(n):
        parts = words(rng.randrange(0, 60))
        if rng.random() < 0.6:
            p = rng.choice(passages)
            a = rng.randrange(len(p))
            parts += p[a : a + rng.randrange(20, 90)]
        if rng.random() < 0.5:
            parts += words(rng.randrange(0, 60)) + rng.choice(passages)
        out.append("".join(w + rng.choice(GAPS) for w in parts))
    out += [out[-1], out[-2], " ".join(words(4000) + passages[0])]
    return out


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, None, "s", None) for i, t in zip(ids, texts)], SCHEMA)
