"""Toxicity on held-out labels, benchmark search against plain edit distances."""

from __future__ import annotations

import os
import random

from linkrank.llm import decontamination as dc
from linkrank.llm import toxicity as tx
from tests.llm.corpus import documents


def test_held_out_accuracy(spark, data_root):
    data = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{data}/labels.parquet")
    rows = tx.toxicity_scores(spark, data).join(labels, "doc_id").filter("held_out AND toxic IS NOT NULL").collect()
    hit = sum(r["predicted"] == r["toxic"] == 1 for r in rows)
    assert hit >= 0.9 * sum(r["toxic"] for r in rows)
    assert hit >= 0.95 * sum(r["predicted"] for r in rows)


def test_disguises_exceptions_and_odd_rows(spark):
    lexicon = tx.Lexicon({" trash ": 5.0, " idiot": 5.0}, 0.5)
    # Made-up insults in disguise.
    texts = ["you 1d10t", "you іdіоts", "TRASH!", "the trash can is full", "fine words", None, "", "idiot-proof", "id\u200bi\u00adot", "\U0001D422\U0001D41D\U0001D422\U0001D428\U0001D42D", "\u0399DIOT", "ídïöt"]
    rows = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    got = {r["doc_id"]: r["score"] for r in tx.score_toxicity(rows, lexicon).selectExpr("row.doc_id", "score").collect()}
    assert [got[i] >= 0.5 for i in range(len(texts))] == [True, True, True, False, False, False, False, False, True, True, True, True]
    assert tx.score_toxicity(rows.filter("false"), lexicon).collect() == []
    assert tx.learn_lexicon(spark.createDataFrame([], "text string, toxic int")).weights == {}


def plain_distance(item, text):
    row = list(range(len(item) + 1))
    best = row[-1]
    for c in text:
        last, row = row, [0]
        for i, x in enumerate(item):
            row.append(min(last[i] + (x != c), last[i + 1] + 1, row[i] + 1))
        best = min(best, row[-1])
    return best


def test_bit_parallel_distance():
    rng = random.Random(2)
    for _ in range(300):
        item = "".join(rng.choice("abc") for _ in range(rng.randrange(1, 90)))
        text = "".join(rng.choice("abc") for _ in range(rng.randrange(0, 120)))
        assert dc.distance_within(item, text, 1000) == plain_distance(item, text)


def test_edited_items_are_found(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 8)))
    items = [" ".join(word() for _ in range(rng.randrange(8, 40))) for _ in range(30)]
    texts, wanted = [None, "", "x"], {}
    for i in range(120):
        n, most = i % 30, len(items[i % 30]) // dc.BYTES_PER_EDIT
        own = list(items[n])
        for _ in range(rng.randrange(0, 2 * most + 1)):
            at = rng.randrange(len(own))
            own[at : at + rng.randrange(2)] = rng.choice(["", "q", "zz"[:1]])
        # A second copy with one more edit comes first, so that the first hit is not the nearest.
        worse = "".join(own)[:-1] + "?q" if i % 3 == 0 else ""
        texts.append(worse + " ".join(word() for _ in range(30)) + ".\n" + "".join(own).upper() + ", " + " ".join(word() for _ in range(30)))
    for d, t in enumerate(texts):
        wanted |= {(d, n): edits for n, item in enumerate(items) if (edits := plain_distance(item, dc.plain(t))) <= len(item) // dc.BYTES_PER_EDIT}
    table = spark.createDataFrame([*enumerate(items), (99, None), (98, "the")], "item_id long, text string")
    got = dc.contaminated(documents(spark, texts), table).collect()
    assert {(r["doc_id"], r["item_id"]): r["edits"] for r in got} == wanted and len(got) == len(wanted)
    assert dc.contaminated(documents(spark, texts), table.filter("false")).collect() == []


def test_short_items_match_as_whole_words(spark):
    items = spark.createDataFrame([(1, "Who won?"), (2, "is it"), (3, " ?! ")], "item_id long, text string")
    texts = ["who won", "They asked: who WON, and when", "who wonders", "this item", "Is it?", "", None]
    got = dc.contaminated(documents(spark, texts), items).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 0), (1, 1, 0), (4, 2, 0)]
