"""Successor pairs against a brute-force walk, with one group holding most rows."""

from __future__ import annotations

import random

from linkrank.operators.sequence import successor_pairs


def _brute(rows):
    by_group = {}
    for g, o, v in rows:
        by_group.setdefault(g, []).append((o is None, o if o is not None else 0, v))
    pairs = []
    for items in by_group.values():
        items.sort()
        pairs += [(a[2], b[2]) for a, b in zip(items, items[1:])]
    return sorted(pairs)


def test_hot_group_split_over_partitions_gives_every_pair(spark):
    rng = random.Random(7)
    # made-up rows: group 0 holds about two thirds of them; some orders are null
    rows = [(0, rng.randrange(5000), rng.randrange(50)) for _ in range(6000)]
    rows += [(g, rng.choice([None, 1, 2, 3]), rng.randrange(50)) for g in range(1, 400) for _ in range(rng.randrange(1, 8))]
    df = spark.createDataFrame(rows, "g int, o int, v int").repartition(13)
    want = _brute(rows)
    got = successor_pairs(df, "g", ["o"], "v", nulls_last=["o"])
    assert sorted(tuple(r) for r in got.collect()) == want


def test_single_row_groups_give_no_pairs(spark):
    df = spark.createDataFrame([(1, 1, 5), (2, 1, 6)], "g int, o int, v int")
    assert successor_pairs(df, "g", ["o"], "v").count() == 0
