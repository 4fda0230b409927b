"""Vector links against a comparison of all pairs."""

from __future__ import annotations

import numpy as np

from linkrank.llm import embedding_dedup as ed


def test_matches_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(ed, "BLOCK", 8)
    rng = np.random.default_rng(0)
    rows = []
    for c in range(12):
        base = rng.standard_normal(48)
        for _ in range(25):
            rows.append((base + rng.standard_normal(48) * rng.choice([0.02, 0.1, 0.15, 0.2]), int(rng.integers(2)) if c else 7))
    rows += [(rows[0][0] * 3, 7), (rows[0][0], 7), (rows[0][0], 7), (rows[5][0][:47], 7), (np.array([2.0]), 7), (np.array([1.0]), 7)]
    values = [(i, [float(x) for x in v], y, "x") for i, (v, y) in enumerate(rows)]
    odd = [None, [], [0.0] * 48, [None] + [1.0] * 47, [float("nan")] * 48, [float("inf")] + [0.0] * 47]
    table = values + [(1000 + i, v, 7, "x") for i, v in enumerate(odd)] + [(2000, values[0][1], None, "x"), (None, None, None, None)]
    got = ed.near_vectors(spark.createDataFrame(table, "vec_id long, embedding array<double>, label int, n_links string"))
    got = {r[0]: tuple(r)[1:] for r in got.selectExpr("row.vec_id", "n_links", "component_id", "kept").collect()}
    assert len(got) == len(table)
    root, links = list(range(len(rows))), [0] * len(rows)
    for i, (a, y) in enumerate(rows):
        for j, (b, z) in enumerate(rows[:i]):
            if y == z and len(a) == len(b) and a @ b / np.sqrt((a @ a) * (b @ b)) >= 0.98:
                links[i] += 1
                links[j] += 1
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    assert {i: got[i] for i in range(len(rows))} == {i: (links[i], root[i], root[i] == i) for i in range(len(rows))}
    assert all(got[i] == (0, i, True) for i in [*range(1000, 1006), 2000, None])


def test_empty_table(spark):
    assert ed.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []
