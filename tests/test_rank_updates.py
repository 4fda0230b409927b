"""Values updated from changed routes against solving the whole graph again."""

from __future__ import annotations

import random
from datetime import datetime

import numpy as np

from linkrank.operators.updates import updated
from linkrank.plans import rank_updates

ROUTES = "src long, dst long, before long, after long"


def solve(edges: dict, damping: float = 0.85) -> dict:
    """Plain solution of the linear equations; ``edges`` maps (src, dst) to a count."""
    edges = {k: n for k, n in edges.items() if n}
    ids = sorted({v for e in edges for v in e})
    at = {v: i for i, v in enumerate(ids)}
    share = np.zeros((len(ids), len(ids)))
    for (src, dst), n in edges.items():
        share[at[dst], at[src]] = n / sum(m for (s, _), m in edges.items() if s == src)
    found = np.linalg.solve(np.eye(len(ids)) - damping * share, np.full(len(ids), 1 - damping))
    return dict(zip(ids, found))


def test_random_changes_equal_a_new_solution(spark):
    rng = random.Random(3)
    before = {(rng.randrange(12), rng.randrange(12)): rng.randrange(1, 4) for _ in range(30)}
    # A ring that no changed route leads to.
    before |= {(100 + i, 100 + (i + 1) % 5): 1 for i in range(5)}
    after = dict(before)
    for edge in rng.sample([e for e in before if e[0] < 12], 6):
        after[edge] = 0
    # One airport closes, another one opens, and one loses its last way out.
    after = {e: 0 if 3 in e or e[0] == 5 else n for e, n in after.items()} | {(1, 50): 2, (50, 1): 1}
    old, new = solve(before, 0.5), solve(after, 0.5)
    rows = [(*e, before.get(e, 0), after[e]) for e in after]
    values = spark.createDataFrame([(k, float(v)) for k, v in old.items()], "id long, value double")
    got = {r["id"]: r for r in updated(spark.createDataFrame(rows, ROUTES), values, 0.5, within=1e-9).collect()}
    assert got.keys() == new.keys()
    for k, r in got.items():
        assert abs(r["value"] - new[k]) <= 2e-9 * new[k]
        assert (r["change"] is None) == (k not in old)
    assert all(got[100 + i]["change"] == 0 for i in range(5))


def test_nothing_changed_and_nothing_known(spark):
    routes = spark.createDataFrame([(1, 2, 1, 1), (2, 1, 3, 3)], ROUTES)
    values = spark.createDataFrame([(1, 1.0), (2, 1.0)], "id long, value double")
    assert {tuple(r) for r in updated(routes, values).collect()} == {(1, 1.0, 0.0), (2, 1.0, 0.0)}
    assert updated(routes.where("false"), values.where("false")).collect() == []
    fresh = updated(routes.selectExpr("src", "dst", "0L AS before", "after"), values.where("false"), 0.5).collect()
    assert all(r["change"] is None and abs(r["value"] - 1) < 2e-6 for r in fresh) and len(fresh) == 2


def test_latest_day_of_a_feed(spark, tmp_path):
    day, next_day = datetime(2024, 5, 1, 9), datetime(2024, 5, 2, 9)
    # A made-up feed: flight 3 is redirected, flight 5 withdrawn and flight 6 new on the second day.
    feed = [(1, day, 1, 2), (1, day, 1, 2), (2, day, 2, 1), (3, day, 1, 3), (4, day, 3, 1), (5, day, 3, 2), (3, next_day, 1, 4), (5, next_day, 3, None), (6, next_day, 4, 1)]
    columns = "flight_id long, ingested_at timestamp, origin_airport_id long, dest_airport_id long"
    spark.createDataFrame(feed, columns).write.parquet(f"{tmp_path}/flights.parquet")
    old = solve({(1, 2): 1, (2, 1): 1, (1, 3): 1, (3, 1): 1, (3, 2): 1})
    new = solve({(1, 2): 1, (2, 1): 1, (1, 4): 1, (3, 1): 1, (4, 1): 1})
    got = {r["id"]: r for r in rank_updates.airport_ranks_latest_day(spark, str(tmp_path), within=1e-4).collect()}
    assert got.keys() == new.keys() and got[4]["rank_before"] is None
    for k, r in got.items():
        assert abs(r["rank"] - new[k] / len(new)) < 1.1e-4 * new[k] / len(new)
        assert k == 4 or abs(r["rank_before"] - old[k] / len(old)) < 2e-6
