"""Ways onward kept over many changes against pruning each graph from scratch."""

from __future__ import annotations

import os
import random
from collections import Counter

from linkrank.operators.onward import updated_ways
from linkrank.plans.onward_travel import airport_onward_changes

ROUTES = "src long, dst long, before long, after long"


def plain_ways(edges) -> Counter:
    """Routes left at every vertex once dead ends are pruned until none is left."""
    left = set(edges)
    while True:
        sources = {a for a, _ in left}
        kept = {(a, b) for a, b in left if b in sources}
        if kept == left:
            return Counter(a for a, _ in left)
        left = kept


def test_batches_of_changes_equal_pruning_from_scratch(spark):
    rng = random.Random(5)
    # Forty small graphs side by side, so that chains, circles and dead ends of all kinds change at once.
    before, ways, seen = {}, spark.createDataFrame([], "id long, ways long"), {}
    for batch in range(5):
        after = {e: n for e, n in before.items() if rng.random() > 0.3}
        for g in range(40):
            for _ in range(rng.randrange(5)):
                after[(10 * g + rng.randrange(7), 10 * g + rng.randrange(7))] = rng.randrange(1, 3)
        rows = [(*e, before.get(e, 0), after.get(e, 0)) for e in before.keys() | after.keys()]
        ways = updated_ways(spark.createDataFrame(rows, ROUTES), ways).checkpoint()
        want = plain_ways(after)
        known = set(seen) | {v for e in after for v in e}
        assert {r["id"]: (r["ways_before"], r["ways"]) for r in ways.collect()} == {v: (seen.get(v), want[v]) for v in known}
        before, seen = after, {v: want[v] for v in known}


def test_a_new_route_closes_a_circle_of_dead_ends(spark):
    ways = spark.createDataFrame([(1, 0), (2, 0), (3, 0), (4, 0)], "id long, ways long")
    routes = spark.createDataFrame([(1, 2, 1, 1), (2, 3, 2, 2), (4, 1, 1, 1), (3, 1, 0, 1)], ROUTES)
    assert {tuple(r) for r in updated_ways(routes, ways).collect()} == {(1, 0, 1), (2, 0, 1), (3, 0, 1), (4, 0, 1)}
    assert updated_ways(routes.where("false"), ways.where("false")).collect() == []


def test_months_of_the_feed(spark, data_root):
    folder = os.path.join(data_root, "odd")
    feed = spark.read.parquet(f"{folder}/flights.parquet").selectExpr("ingested_at", "flight_id", "trunc(fl_date, 'month')", "origin_airport_id", "dest_airport_id")
    latest = {r[1]: r[2:] for r in sorted(feed.collect(), key=lambda r: r[0])}
    want, seen = set(), {}
    for month in sorted({m for m, _, _ in latest.values()}):
        edges = {(a, b) for m, a, b in latest.values() if m == month and b is not None}
        ways = plain_ways(edges)
        for v in set(seen) | {v for e in edges for v in e}:
            if ((seen.get(v) or 0) > 0) != (ways[v] > 0):
                want.add((month, v, seen.get(v), ways[v]))
            seen[v] = ways[v]
    got = set(map(tuple, airport_onward_changes(spark, folder).collect()))
    assert got == want and any(r[3] == 0 for r in want)
