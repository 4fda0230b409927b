"""Spider traps, closures and restart ranks against plain searches on random graphs."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from linkrank.operators.closures import closure_cascades
from linkrank.operators.graph import route_counts, transitions
from linkrank.operators.traps import spider_traps, spread_lowest
from linkrank.plans.restart_ranks import restart_ranks


def random_graph(rng, n):
    """Edges among n vertices, few enough that dead ends, traps and chains are common."""
    edges = [(rng.randrange(n), rng.randrange(n)) for _ in range(rng.randrange(1, 2 * n))]
    return edges + [rng.choice(edges) for _ in range(3)]


def graphs(seed, count):
    rng = random.Random(seed)
    out = {f"g{i}": random_graph(rng, rng.randrange(2, 12)) for i in range(count)}
    ring = [(i, (i * 7 + 1) % 15) for i in range(15)]
    return out | {"ring": ring, "entered ring": [(20, 3), (20, 3), (21, 20), (20, 21), *ring], "loop": [(5, 5), (4, 5)], "dead end": [(1, 2)]}


def reachable(edges, start):
    seen, todo = set(), [start]
    while todo:
        for a, b in edges:
            if a == todo[-1] and b not in seen:
                seen.add(b)
                todo.append(b)
                break
        else:
            todo.pop()
    return seen


def plain_traps(edges):
    reach = {v: reachable(edges, v) for e in edges for v in e}
    for v, seen in reach.items():
        if v in seen and all(v in reach[w] for w in seen):
            yield v, min(seen), len(seen), sum(b in seen and a not in seen for a, b in edges)


def plain_closures(edges):
    for closed in {v for e in edges for v in e}:
        had = {a for a, _ in edges}
        left = [e for e in edges if closed not in e]
        gone, step = {closed}, 0
        while True:
            step += 1
            new = had - gone - {a for a, _ in left}
            if not new:
                break
            yield from ((closed, v, step) for v in new)
            gone |= new
            left = [e for e in left if not new & set(e)]


def table(spark, by_name):
    return spark.createDataFrame([(g, a, b) for g, edges in by_name.items() for a, b in edges], "g string, src long, dst long")


def test_spider_traps_match_a_plain_search(spark):
    by_name = graphs(1, 60)
    got = spider_traps(route_counts(table(spark, by_name), ["g"]), ["g"])
    assert got.columns == ["g", "id", "trap", "members", "edges_in"]
    assert sorted(map(tuple, got.collect())) == sorted((g, *row) for g, edges in by_name.items() for row in plain_traps(edges))


def test_traps_of_a_single_graph_with_text_ids(spark):
    routes = spark.createDataFrame([("a", "b", 2), ("b", "C", 1), ("C", "b", 1), ("a", "d", 1)], "src string, dst string, edges long")
    assert sorted(map(tuple, spider_traps(routes).collect())) == [("C", "C", 2, 2), ("b", "C", 2, 2)]
    assert spider_traps(routes.where("false")).collect() == []


@pytest.mark.parametrize("seed", range(4))
def test_closures_match_deleting_each_vertex(spark, seed):
    rng = random.Random(seed)
    edges = [(a + 100 * i, b + 100 * i) for i in range(12) for a, b in random_graph(rng, rng.randrange(2, 14))]
    got = closure_cascades(spark.createDataFrame(edges, "src long, dst long"))
    assert sorted(map(tuple, got.collect())) == sorted(plain_closures(edges))


def test_restart_ranks_match_a_loop_per_set(spark):
    rng = random.Random(9)
    edges = [(rng.randrange(30), rng.randrange(40)) for _ in range(150)]
    sets = {"x": [1, 2, 3], "y": [3], "z": list(range(20))}
    out, count = Counter(a for a, _ in edges), Counter(edges)
    want = {}
    for name, members in sets.items():
        ranks = {v: 1 / len(members) for v in members}
        for _ in range(10):
            inbound = {}
            for (a, b), n in count.items():
                if a in ranks:
                    inbound[b] = inbound.get(b, 0) + ranks[a] * n / out[a]
            ranks = {v: 0.85 * x + (0.15 / len(members) if v in members else 0) for v, x in inbound.items()}
        want |= {(name, v): r for v, r in ranks.items()}
    links = transitions(spark.createDataFrame(edges, "src long, dst long"))
    rows = spark.createDataFrame([(name, v) for name, members in sets.items() for v in members], "name string, id long")
    got = {(r["name"], r["id"]): r["rank"] for r in restart_ranks(links, rows, "name").collect()}
    assert got.keys() == want.keys()
    assert all(math.isclose(got[x], want[x], rel_tol=1e-9) for x in want)


def test_spreading_sends_no_table_to_every_task(spark, monkeypatch):
    links = spark.createDataFrame([(n, n + 1) for n in range(7)] + [(3, 3)], "src long, dst long")
    plans, write = [], type(links).checkpoint
    monkeypatch.setattr(type(links), "checkpoint", lambda df, **how: plans.append(df._jdf.queryExecution().executedPlan().toString()) or write(df, **how))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    got = spread_lowest(links, spark.range(8).selectExpr("id", "-id AS value"))
    assert {r["id"]: r["value"] for r in got.collect()} == dict.fromkeys(range(8), -7)
    assert not any("Broadcast" in plan for plan in plans)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
