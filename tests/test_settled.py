"""Settled values against long plain iteration."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta

from linkrank.operators import settle
from linkrank.plans import rank_history
from linkrank.plans.route_map_graph import journey_ends


def plain_ranks(edges, steps=400):
    out = {a: sum(x == a for x, _ in edges) for a, _ in edges}
    ranks = dict.fromkeys(out, 1 / len(out))
    for _ in range(steps):
        inbound = {}
        for a, b in edges:
            if a in ranks:
                inbound[b] = inbound.get(b, 0) + ranks[a] / out[a]
        ranks = {v: 0.15 / len(out) + 0.85 * x for v, x in inbound.items()}
    return ranks


def same(got, want, rel=1e-6):
    assert got.keys() == want.keys()
    assert all(math.isclose(got[x], want[x], rel_tol=rel) for x in want), max((abs(got[x] / want[x] - 1), x) for x in want)


def test_rank_history_matches_long_runs_over_what_was_known(spark, scratch_dir):
    rng = random.Random(8)
    start = datetime(2030, 1, 5)
    rows = []
    for flight in range(260):
        for delivery in range(rng.choice([1, 1, 1, 2, 3])):
            rows.append((flight, rng.randrange(20), rng.choice([None, *range(25)]), start + timedelta(days=rng.randrange(100), seconds=delivery)))
    rows += rows[:20]
    spark.createDataFrame(rows, "flight_id long, origin_airport_id long, dest_airport_id long, ingested_at timestamp").write.parquet(f"{scratch_dir}/flights.parquet")
    want = {}
    for as_of in (date(2030, m, 1) for m in range(2, 6)):
        latest = {}
        for flight, a, b, at in sorted(rows, key=lambda r: r[3]):
            if at.date() < as_of:
                latest[flight] = a, b
        want |= {(as_of, v): r for v, r in plain_ranks([e for e in latest.values() if e[1] is not None]).items()}
    got = rank_history.airport_rank_history(spark, scratch_dir, out_dir=f"{scratch_dir}/run")
    assert got.columns == ["as_of", "id", "rank"]
    same({(r["as_of"], r["id"]): r["rank"] for r in got.collect()}, want)


def test_journey_ends_match_walking_on(spark):
    """Made-up route maps, among them one that travellers hardly ever leave."""
    rng = random.Random(3)
    maps = {f"n{i}": {v: [rng.choice("abcdefghij") for _ in range(rng.randrange(4))] for v in "abcdefgh"[: rng.randrange(2, 9)]} for i in range(12)}
    maps["sticky"] = {"a": ["b"] * 3000 + ["x"], "b": ["a"] * 3000 + ["c"], "c": ["c"]}
    rows = [(name, src, [*dsts, None]) for name, lists in maps.items() for src, dsts in lists.items()]
    got = journey_ends(spark.createDataFrame(rows, "network string, src string, dsts array<string>")).collect()
    want = {}
    for name, lists in maps.items():
        at = dict.fromkeys(lists, 1 / len(lists))
        for _ in range(60_000 if name == "sticky" else 3_000):
            moved = {}
            for v, x in at.items():
                ways = {"a": {"b": 3000, "x": 1}, "b": {"a": 3000, "c": 1}, "c": {"c": 1}}.get(v, {}) if name == "sticky" else {w: lists[v].count(w) for w in lists.get(v, [])}
                total = sum(ways.values())
                for w, n in ways.items() if ways else [(v, 1)]:
                    moved[w] = moved.get(w, 0) + x * n / (total or 1)
            at = moved
        want[name] = at
    shares = {}
    for r in got:
        shares.setdefault(r["network"], {})[r["end_id"]] = r
    assert shares.keys() == maps.keys()
    for name, ends in shares.items():
        assert math.isclose(sum(r["share"] for r in ends.values()), 1, rel_tol=1e-6)
        for r in ends.values():
            if not r["is_trap"] or r["members"] == 1:
                assert math.isclose(r["share"], want[name][r["end_id"]], rel_tol=1e-5), (name, r)


def test_graphs_with_several_slow_parts_settle_in_few_steps(spark, monkeypatch):
    """Three pairs that are hardly left, one behind the other: the error has several slow parts."""
    links = []
    for graph, stay in (("g", 0.999), ("h", 0.99)):
        for c in range(3):
            links += [(graph, v, w, stay / 2) for v in (2 * c, 2 * c + 1) for w in (2 * c, 2 * c + 1)]
            links.append((graph, 2 * c, (2 * c + 2) % 6, (1 - stay) / 2))
    base = [(graph, v, 1.0 + v) for graph in "gh" for v in range(6)]
    want = {(g, v): b for g, v, b in base}
    for _ in range(60_000):
        after = {(g, v): b for g, v, b in base}
        for g, a, b, p in links:
            after[g, b] += want[g, a] * p
        want = after
    cycles = []
    mix = settle._solve

    def counted(laid, values, *rest):
        before = type(values).checkpoint
        monkeypatch.setattr(type(values), "checkpoint", lambda df, **how: cycles.append(df.columns) or before(df, **how))
        return mix(laid, values, *rest)

    monkeypatch.setattr(settle, "_solve", counted)
    got = settle.settled(spark.createDataFrame(links, "g string, src long, dst long, p double"), spark.createDataFrame(base, "g string, id long, base double"), ["g"])
    same({(r["g"], r["id"]): r["value"] for r in got.collect()}, want)
    assert sum("x0" in columns for columns in cycles) <= 4
