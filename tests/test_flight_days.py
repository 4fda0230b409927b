"""Stranded spells, timetable ranks and hub scores against plain loops."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import date, datetime, timedelta

from linkrank.operators.graph import route_counts
from linkrank.operators.hubs import hubs_and_authorities
from linkrank.plans import flight_days
from linkrank.plans.flight_days import stranded_spells, timetable_ranks


def close(got, want):
    assert got.keys() == want.keys()
    assert all(math.isclose(g, w, rel_tol=1e-9) for k in want for g, w in zip(got[k], want[k]))


def test_spells_match_pruning_each_day(spark):
    rng = random.Random(2)
    first = date(2030, 1, 1)
    edges = [(rng.randrange(12), rng.randrange(14), first + timedelta(rng.randrange(60))) for _ in range(60)]
    want, running = [], {}
    last = max(day for *_, day in edges)
    for n in range((last - first).days + 2):
        day = first + timedelta(n)
        routes = {(a, b) for a, b, d in edges if day - timedelta(9) <= d <= day} if day <= last else set()
        gone = set()
        while new := {v for e in routes for v in e if v not in gone and not any(a == v and b not in gone for a, b in routes)}:
            gone |= new
        want += [(v, start, day - timedelta(1), (day - start).days) for v, start in running.items() if v not in gone]
        running = {v: running.get(v, day) for v in gone}
    got = stranded_spells(spark.createDataFrame(edges, "src long, dst long, fl_date date"), days=10)
    assert got.columns == ["id", "first_day", "last_day", "days"]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_spells_do_not_copy_a_route_for_every_day(spark, monkeypatch):
    rows = []
    cut_off = flight_days.cut_off
    monkeypatch.setattr(flight_days, "cut_off", lambda routes, *keys, **more: rows.append(routes.count()) or cut_off(routes, *keys, **more))
    first = date(2030, 1, 1)
    edges = [(0, 1, first + timedelta(n)) for n in range(0, 120, 5)]
    got = stranded_spells(spark.createDataFrame(edges, "src long, dst long, fl_date date"))
    assert sorted(map(tuple, got.collect())) == [(v, first, first + timedelta(115), 116) for v in (0, 1)]
    assert rows[0] <= 4


def test_timetable_ranks_match_following_each_flight(spark):
    rng = random.Random(5)
    start, week = datetime(2030, 3, 1), timedelta(hours=168)
    flights = [(rng.choice([0, 0, 1, 2, 3]), rng.choice([0, 1, 2, 4]), start + timedelta(hours=rng.choice([0, 1, 5]) + 24 * rng.randrange(40))) for _ in range(250)]
    flights += [(0, 1, start), (1, 2, start + week), (1, 3, start + week + timedelta(hours=1)), (1, 1, start)]
    after = [[j for j, (a, _, u) in enumerate(flights) if a == b and t < u <= t + week] for _, b, t in flights]
    ranks = dict.fromkeys(range(len(flights)), 1 / len(flights))
    for _ in range(10):
        inbound = {}
        for f, r in ranks.items():
            for g in after[f]:
                inbound[g] = inbound.get(g, 0) + r / len(after[f])
        ranks = {g: 0.15 / len(flights) + 0.85 * x for g, x in inbound.items()}
    want = {}
    for f, r in ranks.items():
        rank, n = want.get(flights[f][1], (0, 0))
        want[flights[f][1]] = rank + r, n + 1
    got = timetable_ranks(spark.createDataFrame(flights, "src long, dst long, at timestamp"))
    close({r["id"]: (r["rank"], r["flights"]) for r in got.collect()}, want)


def test_journeys_go_on_from_one_block_of_weeks_to_the_next(spark):
    start, n = datetime(2030, 1, 1), 30
    chain = [(i, i + 1, start + timedelta(days=7 * i)) for i in range(n)]
    got = timetable_ranks(spark.createDataFrame(chain, "src long, dst long, at timestamp"))
    close({r["id"]: (r["rank"], r["flights"]) for r in got.collect()}, {i + 1: (1 / n, 1) for i in range(10, n)})


def test_a_timetable_step_moves_only_what_flights_pass_on(spark):
    legs = flight_days._place(spark.createDataFrame([(1, 0, 5, 2)], "id long, block long, at long, dst long"), 4)
    passed = spark.createDataFrame([(1, 3, 0.5), (1, 4, 0.25), (1, 5, 1.0)], "id long, at long, amount double")
    step = flight_days._week_before(legs, passed, 4)
    # one exchange puts the flights in place, the other brings the amounts to them
    assert step._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 2
    assert [tuple(r) for r in step.collect()] == [(1, 0, 5, 2, 0.75)]


def test_hub_scores_match_a_plain_loop(spark):
    rng = random.Random(6)
    edges = [(rng.randrange(20), rng.randrange(25)) for _ in range(90)]
    count = Counter(edges)
    hub = dict.fromkeys({v for e in edges for v in e}, 1.0)
    for _ in range(10):
        authority = {v: sum(hub[a] * n for (a, b), n in count.items() if b == v) for v in hub}
        authority = {v: x / max(authority.values()) for v, x in authority.items()}
        hub = {v: sum(authority[b] * n for (a, b), n in count.items() if a == v) for v in hub}
        hub = {v: x / max(hub.values()) for v, x in hub.items()}
    got = hubs_and_authorities(route_counts(spark.createDataFrame(edges, "src long, dst long")))
    assert got.columns == ["id", "hub", "authority"]
    close({r["id"]: (r["hub"], r["authority"]) for r in got.collect()}, {v: (hub[v], authority[v]) for v in hub})
