"""Known rank vectors of small textbook graphs.

Each case fixes the start, teleport, damping and step count that reproduce
the recorded vector; the tolerance is 1e-12.
"""

from __future__ import annotations

import pytest

from linkrank import pagerank
from tests import graphs

TOL = 1e-12


def _edges(spark, text):
    return spark.createDataFrame(graphs.edges(text), "src string, dst string")


def _seeds(spark, text):
    return spark.createDataFrame([(s,) for s in graphs.sources(text)], "id string")


def _ranks(run):
    return {r["id"]: r["rank"] for r in run.ranks.collect()}


def _check(got, expected):
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, abs=TOL), k


B = 0.8889973958333333
CASES = [
    ("G1", graphs.STRONG, "unit", "unit", 1.0, 0.0, 10, {"A": 1.3330078125, "B": B, "C": B, "D": B}),
    ("G2", graphs.STRONG, "unit", "unit", 0.85, None, 10,
     {"A": 1.298188273285468, "B": 0.9006039089048439, "C": 0.9006039089048439, "D": 0.9006039089048439}),
    ("G3", graphs.STRONG, "uniform", "uniform", 0.85, None, 10,
     {"A": 0.324547068321367, "B": 0.22515097722621097, "C": 0.22515097722621097, "D": 0.22515097722621097}),
    ("G4", graphs.STRONG, "uniform", "uniform", 1.0, 0.0, 10,
     {"A": 0.333251953125, "B": 0.22224934895833331, "C": 0.22224934895833331, "D": 0.22224934895833331}),
    ("G5", graphs.STRONG, "uniform", "unit", 0.85, None, 10,
     {"A": 1.1013619339848675, "B": 0.769338284330988, "C": 0.769338284330988, "D": 0.769338284330988}),
    ("G9", graphs.DEAD1, "uniform", "uniform", 0.85, None, 10,
     {"A": 0.08345150254697631, "B": 0.10726293468943901, "C": 0.10726293468943901, "D": 0.10726293468943901}),
    ("G10", graphs.DEAD2, "uniform", "uniform", 0.85, None, 40,
     {"A": 0.06599450089874627, "B": 0.08469294289673751, "C": 0.08469294289673751,
      "D": 0.08469294289673751, "E": 0.10198900179749254}),
    ("G11", graphs.DEAD2, "uniform", "uniform", 1.0, 0.0, 30,
     {"A": 1.1460050840886826e-5, "B": 1.670218875177427e-5, "C": 1.670218875177427e-5,
      "D": 1.670218875177427e-5, "E": 2.2920101681773652e-5}),
    ("G12", graphs.CORE, "uniform", "uniform", 0.85, None, 40,
     {"A": 0.23391812865497083, "B": 0.43274853801169566, "D": 0.33333333333333326}),
]


@pytest.mark.parametrize("name,graph,init,teleport,damping,jump,steps,expected", CASES, ids=[c[0] for c in CASES])
def test_recorded_vectors(spark, name, graph, init, teleport, damping, jump, steps, expected):
    run = pagerank(
        _edges(spark, graph), seeds=_seeds(spark, graph), init=init, teleport=teleport,
        damping=damping, jump=jump, max_iter=steps, tol=None, trace=False,
    )
    _check(_ranks(run), expected)


def test_convergence_stops_at_step_seven(spark):
    run = pagerank(_edges(spark, graphs.STRONG), max_iter=50, tol=0.001)
    assert run.iterations == 7 and run.converged
    assert [r["unconverged"] for r in run.trace.orderBy("step").collect()] == [4, 4, 4, 4, 4, 1, 0]
    _check(_ranks(run), {"A": 0.3247481431777954, "B": 0.2250839522740682,
                         "C": 0.2250839522740682, "D": 0.2250839522740682})


def test_warm_start_continues_untaxed_trap_vector(spark):
    edges = _edges(spark, graphs.TRAP)
    first = pagerank(edges, damping=1.0, jump=0.0, max_iter=10, tol=None, trace=False)
    _check(_ranks(first), {"A": 0.008034537358539094, "B": 0.011709707754629628,
                           "C": 0.9685460471322016, "D": 0.011709707754629628})
    second = pagerank(edges, init=first.ranks, max_iter=10, tol=None, trace=False)
    _check(_ranks(second), {"A": 0.0819364986973263, "B": 0.10505493582860226,
                            "C": 0.7079536296454688, "D": 0.10505493582860226})


@pytest.mark.parametrize("strategy", ["broadcast", "partitioned", "shuffle"])
def test_strategies_agree(spark, strategy):
    run = pagerank(_edges(spark, graphs.STRONG), max_iter=10, tol=None, strategy=strategy, trace=False)
    _check(_ranks(run), {"A": 0.324547068321367, "B": 0.22515097722621097,
                         "C": 0.22515097722621097, "D": 0.22515097722621097})
