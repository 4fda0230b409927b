"""A stopped rank run continues from its last saved step and ends where an uninterrupted run ends."""

from __future__ import annotations

import os

import pytest

from linkrank import pagerank
from linkrank.plans.stored_runs import resumable_ranks
from tests import graphs


def _ranks(df):
    return {r["id"]: r["rank"] for r in df.collect()}


def test_restart_matches_uninterrupted_run(spark, scratch_dir):
    edges = spark.createDataFrame(graphs.edges(graphs.DEAD2), "src string, dst string")
    want = _ranks(pagerank(edges, max_iter=8, tol=None, trace=False).ranks)
    state = os.path.join(scratch_dir, "state")
    resumable_ranks(edges, state, 3)  # the run that stopped after step 3
    # a step that was being written when the run stopped: no _SUCCESS marker
    spark.createDataFrame([("A", 99.0)], "id string, rank double").write.parquet(os.path.join(state, "step=4"))
    os.remove(os.path.join(state, "step=4", "_SUCCESS"))
    got = _ranks(resumable_ranks(edges, state, 8))
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-15)
    assert sorted(int(n.split("=")[1]) for n in os.listdir(state) if n.startswith("step=")) == list(range(1, 9))
