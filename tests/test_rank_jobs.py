"""Joins, alliances and feeder chains on the stored flights, and files that arrive in parts."""

from __future__ import annotations

import os
import re

from linkrank import workspace
from linkrank.operators import graph
from linkrank.plans import flight_graph
from linkrank.streaming.file_ingest import EdgeIngest
from tests.sql_compare import duckdb_rows


def test_joins_agree(spark, data_root):
    rows = flight_graph.rank_stability_by_strategy(spark, os.path.join(data_root, "sf0.001")).collect()
    assert rows and all(None not in r and r["max_diff"] <= 1e-9 for r in rows)


def test_round_follows_the_deepest_destination(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    depth = dict(map(tuple, flight_graph.dead_end_depth(spark, data).collect()))
    assert depth and max(depth.values()) > 1
    onward: dict[int, set[int]] = {}
    for r in flight_graph.flight_edge_list(spark, data).select("src", "dst").distinct().collect():
        onward.setdefault(r["src"], set()).add(r["dst"])
    for airport, turn in depth.items():
        assert turn == 1 + max((depth[d] for d in onward.get(airport, ())), default=0)


def test_alliances_rank_their_own_flights(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    got = {r["alliance"] for r in flight_graph.airport_ranks_by_alliance(spark, data).collect()}
    _, want = duckdb_rows(data, "SELECT DISTINCT alliance FROM carriers WHERE alliance IS NOT NULL")
    assert got == {r[0] for r in want}


def test_a_file_over_two_batches_loses_no_line(spark, scratch_dir):
    lines = ["header"] + [f"2030-01-01,XX,1,{i},{i + 1},A,B" for i in range(1, 5)]
    rows = [("2030-01/chunk-000.csv", i, line) for i, line in enumerate(lines)]
    ingest = EdgeIngest(spark, scratch_dir)
    table = lambda part: spark.createDataFrame(part, "file string, line_no bigint, line string")
    ingest.apply(table(rows[:3]), 0)
    ingest.apply(table(rows[2:]), 1)
    ingest.apply(table(rows), 2)
    assert sorted((r["line_no"], r["src"]) for r in ingest.edges().collect()) == [(i, i) for i in range(1, 5)]


def test_monthly_links_are_made_in_more_tasks_for_more_flights(spark, sf001, monkeypatch):
    plans = []
    transitions = graph.transitions

    def noted(*args):
        links = transitions(*args)
        plans.append(links._jdf.queryExecution().executedPlan().toString())
        return links

    monkeypatch.setattr(graph, "transitions", noted)
    monkeypatch.setattr(workspace, "ROWS_A_TASK", 500)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    flight_graph.rank_shift_month_over_month(spark, sf001)
    rows = spark.read.parquet(f"{sf001}/flights.parquet").count()
    assert re.search(rf"hashpartitioning\(flight_id#\d+L, {-(-rows // 500)}\)", plans[0])
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
