"""Edges from real CSV files, and how often jobs read their input."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from linkrank.plans import csv_graph, flight_graph
from linkrank.sources import flight_files as ff
from linkrank.sources.tables import read_table


def test_files_give_the_edges_of_their_lines(spark, data_root, scratch_dir):
    data = os.path.join(data_root, "odd")
    texts: dict[str, dict[int, str]] = {}
    for r in read_table(spark, data, "flight_lines").where("file IS NOT NULL AND line_no IS NOT NULL AND line IS NOT NULL").collect():
        texts.setdefault(r["file"], {})[r["line_no"]] = r["line"]
    rows = [(name, i, line) for name, lines in texts.items() for i, line in lines.items() if 0 in lines]
    for name in {name for name, _, _ in rows}:
        path = os.path.join(scratch_dir, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as out:
            out.write("".join(f"{line}\n" for _, line in sorted(texts[name].items())))
    edges = lambda lines: Counter(map(tuple, ff.with_month(ff.edges_from_lines(lines)).select("month", "src", "dst").collect()))
    want = edges(spark.createDataFrame(rows, "file string, line_no bigint, line string"))
    got = edges(ff.data_lines_from_files(ff.read_flight_files(spark, os.path.join(scratch_dir, "*", "*.csv"))))
    assert want and got == want


@pytest.mark.parametrize(
    "job",
    [flight_graph.dead_end_airports, flight_graph.degree_distribution, flight_graph.graph_counts, flight_graph.adjacency_lists, csv_graph.csv_month_dead_end_check],
)
def test_input_is_read_once(spark, data_root, capsys, job):
    job(spark, os.path.join(data_root, "sf0.001")).explain()
    assert capsys.readouterr().out.count("FileScan parquet") == 1
