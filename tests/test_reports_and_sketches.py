"""Rank report text and the approximate jobs, against brute-force answers."""

from __future__ import annotations

import math
import os
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkrank.functions.formatting import double_text, half_up_3
from linkrank.plans import flight_graph, rank_reports, reference_sql
from tests.sql_compare import duckdb_rows

# Ranks chosen to hit every branch of the two text forms: ties at the third
# decimal, the 1e-3 and 1e7 notation edges, long shortest forms, zero.
ODD_RANKS = [0.0625, 0.00049, 0.0005, 0.001, 0.000999, 1e7, 9999999.5, 12345.0, 1.0 / 3, 2.5e-12,
             0.1 + 0.2, 5e-324, 0.0, 1.0, 0.9995, 0.0015, 123456789.25]


def _shortest_text(x: float) -> str:
    """Shortest round-trip decimal, plain in [1e-3, 1e7), else d.dddE-n."""
    if x == 0.0:
        return "0.0"
    if 1e-3 <= abs(x) < 1e7:
        s = np.format_float_positional(x, unique=True, trim="-")
        return s if "." in s else s + ".0"
    mantissa, exp = np.format_float_scientific(x, unique=True, trim="-").split("e")
    if "." not in mantissa:
        mantissa += ".0"
    return f"{mantissa}E{int(exp)}"


def _half_up(x: float) -> str:
    n = math.floor(Fraction(x) * 1000 + Fraction(1, 2))
    return f"{n // 1000}.{n % 1000:03d}"


@pytest.fixture(scope="module")
def odd_vector(spark):
    rows = [(i + 1, v) for i, v in enumerate(ODD_RANKS)]
    return spark.createDataFrame(rows, "id bigint, rank double")


def test_report_lines_use_shortest_text(odd_vector):
    got = dict(rank_reports.format_ranks(odd_vector, double_text(F.col("rank"))).collect())
    for i, v in enumerate(ODD_RANKS):
        assert got[i + 1] == f"{i + 1} has rank:  {_shortest_text(v)} .", v
        assert float(got[i + 1].split()[-2]) == v


def test_three_decimals_round_half_up_on_binary_value(odd_vector):
    got = dict(rank_reports.format_ranks(odd_vector, half_up_3(F.col("rank"))).collect())
    assert got[1] == "1 has rank:  0.063 ."
    assert got[2] == "2 has rank:  0.000 ."
    for i, v in enumerate(ODD_RANKS):
        assert got[i + 1] == f"{i + 1} has rank:  {_half_up(v)} .", v


@pytest.fixture(scope="module")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


def test_report_jobs_cover_every_stored_rank(spark, odd_dir):
    stored = spark.read.parquet(os.path.join(odd_dir, "prior_ranks.parquet"))
    want = {r["airport_id"]: r["rank"] for r in stored.collect()}
    lines = dict(rank_reports.rank_report_lines(spark, odd_dir).collect())
    rounded = dict(rank_reports.rank_report_three_decimals(spark, odd_dir).collect())
    assert set(lines) == set(want) == set(rounded)
    for k, v in want.items():
        assert lines[k] == f"{k} has rank:  {_shortest_text(v)} ."
        assert rounded[k] == f"{k} has rank:  {_half_up(v)} ."


def _exact_routes(odd_dir):
    sql = f"WITH {reference_sql.FLIGHT_EDGE_ROWS} SELECT src, dst, count(*) FROM e GROUP BY src, dst"
    return {(s, d): c for s, d, c in duckdb_rows(odd_dir, sql)[1]}


def test_distinct_routes_within_two_percent(spark, odd_dir):
    exact = len(_exact_routes(odd_dir))
    est = flight_graph.approx_distinct_routes(spark, odd_dir).first()["routes"]
    assert abs(est - exact) <= 0.02 * exact


def test_top_routes_meet_the_heavy_hitter_bounds(spark, odd_dir):
    routes = _exact_routes(odd_dir)
    total = sum(routes.values())
    got = {(r["src"], r["dst"]): r["est_flights"] for r in flight_graph.approx_top_routes(spark, odd_dir).collect()}
    for key, c in routes.items():
        if c >= 0.0011 * total:
            assert key in got
        if c < 0.0009 * total:
            assert key not in got
    for key, est in got.items():
        assert abs(est - routes[key]) <= 0.0001 * total


def test_rank_quantiles_are_ranks_at_the_right_position(spark, odd_dir):
    sql = f"WITH {reference_sql.FLIGHT_EDGE_ROWS},\n{reference_sql.rank_steps(10)}\nSELECT id, rank FROM r10"
    ranks = sorted(r for _, r in duckdb_rows(odd_dir, sql)[1])
    got = {r["q"]: r["value"] for r in flight_graph.approx_rank_quantiles(spark, odd_dir).collect()}
    assert set(got) == {0.5, 0.9, 0.99}
    for q, v in got.items():
        assert any(math.isclose(v, r, rel_tol=1e-12) for r in ranks)
        position = sum(1 for r in ranks if r <= v * (1 + 1e-12)) / len(ranks)
        assert abs(position - q) <= 0.01, (q, position)
