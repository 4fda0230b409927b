"""Each job against its reference SQL, run in DuckDB over the same tables.

The jobs run on the ``odd`` folder beside the scale folders: a small copy of
the tables with nulls, repeated rows and repeated keys.  Results must be the
same multiset of rows, floats within a relative 1e-9.
"""

from __future__ import annotations

import os

import pytest

from linkrank.plans import (
    csv_graph,
    feed_checks,
    flight_graph,
    order_graph,
    reference_sql,
    route_map_graph,
    stored_runs,
)
from tests.sql_compare import duckdb_rows, same_rows

JOBS = {
    "flights_unknown_airports": feed_checks.flights_unknown_airports,
    "flights_code_mismatch": feed_checks.flights_code_mismatch,
    "late_rows_by_month": feed_checks.late_rows_by_month,
    "csv_scan": csv_graph.csv_scan,
    "csv_header_filter": csv_graph.csv_header_filter,
    "csv_edges_int": csv_graph.csv_edges_int,
    "csv_edges_string": csv_graph.csv_edges_string,
    "csv_line_rejects": csv_graph.csv_line_rejects,
    "csv_union_months": csv_graph.csv_union_months,
    "csv_month_dead_end_check": csv_graph.csv_month_dead_end_check,
    "csv_year_ranks_string_ids": csv_graph.csv_year_ranks_string_ids,
    "csv_month_ranks_converged": csv_graph.csv_month_ranks_converged,
    "csv_month_ranks_fixed": csv_graph.csv_month_ranks_fixed,
    "csv_month_ranks_string_ids": csv_graph.csv_month_ranks_string_ids,
    "csv_year_ranks_broadcast": csv_graph.csv_year_ranks_broadcast,
    "csv_month_ranks_partitioned": csv_graph.csv_month_ranks_partitioned,
    "csv_month_ranks_degree_table": csv_graph.csv_month_ranks_degree_table,
    "flight_edges": flight_graph.flight_edge_list,
    "source_vertices": flight_graph.source_vertex_list,
    "vertex_count": flight_graph.graph_counts,
    "adjacency_lists": flight_graph.adjacency_lists,
    "transition_table": flight_graph.transition_table,
    "init_uniform": flight_graph.init_uniform,
    "init_unit": flight_graph.init_unit,
    "edge_contributions": flight_graph.edge_contributions,
    "inbound_sum": flight_graph.inbound_sum,
    "taxed_step": flight_graph.taxed_step,
    "rank_delta": flight_graph.rank_delta,
    "unconverged_count": flight_graph.unconverged_count,
    "dead_end_airports": flight_graph.dead_end_airports,
    "remove_closed_airports": flight_graph.remove_closed_airports,
    "partition_placement": flight_graph.partition_placement,
    "partition_summary": flight_graph.partition_summary,
    "airport_rank_trace": flight_graph.airport_rank_trace,
    "prune_dead_ends": flight_graph.prune_flight_dead_ends,
    "prune_rounds": flight_graph.prune_round_report,
    "airport_ranks_pruned": flight_graph.airport_ranks_pruned,
    "airport_ranks_all_seeds": flight_graph.airport_ranks_all_seeds,
    "airport_ranks_resume": stored_runs.airport_ranks_resume,
    "airport_ranks_by_month": flight_graph.airport_ranks_by_month,
    "airport_ranks_by_carrier": flight_graph.airport_ranks_by_carrier,
    "airport_ranks_fixed": flight_graph.airport_ranks_fixed,
    "airport_ranks_unit": flight_graph.airport_ranks_unit,
    "airport_ranks_untaxed": flight_graph.airport_ranks_untaxed,
    "airport_ranks_mixed": flight_graph.airport_ranks_mixed,
    "airport_ranks_converged": flight_graph.airport_ranks_converged,
    "airport_ranks_converged_tight": flight_graph.airport_ranks_converged_tight,
    "airport_ranks_partitioned": flight_graph.airport_ranks_partitioned,
    "airport_ranks_broadcast": flight_graph.airport_ranks_broadcast,
    "airport_ranks_from_transitions": flight_graph.airport_ranks_from_transitions,
    "airport_ranks_warm_start": flight_graph.airport_ranks_warm_start,
    "airport_ranks_one_step": flight_graph.airport_ranks_one_step,
    "airport_ranks_flagship": flight_graph.airport_ranks_flagship,
    "airport_code_ranks": flight_graph.airport_code_ranks,
    "top_hubs": flight_graph.top_hubs,
    "busiest_routes": flight_graph.busiest_routes,
    "degree_distribution": flight_graph.degree_distribution,
    "hub_concentration": flight_graph.hub_concentration,
    "rank_shift_vs_prior": flight_graph.rank_shift_vs_prior,
    "rank_shift_month_over_month": flight_graph.rank_shift_month_over_month,
    "route_map_edges": route_map_graph.route_map_edges,
    "drop_empty_lists": route_map_graph.drop_empty_lists,
    "route_map_merge_rows": route_map_graph.route_map_merge_rows,
    "route_map_dead_ends": route_map_graph.route_map_dead_ends,
    "route_map_prune": route_map_graph.route_map_prune,
    "route_map_ranks": route_map_graph.route_map_ranks,
    "route_map_ranks_converged": route_map_graph.route_map_ranks_converged,
    "route_map_pruned_ranks": route_map_graph.route_map_pruned_ranks,
    "route_map_summary": route_map_graph.route_map_summary,
    "trade_nation_ranks": order_graph.trade_nation_ranks,
    "basket_part_ranks_converged": order_graph.basket_part_ranks_converged,
    "event_transition_ranks": order_graph.event_transition_ranks,
}


def test_every_statement_has_a_job():
    assert set(reference_sql.statements()) == set(JOBS)


@pytest.fixture(scope="module")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, odd_dir, name):
    _, want = duckdb_rows(odd_dir, reference_sql.statements()[name])
    got = JOBS[name](spark, odd_dir).collect()
    ok, why = same_rows(got, want)
    assert ok, why
