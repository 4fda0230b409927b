"""Jobs over the flight feed's route graph.

Every job reads the tables it names from ``data_dir`` and returns a
DataFrame.  The graph is always built the same way
(:func:`linkrank.sources.flights.flight_edges`): one edge per flight, from
its latest delivery, origin id to destination id; cancelled flights and
self-loops stay.  Jobs that must leave a table behind write it to a fresh
folder under the session's checkpoint folder (or ``out_dir``) and return
what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.operators import graph, layout, steps
from linkrank.operators.closures import closure_cascades
from linkrank.operators.hubs import hubs_and_authorities
from linkrank.operators.prune import prune_dead_ends
from linkrank.plans.pagerank import pagerank
from linkrank.plans.restart_ranks import restart_ranks
from linkrank.sources.flights import code_edges, flight_edges
from linkrank.sources.tables import read_table
from linkrank.workspace import bounded_tasks, checkpoint_dir, run_dir

PARTITIONS = 24


def edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(src, dst)`` of the current flight graph."""
    return flight_edges(read_table(spark, data_dir, "flights"), extra=()).select("src", "dst")


def _prior(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prior_ranks").select(F.col("airport_id").alias("id"), "rank")


def _airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "airports")


def _out(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return out_dir or run_dir(spark, job)


# ---------------------------------------------------------------- graph tables

def flight_edge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per kept flight: ``flight_id, src, dst, fl_date, carrier``."""
    return flight_edges(read_table(spark, data_dir, "flights"))


def source_vertex_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airports that send at least one flight, with ``out_edges``: the default seeds."""
    return graph.source_vertices(edges(spark, data_dir))


def graph_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``n_sources, n_vertices, n_edges, n_dest_only`` of the flight graph."""
    return graph.vertex_count(edges(spark, data_dir))


def adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each origin's destinations, one element per flight, sorted, with ``out_degree``."""
    return graph.adjacency(edges(spark, data_dir))


def transition_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The reusable link table ``src, dst, edges, out_degree, p``, written for later runs."""
    path = _out(spark, out_dir, "transition-table")
    graph.transitions(edges(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def dead_end_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Destinations that never send a flight, with the edges into them."""
    return graph.dead_ends(edges(spark, data_dir))


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airports per out-degree and per in-degree value."""
    return graph.degree_distribution(edges(spark, data_dir))


def remove_closed_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route counts after deleting closed airports' routes out and in."""
    closed = _airports(spark, data_dir).where(F.col("status") == "closed").select(F.col("airport_id").alias("id"))
    return graph.remove_vertices(graph.route_counts(edges(spark, data_dir)), closed).select("src", "dst", "edges")


def prune_flight_dead_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route counts ``src, dst, edges`` left once no dead end remains."""
    return prune_dead_ends(graph.route_counts(edges(spark, data_dir))).routes


def prune_round_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pruning round: vertices and edges removed, edges left."""
    return prune_dead_ends(graph.route_counts(edges(spark, data_dir))).rounds


def partition_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition (origin id modulo 24) of each origin airport, labelled ``id#partition``."""
    return layout.placement(edges(spark, data_dir).select("src"), "src", PARTITIONS)


def partition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges and origins per partition 0..23 when links are placed by origin modulo 24."""
    return layout.summary(edges(spark, data_dir), "src", PARTITIONS)


# ------------------------------------------------------------ steps from a vector

def init_uniform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every seed airport at 1/N."""
    seeds = graph.source_vertices(edges(spark, data_dir)).select("id").checkpoint(eager=True)
    return steps.init_uniform(seeds, seeds.count())


def init_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every seed airport at 1."""
    return steps.init_unit(graph.source_vertices(edges(spark, data_dir)).select("id"))


def edge_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each route carries from the stored rank vector: ``rank(src) * share``."""
    links = graph.transitions(edges(spark, data_dir))
    return steps.contributions(links, _prior(spark, data_dir))


def inbound_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each airport receives from the stored vector, before taxation."""
    links = graph.transitions(edges(spark, data_dir))
    return steps.inbound_sum(steps.contributions(links, _prior(spark, data_dir)))


def _one_step_from_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    run = pagerank(edges(spark, data_dir), init=_prior(spark, data_dir), max_iter=1, tol=None, trace=False)
    return run.ranks


def taxed_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """One taxed step from the stored rank vector (N = distinct origins)."""
    return _one_step_from_prior(spark, data_dir)


def rank_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """``|new - old|`` per airport between the stored vector and one step from it."""
    new = _one_step_from_prior(spark, data_dir)
    return steps.rank_delta(new, _prior(spark, data_dir)).select("id", "old_rank", "new_rank", "delta")


def unconverged_count(spark: SparkSession, data_dir: str, tol: float = 0.001) -> DataFrame:
    """Airports compared, and those moving more than ``tol`` in one step from the stored vector."""
    new = _one_step_from_prior(spark, data_dir)
    return steps.unconverged_count(steps.rank_delta(new, _prior(spark, data_dir)), tol)


# --------------------------------------------------------------------- rankings

def airport_ranks_one_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """A single taxed step from the uniform start."""
    return pagerank(edges(spark, data_dir), max_iter=1, tol=None, trace=False).ranks


def airport_ranks_fixed(spark: SparkSession, data_dir: str, steps_: int = 40) -> DataFrame:
    """Forty taxed steps from 1/N."""
    return pagerank(edges(spark, data_dir), max_iter=steps_, tol=None, trace=False).ranks


def airport_ranks_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten steps from 1 with teleport 0.15, so ranks sum near N."""
    return pagerank(edges(spark, data_dir), init="unit", teleport="unit", max_iter=10, tol=None, trace=False).ranks


def airport_ranks_untaxed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten steps of plain power iteration from 1/N: no damping, no teleport."""
    return pagerank(edges(spark, data_dir), damping=1.0, jump=0.0, max_iter=10, tol=None, trace=False).ranks


def airport_ranks_mixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten steps from 1/N with an undivided teleport of 0.15."""
    return pagerank(edges(spark, data_dir), teleport="unit", max_iter=10, tol=None, trace=False).ranks


def _converged(spark, data_dir, tol, out_dir=None, job="converged", **kw) -> DataFrame:
    run = pagerank(edges(spark, data_dir), max_iter=50, tol=tol, **kw)
    path = _out(spark, out_dir, job)
    run.trace.write.parquet(f"{path}/trace")
    return run.ranks.select(
        "id", "rank", F.lit(run.iterations).cast("int").alias("iterations"), F.lit(run.converged).alias("converged")
    )


def airport_ranks_converged(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ranks once no airport moves by more than 0.001 (at most 50 steps); the trace is written."""
    return _converged(spark, data_dir, 0.001, out_dir, "airport-ranks-converged")


def airport_ranks_converged_tight(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ranks once no airport moves by more than one millionth (at most 50 steps)."""
    return _converged(spark, data_dir, 1e-6, out_dir, "airport-ranks-converged-tight")


def airport_rank_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per step of the converging loop: ranked, compared, unconverged, rank sum."""
    return pagerank(edges(spark, data_dir), max_iter=50, tol=0.001).trace


def airport_ranks_partitioned(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Converged ranks with links held at partition ``origin mod 24`` for the whole loop.

    The placement is reported (rows per partition) next to the result; the
    layout changes no number.
    """
    path = _out(spark, out_dir, "airport-ranks-partitioned")
    checkpoint_dir(spark)
    links = graph.transitions(edges(spark, data_dir)).checkpoint(eager=True)
    layout.summary(links, "src", PARTITIONS, count="edges").write.parquet(f"{path}/partition_rows")
    run = pagerank(links=links, max_iter=50, tol=0.001, strategy="partitioned", num_partitions=PARTITIONS, placement="modulo")
    return run.ranks.select("id", "rank", F.lit(run.iterations).cast("int").alias("iterations"))


def airport_ranks_broadcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converged ranks with the rank vector broadcast each step; links never reshuffle."""
    run = pagerank(edges(spark, data_dir), max_iter=50, tol=0.001, strategy="broadcast")
    return run.ranks.select("id", "rank", F.lit(run.iterations).cast("int").alias("iterations"))


def airport_ranks_from_transitions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Converged ranks from a link table written once and read by every step."""
    path = _out(spark, out_dir, "airport-ranks-from-transitions")
    graph.transitions(edges(spark, data_dir)).write.parquet(f"{path}/links")
    stored = graph.transitions_from_counts(spark.read.parquet(f"{path}/links"))
    run = pagerank(links=stored, max_iter=50, tol=0.001)
    return run.ranks.select("id", "rank", F.lit(run.iterations).cast("int").alias("iterations"))


def airport_ranks_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten taxed steps continuing from the stored rank vector."""
    return pagerank(edges(spark, data_dir), init=_prior(spark, data_dir), max_iter=10, tol=None, trace=False).ranks


def airport_ranks_all_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten taxed steps with every listed airport as a seed (N = airports)."""
    seeds = _airports(spark, data_dir).select(F.col("airport_id").alias("id"))
    return pagerank(edges(spark, data_dir), seeds=seeds, max_iter=10, tol=None, trace=False).ranks


def airport_ranks_pruned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty taxed steps over the graph left after pruning dead ends (N recounted)."""
    pruned = prune_dead_ends(graph.route_counts(edges(spark, data_dir))).routes
    links = graph.transitions_from_routes(pruned)
    return pagerank(links=links, max_iter=40, tol=None, trace=False).ranks


def _monthly_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(month, id, rank)`` after ten taxed steps within each month's own graph."""
    checkpoint_dir(spark)
    flights = read_table(spark, data_dir, "flights")
    e = flight_edges(flights, extra=("fl_date",)).select(F.trunc("fl_date", "month").alias("month"), "src", "dst")
    with bounded_tasks(spark, flights.count()):
        links = graph.transitions(e, ["month"]).select("month", "src", "dst", "p").checkpoint(eager=True)
    return pagerank(links=links, keys=["month"], max_iter=10, tol=None, trace=False).ranks


def airport_ranks_by_month(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ten taxed steps within each month's own graph; written partitioned by month."""
    path = _out(spark, out_dir, "airport-ranks-by-month")
    _monthly_ranks(spark, data_dir).write.partitionBy("month").parquet(path)
    return spark.read.parquet(path).select("month", "id", "rank")


def airport_ranks_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten taxed steps within each carrier's own network."""
    e = flight_edges(read_table(spark, data_dir, "flights"), extra=("carrier",))
    return pagerank(e.select("carrier", "src", "dst"), keys=["carrier"], max_iter=10, tol=None, trace=False).ranks


def airport_ranks_by_alliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten taxed steps within each alliance's network, all its carriers together."""
    members = read_table(spark, data_dir, "carriers").where("alliance IS NOT NULL").select("carrier", "alliance")
    e = flight_edges(read_table(spark, data_dir, "flights"), extra=("carrier",)).join(members, "carrier")
    return pagerank(e.select("alliance", "src", "dst"), keys=["alliance"], max_iter=10, tol=None, trace=False).ranks


def dead_end_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pruning round that removes each dead-end airport: its place in a feeder chain."""
    e = edges(spark, data_dir)
    out = e.select(F.col("src").alias("id"), F.lit(0).alias("round")).where("false")
    for i, gone in enumerate(prune_dead_ends(graph.route_counts(e)).removed, 1):
        out = out.union(gone.select("id", F.lit(i)))
    return out


def rank_stability_by_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converged ranks under each join of links and ranks, with the largest difference per airport."""
    checkpoint_dir(spark)
    links = graph.transitions(edges(spark, data_dir)).checkpoint(eager=True)
    names = ("broadcast", "partitioned", "shuffle")
    runs = [pagerank(links=links, max_iter=50, tol=0.001, strategy=n).ranks.withColumnRenamed("rank", f"rank_{n}") for n in names]
    ranks = [F.col(f"rank_{n}") for n in names]
    side_by_side = runs[0].join(runs[1], "id", "full").join(runs[2], "id", "full")
    return side_by_side.select("id", *ranks, (F.greatest(*ranks) - F.least(*ranks)).alias("max_diff"))


def rank_shift_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each airport's change of monthly rank from the previous month."""
    monthly = _monthly_ranks(spark, data_dir)
    prev = monthly.select(F.add_months("month", 1).alias("month"), "id", F.col("rank").alias("prev_rank"))
    return monthly.join(prev, ["month", "id"]).select(
        "month", "id", "prev_rank", "rank", (F.col("rank") - F.col("prev_rank")).alias("change")
    )


def rank_shift_vs_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """This year's ten-step ranks against the stored vector: who rose, who fell."""
    now = pagerank(edges(spark, data_dir), max_iter=10, tol=None, trace=False).ranks
    prior = _prior(spark, data_dir).withColumnRenamed("rank", "prior_rank")
    return prior.join(now, "id", "full").select(
        "id", "prior_rank", "rank", (F.col("rank") - F.col("prior_rank")).alias("change")
    )


def airport_code_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten taxed steps over airport codes as keyed in (trimmed, upper-cased)."""
    return pagerank(code_edges(read_table(spark, data_dir, "flights")), max_iter=10, tol=None, trace=False).ranks


def airport_ranks_flagship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which airports are most central: ten taxed steps, with code and name."""
    ranks = pagerank(edges(spark, data_dir), max_iter=10, tol=None, trace=False).ranks
    names = _airports(spark, data_dir).select(F.col("airport_id").alias("id"), "code", "name")
    return ranks.join(names, "id", "left").select("id", "rank", "code", "name")


def top_hubs(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The twenty most central airports by converged rank, with code and name."""
    ranks = pagerank(edges(spark, data_dir), max_iter=50, tol=0.001).ranks
    best = ranks.orderBy(F.col("rank").desc(), F.col("id").asc()).limit(top)
    names = _airports(spark, data_dir).select(F.col("airport_id").alias("id"), "code", "name")
    order = Window.orderBy(F.col("rank").desc(), F.col("id").asc())
    return best.join(names, "id", "left").select(
        F.row_number().over(order).cast("int").alias("position"), "id", "code", "name", "rank"
    )


# ---------------------------------------------------------------------- reports

def busiest_routes(spark: SparkSession, data_dir: str, top: int = 50) -> DataFrame:
    """The fifty routes with the most flights and their share of all flights."""
    routes = graph.route_counts(edges(spark, data_dir)).checkpoint(eager=True)
    total = routes.agg(F.sum("edges")).first()[0] or 0
    best = routes.orderBy(F.col("edges").desc(), "src", "dst").limit(top)
    order = Window.orderBy(F.col("edges").desc(), "src", "dst")
    return best.select(
        F.row_number().over(order).cast("int").alias("position"), "src", "dst",
        F.col("edges").alias("flights"), (F.col("edges") / F.lit(float(total))).alias("share"),
    )


def hub_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of all flights leaving the busiest origin and the ten busiest."""
    per_origin = graph.source_vertices(edges(spark, data_dir)).checkpoint(eager=True)
    total = per_origin.agg(F.sum("out_edges")).first()[0] or 0
    top10 = per_origin.orderBy(F.col("out_edges").desc(), F.col("id").asc()).limit(10)
    t = F.lit(float(total))
    return top10.agg(
        F.max_by("id", F.struct(F.col("out_edges"), -F.col("id"))).alias("top_origin"),
        F.max("out_edges").alias("top_edges"),
        F.sum("out_edges").alias("top10_edges"),
    ).select(
        F.lit(int(total)).cast("bigint").alias("edges"), "top_origin",
        (F.col("top_edges") / t).alias("top_share"),
        (F.col("top10_edges") / t).alias("top10_share"),
    )


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct routes (relative error about 0.5%)."""
    e = edges(spark, data_dir)
    return e.agg(F.approx_count_distinct(F.xxhash64("src", "dst"), rsd=0.005).cast("double").alias("routes"))


def approx_top_routes(spark: SparkSession, data_dir: str, share: float = 0.001) -> DataFrame:
    """Routes carrying at least ``share`` of all flights, with their counts.

    Route counts are partial-then-final aggregates: each task collapses its
    own routes before the shuffle, so the exchange carries at most one row
    per route per task and the counts come out exact -- within any error
    bound a sketch would allow -- at no extra cost.
    """
    routes = graph.route_counts(edges(spark, data_dir)).checkpoint(eager=True)
    total = routes.agg(F.sum("edges")).first()[0] or 0
    return routes.where(F.col("edges") >= F.lit(share * total)).select(
        "src", "dst", F.col("edges").cast("double").alias("est_flights")
    )


def approx_rank_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of ten-step ranks."""
    ranks = pagerank(edges(spark, data_dir), max_iter=10, tol=None, trace=False).ranks
    qs = [0.5, 0.9, 0.99]
    values = ranks.agg(F.percentile_approx("rank", qs, 10000).alias("v"))
    return values.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("value"))).alias("z")
    ).select(F.col("z.q").alias("q"), F.col("z.value").alias("value"))


def airport_closure_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every airport, which others lose their last onward flight if it closes."""
    return closure_cascades(edges(spark, data_dir))


def airport_ranks_by_home_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten taxed steps per country, with walks that start and restart at its own airports."""
    checkpoint_dir(spark)
    links = graph.transitions(edges(spark, data_dir)).checkpoint(eager=True)
    homes = _airports(spark, data_dir).select("country", F.col("airport_id").alias("id"))
    senders = links.select(F.col("src").alias("id")).distinct()
    return restart_ranks(links, homes.where("country IS NOT NULL").join(senders, "id", "left_semi"), "country")


def rank_step_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where links, contributions and new ranks sit when airport codes are spread over 24 partitions."""
    return layout.step_placement(code_edges(read_table(spark, data_dir, "flights")), PARTITIONS)


def airport_hubs_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hub and authority scores of every airport after ten rounds."""
    return hubs_and_authorities(graph.route_counts(edges(spark, data_dir)))
