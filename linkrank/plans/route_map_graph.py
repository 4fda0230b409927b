"""Jobs over published route maps (adjacency lists per network).

Every network is its own graph, and all networks are processed together:
the network is a key column of every join and aggregate, so a thousand
route maps cost one distributed plan per step, not a thousand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import graph
from linkrank.operators.prune import prune_dead_ends
from linkrank.operators.settle import settled
from linkrank.operators.traps import spider_traps
from linkrank.plans.pagerank import pagerank
from linkrank.sources import route_maps as rm
from linkrank.sources.tables import read_table
from linkrank.workspace import checkpoint_dir

KEY = ["network"]


def _routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "route_lists")


def route_map_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge rows per route map with their multiplicity ``edges``."""
    return graph.route_counts(rm.route_edges(_routes(spark, data_dir)), KEY)


def drop_empty_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacency rows with a non-empty list, unchanged; a single pass."""
    return rm.drop_empty_lists(_routes(spark, data_dir)).select("network", "src", "dsts")


def route_map_merge_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One list per ``(network, src)``: every non-null element, repeats kept, sorted."""
    return rm.merged_lists(_routes(spark, data_dir))


def _dead_ends(routes: DataFrame) -> DataFrame:
    merged = rm.merged_lists(routes)
    empty = merged.where(F.size("dsts") == 0).select("network", F.col("src").alias("id"), F.lit("empty_list").alias("kind"))
    e = rm.route_edges(routes)
    no_row = (
        e.select("network", F.col("dst").alias("id")).distinct()
        .join(routes.select("network", F.col("src").alias("id")).distinct(), ["network", "id"], "left_anti")
        .withColumn("kind", F.lit("no_row"))
    )
    return empty.unionByName(no_row)


def route_map_dead_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route map, airports where a walk stops: empty lists and destinations with no row."""
    return _dead_ends(_routes(spark, data_dir))


def route_map_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route map: sources, vertices, edges, self-loops and dead ends."""
    routes = _routes(spark, data_dir)
    e = rm.route_edges(routes)
    srcs = routes.groupBy("network").agg(F.countDistinct("src").alias("sources"))
    edge_stats = e.groupBy("network").agg(
        F.count(F.lit(1)).alias("edges"), F.count_if(F.col("src") == F.col("dst")).alias("self_loops")
    )
    verts = (
        routes.select("network", F.col("src").alias("id"))
        .union(e.select("network", F.col("dst").alias("id")))
        .distinct().groupBy("network").agg(F.count(F.lit(1)).alias("vertices"))
    )
    dead = _dead_ends(routes).groupBy("network").agg(F.count(F.lit(1)).alias("dead_ends"))
    return (
        srcs.join(verts, "network", "left").join(edge_stats, "network", "left").join(dead, "network", "left")
        .select(
            "network", F.col("sources").cast("bigint").alias("sources"), "vertices",
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("edges", "self_loops", "dead_ends")],
        )
    )


def _pruned(routes: DataFrame) -> DataFrame:
    return prune_dead_ends(graph.route_counts(rm.route_edges(routes), KEY), KEY).routes


def route_map_prune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surviving adjacency lists per route map once no dead end is left."""
    kept = _pruned(_routes(spark, data_dir))
    return graph.lists_from_routes(kept, KEY).drop("out_degree")


def route_map_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten taxed steps per route map; every listed source is a seed, empty lists included."""
    routes = _routes(spark, data_dir)
    run = pagerank(rm.route_edges(routes), keys=KEY, seeds=rm.route_sources(routes),
                   max_iter=10, tol=None, trace=False)
    return run.ranks


def route_map_ranks_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route map, ranks once none moves by more than 0.001 (at most 50 steps)."""
    routes = _routes(spark, data_dir)
    run = pagerank(rm.route_edges(routes), keys=KEY, seeds=rm.route_sources(routes), max_iter=50, tol=0.001)
    return run.ranks.select("network", "id", "rank", "iterations")


def route_map_pruned_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route map, forty taxed steps over what survives pruning."""
    kept = _pruned(_routes(spark, data_dir))
    links = graph.transitions_from_routes(kept, KEY).checkpoint(eager=True)
    return pagerank(links=links, keys=KEY, max_iter=40, tol=None, trace=False).ranks


def route_map_spider_traps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route map, the groups of airports that a traveller can enter but never leave."""
    return spider_traps(route_map_edges(spark, data_dir), KEY)


def journey_ends(routes: DataFrame) -> DataFrame:
    """Where random journeys over adjacency lists end: ``(network, end_id, is_trap, members, share)``.

    Travellers start in equal numbers at every source and take edge after edge
    at random.  An end is a dead end, or a spider trap named by its lowest code.
    Between them, the visits to each airport settle; what leaves for an end is
    that end's share, beside those who start there.
    """
    checkpoint_dir(routes.sparkSession)
    counted = graph.route_counts(rm.route_edges(routes), KEY).checkpoint(eager=True)
    starts = rm.route_sources(routes)
    starts = starts.join(starts.groupBy(*KEY).agg((1.0 / F.count("*")).alias("base")), KEY).checkpoint(eager=True)

    traps = spider_traps(counted, KEY).select(*KEY, "id", F.col("trap").alias("end_id"), F.lit(True).alias("is_trap"), "members")
    senders = counted.select(*KEY, F.col("src").alias("id")).distinct()
    everyone = counted.select(*KEY, F.col("dst").alias("id")).union(starts.select(*KEY, "id")).distinct()
    dead = everyone.join(senders, [*KEY, "id"], "left_anti")
    ends = traps.union(dead.select(*KEY, "id", F.col("id").alias("end_id"), F.lit(False), F.lit(1).cast("bigint"))).checkpoint(eager=True)

    links = graph.transitions_from_routes(counted, KEY).checkpoint(eager=True)
    between = starts.join(ends, [*KEY, "id"], "left_anti")
    visits = settled(links, between, KEY)
    arriving = links.join(visits.withColumnRenamed("id", "src"), [*KEY, "src"]).select(*KEY, F.col("dst").alias("id"), (F.col("value") * F.col("p")).alias("share"))
    shares = arriving.union(starts.select(*KEY, "id", "base")).join(ends, [*KEY, "id"])
    return shares.groupBy(*KEY, "end_id", "is_trap", "members").agg(F.sum("share").alias("share"))


def route_map_journey_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of travellers that each dead end and each spider trap of a route map finally swallows."""
    return journey_ends(_routes(spark, data_dir))
