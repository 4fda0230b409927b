"""Rank jobs over graphs derived from orders and events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.plans.pagerank import pagerank
from linkrank.sources import orders as og
from linkrank.sources.tables import read_table


def trade_nation_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which nations are most central in the flow of goods: ten taxed steps.

    One edge per matched line item, supplier nation to customer nation.
    The edge table has few vertices and very many parallel edges, which the
    link table collapses before the loop.
    """
    lineitem, orders, customer, supplier, nation = (
        read_table(spark, data_dir, name) for name in ("lineitem", "orders", "customer", "supplier", "nation")
    )
    e = og.trade_edges(lineitem, orders, customer, supplier)
    ranks = pagerank(e, max_iter=10, tol=None, trace=False).ranks
    nations = nation.select(F.col("n_nationkey").alias("id"), F.col("n_name").alias("name"))
    return ranks.join(nations, "id", "left").select(F.col("id").cast("int").alias("id"), "rank", "name")


def basket_part_ranks_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parts ranked by how often they follow one another in orders, to 1e-6."""
    e = og.basket_edges(read_table(spark, data_dir, "lineitem"))
    run = pagerank(e, max_iter=50, tol=1e-6)
    return run.ranks.select(
        F.col("id").cast("bigint").alias("id"), "rank", F.lit(run.iterations).cast("int").alias("iterations")
    )


def event_transition_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event types ranked by how users move from one to the next: ten taxed steps."""
    e = og.click_edges(read_table(spark, data_dir, "events"))
    return pagerank(e, max_iter=10, tol=None, trace=False).ranks
