"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from linkrank.llm.runs import Run


def _star(edges: DataFrame) -> DataFrame:
    """Rows (u, v) with the smallest of u and its neighbours as ``low``.

    The minima are dealt out anew, so that Spark can split the rows of a hub.
    """
    low = edges.groupBy("u").agg(F.min("v").alias("low")).hint("rebalance")
    return edges.join(low, "u").withColumn("low", F.least("u", "low"))


def _large(edges: DataFrame) -> DataFrame:
    """Every larger neighbour of u points to the smallest node around u."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _star(both).filter("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))


def _small(edges: DataFrame) -> DataFrame:
    """u and its smaller neighbours point to the smallest of them."""
    stars = _star(edges)
    hooks = stars.select(F.col("v").alias("u"), F.col("low").alias("v"))
    own = stars.select("u", F.col("low").alias("v"))
    return hooks.union(own).filter("u > v").distinct()


def components(run: Run, links: DataFrame) -> DataFrame:
    """Links (a, b) to rows (node, root): the smallest node reachable from each linked node.

    Roots have no row.  Links may repeat, run either way or join a node to
    itself.  Each round is a written table; a checksum of the edges tells when
    a round changes nothing.
    """
    edges = run.keep(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u > v").distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state
        edges = run.keep(_small(_large(edges)))
