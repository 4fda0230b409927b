"""Spider traps: groups of vertices that edges enter but never leave.

A trap is a strongly connected group without an edge out of it, in which every
member has an edge; rank that enters one never comes back.  Traps are found by
spreading the lowest id along the edges, so a graph of any size is one
distributed plan per round, and many graphs (``keys``) advance together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.workspace import checkpoint_dir, partitions_for

ROUNDS = 3


def spread_lowest(links: DataFrame, values: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Give every vertex the lowest value among its own and those it can reach.

    ``links`` holds ``(keys..., src, dst)`` and ``values`` a row
    ``(keys..., id, value)`` for every vertex; a null value is none.  Each
    round moves values one edge further, so the number of rounds is the longest
    way that a value has to go, plus at most ``ROUNDS``, after which values are
    written and compared.  The links are placed once, with a row from each vertex
    to itself that keeps its own value, and only the minima of every task are
    shuffled, so a hub costs no more than others and nothing goes to all tasks.
    """
    k = list(keys)
    values = values.select(*k, "id", "value").checkpoint(eager=True)
    laid = links.where("src != dst").select(*k, "src", "dst").union(values.select(*k, F.col("id").alias("src"), F.col("id").alias("dst")))
    with partitions_for(links.sparkSession, laid.count()) as placed:
        laid = laid.repartition(placed, *k, "dst").sortWithinPartitions(*k, "dst").persist(StorageLevel.MEMORY_AND_DISK)
        while True:
            for _ in range(ROUNDS):
                reached = laid.join(values.select(*k, F.col("id").alias("dst"), "value").hint("merge"), [*k, "dst"])
                own = F.when(F.col("src") == F.col("dst"), F.col("value"))
                values = reached.groupBy(*k, F.col("src").alias("id")).agg(F.min("value").alias("value"), F.min(own).alias("own"))
            values = values.checkpoint(eager=True)
            if values.where("NOT value <=> own").isEmpty():
                laid.unpersist()
                return values.select(*k, "id", "value")


def spider_traps(routes: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Members of every trap: ``(keys..., id, trap, members, edges_in)``.

    ``routes`` holds ``(keys..., src, dst, edges)``.  ``trap`` is the lowest id
    of the group, ``members`` its size and ``edges_in`` the number of edges that
    enter it from outside.  A vertex whose only edges are self-loops is a trap of
    its own; a dead end is none.

    First every vertex learns the lowest id it can reach.  Members of a trap all
    learn the trap's own lowest id, but so may vertices that lead there.  So the
    vertices with that id then tell all they can reach; a group is a trap if
    none of those told knows a way to another id.
    """
    k = list(keys)
    checkpoint_dir(routes.sparkSession)
    routes = routes.select(*k, "src", "dst", "edges").checkpoint(eager=True)
    links = routes.where("src != dst")
    vertices = routes.select(*k, F.explode(F.array("src", "dst")).alias("id")).distinct()
    lowest = spread_lowest(links, vertices.withColumn("value", F.col("id")), k)

    def named(side: str) -> DataFrame:
        return lowest.select(*k, F.col("id").alias(side), F.col("value").alias(f"{side}_lowest"))

    known = links.join(named("src"), [*k, "src"]).join(named("dst"), [*k, "dst"]).checkpoint(eager=True)
    within = known.where("src_lowest = dst_lowest").select(*k, F.col("dst").alias("src"), F.col("src").alias("dst"))
    told = spread_lowest(within, lowest.withColumn("value", F.when(F.col("id") == F.col("value"), F.col("value"))), k).where("value IS NOT NULL")

    leaving = known.where("src_lowest != dst_lowest").select(*k, F.col("src").alias("id")).distinct()
    open_groups = told.join(leaving, [*k, "id"], "left_semi").select(*k, "value").distinct()
    sends = routes.select(*k, F.col("src").alias("id")).distinct()
    members = told.join(open_groups, [*k, "value"], "left_anti").join(sends, [*k, "id"], "left_semi")
    members = members.select(*k, "id", F.col("value").alias("trap")).checkpoint(eager=True)

    def side(name: str) -> DataFrame:
        return members.select(*k, F.col("id").alias(name), F.col("trap").alias(f"{name}_trap"))

    entering = links.join(side("dst"), [*k, "dst"]).join(side("src"), [*k, "src"], "left").where("src_trap IS NULL")
    edges_in = entering.groupBy(*k, F.col("dst_trap").alias("trap")).agg(F.sum("edges").alias("edges_in"))
    sizes = members.groupBy(*k, "trap").agg(F.count("*").alias("members")).join(edges_in, [*k, "trap"], "left")
    return members.join(sizes, [*k, "trap"]).select(*k, "id", "trap", "members", F.coalesce("edges_in", F.lit(0)).cast("bigint").alias("edges_in"))
