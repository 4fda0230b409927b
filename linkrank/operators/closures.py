"""Vertices that are cut off as their ways out disappear one after another.

Nothing is deleted from a graph here.  Every vertex has a count of the routes it
can still take; what is cut off takes one off the counts of those that lead to
it, and a vertex whose count reaches zero is cut off next.  So a round reads
only the routes into what the round before it cut off, and many graphs, or many
closures of one graph, go through the same rounds together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.workspace import checkpoint_dir


def _with_ways(routes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct routes with ``ways``, the number of them that leave their source."""
    routes = routes.select(*keys, "src", "dst").distinct()
    return routes.join(routes.groupBy(*keys, "src").agg(F.count("*").alias("ways")), [*keys, "src"]).checkpoint(eager=True)


def _count_down(routes: DataFrame, cut: DataFrame, left: DataFrame | None, keys: Sequence[str], of_routes: Sequence[str]) -> DataFrame:
    """All that is cut off, ``(keys..., id, round)``, starting with the rows ``(keys..., id)`` of ``cut``.

    ``left`` holds the counts ``(keys..., src, ways)`` that are already lowered;
    all others are as in ``routes``, which carries the keys named ``of_routes``.
    """
    k, step = list(keys), 1
    newest = cut.select(*k, "id", F.lit(step).alias("round")).checkpoint(eager=True)
    found = newest
    while not newest.isEmpty():
        step += 1
        lost = newest.select(*k, F.col("id").alias("dst")).join(routes, [*of_routes, "dst"])
        lost = lost.groupBy(*k, "src").agg(F.count("*").alias("lost"), F.max("ways").alias("all"))
        if left is None:
            counts = lost.select(*k, "src", (F.col("all") - F.col("lost")).alias("ways"))
        else:
            ways = F.coalesce("ways", "all") - F.coalesce("lost", F.lit(0))
            counts = left.join(lost, [*k, "src"], "full").select(*k, "src", ways.alias("ways"))
        counts = counts.checkpoint(eager=True)
        newest = counts.where("ways = 0").select(*k, F.col("src").alias("id"), F.lit(step).alias("round"))
        left = counts.where("ways > 0")
        found = found.union(newest)
    return found


def cut_off(routes: DataFrame, keys: Sequence[str] = (), graphs: str | None = None) -> DataFrame:
    """Vertices from which every way ends at a dead end: ``(keys..., id, round)``.

    Round 1 holds the dead ends themselves, the next one the vertices that only
    lead there, and so on; these are what repeated pruning of dead ends removes.
    A self-loop is a way that stays.

    Many graphs that share most of their routes can be given as one: ``graphs``
    names a BIGINT column whose bits say in which of them a route exists.  The
    result then has that column too, for the graphs where the vertex is cut off
    in that round.
    """
    checkpoint_dir(routes.sparkSession)
    if graphs:
        return _cut_off_in_many(routes, list(keys), graphs)
    routes = _with_ways(routes, keys)
    sources = routes.select(*keys, F.col("src").alias("dst")).distinct()
    dead = routes.select(*keys, "dst").distinct().join(sources, [*keys, "dst"], "left_anti")
    return _count_down(routes, dead.select(*keys, F.col("dst").alias("id")), None, keys, keys)


def _cut_off_in_many(routes: DataFrame, k: list[str], graphs: str) -> DataFrame:
    """:func:`cut_off` for graphs that are bits of a number; each round reads every route once for all of them."""
    routes = routes.select(*k, "src", "dst", F.col(graphs).alias("open")).checkpoint(eager=True)
    leaving = F.struct(F.col("src").alias("id"), F.col("open").alias("onward"), "open")
    arriving = F.struct(F.col("dst").alias("id"), F.lit(0).cast("bigint").alias("onward"), "open")
    ends = routes.select(*k, F.inline(F.array(leaving, arriving))).groupBy(*k, "id")
    # In which graphs a vertex can still go on, and in which it no longer can since this round.
    state = ends.agg(F.bit_or("onward").alias("onward"), F.bit_or("open").alias("all"))
    state = state.select(*k, "id", "onward", F.expr("all & ~onward").alias("cut")).checkpoint(eager=True)
    found, step = [], 1
    while not state.where("cut != 0").isEmpty():
        found.append(state.where("cut != 0").select(*k, "id", F.lit(step).alias("round"), F.col("cut").alias(graphs)))
        step += 1
        ways = routes.join(state.select(*k, F.col("id").alias("dst"), "onward"), [*k, "dst"]).groupBy(*k, F.col("src").alias("id"))
        ways = ways.agg(F.bit_or(F.expr("open & onward")).alias("ways"))
        both = state.join(ways, [*k, "id"], "left").withColumn("ways", F.coalesce("ways", F.lit(0).cast("bigint")))
        state = both.select(*k, "id", F.col("ways").alias("onward"), F.expr("onward & ~ways").alias("cut")).checkpoint(eager=True)
    out = state.where("cut != 0").select(*k, "id", F.lit(step).alias("round"), F.col("cut").alias(graphs))
    for part in found:
        out = out.union(part)
    return out


def closure_cascades(routes: DataFrame) -> DataFrame:
    """Every vertex that a single closure strands: ``(closed_id, stranded_id, round)``.

    ``routes`` holds a row ``(src, dst)`` per route.  A vertex is stranded once
    its last way out leads to the closed vertex or to stranded ones; ``round``
    is one more than the highest round among its destinations.  Vertices that
    never had a way out are not stranded, and a self-loop is a way out that stays.

    Only closures that strand somebody in the first round can go on, so the
    pairs to follow are few, and no closure copies the graph.
    """
    checkpoint_dir(routes.sparkSession)
    routes = _with_ways(routes, []).where("src != dst")
    stranded = routes.where("ways = 1").select(F.col("dst").alias("closed_id"), F.col("src").alias("id"))
    going_on = stranded.select(F.col("closed_id").alias("dst")).distinct()
    # A closed vertex loses its ways too but is not stranded: its count starts too high to reach zero.
    closed = F.struct(F.col("dst").alias("src"), F.lit(1 << 62).alias("ways"))
    others = F.struct("src", (F.col("ways") - 1).alias("ways"))
    near = routes.where("ways > 1").join(going_on, "dst", "left_semi").select(F.col("dst").alias("closed_id"), others.alias("x"))
    left = near.union(going_on.select("dst", closed)).select("closed_id", "x.*")
    return _count_down(routes, stranded, left, ["closed_id"], []).withColumnRenamed("id", "stranded_id")
