"""Settled values kept current when some routes change, without going over the whole graph again."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.workspace import checkpoint_dir


def _shares(routes: DataFrame) -> DataFrame:
    """Routes with the share of their source's edges they had (``old``) and have (``p``)."""
    edges = routes.groupBy("src").agg(F.sum("before").alias("all_before"), F.sum("after").alias("all_after"))
    old, new = F.try_divide("before", "all_before"), F.try_divide("after", "all_after")
    none = F.lit(0.0)
    return routes.join(edges, "src").select("src", "dst", F.coalesce(old, none).alias("old"), F.coalesce(new, none).alias("p"))


def updated(routes: DataFrame, values: DataFrame, damping: float = 0.85, within: float = 1e-6) -> DataFrame:
    """Solve ``value = 1 - damping + damping * (values arriving over the routes)`` again after a change.

    ``routes`` holds ``(src, dst, before, after)``: how many edges each route had
    and has.  ``values`` is the solution ``(id, value)`` for the edges before.
    Returns ``(id, value, change)`` for every vertex that has edges now, with
    ``change`` null for new ones and exactly 0 for those the change did not reach.

    Only what a changed source sends differently is out of balance at first.  That
    is added where it arrives and sent on from there, until what is left anywhere
    is below ``within`` times ``1 - damping``; every value then has at most that
    relative error, besides the one it came with.  A step joins only the routes of
    vertices that still have something to send.
    """
    checkpoint_dir(routes.sparkSession)
    own = F.lit(1 - damping)
    shares = _shares(routes).persist(StorageLevel.MEMORY_AND_DISK)
    links = shares.where("p > 0").select("src", "dst", "p")
    ends = F.explode(F.array("src", "dst")).alias("id")
    vertices = links.select(ends).distinct().persist(StorageLevel.MEMORY_AND_DISK)

    moved = shares.where("p != old").join(values.withColumnRenamed("id", "src"), "src")
    moved = moved.select(F.col("dst").alias("id"), (damping * (F.col("p") - F.col("old")) * F.col("value")).alias("left"))
    new = vertices.join(values, "id", "left_anti").select("id", own.alias("left"))
    # A vertex that lost all its edges gives up its value, but has nowhere to send that.
    state = moved.unionByName(new).groupBy("id").agg(F.lit(0.0).alias("gained"), F.sum("left").alias("left")).checkpoint(eager=True)
    sends = F.abs("left") > within * (1 - damping)
    while not state.where(sends).isEmpty():
        sent = state.where(sends).withColumnRenamed("id", "src").join(links, "src")
        sent = sent.select(F.col("dst").alias("id"), F.lit(0.0).alias("gained"), (damping * F.col("left") * F.col("p")).alias("left"))
        kept = state.select("id", (F.col("gained") + F.when(sends, F.col("left")).otherwise(0.0)).alias("gained"), F.when(sends, 0.0).otherwise(F.col("left")).alias("left"))
        state = kept.unionByName(sent).groupBy("id").agg(F.sum("gained").alias("gained"), F.sum("left").alias("left")).checkpoint(eager=True)
    gained = F.coalesce(F.col("gained") + F.col("left"), F.lit(0.0))
    both = vertices.join(values.select("id", F.col("value").alias("known")), "id", "left").join(state, "id", "left")
    change = F.when(F.col("known").isNotNull(), gained)
    out = both.select("id", (F.coalesce("known", F.lit(0.0)) + gained).alias("value"), change.alias("change")).checkpoint(eager=True)
    shares.unpersist()
    vertices.unpersist()
    return out
