"""Ranks of walks that start and restart only at chosen vertices, for many such sets at once."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.plans.pagerank import CHECKPOINT_EVERY
from linkrank.workspace import checkpoint_dir


def restart_ranks(links: DataFrame, restarts: DataFrame, key: str, steps: int = 10, damping: float = 0.85) -> DataFrame:
    """Rank vertices once per restart set: ``(key, id, rank)`` after ``steps`` steps.

    ``links`` holds ``(src, dst, p)``; all sets walk over this one table, which
    is placed by source once and kept.  ``restarts`` holds ``(key, id)``: each
    set's vertices start at one over their number and are where its walks
    restart.  A vertex that a step does not reach drops out, restart or not.

    Each step shuffles one row per set and vertex ranked, summed before the
    shuffle.  Ranks are checkpointed every few steps.
    """
    checkpoint_dir(links.sparkSession)
    sets = restarts.select(key, "id").distinct()
    sizes = sets.groupBy(key).agg((1.0 / F.count("*")).alias("share"))
    sets = sets.join(sizes, key).checkpoint(eager=True)
    laid = links.select("src", "dst", "p").repartition("src").persist(StorageLevel.MEMORY_AND_DISK)
    ranks = sets.select(key, "id", F.col("share").alias("rank"))
    for step in range(1, steps + 1):
        moved = ranks.withColumnRenamed("id", "src").join(laid, "src")
        inbound = moved.groupBy(key, F.col("dst").alias("id")).agg(F.sum(F.col("rank") * F.col("p")).alias("inbound"))
        rank = damping * F.col("inbound") + (1 - damping) * F.coalesce("share", F.lit(0.0))
        ranks = inbound.join(sets, [key, "id"], "left").select(key, "id", rank.alias("rank"))
        if step % CHECKPOINT_EVERY == 0 or step == steps:
            ranks = ranks.checkpoint(eager=True)
    laid.unpersist()
    return ranks
