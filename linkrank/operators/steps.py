"""The parts of one rank step.

A step ranks every vertex ``v`` with an edge from a ranked ``u``::

    r'(v) = teleport + damping * sum_u r(u) * m(u, v) / d(u)

with ``m(u, v)`` the parallel edges from ``u`` to ``v`` and ``d(u)`` all edges
leaving ``u``.  A vertex that receives nothing drops out of the vector (it
gets no teleport term) and mass reaching a dead end is lost: nothing is
redistributed or renormalised.

Rank vectors are ``(keys..., id, rank)``; link tables come from
:func:`linkrank.operators.graph.transitions`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def init_uniform(seeds: DataFrame, n: int) -> DataFrame:
    """Every seed at ``1/n``."""
    return seeds.select("id", F.lit(1.0 / n).alias("rank"))


def init_unit(seeds: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Every seed at 1."""
    return seeds.select(*keys, "id", F.lit(1.0).alias("rank"))


def attach_ranks(links: DataFrame, ranks: DataFrame, keys: Sequence[str] = (), how: str | None = None) -> DataFrame:
    """Inner join of links to the rank of their source; unranked sources drop.

    ``how`` picks the join: ``"broadcast"`` ships the rank vector to every
    task (links stay where they are), ``"shuffle"`` hashes both sides,
    ``None`` lets the planner and adaptive execution decide.
    """
    k = list(keys)
    r = ranks.select(*k, F.col("id").alias("src"), F.col("rank"))
    if how == "broadcast":
        r = F.broadcast(r)
    elif how == "shuffle":
        r = r.hint("shuffle_hash")
    return links.join(r, [*k, "src"], "inner")


def contributions(links: DataFrame, ranks: DataFrame, keys: Sequence[str] = (), how: str | None = None) -> DataFrame:
    """Per route, the rank its source sends: ``(keys..., src, dst, contribution)``."""
    k = list(keys)
    return attach_ranks(links, ranks, k, how).select(
        *k, "src", "dst", (F.col("rank") * F.col("p")).alias("contribution")
    )


def inbound_sum(contribs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sum of contributions per destination (partial, then final aggregate)."""
    k = list(keys)
    return contribs.groupBy(*k, F.col("dst").alias("id")).agg(F.sum("contribution").alias("inbound"))


def tax(inbound: DataFrame, teleport: float | Column, damping: float, keys: Sequence[str] = ()) -> DataFrame:
    """``rank = teleport + damping * inbound``."""
    t = teleport if isinstance(teleport, Column) else F.lit(float(teleport))
    return inbound.select(*keys, "id", (t + F.lit(float(damping)) * F.col("inbound")).alias("rank"))


def rank_delta(new: DataFrame, old: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Ids in both vectors with ``old_rank, new_rank, delta = |new - old|``."""
    k = list(keys)
    o = old.select(*k, "id", F.col("rank").alias("old_rank"))
    n = new.select(*k, "id", F.col("rank").alias("new_rank"))
    return o.join(n, [*k, "id"], "inner").withColumn("delta", F.abs(F.col("new_rank") - F.col("old_rank")))


def unconverged_count(deltas: DataFrame, tol: float) -> DataFrame:
    """One row: ``compared`` and ``unconverged`` (delta strictly above ``tol``)."""
    return deltas.agg(
        F.count(F.lit(1)).alias("compared"),
        F.count_if(F.col("delta") > F.lit(float(tol))).alias("unconverged"),
    )
