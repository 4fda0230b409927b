"""PageRank with taxation as a loop of small DataFrame plans.

One step is ``join -> groupBy.sum -> select``: the rank vector is joined to
the link table on the source, each route sends ``rank * p`` to its
destination, contributions are summed per destination (partial aggregation
first) and taxed.  The Python loop around it only sees scalars: the step
count and, with a tolerance, the number of vertices that still move.

Scale decisions, made once per run:

* Parallel edges are collapsed into routes before the loop, so the loop's
  link table has one row per distinct ``(src, dst)`` rather than per edge.
* The link table is written once, or read as it is where the caller has one,
  and kept in memory; ranks are cut off from their lineage by a reliable
  checkpoint (never a local one, so a lost executor loses few steps).
* The join strategy: ``partitioned`` places the links by source once and
  shuffles only the rank vector to match; a source that holds more than one
  partition's share of the links is split, and its rank copied to each piece.
  ``broadcast`` ships the rank vector to every task (the links never move);
  ``shuffle`` hashes both sides every step.

``keys`` splits the links into independent graphs (per month, per carrier,
per route map).  All of them advance together in one plan per step; with a
tolerance each graph stops on its own and is frozen at its last step.

Semantics, kept on purpose: a vertex that receives nothing
drops out, mass reaching a dead end is lost, the stop test is absolute, per
vertex, strict and covers only vertices ranked both before and after the
step, at least one step runs and the newer vector is returned.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkrank.operators import layout, steps
from linkrank.operators.graph import seeds_from_links, transitions
from linkrank.workspace import checkpoint_dir

STRATEGIES = ("partitioned", "broadcast", "shuffle")
CHECKPOINT_EVERY = 5


@dataclass
class RankRun:
    """Outcome of :func:`pagerank`.

    ``ranks`` is ``(keys..., id, rank)``, plus ``iterations`` and
    ``converged`` per graph when ``keys`` are given.  ``trace`` has one row
    per step (and graph): ``step, ranked, compared, unconverged, rank_sum``.
    """

    ranks: DataFrame
    trace: DataFrame | None
    iterations: int
    converged: bool
    strategy: str
    n: int | None = None
    links: DataFrame | None = field(default=None, repr=False)


def _jump(damping: float, jump: float | None) -> float:
    return round(1.0 - damping, 12) if jump is None else float(jump)


def _vector_bound(links: DataFrame, keys: list[str], start_rows: int) -> tuple[int, int]:
    """Upper bound on rank-vector rows and bytes: distinct destinations or the start."""
    width = [F.octet_length(F.col(c)) if isinstance(links.schema[c].dataType, T.StringType) else F.lit(8)
             for c in [*keys, "dst"]]
    per_row = sum(width[1:], width[0]) + F.lit(8 + 24)
    row = links.select(*keys, "dst").distinct().agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(per_row), F.lit(0)).alias("bytes")
    ).first()
    rows = max(int(row["rows"]), start_rows)
    avg = (int(row["bytes"]) / max(int(row["rows"]), 1)) if row["rows"] else (8 * (len(keys) + 1) + 32)
    return rows, int(rows * avg)


def _checkpoint(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def pagerank(
    edges: DataFrame | None = None,
    *,
    links: DataFrame | None = None,
    keys: Sequence[str] = (),
    seeds: DataFrame | None = None,
    init: str | DataFrame = "uniform",
    damping: float = 0.85,
    teleport: str = "uniform",
    jump: float | None = None,
    max_iter: int = 50,
    tol: float | None = 0.001,
    strategy: str = "partitioned",
    num_partitions: int | None = None,
    placement: str = "hash",
    trace: bool = True,
    broadcast_limit: int = 512 * 1024 * 1024,
    start_step: int = 0,
    on_step: Callable[[int, DataFrame], None] | None = None,
) -> RankRun:
    """Rank the vertices of ``edges`` (``keys..., src, dst``) or of a link table.

    Parameters (defaults: damping 0.85, tolerance 0.001, at most 50 steps):

    * ``links`` -- a stored table from :func:`transitions` instead of edges; it
      is read as it is and not written again.
    * ``seeds`` -- ``(keys..., id)`` start vertices; N is their count per
      graph.  Default: the distinct sources.
    * ``init`` -- ``"uniform"`` (1/N), ``"unit"`` (1) or a rank vector
      ``(keys..., id, rank)`` to continue from (it does not change N).
    * ``teleport`` -- ``"uniform"`` adds ``jump / N``, ``"unit"`` adds ``jump``;
      ``jump`` defaults to ``1 - damping``.  ``damping=1.0`` is untaxed.
    * ``max_iter``, ``tol`` -- stop after the first step where no vertex
      ranked before and after moved by more than ``tol``, or after
      ``max_iter`` steps; ``tol=None`` runs exactly ``max_iter`` steps.
    * ``strategy`` -- ``partitioned`` (links placed by source once, Spark picks
      the join), ``broadcast`` (the whole rank vector to every worker) or
      ``shuffle`` (links and ranks both move at each step).
    * ``placement`` -- for ``partitioned``: ``hash`` (the planner's own hash
      partitioning), ``modulo`` (integer ids of a single graph, links and ranks
      placed at ``id mod num_partitions``) or ``grid`` (links placed by a block of
      sources and a block of destinations, so that each task reads one slice of
      the ranks and adds to one slice of the next).  Only ranks move either way.
    * ``broadcast_limit`` -- ``broadcast`` refuses a rank vector that may reach
      more bytes.
    * ``start_step``/``on_step`` -- resume numbering and a callback after each
      checkpointed step, for runs that must survive a stop.
    """
    if strategy not in STRATEGIES:
        raise ValueError(f"strategy must be one of {STRATEGIES}, not {strategy!r}")
    if edges is None and links is None:
        raise ValueError("pass edges or links")
    k = list(keys)
    source = links if links is not None else edges
    spark = source.sparkSession
    checkpoint_dir(spark)
    n_parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    jump_v = _jump(damping, jump)

    # The link table is written once: the seeds, the size bound and every step
    # read it, and a lost executor never re-runs the edge deduplication.
    if links is None:
        link_table = _checkpoint(transitions(edges, k).select(*k, "src", "dst", "p"))
    else:
        link_table = links.select(*k, "src", "dst", "p")
    seed_table = _checkpoint(seeds.select(*k, "id") if seeds is not None else seeds_from_links(link_table, k))

    # Seed counts: one scalar for a single graph, a per-graph table otherwise.
    if k:
        counts = _checkpoint(seed_table.groupBy(*k).agg(F.count(F.lit(1)).alias("n")))
        n_total = None
        tele = (F.lit(jump_v) / F.col("n")) if teleport == "uniform" else F.lit(jump_v)
        link_table = link_table.join(counts, k, "inner").withColumn("tele", tele).drop("n")
        if init == "uniform":
            start = seed_table.join(counts, k, "inner").select(*k, "id", (F.lit(1.0) / F.col("n")).alias("rank"))
        elif init == "unit":
            start = seed_table.select(*k, "id", F.lit(1.0).alias("rank"))
        else:
            start = init.select(*k, "id", "rank")
    else:
        n_total = seed_table.count()
        counts = None
        if n_total == 0:
            empty = spark.createDataFrame([], source.select(F.col("src").alias("id")).schema.add("rank", T.DoubleType()))
            empty_trace = spark.createDataFrame([], _TRACE_SCHEMA)
            return RankRun(empty, empty_trace, 0, True, strategy, 0, None)
        tele_v = jump_v / n_total if teleport == "uniform" else jump_v
        if init == "uniform":
            start = seed_table.select("id", F.lit(1.0 / n_total).alias("rank"))
        elif init == "unit":
            start = seed_table.select("id", F.lit(1.0).alias("rank"))
        else:
            start = init.select("id", "rank")

    part = F.pmod(F.col("src"), F.lit(n_parts)).cast("int")
    modulo = strategy == "partitioned" and placement == "modulo"
    grid = strategy == "partitioned" and placement == "grid"
    side = max(math.isqrt(n_parts), 1)
    hubs = None
    if modulo and k:
        raise ValueError("modulo placement needs a single graph with integer ids")
    if modulo:
        laid = link_table.withColumn("part", part).repartitionById(n_parts, F.col("part"))
    elif grid:
        laid = layout.links_in_grid(link_table, side)
    elif strategy == "partitioned":
        hubs = layout.split_hubs(link_table, n_parts, k)
        laid = layout.place_by_source(link_table, n_parts, hubs, k)
    else:
        laid = link_table
    if strategy == "broadcast":
        _, bound_bytes = _vector_bound(link_table, k, start.count())
        if bound_bytes > broadcast_limit:
            raise ValueError(f"rank vector may reach {bound_bytes} bytes, above the broadcast limit {broadcast_limit}")
    laid = laid.persist(StorageLevel.MEMORY_AND_DISK)
    laid.count()

    def step(ranks: DataFrame) -> DataFrame:
        r = ranks.select(*k, F.col("id").alias("src"), "rank")
        if strategy == "broadcast":
            r = F.broadcast(r)
        elif strategy == "shuffle":
            r = r.hint("shuffle_hash")
        elif modulo:
            r = r.withColumn("part", part).repartitionById(n_parts, F.col("part"))
        elif grid:
            r = layout.ranks_in_grid(r, side)
        elif hubs is not None:
            copies = F.sequence(F.lit(0), F.coalesce("pieces", F.lit(1)) - 1)
            r = r.join(hubs, [*k, "src"], "left").select(*k, "src", "rank", F.explode(copies).alias("piece"))
        on = [*k, *(["part"] if modulo or grid else ["piece"] if hubs is not None else [])]
        joined = laid.join(r, [*on, "src"], "inner")
        extra = [F.max("tele").alias("tele")] if k else []
        summed = joined.groupBy(*k, F.col("dst").alias("id")).agg(
            F.sum(F.col("rank") * F.col("p")).alias("inbound"), *extra
        )
        return steps.tax(summed, F.col("tele") if k else tele_v, damping, k)

    def summarise(cmp: DataFrame) -> DataFrame:
        moved = (F.abs(F.col("rank") - F.col("old")) > F.lit(float(tol))) if tol is not None else F.lit(False)
        return cmp.groupBy(*k).agg(
            F.count(F.lit(1)).alias("ranked"),
            F.count("old").alias("compared"),
            F.count_if(F.col("old").isNotNull() & moved).alias("unconverged"),
            F.sum("rank").alias("rank_sum"),
        )

    ranks = start
    trace_rows: list[tuple] = []
    trace_parts: list[DataFrame] = []
    frozen: list[DataFrame] = []
    iterations = start_step
    converged = False
    active_groups = counts.select(*k) if k else None
    final_step = start_step
    remaining = 0
    # Fixed-step runs without a trace need no per-step action: steps are
    # chained and written every CHECKPOINT_EVERY steps, which bounds both the
    # plan and the work a lost executor costs.
    lazy = tol is None and not trace and on_step is None
    for s in range(start_step + 1, max_iter + 1):
        if lazy:
            ranks = step(ranks)
            iterations = s
            if (s - start_step) % CHECKPOINT_EVERY == 0 or s == max_iter:
                ranks = _checkpoint(ranks)
            continue
        if not k and (tol is not None or trace):
            # The previous rank rides along in the written step, so the stop
            # test is one aggregate over that table, with no join of its own.
            cmp = _checkpoint(
                step(ranks).join(ranks.select("id", F.col("rank").alias("old")), "id", "left")
            )
            new = cmp.select("id", "rank")
            iterations = s
            if on_step is not None:
                on_step(s, new)
            row = summarise(cmp).first()
            ranked, compared, unconverged, rank_sum = (
                (row["ranked"], row["compared"], row["unconverged"], row["rank_sum"]) if row else (0, 0, 0, None)
            )
            trace_rows.append((s, int(ranked), int(compared), int(unconverged), rank_sum))
            ranks = new
            if tol is not None and unconverged == 0:
                converged = True
                break
            continue
        if not k or (tol is None and not trace):
            new = _checkpoint(step(ranks))
            iterations = s
            if on_step is not None:
                on_step(s, new)
            ranks = new
            continue
        # Several graphs: per-graph stop test, finished graphs are frozen.  As
        # for one graph, the previous rank is carried in the written step.
        cmp = _checkpoint(
            step(ranks).join(ranks.select(*k, "id", F.col("rank").alias("old")), [*k, "id"], "left")
        )
        new = cmp.select(*k, "id", "rank")
        iterations = s
        if on_step is not None:
            on_step(s, new)
        per_group = _checkpoint(
            active_groups.join(summarise(cmp), k, "left").select(
                *k, F.lit(s).alias("step"),
                *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("ranked", "compared", "unconverged")],
                F.col("rank_sum"),
            )
        )
        trace_parts.append(per_group)
        if tol is None:
            ranks = new
            continue
        last = s == max_iter
        done = per_group.where((F.col("unconverged") == 0) | F.lit(last)).select(
            *k, (F.col("unconverged") == 0).alias("converged")
        )
        # Both inputs are already written, so the frozen part, the groups still
        # moving and their ranks stay plain plans over checkpointed tables.
        frozen.append(new.join(done, k, "inner").withColumn("iterations", F.lit(s)))
        active_groups = per_group.where(F.col("unconverged") > 0).select(*k)
        remaining = active_groups.count()
        final_step = s
        if last or remaining == 0:
            break
        ranks = new.join(active_groups, k, "left_semi")

    laid.unpersist()
    if k and tol is not None:
        out = frozen[0]
        for part in frozen[1:]:
            out = out.unionByName(part)
        result = out.select(*k, "id", "rank", F.col("iterations").cast("int"), "converged")
        trace_df = _union(trace_parts, spark, k)
        return RankRun(result, trace_df, final_step, remaining == 0, strategy, None, None)
    if k:
        trace_df = _union(trace_parts, spark, k) if trace_parts else None
        return RankRun(ranks.select(*k, "id", "rank"), trace_df, iterations, False, strategy, None, None)
    trace_df = spark.createDataFrame(trace_rows, _TRACE_SCHEMA) if (tol is not None or trace) else None
    return RankRun(ranks.select("id", "rank"), trace_df, iterations, converged, strategy, n_total, None)


_TRACE_SCHEMA = T.StructType([
    T.StructField("step", T.IntegerType()),
    T.StructField("ranked", T.LongType()),
    T.StructField("compared", T.LongType()),
    T.StructField("unconverged", T.LongType()),
    T.StructField("rank_sum", T.DoubleType()),
])


def _union(parts: list[DataFrame], spark: SparkSession, keys: list[str]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("step", F.col("step").cast("int"))

