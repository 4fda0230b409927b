"""What a walk settles at, to a stated relative precision, in few steps."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkrank.workspace import checkpoint_dir, partitions_for

#: Steps between two mixes, and how many earlier mixes take part in the next one.
STEPS = 7
KEPT = 4


def best_mix(products: np.ndarray) -> np.ndarray:
    """Weights, 1 in sum, that make the mix of some vectors shortest: ``(graphs, n)``.

    ``products`` holds the scalar products of the vectors, ``(graphs, n, n)``.
    """
    length = np.sqrt(np.einsum("gii->gi", products))
    length = np.where(length > 0, length, 1.0)
    scaled = products / (length[:, :, None] * length[:, None, :]) + 1e-14 * np.eye(products.shape[1])
    mix = np.linalg.solve(scaled, (1 / length)[:, :, None])[:, :, 0] / length
    return mix / mix.sum(axis=1, keepdims=True)


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _mix_per_graph(products: pd.Series) -> pd.Series:
    flat = np.stack(products.to_list()) if len(products) else np.empty((0, 1))
    n = round(flat.shape[1] ** 0.5)
    return pd.Series(list(best_mix(flat.reshape(-1, n, n))), dtype=object)


def settled(links: DataFrame, base: DataFrame, keys: Sequence[str] = (), start: DataFrame | None = None, damping: float = 1.0, within: float = 5e-7) -> DataFrame:
    """Solve ``value = base + damping * (values arriving over the links)``: ``(keys..., id, value)``.

    ``links`` holds ``(keys..., src, dst, p)`` and ``base`` ``(keys..., id, base)``,
    above 0, for every vertex; what flows to others is lost.  ``start`` holds
    values ``(keys..., id, value)`` of an earlier, similar run to go on from.

    Plain steps shrink the error by the damping only, or hardly at all where
    little is lost.  So after a few steps every graph goes on from the mix of its
    last vectors, and of some older ones, that a step would change least, which
    removes the few slow parts of the error.  A graph is finished, and takes no
    part in later steps, once every equation holds to ``within`` times its base;
    every value then has at most that relative error.
    """
    spark, k = links.sparkSession, list(keys)
    checkpoint_dir(spark)
    none = F.lit(None).cast("double")
    # A row from each vertex to itself brings its base, and what it had before, to the next step.
    own = base.select(*k, F.col("id").alias("src"), F.col("id").alias("dst"), none.alias("p"), "base")
    laid = links.select(*k, "src", "dst", "p", none.alias("base")).unionByName(own)
    values = base.select(*k, "id", F.col("base").alias("x0"))
    if start is not None:
        known = start.select(*k, "id", F.col("value").alias("known"))
        values = values.join(known, [*k, "id"], "left").select(*k, "id", F.coalesce("known", "x0").alias("x0"))
    with partitions_for(spark, laid.count()) as placed:
        # Placed and sorted like the sums of a step, so that only these sums are shuffled.
        laid = laid.repartition(placed, *k, "src").sortWithinPartitions(*k, "src").persist(StorageLevel.MEMORY_AND_DISK)
        solution = _solve(laid, values, k, damping, within)
        laid.unpersist()
    return solution


def _solve(laid: DataFrame, values: DataFrame, k: list[str], damping: float, within: float) -> DataFrame:
    """The loop of :func:`settled`, over the placed links and the first values ``x0``."""

    def stepped(values: DataFrame, n: int) -> DataFrame:
        """``values`` with ``base`` and ``x<n>``, which a step makes of the column before it."""
        carried = [c for c in values.columns if c not in (*k, "id", "base")]
        sent = laid.join(values.drop("base").withColumnRenamed("id", "src").hint("merge"), [*k, "src"])
        kept = [F.when(F.col("p").isNull(), F.col(c)).alias(c) for c in carried]
        sent = sent.select(*k, F.col("dst").alias("id"), "base", (F.col(f"x{n - 1}") * F.col("p")).alias("sent"), *kept)
        after = sent.groupBy(*k, "id").agg(F.sum("sent").alias("sent"), *(F.max(c).alias(c) for c in ("base", *carried)))
        value = F.col("base") + damping * F.coalesce("sent", F.lit(0.0))
        return after.where("base IS NOT NULL").select(*k, "id", "base", *carried, value.alias(f"x{n}"))

    finished, older = [], 0
    while True:
        for n in range(1, STEPS + 1):
            values = stepped(values, n)
        values = values.checkpoint(eager=True)
        pairs = [(f"x{n}", f"x{n + 1}") for n in range(STEPS)] + [(f"a{n}", f"b{n}") for n in range(older)]
        moved = [(F.col(b) - F.col(a)) / F.col("base") for a, b in pairs]
        products = F.array(*(F.sum(moved[min(i, j)] * moved[max(i, j)]) for i in range(len(pairs)) for j in range(len(pairs))))
        left = F.coalesce(F.max(F.abs(moved[STEPS - 1])), F.lit(0.0))
        last = values.select(*k, "id", F.col(f"x{STEPS}").alias("value"))
        if k:
            graphs = values.groupBy(*k).agg(products.alias("products"), (left > within).alias("open")).checkpoint(eager=True)
            still = graphs.where("open")
            finished.append(last.join(graphs.where("NOT open").select(*k), k, "left_semi"))
            done = still.isEmpty()
            values = values.join(still.select(*k, _mix_per_graph("products").alias("mix")), k)
            mix = [F.col("mix")[i] for i in range(len(pairs))]
        else:
            found = values.agg(products.alias("products"), left.alias("left")).first()
            done = found["left"] <= within
            finished = [last]
            if not done:
                mix = [F.lit(float(w)) for w in best_mix(np.reshape(found["products"], (1, len(pairs), len(pairs))))[0]]
        if done:
            out = finished[0]
            for part in finished[1:]:
                out = out.unionByName(part)
            return out
        mixed = sum((w * F.col(b) for w, (_, b) in zip(mix[1:], pairs[1:])), mix[0] * F.col(pairs[0][1]))
        remembered = [("x0", "x1"), *pairs[STEPS:]][:KEPT]
        columns = [F.col(c).alias(f"{name}{n}") for n, pair in enumerate(remembered) for name, c in zip("ab", pair)]
        values, older = values.select(*k, "id", *columns, mixed.alias("x0")), len(remembered)
