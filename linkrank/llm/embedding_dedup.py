"""Link near-identical embedding vectors of equal label.

Unit vectors are turned by random rotations and reduced to the signs of their
coordinates.  With each code goes a correction factor: the inner product of
the turned vector and its code.  Dividing by it gives unbiased estimates of
inner products, with an error bound that follows from the factor alone.  Runs
of code bits deal the vectors into buckets; inside a bucket the estimates rule
pairs out, and only those within their bound are worked out exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from linkrank.llm.components import components
from linkrank.llm.runs import Run
from linkrank.sources.tables import read_table

COSINE = 0.98
#: Share of pairs at the least cosine that no bucket may bring together.
MISSED = 1e-4
#: Standard errors that an estimate may be off.
CERTAIN = 5.0
BLOCK = 512


@cache
def rotation(size: int, number: int) -> np.ndarray:
    """Random rotation ``number`` of a space; the same on every machine."""
    turned, scale = np.linalg.qr(np.random.default_rng([size, number]).standard_normal((size, size)))
    return turned * np.sign(np.diag(scale))


def bands_for(vectors: int) -> tuple[int, int]:
    """Bits of a bucket's name, and how many names a vector needs.

    Names grow with the number of vectors, so that chance does not fill the
    buckets; their number follows from the share of links that may be missed.
    """
    bits = max(8, math.ceil(math.log2(max(vectors, 1))) + 4)
    same = (1 - math.acos(COSINE) / math.pi) ** bits
    return bits, math.ceil(math.log(MISSED) / math.log(1 - same))


def codes(bits: int, bands: int):
    """Batches of (node, label, vector) to (node, unit, code, factor, buckets)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units, signs, factors, buckets = [], [], [], []
            for label, vector in zip(batch.column(1).to_pylist(), batch.column(2)):
                unit = vector.values.to_numpy(zero_copy_only=False).astype(np.float64)
                unit = unit / np.abs(unit).max()
                unit = unit / np.sqrt(unit @ unit)
                size = len(unit)
                turned = np.concatenate([rotation(size, i) @ unit for i in range(-(-bits * bands // size))])
                code = turned[:size] > 0
                names = np.packbits((turned[: bits * bands] > 0).reshape(bands, bits), axis=1)
                units.append(unit.tobytes())
                signs.append(np.packbits(code).tobytes())
                factors.append(np.abs(turned[:size]).sum() / math.sqrt(size))
                buckets.append([f"{label}/{size}/{i}/".encode() + name.tobytes() for i, name in enumerate(names)])
            columns = [batch.column(0), pa.array(units, pa.binary()), pa.array(signs, pa.binary()), pa.array(factors, pa.float64()), pa.array(buckets, pa.list_(pa.binary()))]
            yield pa.record_batch(columns, ["node", "unit", "code", "factor", "buckets"])

    return run


def close_pairs(units: np.ndarray, code: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """Rows (i, j), i < j, of the vectors whose cosine is large enough."""
    size = units.shape[1]
    signs = (2.0 * code - 1) / math.sqrt(size)
    estimate = signs @ (units @ rotation(size, 0).T).T / factor[:, None]
    error = CERTAIN * np.sqrt((1 - np.minimum(factor, 1) ** 2) / max(size - 1, 1)) / factor
    i, j = np.nonzero(np.triu(estimate + error[:, None] >= COSINE, 1))
    exact = np.einsum("ij,ij->i", units[i], units[j])
    return np.stack([i, j])[:, exact >= COSINE]


def block_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks (band, low, high, members) to a row (a, b, links) per linked vector.

    A pair counts in the first band that brings it together, and in the block
    of its own two parts.  ``links`` counts copies; ``b`` leads to every vector
    linked inside the block.
    """
    for batch in batches:
        out = []
        for band, low, high, members in zip(*(batch.column(i).to_pylist() for i in range(3)), batch.column(3)):
            node, part, copies, unit, code, factor, buckets = (members.values.field(i) for i in range(7))
            n = len(node)
            units = np.frombuffer(b"".join(unit.to_pylist()), np.float64).reshape(n, -1)
            bits = np.unpackbits(np.frombuffer(b"".join(code.to_pylist()), np.uint8).reshape(n, -1), axis=1)[:, : units.shape[1]]
            i, j = close_pairs(units, bits, factor.to_numpy())
            part, copies, node = part.to_numpy(), copies.to_numpy(), node.to_numpy()
            names = np.array(buckets.to_pylist(), object)
            own = (np.minimum(part[i], part[j]) == low) & (np.maximum(part[i], part[j]) == high)
            own &= (names[i] == names[j]).argmax(axis=1) == band
            i, j = i[own], j[own]
            links = np.bincount(i, copies[j], n) + np.bincount(j, copies[i], n)
            least = np.arange(n)
            while True:
                before = least.copy()
                np.minimum.at(least, i, least[j])
                np.minimum.at(least, j, least[i])
                if (before == least).all():
                    break
            out += [(node[k], node[least[k]], int(links[k])) for k in np.flatnonzero(links)]
        if out:
            yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*out)], ["a", "b", "links"])


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Link vectors of equal label whose cosine is 0.98 or more.

    Returns one row per input row: ``row`` (the input row as a struct),
    ``n_links`` (other vectors linked directly), ``component_id`` (the smallest
    id reachable by links) and ``kept`` (whether the row has it).  Null labels,
    null, zero and empty vectors, and null or non-finite components link with
    nothing; such rows keep their own id.  Vectors of different length don't
    link.  Rows that repeat an id are vectors of their own.
    """
    run = Run(vectors.sparkSession, "embedding-dedup")
    label, vector = vectors[label_col], vectors[vector_col].cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    node = F.when(label.isNotNull() & F.coalesce(finite, F.lit(False)), F.xxhash64(label, vector))
    rows = vectors.select(F.struct(*(vectors[f"`{c}`"] for c in vectors.columns)).alias("row"), vectors[id_col].alias("id"), node.alias("node"), label.alias("label"), vector.alias("vector"))
    texts = rows.filter("node IS NOT NULL").groupBy("node", "label", "vector").agg(F.count("*").alias("copies"), F.min("id").alias("least"))
    classes = run.keep(texts)
    fullest = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    coded = classes.select("node", F.col("label").cast("string").alias("label"), "vector")
    coded = run.keep(coded.mapInArrow(codes(*bands_for(fullest)), "node long, unit binary, code binary, factor double, buckets array<binary>"))

    dealt = coded.select("node", F.posexplode("buckets").alias("band", "bucket"))
    shared = dealt.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1").hint("rebalance")
    parts = F.ceil(F.col("members") / BLOCK).cast("int")
    blocks = dealt.join(shared, "bucket").withColumn("part", F.pmod(F.xxhash64("node"), parts).cast("int"))
    blocks = blocks.withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    blocks = blocks.withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
    blocks = blocks.join(coded, "node").join(classes.select("node", "copies"), "node")
    member = F.struct("node", "part", "copies", "unit", "code", "factor", "buckets")
    blocks = blocks.groupBy("bucket", "band", "low", "high").agg(F.collect_list(member).alias("members"))
    links = run.keep(blocks.select("band", "low", "high", "members").mapInArrow(block_links, "a long, b long, links long"))

    roots = components(run, links)
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    placed = classes.join(counts, "node", "left").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    placed = run.keep(placed.select("node", "root", "least", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    least = placed.groupBy("root").agg(F.min("least").alias("component"))
    placed = placed.join(least, "root").select("node", "n_links", "component")
    out = rows.select("row", "id", "node").join(placed, "node", "left")
    component = F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component"))
    return out.select("row", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate links and group of every stored embedding."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label")
    return near_vectors(vectors).select("row.vec_id", "n_links", "component_id", "kept")
