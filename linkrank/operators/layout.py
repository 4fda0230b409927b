"""Placement of link tables over partitions, and reports on it.

A classic RDD hash partitioner places an integer key at the key modulo the
partition count.  ``partition_by_key`` reproduces
that placement with ``repartitionById``; ``placement`` and ``summary`` report
on it without moving any data, from the key alone.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkrank.functions.text import string_hash32
from linkrank.operators.graph import route_counts


def modulo_partition(key: str, n: int):
    """The partition of an integer key: ``key mod n`` (non-negative)."""
    return F.pmod(F.col(key), F.lit(n)).cast("int")


def partition_by_key(df: DataFrame, key: str, n: int, cache: bool = True) -> DataFrame:
    """Place each row at partition ``key mod n`` and optionally keep it there.

    Persisting keeps the placement across later steps; without it every
    action would shuffle the table again.
    """
    laid = df.repartitionById(n, modulo_partition(key, n))
    return laid.persist(StorageLevel.MEMORY_AND_DISK) if cache else laid


def placement(keys: DataFrame, key: str, n: int) -> DataFrame:
    """One row per distinct key: ``id, partition_id, label`` (``id#partition``)."""
    return keys.select(F.col(key).alias("id")).distinct().select(
        "id", modulo_partition("id", n).alias("partition_id")
    ).withColumn("label", F.concat_ws("#", F.col("id").cast("string"), F.col("partition_id").cast("string")))


def summary(rows: DataFrame, key: str, n: int, count: str | None = None) -> DataFrame:
    """Rows and distinct keys per partition ``0..n-1``, empty partitions included.

    ``count`` names a column that says how many rows each one stands for.

    Partial aggregation collapses a hot key in each task before the shuffle,
    so a hub holding a large share of the rows costs nothing extra.
    """
    spark = rows.sparkSession
    total = F.sum(count) if count else F.count(F.lit(1))
    per_key = rows.groupBy(F.col(key).alias("k")).agg(total.alias("rows"))
    per_part = per_key.groupBy(F.pmod(F.col("k"), F.lit(n)).cast("int").alias("partition_id")).agg(
        F.sum("rows").alias("edges"), F.count(F.lit(1)).alias("origins")
    )
    all_parts = spark.range(n).select(F.col("id").cast("int").alias("partition_id"))
    return all_parts.join(per_part, "partition_id", "left").select(
        "partition_id",
        F.coalesce("edges", F.lit(0)).cast("bigint").alias("edges"),
        F.coalesce("origins", F.lit(0)).cast("bigint").alias("origins"),
    )


def text_partition(key, n: int):
    """The partition of a text key: its 32-bit string hash modulo ``n`` (non-negative)."""
    return F.pmod(string_hash32(key), F.lit(n)).cast("int")


def step_placement(edges: DataFrame, n: int) -> DataFrame:
    """Where one rank step keeps its rows when text ids are spread over ``n`` partitions.

    Columns ``dataset, id, partition_id, items, label``.  A source's ``links``
    sit at its own partition.  A destination's ``contributions`` arise where the
    links into it are, so at many places.  Its new rank (``ranks``) sits at its
    own partition again.  Edges are counted per route first and read once.
    """
    src, dst = text_partition("src", n), text_partition("dst", n)
    placed = route_counts(edges).select("edges", "src", "dst", src.alias("src_at"), dst.alias("dst_at"))

    def item(dataset: str, key: str, at: str):
        return F.struct(F.lit(dataset).alias("dataset"), F.col(key).alias("id"), F.col(at).alias("partition_id"), F.col("edges"))

    items = placed.select(F.inline(F.array(item("links", "src", "src_at"), item("contributions", "dst", "src_at"), item("ranks", "dst", "dst_at"))))
    counted = items.groupBy("dataset", "id", "partition_id").agg(F.sum("edges").alias("edges"))
    count = F.when(F.col("dataset") == "ranks", F.lit(1)).otherwise(F.col("edges")).cast("bigint")
    return counted.select("dataset", "id", "partition_id", count.alias("items"), F.concat("id", F.lit("#"), "partition_id").alias("label"))


def split_hubs(links: DataFrame, n: int, keys=()) -> DataFrame | None:
    """Sources with more than an ``n``-th of all links: ``(keys..., src, pieces)``; None if there are none.

    There are fewer than ``n`` of them, so the table is safe to broadcast.
    """
    total = links.count()
    hubs = links.groupBy(*keys, "src").agg(F.count("*").alias("links")).where(F.col("links") * n > total)
    found = hubs.select(*keys, "src", F.ceil(F.col("links") * n / max(total, 1)).cast("int").alias("pieces")).collect()
    schema = links.select(*keys, "src").schema.add("pieces", T.IntegerType())
    return F.broadcast(links.sparkSession.createDataFrame(found, schema)) if found else None


def place_by_source(links: DataFrame, n: int, hubs: DataFrame | None, keys=()) -> DataFrame:
    """Links in ``n`` partitions by source; those of a hub by ``piece`` too, dealt by destination.

    Each partition is in the order of these columns.  Kept in memory, the links are
    then merged with ranks again and again without being sorted again.
    """
    if hubs is None:
        return links.repartition(n, *keys, "src").sortWithinPartitions(*keys, "src")
    piece = F.coalesce(F.pmod(F.xxhash64("dst"), F.col("pieces")), F.lit(0)).cast("int")
    pieces = links.join(hubs, [*keys, "src"], "left").withColumn("piece", piece).drop("pieces")
    return pieces.repartition(n, *keys, "src", "piece").sortWithinPartitions(*keys, "src", "piece")


def _block(key: str, side: int):
    return F.pmod(F.xxhash64(key), F.lit(side)).cast("int")


def links_in_grid(links: DataFrame, side: int) -> DataFrame:
    """Links in ``side * side`` partitions, by the block of their source and that of their destination.

    However many links a vertex has, out or in, they are cut over ``side`` partitions.
    """
    part = _block("src", side) * side + _block("dst", side)
    return links.withColumn("part", part).repartitionById(side * side, F.col("part"))


def ranks_in_grid(ranks: DataFrame, side: int) -> DataFrame:
    """Ranks ``(src, ...)`` copied to the partitions that hold their links: one block of them to each."""
    first = _block("src", side) * side
    copied = ranks.withColumn("part", F.explode(F.sequence(first, first + side - 1)))
    return copied.repartitionById(side * side, F.col("part"))


def observed_summary(df: DataFrame) -> DataFrame:
    """Rows per physical partition as Spark actually holds them."""
    return df.groupBy(F.spark_partition_id().alias("partition_id")).agg(F.count(F.lit(1)).alias("rows"))
