"""Group near-duplicate documents by the overlap of their word shingles.

Signatures of many universal hash minima are cut into bands; texts that agree
in a band share a bucket.  Every text of a bucket is first held against its
hub, the text with the most exact copies, which settles most buckets with one
comparison per text.  Only where unlinked texts remain are the members of a
bucket compared with one another, in blocks of bounded size that return no
more links than texts.  Links are confirmed on the full shingle sets, and
their connected components are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from linkrank.llm import text_arrays as ta
from linkrank.llm.components import components
from linkrank.llm.repeats import keyed
from linkrank.llm.runs import Run
from linkrank.sources.tables import read_table

SHINGLE = 5
PERCENT = 75
BANDS, ROWS = 24, 4
HASHES = BANDS * ROWS
#: Texts of one block of a large bucket.
BLOCK = 512
#: Share of equal minima that a pair at 75 % overlap undercuts once in about a million cases.
LEAST_AGREEMENT = 0.54

_rng = np.random.default_rng(20_301)
_FACTOR = _rng.integers(1 << 63, size=HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFT = _rng.integers(1 << 63, size=HASHES, dtype=np.uint64)


def shingles(chunk: ta.Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingle hashes of a chunk by text: text of each, hash of each, and a hash of each whole word sequence.

    A text with fewer words than a shingle has its whole sequence as one.
    """
    words = ta.words(chunk, lower=True)
    count = np.bincount(words.text, minlength=len(chunk.bounds) - 1)
    first = np.concatenate(([0], np.cumsum(count)))
    whole = ta.span_hashes(ta.prefix_hashes(words.hash), first[:-1], first[1:])
    hashes = ta.window_hashes(words.hash, SHINGLE)
    at = np.flatnonzero(words.text[SHINGLE - 1 :] == words.text[: len(hashes)]) if len(hashes) else np.zeros(0, np.int64)
    short = np.flatnonzero((count > 0) & (count < SHINGLE))
    text = np.concatenate((words.text[at], short))
    hashes = np.concatenate((hashes[at], whole[short]))
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return text[new], hashes[new], whole


def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of (key, text) to (key, node, size, minima); ``node`` names the word sequence, null without words."""
    for batch in batches:
        for chunk in ta.chunks(batch.column(1)):
            text, hashes, whole = shingles(chunk)
            size = np.bincount(text, minlength=len(whole))
            some = np.flatnonzero(size)
            minima = np.zeros((len(whole), HASHES), np.uint32)
            if len(some):
                start = np.searchsorted(text, some)
                for i in range(HASHES):
                    minima[some, i] = np.minimum.reduceat((hashes * _FACTOR[i] + _SHIFT[i]) >> np.uint64(32), start)
            yield pa.record_batch(
                [batch.column(0).slice(chunk.first, len(whole)), pa.array(whole.view(np.int64), mask=size == 0), pa.array(size), pa.array([m.tobytes() for m in minima], pa.binary())],
                ["key", "node", "size", "minima"],
            )


def shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of (node, text) to (node, shingles): sorted distinct hashes as bytes."""
    for batch in batches:
        for chunk in ta.chunks(batch.column(1)):
            text, hashes, whole = shingles(chunk)
            cut = np.searchsorted(text, np.arange(len(whole) + 1))
            sets = [hashes[a:b].tobytes() for a, b in zip(cut, cut[1:])]
            yield pa.record_batch([batch.column(0).slice(chunk.first, len(whole)), pa.array(sets, pa.binary())], ["node", "shingles"])


def alike(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted distinct sets overlap enough to be near-duplicates."""
    if 100 * min(len(a), len(b)) < PERCENT * max(len(a), len(b)):
        return False
    both = np.concatenate((a, b))
    both.sort(kind="stable")
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= PERCENT * (len(both) - common)


def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of pairs (a, b, shingles of a, shingles of b) to those that are alike."""
    for batch in batches:
        left, right = (batch.column(i).to_pylist() for i in (2, 3))
        keep = [alike(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)) for x, y in zip(left, right)]
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def block_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks (band, members) to links between members whose groups were apart.

    A pair is looked at in the first band where it agrees, by its minima
    first.  Groups merge as links are found, so a block returns fewer links
    than it has members.
    """
    for batch in batches:
        found = []
        for band, members in zip(batch.column(0).to_pylist(), batch.column(1)):
            members = members.values
            node, group, minima, sets = (members.field(i) for i in range(4))
            node = node.to_numpy()
            _, group = np.unique(group.to_numpy(), return_inverse=True)
            minima = np.frombuffer(b"".join(minima.to_pylist()), np.uint32).reshape(len(node), HASHES)
            sets = [np.frombuffer(x, np.uint64) for x in sets.to_pylist()]
            for i in range(1, len(node)):
                equal = minima[:i] == minima[i]
                near = np.flatnonzero((group[:i] != group[i]) & (equal.mean(axis=1) >= LEAST_AGREEMENT))
                agree = equal[near].reshape(len(near), BANDS, ROWS).all(axis=2)
                for j in near[agree.argmax(axis=1) == band]:
                    if group[i] != group[j] and alike(sets[i], sets[j]):
                        group[group == group[j]] = group[i]
                        found.append((node[i], node[j]))
        if found:
            yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*found)], ["a", "b"])


def _buckets(texts: DataFrame) -> DataFrame:
    """One row per text and band: (bucket, band, node, copies)."""
    bands = F.array(*(F.xxhash64(F.lit(b), F.expr(f"substring(minima, {4 * ROWS * b + 1}, {4 * ROWS})")) for b in range(BANDS)))
    return texts.select("node", "copies", F.posexplode(bands).alias("band", "bucket"))


def near_links(run: Run, docs: DataFrame, signed: DataFrame) -> DataFrame:
    """Links (a, b) between word sequences, enough to connect all that are near-duplicates."""
    texts = run.keep(
        signed.filter("node IS NOT NULL").groupBy("node").agg(F.count("*").alias("copies"), F.min("key").alias("key"), F.min("minima").alias("minima"))
    )
    buckets = _buckets(texts)
    hubs = buckets.groupBy("bucket").agg(F.count("*").alias("members"), F.max(F.struct("copies", "node")).alias("hub"))
    hubs = hubs.filter("members > 1").select("bucket", "members", "hub").hint("rebalance")
    shared = run.keep(buckets.join(hubs, "bucket").select("bucket", "band", "members", "node", "hub"))

    chosen = shared.select("node").distinct().join(texts, "node").select("node", "key")
    chosen = docs.select("key", "text").join(chosen, "key").dropDuplicates(["key"])
    sets = run.keep(chosen.select("node", "text").mapInArrow(shingle_sets, "node long, shingles binary"))

    spokes = shared.select(F.col("node").alias("a"), F.col("hub.node").alias("b")).filter("a != b").distinct()
    spokes = spokes.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b").select("a", "b", "left", "right")
    linked = run.keep(spokes.mapInArrow(confirmed, "a long, b long"))

    copies = texts.select(F.col("node").alias("b"), "copies")
    joined = linked.join(copies, "b").groupBy(F.col("a").alias("node")).agg(F.max(F.struct("copies", "b")).alias("best"))
    group = F.coalesce("best.b", "node")
    grouped = shared.join(joined, "node", "left").select("bucket", "band", "members", "node", group.alias("group"))
    apart = grouped.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low < high")
    grouped = run.keep(grouped.join(apart.select("bucket").hint("rebalance"), "bucket", "left_semi"))

    parts = F.ceil(F.col("members") / BLOCK).cast("int")
    part = F.pmod(F.xxhash64("node"), parts).cast("int")
    other = F.explode(F.sequence(F.lit(0), parts - 1))
    blocks = grouped.withColumn("part", part).withColumn("other", other)
    blocks = blocks.withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
    member = F.struct("node", "group", "minima", "shingles")
    blocks = blocks.join(texts.select("node", "minima"), "node").join(sets, "node")
    blocks = blocks.groupBy("bucket", "band", "low", "high").agg(F.collect_list(member).alias("members"))
    return linked.union(run.keep(blocks.select("band", "members").mapInArrow(block_links, "a long, b long")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Put documents whose shingle sets overlap by 75 % or more into groups.

    Returns one row per input row: ``row`` (the input row as a struct),
    ``n_shingles``, ``component_id`` (the smallest id of the group) and
    ``kept`` (whether the row has that id).  Case of A-Z does not matter.
    Rows without words, null texts too, link with nothing and keep their own
    id.  Null ids never name a group unless all of it is null, and such rows
    are kept.
    """
    run = Run(docs.sparkSession, "near-dedup")
    docs = keyed(docs, id_col, text_col)
    signed = run.keep(docs.select("key", "text").mapInArrow(signatures, "key long, node long, size long, minima binary"))
    roots = components(run, near_links(run, docs, signed.select("key", "node", "minima")))
    ids = docs.select("key", F.col(f"row.`{id_col}`").alias("id"))
    placed = signed.select("key", "node", "size").distinct().join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    placed = run.keep(ids.join(placed, "key").select("key", "id", "size", "root"))
    least = placed.filter("root IS NOT NULL").groupBy("root").agg(F.min("id").alias("least")).hint("rebalance")
    placed = placed.join(least, "root", "left").withColumn("component_id", F.when(F.col("root").isNull(), F.col("id")).otherwise(F.col("least")))
    placed = placed.select("key", F.col("size").alias("n_shingles"), "component_id").distinct()
    own = F.col(f"row.`{id_col}`")
    return docs.join(placed, "key").select("row", "n_shingles", "component_id", own.eqNullSafe(F.col("component_id")).alias("kept"))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and the one document each group keeps."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return near_duplicates(docs).select("row.doc_id", "n_shingles", "component_id", "kept")
