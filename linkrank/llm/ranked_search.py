"""Rank all documents for every text of a query set, by the words they share.

A document is a vector of impacts, one per query term it holds, and a query a
vector of term weights; the score is their inner product.  Every task takes its
documents by falling vector length, in buckets.  A query leaves out a bucket
when its own length times the longest vector cannot reach its k-th best score so
far (Cauchy-Schwarz).  Inside a bucket the largest impact of each term bounds
what a document can gain from the terms not yet added, and drops most documents
early.  The rest are scored exactly, in integers.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window, functions as F
from pyspark.sql import types as T

from linkrank.llm.runs import Run
from linkrank.sources.tables import read_table

#: A term in UTF-8: digits, letters A-Z and a-z, and everything above U+007F.
TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
BETWEEN = re.compile(rb"[^0-9A-Za-z\x80-\xff]")

PIECE_BYTES = 1 << 20
BUCKET = 4096
#: Query terms looked up in one pass over the documents; what is sent to every task stays below some 50 MB.
PASS_TERMS = 500_000


class Query(NamedTuple):
    """Term numbers of a query in rising order, their weights, and the length of that vector."""

    terms: np.ndarray
    weights: np.ndarray
    length: float


def _terms(text: bytes | None) -> Iterator[list[bytes]]:
    """The terms of a text, A-Z lower-cased, in parts of about ``PIECE_BYTES``."""
    start, text = 0, text or b""
    while start < len(text):
        gap = BETWEEN.search(text, start + PIECE_BYTES)
        end = gap.start() if gap else len(text)
        yield TERM.findall(text[start:end].lower())
        start = end


def _passes(queries: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple]]:
    """Queries as (id, terms), in lists that hold ``PASS_TERMS`` terms; one longer query makes a list of its own."""

    def distinct(batches):
        for batch in batches:
            for i, text in enumerate(batch.column(1)):
                terms = sorted({t for part in _terms(text.as_py()) for t in part})
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, 1), pa.array([terms], pa.list_(pa.binary()))], ["id", "terms"])

    given = queries.select(queries[f"`{id_col}`"].alias("id"), queries[f"`{text_col}`"].cast("binary").alias("text")).distinct()
    schema = T.StructType([given.schema["id"], T.StructField("terms", T.ArrayType(T.BinaryType()))])
    block, size = [], 0
    for query in given.mapInArrow(distinct, schema).toLocalIterator():
        if block and size + len(query.terms) > PASS_TERMS:
            yield block
            block, size = [], 0
        block.append((query.id, [bytes(t) for t in query.terms]))
        size += len(query.terms)
    if block:
        yield block


def _count_terms(batches: Iterator[pa.RecordBatch], number: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Documents to (id, n terms, numbers of the query terms among them, how often each occurs)."""
    for batch in batches:
        n, ends, terms, times = [], [0], [], []
        for text in batch.column(1):
            found: Counter = Counter()
            size = 0
            for part in _terms(text.as_py()):
                size += len(part)
                counts = Counter(part)
                found.update({t: counts[t] for t in counts.keys() & number.keys()})
            n.append(size)
            terms += [number[t] for t in found]
            times += found.values()
            ends.append(len(terms))
        ends = pa.array(ends, pa.int32())
        lists = [pa.ListArray.from_arrays(ends, pa.array(x, pa.int64())) for x in (terms, times)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), *lists], ["id", "n", "terms", "times"])


class Best:
    """The best documents of one query so far: highest score first, then lowest id, null last."""

    def __init__(self, k: int):
        self.k = k
        self.rows = np.zeros((3, 0), np.int64)
        self.least = 1

    def add(self, scores: np.ndarray, missing: np.ndarray, ids: np.ndarray) -> None:
        rows = np.concatenate([self.rows, [scores, missing, ids]], axis=1)
        self.rows = rows[:, np.lexsort((rows[2], rows[1], -rows[0]))[: self.k]]
        if self.rows.shape[1] == self.k:
            self.least = int(self.rows[0, -1])


class Bucket:
    """Impact vectors of some documents, filed by term."""

    def __init__(self, rows: pa.RecordBatch):
        lists = rows.column("terms"), rows.column("impacts")
        terms, impacts = (x.flatten().to_numpy(zero_copy_only=False) for x in lists)
        sizes = np.diff(lists[0].offsets.to_numpy())
        order = np.argsort(terms, kind="stable")
        self.size = len(rows)
        self.docs = np.repeat(np.arange(self.size), sizes)[order]
        self.impacts = impacts[order]
        self.terms, self.start = np.unique(terms[order], return_index=True)
        self.end = np.append(self.start[1:], len(terms))
        self.most = np.maximum.reduceat(self.impacts, self.start)

    def reaching(self, query: Query, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that score at least ``least``, with their exact scores."""
        at = np.minimum(np.searchsorted(self.terms, query.terms), len(self.terms) - 1)
        here = self.terms[at] == query.terms
        at, weights = at[here], query.weights[here]
        bounds = weights * self.most[at]
        order = np.argsort(-bounds, kind="stable")
        to_come = bounds.sum() - np.cumsum(bounds[order])
        scores = np.zeros(self.size, np.int64)
        left = None
        if bounds.sum() < least:
            return np.zeros(0, np.int64), scores[:0]
        for i, more in zip(order, to_come):
            span = slice(self.start[at[i]], self.end[at[i]])
            docs, gains = self.docs[span], weights[i] * self.impacts[span]
            if left is None:
                scores[docs] += gains
                if more < least:
                    left = np.flatnonzero(scores + more >= least)
            else:
                place = np.minimum(np.searchsorted(docs, left), len(docs) - 1)
                scores[left] += np.where(docs[place] == left, gains[place], 0)
                left = left[scores[left] + more >= least]
        return left, scores[left]


def _search(batches: Iterator[pa.RecordBatch], queries: list[Query], k: int) -> Iterator[pa.RecordBatch]:
    """Documents by falling vector length to the best ``k`` of this task for each query."""
    best = [Best(k) for _ in queries]
    lengths = np.array([q.length for q in queries])
    for batch in batches:
        for start in range(0, len(batch), BUCKET):
            rows = batch.slice(start, BUCKET)
            longest = rows.column("length")[0].as_py() * (1 + 1e-9)
            within = np.flatnonzero(lengths * longest >= [b.least for b in best])
            if not len(within):
                continue
            bucket = Bucket(rows)
            missing = rows.column("id").is_null().to_numpy(zero_copy_only=False)
            ids = rows.column("id").fill_null(0).to_numpy(zero_copy_only=False)
            for q in within:
                docs, scores = bucket.reaching(queries[q], best[q].least)
                if len(docs):
                    best[q].add(scores, missing[docs], ids[docs])
    scores, missing, ids = np.concatenate([b.rows for b in best], axis=1)
    query = np.repeat(np.arange(len(best)), [b.rows.shape[1] for b in best])
    yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(ids, mask=missing.astype(bool)), pa.array(scores)], ["query", "doc_id", "score"])


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", query_id: str = "item_id", text_col: str = "text") -> DataFrame:
    """The ``k`` highest-scoring documents of every query: query id, rank from 1, doc_id, score.

    Terms are maximal runs of digits, letters and characters above U+007F, only
    A-Z lower-cased.  Of N documents with a term, df hold a given one; it weighs
    ``floor(1000 * ln((2N + 2) / (2df + 1)))``.  A document of n terms has
    ``m = 10 + 90 * n * N div L``, where L counts all terms, and a term that it
    holds tf times has the impact ``10**9 * tf div (1000 * tf + 8 * m)``.  The
    score sums weight times impact over the query's distinct terms.

    Only scores above 0 rank.  Equal scores rank by rising document id (a
    long), null last.  Repeated documents rank each; repeated rows of a query
    count once, and queries that share an id rank side by side.  Null or empty
    texts match nothing.  Other columns are left out.
    """
    spark = docs.sparkSession
    run = Run(spark, "ranked-search")
    texts = docs.select(docs[f"`{id_col}`"].cast("long").alias("id"), docs[f"`{text_col}`"].cast("binary").alias("text"))
    found = spark.createDataFrame([], T.StructType([T.StructField(query_id, queries.schema[query_id].dataType), *T.StructType.fromDDL("rank int, doc_id long, score long")]))
    for block in _passes(queries, query_id, text_col):
        number = {t: i for i, t in enumerate(sorted({t for _, terms in block for t in terms}))}
        sent = spark.sparkContext.broadcast(number)
        counted = run.keep(texts.mapInArrow(lambda rows: _count_terms(rows, sent.value), "id long, n long, terms array<long>, times array<long>"))
        sent.destroy()
        found = found.union(run.keep(_best_of_all(counted, block, number, k, found.schema)))
    return found


def _best_of_all(counted: DataFrame, block: list[tuple], number: dict[bytes, int], k: int, schema: T.StructType) -> DataFrame:
    """Search the counted documents for one list of queries."""
    spark = counted.sparkSession
    n_docs, n_terms = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(n_docs) + 2) / (2 * F.col("df") + 1)))
    weights = np.zeros(len(number), np.int64)
    for term, value in holding.select("term", weight).toLocalIterator():
        weights[term] = value

    queries = []
    for _, terms in block:
        terms = np.sort(np.array([number[t] for t in terms], np.int64))
        terms = terms[weights[terms] > 0]
        queries.append(Query(terms, weights[terms], float(np.sqrt(np.sum(weights[terms].astype(float) ** 2)))))

    vectors = counted.filter("size(terms) > 0").withColumn("m", F.expr(f"10 + (90 * n * {n_docs}L) div {max(n_terms, 1)}L"))
    vectors = vectors.withColumn("impacts", F.expr("transform(times, tf -> (1000000000L * tf) div (1000L * tf + 8L * m))"))
    length = F.expr("sqrt(aggregate(impacts, 0D, (sum, x) -> sum + double(x) * x))")
    vectors = vectors.select("id", "terms", "impacts", length.alias("length")).sortWithinPartitions(F.desc("length"))
    sent = spark.sparkContext.broadcast(queries)
    best = vectors.mapInArrow(lambda rows: _search(rows, sent.value, k), "query long, doc_id long, score long")

    ids = spark.createDataFrame([Row(query=i, of=query_id) for i, (query_id, _) in enumerate(block)], T.StructType([T.StructField("query", T.LongType()), T.StructField("of", schema[0].dataType)]))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last()))
    ranked = best.withColumn("rank", rank).filter(F.col("rank") <= k).join(ids, "query")
    return ranked.select(F.col("of").alias(schema[0].name), "rank", "doc_id", "score")


def benchmark_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every benchmark item, the ten documents that it most likely stems from."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
