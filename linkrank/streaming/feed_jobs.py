"""Structured Streaming jobs over the flight feed.

Each job reads a stream of delivery rows, applies every micro-batch to a
:class:`~linkrank.streaming.feed_store.FlightFeedStore` inside
``foreachBatch`` and publishes what it maintains.  The stream's checkpoint
records which input was consumed; the store's own markers make a replayed
batch harmless, so a job stopped at any point resumes without losing or
double-counting a delivery.

Published outputs are written per batch (``<out>/batch=N``) or, for monthly
ranks, as month partitions replaced whole; each write overwrites its own
folder, so a replay rewrites the same result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank import storage
from linkrank.operators import graph
from linkrank.plans.pagerank import pagerank
from linkrank.streaming.feed_store import BatchResult, FlightFeedStore
from linkrank.streaming.schemas import FLIGHTS_SCHEMA
from linkrank.workspace import checkpoint_dir


def delivery_stream(spark: SparkSession, path: str, files_per_batch: int = 8) -> DataFrame:
    """Flight delivery files (Parquet) landing under ``path`` as a stream."""
    return (
        spark.readStream.schema(FLIGHTS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def run_feed(
    stream: DataFrame,
    store: FlightFeedStore,
    checkpoint: str,
    publish: Callable[[BatchResult], None] | None = None,
    available_now: bool = True,
):
    """Apply every batch of ``stream`` to ``store``; then call ``publish``.

    With ``available_now`` the query processes what has landed and stops;
    otherwise it keeps running and the caller owns the returned query.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        result = store.apply(batch, batch_id)
        if publish is not None:
            publish(result)

    writer = stream.select(*store.columns).writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def latest_published(spark: SparkSession, out: str) -> DataFrame | None:
    """The newest complete ``batch=N`` folder under ``out``."""
    versions = storage.finished_versions(spark, out, "batch=")
    return spark.read.parquet(f"{out}/batch={versions[-1]}") if versions else None


def route_counts(store: FlightFeedStore) -> DataFrame:
    """Flights per route after every applied batch."""
    return store.routes().where(F.col("flights") > 0).select("src", "dst", F.col("flights").cast("bigint"))


def dead_ends_of(routes: DataFrame) -> DataFrame:
    """Destinations never an origin, with the flights into them."""
    inbound = routes.groupBy(F.col("dst").alias("id")).agg(F.sum("flights").cast("bigint").alias("in_edges"))
    return inbound.join(routes.select(F.col("src").alias("id")).distinct(), "id", "left_anti")


def ranks_of(routes: DataFrame, steps: int = 10) -> DataFrame:
    """Ten taxed steps over route counts."""
    checkpoint_dir(routes.sparkSession)
    links = graph.transitions_from_routes(routes, count="flights").checkpoint(eager=True)
    return pagerank(links=links, max_iter=steps, tol=None, trace=False).ranks


def dead_end_publisher(store: FlightFeedStore, out: str) -> Callable[[BatchResult], None]:
    """After each batch, write the current dead ends to ``out/batch=N``."""

    def publish(result: BatchResult) -> None:
        # flights per month and route will do: they are summed by destination anyway
        routes = store.month_routes(result.batch_id)
        dead_ends_of(routes).write.mode("overwrite").parquet(f"{out}/batch={result.batch_id}")

    return publish


def rank_publisher(store: FlightFeedStore, out: str, steps: int = 10) -> Callable[[BatchResult], None]:
    """After each batch, write refreshed ranks over the whole graph to ``out/batch=N``."""

    def publish(result: BatchResult) -> None:
        routes = store.routes(result.batch_id)
        ranks_of(routes, steps).write.mode("overwrite").parquet(f"{out}/batch={result.batch_id}")

    return publish


def monthly_rank_refresher(store: FlightFeedStore, out: str, steps: int = 10) -> Callable[[BatchResult], None]:
    """After each batch, recompute ranks only for months whose flights changed.

    The month partitions of ``out`` are replaced whole (dynamic partition
    overwrite); a month whose graph became empty loses its partition rows.
    """
    spark = store.spark
    checkpoint_dir(spark)

    def publish(result: BatchResult) -> None:
        if not result.months:
            return
        month_routes = store.month_routes(result.batch_id).where(F.col("month").isin(result.months))
        links = graph.transitions_from_routes(month_routes, ["month"], count="flights").checkpoint(eager=True)
        if links.isEmpty():
            ranks = spark.createDataFrame([], "month date, id bigint, rank double")
        else:
            ranks = pagerank(links=links, keys=["month"], max_iter=steps, tol=None, trace=False).ranks
        emptied = [m for m in result.months]
        present = {r[0] for r in ranks.select("month").distinct().collect()}
        (
            ranks.select("id", "rank", "month").write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(out)
        )
        for m in emptied:
            if m not in present and storage.exists(spark, f"{out}/month={m}"):
                spark.createDataFrame([], "id bigint, rank double").write.mode("overwrite").parquet(f"{out}/month={m}")

    return publish


def monthly_ranks(spark: SparkSession, out: str) -> DataFrame:
    """The stored monthly ranks ``month, id, rank``."""
    if not storage.exists(spark, out):
        return spark.createDataFrame([], "month date, id bigint, rank double")
    return spark.read.parquet(out).select(F.col("month").cast("date").alias("month"), "id", "rank")
