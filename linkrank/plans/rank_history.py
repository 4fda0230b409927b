"""Settled ranks at every month end, each taken on from the month end before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.operators.closures import cut_off
from linkrank.operators.graph import transitions_from_routes
from linkrank.operators.settle import settled
from linkrank.sources.tables import read_table
from linkrank.workspace import checkpoint_dir, run_dir

DAMPING = 0.85
#: Month ends whose graphs share a number.
MONTHS = 62


def route_changes(flights: DataFrame) -> DataFrame:
    """How each month end changes the routes known by then: ``(as_of, src, dst, change)``.

    A delivery counts from the first month end after it until one that knows a
    later delivery of the same flight.  The feed is read once, for all months;
    the result has at most a row per route and month.
    """
    month_end = F.add_months(F.trunc("ingested_at", "month"), 1)
    last = F.max(F.struct("ingested_at", F.col("origin_airport_id").alias("src"), F.col("dest_airport_id").alias("dst")))
    known = flights.select("flight_id", "ingested_at", "origin_airport_id", "dest_airport_id", month_end.alias("as_of"))
    known = known.groupBy("flight_id", "as_of").agg(last.alias("x")).select("flight_id", "as_of", "x.src", "x.dst")
    before = Window.partitionBy("flight_id").orderBy("as_of")
    replaced = F.struct(F.lag("src").over(before).alias("src"), F.lag("dst").over(before).alias("dst"), F.lit(-1).alias("change"))
    both = known.select("as_of", F.array(F.struct("src", "dst", F.lit(1).alias("change")), replaced).alias("rows"))
    changes = both.select("as_of", F.inline("rows")).where("dst IS NOT NULL")
    return changes.groupBy("as_of", "src", "dst").agg(F.sum("change").alias("change"))


def never_reached_for_long(links: DataFrame) -> DataFrame:
    """Vertices ``(as_of, id)`` that no endless way leads to at a month end.

    Most routes are there at many month ends, so these are bits of one number a route.
    """
    month = (F.year("as_of") * 12 + F.month("as_of") - 1).cast("bigint")
    known = F.call_function("shiftleft", F.lit(1).cast("bigint"), (month % MONTHS).cast("int"))
    backwards = links.select(F.floor(month / MONTHS).alias("block"), F.col("dst").alias("src"), F.col("src").alias("dst"), known.alias("known"))
    backwards = backwards.groupBy("block", "src", "dst").agg(F.bit_or("known").alias("known"))
    cut = cut_off(backwards, ["block"], graphs="known").select("id", "block", "known", F.explode(F.sequence(F.lit(0), F.lit(MONTHS - 1))).alias("bit"))
    months = F.col("block") * MONTHS + F.col("bit")
    as_of = F.make_date(F.floor(months / 12).cast("int"), (months % 12 + 1).cast("int"), F.lit(1))
    return cut.where("getbit(known, bit) = 1").select(as_of.alias("as_of"), "id")


def lasting_graphs(changes: DataFrame, last) -> tuple[DataFrame, DataFrame]:
    """The graph known at each month end up to ``last``, without what drops out of the ranks.

    Returns its links ``(as_of, src, dst, p)`` and its vertices ``(as_of, id,
    base)`` with what each is ranked by itself.  A vertex that no endless way
    leads to drops out sooner or later; its edges still count for the others'
    shares.  All month ends are prepared together.
    """
    k = ["as_of"]
    onward = changes.select(F.explode(F.sequence("as_of", F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("as_of"), "src", "dst", "change")
    routes = onward.groupBy(*k, "src", "dst").agg(F.sum("change").alias("edges")).where("edges > 0")
    links = transitions_from_routes(routes, k).checkpoint(eager=True)
    dropped = never_reached_for_long(links).checkpoint(eager=True)
    seeds = links.select(*k, "src").distinct().groupBy(*k).agg((F.lit(1 - DAMPING) / F.count("*")).alias("base"))
    fed = links.select(*k, F.col("dst").alias("id")).distinct().join(dropped, [*k, "id"], "left_anti").join(seeds, k)
    lasting = links.join(dropped.withColumnRenamed("id", "src"), [*k, "src"], "left_anti")
    return lasting.select(*k, "src", "dst", "p").checkpoint(eager=True), fed.checkpoint(eager=True)


def airport_rank_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Settled airport ranks ``(as_of, id, rank)`` at each month end, as known from the deliveries until then.

    The ranks of every month end are stored under ``out_dir`` and are where the
    next month end starts.
    """
    checkpoint_dir(spark)
    path = out_dir or run_dir(spark, "airport-rank-history")
    changes = route_changes(read_table(spark, data_dir, "flights")).checkpoint(eager=True)
    first, last = changes.agg(F.min("as_of"), F.max("as_of")).first()
    if first is None:
        return spark.createDataFrame([], "as_of date, id bigint, rank double")
    links, vertices = lasting_graphs(changes, last)
    ranks = None
    for (as_of,) in spark.sql("SELECT explode(sequence(:first, :last, INTERVAL 1 MONTH))", {"first": first, "last": last}).collect():
        known = F.col("as_of") == as_of
        settled(links.where(known), vertices.where(known), start=ranks, damping=DAMPING).write.parquet(f"{path}/as_of={as_of}")
        ranks = spark.read.schema("id bigint, value double").parquet(f"{path}/as_of={as_of}")
    return spark.read.schema("id bigint, value double, as_of date").parquet(path).select("as_of", "id", F.col("value").alias("rank"))
