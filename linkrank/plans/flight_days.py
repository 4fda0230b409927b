"""Jobs over the flight graph that depend on days and departure times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.operators.closures import cut_off
from linkrank.plans.pagerank import CHECKPOINT_EVERY
from linkrank.sources.flights import flight_edges
from linkrank.sources.tables import read_table
from linkrank.workspace import checkpoint_dir, partitions_for

WINDOW_DAYS = 30
#: Days whose graphs share a number; one more must fit into 63 bits.
BLOCK = 62
WEEK = 168 * 3600 * 1_000_000
#: Weeks of a place's flights that one task holds together.
BLOCK_WEEKS = 8


def stranded_spells(edges: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """When each vertex was cut off from onward travel: ``(id, first_day, last_day, days)``.

    ``edges`` holds ``(src, dst, fl_date)``.  A day's graph has the edges of that
    day and of the ``days - 1`` before it; a vertex is stranded if every way from
    it ends at a dead end.  A spell is a longest run of such days.

    The graphs of ``BLOCK`` days are bits of one number for each route, so the work
    grows with the routes of each such block and not with flights or single days,
    and all days go through the same rounds.
    """
    checkpoint_dir(edges.sparkSession)
    flown = edges.select("src", "dst", F.unix_date("fl_date").cast("bigint").alias("day"))
    flown = flown.withColumn("block", F.explode(F.sequence(F.floor(F.col("day") / BLOCK), F.floor((F.col("day") + days - 1) / BLOCK))))
    starts = F.col("block") * BLOCK
    first, after = F.greatest("day", starts) - starts, F.least(F.col("day") + days, starts + BLOCK) - starts

    def bits_below(n: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), n.cast("int")) - 1

    # A flight keeps its route open from its day on.
    open_days = flown.select("block", "src", "dst", "day", (bits_below(after) - bits_below(first)).alias("open"))
    open_routes = open_days.groupBy("block", "src", "dst").agg(F.bit_or("open").alias("open"), F.max("day").alias("day")).checkpoint(eager=True)
    last = open_routes.agg(F.max("day")).first()[0]
    cut = cut_off(open_routes, ["block"], graphs="open")
    bit = F.explode(F.sequence(F.lit(0), F.lit(BLOCK - 1)))
    stranded = cut.select("id", "block", "open", bit.alias("bit")).where("getbit(open, bit) = 1")
    stranded = stranded.select("id", (F.col("block") * BLOCK + F.col("bit")).alias("day")).where(F.col("day") <= F.lit(last))
    stranded = stranded.select("id", F.date_from_unix_date(F.col("day").cast("int")).alias("day"))

    in_order = F.row_number().over(Window.partitionBy("id").orderBy("day"))
    runs = stranded.select("id", "day", F.date_sub("day", in_order).alias("run")).groupBy("id", "run")
    spells = runs.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("*").cast("int").alias("days"))
    return spells.drop("run")


def _block_of(at: Column) -> Column:
    return F.floor(at / (BLOCK_WEEKS * WEEK))


def _place(rows: DataFrame, parts: int) -> DataFrame:
    """Rows ``(id, block, ...)`` with those of one place and ``BLOCK_WEEKS`` weeks in one partition."""
    return rows.repartition(parts, "id", "block")


def _week_before(asked: DataFrame, given: DataFrame, parts: int) -> DataFrame:
    """``asked`` with ``sum``: what ``given`` holds for the same id in the week up to each ``at``, without ``at`` itself.

    ``asked`` holds ``(id, block, at, ...)`` and lies as ``_place`` puts it; only
    ``given`` ``(id, at, amount)`` is moved there, once, and a second time if its
    week reaches into the next block.  ``sum`` is null where nothing is found.

    An amount counts until the end of its calendar week for all later times, and in
    the next one for all times up to its own a week later: two running sums, from
    the start and from the end of a week.
    """
    week = F.floor(F.col("at") / WEEK)
    sent = given.select("id", F.explode(F.array_distinct(F.array(_block_of(F.col("at")), _block_of(F.col("at") + WEEK)))).alias("block"), "at", "amount")
    first = F.col("block") * BLOCK_WEEKS
    weeks = F.sequence(F.greatest(week, first), F.least(week + 1, first + BLOCK_WEEKS - 1))
    counted = _place(sent, parts).select("*", F.explode(weeks).alias("week"))
    old = F.col("week") > week
    counted = counted.select(
        "id", "block", "week", (F.col("at") + F.when(old, WEEK).otherwise(0)).alias("at"),
        F.when(~old, F.col("amount")).alias("new"), F.when(old, F.col("amount")).alias("old"),
    )
    rows = asked.select("*", week.alias("week"), F.lit(True).alias("asked")).unionByName(counted, allowMissingColumns=True)
    within = Window.partitionBy("id", "block", "week")
    new_sum = F.sum("new").over(within.orderBy("at").rangeBetween(Window.unboundedPreceding, -1))
    old_sum = F.sum("old").over(within.orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow))
    summed = rows.select("*", new_sum.alias("new_sum"), old_sum.alias("old_sum")).where("asked")
    return summed.select(*asked.columns, F.expr("coalesce(new_sum + old_sum, new_sum, old_sum)").alias("sum"))


def timetable_ranks(flights: DataFrame, steps: int = 10, damping: float = 0.85) -> DataFrame:
    """Rank vertices by journeys that the timetable allows: ``(id, rank, flights)``.

    ``flights`` holds ``(src, dst, at)``, ``at`` being the departure.  A flight is
    followed by those that leave its destination after its own departure, by a
    week at most.  Each flight passes 85 % of its rank on in equal parts to those
    that follow it; a vertex has the ranks of the flights into it after the last
    step.

    No pair of flights is formed.  The flights out of a place stay where they are
    for the whole run, some weeks of them together, and a step moves only what each
    flight passes on, once, to its destination.  A hub is cut over as many tasks as
    it has such blocks of weeks.
    """
    spark = flights.sparkSession
    checkpoint_dir(spark)
    flown = flights.select("src", "dst", F.unix_micros("at").alias("at")).persist()
    total = flown.count()
    with partitions_for(spark, total) as parts:
        # Who follows a flight is asked with the time reversed: what left in the week "before".
        back = F.col("at") * -1
        landed = _place(flown.select(F.col("dst").alias("id"), _block_of(back).alias("block"), back.alias("at"), "src"), parts)
        followed = _week_before(landed, flown.select(F.col("src").alias("id"), back.alias("at"), F.lit(1).alias("amount")), parts)
        legs = followed.select(F.col("src").alias("id"), _block_of(back).alias("block"), back.alias("at"), F.col("id").alias("dst"), F.col("sum").alias("followers"))
        legs = _place(legs, parts).persist()
        legs.count()
        flown.unpersist()
        # Ranks are kept as multiples of 1 / total.
        ranked = legs.withColumn("rank", F.lit(1.0))
        for step in range(1, steps + 1):
            passed = ranked.where("followers > 0").select(F.col("dst").alias("id"), "at", (F.col("rank") / F.col("followers")).alias("amount"))
            if step % CHECKPOINT_EVERY == 0 and step < steps:
                passed = passed.checkpoint(eager=True)
            ranked = _week_before(legs, passed, parts).where("sum IS NOT NULL").withColumn("rank", 1 - damping + damping * F.col("sum"))
        ranks = ranked.groupBy(F.col("dst").alias("id")).agg((F.sum("rank") / total).alias("rank"), F.count("*").alias("flights")).checkpoint(eager=True)
        legs.unpersist()
    return ranks


def stranded_airport_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """When, and for how long, each airport was cut off, judged daily by the last thirty days' flights."""
    return stranded_spells(flight_edges(read_table(spark, data_dir, "flights"), extra=("fl_date",)))


def airport_ranks_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airports ranked by journeys whose next flight leaves after the one before it, within a week."""
    flights = flight_edges(read_table(spark, data_dir, "flights"), extra=("sched_dep",))
    return timetable_ranks(flights.select("src", "dst", F.col("sched_dep").alias("at")))
