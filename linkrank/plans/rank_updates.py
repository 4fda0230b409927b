"""Airport ranks brought up to date with the deliveries of the latest day."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.settle import settled
from linkrank.operators.updates import updated
from linkrank.sources.tables import read_table

DAMPING = 0.85


def routes_around(flights: DataFrame, moment: datetime) -> DataFrame:
    """Flights per route as known just before ``moment`` and now: ``(src, dst, before, after)``.

    The latest delivery of a flight counts; one without a destination is no
    edge.  The feed is read once for both states.
    """
    version = F.struct("ingested_at", F.col("origin_airport_id").alias("src"), F.col("dest_airport_id").alias("dst"))
    latest = flights.groupBy("flight_id").agg(F.max(F.when(F.col("ingested_at") < F.lit(moment), version)).alias("old"), F.max(version).alias("new"))

    def edge(state: str, before: int, after: int):
        return F.struct(F.col(f"{state}.src").alias("src"), F.col(f"{state}.dst").alias("dst"), F.lit(before).alias("before"), F.lit(after).alias("after"))

    rows = latest.select(F.inline(F.array(edge("old", 1, 0), edge("new", 0, 1)))).where("src IS NOT NULL AND dst IS NOT NULL")
    return rows.groupBy("src", "dst").agg(F.sum("before").alias("before"), F.sum("after").alias("after"))


def settled_values(routes: DataFrame, edges: str) -> DataFrame:
    """Settled values ``(id, value)`` of all vertices, for the edge counts in the column ``edges``."""
    some = routes.where(F.col(edges) > 0)
    links = some.join(some.groupBy("src").agg(F.sum(edges).alias("all")), "src").select("src", "dst", (F.col(edges) / F.col("all")).alias("p"))
    vertices = some.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    return settled(links, vertices.select("id", F.lit(1 - DAMPING).alias("base")), damping=DAMPING)


def airport_ranks_latest_day(spark: SparkSession, data_dir: str, stored: DataFrame | None = None, within: float = 1e-6) -> DataFrame:
    """How the latest day's deliveries moved the airport ranks: ``(id, rank_before, rank)``.

    An airport's rank is 0.15 / N, N being the number of airports with flights,
    plus 0.85 of what arrives from others by their shares of flights.  ``stored``
    holds the values ``(id, value)`` of the day before, that is ranks times N; they are
    computed if it is missing.  ``rank_before`` is null for new airports.
    """
    flights = read_table(spark, data_dir, "flights")
    latest_day = flights.agg(F.date_trunc("day", F.max("ingested_at"))).first()[0]
    if latest_day is None:
        return spark.createDataFrame([], "id bigint, rank_before double, rank double")
    routes = routes_around(flights, latest_day).checkpoint(eager=True)
    values = stored if stored is not None else settled_values(routes, "before")
    now = updated(routes, values, DAMPING, within)
    return now.select("id", ((F.col("value") - F.col("change")) / F.lit(values.count())).alias("rank_before"), (F.col("value") / F.lit(now.count())).alias("rank"))
