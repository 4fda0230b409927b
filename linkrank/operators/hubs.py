"""Hub and authority scores: who sends to the main destinations, and who draws the traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.workspace import checkpoint_dir


def hubs_and_authorities(routes: DataFrame, rounds: int = 10) -> DataFrame:
    """Score every vertex: ``(id, hub, authority)``, the largest of each being 1.

    ``routes`` holds ``(src, dst, edges)``.  In a round, a vertex's authority is
    the hub scores of its sources, each times the edges, and its hub score then
    the authorities of its destinations.  Vertices without edges in (or out) have
    authority (or hub) 0.  Scores are divided by their maximum once a round, so
    they stay in range; between rounds only that number reaches the Spark driver.
    """
    checkpoint_dir(routes.sparkSession)
    routes = routes.select("src", "dst", "edges").checkpoint(eager=True)
    vertices = routes.select(F.explode(F.array("src", "dst")).alias("id")).distinct()

    def passed(scores: DataFrame, start: str, end: str) -> DataFrame:
        sent = routes.join(scores.withColumnRenamed("id", start), start)
        return sent.groupBy(F.col(end).alias("id")).agg(F.sum(F.col("score") * F.col("edges")).alias("score"))

    def scaled(scores: DataFrame) -> DataFrame:
        scores = scores.checkpoint(eager=True)
        most = scores.agg(F.max("score")).first()[0] or 1.0
        return scores.select("id", (F.col("score") / most).alias("score"))

    hubs = vertices.withColumn("score", F.lit(1.0))
    for _ in range(rounds - 1):
        hubs = scaled(passed(passed(hubs, "src", "dst"), "dst", "src"))
    authorities = scaled(passed(hubs, "src", "dst"))
    hubs = scaled(passed(authorities, "dst", "src"))
    both = vertices.join(hubs.withColumnRenamed("score", "hub"), "id", "left").join(authorities.withColumnRenamed("score", "authority"), "id", "left")
    return both.select("id", *(F.coalesce(c, F.lit(0.0)).alias(c) for c in ("hub", "authority")))
