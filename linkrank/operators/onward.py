"""Dead ends kept current while routes come and go, without pruning the whole graph again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.workspace import checkpoint_dir


def updated_ways(routes: DataFrame, ways: DataFrame) -> DataFrame:
    """Ways onward of every vertex after some routes changed: ``(id, ways_before, ways)``.

    A vertex goes on if an endless journey can start there, that is if repeated
    pruning of dead ends would leave it; ``ways`` counts the routes from it to
    vertices that go on, so 0 means cut off.  ``routes`` holds ``(src, dst, before,
    after)``, how many edges each route had and has.  ``ways`` is the result
    ``(id, ways)`` for the edges before; an empty one starts from nothing.  A vertex
    that loses all its routes stays, with 0 ways; new ones have no ``ways_before``.

    A new route can bring back its source and whatever was cut off behind it.
    These are taken to go on at first, which also finds circles that only new
    routes close.  Then counts that reach 0 are passed back over the routes that
    lead there.  Both parts join only routes of vertices that the change reaches.
    """
    checkpoint_dir(routes.sparkSession)
    routes = routes.select("src", "dst", "before", "after").checkpoint(eager=True)
    links = routes.where("after > 0").select("src", "dst")
    changed = routes.where("(before > 0) != (after > 0)")
    known = ways.select("id", F.col("ways").alias("ways_before"))
    onward = known.where("ways_before > 0").select("id")

    def leading_to(ids: DataFrame) -> DataFrame:
        """The routes into some vertices."""
        return links.join(ids.select(F.col("id").alias("dst")), "dst", "left_semi").select(F.col("src").alias("id"))

    newest = changed.where("after > 0").select(F.col("src").alias("id")).distinct().join(onward, "id", "left_anti").checkpoint(eager=True)
    revived = newest
    while not newest.isEmpty():
        newest = leading_to(newest).distinct().join(onward.union(revived), "id", "left_anti").checkpoint(eager=True)
        revived = revived.union(newest)

    going = onward.union(revived).checkpoint(eager=True)
    recounted = changed.select(F.col("src").alias("id")).union(revived).union(leading_to(revived)).distinct().checkpoint(eager=True)
    open_ways = leading_to(going).join(recounted, "id", "left_semi").groupBy("id").agg(F.count("*").alias("ways"))
    counts = recounted.join(open_ways, "id", "left").select("id", F.coalesce("ways", F.lit(0)).alias("ways")).checkpoint(eager=True)
    newest = counts.where("ways = 0").join(going, "id", "left_semi")
    while not newest.isEmpty():
        lost = leading_to(newest).groupBy("id").agg(F.count("*").alias("lost"))
        both = counts.join(lost, "id", "full").join(known, "id", "left")
        left = F.coalesce("ways", "ways_before") - F.coalesce("lost", F.lit(0))
        counts = both.select("id", left.alias("ways"), F.col("lost").isNotNull().alias("fell")).checkpoint(eager=True)
        newest = counts.where("ways = 0 AND fell")
        counts = counts.drop("fell")

    ids = known.select("id").union(links.select(F.explode(F.array("src", "dst")))).distinct()
    out = ids.join(known, "id", "left").join(counts, "id", "left")
    return out.select("id", "ways_before", F.coalesce("ways", "ways_before", F.lit(0)).alias("ways"))
