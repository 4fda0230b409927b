"""Published route maps: adjacency lists ``(network, src, dsts)``.

Each network is a separate graph.  Codes compare exactly as written.  A
source can be split over several rows of a network; lists can be empty
(dead ends) and can hold repeats (parallel routes), self-loops and rare
null elements, which are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_empty_lists(routes: DataFrame) -> DataFrame:
    """Keep rows whose list has at least one element, in a single pass."""
    return routes.where(F.size("dsts") > 0)


def route_edges(routes: DataFrame) -> DataFrame:
    """One row per non-null list element: ``(network, src, dst)``."""
    return (
        routes.select("network", "src", F.explode("dsts").alias("dst"))
        .where(F.col("dst").isNotNull())
    )


def route_sources(routes: DataFrame) -> DataFrame:
    """Every ``(network, src)`` with a row, empty lists included."""
    return routes.select("network", F.col("src").alias("id")).distinct()


def merged_lists(routes: DataFrame) -> DataFrame:
    """One row per ``(network, src)``: all non-null elements, repeats kept, sorted.

    Elements are exploded and regrouped instead of concatenating whole
    arrays, so partial aggregation applies and no list is ever built twice.
    A source whose rows hold no element keeps an empty list.
    """
    elements = routes.select("network", "src", F.explode_outer("dsts").alias("dst"))
    return elements.groupBy("network", "src").agg(
        F.sort_array(F.collect_list("dst")).alias("dsts")
    )
