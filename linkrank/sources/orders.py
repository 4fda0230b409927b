"""Graphs from the order and event tables.

* trade  -- one edge per line item, from the supplier's nation to the
  customer's nation: few vertices, very many parallel edges.
* basket -- consecutive parts within an order: grows with the data.
* clicks -- consecutive event types per user, string ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.sequence import successor_pairs


def trade_edges(lineitem: DataFrame, orders: DataFrame, customer: DataFrame, supplier: DataFrame) -> DataFrame:
    """``s_nationkey -> c_nationkey`` per matched line item; repeats count.

    Inner joins drop unmatched or null keys.  Customers and suppliers are
    dimension-sized; the order join is the big one and shuffles on
    ``o_orderkey`` unless the planner finds a side small enough.
    """
    li = lineitem.select("l_orderkey", "l_suppkey")
    o = orders.select("o_orderkey", "o_custkey")
    c = customer.select("c_custkey", "c_nationkey")
    s = supplier.select("s_suppkey", "s_nationkey")
    return (
        li.join(o, li.l_orderkey == o.o_orderkey)
        .join(c, F.col("o_custkey") == c.c_custkey)
        .join(s, F.col("l_suppkey") == s.s_suppkey)
        .where(F.col("s_nationkey").isNotNull() & F.col("c_nationkey").isNotNull())
        .select(F.col("s_nationkey").alias("src"), F.col("c_nationkey").alias("dst"))
    )


def basket_edges(lineitem: DataFrame) -> DataFrame:
    """Each line's part to the next line's part within its order.

    Lines are ordered by line number (nulls last) then part key.  The pairs
    come from :func:`successor_pairs`, so an order with a very large share of
    the lines is split over many tasks.
    """
    return successor_pairs(
        lineitem.where(F.col("l_partkey").isNotNull()),
        "l_orderkey", ["l_linenumber"], "l_partkey", nulls_last=["l_linenumber"],
    )


def click_edges(events: DataFrame) -> DataFrame:
    """Each event type to the user's next one, ordered by ts, event_id, type.

    The pairs come from :func:`successor_pairs`, so one very active user is
    split over many tasks instead of filling one window partition.
    """
    return successor_pairs(
        events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("event_type").isNotNull()),
        "user_id", ["ts", "event_id"], "event_type",
    )
