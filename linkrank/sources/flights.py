"""The flight feed as a route graph.

The feed delivers a row per delivery: a flight can be redelivered unchanged
or corrected later (same ``flight_id``, later ``ingested_at``).  The graph
keeps one edge per flight, from its latest delivery, origin airport to
destination airport.  Cancelled flights and self-loops stay; a flight whose
latest delivery has no destination id gives no edge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FLIGHT_COLUMNS = [
    "flight_id", "fl_date", "carrier", "flight_num", "origin_airport_id",
    "dest_airport_id", "origin", "dest", "sched_dep", "dep_delay", "arr_delay",
    "cancelled", "distance", "ingested_at", "remarks",
]


def latest_deliveries(flights: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``flight_id``: the delivery with the greatest ``ingested_at``.

    ``max_by`` is a declarative aggregate, so each task keeps only its own
    latest version before the shuffle by ``flight_id`` (map-side combine).
    Rows equal in ``(flight_id, ingested_at)`` are copies, so the choice is
    deterministic.  Pass ``columns`` to carry only what the caller needs; the
    scan then reads only those columns.
    """
    keep = [c for c in (columns or flights.columns) if c not in ("flight_id", "ingested_at")]
    # One max_by per column: rows tied on (flight_id, ingested_at) are copies,
    # so every column comes from the same delivery, and with fixed-width
    # columns (ids, dates) the aggregate stays a hash aggregate.
    return (
        flights.select("flight_id", "ingested_at", *keep)
        .groupBy("flight_id")
        .agg(
            F.max("ingested_at").alias("ingested_at"),
            *[F.max_by(F.col(c), F.col("ingested_at")).alias(c) for c in keep],
        )
        .select("flight_id", "ingested_at", *keep)
    )


def flight_edges(flights: DataFrame, extra: Sequence[str] = ("fl_date", "carrier")) -> DataFrame:
    """The route graph's edges: ``flight_id, src, dst`` plus ``extra`` columns."""
    latest = latest_deliveries(flights, ["origin_airport_id", "dest_airport_id", *extra])
    return latest.where(F.col("dest_airport_id").isNotNull()).select(
        "flight_id",
        F.col("origin_airport_id").alias("src"),
        F.col("dest_airport_id").alias("dst"),
        *extra,
    )


def code_edges(flights: DataFrame) -> DataFrame:
    """Edges between airport codes as keyed in: trimmed, upper-cased, empty dropped."""
    from linkrank.functions.text import clean_code

    latest = latest_deliveries(flights, ["origin", "dest"])
    return latest.select(
        clean_code("origin").alias("src"), clean_code("dest").alias("dst")
    ).where(F.col("src").isNotNull() & F.col("dst").isNotNull())


def month_start(date_col: str = "fl_date"):
    """First day of the month of a date column."""
    return F.trunc(F.col(date_col), "month")
