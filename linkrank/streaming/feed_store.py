"""Stored state of the flight feed, updated one micro-batch at a time.

The store keeps, under one root folder:

* ``current/v=N/month=M`` -- the latest delivery of each flight of month ``M``,
                         as of batch ``N``.  Deliveries arrive close to their
                         flight day, so a batch writes new folders for the few
                         months it touches, not for the whole table.  A flight
                         stands in one folder only: one that a correction moves
                         to another month leaves its old month with the same
                         batch.  Readers therefore take the rows as they are.
* ``changes/batch=N`` -- per batch, the flights whose latest version changed,
                         with the old and new edge and month.
* ``routes/v=N``      -- flights per ``(month, src, dst)`` after batch ``N``:
                         bounded by months x airports^2, not by flight volume,
                         so a full snapshot per batch stays small.
* ``_committed/N``    -- written last: batch ``N`` is applied.  It names the
                         folder that holds each month from then on.

No folder that a committed batch names is ever written again.  A batch that
stops half-way is therefore invisible, and its replay (Structured Streaming
replays the last uncommitted batch) starts from the same state as the first
try, so no flight is lost or counted twice.  An older version never overwrites
a newer one, because the merge compares ``ingested_at``.  Folders that newer
ones replaced stay until someone removes those that ``replaced_folders`` lists.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkrank import storage
from linkrank.sources.flights import FLIGHT_COLUMNS
from linkrank.streaming.schemas import FLIGHTS_SCHEMA

#: What the store itself needs of a delivery, to merge it and to count routes.
ROUTE_COLUMNS = ("flight_id", "fl_date", "origin_airport_id", "dest_airport_id", "ingested_at")
CHANGES_SCHEMA = "flight_id bigint, old_src bigint, old_dst bigint, old_month date, new_src bigint, new_dst bigint, new_month date"


@dataclass
class BatchResult:
    batch_id: int
    changes: DataFrame
    applied: bool

    @cached_property
    def months(self) -> list:
        """Months that a changed flight left or joined.  Finding them reads the changes, so only jobs that ask pay for it."""
        months = self.changes.select(F.col("old_month").alias("m")).union(self.changes.select(F.col("new_month"))).where(
            F.col("m").isNotNull()
        ).distinct()
        return sorted(r[0] for r in months.collect())


class FlightFeedStore:
    """Current flights and route counts, maintained from delivery batches.

    ``columns`` are those that the store keeps of each flight, besides
    ``ROUTE_COLUMNS``.  A job that only wants routes passes none, and every merge
    then moves and writes a fraction of the data.  Open a stored folder with the
    columns that it was made with.
    """

    def __init__(self, spark: SparkSession, root: str, columns: Iterable[str] = FLIGHT_COLUMNS):
        self.spark = spark
        self.root = root.rstrip("/")
        kept = {*ROUTE_COLUMNS, *columns}
        self.columns = [c for c in FLIGHT_COLUMNS if c in kept]
        self.schema = T.StructType([FLIGHTS_SCHEMA[c] for c in self.columns])

    # ------------------------------------------------------------------ paths
    def _changes_path(self, n: int) -> str:
        return f"{self.root}/changes/batch={n}"

    def _routes_path(self, n: int) -> str:
        return f"{self.root}/routes/v={n}"

    def _marker(self, n: int) -> str:
        return f"{self.root}/_committed/{n}"

    # ---------------------------------------------------------------- readers
    @staticmethod
    def _month():
        return F.coalesce(F.date_format("fl_date", "yyyy-MM"), F.lit("none"))

    def latest_version(self, before: int | None = None) -> int | None:
        """Number of the last committed batch (of those below ``before``)."""
        done = [int(n) for n in storage.child_names(self.spark, f"{self.root}/_committed") if n.isdigit()]
        return max((n for n in done if before is None or n < before), default=None)

    def _month_folders(self, version: int | None) -> dict[str, str]:
        """Month -> the folder, below the root, that holds it as of ``version``."""
        return {} if version is None else json.loads(storage.read_text(self.spark, self._marker(version)))

    def _stored(self, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self.root}/{f}" for f in sorted(folders)]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def current(self) -> DataFrame:
        """One row per flight: its latest delivery, with the columns kept."""
        return self._stored(self._month_folders(self.latest_version()).values())

    def replaced_folders(self) -> list[str]:
        """Month folders of committed batches that no reader of the newest version needs."""
        last = self.latest_version()
        if last is None:
            return []
        used = set(self._month_folders(last).values())
        held = [
            f"current/{v}/{m}"
            for v in storage.child_names(self.spark, f"{self.root}/current") if int(v.removeprefix("v=")) <= last
            for m in storage.child_names(self.spark, f"{self.root}/current/{v}") if m.startswith("month=")
        ]
        return sorted(f"{self.root}/{f}" for f in held if f not in used)

    def month_routes(self, version: int | None = None) -> DataFrame:
        """Flights per ``(month, src, dst)`` as of ``version`` (default: newest)."""
        v = self.latest_version() if version is None else version
        if v is None:
            return self.spark.createDataFrame([], "month date, src bigint, dst bigint, flights bigint")
        return self.spark.read.parquet(self._routes_path(v))

    def routes(self, version: int | None = None) -> DataFrame:
        """Flights per ``(src, dst)``: the month snapshots summed."""
        return self.month_routes(version).groupBy("src", "dst").agg(F.sum("flights").alias("flights"))

    def committed(self, n: int) -> bool:
        return storage.exists(self.spark, self._marker(n))

    # ---------------------------------------------------------------- writers
    def apply(self, deliveries: DataFrame, batch_id: int) -> BatchResult:
        """Merge one batch of delivery rows; repeatable for the same ``batch_id``."""
        spark = self.spark
        if self.committed(batch_id):
            changes = spark.read.parquet(self._changes_path(batch_id))
            return BatchResult(batch_id, changes, False)

        before = self.latest_version(before=batch_id)
        folders = self._month_folders(before)
        touched = self._touched(deliveries, folders)
        stored = self._stored(folders.pop(month) for month in touched)

        target = f"current/v={batch_id}"
        merged = self._merged(stored, deliveries).withColumn("month", self._month())
        merged.write.mode("overwrite").partitionBy("month").parquet(f"{self.root}/{target}")
        written = [n for n in storage.child_names(spark, f"{self.root}/{target}") if n.startswith("month=")]
        folders |= {n.removeprefix("month="): f"{target}/{n}" for n in written}

        self._changes([f"{self.root}/{target}/{n}" for n in written]).write.mode("overwrite").parquet(self._changes_path(batch_id))
        changes = spark.read.parquet(self._changes_path(batch_id))
        self._write_routes(before, changes, batch_id)
        storage.write_text(spark, self._marker(batch_id), json.dumps(folders, sort_keys=True))
        return BatchResult(batch_id, changes, True)

    def _touched(self, deliveries: DataFrame, folders: dict[str, str]) -> list[str]:
        """Stored months that the batch touches.

        Those are the months of the batch's rows and the months already
        holding one of its flights.  The latter are looked for only where the
        former leave something open, and by flight id alone.
        """
        if not folders:
            return []
        own = {m for (m,) in deliveries.select(self._month()).distinct().collect()}
        others = [folder for month, folder in folders.items() if month not in own]
        if others:
            held = self._stored(others).select("flight_id", "fl_date").join(deliveries.select("flight_id"), "flight_id", "left_semi")
            own |= {m for (m,) in held.select(self._month()).distinct().collect()}
        return [month for month in folders if month in own]

    def _merged(self, stored: DataFrame, deliveries: DataFrame) -> DataFrame:
        """The latest version of every flight, and in ``replaced`` what it replaces.

        ``replaced`` is null where the stored version stays.  Stored rows and
        deliveries meet in one shuffle, which carries every row once.
        """
        at = F.col("ingested_at")
        row = F.struct(*[c for c in self.columns if c != "flight_id"])
        edge = F.struct("ingested_at", F.col("origin_airport_id").alias("src"), F.col("dest_airport_id").alias("dst"), F.trunc("fl_date", "month").alias("month"))
        none = F.lit(None).cast("struct<ingested_at: timestamp, src: bigint, dst: bigint, month: date>")
        rows = stored.select("flight_id", at, row.alias("row"), edge.alias("old")).union(
            deliveries.select("flight_id", at, row.alias("row"), none.alias("old"))
        )
        latest = rows.groupBy("flight_id").agg(F.max_by("row", "ingested_at").alias("row"), F.first("old", ignorenulls=True).alias("old"))
        newer = F.col("old").isNull() | (F.col("row.ingested_at") > F.col("old.ingested_at"))
        replaced = F.when(newer, F.struct("old.src", "old.dst", "old.month")).alias("replaced")
        return latest.select("flight_id", "row.*", replaced).select(*self.columns, "replaced")

    def _changes(self, folders: list[str]) -> DataFrame:
        """Flights whose latest version a batch replaced (or added), from the month folders it wrote."""
        if not folders:
            return self.spark.createDataFrame([], CHANGES_SCHEMA)
        schema = T.StructType([*self.schema.fields, T.StructField("replaced", T.StructType.fromDDL("src bigint, dst bigint, month date"))])
        return self.spark.read.schema(schema).parquet(*folders).where("replaced IS NOT NULL").select(
            "flight_id", F.col("replaced.src").alias("old_src"), F.col("replaced.dst").alias("old_dst"), F.col("replaced.month").alias("old_month"),
            F.col("origin_airport_id").alias("new_src"), F.col("dest_airport_id").alias("new_dst"),
            F.trunc("fl_date", "month").alias("new_month"),
        )

    def _write_routes(self, prev: int | None, changes: DataFrame, batch_id: int) -> None:
        minus = changes.where(F.col("old_src").isNotNull() & F.col("old_dst").isNotNull()).select(
            F.col("old_month").alias("month"), F.col("old_src").alias("src"), F.col("old_dst").alias("dst"),
            F.lit(-1).cast("bigint").alias("flights"),
        )
        plus = changes.where(F.col("new_dst").isNotNull()).select(
            F.col("new_month").alias("month"), F.col("new_src").alias("src"), F.col("new_dst").alias("dst"),
            F.lit(1).cast("bigint").alias("flights"),
        )
        base = self.month_routes(prev) if prev is not None else None
        parts = minus.unionByName(plus)
        if base is not None:
            parts = base.select("month", "src", "dst", "flights").unionByName(parts)
        snapshot = parts.groupBy("month", "src", "dst").agg(F.sum("flights").alias("flights")).where(
            F.col("flights") > 0
        )
        snapshot.write.mode("overwrite").parquet(self._routes_path(batch_id))
