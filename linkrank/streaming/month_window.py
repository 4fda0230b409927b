"""Flights per month with a thirty-day acceptance window after month end.

A delivery for month M (the month of ``fl_date``) is accepted when it is
ingested before 00:00 UTC on the first day of M+1 plus ``grace_days``; later
deliveries are dropped and counted.  Among accepted deliveries each flight
keeps its latest version, and a flight whose kept version has no destination
id is not counted.

Stream time is the greatest ``ingested_at`` seen so far.  Once it passes a
month's window, the month's count is final and is emitted once (re-emitted
only if an out-of-order batch still adds accepted rows to it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank import storage
from linkrank.plans.feed_checks import epoch_seconds, month_close_seconds
from linkrank.streaming.feed_store import FlightFeedStore

SECONDS_PER_DAY = 86400


class MonthWindowCounter:
    """Per-batch handler keeping accepted flights, dropped rows and emitted months."""

    def __init__(self, spark: SparkSession, root: str, grace_days: int = 30):
        self.spark = spark
        self.root = root.rstrip("/")
        self.grace_s = grace_days * SECONDS_PER_DAY
        self.accepted = FlightFeedStore(spark, f"{self.root}/accepted", columns=())

    def _deadline(self):
        return month_close_seconds("fl_date") + F.lit(self.grace_s)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        rows = batch.withColumn("_ok", epoch_seconds("ingested_at") < self._deadline()).persist()
        # every month seen gets a row, also one whose rows were all accepted
        dropped = rows.where("_ok IS NOT NULL").groupBy(F.trunc("fl_date", "month").alias("month")).agg(
            F.count_if(~F.col("_ok")).alias("dropped_rows")
        )
        dropped.write.mode("overwrite").parquet(f"{self.root}/dropped/batch={batch_id}")
        progress = rows.agg(F.max(epoch_seconds("ingested_at")).alias("t"))
        progress.write.mode("overwrite").parquet(f"{self.root}/progress/batch={batch_id}")
        result = self.accepted.apply(rows.where(F.col("_ok")).drop("_ok"), batch_id)
        rows.unpersist()
        now = spark.read.parquet(f"{self.root}/progress").agg(F.max("t")).first()[0]
        self._emit(result.batch_id, result.months, now)

    def _dropped(self) -> DataFrame:
        """Rows dropped so far, for each month seen."""
        if not storage.exists(self.spark, f"{self.root}/dropped"):
            return self.spark.createDataFrame([], "month date, dropped_rows bigint")
        return self.spark.read.parquet(f"{self.root}/dropped").groupBy("month").agg(
            F.sum("dropped_rows").alias("dropped_rows"))

    def _counts(self, version: int) -> DataFrame:
        """Accepted flights as of ``version`` for each month seen, 0 where none has a destination."""
        flights = self.accepted.month_routes(version).groupBy("month").agg(F.sum("flights").alias("flights"))
        return self._dropped().join(flights, "month", "left").select("month", F.coalesce("flights", F.lit(0)).alias("flights"))

    def _emit(self, version: int, changed: list, now: float | None) -> None:
        counts = self._counts(version)
        emitted = set(self._emitted_months())
        closed = counts.where(
            (F.unix_date(F.add_months("month", 1)).cast("bigint") * SECONDS_PER_DAY + F.lit(self.grace_s))
            <= F.lit(now if now is not None else float("-inf"))
        )
        for row in closed.collect():
            m = row["month"]
            if m not in emitted or m in changed:
                self._write_month(m, row["flights"])

    def _write_month(self, month, flights: int) -> None:
        self.spark.createDataFrame([(month, int(flights))], "month date, flights bigint").write.mode(
            "overwrite").parquet(f"{self.root}/emitted/m={month.isoformat()}")

    def _emitted_months(self) -> list:
        import datetime as dt

        out = []
        for name in storage.child_names(self.spark, f"{self.root}/emitted"):
            if name.startswith("m="):
                out.append(dt.date.fromisoformat(name[len("m="):]))
        return out

    def flush(self) -> None:
        """End of input: every window is closed, so emit the months not yet emitted."""
        version = self.accepted.latest_version()
        if version is None:
            return
        counts = self._counts(version)
        emitted = set(self._emitted_months())
        for row in counts.collect():
            if row["month"] not in emitted:
                self._write_month(row["month"], row["flights"])

    def result(self) -> DataFrame:
        """One row per month: ``flights`` (emitted) and ``dropped_rows``."""
        spark = self.spark
        if storage.exists(spark, f"{self.root}/emitted"):
            emitted = spark.read.parquet(f"{self.root}/emitted/*").select("month", "flights")
        else:
            emitted = spark.createDataFrame([], "month date, flights bigint")
        return emitted.join(self._dropped().where("dropped_rows > 0"), "month", "full").select(
            "month",
            F.coalesce("flights", F.lit(0)).cast("bigint").alias("flights"),
            F.coalesce("dropped_rows", F.lit(0)).cast("bigint").alias("dropped_rows"),
        )


def run_month_window(stream: DataFrame, counter: MonthWindowCounter, checkpoint: str):
    """Process what has landed on ``stream`` through ``counter`` and stop."""
    query = (
        stream.writeStream.foreachBatch(lambda df, n: counter.apply(df, n))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query
