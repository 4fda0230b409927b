"""Load flight files into a stored edge table, each file exactly once.

Input is a stream of text lines ``(file, line_no, line)``: either line files
that a loader drops into a folder (:func:`line_stream`) or raw CSV exports
(:func:`csv_line_stream`, whose header lines the CSV reader drops).  Each
micro-batch classifies its lines like the batch parser does, and writes:

* ``edges/batch=N``      -- valid lines as ``file, line_no, src, dst``
* ``quarantine/batch=N`` -- invalid lines with their reason
* ``loaded/batch=N``     -- the files the batch loaded, written last: it
                            marks the batch as complete

The stream's checkpoint records consumed input files, so a restart resumes
with the files not yet loaded.  Lines already stored are skipped, so even a rerun with a fresh checkpoint adds no row; a replayed
batch overwrites its own folders.  Output folders are named after the
stream's checkpoint as well as its batch number, because a fresh checkpoint
numbers its batches from zero again.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank import storage
from linkrank.sources import flight_files as ff
from linkrank.streaming.schemas import LINES_SCHEMA


def line_stream(spark: SparkSession, path: str, files_per_batch: int = 4) -> DataFrame:
    """Parquet line files ``(file, line_no, line)`` landing under ``path``."""
    return spark.readStream.schema(LINES_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def csv_line_stream(spark: SparkSession, path: str, files_per_batch: int = 4) -> DataFrame:
    """Raw CSV exports landing under ``path``, one row per data line (header dropped)."""
    raw = (
        spark.readStream.schema("line STRING").option("header", True).option("sep", "\u0001")
        .option("quote", "").option("escape", "").option("maxFilesPerTrigger", files_per_batch).csv(path)
    )
    return raw.select(
        F.col("_metadata.file_path").alias("file"), F.lit(-1).cast("bigint").alias("line_no"),
        F.coalesce(F.col("line"), F.lit("")).alias("line"),
    )


class EdgeIngest:
    """Per-batch handler writing edges, quarantine and the loaded-file registry."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def loaded_files(self) -> DataFrame:
        if not storage.exists(self.spark, f"{self.root}/loaded"):
            return self.spark.createDataFrame([], "file string")
        return self.spark.read.parquet(f"{self.root}/loaded").select("file").distinct()

    def _finished(self) -> list[str]:
        names = storage.child_names(self.spark, f"{self.root}/loaded")
        return [n for n in names if n.startswith("batch=")
                and storage.exists(self.spark, f"{self.root}/loaded/{n}/_SUCCESS")]

    def apply(self, lines: DataFrame, batch_id: int, run: str = "") -> None:
        """Load one micro-batch; ``run`` names the stream (its checkpoint)."""
        tag = f"batch={run}{batch_id:08d}"
        earlier = [n for n in self._finished() if n != tag]
        fresh = lines
        if earlier:
            # A file may arrive over several batches, so lines are skipped, not files.
            stored = [f"{self.root}/{kind}/{n}" for kind in ("edges", "quarantine") for n in earlier]
            seen = self.spark.read.schema("file string, line_no bigint").parquet(*stored).distinct()
            fresh = lines.join(seen, ["file", "line_no"], "left_anti")
        classified = ff.classified_lines(fresh, "int").persist()
        classified.where(F.col("reason").isNull()).select("file", "line_no", "src", "dst") \
            .write.mode("overwrite").parquet(f"{self.root}/edges/{tag}")
        classified.where(F.col("reason").isNotNull()).select("file", "line_no", "line", "reason") \
            .write.mode("overwrite").parquet(f"{self.root}/quarantine/{tag}")
        fresh.select("file").distinct().write.mode("overwrite").parquet(f"{self.root}/loaded/{tag}")
        classified.unpersist()

    def edges(self) -> DataFrame:
        """The stored edge table: the batches whose file registry was written.

        The registry is written last, so a batch stopped half-way is left out
        here until it is replayed, and a rerun that loads its files again
        cannot double them.
        """
        tags = sorted(self._finished())
        if not tags:
            return self.spark.createDataFrame([], "file string, line_no bigint, src int, dst int")
        return self.spark.read.parquet(*[f"{self.root}/edges/{t}" for t in tags]).select(
            "file", "line_no", "src", "dst")


def run_ingest(stream: DataFrame, ingest: EdgeIngest, checkpoint: str):
    """Load what has landed on ``stream`` and stop."""
    run = hashlib.sha1(checkpoint.encode()).hexdigest()[:10] + "-"
    query = (
        stream.writeStream.foreachBatch(lambda df, n: ingest.apply(df, n, run))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query
